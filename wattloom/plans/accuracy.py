"""Forecast accuracy reports that compare stored forecasts with actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import (
    MINUTE,
    add_seconds,
    seconds_bitmap_agg,
    truncate_timestamp,
)
from wattloom.operators.cleaning import deduplicate_per_second
from wattloom.operators.filters import measured
from wattloom.operators.forecasting import error_scores, paired_seconds
from wattloom.operators.model_lookup import (
    LIVE_BUCKET,
    filter_usable_models,
    join_model_asof,
)
from wattloom.schemas import PREDICTION, SENSOR_KEYS, TIME, VALUE
from wattloom.session import materialize
from wattloom.sources.tables import load


def _load_forecast_actual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    actuals = load(spark, data_dir, "actual_values")
    pairs = paired_seconds(actuals, load(spark, data_dir, "forecast_values"))
    return pairs.withColumn("minute_start", truncate_timestamp(TIME, MINUTE))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each sensor's stored forecasts."""
    relative_error = F.abs(F.try_divide("error", "actual"))
    return (
        _load_forecast_actual_pairs(spark, data_dir)
        .groupBy(*SENSOR_KEYS)
        .agg(
            *error_scores(),
            F.avg("error").alias("mean_error"),
            (100 * F.avg(relative_error)).alias("mape"),
        )
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast error with a naive last-value baseline at horizons of 1 to 60 seconds."""
    second_of_minute = F.pmod(F.unix_seconds(TIME), F.lit(MINUTE)).cast("int")
    minute_end_actuals = measured(load(spark, data_dir, "actual_values")).where(
        second_of_minute == MINUTE - 1
    )
    baselines = deduplicate_per_second(minute_end_actuals, "actual_id", [VALUE]).select(
        *SENSOR_KEYS,
        add_seconds(TIME, 1).alias("minute_start"),
        F.col(VALUE).alias("anchor"),
    )
    return (
        _load_forecast_actual_pairs(spark, data_dir)
        .join(baselines, [*SENSOR_KEYS, "minute_start"])
        .groupBy((second_of_minute + 1).alias("horizon"))
        .agg(
            *error_scores(),
            F.avg(F.abs(F.col("anchor") - F.col("actual"))).alias("naive_mae"),
        )
    )


def forecast_error_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by sensor and the model version active at forecast time."""
    error = F.col("error")
    minute_errors = (
        _load_forecast_actual_pairs(spark, data_dir)
        .groupBy(*SENSOR_KEYS, "minute_start")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
            F.min(TIME).alias("first"),
            F.max(TIME).alias("last"),
        )
    )
    models = filter_usable_models(load(spark, data_dir, "model_store"), LIVE_BUCKET)
    minute_errors = materialize(minute_errors)
    return (
        join_model_asof(minute_errors, models, F.col("minute_start"), ["model_version"])
        .where(F.col("model").isNotNull())
        .groupBy(*SENSOR_KEYS, F.col("model.model_version").alias("model_version"))
        .agg(
            F.sum("n").alias("n_pairs"),
            (F.sum("absolute") / F.sum("n")).alias("mae"),
            F.sqrt(F.sum("squared") / F.sum("n")).alias("rmse"),
            F.min("first").alias("first_timestamp"),
            F.max("last").alias("last_timestamp"),
        )
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor-minutes with no forecasts, no actuals, duplicates or missing seconds."""
    actuals = measured(load(spark, data_dir, "actual_values"))
    forecasts = measured(load(spark, data_dir, "forecast_values"), PREDICTION)
    epoch_seconds = F.unix_seconds(TIME)
    combined = actuals.select(
        *SENSOR_KEYS, TIME, epoch_seconds.alias("measured")
    ).unionByName(
        forecasts.select(*SENSOR_KEYS, TIME, epoch_seconds.alias("forecast")),
        allowMissingColumns=True,
    )
    n_actuals = F.count("measured")
    n_forecasts = F.count("forecast")
    n_distinct = F.bit_count(seconds_bitmap_agg("measured")) + F.bit_count(
        seconds_bitmap_agg("forecast")
    )
    problem = (
        F.when(n_forecasts == 0, "no_forecast")
        .when(n_actuals == 0, "no_actual")
        .when(n_actuals + n_forecasts > n_distinct, "repeated")
        .when(n_distinct < 2 * MINUTE, "incomplete")
    )
    return (
        combined.groupBy(
            *SENSOR_KEYS, truncate_timestamp(TIME, MINUTE).alias("minute_start")
        )
        .agg(
            n_actuals.alias("n_actuals"),
            n_forecasts.alias("n_forecasts"),
            problem.alias("problem"),
        )
        .where(F.col("problem").isNotNull())
    )


def fleet_load_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's total actual and forecast load per minute."""
    sensor_means = (
        _load_forecast_actual_pairs(spark, data_dir)
        .groupBy(*SENSOR_KEYS, "minute_start")
        .agg(F.avg("actual").alias("actual"), F.avg("prediction").alias("prediction"))
    )
    return sensor_means.groupBy("minute_start").agg(
        F.count("*").alias("n_sensors"),
        F.sum("actual").alias("actual_watts"),
        F.sum("prediction").alias("forecast_watts"),
    )
