"""Model evaluation on full histories of any length: holdout, pooling, comparison and backtests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import evaluate_once
from wattloom.functions.scaling import scaler
from wattloom.functions.schedule import INITIAL_VERSION
from wattloom.functions.times import MINUTE, add_seconds
from wattloom.models import linear
from wattloom.models.arrays import LAGS
from wattloom.operators.joins import join_lookup
from wattloom.operators.model_kinds import LINEAR, LSTM, ModelKind
from wattloom.operators.model_lookup import (
    LIVE_BUCKET,
    get_current_models,
    filter_usable_models,
    join_model_asof,
)
from wattloom.operators.series import (
    TEST,
    TRAIN,
    get_complete_minutes,
    pack_train_test_chunks,
    pack_lag_chunks,
    number_history_rows,
)
from wattloom.operators.training import MIN_ROWS
from wattloom.schemas import SENSOR_KEYS
from wattloom.session import materialize, new_scratch_path, get_parallelism
from wattloom.sinks.stores import scalers_table
from wattloom.sinks.table import Table
from wattloom.sources.tables import load


def _fit_scalers(chunks: DataFrame) -> DataFrame:
    bounds = scaler(F.min(F.array_min("values")), F.max(F.array_max("values")))
    return chunks.groupBy(*SENSOR_KEYS).agg(bounds.alias("scaler"))


def _aggregate_rmse(squared_error_col: str) -> Column:
    return F.sqrt(F.sum(squared_error_col) / F.sum("errors.n"))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first half of each sensor's history and predict one step ahead on the second."""
    actuals = load(spark, data_dir, "actual_values")
    chunks = materialize(pack_train_test_chunks(actuals, MIN_ROWS, "actual_id"))
    train_chunks = chunks.where(F.col("half") == TRAIN)
    models = (
        join_lookup(train_chunks, _fit_scalers(train_chunks), SENSOR_KEYS)
        .withColumn("moments", linear.moments("values", "scaler"))
        .groupBy(*SENSOR_KEYS, "scaler")
        .agg(linear.sum_moments("moments").alias("moments"))
        .select(
            *SENSOR_KEYS,
            "scaler",
            evaluate_once(linear.solve_coefficients("moments").alias("fit")),
        )
        .select(*SENSOR_KEYS, F.struct("scaler", "fit.*").alias("model"))
    )
    predictions = F.posexplode(linear.predict_one_step("values", "model"))
    target_index = F.col("sample") + LAGS
    return (
        join_lookup(chunks.where(F.col("half") == TEST), models, SENSOR_KEYS)
        .select(
            *SENSOR_KEYS,
            "actual_id",
            "values",
            predictions.alias("sample", "prediction"),
        )
        .select(
            F.col("actual_id")[target_index].alias("actual_id"),
            *SENSOR_KEYS,
            F.col("values")[target_index].alias("actual"),
            F.col("values")[target_index - 1].alias("previous_value"),
            "prediction",
        )
    )


def train_pooled(actuals: DataFrame, output_dir: str) -> DataFrame:
    """Fit and score a pooled least-squares model, writing the ``model`` and ``scalers`` tables."""
    spark = actuals.sparkSession
    chunks = materialize(pack_train_test_chunks(actuals, MIN_ROWS))
    is_train = F.col("half") == TRAIN
    scalers = scalers_table(spark, f"{output_dir}/scalers")
    scalers.replace(_fit_scalers(chunks.where(is_train)))
    chunks = join_lookup(chunks, scalers.read(), SENSOR_KEYS)

    model_table = Table(spark, f"{output_dir}/model", linear.COEFFICIENTS_SCHEMA)
    model_table.replace(
        chunks.where(is_train)
        .select(linear.moments("values", "scaler").alias("moments"))
        .groupBy(F.lit(True))
        .agg(linear.sum_moments("moments").alias("moments"))
        .select(linear.solve_coefficients("moments", penalized=False).alias("model"))
        .select("model.*")
    )
    model = (
        model_table.read()
        .select(F.struct("*"))
        .scalar()
        .withField("scaler", F.col("scaler"))
    )
    scores = (
        chunks.where(~is_train)
        .withColumn("errors", linear.one_step_errors("values", model))
        .groupBy(*SENSOR_KEYS)
        .agg(
            F.sum("errors.n").alias("n_test"),
            _aggregate_rmse("errors.naive_squared").alias("baseline_rmse"),
            _aggregate_rmse("errors.squared").alias("test_rmse"),
        )
    )
    n_train = F.sum(F.size("values") - LAGS).alias("n_train")
    return (
        chunks.where(is_train)
        .groupBy(*SENSOR_KEYS)
        .agg(n_train)
        .join(scores, list(SENSOR_KEYS))
    )


def pooled_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's holdout error for a single model trained on all sensors."""
    return train_pooled(
        load(spark, data_dir, "actual_values"), new_scratch_path(spark, "pooled")
    )


def bucket_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-step error of each sensor's initial model per bucket, over its full history."""
    is_initial = F.col("model_version") == INITIAL_VERSION
    initial_models = load(spark, data_dir, "model_store").where(
        is_initial & LINEAR.is_usable()
    )
    chunks = pack_lag_chunks(
        number_history_rows(load(spark, data_dir, "actual_values")), SENSOR_KEYS
    )
    return (
        join_lookup(
            chunks,
            get_current_models(initial_models, [*SENSOR_KEYS, "bucket_name"]),
            SENSOR_KEYS,
        )
        .withColumn("errors", linear.one_step_errors("values", "model"))
        .groupBy(*SENSOR_KEYS, "bucket_name", F.col("model.model_id").alias("model_id"))
        .agg(
            F.sum("errors.n").alias("n_predictions"),
            (F.sum("errors.absolute") / F.sum("errors.n")).alias("mae"),
            _aggregate_rmse("errors.squared").alias("rmse"),
        )
    )


def backtest(
    actuals: DataFrame, usable_models: DataFrame, kind: ModelKind = LINEAR
) -> DataFrame:
    """Forecast from each complete minute with its active model and score against the next minute."""
    minutes = materialize(get_complete_minutes(actuals))
    next_minute_actuals = minutes.select(
        *SENSOR_KEYS,
        add_seconds("minute_start", -MINUTE).alias("minute_start"),
        F.col("values").alias("truth"),
    )
    forecasts = (
        join_model_asof(
            minutes, usable_models, add_seconds("minute_start", MINUTE), kind.fields
        )
        .where(F.col("model").isNotNull())
        .repartition(
            get_parallelism(actuals.sparkSession), *SENSOR_KEYS, "minute_start"
        )
        .join(next_minute_actuals, [*SENSOR_KEYS, "minute_start"])
        .withColumn("predictions", kind.forecast("values", "model"))
        .withColumn(
            "errors",
            F.zip_with("predictions", "truth", lambda pred, actual: pred - actual),
        )
    )

    def array_mean(array_col: str, transform) -> Column:
        return (
            F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + transform(x))
            / MINUTE
        )

    last_value = F.col("values")[MINUTE - 1]
    return forecasts.select(
        *SENSOR_KEYS,
        "minute_start",
        "model.model_id",
        array_mean("errors", F.abs).alias("mae"),
        F.sqrt(array_mean("errors", lambda error: error * error)).alias("rmse"),
        array_mean("truth", lambda value: F.abs(value - last_value)).alias("naive_mae"),
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-minute forecasts using the linear model active at forecast time."""
    models = filter_usable_models(load(spark, data_dir, "model_store"), LIVE_BUCKET)
    return backtest(load(spark, data_dir, "actual_values"), models)


def lstm_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-minute forecasts using the LSTM model active at forecast time."""
    lstm_models = filter_usable_models(
        load(spark, data_dir, "lstm_models"), LIVE_BUCKET, kind=LSTM
    )
    scores = backtest(load(spark, data_dir, "actual_values"), lstm_models, LSTM)
    return scores.withColumnRenamed("model_id", "network_id")
