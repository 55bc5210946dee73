"""Training feature tables: latest actuals, scaled train/test splits and lagged samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.scaling import min_max_scale, scaler
from wattloom.models.arrays import LAGS
from wattloom.operators.filters import filter_by_devices, drop_null_keys
from wattloom.operators.joins import join_lookup
from wattloom.operators.series import (
    TRAIN,
    TRAINING_ROWS,
    half,
    pack_lag_chunks,
    get_latest_rows,
    number_history_rows,
)
from wattloom.schemas import SENSOR_KEYS, TIME, VALUE
from wattloom.session import new_scratch_path
from wattloom.sinks.stores import scalers_table
from wattloom.sources.tables import load


def get_latest_actuals(
    actuals: DataFrame, devices: Sequence[str] | None = None
) -> DataFrame:
    """Return each sensor's retraining rows, numbered oldest first, with forecast inputs flagged."""
    latest_actuals = get_latest_rows(
        drop_null_keys(filter_by_devices(actuals, devices)), TRAINING_ROWS
    )
    n_rows = F.max("recency").over(Window.partitionBy(*SENSOR_KEYS))
    return latest_actuals.select(
        *SENSOR_KEYS,
        (n_rows - F.col("recency") + 1).alias("row_no"),
        "actual_id",
        TIME,
        VALUE,
        (F.col("recency") <= LAGS).alias("in_last_60"),
    )


def scale_train_test(actuals: DataFrame, scalers_path: str) -> DataFrame:
    """Fit and save a scaler on the training half of each sensor's history, then scale both halves."""
    split_history = number_history_rows(actuals).withColumn("half", half())
    scalers = scalers_table(actuals.sparkSession, scalers_path)
    scalers.replace(
        split_history.where(F.col("half") == TRAIN)
        .groupBy(*SENSOR_KEYS)
        .agg(scaler(F.min(VALUE), F.max(VALUE)).alias("scaler"))
    )
    return join_lookup(split_history, scalers.read(), SENSOR_KEYS).select(
        "actual_id",
        *SENSOR_KEYS,
        "row_no",
        "half",
        "scaler.*",
        min_max_scale(VALUE, "scaler").alias("scaled_value"),
    )


def latest_600_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest 600 actuals, numbered in time order, with the latest 60 flagged."""
    return get_latest_actuals(load(spark, data_dir, "actual_values"))


def split_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor's history into train/test halves and scale both by the training range."""
    return scale_train_test(
        load(spark, data_dir, "actual_values"), new_scratch_path(spark, "scalers")
    )


def lag_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples of 60 lag features and a next-value target from each sensor's full history."""
    history = number_history_rows(load(spark, data_dir, "actual_values"))
    target_index = F.col("target_index")
    start_index = target_index - LAGS
    return (
        pack_lag_chunks(history, SENSOR_KEYS, "actual_id", TIME)
        .withColumn(
            "target_index", F.explode(F.sequence(F.lit(LAGS), F.size("values") - 1))
        )
        .select(
            F.col("actual_id")[target_index].alias("actual_id"),
            *SENSOR_KEYS,
            (F.col("first_row_no") + start_index).alias("sample_no"),
            F.col(TIME)[target_index].alias(TIME),
            F.slice("values", start_index + 1, LAGS).alias("lags"),
            F.col("values")[target_index].alias("target"),
        )
    )
