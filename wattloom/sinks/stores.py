"""Tables shared across jobs: actuals, forecasts, models and quarantined records."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.filesystem import FileSystem
from wattloom.functions.columns import floor_to_multiple
from wattloom.functions.names import table_name
from wattloom.functions.times import MINUTE, now_ms
from wattloom.operators.cleaning import to_actuals
from wattloom.operators.model_kinds import LINEAR, ModelKind
from wattloom.schemas import (
    ACTUALS_SCHEMA,
    FORECASTS_SCHEMA,
    LINES_SCHEMA,
    SCALER_TYPE,
    SENSOR_KEYS,
    SENSOR_MESSAGES_SCHEMA,
    TIME,
)
from wattloom.session import COMPACT_PARQUET, create_single_row_df
from wattloom.sinks.table import Table

SHARDS_SETTING = "spark.wattloom.shards"
DEFAULT_SHARDS = 16

TRAINING_REPORT_SCHEMA = "n_rows bigint, train_rmse double, test_rmse double"
FORECAST_LINEAGE_SCHEMA = """
    input_position bigint, step int, bucket_name string, model_version string, model_id bigint
"""
REJECTED_LINES_SCHEMA = f"{LINES_SCHEMA}, reason string"
REJECTED_MESSAGES_SCHEMA = f"{SENSOR_MESSAGES_SCHEMA}, reason string"
SENSOR_VERSION_KEYS = ("bucket_name", *SENSOR_KEYS, "model_version")
DEVICE_VERSION_KEYS = ("bucket_name", "device", "model_version")


def device_partition_spec(spark: SparkSession, path: str) -> dict[str, Column]:
    """Return a partition spec that hashes each device to one of a fixed number of shards.

    One directory per device would overload the file system with millions of devices. New tables
    use ``spark.wattloom.shards`` shards and persist that count in their partition directory names.
    """
    match = re.match(r"shard_of_(\d+)=", FileSystem(spark, path).first_name(path))
    n_shards = int(
        match[1] if match else spark.conf.get(SHARDS_SETTING, str(DEFAULT_SHARDS))
    )
    return {
        f"shard_of_{n_shards}": F.pmod(
            F.xxhash64(table_name("device")), F.lit(n_shards)
        )
    }


def period_partition_spec(
    epoch_seconds: Column, period_seconds: int
) -> dict[str, Column]:
    """Return a time-based partition spec, so merging new rows does not rewrite historical data."""
    return {
        f"period_of_{period_seconds}s": floor_to_multiple(epoch_seconds, period_seconds)
    }


def device_table(
    spark: SparkSession, path: str, schema: str, sort_col: str = TIME
) -> Table:
    partitions = device_partition_spec(spark, path)
    return Table(
        spark,
        path,
        schema,
        [*SENSOR_KEYS, sort_col],
        partitions,
        write_options=COMPACT_PARQUET,
    )


def actuals_table(spark: SparkSession, path: str) -> Table:
    return device_table(spark, path, f"{ACTUALS_SCHEMA}, cleaned_ms bigint")


def append_minutes(actuals: Table, minutes: DataFrame, tag: str | None = None) -> None:
    """Append cleaned one-minute windows, exploding them into per-second rows after the shuffle.

    ``minutes`` is evaluated more than once, so it should be materialized.
    """
    ranged_df = actuals.arrange(
        minutes, MINUTE * minutes.count(), *SENSOR_KEYS, "window_start"
    )
    actuals.append_arranged(to_actuals(ranged_df), tag)


def forecasts_table(spark: SparkSession, path: str) -> Table:
    """Return the forecasts table, with lineage columns for the input log offset, step and model."""
    return device_table(spark, path, f"{FORECASTS_SCHEMA}, {FORECAST_LINEAGE_SCHEMA}")


def models_table(spark: SparkSession, path: str, kind: ModelKind = LINEAR) -> Table:
    return device_table(
        spark, path, f"{kind.schema}, {TRAINING_REPORT_SCHEMA}", "uploaded_at"
    )


def scalers_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, f"device string, sensor_id bigint, scaler {SCALER_TYPE}")


def with_upload_metadata(
    models_df: DataFrame, bucket: str, uploaded_at: Column | None = None
) -> DataFrame:
    """Add a bucket name, upload timestamp (now by default) and ID to trained models or networks."""
    uploaded_at = (
        F.timestamp_millis(F.lit(now_ms())) if uploaded_at is None else uploaded_at
    )
    uploads_df = models_df.withColumns(
        {"bucket_name": F.lit(bucket), "uploaded_at": uploaded_at}
    )
    upload_id = F.shiftrightunsigned(F.xxhash64(*SENSOR_VERSION_KEYS, "uploaded_at"), 1)
    return uploads_df.withColumns({"model_id": upload_id, "network_id": upload_id})


def create_devices_df(spark: SparkSession, devices: Sequence[str]) -> DataFrame:
    return create_single_row_df(
        spark, device=F.explode(F.lit(list(devices)).cast("array<string>"))
    )


def reset_devices(
    table: Table,
    devices_df: DataFrame,
    new_df: DataFrame | None = None,
    arranged: bool = False,
) -> None:
    """Delete the existing rows for the given devices and insert their new rows from ``new_df``.

    Device names are matched in lowercase, so names that differ only by case are reset together.
    Devices with no existing rows cause no file rewrites. Set ``arranged`` if ``new_df`` is already
    partitioned for writing.
    """
    table.replace_matching(
        [table_name("device")], devices_df.select("device"), new_df, arranged
    )
