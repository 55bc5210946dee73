"""Clean historical readings and maintain the stored actuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.names import table_name
from wattloom.functions.times import DAY, MINUTE, floor_to_minute
from wattloom.operators.cleaning import (
    by_minute,
    clean_minutes,
    deduplicate_per_second,
    to_actuals,
)
from wattloom.operators.filters import drop_null_keys
from wattloom.operators.ordering import SeriesOrder, Split
from wattloom.schemas import (
    ACTUALS_SCHEMA,
    CREATION_TIME,
    FORECASTS_SCHEMA,
    SENSOR_KEYS,
    TIME,
    VALUE,
)
from wattloom.session import (
    new_scratch_path,
    run_concurrently,
    staged,
    estimate_num_tasks,
)
from wattloom.sinks.stores import (
    device_partition_spec,
    period_partition_spec,
    device_table,
    reset_devices,
)
from wattloom.sinks.table import TASK_COLUMN, Table
from wattloom.sources.tables import load

MERGED_SECONDS_SCHEMA = """
    device string, sensor_id bigint, sensor_timestamp timestamp, sensor_energy_value double,
    merge_action string
"""
# During cleaning, each reading is held in two aggregation hash tables, which together use as much
# memory as this many rows in a sort.
ROWS_PER_READING = 3


def clean_history(
    readings: DataFrame | Split, keys: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Return actuals for every minute that has a reading, including late-arriving readings."""
    return to_actuals(clean_minutes(drop_null_keys(readings), keys=keys))


def clean_history_for_write(actuals: Table, readings: DataFrame) -> DataFrame:
    """Run :func:`clean_history` in the write tasks, so each reading is shuffled only once.

    Tasks are sized by both reading and minute counts, since even a sparse minute yields 60 rows.
    """
    rows = drop_null_keys(readings).withColumn("window_start", floor_to_minute(TIME))
    keys = [*SENSOR_KEYS, "window_start"]
    minute_hash = F.xxhash64(*keys)
    is_hot = SeriesOrder(rows, keys, []).is_hot.eqNullSafe(True)
    n_rows = ROWS_PER_READING * F.count("*") + MINUTE * F.approx_count_distinct(
        minute_hash
    )
    assigned, n_tasks = actuals.assign_tasks(rows, minute_hash, n_rows)
    repartitioned = assigned.where(~is_hot).repartitionById(n_tasks, TASK_COLUMN)
    # Include the task column in the grouping keys so Spark does not shuffle repartitioned rows again.
    return clean_history(
        Split(repartitioned, assigned.where(is_hot), n_tasks),
        [TASK_COLUMN, *SENSOR_KEYS],
    )


def should_preaggregate(readings: DataFrame) -> bool:
    """Return whether one shuffle of raw readings moves more rows than three of per-second aggregates."""
    n_seconds = MINUTE * F.approx_count_distinct(
        F.xxhash64(*SENSOR_KEYS, floor_to_minute(TIME))
    )
    return drop_null_keys(readings).select(F.count("*") > 3 * n_seconds).first()[0]


def merged_seconds_table(spark: SparkSession, path: str) -> Table:
    """Return a table with one row per sensor and second, partitioned by device shard and UTC day."""
    partitions = device_partition_spec(spark, path) | period_partition_spec(
        F.unix_seconds(TIME), DAY
    )
    return Table(spark, path, MERGED_SECONDS_SCHEMA, [*SENSOR_KEYS, TIME], partitions)


def upsert_readings(table: Table, readings: DataFrame) -> None:
    """Clean readings and upsert them by sensor and second, rewriting only the affected partitions."""
    actuals = clean_history(by_minute(drop_null_keys(readings)))
    changes = actuals.select(*SENSOR_KEYS, TIME, F.struct(VALUE).alias("change"))
    is_unchanged = F.col("change").isNull()
    merged_columns = {
        VALUE: F.when(is_unchanged, F.col(VALUE)).otherwise(F.col("change")[VALUE]),
        "merge_action": F.when(is_unchanged, F.col("merge_action"))
        .when(F.col("merge_action").isNull(), "inserted")
        .otherwise("updated"),
    }

    def merge_changes(target: DataFrame, source: DataFrame) -> DataFrame:
        keys = [*SENSOR_KEYS, TIME]
        n_rows = target.count() + source.count()
        n_tasks = estimate_num_tasks(table.spark, n_rows)
        merged = target.repartition(n_tasks, *keys).join(
            source.repartition(n_tasks, *keys), keys, "full"
        )
        return table.arrange(merged.withColumns(merged_columns), n_rows, *keys)

    with staged(changes) as staged_changes:
        table.merge(staged_changes, merge_changes, arranged=True)


def restart_devices(actuals: Table, forecasts: Table, readings: DataFrame) -> None:
    """Rebuild the actuals and clear the forecasts of every device in ``readings``.

    A device is reset even if it has no valid rows. Missing tables are created.
    """
    prepartitioned = not should_preaggregate(readings)
    history = (
        clean_history_for_write(actuals, readings)
        if prepartitioned
        else clean_history(readings)
    )
    # Stage the device list so Spark knows its size before deciding whether to shuffle the stored rows.
    with staged(readings.select("device").distinct()) as devices:
        run_concurrently(
            readings.sparkSession,
            lambda: reset_devices(actuals, devices, history, prepartitioned),
            lambda: reset_devices(forecasts, devices, forecasts.read().limit(0)),
        )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by sensor and second, keeping the last to arrive."""
    readings = drop_null_keys(load(spark, data_dir, "readings"))
    n_copies = F.count("*").alias("n_copies")
    return deduplicate_per_second(
        readings, "arrival_seq", [VALUE, CREATION_TIME], n_copies
    )


def gap_fill_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the full history to one-second intervals, filling gaps with the per-minute mean."""
    actuals = clean_history(load(spark, data_dir, "readings"))
    return actuals.select(*SENSOR_KEYS, TIME, VALUE, "message_delay", "is_observed")


def actuals_minute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored actuals, deduplicated per second, after upserting newly cleaned minutes."""
    table = merged_seconds_table(spark, new_scratch_path(spark, "merged_seconds"))
    actuals = drop_null_keys(load(spark, data_dir, "actual_values"))
    deduplicated = by_minute(actuals, seconds=F.unix_seconds(TIME)).each(
        lambda df: deduplicate_per_second(
            df, "actual_id", [VALUE], keys=[*SENSOR_KEYS, "window_start"]
        )
    )
    table.replace(deduplicated.union().withColumn("merge_action", F.lit("kept")))
    upsert_readings(table, load(spark, data_dir, "readings"))
    return table.read()


def device_restart_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset devices that have new readings, then summarize the actuals and forecasts per device."""
    scratch_dir = new_scratch_path(spark, "restart")
    actuals = device_table(spark, f"{scratch_dir}/actuals", ACTUALS_SCHEMA)
    forecasts = device_table(spark, f"{scratch_dir}/forecasts", FORECASTS_SCHEMA)
    run_concurrently(
        spark,
        lambda: actuals.append(load(spark, data_dir, "actual_values")),
        lambda: forecasts.append(load(spark, data_dir, "forecast_values")),
    )
    readings = load(spark, data_dir, "readings")
    restart_devices(actuals, forecasts, readings)

    combined = (
        readings.select("device", F.lit(True).alias("restarted"))
        .unionByName(actuals.read().select("device", "actual_id", VALUE), True)
        .unionByName(forecasts.read().select("device", "forecast_id"), True)
    )
    return combined.groupBy(table_name("device").alias("table_name")).agg(
        (F.count("restarted") > 0).alias("restarted"),
        F.count("actual_id").alias("n_actuals"),
        F.count("forecast_id").alias("n_forecasts"),
        F.sum(VALUE).alias("value_sum"),
    )
