"""Reports on arrival patterns: late data, out-of-order readings, bursts and idle sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import floor_to_multiple, integer_divide
from wattloom.functions.times import MINUTE, floor_to_minute
from wattloom.operators.filters import measured, drop_null_keys
from wattloom.operators.ordering import SeriesOrder, min_before, position, running_sum
from wattloom.operators.series import COUNT_BATCH_ROWS, count_batch_no
from wattloom.operators.user_functions import LookBack, apply_per_minute
from wattloom.operators.windows import (
    compute_arrival_bounds,
    is_late,
    with_burst_start,
    with_watermark,
)
from wattloom.schemas import SENSOR_KEYS, TIME, VALUE
from wattloom.session import materialize
from wattloom.sources.tables import load

ALLOWANCES = (0, 10, 60, 120, 180)
IDLE_AFTER_MS = 60_000


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late readings dropped by the window job, with their lateness in seconds."""
    late_rows = with_watermark(drop_null_keys(load(spark, data_dir, "readings"))).where(
        is_late()
    )
    seconds_late = (F.col("watermark") - F.col("window_end")).alias("seconds_late")
    return late_rows.select(
        "arrival_seq",
        *SENSOR_KEYS,
        TIME,
        VALUE,
        "window_end",
        "watermark",
        seconds_late,
    )


def lateness_tolerance_sweep(
    spark: SparkSession, data_dir: str, lateness_thresholds: Sequence[int] = ALLOWANCES
) -> DataFrame:
    """Count the readings each device would drop at each allowed-lateness threshold."""
    threshold_counts = [
        F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            F.count("*").alias("n_readings"),
            F.count_if(is_late(seconds)).alias("n_late"),
        )
        for seconds in lateness_thresholds
    ]
    return (
        with_watermark(drop_null_keys(load(spark, data_dir, "readings")))
        .groupBy("device")
        .agg(F.array(*threshold_counts).alias("losses"))
        .select("device", F.inline("losses"))
        .withColumn("late_share", F.col("n_late") / F.col("n_readings"))
    )


def clock_jump_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated readings that advanced a device's watermark and count the resulting drops.

    A future-dated reading closes every earlier one-minute window, so subsequent readings are
    dropped as late until event time catches up with the watermark.
    """
    watermarked = with_watermark(drop_null_keys(load(spark, data_dir, "readings")))
    seconds_ahead = F.col(TIME) - integer_divide("arrival_ms", 1000)
    advances_watermark = F.coalesce(F.col(TIME) > F.col("watermark"), F.lit(True))
    jump_seq = F.when(advances_watermark, F.col("arrival_seq"))
    # Group by the updated watermark, which a clock jump shares with the readings it makes late.
    return (
        watermarked.where(is_late() | (advances_watermark & (seconds_ahead >= MINUTE)))
        .groupBy("device", F.greatest(TIME, "watermark").alias("reached"))
        .agg(
            F.min(jump_seq).alias("arrival_seq"),
            F.min_by("sensor_id", jump_seq).alias("sensor_id"),
            F.min_by(seconds_ahead, jump_seq).alias("seconds_ahead"),
            F.count_if(is_late()).alias("n_lost"),
        )
        .where(F.col("arrival_seq").isNotNull())
        .select(
            "arrival_seq",
            *SENSOR_KEYS,
            F.col("reached").alias(TIME),
            "seconds_ahead",
            "n_lost",
        )
    )


def window_arrival_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each minute's first and last event times by arrival order with its min and max."""
    return compute_arrival_bounds(drop_null_keys(load(spark, data_dir, "readings")))


def idle_gap_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch readings by a one-second idle timeout and count those past each batch's first minute."""
    readings = drop_null_keys(load(spark, data_dir, "readings"))
    batch_keys = ["device", "first_ms"]
    # Count each reading once by minute and once by sensor, so both counts are partially
    # aggregated before the shuffle regardless of how many sensors and readings a batch has.
    group_key = F.when(F.col("by_minute"), floor_to_minute(TIME)).otherwise(
        F.col("sensor_id")
    )
    group_counts = (
        with_burst_start(readings, ["device"])
        .withColumn("by_minute", F.explode(F.lit([True, False])))
        .withColumn("cell", group_key)
        .groupBy(*batch_keys, "by_minute", "cell")
        .agg(F.count("*").alias("n"), F.max("arrival_ms").alias("last_ms"))
    )
    minute = F.when(F.col("by_minute"), F.col("cell"))
    n_readings = F.sum(F.when(F.col("by_minute"), F.col("n")))
    return group_counts.groupBy(*batch_keys).agg(
        F.max("last_ms").alias("last_ms"),
        n_readings.alias("n_readings"),
        F.count_if(~F.col("by_minute")).alias("n_sensors"),
        F.min(minute).alias("first_minute"),
        (n_readings - F.min_by("n", minute)).alias("n_outside"),
    )


def count_window_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each 60-row count window deviates from one full minute of a single sensor."""
    readings = load(spark, data_dir, "readings")
    numbered = SeriesOrder(readings, ["device"], ["arrival_seq"]).scan(
        readings, row_no=position()
    )
    batches = numbered.groupBy("device", count_batch_no().alias("batch_no")).agg(
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
        F.size(F.collect_set("sensor_id")).cast("bigint").alias("n_sensors"),
        F.size(F.collect_set(TIME)).cast("bigint").alias("n_seconds"),
        (F.max(TIME) - F.min(TIME)).alias("span_seconds"),
        F.avg(VALUE).alias("mean_value"),
        F.count("*").alias("size"),
    )
    return batches.where(F.col("size") == COUNT_BATCH_ROWS).drop("size")


def idle_source_periods(
    spark: SparkSession, data_dir: str, idle_after_ms: int = IDLE_AFTER_MS
) -> DataFrame:
    """Find when each device exceeds the idle timeout (default one minute) and when it resumes."""
    readings = load(spark, data_dir, "readings")
    # An idle gap cannot fit in a timeout-wide bucket, so only first and last arrivals matter.
    time_bucket = (-floor_to_multiple("arrival_ms", idle_after_ms)).alias(
        "newest_first"
    )
    arrival_bounds = F.min("arrival_ms").alias("first_ms"), F.max("arrival_ms").alias(
        "last_seen_ms"
    )
    buckets = materialize(readings.groupBy("device", time_bucket).agg(*arrival_bounds))
    order = SeriesOrder(buckets, ["device"], ["newest_first"])
    max_arrival_ms = buckets.select(F.max("last_seen_ms")).scalar()
    return (
        order.scan(buckets, resumed_ms=min_before("first_ms"))
        .withColumn("idle_from_ms", F.col("last_seen_ms") + idle_after_ms)
        .withColumn(
            "idle_ms", F.coalesce("resumed_ms", max_arrival_ms) - F.col("idle_from_ms")
        )
        .where(F.col("idle_ms") > 0)
        .select("device", "last_seen_ms", "idle_from_ms", "resumed_ms", "idle_ms")
    )


def running_sum_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count and sum of values per sensor, in arrival order."""
    readings = load(spark, data_dir, "readings").where(F.col("sensor_id").isNotNull())
    totals = SeriesOrder(readings, SENSOR_KEYS, ["arrival_seq"]).scan(
        readings,
        running_count=running_sum(F.col(VALUE).isNotNull().cast("int")),
        running_sum=running_sum(F.zeroifnull(VALUE)),
    )
    return totals.select("arrival_seq", *SENSOR_KEYS, "running_count", "running_sum")


def custom_window_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor-minute's mean and largest absolute change with user-supplied functions."""
    largest_jump = LookBack(
        lambda lag: F.abs(F.col(VALUE) - lag(VALUE, 1)), summarize=F.max
    )
    return apply_per_minute(
        measured(load(spark, data_dir, "readings")),
        aggregates={"n_readings": F.count(VALUE), "mean_value": F.avg(VALUE)},
        functions={"largest_jump": largest_jump},
    )
