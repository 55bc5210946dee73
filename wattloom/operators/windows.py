"""One-minute event-time windows with per-device watermarks, and gap-based session windows.

Spark's built-in watermark is global to a stream and advances only between micro-batches. One meter
whose clock jumps ahead would make every other meter's readings late, and which rows are dropped
would depend on micro-batch boundaries. Here each device has its own watermark, which is updated
with every reading.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import floor_to_multiple
from wattloom.functions.times import MINUTE, floor_to_minute
from wattloom.operators.cleaning import by_minute
from wattloom.operators.joins import join_lookup
from wattloom.operators.ordering import (
    SeriesOrder,
    Split,
    max_before,
    min_before,
    running_max,
)
from wattloom.schemas import SENSOR_KEYS, TIME
from wattloom.session import materialize

RELEASED, OPEN, LATE = "released", "open", "late"
IDLE_GAP_MS = 1000


def with_window_status(
    readings: DataFrame,
    position: str = "arrival_seq",
    allowed_seconds: int = 0,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Classify readings, which must have non-null keys, as released, in an open window, or late.

    A device's window is closed by the first reading, from any of its sensors, whose event time is
    at least ``allowed_seconds`` past the window end. Adds ``window_start``, ``status`` and
    ``closed_ms``, the arrival time of the closing reading.
    """
    return repartition_with_window_status(
        readings, position, allowed_seconds, materialize_fn
    ).union()


def repartition_with_window_status(
    readings: DataFrame,
    position: str = "arrival_seq",
    allowed_seconds: int = 0,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> Split:
    """Like :func:`with_window_status`, but keep the readings partitioned by device and minute.

    Readings are never sorted by arrival, since only the first arrival per device and minute is
    needed. That much smaller table is reused, so it is materialized with ``materialize_fn``.
    """
    if allowed_seconds < 0:
        raise ValueError(f"the allowed disorder cannot be negative: {allowed_seconds}")
    readings = readings.withColumn("window_start", floor_to_minute(TIME))

    # A reading closes all windows before the one containing its event time minus allowed lateness.
    watermark_minute = floor_to_minute(F.col(TIME) - allowed_seconds)
    minute = F.explode(F.array_distinct(F.array("window_start", watermark_minute)))
    watermark_position = F.when(F.col("minute") == watermark_minute, F.col(position))
    minutes = materialize_fn(
        readings.withColumn("minute", minute if allowed_seconds else watermark_minute)
        .groupBy("device", "minute")
        .agg(
            F.min(watermark_position).alias("position"),
            F.min_by("arrival_ms", watermark_position).alias("ms"),
        )
        .withColumn("newest_first", -F.col("minute"))
    )
    first_arrival = F.when(F.col("position").isNotNull(), F.struct("position", "ms"))
    close_events = (
        SeriesOrder(minutes, ["device"], ["newest_first"])
        .scan(minutes, _closer=min_before(first_arrival))
        .select("device", F.col("minute").alias("window_start"), "_closer")
    )
    status = (
        F.when(F.col("_closer").isNull(), OPEN)
        .when(F.col(position) < F.col("_closer.position"), RELEASED)
        .otherwise(LATE)
    )
    join_keys = ["device", "window_start"]
    status_cols = status.alias("status"), F.col("_closer.ms").alias("closed_ms")
    split = by_minute(readings, ["device"])
    copartitioned = close_events.repartition(split.n_tasks, *join_keys).hint(
        "shuffle_hash"
    )
    joined = split.each(
        lambda df: df.join(copartitioned, join_keys),
        lambda df: join_lookup(df, close_events, join_keys),
    )
    return joined.each(lambda df: df.select(*readings.columns, *status_cols))


def with_watermark(readings: DataFrame) -> DataFrame:
    """Add ``watermark``, the device's max event time over earlier arrivals, and ``window_end``."""
    order = SeriesOrder(readings, ["device"], ["arrival_seq"])
    watermarked = order.scan(readings, watermark=max_before(TIME))
    return watermarked.withColumn("window_end", floor_to_minute(TIME) + MINUTE)


def is_late(allowed_seconds: int = 0) -> Column:
    """Check whether a row from :func:`with_watermark` arrived after its window closed."""
    return F.col("watermark") >= F.col("window_end") + allowed_seconds


def compute_arrival_bounds(readings: DataFrame) -> DataFrame:
    """Return the first-arrived, last-arrived, min and max event times per sensor and minute."""
    return readings.groupBy(
        *SENSOR_KEYS, floor_to_minute(TIME).alias("window_start")
    ).agg(
        F.count("*").alias("n_readings"),
        F.min_by(TIME, "arrival_seq").alias("first_arrived"),
        F.max_by(TIME, "arrival_seq").alias("last_arrived"),
        F.min(TIME).alias("min_timestamp"),
        F.max(TIME).alias("max_timestamp"),
    )


def with_burst_start(
    readings: DataFrame,
    keys: Sequence[str],
    gap_ms: int = IDLE_GAP_MS,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Sessionize readings into bursts and add ``first_ms``, the burst's first arrival time.

    A key's burst ends after an idle gap longer than ``gap_ms``. Unlike ``session_window``, this
    does not send all rows of a hot key to one task. With hot keys, arrivals are grouped into time
    buckets of ``gap_ms``. No bucket can contain such a gap, so bursts are derived from each
    bucket's first and last arrival times, which are materialized with ``materialize_fn``.
    """
    order = SeriesOrder(readings, keys, ["arrival_ms", "arrival_seq"])
    if not order.has_hot_keys:
        return _with_first_arrival(readings, order, "arrival_ms", "arrival_ms", gap_ms)

    readings = readings.withColumn(
        "_stretch", floor_to_multiple("arrival_ms", max(gap_ms, 1))
    )
    bucket_keys = [*keys, "_stretch"]
    bounds = F.min("arrival_ms").alias("from_ms"), F.max("arrival_ms").alias("to_ms")
    time_buckets = materialize_fn(readings.groupBy(*bucket_keys).agg(*bounds))
    order = SeriesOrder(time_buckets, keys, ["_stretch"])
    bursts = _with_first_arrival(time_buckets, order, "from_ms", "to_ms", gap_ms)
    return join_lookup(
        readings, materialize_fn(bursts.select(*bucket_keys, "first_ms")), bucket_keys
    ).drop("_stretch")


def _with_first_arrival(
    intervals: DataFrame, order: SeriesOrder, start_col: str, end_col: str, gap_ms: int
) -> DataFrame:
    is_burst_start = F.coalesce(
        F.col(start_col) - F.col("_previous_ms") > gap_ms, F.lit(True)
    )
    return order.scan_in_steps(
        intervals,
        {"_previous_ms": max_before(end_col)},
        {"first_ms": running_max(F.when(is_burst_start, F.col(start_col)))},
    ).drop("_previous_ms")
