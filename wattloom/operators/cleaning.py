"""Deduplicates readings and resamples each minute to 60 one-second values.

The latest reading for each second is kept, even if its value is null, and missing values are
imputed with the minute's mean. Pre-partitioned readings are cleaned within their partition. All
others are deduplicated with partial aggregation before the shuffle, so skew from a high-frequency
sensor or a stuck clock cannot overload a task, and a minute has at most 60 entries.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName
from wattloom.functions.times import MINUTE, floor_to_minute
from wattloom.operators.ordering import Split, repartition_by_key
from wattloom.schemas import CREATION_TIME, SENSOR_KEYS, TIME, VALUE

# Number of low bits in a stored row's id that distinguish the 60 rows of a minute.
ROW_BITS = 6


def deduplicate_per_second(
    df: DataFrame,
    position: str,
    columns: Sequence[str],
    *aggregates: Column,
    keys: Sequence[str] = SENSOR_KEYS,
) -> DataFrame:
    """Return the highest ``position`` and that row's ``columns`` for each key and second."""
    latest_values = (F.max_by(name, position).alias(name) for name in columns)
    return df.groupBy(*keys, TIME).agg(
        F.max(position).alias(position), *latest_values, *aggregates
    )


def by_minute(
    df: DataFrame, keys: Sequence[str] = SENSOR_KEYS, seconds: ColumnOrName = TIME
) -> Split:
    """Repartition keyed, timestamped rows by key and minute, which is added as ``window_start``."""
    return repartition_by_key(
        df.withColumn("window_start", floor_to_minute(seconds)), [*keys, "window_start"]
    )


def clean_minutes(
    readings: DataFrame | Split,
    position: str = "arrival_seq",
    clock: str = "arrival_ms",
    keys: Sequence[str] = SENSOR_KEYS,
) -> DataFrame:
    """Aggregate keyed, timestamped readings into one row per key and minute.

    ``cleaned_ms`` is the maximum ``clock`` among the minute's readings. Read the result with
    :func:`to_actuals` or :func:`minute_values`. Values that overflow a double are treated as null.
    Pre-partitioned readings (a ``Split``) already have ``window_start`` and are not shuffled again.
    """
    clean = partial(
        _aggregate_minutes,
        position=position,
        clock=clock,
        minute=[*keys, "window_start"],
    )
    if isinstance(readings, Split):
        return readings.each(partial(clean, gathered=True), clean).union()
    return clean(readings.withColumn("window_start", floor_to_minute(TIME)))


def _aggregate_minutes(
    readings: DataFrame,
    position: str,
    clock: str,
    minute: Sequence[str],
    gathered: bool = False,
) -> DataFrame:
    readings = readings.withColumn(
        VALUE, F.when(F.abs(VALUE) < float("inf"), F.col(VALUE))
    )
    deduplicated = deduplicate_per_second(
        readings,
        position,
        [VALUE, CREATION_TIME],
        F.max(clock).alias("cleaned_ms"),
        keys=minute,
    )
    map_entry = F.struct(
        F.pmod(TIME, F.lit(MINUTE)).cast("int"), F.struct(VALUE, CREATION_TIME)
    )
    if not gathered:
        # A minute's rows are now spread across partitions, so partial aggregation would not help.
        # Repartition first, since plain rows shuffle faster than single-element lists.
        deduplicated = deduplicated.repartition(*minute)
    return deduplicated.groupBy(*minute).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("winners"),
        F.avg(VALUE).alias("mean_value"),
        F.sum(F.col(CREATION_TIME).cast("double")).alias("created_sum"),
        F.count(CREATION_TIME).alias("created_count"),
        F.max("cleaned_ms").alias("cleaned_ms"),
        F.max(position).alias("last_position"),
    )


def minute_values() -> Column:
    """Return a cleaned minute's 60 values as an array, imputing missing ones with the mean."""
    return F.transform(
        _second_offsets(),
        lambda second: F.coalesce(F.col("winners")[second][VALUE], "mean_value"),
    )


def to_actuals(cleaned_minutes: DataFrame) -> DataFrame:
    """Explode cleaned minutes into rows of the actuals table, with an ``is_observed`` flag."""
    # A sum of 60 epoch-millisecond timestamps is exact in a double, whereas their mean may not be.
    delay_sum = F.col("cleaned_ms").cast("double") * F.col("created_count") - F.col(
        "created_sum"
    )
    exploded = (
        cleaned_minutes.withColumn(
            "mean_delay", F.try_divide(delay_sum, "created_count")
        )
        .select("*", F.explode(_second_offsets()).alias("second"))
        .withColumn("winner", F.col("winners")[F.col("second")])
    )
    value = F.col("winner")[VALUE]
    created_ms = F.col("winner")[CREATION_TIME].cast("double")
    return exploded.select(
        row_id(F.col("last_position"), F.col("second")).alias("actual_id"),
        *SENSOR_KEYS,
        F.timestamp_seconds(F.col("window_start") + F.col("second")).alias(TIME),
        F.coalesce(value, "mean_value").alias(VALUE),
        F.coalesce(F.col("cleaned_ms") - created_ms, "mean_delay").alias(
            "message_delay"
        ),
        value.isNotNull().alias("is_observed"),
        "cleaned_ms",
    )


def row_id(position: Column, index: Column) -> Column:
    """Build an id for each of the 60 rows derived from one log position.

    Ids increase with the position, need no counter, and are deterministic across task retries.
    """
    return F.shiftleft(position.cast("bigint"), ROW_BITS).bitwiseOR(
        index.cast("bigint")
    )


def _second_offsets() -> Column:
    return F.sequence(F.lit(0), F.lit(MINUTE - 1))
