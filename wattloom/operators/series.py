"""Splits series of any length into the bounded-length arrays that the models take as input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import collect_in_order, integer_divide
from wattloom.functions.csv_text import CsvLayout
from wattloom.functions.schedule import RETRAIN_HOURS, is_trigger, slot_version
from wattloom.functions.times import MINUTE, floor_to_minute, truncate_timestamp
from wattloom.models.arrays import LAGS
from wattloom.operators.cleaning import deduplicate_per_second
from wattloom.operators.decoding import good_lines
from wattloom.operators.filters import measured
from wattloom.operators.ordering import (
    SeriesOrder,
    top_n_per_key,
    position,
    series_length,
)
from wattloom.schemas import SENSOR_KEYS, TIME, VALUE

CHUNK_ROWS = 2048
TRAINING_ROWS = 600
COUNT_BATCH_ROWS = 60
TRAIN, TEST = "train", "test"


def number_history_rows(actuals: DataFrame) -> DataFrame:
    """Return each sensor's non-null actuals with ``row_no``, in time order, and ``n_rows``."""
    history = measured(actuals).select("actual_id", *SENSOR_KEYS, TIME, VALUE)
    order = SeriesOrder(history, SENSOR_KEYS, [TIME, "actual_id"])
    return order.scan(history, row_no=position(), n_rows=series_length())


def number_valid_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's valid lines with ``row_no`` and ``n_rows``, counting only valid lines."""
    order = SeriesOrder(lines, ["device"], ["line_no"])
    return order.scan(
        good_lines(lines, layout), row_no=position(), n_rows=series_length()
    )


def count_batch_no(batch_size: int = COUNT_BATCH_ROWS) -> Column:
    """Return the 1-based batch number of ``row_no`` for batches of ``batch_size`` rows."""
    return integer_divide(F.col("row_no") - 1, batch_size) + 1


def half() -> Column:
    """Label a numbered row as train if it is in the first half of its series, otherwise test."""
    return F.when(F.col("row_no") <= integer_divide("n_rows", 2), TRAIN).otherwise(TEST)


def get_latest_rows(df: DataFrame, n: int, id_col: str = "actual_id") -> DataFrame:
    """Return the latest ``n`` rows per sensor, ranked by ``recency`` (1 is the most recent)."""
    return top_n_per_key(df, SENSOR_KEYS, [F.desc(TIME), F.desc(id_col)], n, "recency")


def collect_latest_values(actuals: DataFrame, n: int) -> DataFrame:
    """Collect each sensor's latest non-null ``values`` and ``times`` into arrays, oldest first."""
    rows = collect_in_order(F.struct(VALUE, TIME), -F.col("recency"))
    return (
        get_latest_rows(measured(actuals), n)
        .groupBy(*SENSOR_KEYS)
        .agg(
            rows[VALUE].alias("values"),
            rows[TIME].alias("times"),
            F.max("actual_id").alias("last_position"),
        )
    )


def get_complete_minutes(actuals: DataFrame) -> DataFrame:
    """Return the 60 ``values`` of each stored minute that has a value for every second."""
    return (
        deduplicate_per_second(measured(actuals), "actual_id", [VALUE])
        .groupBy(*SENSOR_KEYS, truncate_timestamp(TIME, MINUTE).alias("minute_start"))
        .agg(
            collect_in_order(VALUE, TIME).alias("values"),
            F.max("actual_id").alias("last_position"),
        )
        .where(F.size("values") == MINUTE)
    )


def assign_chunks(numbered: DataFrame, overlap: int) -> DataFrame:
    """Add ``chunk_no`` and duplicate the last ``overlap`` rows of each chunk into the next.

    The duplicates, flagged ``is_overlap``, keep every row's look-back within its own chunk.
    """
    if not 0 <= overlap <= CHUNK_ROWS:
        raise ValueError(f"a look-back must be 0 to {CHUNK_ROWS} rows, not {overlap}")
    index = F.col("row_no") - 1
    primary_chunk = integer_divide(index, CHUNK_ROWS)
    last_chunk = integer_divide(index + overlap, CHUNK_ROWS)
    chunked = numbered.withColumn(
        "chunk_no", F.explode(F.sequence(primary_chunk, last_chunk))
    )
    return chunked.withColumn("is_overlap", F.col("chunk_no") != primary_chunk)


def pack_chunks(
    numbered: DataFrame, keys: Sequence[str], overlap: int, *columns: str
) -> DataFrame:
    """Collect each chunk's ``values`` and ``columns`` into arrays starting at ``first_row_no``."""
    rows = collect_in_order(F.struct(VALUE, *columns), "row_no")
    return (
        assign_chunks(numbered, overlap)
        .groupBy(*keys, "chunk_no")
        .agg(rows.alias("rows"), F.min("row_no").alias("first_row_no"))
        .select(
            *keys,
            "first_row_no",
            F.col("rows")[VALUE].alias("values"),
            *(F.col("rows")[name].alias(name) for name in columns),
        )
    )


def pack_lag_chunks(
    numbered: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Pack series into arrays that contain every lag-60 sample exactly once.

    Each value is shuffled about once, compared with 61 times when using one row per sample.
    """
    return pack_chunks(numbered, keys, LAGS, *columns).where(F.size("values") > LAGS)


def pack_train_test_chunks(
    actuals: DataFrame, min_rows: int, *columns: str
) -> DataFrame:
    """Apply :func:`pack_lag_chunks` to each ``half`` of histories with at least ``min_rows``."""
    labeled = (
        number_history_rows(actuals)
        .where(F.col("n_rows") >= min_rows)
        .withColumn("half", half())
    )
    return pack_lag_chunks(labeled, [*SENSOR_KEYS, "half"], *columns)


def get_histories_at_triggers(
    actuals: DataFrame, hours: Sequence[int] = RETRAIN_HOURS
) -> DataFrame:
    """Return the ``model_version`` and latest values at the end of each stored trigger minute."""
    numbered = number_history_rows(actuals).withColumn(
        "minutes", floor_to_minute(F.unix_seconds(TIME))
    )
    chunks = pack_chunks(numbered, SENSOR_KEYS, TRAINING_ROWS - 1, "minutes")
    minute = F.col("minute")
    prefix_length = F.col("index") + 1
    is_last_in_chunk = ~F.get("minutes", prefix_length).eqNullSafe(minute)
    is_overlap = (F.col("first_row_no") > 1) & (prefix_length < TRAINING_ROWS)
    history_length = F.least(prefix_length, F.lit(TRAINING_ROWS))
    values = F.slice("values", prefix_length - history_length + 1, history_length)
    # A minute spanning several chunks yields one history per chunk; only the last is complete.
    return (
        chunks.select("*", F.posexplode("minutes").alias("index", "minute"))
        .where(is_trigger(minute, hours) & is_last_in_chunk & ~is_overlap)
        .groupBy(
            *SENSOR_KEYS,
            slot_version(minute).alias("model_version"),
            F.timestamp_seconds(minute + MINUTE).alias("slot_end"),
        )
        .agg(F.max_by(values, "first_row_no").alias("values"))
    )
