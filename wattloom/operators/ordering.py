"""Skew-tolerant running totals, row numbers and look-backs over series of any length.

A plain window sends all rows of a key to one task. Here, hot keys are first range-partitioned into
blocks of roughly equal size. Each block is scanned independently, then merged with the aggregate
of the preceding blocks. Every other key is a single block, so data without hot keys incurs one
sampling pass and then runs as a plain window.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from wattloom.functions.columns import ColumnOrName, as_column, evaluate_once
from wattloom.session import cached, get_parallelism, estimate_num_tasks

HOT_ROWS_SETTING = "spark.wattloom.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000
BLOCKS_PER_TASK = 4
MAX_BLOCKS = 8192
SAMPLES_PER_BLOCK = 20
SAMPLES_PER_HOT_KEY = 400
MIN_SAMPLE = 4000

BLOCK = "_block"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Scan:
    """A window aggregate from the start of a series to ``reach`` rows after the current row.

    The value should be a number, a timestamp or a small struct. For anything larger, use its ID.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    reach: int


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def running_sum(value: ColumnOrName) -> Scan:
    return Scan(as_column(value), F.sum, _add, Window.currentRow)


def running_max(value: ColumnOrName) -> Scan:
    return Scan(as_column(value), F.max, F.greatest, Window.currentRow)


def max_before(value: ColumnOrName) -> Scan:
    return Scan(as_column(value), F.max, F.greatest, -1)


def min_before(value: ColumnOrName) -> Scan:
    return Scan(as_column(value), F.min, F.least, -1)


def series_sum(value: ColumnOrName) -> Scan:
    return Scan(as_column(value), F.sum, F.coalesce, Window.unboundedFollowing)


def position() -> Scan:
    """Return a scan that computes the 1-based row number within each series."""
    return running_sum(F.lit(1))


def series_length() -> Scan:
    return series_sum(F.lit(1))


class SeriesOrder:
    """A per-key row ordering, with the block boundaries used to split hot keys.

    The constructor reads the key and order columns of ``df`` once to sample them. A key is hot if
    its estimated row count exceeds both ``spark.wattloom.hotKeyRows`` and a quarter of the average
    rows per task. The sample also determines ``n_tasks``, the task count for the input size.

    Boundaries only distribute the work and never affect results, so they may be sampled from a
    cheaper form of the data, such as unparsed lines. Key and order columns must be non-null
    numbers, timestamps or short strings.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._is_hot: Column | None = None
        self._cuts: list[Row] = []

        spark = df.sparkSession
        hot_key_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        sample, fraction, self.n_tasks = self._sample(df, hot_key_rows)
        max_blocks = _get_max_blocks(spark, self.n_tasks)
        threshold = max(hot_key_rows * fraction, len(sample) / max_blocks)
        key_counts = Counter(key for _, key in sample)
        if hot_keys := {key for key, count in key_counts.items() if count > threshold}:
            sort_keys = sorted(sort_key for sort_key, key in sample if key in hot_keys)
            self._cuts = sort_keys[
                :: math.ceil(max(threshold / 2, len(sort_keys) / max_blocks))
            ][1:]
            # The per-column predicates are pushed down to the scan to skip other keys' files.
            self._is_hot = F.xxhash64(*self.keys).isin(
                list({sort_key[0] for sort_key in sort_keys})
            )
            for name, values in zip(self.keys, zip(*hot_keys)):
                self._is_hot &= _to_literal_safe_column(df, name).isin(
                    list(set(values))
                )

    @property
    def has_hot_keys(self) -> bool:
        return self._is_hot is not None

    @property
    def is_hot(self) -> Column:
        return F.lit(False) if self._is_hot is None else self._is_hot

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column for each scan."""
        return self.scan_in_steps(df, scans)

    def scan_in_steps(self, df: DataFrame, *steps: dict[str, Scan]) -> DataFrame:
        """Run scans in sequence with a single shuffle. Each step may use earlier steps' columns."""
        df = self._with_block(df)
        for scans in steps:
            df = self._scan_blocks(df, scans)
        return df.drop(BLOCK)

    def _scan_blocks(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        block_keys = self.keys if self._is_hot is None else [*self.keys, BLOCK]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        scanned = df.withColumns(
            {
                name: scan.aggregate(scan.value).over(
                    block_window.rowsBetween(Window.unboundedPreceding, scan.reach)
                )
                for name, scan in scans.items()
            }
        )
        if self._is_hot is None:
            return scanned

        # Safe to broadcast: at most 2 * MAX_BLOCKS narrow rows, one for each hot key and boundary.
        carries = F.broadcast(self._carries(df.where(self._is_hot), scans))
        merged = {
            name: scan.merge(F.col("_carry")[name], F.col(name))
            for name, scan in scans.items()
        }
        return (
            scanned.join(carries, block_keys, "left")
            .withColumns(merged)
            .select(*scanned.columns)
        )

    def _carries(self, hot_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """For each block, aggregate the preceding blocks, or all blocks for whole-series scans."""
        block_totals = hot_df.groupBy(*self.keys, BLOCK).agg(
            *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
        )
        key_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        carries = []
        for name, scan in scans.items():
            frame_end = scan.reach if scan.reach == Window.unboundedFollowing else -1
            frame = key_window.rowsBetween(Window.unboundedPreceding, frame_end)
            carries.append(scan.aggregate(F.col(name)).over(frame).alias(name))
        return block_totals.select(
            *self.keys, BLOCK, F.struct(*carries).alias("_carry")
        )

    def _place(self, df: DataFrame) -> Column:
        """Build a global sort key: a struct of the key hash followed by the order columns."""
        parts = [
            F.xxhash64(*self.keys),
            *(_to_literal_safe_column(df, name) for name in self.order),
        ]
        return F.struct(
            *(part.alias(f"part{index}") for index, part in enumerate(parts))
        )

    def _sample(self, df: DataFrame, hot_key_rows: int) -> tuple[list[Row], float, int]:
        """Return a (sort key, key) sample sized for the blocks, its fraction and the task count."""
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / max(hot_key_rows, 1))
        key = F.struct(*(_to_literal_safe_column(df, name) for name in self.keys))
        sampled = df.select(self._place(df), key).sample(fraction, seed=0)
        with cached(sampled):
            n_sampled = sampled.count()
            n_tasks = estimate_num_tasks(df.sparkSession, round(n_sampled / fraction))
            target_size = max(
                SAMPLES_PER_BLOCK * _get_max_blocks(df.sparkSession, n_tasks),
                MIN_SAMPLE,
            )
            subsample_fraction = min(1.0, target_size / max(n_sampled, 1))
            sample = (
                sampled.sample(subsample_fraction, seed=1).collect()
                if n_sampled > hot_key_rows * fraction
                else []
            )
        return sample, fraction * subsample_fraction, n_tasks

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Assign hot-key rows to blocks by a binary search of the boundaries, within codegen."""
        df = df.withColumn(BLOCK, F.lit(0))
        if not self._cuts:
            return df
        df = df.withColumn("_place", F.when(self._is_hot, self._place(df)))
        boundaries_json = json.dumps([boundary.asDict() for boundary in self._cuts])
        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(df.schema["_place"].dataType)
        )
        for power in reversed(range(len(self._cuts).bit_length())):
            candidate = F.col(BLOCK) + 2**power
            reaches_boundary = F.col("_place") >= F.get(boundaries, candidate - 1)
            df = df.withColumn(
                BLOCK, F.when(reaches_boundary, candidate).otherwise(F.col(BLOCK))
            )
        # Without this barrier, Catalyst inlines the steps, tripling the expression size each time.
        other_cols = [name for name in df.columns if name not in ("_place", BLOCK)]
        return df.select(*other_cols, evaluate_once(F.col(BLOCK)))


@dataclass(frozen=True)
class Split:
    """A DataFrame split into regular keys and hot keys.

    Each key in ``gathered`` is co-located in one partition of bounded size, so windows, joins and
    aggregations on the key need no further shuffle. Keys in ``hot``, if any, are too large for that.
    """

    gathered: DataFrame
    hot: DataFrame | None
    n_tasks: int

    def each(
        self, transform: Transform, hot_transform: Transform | None = None
    ) -> "Split":
        """Apply ``transform`` to both parts, using ``hot_transform`` for hot keys if given."""
        hot_df = None if self.hot is None else (hot_transform or transform)(self.hot)
        return Split(transform(self.gathered), hot_df, self.n_tasks)

    def where(self, condition: Column) -> "Split":
        return self.each(lambda df: df.where(condition))

    def union(self) -> DataFrame:
        return (
            self.gathered if self.hot is None else self.gathered.unionByName(self.hot)
        )


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> Split:
    """Split off hot keys and repartition the rest by key, scaling partition count to the input."""
    order = SeriesOrder(df, keys, [])
    partitioned = df.where(~order.is_hot.eqNullSafe(True)).repartition(
        order.n_tasks, *keys
    )
    return Split(
        partitioned,
        df.where(order.is_hot) if order.has_hot_keys else None,
        order.n_tasks,
    )


def _get_max_blocks(spark: SparkSession, n_tasks: int) -> int:
    return min(BLOCKS_PER_TASK * max(get_parallelism(spark), n_tasks), MAX_BLOCKS)


def _to_literal_safe_column(df: DataFrame, name: str) -> Column:
    """Return the column in a form that can be collected and reused as a literal losslessly."""
    return (
        F.unix_micros(name)
        if df.schema[name].dataType == TimestampType()
        else F.col(name)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in each task before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)
