"""Serving tables that are updated incrementally as readings arrive, with no limit on lateness."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import floor_to_multiple
from wattloom.functions.times import HOUR
from wattloom.operators.cleaning import deduplicate_per_second
from wattloom.operators.filters import measured, drop_null_keys
from wattloom.operators.joins import join_lookup
from wattloom.operators.series import get_latest_rows
from wattloom.schemas import READINGS_SCHEMA, SENSOR_KEYS, TIME, VALUE
from wattloom.sinks.stores import period_partition_spec, device_table
from wattloom.sinks.table import Table
from wattloom.sources.tables import table_path
from wattloom.streaming.job import MicroBatch, StreamConfig, StreamJob
from wattloom.streaming.state import BATCH, BatchFolders, get_compaction_interval

LATEST_SECONDS_SCHEMA = """
    device string, sensor_id bigint, recency int, sensor_timestamp bigint, arrival_seq bigint,
    sensor_energy_value double
"""
WINDOW_MEANS_SCHEMA = """
    device string, sensor_id bigint, window_start bigint, first_timestamp bigint,
    n_readings bigint, mean_value double, value_sum double, first_seq bigint
"""
WINDOW_KEYS = (*SENSOR_KEYS, "window_start")


class ServingJob(StreamJob):
    """Base job that maintains one current row per key in its sink.

    Each batch writes only its own updates. They are merged into the sink every
    ``spark.wattloom.batchesPerFold`` batches and at the end of a run; :meth:`current` merges
    pending updates on read.
    """

    schema: str
    table: Table

    def __init__(self, spark: SparkSession, config: StreamConfig):
        super().__init__(spark, config)
        self.revisions = BatchFolders(spark, f"{self.work}/revisions", self.schema)

    @abstractmethod
    def revise(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's candidate rows to upsert into the sink."""

    @abstractmethod
    def choose(self, candidates: DataFrame) -> DataFrame:
        """Select the current rows from stored and updated rows, which may contain duplicates."""

    def process(self, batch: MicroBatch) -> None:
        pending_batch_ids = self.revisions.since_mark(batch.number)
        if should_merge := len(pending_batch_ids) >= get_compaction_interval(
            self.spark
        ):
            self._merge(pending_batch_ids)
        batch.writes.append(
            partial(
                self.revisions.write, self.revise(batch), batch.number, should_merge
            )
        )

    def run(self) -> Self:
        super().run()
        self._merge(self.revisions.since_mark())
        return self

    def current(self) -> DataFrame:
        return self.choose(
            self.table.read().union(self._revised(self.revisions.since_mark()))
        )

    def _revised(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.revisions.read(batch_ids).drop(BATCH)

    def _merge(self, batch_ids: Sequence[int]) -> None:
        self.table.merge(
            self._revised(batch_ids),
            lambda stored, updates: self.choose(stored.union(updates)),
        )


class LatestSeconds(ServingJob):
    """Maintains each sensor's latest per-second readings so dashboards avoid a full history scan."""

    schema = LATEST_SECONDS_SCHEMA

    def __init__(self, spark: SparkSession, config: StreamConfig, count: int = 10):
        super().__init__(spark, config)
        self.count = count
        self.table = device_table(spark, self.sink_path, LATEST_SECONDS_SCHEMA)

    def source(self) -> DataFrame:
        return drop_null_keys(self.topic(READINGS_SCHEMA)).select(
            *SENSOR_KEYS, TIME, "arrival_seq", VALUE
        )

    def revise(self, batch: MicroBatch) -> DataFrame:
        return self.choose(batch.rows)

    def choose(self, candidates: DataFrame) -> DataFrame:
        deduplicated = deduplicate_per_second(candidates, "arrival_seq", [VALUE])
        return get_latest_rows(deduplicated, self.count, "arrival_seq").select(
            *self.table.schema.names
        )


class WindowMeans(ServingJob):
    """Maintains a running mean per sensor and tumbling event-time window.

    Late data can update any window at any time, so streaming state could never be evicted. Instead,
    the sink is partitioned by hour and stores running sums that each batch adds to.
    """

    schema = WINDOW_MEANS_SCHEMA

    def __init__(
        self, spark: SparkSession, config: StreamConfig, window_seconds: int = 5
    ):
        super().__init__(spark, config)
        self.window_seconds = window_seconds
        partition_spec = period_partition_spec(F.col("window_start"), HOUR)
        self.table = Table(
            spark, self.sink_path, WINDOW_MEANS_SCHEMA, WINDOW_KEYS, partition_spec
        )

    def source(self) -> DataFrame:
        return measured(self.topic(READINGS_SCHEMA)).select(
            *SENSOR_KEYS,
            floor_to_multiple(TIME, self.window_seconds).alias("window_start"),
            F.col(TIME).alias("first_timestamp"),
            F.lit(1).alias("n_readings"),
            F.col(VALUE).alias("value_sum"),
            F.col("arrival_seq").alias("first_seq"),
        )

    def revise(self, batch: MicroBatch) -> DataFrame:
        partial_aggs = batch.rows
        if batch.number:
            affected_windows = batch.keys_of(batch.rows, WINDOW_KEYS)
            pending_updates = self._revised(self.revisions.since_mark(batch.number))
            stored = self.table.read_around(affected_windows)
            existing_aggs = join_lookup(
                stored.union(pending_updates), affected_windows, WINDOW_KEYS, "semi"
            )
            partial_aggs = partial_aggs.unionByName(
                self.choose(existing_aggs).drop("mean_value")
            )
        sums = partial_aggs.groupBy(*WINDOW_KEYS).agg(
            F.min_by("first_timestamp", "first_seq").alias("first_timestamp"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("value_sum").alias("value_sum"),
            F.min("first_seq").alias("first_seq"),
        )
        return sums.withColumn("mean_value", F.col("value_sum") / F.col("n_readings"))

    def choose(self, candidates: DataFrame) -> DataFrame:
        value_columns = [name for name in candidates.columns if name not in WINDOW_KEYS]
        agg_exprs = (F.max_by(name, "n_readings").alias(name) for name in value_columns)
        return candidates.groupBy(*WINDOW_KEYS).agg(*agg_exprs)


def dashboard_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of each sensor's ten latest per-second readings."""
    return (
        LatestSeconds(spark, StreamConfig(table_path(data_dir, "readings")))
        .run()
        .table.read()
    )


def five_second_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's five-second means, including late-arriving readings."""
    job = WindowMeans(spark, StreamConfig(table_path(data_dir, "readings"))).run()
    return job.table.read().drop("value_sum", "first_seq")
