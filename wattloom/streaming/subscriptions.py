"""Named topic consumers with independent start positions and progress tracking."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import now_ms
from wattloom.schemas import READINGS_SCHEMA
from wattloom.session import new_scratch_path, create_single_row_df, run_concurrently
from wattloom.sinks.table import Table
from wattloom.sources.tables import table_path
from wattloom.streaming.job import MicroBatch, StreamConfig, StreamJob

EARLIEST, LATEST = "earliest", "latest"
RECEIPTS_SCHEMA = "device string, n_readings bigint, first_seq bigint, last_seq bigint"
# Default subscription start time for the built-in query: 2026-04-30 00:10:00 UTC.
SUBSCRIPTION_START_MS = 1_777_507_800_000


class Subscription(StreamJob):
    """Consumes typed readings and records the count and offset range received per device.

    With the ``latest`` position, it consumes readings that arrive at or after ``opened_ms`` (default:
    now). The start position is resolved on the first run and is not reapplied on restart.
    Subscriptions can share a configuration: each uses a subdirectory named after it in the work and
    sink directories. Override ``process`` to add custom processing.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: StreamConfig,
        name: str,
        position: str = LATEST,
        opened_ms: int | None = None,
    ):
        if position not in (EARLIEST, LATEST):
            raise ValueError(
                f"the position must be {EARLIEST!r} or {LATEST!r}, not {position!r}"
            )
        work_dir = config.work or new_scratch_path(spark, "subscriptions")
        sink_path = config.sink and f"{config.sink}/{name}"
        super().__init__(
            spark, replace(config, work=f"{work_dir}/{name}", sink=sink_path)
        )
        self.name = name
        self.position = position
        self.opened_ms = opened_ms
        self.opening = self.own_table("opening", "from_ms bigint")
        self.receipts = Table(spark, self.sink_path, RECEIPTS_SCHEMA)

    def on_fresh_start(self) -> None:
        opened_ms = now_ms() if self.opened_ms is None else self.opened_ms
        from_ms = F.lit(opened_ms if self.position == LATEST else None).cast("bigint")
        self.opening.append(create_single_row_df(self.spark, from_ms=from_ms), "opened")

    def source(self) -> DataFrame:
        readings = self.topic(READINGS_SCHEMA)
        (from_ms,) = self.opening.read().first()
        return (
            readings
            if from_ms is None
            else readings.where(F.col("arrival_ms") >= from_ms)
        )

    def process(self, batch: MicroBatch) -> None:
        batch_stats = batch.rows.groupBy("device").agg(
            F.count("*").alias("n_readings"),
            F.min("arrival_seq").alias("first_seq"),
            F.max("arrival_seq").alias("last_seq"),
        )
        batch.write(self.receipts.append, batch_stats)

    def progress(self) -> DataFrame:
        """Return the total reading count and the first and last offsets consumed per device."""
        return (
            self.receipts.read()
            .groupBy(F.lit(self.name).alias("subscription"), "device")
            .agg(
                F.sum("n_readings").alias("n_readings"),
                F.min("first_seq").alias("first_seq"),
                F.max("last_seq").alias("last_seq"),
            )
        )


def subscription_start_stream(
    spark: SparkSession, data_dir: str, opened_ms: int = SUBSCRIPTION_START_MS
) -> DataFrame:
    """Return the progress of two subscriptions started together at the earliest and latest positions."""
    config = StreamConfig(table_path(data_dir, "readings"))
    earliest = Subscription(spark, config, EARLIEST, EARLIEST, opened_ms)
    latest = Subscription(spark, config, LATEST, LATEST, opened_ms)
    run_concurrently(spark, earliest.run, latest.run)
    return earliest.progress().unionByName(latest.progress())
