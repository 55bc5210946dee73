"""Base classes for streaming jobs: configuration, checkpoints and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.filesystem import FileSystem
from wattloom.operators.filters import filter_by_devices
from wattloom.session import (
    COMPACT_PARQUET,
    cached,
    new_scratch_path,
    create_single_row_df,
    run_concurrently,
    staged,
)
from wattloom.sinks.table import Table
from wattloom.sources.tables import stream_topic
from wattloom.streaming.state import KeyedStateStore

END_OF_INPUT = "end_of_input"


@dataclass(frozen=True)
class StreamConfig:
    """Input, output and trigger settings for a streaming job.

    ``source`` is a topic: a directory to which Parquet files are added in log order. ``work``
    holds the checkpoint and the job's state. Reusing it resumes the job; if it is unset, the job
    gets a new directory. ``sink`` and ``quarantine`` default to subdirectories of ``work``.
    """

    source: str
    sink: str | None = None
    quarantine: str | None = None
    work: str | None = None
    devices: Sequence[str] | None = None
    interval_ms: int | None = None
    files_per_batch: int | None = None


class MicroBatch:
    """The input rows and queued writes of one trigger.

    Every write carries the batch's tag, and state is read as of the start of the batch. This makes
    retries idempotent: a retried batch computes the same rows and applies only the writes that are
    still missing.
    """

    def __init__(
        self, df: DataFrame, query_id: str, batch_id: int, resources: ExitStack
    ):
        self.rows, self.number = df, batch_id
        # Batch ids are unique only within a checkpoint, and the query id has the same lifetime.
        self.tag = f"{query_id}.{batch_id}"
        self.writes: list[Callable[[], None]] = []
        self._resources = resources

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the batch completes."""
        return self._resources.enter_context(cached(df))

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame until the batch completes, truncating its lineage."""
        return self._resources.enter_context(staged(df, **COMPACT_PARQUET))

    def keys_of(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return distinct keys, staged so Spark knows their size and can broadcast a small set."""
        return self.stage(df.select(*keys).distinct())

    def state(
        self, store: KeyedStateStore, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the state from previous batches, optionally limited to the keys in ``keys_df``."""
        if keys_df is None or self.number == 0:
            return store.read(self.number)
        return store.read(self.number, self.keys_of(keys_df, store.keys))

    def keep(self, store: KeyedStateStore, df: DataFrame) -> None:
        """Queue a state update for the changed keys. Every batch must do so for every store."""
        self.writes.append(partial(store.write, df, self.number))

    def write(self, operation: Callable[..., None], *args) -> None:
        """Queue a table operation such as ``table.append``; a batch's writes run concurrently."""
        self.writes.append(partial(operation, *args, tag=self.tag))


class StreamJob(ABC):
    """A streaming job that processes micro-batches with the same operators as the batch plans."""

    default_interval_ms = 5000

    def __init__(self, spark: SparkSession, config: StreamConfig):
        self.spark = spark
        self.config = config
        self.work = config.work or new_scratch_path(spark, type(self).__name__)
        self.sink_path = config.sink or f"{self.work}/sink"
        self.quarantine_path = config.quarantine or f"{self.work}/quarantine"
        self.checkpoint = f"{self.work}/checkpoint"

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame. Override to read from a broker instead of a directory."""

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Queue the writes for one micro-batch."""

    def on_fresh_start(self) -> None:
        """Prepare the output tables; not called when the job resumes from a checkpoint."""

    def start(self) -> StreamingQuery:
        """Process the source on a processing-time trigger until the returned query is stopped."""
        interval_ms = self.config.interval_ms or self.default_interval_ms
        return self._start(processingTime=f"{interval_ms} milliseconds")

    def run(self) -> Self:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()
        return self

    def finish(self) -> Self:
        """Process all available data as the end of the input, flushing any buffered rows."""
        return self.run()

    def topic(self, schema: str, device_column: str = "device") -> DataFrame:
        """Stream the configured source, filtered to the configured devices."""
        df = stream_topic(
            self.spark, self.config.source, schema, self.config.files_per_batch
        )
        return filter_by_devices(df, self.config.devices, device_column)

    def own_table(self, name: str, schema: str) -> Table:
        """Return a report table in the job's work directory."""
        return Table(self.spark, f"{self.work}/{name}", schema)

    def own_state(
        self, name: str, schema: str, keys: Sequence[str] = ()
    ) -> KeyedStateStore:
        return KeyedStateStore(self.spark, f"{self.work}/state/{name}", schema, keys)

    def _stream(self) -> DataFrame:
        return self.source()

    def _start(self, **trigger_options) -> StreamingQuery:
        if not FileSystem(self.spark, self.checkpoint).names(
            f"{self.checkpoint}/offsets"
        ):
            self.on_fresh_start()
        writer = self._stream().writeStream.foreachBatch(self._run_batch)
        return writer.trigger(**trigger_options).start(
            checkpointLocation=self.checkpoint
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with ExitStack() as resources:
            batch = MicroBatch(batch_df, query_id, batch_id, resources)
            self.process(batch)
            run_concurrently(self.spark, *batch.writes)


class SignalledJob(StreamJob):
    """A job that buffers rows until it receives a control signal, such as end of input.

    Signals are written to a small, separate topic that is read alongside the source. A signal
    therefore triggers a micro-batch, and a retried batch sees the same signals.
    """

    def signal(self, name: str) -> None:
        self.own_table("signals", "signal string").append(
            create_single_row_df(self.spark, signal=F.lit(name))
        )

    def finish(self) -> Self:
        # The signal must not be processed before pending rows, so drain a rate-limited source first.
        # Without a limit, a single batch reads both the signal and all rows.
        if self.config.files_per_batch:
            self.run()
        self.signal(END_OF_INPUT)
        return self.run()

    def take_signals(self, batch: MicroBatch) -> set[str | None]:
        """Remove and return the batch's signals. The set includes None if there are data rows."""
        df = batch.cache(batch.rows)
        batch.rows = df.where(F.col("signal").isNull()).drop("signal")
        return {name for (name,) in df.select("signal").distinct().collect()}

    def _stream(self) -> DataFrame:
        path = f"{self.work}/signals"
        FileSystem(self.spark, path).make_folder(path)
        signals = stream_topic(self.spark, path, "signal string")
        return self.source().unionByName(signals, allowMissingColumns=True)
