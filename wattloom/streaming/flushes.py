"""Coordinator ingestion: flush a sensor's readings once it has been idle for a second."""

from contextlib import suppress
from functools import partial
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.times import floor_to_minute
from wattloom.operators.cleaning import clean_minutes
from wattloom.operators.filters import drop_null_keys
from wattloom.operators.joins import join_lookup
from wattloom.operators.ordering import repartition_by_key
from wattloom.operators.windows import IDLE_GAP_MS, with_burst_start
from wattloom.schemas import READINGS_SCHEMA, SENSOR_KEYS, TIME, VALUE
from wattloom.sinks.stores import (
    actuals_table,
    append_minutes,
    create_devices_df,
    reset_devices,
)
from wattloom.sources.tables import read_table, table_path
from wattloom.streaming.job import END_OF_INPUT, MicroBatch, SignalledJob, StreamConfig

FLUSH_KEYS = (*SENSOR_KEYS, "first_ms")
BUFFER_KEYS = (*SENSOR_KEYS, "is_cut_off")
IDLE_SIGNAL = "silence"


class CoordinatorFlush(SignalledJob):
    """Buffers typed readings, which arrive in ``arrival_ms`` order, and appends each flush.

    While messages keep arriving, a sensor's idle time is measured using the topic's arrival times,
    so a replay produces the same flushes as a live run. A continuously running job also flushes
    when the whole topic is idle for ``gap_ms`` of wall-clock time. :meth:`finish` flushes everything.
    """

    default_interval_ms = 500

    def __init__(
        self, spark: SparkSession, config: StreamConfig, gap_ms: int = IDLE_GAP_MS
    ):
        super().__init__(spark, config)
        self.gap_ms = gap_ms
        self.actuals = actuals_table(spark, self.sink_path)
        self.buffers = self.own_state("buffers", f"{READINGS_SCHEMA}, first_ms bigint")
        self._batches_with_readings = 0

    def source(self) -> DataFrame:
        return drop_null_keys(self.topic(READINGS_SCHEMA))

    def on_fresh_start(self) -> None:
        reset_devices(self.actuals, self.devices())

    def devices(self) -> DataFrame:
        if self.config.devices is None:
            return read_table(self.spark, self.config.source, READINGS_SCHEMA)
        return create_devices_df(self.spark, self.config.devices)

    def start(self) -> StreamingQuery:
        query = super().start()
        Thread(target=self._signal_silences, args=[query], daemon=True).start()
        return query

    def process(self, batch: MicroBatch) -> None:
        batch.write(
            append_minutes, self.actuals, batch.stage(self.flushed_minutes(batch))
        )

    def flushed_minutes(self, batch: MicroBatch) -> DataFrame:
        """Return the earliest minute of each completed burst, cleaned as of its last arrival.

        A flush is stored as a single minute, so its readings for later minutes are dropped.
        """
        signals = self.take_signals(batch)
        buffered = batch.state(self.buffers)
        self._batches_with_readings += None in signals
        readings = batch.rows.withColumn("is_cut_off", F.lit(False)).unionByName(
            buffered.drop("first_ms").withColumn(
                "is_cut_off", F.lit(IDLE_SIGNAL in signals)
            )
        )
        is_complete = F.lit(True)
        if END_OF_INPUT not in signals:
            (max_arrival_ms,) = readings.select(F.max("arrival_ms")).first()
            is_complete = F.col("is_closed") | (
                F.lit(max_arrival_ms) - F.col("flush_ms") > self.gap_ms
            )

        partitioned = repartition_by_key(
            readings.where(F.col("device").isNotNull()), SENSOR_KEYS
        )
        bursts = partitioned.each(
            self._with_flush, partial(self._with_hot_flush, batch)
        )
        batch.keep(self.buffers, bursts.where(~is_complete).union())
        flushed_readings = bursts.where(
            is_complete & (floor_to_minute(TIME) == F.col("window_start"))
        )
        return clean_minutes(flushed_readings, clock="flush_ms", keys=FLUSH_KEYS)

    def _with_flush(self, readings: DataFrame) -> DataFrame:
        """Add flush metadata to each reading, computed within its sensor's partition."""
        arrival_ms = F.col("arrival_ms")
        arrival_window = Window.partitionBy(*BUFFER_KEYS).orderBy(arrival_ms)
        idle_ms = arrival_ms - F.lag(arrival_ms).over(arrival_window)
        running_window = arrival_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        flush_window = Window.partitionBy(*FLUSH_KEYS)
        return (
            readings.withColumn(
                "first_ms",
                F.when(idle_ms.isNull() | (idle_ms > self.gap_ms), arrival_ms),
            )
            .withColumn("first_ms", F.max("first_ms").over(running_window))
            .withColumns(
                {
                    name: agg.over(flush_window)
                    for name, agg in _flush_aggregates().items()
                }
            )
        )

    def _with_hot_flush(self, batch: MicroBatch, readings: DataFrame) -> DataFrame:
        """Add flush metadata for skewed sensors, keeping even one burst spread across tasks."""
        bursts = batch.cache(
            with_burst_start(readings, BUFFER_KEYS, self.gap_ms, batch.stage)
        )
        aggregates = (agg.alias(name) for name, agg in _flush_aggregates().items())
        return join_lookup(
            bursts,
            batch.stage(bursts.groupBy(*FLUSH_KEYS).agg(*aggregates)),
            FLUSH_KEYS,
        )

    def _signal_silences(self, query: StreamingQuery) -> None:
        """Send one idle signal each time the stream catches up and gets no readings for ``gap_ms``."""
        last_signalled_count = None
        # Query failures are reported to the caller awaiting the query.
        with suppress(StreamingQueryException):
            while query.isActive:
                query.processAllAvailable()
                batch_count = self._batches_with_readings
                query.awaitTermination(max(self.gap_ms, 1) / 1000)
                query.processAllAvailable()
                if (
                    query.isActive
                    and last_signalled_count
                    != batch_count
                    == self._batches_with_readings
                ):
                    self.signal(IDLE_SIGNAL)
                    last_signalled_count = batch_count


def _flush_aggregates() -> dict[str, Column]:
    return {
        "flush_ms": F.max("arrival_ms"),
        "window_start": F.min(floor_to_minute(TIME)),
        "is_closed": F.bool_and("is_cut_off"),
    }


def coordinator_flush_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned minute per sensor burst, where a one-second idle gap ends a burst."""
    job = CoordinatorFlush(
        spark, StreamConfig(table_path(data_dir, "readings"))
    ).finish()
    flush_ms = F.col("cleaned_ms").alias("flush_ms")
    return job.actuals.read().select(
        *SENSOR_KEYS, flush_ms, TIME, VALUE, "message_delay"
    )
