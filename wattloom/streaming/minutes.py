"""Streaming jobs that emit, clean or forecast from each device's closed one-minute windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.json_text import deserialize_message, serialize_message
from wattloom.functions.names import SINK_SUFFIX, topic_name
from wattloom.functions.times import MINUTE
from wattloom.models.arrays import HORIZON
from wattloom.operators.cleaning import clean_minutes, minute_values
from wattloom.operators.decoding import (
    filter_accepted,
    decode_keyed_messages,
    clear_accepted_raw_text,
    filter_rejected,
)
from wattloom.operators.filters import drop_null_keys
from wattloom.operators.forecasting import forecast_rows, without_model
from wattloom.operators.joins import join_lookup
from wattloom.operators.model_kinds import MODEL_KINDS, ModelKind
from wattloom.operators.model_lookup import (
    LIVE_BUCKET,
    filter_usable_models,
    join_model_asof,
)
from wattloom.operators.ordering import Split
from wattloom.operators.windows import (
    OPEN,
    RELEASED,
    compute_arrival_bounds,
    repartition_with_window_status,
)
from wattloom.schemas import (
    PREDICTION,
    READINGS_SCHEMA,
    SENSOR_KEYS,
    SENSOR_MESSAGES_SCHEMA,
    SENSOR_RECORD,
    TIME,
    VALUE,
)
from wattloom.sinks.stores import (
    REJECTED_MESSAGES_SCHEMA,
    actuals_table,
    append_minutes,
    forecasts_table,
)
from wattloom.sinks.table import Table
from wattloom.sources.tables import read_table, table_path
from wattloom.streaming.job import MicroBatch, StreamConfig, StreamJob

SENSOR_MINUTES_SCHEMA = "device string, sensor_id bigint, window_start bigint"
WINDOW_LOG_SCHEMA = f"{SENSOR_MINUTES_SCHEMA}, n_readings bigint, first_arrived bigint, last_arrived bigint"
MIN_POSITION = -(2**63)


class OpenWindows:
    """Buffers readings across micro-batches until their one-minute window closes.

    The watermark does not need to be stored separately: a device's reading with the maximum event
    time cannot have closed its own window, so it is always in the buffer.
    """

    def __init__(self, job: StreamJob, allowed_seconds: int = 0):
        self.waiting = job.own_state("open_windows", READINGS_SCHEMA, ["device"])
        self.allowed_seconds = allowed_seconds

    def release(self, batch: MicroBatch, readings: DataFrame) -> DataFrame:
        """Buffer readings with non-null keys and return the readings of newly closed windows."""
        return self._close(batch, readings).union().drop("_position", "status")

    def release_cleaned(self, batch: MicroBatch, readings: DataFrame) -> DataFrame:
        """Like :meth:`release`, but clean and stage the closed windows before returning them."""
        return batch.stage(
            clean_minutes(self._close(batch, readings), clock="closed_ms")
        )

    def _close(self, batch: MicroBatch, readings: DataFrame) -> Split:
        buffered = batch.state(self.waiting, readings)
        # Buffered readings sort first, even ahead of a redelivered duplicate with its original offset.
        rows = readings.select(
            *buffered.columns, F.col("arrival_seq").alias("_position")
        )
        rows = rows.unionByName(buffered.withColumn("_position", F.lit(MIN_POSITION)))
        with_status = repartition_with_window_status(
            rows, "_position", self.allowed_seconds, batch.cache
        )
        batch.keep(self.waiting, with_status.where(F.col("status") == OPEN).union())
        return with_status.where(F.col("status") == RELEASED)


class MessageWindowJob(StreamJob):
    """Base job that groups raw JSON messages into one-minute windows and quarantines invalid messages."""

    def __init__(
        self, spark: SparkSession, config: StreamConfig, allowed_seconds: int = 0
    ):
        super().__init__(spark, config)
        self.quarantine = Table(spark, self.quarantine_path, REJECTED_MESSAGES_SCHEMA)
        self.windows = OpenWindows(self, allowed_seconds)

    def source(self) -> DataFrame:
        return clear_accepted_raw_text(
            decode_keyed_messages(self.topic(SENSOR_MESSAGES_SCHEMA)), "payload"
        )

    def released(self, batch: MicroBatch) -> DataFrame:
        return self.windows.release(batch, self.readings(batch))

    def readings(self, batch: MicroBatch) -> DataFrame:
        messages = batch.cache(batch.rows)
        batch.write(self.quarantine.append, filter_rejected(messages))
        return filter_accepted(messages).withColumnRenamed("message_id", "arrival_seq")


class MessageRelease(MessageWindowJob):
    """Buffers JSON messages until their window closes, then publishes them to the device's sink topic."""

    def __init__(
        self, spark: SparkSession, config: StreamConfig, allowed_seconds: int = 0
    ):
        super().__init__(spark, config, allowed_seconds)
        schema = f"{SENSOR_MESSAGES_SCHEMA}, topic string, window_start bigint"
        self.output = Table(spark, self.sink_path, schema, ["topic", "message_id"])
        self.window_log = self.own_table("window_log", WINDOW_LOG_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        readings = batch.cache(self.released(batch).distinct())
        messages = readings.withColumns(
            {
                "message_id": F.col("arrival_seq"),
                "arrival_ms": F.col("closed_ms"),
                "payload": serialize_message(*SENSOR_RECORD),
                "topic": topic_name("device", SINK_SUFFIX),
            }
        )
        batch.write(self.output.append, messages)
        batch.write(self.window_log.append, compute_arrival_bounds(readings))


class MessagesToActuals(MessageWindowJob):
    """Cleans each closed window of JSON messages and appends it to the actuals table."""

    def __init__(
        self, spark: SparkSession, config: StreamConfig, allowed_seconds: int = 0
    ):
        super().__init__(spark, config, allowed_seconds)
        self.actuals = actuals_table(spark, self.sink_path)

    def process(self, batch: MicroBatch) -> None:
        minutes = self.windows.release_cleaned(batch, self.readings(batch))
        batch.write(append_minutes, self.actuals, minutes)


class ReadingRelease(StreamJob):
    """Buffers typed readings until their window closes, with ``allowed_seconds`` of allowed lateness."""

    def __init__(
        self, spark: SparkSession, config: StreamConfig, allowed_seconds: int = 10
    ):
        super().__init__(spark, config)
        self.output = Table(
            spark, self.sink_path, f"{READINGS_SCHEMA}, window_start bigint"
        )
        self.windows = OpenWindows(self, allowed_seconds)

    def source(self) -> DataFrame:
        return drop_null_keys(self.topic(READINGS_SCHEMA))

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.output.append, self.windows.release(batch, batch.rows))


class MinuteForecast(StreamJob):
    """Stores each closed window and forecasts the next minute with the model active at window end.

    Writes the ``actuals`` and ``forecasts`` tables to the sink. Each micro-batch reloads the models
    for its sensors from the model store. Windows with no matching model are logged to ``no_model``.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: StreamConfig,
        models: str,
        bucket: str = LIVE_BUCKET,
        kind: str = "linear",
    ):
        super().__init__(spark, config)
        self.models_path = models
        self.bucket = bucket
        self.kind = MODEL_KINDS[kind]
        self.actuals = actuals_table(spark, f"{self.sink_path}/actuals")
        self.forecasts = forecasts_table(spark, f"{self.sink_path}/forecasts")
        self.no_model = self.own_table("no_model", SENSOR_MINUTES_SCHEMA)
        self.windows = OpenWindows(self)

    def source(self) -> DataFrame:
        return drop_null_keys(self.topic(READINGS_SCHEMA))

    def process(self, batch: MicroBatch) -> None:
        minutes = self.windows.release_cleaned(batch, batch.rows)
        model_store = read_table(self.spark, self.models_path, self.kind.schema)
        sensor_models = join_lookup(
            model_store, batch.keys_of(minutes, SENSOR_KEYS), SENSOR_KEYS, "semi"
        )
        models = batch.cache(
            filter_usable_models(sensor_models, self.bucket, kind=self.kind)
        )
        inputs = batch.cache(build_forecast_inputs(minutes, models, self.kind))
        batch.write(append_minutes, self.actuals, minutes)
        batch.write(append_forecasts, self.forecasts, inputs, self.kind)
        batch.write(self.no_model.append, without_model(inputs))


def build_forecast_inputs(
    minutes: DataFrame, models: DataFrame, kind: ModelKind
) -> DataFrame:
    """As-of join each cleaned window that has values to the ``model`` active at window end."""
    inputs = minutes.where(F.col("mean_value").isNotNull()).select(
        *SENSOR_KEYS, "window_start", "last_position", minute_values().alias("values")
    )
    window_end = F.timestamp_seconds(F.col("window_start") + MINUTE)
    return join_model_asof(inputs, models, window_end, kind.fields)


def append_forecasts(
    forecasts: Table, inputs: DataFrame, kind: ModelKind, tag: str | None = None
) -> None:
    """Append forecasts for cached :func:`build_forecast_inputs` rows, predicting in the write tasks."""
    partitioned = forecasts.arrange(
        inputs, HORIZON * inputs.count(), *SENSOR_KEYS, "window_start"
    )
    forecasts.append_arranged(forecast_rows(partitioned, kind), tag)


def minute_window_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time JSON messages of each closed window, read from the device sink topics."""
    job = MessageRelease(
        spark, StreamConfig(table_path(data_dir, "sensor_messages"))
    ).run()
    fields = deserialize_message("payload", SENSOR_RECORD)
    return job.output.read().select("message_id", "device", "window_start", fields)


def bounded_lateness_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of each closed window, with ten seconds of allowed lateness."""
    job = ReadingRelease(spark, StreamConfig(table_path(data_dir, "readings"))).run()
    return job.output.read().select(
        "arrival_seq", "device", "window_start", *SENSOR_RECORD
    )


def messages_to_actuals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actuals table from the raw JSON topic by cleaning and gap-filling closed windows."""
    job = MessagesToActuals(
        spark, StreamConfig(table_path(data_dir, "sensor_messages"))
    ).run()
    return job.actuals.read().select(*SENSOR_KEYS, TIME, VALUE, "message_delay")


def minute_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 60 seconds from each closed window, using the model active at window end."""
    config = StreamConfig(table_path(data_dir, "readings"))
    job = MinuteForecast(spark, config, table_path(data_dir, "model_store")).run()
    return job.forecasts.read().select(*SENSOR_KEYS, TIME, "model_id", PREDICTION)
