"""End-to-end streaming job that turns device files into actuals, models and forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import collect_in_order
from wattloom.functions.csv_text import DEVICE_CSV
from wattloom.functions.names import table_name
from wattloom.functions.schedule import (
    INITIAL_VERSION,
    RETRAIN_HOURS,
    is_trigger,
    slot_version,
)
from wattloom.functions.times import MINUTE, add_seconds
from wattloom.operators.cleaning import minute_values
from wattloom.operators.joins import join_lookup
from wattloom.operators.model_kinds import MODEL_KINDS
from wattloom.operators.model_lookup import LIVE_BUCKET, get_initial_device_models
from wattloom.operators.numbering import (
    DEVICE_NUMBERS,
    log_position,
    number_new_devices,
)
from wattloom.operators.ordering import (
    SeriesOrder,
    top_n_per_key,
    position,
    series_length,
)
from wattloom.operators.series import TRAINING_ROWS
from wattloom.operators.training import MIN_ROWS
from wattloom.plans.publishing import MS_PER_MESSAGE
from wattloom.schemas import CREATION_TIME, PREDICTION, SENSOR_KEYS, TIME, VALUE
from wattloom.sinks.stores import (
    DEVICE_VERSION_KEYS,
    actuals_table,
    append_minutes,
    with_upload_metadata,
    create_devices_df,
    forecasts_table,
    reset_devices,
)
from wattloom.sinks.table import Table
from wattloom.sources.tables import table_path
from wattloom.streaming.coordinator import RetrainedModels
from wattloom.streaming.csv_feed import CsvJob
from wattloom.streaming.job import END_OF_INPUT, MicroBatch, SignalledJob, StreamConfig
from wattloom.streaming.minutes import (
    OpenWindows,
    append_forecasts,
    build_forecast_inputs,
)

RECENT_MINUTES_SCHEMA = (
    "device string, sensor_id bigint, window_start bigint, values array<double>"
)
PENDING_LINES_SCHEMA = """
    device string, lines array<struct<
        line_no: bigint, sensor_id: bigint, sensor_energy_value: double, sensor_timestamp: bigint>>
"""
_LINE_COLUMNS = ("line_no", "sensor_id", VALUE, TIME)


class DeviceRun(CsvJob, SignalledJob):
    """Replays device files: closes and cleans minute windows, retrains on schedule and forecasts.

    Writes the sink tables ``actuals``, ``forecasts``, ``models`` and ``devices``. The first time a
    run sees a device, it deletes the device's actuals and forecasts. Lines are buffered until 600
    valid ones have arrived or the input ends (at end of file for a CSV file, on :meth:`finish` for
    a topic). They are then used to train the initial model and passed downstream. A device whose
    input ends with too few lines to train on is recorded in ``skipped``; its lines stay buffered.
    """

    layout = DEVICE_CSV

    def __init__(
        self,
        spark: SparkSession,
        config: StreamConfig,
        kind: str = "linear",
        retrain_hours: Sequence[int] = RETRAIN_HOURS,
    ):
        super().__init__(spark, config)
        self.kind = MODEL_KINDS[kind]
        self.hours = retrain_hours
        self.actuals = actuals_table(spark, f"{self.sink_path}/actuals")
        self.forecasts = forecasts_table(spark, f"{self.sink_path}/forecasts")
        self.numbers = Table(spark, f"{self.sink_path}/devices", DEVICE_NUMBERS)
        self.retrained = RetrainedModels(self, self.kind)
        self.models = self.retrained.store
        self.skipped = self.own_table("skipped", "device string, n_rows bigint")
        self.windows = OpenWindows(self)
        self.pending = self.own_state("pending", PENDING_LINES_SCHEMA, ["device"])
        self.begun = self.own_state(
            "begun", f"{self.kind.schema}, device_no bigint", ["device"]
        )
        self.recent = self.own_state(
            "recent_minutes", RECENT_MINUTES_SCHEMA, SENSOR_KEYS
        )

    def on_fresh_start(self) -> None:
        if self.config.devices is not None:
            self._empty(create_devices_df(self.spark, self.config.devices))

    def process(self, batch: MicroBatch) -> None:
        lines, initialized_devices = self._admit(batch)
        # The replay clock advances one second for each line of a file.
        replay_time_ms = F.col("line_no") * MS_PER_MESSAGE
        readings = join_lookup(
            lines, initialized_devices.select("device", "device_no"), ["device"]
        ).withColumns(
            {
                "arrival_seq": log_position("line_no"),
                "arrival_ms": replay_time_ms,
                CREATION_TIME: replay_time_ms,
            }
        )
        minutes = self.windows.release_cleaned(batch, readings)
        batch.write(append_minutes, self.actuals, minutes)

        histories = self._histories_at_triggers(batch, minutes)
        retrained_models = self.retrained.retrain(batch, histories, minutes)
        initial_models = get_initial_device_models(
            initialized_devices, LIVE_BUCKET, self.kind
        ).withColumnRenamed("model", "initial")
        inputs = join_lookup(
            build_forecast_inputs(minutes, retrained_models, self.kind),
            initial_models,
            ["device"],
        )
        inputs = batch.cache(inputs.withColumn("model", F.coalesce("model", "initial")))
        batch.write(append_forecasts, self.forecasts, inputs, self.kind)

    def _admit(self, batch: MicroBatch) -> tuple[DataFrame, DataFrame]:
        """Return the new and buffered valid lines, and the initialized subset of their devices."""
        has_end_signal = END_OF_INPUT in self.take_signals(batch)
        raw_lines = self.lines(batch)
        has_ended = F.lit(has_end_signal or raw_lines is not batch.rows)
        pending = batch.state(self.pending, None if has_end_signal else raw_lines)
        lines = self.good_lines(batch, raw_lines).select("device", *_LINE_COLUMNS)
        lines = lines.unionByName(pending.select("device", F.inline("lines")))
        devices = batch.keys_of(
            raw_lines.select("device").union(pending.select("device")), ["device"]
        )

        uninitialized = devices.join(
            self.begun.read(batch.number, devices), "device", "anti"
        )
        training_sets = batch.stage(
            uninitialized.join(
                _collect_training_lines(lines, uninitialized), "device", "left"
            )
        )
        n_rows = F.zeroifnull(F.array_size("lines"))
        is_ready = (n_rows == TRAINING_ROWS) | (has_ended & (n_rows >= MIN_ROWS))
        batch.keep(
            self.pending,
            training_sets.withColumn("lines", F.when(~is_ready, F.col("lines"))),
        )
        skipped_devices = training_sets.where(has_ended & ~is_ready).withColumn(
            "n_rows", n_rows
        )
        batch.write(self.skipped.append, skipped_devices)
        # The batch has no output until this state is written, so these steps are safe to retry.
        if not self.begun.folders.has(batch.number):
            self._empty_newcomers(batch, devices.join(pending, "device", "anti"))
            self.begun.write(
                self._begin(batch, training_sets.where(is_ready)), batch.number
            )
        return lines, batch.cache(self.begun.read(batch.number + 1, devices))

    def _empty(self, devices: DataFrame) -> None:
        reset_devices(self.actuals, devices)
        reset_devices(self.forecasts, devices)

    def _empty_newcomers(self, batch: MicroBatch, devices: DataFrame) -> None:
        if (
            not (self.actuals.has_rows() or self.forecasts.has_rows())
            or devices.isEmpty()
        ):
            return
        # Preserve rows that this run stored for a device whose name differs only in case.
        table_names = batch.keys_of(_table_names(devices), ["device"])
        seen_names = _table_names(batch.state(self.pending)).join(
            table_names, "device", "semi"
        )
        self._empty(batch.stage(table_names.join(seen_names, "device", "anti")))

    def _begin(self, batch: MicroBatch, training_sets: DataFrame) -> DataFrame:
        """Assign device numbers, then train and publish the devices' initial models."""
        if training_sets.isEmpty():
            return self.begun.read(before=0)
        self.numbers.append(number_new_devices(training_sets, self.numbers.read()))

        series = training_sets.select(
            "device",
            F.lit(INITIAL_VERSION).alias("model_version"),
            F.col("lines")[VALUE].alias("values"),
            F.array_distinct("lines.sensor_id").alias("sensor_ids"),
        )
        fitted_models = self.kind.fit(series).withColumn(
            "sensor_id", F.explode("sensor_ids")
        )
        sensor_models = batch.stage(with_upload_metadata(fitted_models, LIVE_BUCKET))
        self.models.upsert(sensor_models, DEVICE_VERSION_KEYS)
        device_models = sensor_models.where(
            F.col("sensor_id") == F.array_min("sensor_ids")
        )
        return device_models.join(self.numbers.read(), "device")

    def _histories_at_triggers(
        self, batch: MicroBatch, minutes: DataFrame
    ) -> DataFrame:
        """Return the sensor's last ten stored minutes of values for each new retraining trigger."""
        new_minutes = minutes.select(
            *SENSOR_KEYS,
            "window_start",
            minute_values().alias("values"),
            is_trigger("window_start", self.hours).alias("is_due"),
        )
        history = new_minutes.unionByName(
            batch.state(self.recent, minutes), allowMissingColumns=True
        )
        order = SeriesOrder(history, SENSOR_KEYS, ["window_start"])
        numbered = batch.cache(
            order.scan(history, row_no=position(), n_rows=series_length())
        )
        row_no = F.col("row_no")
        lookback = TRAINING_ROWS // MINUTE - 1
        batch.keep(self.recent, numbered.where(row_no > F.col("n_rows") - lookback))

        lookback_keys = numbered.where("is_due").select(
            *SENSOR_KEYS,
            slot_version("window_start").alias("model_version"),
            F.timestamp_seconds(F.col("window_start") + MINUTE).alias("trained_at"),
            F.explode(F.sequence(row_no - lookback, row_no)).alias("row_no"),
        )
        return (
            lookback_keys.join(numbered, [*SENSOR_KEYS, "row_no"])
            .groupBy(*SENSOR_KEYS, "model_version", "trained_at")
            .agg(F.flatten(collect_in_order("values", "row_no")).alias("values"))
        )


def _collect_training_lines(lines: DataFrame, devices: DataFrame) -> DataFrame:
    """Collect the first ``TRAINING_ROWS`` valid lines for each of the given devices."""
    device_lines = join_lookup(lines, devices, ["device"], "semi")
    training_lines = top_n_per_key(
        device_lines, ["device"], ["line_no"], TRAINING_ROWS, "row_no"
    )
    return training_lines.groupBy("device").agg(
        collect_in_order(F.struct(*_LINE_COLUMNS), "row_no").alias("lines")
    )


def _table_names(devices: DataFrame) -> DataFrame:
    return devices.select(table_name("device").alias("device"))


def run_devices(
    spark: SparkSession,
    csv_path: str,
    devices: Sequence[str] | None = None,
    output: str | None = None,
    work: str | None = None,
    kind: str = "linear",
    finish: bool = False,
) -> DeviceRun:
    """Run the pipeline over the files of the given devices, or all devices by default.

    With ``work`` the run is resumable, so a topic is only treated as ended if ``finish`` is set.
    """
    job = DeviceRun(
        spark, StreamConfig(csv_path, sink=output, work=work, devices=devices), kind
    )
    return job.finish() if finish or work is None else job.run()


def device_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return each second's actual with its one-minute-ahead forecast."""
    job = run_devices(spark, table_path(data_dir, "device_csv_lines"))
    forecasts = job.forecasts.read().withColumn(TIME, add_seconds(TIME, -MINUTE))
    return (
        job.actuals.read()
        .join(forecasts, [*SENSOR_KEYS, TIME])
        .select(
            *SENSOR_KEYS,
            TIME,
            F.col(VALUE).alias("actual"),
            "model_version",
            F.col(PREDICTION).alias("prediction"),
        )
    )
