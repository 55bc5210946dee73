"""Streaming coordinator pipeline: flush and store readings, retrain on schedule and forecast."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.schedule import (
    INITIAL_VERSION,
    RETRAIN_HOURS,
    is_trigger,
    slot_version,
)
from wattloom.functions.times import MINUTE
from wattloom.models.arrays import HORIZON, LAGS
from wattloom.operators.cleaning import minute_values
from wattloom.operators.forecasting import (
    spread_predictions,
    with_predictions,
    without_model,
)
from wattloom.operators.joins import join_lookup
from wattloom.operators.model_kinds import MODEL_KINDS, ModelKind
from wattloom.operators.model_lookup import (
    LIVE_BUCKET,
    get_current_models,
    filter_usable_models,
    join_model_asof,
)
from wattloom.operators.ordering import top_n_per_key
from wattloom.operators.recent import RECENT_VALUES_SCHEMA, with_latest_values
from wattloom.operators.windows import IDLE_GAP_MS
from wattloom.schemas import SENSOR_KEYS
from wattloom.session import COMPACT_PARQUET, estimate_num_tasks
from wattloom.sinks.stores import (
    SENSOR_VERSION_KEYS,
    actuals_table,
    append_minutes,
    with_upload_metadata,
    forecasts_table,
    models_table,
    reset_devices,
)
from wattloom.sinks.table import Table
from wattloom.sources.tables import read_table, table_path
from wattloom.streaming.flushes import CoordinatorFlush
from wattloom.streaming.job import MicroBatch, StreamConfig, StreamJob

FLUSHES_SCHEMA = "device string, sensor_id bigint, flush_ms bigint"
MIN_TIMESTAMP_MICROS = -(2**63)


class RetrainedModels:
    """Publishes a job's retrained models and keeps each sensor's latest model in state."""

    def __init__(self, job: StreamJob, kind: ModelKind):
        self.kind = kind
        self.store = models_table(job.spark, f"{job.sink_path}/models", kind)
        self.in_force = job.own_state("retrained_models", kind.schema, SENSOR_KEYS)

    def retrain(
        self, batch: MicroBatch, histories: DataFrame, sensors: DataFrame
    ) -> DataFrame:
        """Fit each history as of ``trained_at``; return the sensors' new and previous models."""
        new_models = batch.stage(
            with_upload_metadata(
                self.kind.fit(histories), LIVE_BUCKET, F.col("trained_at")
            )
        )
        batch.writes.append(partial(self._publish, new_models))
        batch.keep(self.in_force, self._latest(new_models, SENSOR_KEYS))
        previous_models = batch.state(self.in_force, sensors)
        return new_models.select(*previous_models.columns).unionByName(previous_models)

    def _publish(self, models: DataFrame) -> None:
        if not models.isEmpty():
            self.store.upsert(
                self._latest(models, SENSOR_VERSION_KEYS), SENSOR_VERSION_KEYS
            )

    @staticmethod
    def _latest(models: DataFrame, keys: Sequence[str]) -> DataFrame:
        return top_n_per_key(models, keys, [F.desc("uploaded_at")], 1, "recency")


class Coordinator(CoordinatorFlush):
    """Stores and forecasts from each flush that has a value, retraining at the end of a slot.

    Writes the sink tables ``actuals``, ``forecasts``, ``models`` and ``flushes``, which records
    the model and the predictions of every flush. Until a sensor retrains, it uses its initial model
    from the store at ``models``. Flushes without a model are also recorded in ``no_model``.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: StreamConfig,
        models: str,
        kind: str = "linear",
        retrain_hours: Sequence[int] = RETRAIN_HOURS,
        gap_ms: int = IDLE_GAP_MS,
    ):
        super().__init__(spark, config, gap_ms)
        self.initial_models = models
        self.kind = MODEL_KINDS[kind]
        self.hours = retrain_hours
        self.actuals = actuals_table(spark, f"{self.sink_path}/actuals")
        self.forecasts = forecasts_table(spark, f"{self.sink_path}/forecasts")
        self.retrained = RetrainedModels(self, self.kind)
        model_fields = ", ".join(
            self.retrained.store.schema[f].simpleString() for f in self.kind.fields
        )
        log_schema = (
            f"{FLUSHES_SCHEMA}, model struct<{model_fields}>, predictions array<double>"
        )
        self.flushes = Table(
            spark,
            f"{self.sink_path}/flushes",
            log_schema,
            write_options=COMPACT_PARQUET,
        )
        self.no_model = self.own_table("no_model", FLUSHES_SCHEMA)
        self.recent = self.own_state("recent_values", RECENT_VALUES_SCHEMA, SENSOR_KEYS)

    def on_fresh_start(self) -> None:
        super().on_fresh_start()
        reset_devices(self.forecasts, self.devices())

    def process(self, batch: MicroBatch) -> None:
        minutes = batch.stage(
            self.flushed_minutes(batch).where(F.col("mean_value").isNotNull())
        )
        batch.write(append_minutes, self.actuals, minutes)
        n_flushes = minutes.count()
        flushes = self._with_history(batch, minutes, n_flushes)

        flushed_at = F.timestamp_millis("flush_ms")
        histories = flushes.where("wants_history").select(
            *SENSOR_KEYS,
            slot_version("window_start").alias("model_version"),
            flushed_at.alias("trained_at"),
            "values",
        )
        retrained_models = self.retrained.retrain(batch, histories, minutes)
        inputs = flushes.select(
            *SENSOR_KEYS,
            "flush_ms",
            "last_position",
            F.slice("times", -LAGS, LAGS).cast("array<timestamp>").alias("times"),
            F.slice("values", -LAGS, LAGS).alias("values"),
        )
        inputs = self._with_model(
            inputs, flushed_at, retrained_models, self._initial(batch, minutes)
        )
        unmatched_flushes = batch.stage(
            without_model(inputs).select(*self.no_model.schema.names)
        )

        partitioned_inputs = self.forecasts.arrange(
            inputs, HORIZON * n_flushes, *SENSOR_KEYS, "flush_ms"
        )
        forecasts = batch.cache(
            with_predictions(partitioned_inputs, self.kind).drop("values")
        )
        batch.write(self.forecasts.append_arranged, spread_predictions(forecasts))
        batch.write(
            self.flushes.append,
            forecasts.unionByName(unmatched_flushes, allowMissingColumns=True),
        )
        batch.write(self.no_model.append, unmatched_flushes)

    def _with_model(
        self,
        inputs: DataFrame,
        as_of: Column,
        retrained_models: DataFrame,
        initial_models: DataFrame,
    ) -> DataFrame:
        """Look up initial and retrained models in a single as-of join.

        An initial model is valid from the start, regardless of its upload time.
        """
        models = initial_models.withColumn(
            "since", F.timestamp_micros(F.lit(MIN_TIMESTAMP_MICROS))
        )
        model_updates = retrained_models.select(
            *initial_models.columns, F.col("uploaded_at").alias("since")
        )
        return join_model_asof(
            inputs, models.union(model_updates), as_of, self.kind.fields, "since"
        )

    def _with_history(
        self, batch: MicroBatch, minutes: DataFrame, n_flushes: int
    ) -> DataFrame:
        """Return each flush with the ``times`` and ``values`` of its sensor's latest actuals."""
        window_start = F.col("window_start")
        new_flushes = minutes.select(
            *SENSOR_KEYS,
            F.col("cleaned_ms").alias("flush_ms"),
            minute_values().alias("values"),
            is_trigger(window_start, self.hours).alias("wants_history"),
            window_start,
            "last_position",
        )
        previous_values = batch.state(self.recent, minutes)
        n_partitions = estimate_num_tasks(self.spark, MINUTE * n_flushes)
        combined = new_flushes.unionByName(previous_values, True).repartition(
            n_partitions, *SENSOR_KEYS
        )
        times = F.coalesce("times", F.sequence(window_start, window_start + MINUTE - 1))
        histories = batch.stage(with_latest_values(combined.withColumn("times", times)))
        batch.keep(self.recent, histories.where("is_last"))
        return histories.where(window_start.isNotNull())

    def _initial(self, batch: MicroBatch, minutes: DataFrame) -> DataFrame:
        stored_models = read_table(self.spark, self.initial_models, self.kind.schema)
        sensor_models = join_lookup(
            stored_models, batch.keys_of(minutes, SENSOR_KEYS), SENSOR_KEYS, "semi"
        )
        initial_models = filter_usable_models(
            sensor_models, LIVE_BUCKET, INITIAL_VERSION, self.kind
        )
        current_models = get_current_models(initial_models, kind=self.kind).select(
            *SENSOR_KEYS, "model.*"
        )
        return batch.stage(current_models.drop("is_retrained"))


def coordinator_retrain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored flush with the model active at flush time and its 60 predictions."""
    config = StreamConfig(table_path(data_dir, "readings"))
    job = Coordinator(spark, config, table_path(data_dir, "model_store")).finish()
    model_columns = [
        "model.model_version",
        "model.scaler.*",
        "model.weights",
        "model.intercept",
    ]
    return job.flushes.read().select(
        *SENSOR_KEYS, "flush_ms", *model_columns, "predictions"
    )
