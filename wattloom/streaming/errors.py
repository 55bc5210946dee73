"""Incrementally joins forecasts with actuals to compute forecast errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import HOUR, MINUTE, truncate_timestamp
from wattloom.operators.filters import measured, filter_by_devices
from wattloom.operators.joins import join_lookup
from wattloom.schemas import (
    ACTUALS_SCHEMA,
    FORECASTS_SCHEMA,
    PREDICTION,
    SENSOR_KEYS,
    TIME,
    VALUE,
)
from wattloom.sinks.stores import period_partition_spec
from wattloom.sinks.table import Table
from wattloom.sources.tables import stream_topic, table_path
from wattloom.streaming.job import MicroBatch, StreamConfig, StreamJob

ERRORS_SCHEMA = """
    actual_id bigint, forecast_id bigint, device string, sensor_id bigint,
    sensor_timestamp timestamp, actual double, prediction double, error double
"""
_JOIN_STATE_SCHEMA = """
    device string, sensor_id bigint, sensor_timestamp timestamp, is_actual boolean, id bigint,
    value double
"""


class ForecastErrors(StreamJob):
    """Appends the error of each forecast as soon as both it and its actual have arrived.

    The source is the actuals table. Either table or any one device may be arbitrarily far ahead,
    so join state is never evicted. All rows are appended to a table partitioned by hour, from which
    a batch reads only the hours and sensors it needs. Rows redelivered after a file rewrite are
    deduplicated against that table and matched only once.
    """

    def __init__(self, spark: SparkSession, config: StreamConfig, forecasts: str):
        super().__init__(spark, config)
        self.forecasts_path = forecasts
        self.errors = Table(spark, self.sink_path, ERRORS_SCHEMA)
        partition_spec = period_partition_spec(F.unix_seconds(TIME), HOUR)
        self.seen = Table(
            spark,
            f"{self.work}/seen",
            _JOIN_STATE_SCHEMA,
            [*SENSOR_KEYS, TIME],
            partition_spec,
        )

    def source(self) -> DataFrame:
        files_per_batch = self.config.files_per_batch
        forecasts = stream_topic(
            self.spark, self.forecasts_path, FORECASTS_SCHEMA, files_per_batch
        )
        forecasts = measured(
            filter_by_devices(forecasts, self.config.devices), PREDICTION
        )
        return (
            measured(self.topic(ACTUALS_SCHEMA))
            .select(*SENSOR_KEYS, TIME, F.lit(True), "actual_id", VALUE)
            .union(
                forecasts.select(
                    *SENSOR_KEYS, TIME, F.lit(False), "forecast_id", PREDICTION
                )
            )
            .toDF(*self.seen.schema.names)
        )

    def process(self, batch: MicroBatch) -> None:
        new_rows = batch.rows
        seen_rows = batch.rows.limit(0)
        if batch.number:
            seen_rows = batch.cache(self._seen_around(batch))
            new_rows = batch.cache(new_rows.join(seen_rows, new_rows.columns, "anti"))
        batch.write(self.seen.append, new_rows)

        combined = new_rows.withColumn("is_new", F.lit(True)).unionByName(
            seen_rows, allowMissingColumns=True
        )
        actuals = combined.where("is_actual").withColumnsRenamed(
            {"id": "actual_id", "value": "actual"}
        )
        forecasts = combined.where("not is_actual").withColumnsRenamed(
            {"id": "forecast_id", "value": "prediction", "is_new": "is_new_forecast"}
        )
        matches = actuals.join(forecasts, [*SENSOR_KEYS, TIME]).where(
            "is_new or is_new_forecast"
        )
        error = F.col("prediction") - F.col("actual")
        batch.write(self.errors.append, matches.withColumn("error", error))

    def _seen_around(self, batch: MicroBatch) -> DataFrame:
        """Read the join state from previous batches for the sensors and minutes in this batch."""
        minute = truncate_timestamp(TIME, MINUTE)
        batch_keys = batch.keys_of(
            batch.rows.withColumn(TIME, minute), [*SENSOR_KEYS, TIME]
        )
        seen_rows = self.seen.read_around(batch_keys, without=batch.tag).withColumn(
            "minute", minute
        )
        lookup_keys = batch_keys.withColumnRenamed(TIME, "minute")
        return join_lookup(
            seen_rows, lookup_keys, [*SENSOR_KEYS, "minute"], "semi"
        ).drop("minute")


def forecast_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of every forecast against every actual for the same sensor and second."""
    config = StreamConfig(table_path(data_dir, "actual_values"))
    job = ForecastErrors(spark, config, table_path(data_dir, "forecast_values")).run()
    return job.errors.read()
