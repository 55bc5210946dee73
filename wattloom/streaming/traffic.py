"""Topic traffic monitoring by arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.columns import all_not_null
from wattloom.schemas import CREATION_TIME, READINGS_SCHEMA, TIME
from wattloom.session import overridden, get_parallelism
from wattloom.sinks.table import Table
from wattloom.sources.tables import table_path
from wattloom.streaming.job import MicroBatch, StreamConfig, StreamJob

TRAFFIC_SCHEMA = """
    device string, minute_start timestamp, n_readings bigint, n_unplaced bigint,
    mean_delay_ms double, max_delay_ms bigint
"""


class ArrivalRate(StreamJob):
    """Appends reading counts and transport delay per device and one-minute arrival-time window.

    Arrival times come from a single broker clock rather than per-meter clocks, so Spark's built-in
    watermark is appropriate here. A window is written once arrival time is ten seconds past its end.
    """

    def __init__(self, spark: SparkSession, config: StreamConfig):
        super().__init__(spark, config)
        self.traffic = Table(spark, self.sink_path, TRAFFIC_SCHEMA)

    def source(self) -> DataFrame:
        delay = F.col("arrival_ms") - F.col(CREATION_TIME)
        return (
            self.topic(READINGS_SCHEMA)
            .withColumn("arrived_at", F.timestamp_millis("arrival_ms"))
            .withWatermark("arrived_at", "10 seconds")
            .groupBy("device", F.window("arrived_at", "1 minute"))
            .agg(
                F.count("*").alias("n_readings"),
                F.count_if(~all_not_null("sensor_id", TIME)).alias("n_unplaced"),
                F.avg(delay).alias("mean_delay_ms"),
                F.max(delay).alias("max_delay_ms"),
            )
            .withColumn("minute_start", F.col("window.start"))
        )

    def process(self, batch: MicroBatch) -> None:
        # Materialize the batch even if its write is already committed, or Spark's state won't advance.
        window_stats = batch.cache(batch.rows)
        window_stats.count()
        batch.write(self.traffic.append, window_stats)

    def _start(self, **trigger) -> StreamingQuery:
        # AQE does not resize state partitions; their count is fixed when the query first starts.
        with overridden(
            self.spark,
            {"spark.sql.shuffle.partitions": str(get_parallelism(self.spark))},
        ):
            return super()._start(**trigger)


def arrival_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading counts and transport delay per device for each closed one-minute arrival window."""
    return (
        ArrivalRate(spark, StreamConfig(table_path(data_dir, "readings")))
        .run()
        .traffic.read()
    )
