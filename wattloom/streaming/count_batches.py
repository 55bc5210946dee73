"""Count-based ingestion: store the valid lines of a batch file in batches of 60."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import collect_in_order, floor_to_multiple
from wattloom.functions.csv_text import BATCH_CSV
from wattloom.functions.names import encode_file_name
from wattloom.operators.joins import join_lookup
from wattloom.operators.ordering import SeriesOrder, running_sum, series_sum
from wattloom.operators.series import COUNT_BATCH_ROWS, count_batch_no
from wattloom.schemas import TIME, VALUE
from wattloom.sinks.named_files import write_named_files
from wattloom.sinks.table import Table
from wattloom.sources.tables import table_path
from wattloom.streaming.csv_feed import CsvJob
from wattloom.streaming.job import MicroBatch, StreamConfig

_READING_SCHEMA = (
    "sensor_id bigint, sensor_timestamp bigint, sensor_energy_value double"
)
BATCHED_ROWS_SCHEMA = f"device string, batch_no bigint, row_no int, {_READING_SCHEMA}"
# The lines of a partial batch, plus a sentinel line 0 whose weight is the device's stored row count.
BUFFERED_ROWS_SCHEMA = (
    f"device string, line_no bigint, weight bigint, {_READING_SCHEMA}"
)


class CountBatchIngest(CsvJob):
    """Appends full batches to the sink and snapshots each device's latest as ``<device>.csv``."""

    layout = BATCH_CSV

    def __init__(
        self, spark: SparkSession, config: StreamConfig, snapshot_dir: str | None = None
    ):
        super().__init__(spark, config)
        self.snapshots = snapshot_dir or f"{self.work}/snapshots"
        self.batched = Table(
            spark, self.sink_path, BATCHED_ROWS_SCHEMA, ["device", "batch_no", "row_no"]
        )
        self.held = self.own_state("held", BUFFERED_ROWS_SCHEMA, ["device"])

    def process(self, batch: MicroBatch) -> None:
        new_lines = self.good_lines(batch, self.lines(batch)).withColumn(
            "weight", F.lit(1)
        )
        combined = new_lines.unionByName(batch.state(self.held, new_lines))
        numbered = batch.cache(
            SeriesOrder(combined, ["device"], ["line_no"])
            .scan(combined, row_no=running_sum("weight"), n_lines=series_sum("weight"))
            .withColumn("n_stored", floor_to_multiple("n_lines", COUNT_BATCH_ROWS))
        )
        lines = numbered.where(F.col("line_no") > 0)
        full_batches = lines.where(F.col("row_no") <= F.col("n_stored"))
        row_no_in_batch = (F.col("row_no") - 1) % COUNT_BATCH_ROWS + 1
        position_columns = {"batch_no": count_batch_no(), "row_no": row_no_in_batch}
        latest_batches = full_batches.where(
            F.col("row_no") > F.col("n_stored") - COUNT_BATCH_ROWS
        )

        batch.write(self.batched.append, full_batches.withColumns(position_columns))
        partial_batches = lines.where(F.col("row_no") > F.col("n_stored"))
        stored_counts = numbered.selectExpr(
            "device", "0 AS line_no", "n_stored AS weight"
        ).distinct()
        batch.keep(
            self.held,
            partial_batches.unionByName(stored_counts, allowMissingColumns=True),
        )
        batch.writes.append(
            write_named_files(_as_csv_files(latest_batches), self.snapshots).count
        )


def _as_csv_files(lines: DataFrame) -> DataFrame:
    line = F.concat(F.concat_ws(",", TIME, "sensor_id", VALUE), F.lit("\n"))
    text = F.concat_ws(
        "", F.lit(f"{BATCH_CSV.header}\n"), collect_in_order(line, "row_no")
    )
    file_name = F.concat(encode_file_name("device"), F.lit(".csv"))
    return lines.groupBy(file_name.alias("file")).agg(text.alias("text"))


def count_batch_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of all full batches of 60, flagging those in the device's snapshot."""
    job = CountBatchIngest(
        spark, StreamConfig(table_path(data_dir, "batch_csv_lines"))
    ).run()
    in_snapshot = F.col("batch_no") * COUNT_BATCH_ROWS == F.col("n_stored")
    stored_counts = (
        job.held.read().where("line_no = 0").selectExpr("device", "weight AS n_stored")
    )
    batched_lines = join_lookup(job.batched.read(), stored_counts, ["device"])
    return batched_lines.withColumn("in_snapshot", in_snapshot).drop("n_stored")
