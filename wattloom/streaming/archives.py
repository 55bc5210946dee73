"""Streaming jobs that archive raw messages as JSON documents, plain text or deduplicated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import integer_divide
from wattloom.functions.json_text import field_names
from wattloom.functions.times import HOUR
from wattloom.operators.decoding import filter_accepted, decode_json, filter_rejected
from wattloom.schemas import SENSOR_MESSAGES_SCHEMA
from wattloom.sinks.stores import REJECTED_MESSAGES_SCHEMA, period_partition_spec
from wattloom.sinks.table import Table
from wattloom.sinks.text_archive import DEFAULT_PREFIX, DEFAULT_SUFFIX, TextArchive
from wattloom.sources.tables import table_path
from wattloom.streaming.job import MicroBatch, StreamConfig, StreamJob


class DocumentSink(StreamJob):
    """Writes each JSON object as one line of a schemaless JSON Lines collection."""

    default_interval_ms = 1000

    def __init__(self, spark: SparkSession, config: StreamConfig):
        super().__init__(spark, config)
        self.collection = Table(
            spark, self.sink_path, "value string", file_format="text"
        )
        self.quarantine = Table(spark, self.quarantine_path, REJECTED_MESSAGES_SCHEMA)

    def source(self) -> DataFrame:
        return decode_json(self.topic(SENSOR_MESSAGES_SCHEMA), {})

    def process(self, batch: MicroBatch) -> None:
        df = batch.cache(batch.rows)
        # Replacing raw line breaks is safe because valid JSON only allows them between tokens.
        document = F.regexp_replace("payload", r"[\r\n]", " ")
        json_line = F.concat(
            F.lit('{"message_id":'),
            "message_id",
            F.lit(',"document":'),
            document,
            F.lit("}"),
        )
        batch.write(
            self.collection.append, filter_accepted(df).select(json_line.alias("value"))
        )
        batch.write(self.quarantine.append, filter_rejected(df))

    def documents(self) -> DataFrame:
        """Read the collection, extracting documents by substring to preserve their exact text."""
        line_prefix = F.substring_index("value", ":", 2)
        document_length = F.length("value") - F.length(line_prefix) - 2
        return self.collection.read().select(
            F.regexp_extract(line_prefix, r"-?\d+", 0)
            .cast("bigint")
            .alias("message_id"),
            F.substring("value", F.length(line_prefix) + 2, document_length).alias(
                "document"
            ),
        )


class TextFileSink(StreamJob):
    """Appends payloads to per-device text files without a delimiter."""

    def __init__(
        self,
        spark: SparkSession,
        config: StreamConfig,
        prefix: str = DEFAULT_PREFIX,
        suffix: str = DEFAULT_SUFFIX,
    ):
        super().__init__(spark, config)
        self.archive = TextArchive(spark, self.sink_path, prefix, suffix)

    def source(self) -> DataFrame:
        messages_df = self.topic(SENSOR_MESSAGES_SCHEMA).where(
            F.col("payload").isNotNull()
        )
        return messages_df.select("device", F.col("payload").alias("text"))

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.archive.append, batch.rows)


class DistinctMessageStore(StreamJob):
    """Deduplicates an at-least-once stream so each message is stored exactly once.

    Duplicates can be arbitrarily late, so batches are checked against the store; keeping every ID
    in streaming state too would be redundant. Duplicates share an arrival time, so only the batch's
    hourly partitions are listed, and Parquet statistics skip files outside its ID range.
    """

    def __init__(self, spark: SparkSession, config: StreamConfig):
        super().__init__(spark, config)
        partitions = period_partition_spec(integer_divide("arrival_ms", 1000), HOUR)
        self.store = Table(
            spark, self.sink_path, SENSOR_MESSAGES_SCHEMA, ["message_id"], partitions
        )

    def source(self) -> DataFrame:
        return self.topic(SENSOR_MESSAGES_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        new_df = batch.rows.distinct()
        if self.store.has_rows():
            min_id, max_id = batch.rows.select(
                F.min("message_id"), F.max("message_id")
            ).first()
            existing_df = self.store.read_around(batch.rows).where(
                F.col("message_id").between(min_id, max_id)
            )
            new_df = new_df.join(existing_df, ["message_id", "device"], "left_anti")
        batch.write(self.store.append, new_df)


def document_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete JSON messages to a schemaless collection and return the stored documents."""
    job = DocumentSink(
        spark, StreamConfig(table_path(data_dir, "sensor_messages"))
    ).run()
    field_names_col = field_names("document").alias("field_names")
    return job.documents().select("message_id", field_names_col, "document")


def text_file_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw message text and return per-device size metrics from the output files."""
    job = TextFileSink(
        spark, StreamConfig(table_path(data_dir, "sensor_messages"))
    ).run()
    return job.archive.measure()


def redelivery_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages and return one row per message."""
    job = DistinctMessageStore(
        spark, StreamConfig(table_path(data_dir, "sensor_messages"))
    ).run()
    return job.store.read()
