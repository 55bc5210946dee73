"""Streams meter files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.csv_text import CsvLayout
from wattloom.operators.decoding import (
    filter_accepted,
    decode_lines,
    clear_accepted_raw_text,
    filter_rejected,
)
from wattloom.operators.filters import filter_by_devices
from wattloom.schemas import LINES_SCHEMA
from wattloom.sinks.stores import REJECTED_LINES_SCHEMA
from wattloom.sinks.table import Table
from wattloom.sources.csv_files import holds_csv_files, number_lines, stream_text
from wattloom.streaming.job import MicroBatch, StreamConfig, StreamJob


class CsvJob(StreamJob):
    """A job that reads from a CSV landing directory or a topic of CSV lines."""

    layout: CsvLayout

    def __init__(self, spark: SparkSession, config: StreamConfig):
        super().__init__(spark, config)
        self.quarantine = Table(spark, self.quarantine_path, REJECTED_LINES_SCHEMA)

    def source(self) -> DataFrame:
        if not holds_csv_files(self.spark, self.config.source):
            return self.topic(LINES_SCHEMA)
        text_stream = stream_text(
            self.spark, self.config.source, self.config.files_per_batch
        )
        return filter_by_devices(text_stream, self.config.devices)

    def lines(self, batch: MicroBatch) -> DataFrame:
        if "line_no" in batch.rows.columns:
            return batch.rows
        return number_lines(batch.rows, batch.stage)

    def good_lines(self, batch: MicroBatch, lines: DataFrame) -> DataFrame:
        """Decode the lines, quarantine the invalid ones and return the valid ones."""
        decoded = decode_lines(lines, self.layout).drop("value_text")
        decoded = batch.cache(clear_accepted_raw_text(decoded, "line_text"))
        batch.write(self.quarantine.append, filter_rejected(decoded))
        return filter_accepted(decoded).drop("line_text")
