"""Publish meter files as JSON sensor messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import integer_divide
from wattloom.functions.csv_text import BATCH_CSV, DEVICE_CSV, LEGACY_CSV, CsvLayout
from wattloom.functions.json_text import deserialize_message, serialize_message
from wattloom.functions.names import topic_name
from wattloom.operators.decoding import decode_lines, filter_rejected
from wattloom.operators.filters import filter_by_devices
from wattloom.operators.joins import join_lookup
from wattloom.operators.numbering import (
    POSITIONS_PER_DEVICE,
    log_position,
    number_new_devices,
)
from wattloom.operators.series import number_valid_lines
from wattloom.schemas import (
    CREATION_TIME,
    SENSOR_MESSAGES_SCHEMA,
    SENSOR_RECORD,
    CORE_SENSOR_FIELDS,
)
from wattloom.session import materialize, new_scratch_path, run_concurrently
from wattloom.sinks.stores import REJECTED_LINES_SCHEMA
from wattloom.sinks.table import Table
from wattloom.sources.csv_files import read_lines
from wattloom.sources.tables import table_path

PUBLISHED_MESSAGES_SCHEMA = (
    f"{SENSOR_MESSAGES_SCHEMA}, topic string, line_no bigint, send_no bigint"
)
MS_PER_MESSAGE = 1000
# Replay clock start time for the built-in query: 2026-04-29 12:00:00 UTC.
REPLAY_START_MS = 1_777_464_000_000


def publish_csv(
    spark: SparkSession,
    csv_path: str,
    topic_path: str,
    quarantine_path: str,
    layout: CsvLayout = DEVICE_CSV,
    clock_start_ms: int | None = None,
    devices: Sequence[str] | None = None,
    tag: str | None = None,
) -> Table:
    """Append each file's valid lines to its device's topic in order, and quarantine invalid lines.

    ``send_no`` is the 1-based sequence number within a device's topic. Message IDs increase with it
    and are unique across devices. If ``clock_start_ms`` is set, messages get a creation time from a
    simulated clock that advances one second per message without sleeping. Publishing again with the
    same ``tag`` is a no-op.
    """
    lines = filter_by_devices(read_lines(spark, csv_path), devices)
    sent_ms = F.lit(clock_start_ms or 0) + F.col("row_no") * MS_PER_MESSAGE
    creation_time_cols = (
        [] if clock_start_ms is None else [sent_ms.alias(CREATION_TIME)]
    )
    topic = Table(spark, topic_path, PUBLISHED_MESSAGES_SCHEMA, ["topic", "message_id"])
    end_offsets = (
        topic.read()
        .groupBy("device")
        .agg(
            integer_divide(F.max("message_id"), POSITIONS_PER_DEVICE).alias(
                "device_no"
            ),
            F.max("send_no").alias("n_sent"),
        )
    )
    producers = end_offsets.unionByName(
        number_new_devices(lines, end_offsets), allowMissingColumns=True
    )
    send_no = F.zeroifnull("n_sent") + F.col("row_no")
    messages = join_lookup(
        number_valid_lines(lines, layout), materialize(producers), ["device"]
    ).withColumns(
        {
            "send_no": send_no,
            "message_id": log_position(send_no),
            "arrival_ms": sent_ms,
            "payload": serialize_message(*CORE_SENSOR_FIELDS, *creation_time_cols),
            "topic": topic_name("device"),
        }
    )
    quarantine = Table(spark, quarantine_path, REJECTED_LINES_SCHEMA)
    run_concurrently(
        spark,
        lambda: topic.append(messages, tag),
        lambda: quarantine.append(filter_rejected(decode_lines(lines, layout)), tag),
    )
    return topic


def _publish_and_read(
    spark: SparkSession,
    csv_path: str,
    layout: CsvLayout,
    clock_start_ms: int | None = None,
) -> DataFrame:
    """Publish to a new topic and read the messages back with their payloads deserialized."""
    scratch_dir = new_scratch_path(spark, "publish")
    paths = (csv_path, f"{scratch_dir}/topic", f"{scratch_dir}/quarantine")
    messages = publish_csv(spark, *paths, layout, clock_start_ms).read()
    fields = deserialize_message("payload", SENSOR_RECORD)
    return messages.select("device", "line_no", "send_no", fields, "payload")


def device_csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each device file to its topic as JSON messages timestamped by a replay clock."""
    return _publish_and_read(
        spark, table_path(data_dir, "device_csv_lines"), DEVICE_CSV, REPLAY_START_MS
    )


def batch_csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each gap-free batch file as three-field JSON messages, in file order."""
    return _publish_and_read(
        spark, table_path(data_dir, "batch_csv_lines"), BATCH_CSV
    ).drop(CREATION_TIME)


def legacy_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy space-separated meter files as typed readings."""
    messages = _publish_and_read(
        spark, table_path(data_dir, "legacy_csv_lines"), LEGACY_CSV
    )
    return messages.select("device", "line_no", *CORE_SENSOR_FIELDS)
