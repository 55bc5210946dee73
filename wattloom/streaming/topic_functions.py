"""Stateless jobs that transform each message on an input topic into a record on an output topic."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.json_text import (
    field_names,
    parse_fields,
    decode_utf8,
    set_numeric_field,
)
from wattloom.functions.names import MODEL_SUFFIX, topic_name
from wattloom.operators.decoding import (
    REASON,
    filter_accepted,
    decode_json,
    decode_sensor_messages,
    decode_user_messages,
    clear_accepted_raw_text,
    reject_nulls,
    reject_where,
    filter_rejected,
)
from wattloom.schemas import (
    APPLIANCE_MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    SENSOR_MESSAGES_SCHEMA,
    SENSOR_RECORD,
    TEXT_MESSAGES_SCHEMA,
    TIME,
    USER_MESSAGES_SCHEMA,
    VALUE,
)
from wattloom.sinks.database import SETTINGS_PREFIX, Database, DatabaseTable
from wattloom.sinks.table import Table
from wattloom.sources.tables import table_path
from wattloom.streaming.job import MicroBatch, StreamConfig, StreamJob

USERS_SCHEMA = "message_id bigint, name string, age int, salary int"
SENSOR_ROWS_SCHEMA = """
    arrival_seq bigint, sensor_id bigint not null, sensor_energy_value double not null,
    sensor_timestamp bigint not null
"""

# Downstream consumers depend on these values: the message key for republished records, the sensor ID
# for meters that do not send one, and the field values used to overwrite user records.
MESSAGE_KEY = "sensor_id"
APPLIANCE_SENSOR_ID = 1
USER_OVERWRITES = {"name": "Success", "age": 100}


@dataclass(frozen=True)
class TopicFunction:
    """A streaming DataFrame transformation with its input and output topic schemas.

    It rejects a message by setting its ``reason`` column. The first input column is the log offset.
    Multi-topic output has a ``topic`` column, and ``order`` clusters the rows by topic.
    """

    input_schema: str
    output_schema: str
    apply: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()


class RejectedMessage(Exception):
    """Raised instead of quarantining a rejected message when ``stop_on_error`` is set."""


def _route_to_device_topic(messages: DataFrame) -> DataFrame:
    return messages.withColumn("topic", topic_name("device"))


def _decode_readings(messages: DataFrame) -> DataFrame:
    return decode_sensor_messages(messages).withColumn(
        "arrival_seq", F.col("message_id")
    )


def _republish(messages: DataFrame) -> DataFrame:
    routing_columns = {
        "topic": topic_name("device", MODEL_SUFFIX),
        "message_key": F.lit(MESSAGE_KEY),
    }
    return _decode_readings(messages).withColumns(routing_columns)


def _convert_to_kilowatts(messages: DataFrame) -> DataFrame:
    records = reject_where(_decode_readings(messages), no_value=F.col(VALUE).isNull())
    return records.withColumn(VALUE, F.col(VALUE) / 1000)


def _add_sensor_id(messages: DataFrame) -> DataFrame:
    decoded = decode_json(
        messages.withColumn("text", decode_utf8("payload")), {}, "text"
    )
    is_invalid_utf8 = F.col("payload").isNotNull() & F.col("text").isNull()
    payload_with_id = set_numeric_field(
        F.col("text"), "sensor_id", APPLIANCE_SENSOR_ID
    ).cast("binary")
    return decoded.withColumns(
        {
            REASON: F.when(is_invalid_utf8, "not_utf8").otherwise(F.col(REASON)),
            "payload": F.when(F.col(REASON).isNull(), payload_with_id).otherwise(
                F.col("payload")
            ),
        }
    )


def _uppercase(messages: DataFrame) -> DataFrame:
    # The UNICODE collation uses the root locale for case mapping, regardless of the executor locale.
    upper = F.upper(F.collate("text", "UNICODE"))
    return messages.withColumn("text", F.collate(upper, "UTF8_BINARY"))


def _overwrite_user(messages: DataFrame) -> DataFrame:
    overwrites = {name: F.lit(value) for name, value in USER_OVERWRITES.items()}
    return decode_user_messages(messages).withColumns(overwrites)


def _validate_sensor_rows(readings: DataFrame) -> DataFrame:
    return reject_nulls(readings, SENSOR_ROWS_SCHEMA)


TOPIC_FUNCTIONS = {
    "bridge": TopicFunction(
        SENSOR_MESSAGES_SCHEMA,
        f"{SENSOR_MESSAGES_SCHEMA}, topic string",
        _route_to_device_topic,
        ("topic", "message_id"),
    ),
    "republish": TopicFunction(
        SENSOR_MESSAGES_SCHEMA,
        f"{READINGS_SCHEMA}, topic string, message_key string",
        _republish,
        ("topic", "arrival_seq"),
    ),
    "add_sensor_id": TopicFunction(
        APPLIANCE_MESSAGES_SCHEMA,
        APPLIANCE_MESSAGES_SCHEMA,
        _add_sensor_id,
        ("topic", "message_id"),
    ),
    "kilowatts": TopicFunction(
        SENSOR_MESSAGES_SCHEMA, READINGS_SCHEMA, _convert_to_kilowatts
    ),
    "uppercase": TopicFunction(TEXT_MESSAGES_SCHEMA, TEXT_MESSAGES_SCHEMA, _uppercase),
    "overwrite_user": TopicFunction(
        USER_MESSAGES_SCHEMA, USERS_SCHEMA, _overwrite_user
    ),
    "user_table": TopicFunction(
        USER_MESSAGES_SCHEMA, USERS_SCHEMA, decode_user_messages
    ),
    "sensor_table": TopicFunction(
        READINGS_SCHEMA, SENSOR_ROWS_SCHEMA, _validate_sensor_rows
    ),
}


class FunctionJob(StreamJob):
    """Applies a ``TOPIC_FUNCTIONS`` entry or custom function to a topic, writing to a topic or table.

    With ``stop_on_error``, the first micro-batch with a rejected message writes nothing and fails
    the query, so the job can resume from that batch once the cause is fixed. With
    ``database_table``, output goes to that table in the session's database instead of the sink.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: StreamConfig,
        function: TopicFunction | str,
        stop_on_error: bool = False,
        database_table: str | None = None,
    ):
        super().__init__(spark, config)
        self.function = (
            TOPIC_FUNCTIONS[function] if isinstance(function, str) else function
        )
        self.stop_on_error = stop_on_error
        schema = self.function.output_schema
        if database_table:
            database = Database.from_settings(spark)
            self.output = DatabaseTable(spark, database, database_table, schema)
        else:
            self.output = Table(spark, self.sink_path, schema, self.function.order)
        quarantine_schema = f"{self.function.input_schema}, {REASON} string"
        self.quarantine = Table(spark, self.quarantine_path, quarantine_schema)

    def source(self) -> DataFrame:
        name_column = "topic" if "topic" in self.quarantine.schema.names else "device"
        return self.function.apply(self.topic(self.function.input_schema, name_column))

    def process(self, batch: MicroBatch) -> None:
        if REASON not in batch.rows.columns:
            batch.write(self.output.append, batch.rows)
            return
        df = batch.rows
        if "payload" in df.columns and "payload" not in self.output.schema.names:
            df = clear_accepted_raw_text(df, "payload")
        df = batch.cache(df)
        if self.stop_on_error:
            offset_column = self.quarantine.schema.names[0]
            first_error = (
                filter_rejected(df)
                .select(offset_column, REASON)
                .orderBy(offset_column)
                .first()
            )
            if first_error:
                raise RejectedMessage(
                    f"{offset_column} {first_error[offset_column]}: {first_error[REASON]}"
                )
        batch.write(self.output.append, filter_accepted(df))
        batch.write(self.quarantine.append, filter_rejected(df))


def _run_function_job(
    spark: SparkSession, data_dir: str, table: str, function: str
) -> DataFrame:
    config = StreamConfig(table_path(data_dir, table))
    return FunctionJob(spark, config, function).run().output.read()


def _run_table_sink(
    spark: SparkSession, data_dir: str, table: str, function: str
) -> DataFrame:
    """Load the output into a new database table, or a Parquet table if no database is configured."""
    database_url = spark.conf.get(f"{SETTINGS_PREFIX}url", None)
    target_table = f"{function}_{uuid.uuid4().hex[:12]}" if database_url else None
    config = StreamConfig(table_path(data_dir, table))
    return (
        FunctionJob(spark, config, function, database_table=target_table)
        .run()
        .output.read()
    )


def topic_bridge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward each message unchanged to its device's durable topic."""
    forwarded = _run_function_job(spark, data_dir, "sensor_messages", "bridge")
    return forwarded.select("message_id", "topic", "payload")


def typed_republish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish valid JSON sensor messages as typed records to each device's model topic."""
    records = _run_function_job(spark, data_dir, "sensor_messages", "republish")
    message_id = F.col("arrival_seq").alias("message_id")
    return records.select(message_id, "topic", "message_key", *SENSOR_RECORD)


def kilowatt_function_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON sensor messages to typed records with values in kilowatts."""
    records = _run_function_job(spark, data_dir, "sensor_messages", "kilowatts")
    return records.select(F.col("arrival_seq").alias("message_id"), *SENSOR_RECORD)


def appliance_id_bridge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sensor ID 1 to messages from meters that do not send an ID."""
    forwarded = _run_function_job(
        spark, data_dir, "appliance_messages", "add_sensor_id"
    )
    # Parse each field separately so a type mismatch in one does not null out the others.
    fields = [
        parse_fields("payload", {name: SENSOR_RECORD[name]})[name].alias(name)
        for name in ("sensor_id", TIME, VALUE)
    ]
    return forwarded.withColumn("payload", decode_utf8("payload")).select(
        "message_id",
        "topic",
        *fields,
        F.size(field_names("payload")).alias("n_fields"),
        "payload",
    )


def uppercase_function_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert text messages to uppercase using full Unicode case mapping."""
    return _run_function_job(spark, data_dir, "documents", "uppercase")


def user_overwrite_function_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the name and age in user records, leaving the salary unchanged."""
    return _run_function_job(spark, data_dir, "user_messages", "overwrite_user")


def user_table_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid JSON user messages into a table."""
    return _run_table_sink(spark, data_dir, "user_messages", "user_table")


def sensor_table_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed readings into a table with three non-nullable sensor columns."""
    return _run_table_sink(spark, data_dir, "readings", "sensor_table")
