"""Parses JSON messages and CSV lines into typed columns.

Invalid rows are never dropped and never raise an error. Each is tagged with a rejection ``reason``
so that a job can process the valid rows and quarantine the rest.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.functions.columns import all_not_null, evaluate_once
from wattloom.functions.csv_text import CsvLayout
from wattloom.functions.json_text import (
    matches_schema,
    is_blank,
    is_json_object,
    parse_fields,
)
from wattloom.schemas import SENSOR_RECORD, CORE_SENSOR_FIELDS, TIME, USER_RECORD, VALUE

REASON = "reason"


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col(REASON).isNull()).drop(REASON)


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col(REASON).isNotNull())


def reject_where(df: DataFrame, **conditions: Column) -> DataFrame:
    """Set ``reason`` to the name of the first matching condition, unless it is already set."""
    existing_reason = [F.col(REASON)] if REASON in df.columns else []
    new_reasons = [F.when(condition, name) for name, condition in conditions.items()]
    return df.withColumn(REASON, F.coalesce(*existing_reason, *new_reasons))


def reject_nulls(df: DataFrame, schema: str) -> DataFrame:
    """Reject rows with a null in a non-nullable column, using the reason 'null_field'."""
    required_cols = (
        field.name for field in StructType.fromDDL(schema) if not field.nullable
    )
    return reject_where(df, null_field=~all_not_null(*required_cols))


def clear_accepted_raw_text(df: DataFrame, raw_col: str) -> DataFrame:
    """Null out the raw text of accepted rows so that it is cached only for quarantined rows."""
    return df.withColumn(raw_col, F.when(F.col(REASON).isNotNull(), F.col(raw_col)))


def decode_json(
    messages: DataFrame, fields: Mapping[str, str], json_col: str = "payload"
) -> DataFrame:
    """Parse each message into columns, or reject it as 'empty', 'not_object' or 'bad_type'."""
    record = F.col("_record")
    reason = (
        F.when(matches_schema(json_col, record), None)
        .when(is_blank(json_col), "empty")
        .when(is_json_object(json_col), "bad_type")
        .otherwise("not_object")
    )
    parsed = messages.withColumn("_record", parse_fields(json_col, fields)).withColumn(
        REASON, reason
    )
    columns = evaluate_once(
        *(record[name].alias(name) for name in fields), F.col(REASON)
    )
    return parsed.select(*messages.columns, columns)


def decode_sensor_messages(messages: DataFrame) -> DataFrame:
    """Add the four sensor fields, any of which may be null."""
    return decode_json(messages, SENSOR_RECORD)


def decode_keyed_messages(messages: DataFrame) -> DataFrame:
    """Decode sensor messages for the window jobs, which require a sensor ID and a timestamp."""
    return reject_where(
        decode_sensor_messages(messages),
        no_sensor_id=F.col("sensor_id").isNull(),
        no_timestamp=F.col(TIME).isNull(),
    )


def decode_user_messages(messages: DataFrame) -> DataFrame:
    """Add name, age and salary. Age and salary are non-nullable and default to zero."""
    # Parse the name as a variant to keep its JSON type; a string would accept numbers and arrays.
    users = decode_json(messages, {**USER_RECORD, "name": "variant"})
    users = reject_where(
        users, bad_type=~F.schema_of_variant("name").isin("STRING", "VOID")
    )
    return users.withColumns(
        {
            "name": F.col("name").try_cast("string"),
            "age": F.zeroifnull("age"),
            "salary": F.zeroifnull("salary"),
        }
    )


def decode_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each non-header line into ID, value and epoch seconds, or reject it as 'bad_line'.

    ``value_text`` preserves the original text of the value for exact decimal arithmetic.
    """
    tokenized = lines.where(F.col("line_no") != 1).withColumn(
        "_fields", layout.split(F.col("line_text"))
    )
    fields = layout.named(F.col("_fields"))
    typed_cols = evaluate_once(
        fields["id"].try_cast("bigint").alias("sensor_id"),
        fields["value"].try_cast("double").alias(VALUE),
        layout.seconds(fields).alias(TIME),
        fields["value"].alias("value_text"),
    )
    decoded = tokenized.select(*lines.columns, typed_cols)
    is_valid = all_not_null(*CORE_SENSOR_FIELDS) & (F.abs(VALUE) < float("inf"))
    return reject_where(decoded, bad_line=~is_valid)


def good_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    return filter_accepted(decode_lines(lines, layout)).drop("line_text")
