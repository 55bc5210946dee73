"""Tests for jobs connected by topics, their quarantine tables and the CLI."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tests.building import make_arrow_table
from tests.comparing import collect_rows
from wattloom.operators.decoding import reject_where
from wattloom.plans.publishing import publish_csv
from wattloom.schemas import READINGS_SCHEMA, TEXT_MESSAGES_SCHEMA
from wattloom.sources.tables import load, read_table, table_path
from wattloom.streaming.job import StreamConfig
from wattloom.streaming.minutes import MessageRelease
from wattloom.streaming.subscriptions import EARLIEST, LATEST, Subscription
from wattloom.streaming.topic_functions import FunctionJob, TopicFunction


def test_window_log_records_first_and_last_arrival(spark, tables):
    times = (30, 50, 9, 60, 1)
    payloads = [
        json.dumps({"sensor_id": 1, "sensor_timestamp": time}) for time in times
    ]
    data_dir = tables(
        sensor_messages=[(n, "a", 0, payload) for n, payload in enumerate(payloads)]
    )
    job = MessageRelease(
        spark, StreamConfig(table_path(data_dir, "sensor_messages"))
    ).run()
    assert collect_rows(job.window_log.read()) == [("a", 1, 0, 3, 30, 9)]


def test_job_stops_on_invalid_message_and_can_resume(spark, tables, tmp_path):
    data_dir = tables(
        sensor_messages=[(1, "a", 0, "{}"), (3, "a", 0, "["), (2, "a", 0, None)]
    )
    config = StreamConfig(
        table_path(data_dir, "sensor_messages"), work=f"{tmp_path}/work"
    )
    with pytest.raises(StreamingQueryException, match="message_id 2: empty"):
        FunctionJob(spark, config, "republish", stop_on_error=True).run()
    assert FunctionJob(spark, config, "republish").run().output.read().count() == 1


def test_custom_topic_function_transforms_and_quarantines_messages(spark, tables):
    def reverse_text(df):
        return reject_where(df, no_text=F.isnull("text")).withColumn(
            "text", F.reverse("text")
        )

    config = StreamConfig(
        table_path(tables(documents=[(1, "ab"), (2, None)]), "documents")
    )
    job = FunctionJob(
        spark,
        config,
        TopicFunction(TEXT_MESSAGES_SCHEMA, TEXT_MESSAGES_SCHEMA, reverse_text),
    ).run()
    assert collect_rows(job.output.read()) == [(1, "ba")]
    assert collect_rows(job.quarantine.read()) == [(2, None, "no_text")]


def test_start_position_applies_only_to_new_subscriptions(spark, tmp_path):
    def publish_readings(*arrival_times):
        rows = [(ms, "a", ms, None, None, None, None) for ms in arrival_times]
        pq.write_table(
            make_arrow_table(READINGS_SCHEMA, rows),
            tmp_path / "topic" / f"{arrival_times[0]}.parquet",
        )

    (tmp_path / "topic").mkdir()
    config = StreamConfig(f"{tmp_path}/topic", work=f"{tmp_path}/work")
    publish_readings(1, 2)
    Subscription(spark, config, "live", LATEST, opened_ms=2).run()
    publish_readings(3)
    resumed_subscription = Subscription(
        spark, config, "live", LATEST, opened_ms=99
    ).run()
    assert collect_rows(resumed_subscription.progress()) == [("live", "a", 2, 2, 3)]
    audit_subscription = Subscription(spark, config, "audit", EARLIEST).run()
    assert collect_rows(audit_subscription.progress()) == [("audit", "a", 3, 1, 3)]
