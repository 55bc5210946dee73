"""Tests that streaming output is unaffected by batch boundaries, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import make_actual_rows, append_to_topic
from tests.comparing import assert_same_rows
from wattloom.schemas import ACTUALS_SCHEMA, FORECASTS_SCHEMA, READINGS_SCHEMA
from wattloom.streaming.errors import ForecastErrors
from wattloom.streaming.flushes import CoordinatorFlush
from wattloom.streaming.job import StreamConfig
from wattloom.streaming.minutes import ReadingRelease


def test_interrupted_final_flush_writes_no_duplicates(spark, tmp_path):
    def publish_reading(arrival_ms: int) -> None:
        append_to_topic(
            tmp_path / "topic",
            READINGS_SCHEMA,
            [(arrival_ms, "a", arrival_ms, 1, 1.0, 0, None)],
        )

    def crash(*_):
        raise RuntimeError("planned crash")

    config = StreamConfig(f"{tmp_path}/topic", work=f"{tmp_path}/work")
    publish_reading(0)
    job = CoordinatorFlush(spark, config).run()
    job.buffers.write = crash
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.finish()
    publish_reading(5000)
    actuals_df = CoordinatorFlush(spark, config).run().finish().actuals.read()
    assert_same_rows(actuals_df.groupBy("cleaned_ms").count(), [(0, 60), (5000, 60)])


def test_forecast_matches_exactly_once_despite_event_time_skew(spark, tmp_path):
    config = StreamConfig(f"{tmp_path}/actuals", work=f"{tmp_path}/work")
    append_to_topic(tmp_path / "forecasts", FORECASTS_SCHEMA, [(7, "slow", 1, 0, 12.0)])
    late_rows = make_actual_rows("slow", [10], start=0, first_id=2)
    for rows in (make_actual_rows("fast", [1], start=10**6), late_rows, late_rows):
        append_to_topic(tmp_path / "actuals", ACTUALS_SCHEMA, rows)
        job = ForecastErrors(spark, config, f"{tmp_path}/forecasts").run()
    assert_same_rows(job.errors.read(), [(2, 7, "slow", 1, 0, 10.0, 12.0, 2.0)])


def test_batch_writes_nothing_for_idle_devices(spark, tmp_path):
    config = StreamConfig(f"{tmp_path}/topic", work=f"{tmp_path}/work")
    initial_readings = [(i, f"meter_{i}", 0, 1, 1.0, 0, None) for i in range(500)]
    for rows in (initial_readings, [(500, "meter_3", 0, 1, 1.0, 1, None)]):
        append_to_topic(tmp_path / "topic", READINGS_SCHEMA, rows)
        job = ReadingRelease(spark, config).run()
    assert job.windows.waiting.folders.read([1]).count() == 2
    assert job.windows.waiting.read().count() == 501
    assert not job.output.has_rows()
