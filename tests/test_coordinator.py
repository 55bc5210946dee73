"""Test the coordinator against a row-by-row replay and on a topic that goes idle in real time."""

import json
from itertools import groupby
from statistics import fmean
from time import monotonic, sleep

import pytest
from tests.building import MIDNIGHT_EPOCH_SECONDS, append_to_topic, make_model_row
from tests.comparing import assert_same_rows
from wattloom import cli
from wattloom.schemas import PREDICTION, READINGS_SCHEMA, TIME
from wattloom.sources.tables import table_path
from wattloom.streaming.coordinator import Coordinator, coordinator_retrain_stream
from wattloom.streaming.flushes import CoordinatorFlush
from wattloom.streaming.job import StreamConfig

ARRIVALS_SQL = """
SELECT (device, sensor_id), arrival_ms, arrival_seq, sensor_timestamp, sensor_energy_value
FROM readings WHERE sensor_id + sensor_timestamp IS NOT NULL ORDER BY ALL
"""
INITIAL_WEIGHTS_SQL = """
SELECT (device, sensor_id), weights FROM model_store
WHERE bucket_name = 'missingtimestamp' AND model_version = 'initial' AND list_count(weights) = 60
    AND scaler.data_min + scaler.data_max + intercept IS NOT NULL
ORDER BY uploaded_at, model_id
"""


def expected_flushes(arrivals: list[tuple]):
    """Yield (flush time, minute start, 60 values) for one sensor, skipping all-null flushes."""
    bursts = []
    for _, *arrival in arrivals:
        if not bursts or arrival[0] - bursts[-1][-1][0] > 1000:
            bursts.append([])
        bursts[-1].append(arrival)
    for burst in bursts:
        latest_values = {timestamp: value for *_, timestamp, value in burst}
        start = min(latest_values) // 60 * 60
        values = [latest_values.get(start + second) for second in range(60)]
        if observed := [value for value in values if value is not None]:
            yield burst[-1][0], start, [
                fmean(observed) if v is None else v for v in values
            ]


def test_switches_to_retrained_model_after_slot_boundary(spark, tables, tmp_path):
    def make_minute_rows(minute: int) -> list[tuple]:
        seconds = range(60 * minute, 60 * minute + 60)
        return [
            (s, "a", 60_000 * minute, 1, 5.0, MIDNIGHT_EPOCH_SECONDS + s, None)
            for s in seconds
        ]

    models_path = table_path(
        tables(model_store=[make_model_row(1, "a", step=1.0)]), "model_store"
    )
    config = StreamConfig(f"{tmp_path}/topic", work=f"{tmp_path}/work")
    append_to_topic(
        tmp_path / "topic", READINGS_SCHEMA, make_minute_rows(7) + make_minute_rows(8)
    )
    Coordinator(spark, config, models_path).run()
    append_to_topic(
        tmp_path / "topic", READINGS_SCHEMA, make_minute_rows(9) + make_minute_rows(10)
    )
    job = Coordinator(spark, config, models_path).finish()

    retrained_version = "2026-04-30-00-00-00-2026-04-30-00-09-59-model"
    first_steps = (
        job.forecasts.read().where("step = 1").select(TIME, "model_version", PREDICTION)
    )
    expected = [
        (8, "initial", 6),
        (9, "initial", 6),
        (10, retrained_version, 5),
        (11, retrained_version, 5),
    ]
    assert_same_rows(
        first_steps,
        [(MIDNIGHT_EPOCH_SECONDS + 60 * minute, *rest) for minute, *rest in expected],
    )
    published = job.retrained.store.read().select("model_version", "n_rows")
    assert_same_rows(published, [(retrained_version, 180)])
    assert job.actuals.read().count() == 240


def make_reading_burst(first_ms: int) -> list[tuple]:
    return [(first_ms + i, "a", first_ms + i, 1, 1.0, i, None) for i in range(50)]


def test_idle_timeout_flushes_without_new_messages(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    job = CoordinatorFlush(spark, StreamConfig(f"{tmp_path}/topic"))
    query = job.start()
    try:
        for n_flushes in (1, 2):
            append_to_topic(
                tmp_path / "topic",
                READINGS_SCHEMA,
                make_reading_burst(60_000 * n_flushes),
            )
            deadline = monotonic() + 120
            while (
                job.actuals.read().count() < 60 * n_flushes and monotonic() < deadline
            ):
                sleep(0.5)
            assert job.actuals.read().count() == 60 * n_flushes
        query.processAllAvailable()
    finally:
        query.stop()


def test_cli_finish_flag_flushes_pending_readings(spark, tmp_path):
    append_to_topic(tmp_path / "topic", READINGS_SCHEMA, make_reading_burst(0))
    job_config = {
        "job": "coordinator",
        "source": f"{tmp_path}/topic",
        "sink": f"{tmp_path}/actuals",
    }
    (tmp_path / "job.json").write_text(json.dumps(job_config))
    cli.main(["stream", f"{tmp_path}/job.json", "--finish"])
    assert spark.read.parquet(job_config["sink"]).count() == 60
