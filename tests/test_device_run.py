"""End-to-end pipeline tests against a line-by-line reference implementation in plain Python."""

from statistics import fmean

import pytest

from tests import brute_force
from tests.building import append_to_topic
from tests.comparing import assert_same_rows, collect_rows
from wattloom.schemas import LINES_SCHEMA, PREDICTION, SENSOR_KEYS, TIME, VALUE
from wattloom.streaming.device_run import device_run_end_to_end, run_devices
from wattloom.streaming.errors import ForecastErrors
from wattloom.streaming.job import StreamConfig


def get_closed_minutes(readings: list[tuple]):
    """Yield the start and on-time readings of each minute window closed by a later reading."""
    current_minute, buffer = None, []
    for reading in readings:
        minute = reading[2] - reading[2] % 60
        if current_minute is None or minute > current_minute:
            if buffer:
                yield current_minute, buffer
            current_minute, buffer = minute, []
        if minute == current_minute:
            buffer.append(reading)


def replay_stored_minutes(data_dir: str):
    """Yield (sensor key, start, values, model version, training values) for each stored minute."""
    for device, readings in brute_force.load_file_readings(data_dir).items():
        histories, models = {}, {}
        initial_model = "initial", [value for _, value, _ in readings[:600]]
        for minute, on_time in get_closed_minutes(
            readings if len(readings) >= 122 else []
        ):
            for sensor in {reading[0] for reading in on_time}:
                deduplicated = {
                    time: value
                    for sensor_id, value, time in on_time
                    if sensor_id == sensor
                }
                values = [
                    deduplicated.get(minute + s, fmean(deduplicated.values()))
                    for s in range(60)
                ]
                history = histories[sensor] = histories.get(sensor, []) + values
                if (
                    minute % 600 == 540
                    and minute % 86400 < 3600
                    and len(history) >= 180
                ):
                    models[sensor] = (
                        brute_force.version(minute - 540, minute + 59),
                        history[-600:],
                    )
                yield (device, sensor), minute, values, *models.get(
                    sensor, initial_model
                )


def expected_actuals(data_dir: str) -> list[tuple]:
    return [
        (*sensor_key, minute + second, value, version)
        for sensor_key, minute, values, version, _ in replay_stored_minutes(data_dir)
        for second, value in enumerate(values)
    ]


def test_run_stores_actuals_and_beats_naive_baseline(spark, sample_dir):
    result_df = device_run_end_to_end(spark, sample_dir)
    assert_same_rows(result_df.drop("prediction"), expected_actuals(sample_dir))

    rows_by_key = {row[:3]: row[3:] for row in collect_rows(result_df)}
    errors = [
        (abs(prediction - target_row[0]), abs(actual - target_row[0]))
        for (*sensor_key, time), (actual, _, prediction) in rows_by_key.items()
        if (target_row := rows_by_key.get((*sensor_key, time + 60)))
    ]
    model_error, baseline_error = (
        sorted(column)[len(errors) // 2] for column in zip(*errors)
    )
    assert model_error < baseline_error


def test_csv_run_overwrites_only_loaded_devices(spark, tmp_path):
    def run_from_csv(name: str, watts_by_device: dict[str, int], devices=None):
        (tmp_path / name).mkdir(exist_ok=True)
        for device, watts in watts_by_device.items():
            lines = [
                f"1,{watts},2026-04-30 12:{s // 60:02d}:{s % 60:02d}+00"
                for s in range(130)
            ]
            (tmp_path / name / f"{device}.csv").write_text(
                "\n".join(["header", *lines])
            )
        paths = {"output": f"{tmp_path}/tables", "work": f"{tmp_path}/work_{name}"}
        return run_devices(spark, f"{tmp_path}/{name}", devices, **paths)

    run_from_csv("first", {"a": 10, "b": 10, "gone": 10})
    run_from_csv("first", {"B": 15})
    job = run_from_csv("second", {"a": 20, "b": 20}, ["a", "gone"])
    expected = [("a", 20.0, 120), ("b", 10.0, 120), ("B", 15.0, 120)]
    assert_same_rows(
        job.actuals.read().groupBy("device", "sensor_energy_value").count(), expected
    )
    assert_same_rows(
        job.forecasts.read().groupBy("device", PREDICTION).count(), expected
    )


def make_file_lines(device: str, count: int, hour: int = 12) -> list[tuple]:
    times = (f"2026-04-30 {hour}:{s // 60:02d}:{s % 60:02d}+00" for s in range(count))
    return [
        (device, line_no, f"1,{line_no * line_no % 17},{time}")
        for line_no, time in enumerate(times, 2)
    ]


def test_incremental_runs_match_single_run(spark, tmp_path):
    a = make_file_lines("a", 700)
    b = make_file_lines("b", 700)
    c = make_file_lines("c", 200)
    topic = tmp_path / "lines"
    work_dir = f"{tmp_path}/work"
    append_to_topic(
        topic, LINES_SCHEMA, a[:100] + b[:130] + c + make_file_lines("short", 70)
    )
    assert run_devices(spark, str(topic), work=work_dir).actuals.read().isEmpty()
    append_to_topic(topic, LINES_SCHEMA, a[100:] + b[130:])
    resumed_run = run_devices(spark, str(topic), work=work_dir, finish=True)
    single_run = run_devices(spark, str(topic))

    training_sizes_df = resumed_run.models.read().select("device", "n_rows")
    assert_same_rows(training_sizes_df, [("a", 600), ("b", 600), ("c", 200)])
    assert collect_rows(resumed_run.skipped.read()) == [("short", 70)]
    assert resumed_run.actuals.read().count() == 660 + 660 + 180
    columns_by_table = {
        "actuals": [TIME, VALUE],
        "forecasts": [TIME, PREDICTION],
        "models": ["weights"],
    }
    for table, columns in columns_by_table.items():
        dfs = (getattr(job, table).read() for job in (resumed_run, single_run))
        assert_same_rows(*(df.select("device", *columns) for df in dfs))


def test_forecast_errors_handle_clock_skew_and_late_device(spark, tmp_path):
    topic = tmp_path / "lines"
    sink = tmp_path / "tables"
    errors_config = StreamConfig(f"{sink}/actuals", work=f"{tmp_path}/errors")
    files = set()
    for lines in (
        make_file_lines("a", 600) + make_file_lines("fast", 600, 23),
        make_file_lines("late", 600),
    ):
        append_to_topic(topic, LINES_SCHEMA, lines)
        job = run_devices(spark, str(topic), output=str(sink), work=f"{tmp_path}/work")
        errors_df = (
            ForecastErrors(spark, errors_config, f"{sink}/forecasts")
            .run()
            .errors.read()
        )
        assert files < (files := set(job.actuals.read().inputFiles()))

    actuals_df, forecasts_df = (
        spark.read.parquet(f"{sink}/{name}") for name in ("actuals", "forecasts")
    )
    assert actuals_df.select("actual_id").distinct().count() == 3 * 540
    assert forecasts_df.select("forecast_id").distinct().count() == 3 * 540
    id_cols = ["actual_id", "forecast_id"]
    assert_same_rows(
        errors_df.select(*id_cols),
        actuals_df.join(forecasts_df, [*SENSOR_KEYS, TIME]).select(*id_cols),
    )
