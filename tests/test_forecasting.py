"""Tests for forecasts and holdout scores against brute-force reference implementations."""

import numpy as np
import pytest

from tests import brute_force
from tests.building import (
    MIDNIGHT_EPOCH_SECONDS,
    make_actual_rows,
    frame,
    make_model_row,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_rows, run_sql
from wattloom.operators.model_kinds import LSTM
from wattloom.plans import evaluation, forecasting
from wattloom.schemas import (
    ACTUALS_SCHEMA,
    MODELS_SCHEMA,
    PREDICTION,
    TIME,
    VERSIONED_NETWORKS_SCHEMA,
)
from wattloom.sources.tables import read_table


def load_usable_networks(
    data_dir: str, table: str = "lstm_models"
) -> list[tuple[tuple, dict]]:
    """Return (sensor key, network) pairs for valid networks, with the latest upload last."""
    columns, rows = run_sql(
        f"""
        SELECT * EXCLUDE (scaler, uploaded_at), scaler.*, epoch(uploaded_at) AS uploaded
        FROM {table}
        WHERE scaler.data_min + scaler.data_max + dense_bias IS NOT NULL
          AND [list_count(kernel), list_count(recurrent_kernel), list_count(bias),
               list_count(dense_weights)] = [100, 2500, 100, 25]
        ORDER BY uploaded_at, network_id
        """,
        data_dir,
    )
    return [(row[1:3], dict(zip(columns, row))) for row in rows]


def load_long_histories(data_dir: str) -> dict[tuple, list[tuple]]:
    return {
        key: rows
        for key, rows in brute_force.load_sensor_histories(data_dir).items()
        if len(rows) >= 122
    }


def test_holdout_predictions_beat_naive_baseline_for_most_sensors(spark, sample_dir):
    pdf = evaluation.holdout_predictions(spark, sample_dir).toPandas()
    pdf["gain"] = (pdf.previous_value - pdf.actual) ** 2 - (
        pdf.prediction - pdf.actual
    ) ** 2
    assert (pdf.groupby(["device", "sensor_id"]).gain.mean() > 0).mean() > 0.7


def test_holdout_predictions_are_independent_of_future_values_and_chunk_size(
    spark, tables, monkeypatch
):
    def get_predictions(values):
        data_dir = tables(actual_values=make_actual_rows("a", values))
        result_df = evaluation.holdout_predictions(spark, data_dir)
        return collect_rows(
            result_df.where("actual_id <= 1301").select("actual_id", "prediction")
        )

    values = np.random.default_rng(3).normal(100, 5, 1500)
    single_chunk_predictions = get_predictions(values)
    monkeypatch.setattr("wattloom.operators.series.CHUNK_ROWS", 70)
    values[1300:] = -1e6
    assert_same_rows(get_predictions(values), single_chunk_predictions)


def test_forecast_job_options(spark, tmp_path):
    rows = (
        make_actual_rows("a", [10] * 60)
        + make_actual_rows("b", [20] * 60)
        + make_actual_rows("c", [5] * 60)
    )
    models = [
        make_model_row(1, "a", step=1.0),
        make_model_row(2, "a", "newer", step=2.0),
        make_model_row(3, "b"),
    ]
    inputs = frame(spark, ACTUALS_SCHEMA, rows), frame(spark, MODELS_SCHEMA, models)
    paths = f"{tmp_path}/forecasts", f"{tmp_path}/no_model"

    def forecast_last_steps(**options):
        table = forecasting.forecast_sensors(*inputs, *paths, **options)
        ids = collect_rows(table.read().select("forecast_id"))
        assert len(ids) == len(set(ids))
        return sorted(
            collect_rows(table.read().where("step = 60").select("device", PREDICTION))
        )

    assert forecast_last_steps() == [("a", 130), ("b", 20)]
    assert collect_dicts(read_table(spark, paths[1], "device string")) == [
        {"device": "c"}
    ]
    assert forecast_last_steps(devices=["a"], version="initial") == [
        ("a", 70),
        ("a", 130),
        ("b", 20),
    ]
    assert forecast_last_steps(devices=["a"], empty_first=True) == [
        ("a", 130),
        ("b", 20),
    ]


def test_selects_networks_by_bucket_and_version(spark, tmp_path):
    def make_constant_network(watts: int, bucket: str, version: str, scaler=(0.0, 1.0)):
        zero_weights = ([0.0] * length for length in (100, 2500, 100, 25))
        return (
            watts,
            "a",
            1,
            watts,
            scaler,
            *zero_weights,
            float(watts),
            bucket,
            version,
        )

    live_bucket = "missingtimestamp"
    networks = [
        make_constant_network(1, live_bucket, "v1"),
        make_constant_network(2, live_bucket, "initial"),
        make_constant_network(3, "batch", "v1"),
    ]
    networks_df = frame(
        spark,
        VERSIONED_NETWORKS_SCHEMA,
        [*networks, make_constant_network(4, live_bucket, "broken", None)],
    )
    actuals_df = frame(spark, ACTUALS_SCHEMA, make_actual_rows("a", range(60)))
    paths = f"{tmp_path}/forecasts", f"{tmp_path}/no_model"

    def forecast_first_steps(**options) -> list[float]:
        options |= {"kind": LSTM, "empty_first": True}
        forecasts_df = forecasting.forecast_sensors(
            actuals_df, networks_df, *paths, **options
        ).read()
        return sorted(
            watts
            for (watts,) in collect_rows(
                forecasts_df.where("step = 1").select(PREDICTION)
            )
        )

    assert forecast_first_steps() == [1]
    assert forecast_first_steps(bucket="batch", version="v1", every_version=True) == [3]
    assert forecast_first_steps(bucket=None, every_version=True) == [1, 2, 3]
    assert collect_rows(read_table(spark, paths[1], "model_version string")) == [
        ("broken",)
    ]


def test_backfill_is_idempotent_and_reports_missing_models(spark, tmp_path):
    rows = make_actual_rows("a", [10] * 150) + make_actual_rows(
        "b", [20] * 60, first_id=1000
    )
    actuals_df = frame(spark, ACTUALS_SCHEMA, rows)
    models_df = frame(spark, MODELS_SCHEMA, [make_model_row(1, "a")])
    paths = f"{tmp_path}/forecasts", f"{tmp_path}/no_model"
    forecasting.forecast_sensors(actuals_df, models_df, *paths)
    for _ in range(2):
        forecasts_df = forecasting.backfill_forecasts(
            actuals_df, models_df, *paths
        ).read()
        assert_same_rows(
            forecasts_df.select(TIME),
            [(MIDNIGHT_EPOCH_SECONDS + second,) for second in range(60, 210)],
        )
    assert forecasts_df.select("forecast_id").distinct().count() == 150
    assert collect_rows(read_table(spark, paths[1], "device string")) == [("b",)]
