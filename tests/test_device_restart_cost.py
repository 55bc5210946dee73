"""Test the shuffle volume of device restarts and their output for edge-case rows."""

import pytest
from pyspark.sql import functions as F

from tests.building import MIDNIGHT_EPOCH_SECONDS, make_actual_rows, frame
from tests.comparing import assert_same_rows, collect_rows
from tests.shuffles import make_minute_bursts, shuffled_rows
from wattloom.operators.ordering import HOT_ROWS_SETTING
from wattloom.plans.history import clean_history, device_restart_reset, restart_devices
from wattloom.schemas import ACTUALS_SCHEMA, FORECASTS_SCHEMA
from wattloom.session import ROWS_PER_TASK_SETTING, overridden
from wattloom.sinks.stores import SHARDS_SETTING, device_table
from wattloom.sources.tables import load

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def stores(spark, tmp_path):
    with overridden(spark, {SHARDS_SETTING: "3"}):
        actuals = device_table(spark, f"{tmp_path}/actuals", ACTUALS_SCHEMA)
        return actuals, device_table(spark, f"{tmp_path}/forecasts", FORECASTS_SCHEMA)


def test_readings_are_shuffled_once_and_deleted_rows_are_not_shuffled(
    spark, tables, stores
):
    actuals = stores[0]
    readings = make_minute_bursts(10, 10)
    actuals.append(
        frame(spark, ACTUALS_SCHEMA, make_actual_rows("meter0", range(6000)))
    )
    # The device list fits under this broadcast threshold, but the readings do not.
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "2k"}), shuffled_rows(
        spark
    ) as metrics:
        restart_devices(*stores, load(spark, tables(readings=readings), "readings"))
    assert actuals.read().count() == len(readings)
    assert metrics.rows < 1.1 * len(readings)


def test_stored_rows_are_joined_once_when_broadcast_is_disabled(spark, tables, stores):
    stores[0].append(
        frame(spark, ACTUALS_SCHEMA, make_actual_rows("meter0", range(6000)))
    )
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "-1"}), shuffled_rows(
        spark
    ) as metrics:
        restart_devices(
            *stores, load(spark, tables(readings=make_minute_bursts(1, 1)), "readings")
        )
    assert metrics.rows < 1.1 * 6000


def test_same_second_readings_are_aggregated_before_shuffle(spark, tables, stores):
    readings = [
        (seq, "a", 0, 1, 5.0, MIDNIGHT_EPOCH_SECONDS + seq // 50, 0)
        for seq in range(6000)
    ]
    with shuffled_rows(spark) as metrics:
        restart_devices(*stores, load(spark, tables(readings=readings), "readings"))
    assert stores[0].read().count() == 120
    assert metrics.rows < 0.1 * len(readings)


def test_dense_sparse_and_stalled_devices_do_not_skew_tasks(spark, tables, stores):
    seconds = {"busy": range(6000), "quiet": range(0, 18_000, 60), "stuck": [0] * 6000}
    keys = ((device, second) for device in seconds for second in seconds[device])
    readings = [
        (seq, device, 0, 1, 5.0, MIDNIGHT_EPOCH_SECONDS + second, 0)
        for seq, (device, second) in enumerate(keys)
    ]
    settings = {ROWS_PER_TASK_SETTING: "2000", HOT_ROWS_SETTING: "500"}
    with overridden(spark, settings), shuffled_rows(spark) as metrics:
        restart_devices(*stores, load(spark, tables(readings=readings), "readings"))
    rows_per_file = stores[0].read().groupBy(F.input_file_name()).count()
    row_counts = [n_rows for _, n_rows in collect_rows(rows_per_file)]
    assert sum(row_counts) == 6000 + 18_000 + 60
    assert metrics.most_in_a_task < 2000
    assert max(row_counts) < 2 * 2000


@pytest.mark.parametrize("large", [False, True])
def test_restart_handles_nulls_duplicates_and_mixed_case(
    spark, tables, stores, large, request
):
    if large:
        request.getfixturevalue("as_if_large")
    retained_rows = [
        *2 * make_actual_rows("other", [1]),
        *make_actual_rows(None, [2]),
        (9, "other", *4 * [None]),
    ]
    deleted_rows = make_actual_rows("METER0", [3]) + make_actual_rows("unplaced", [4])
    edge_case_rows = [
        (1000, "Meter0", 0, 1, None, MIDNIGHT_EPOCH_SECONDS, None),
        (1001, "unplaced", 0, None, 1.0, MIDNIGHT_EPOCH_SECONDS, 0),
        (1002, "unplaced", 0, 1, 1.0, None, 0),
        (1003, None, 0, 1, 6.0, MIDNIGHT_EPOCH_SECONDS, 0),
        *2 * [(1004, "new", None, 1, 7.0, -1, 0)],
    ]
    readings = load(
        spark, tables(readings=make_minute_bursts(4, 2) + edge_case_rows), "readings"
    )
    stores[0].append(frame(spark, ACTUALS_SCHEMA, retained_rows + deleted_rows))
    restart_devices(*stores, readings)
    cleaned_rows = collect_rows(clean_history(readings).select(*stores[0].schema.names))
    assert_same_rows(stores[0].read(), retained_rows + cleaned_rows)


def test_restart_is_noop_without_readings(spark, tables):
    data_dir = tables(actual_values=make_actual_rows("A", [1, 2]))
    assert collect_rows(device_restart_reset(spark, data_dir)) == [
        ("a", False, 2, 0, 3.0)
    ]
