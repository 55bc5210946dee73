"""Test the windowing and cleaning rules on small worked examples."""

from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from wattloom.operators.windows import with_burst_start, with_window_status
from wattloom.plans.history import clean_history, upsert_readings, merged_seconds_table
from wattloom.schemas import READINGS_SCHEMA, TIME, VALUE
from wattloom.sources.tables import table_path
from wattloom.streaming.flushes import CoordinatorFlush
from wattloom.streaming.job import StreamConfig


def make_reading(
    seq, timestamp, value=1.0, device="a", sensor=1, ms=None, created=None
):
    return (
        seq,
        device,
        1000 * seq if ms is None else ms,
        sensor,
        value,
        timestamp,
        created,
    )


def collect_statuses(spark, rows, allowed_seconds=0):
    status_df = with_window_status(
        frame(spark, READINGS_SCHEMA, rows), allowed_seconds=allowed_seconds
    )
    return [
        status
        for _, status in sorted(collect_rows(status_df.select("arrival_seq", "status")))
    ]


def test_keeps_latest_reading_and_fills_gaps_with_mean(spark):
    rows = [
        make_reading(1, 0, 10.0, created=0),
        make_reading(2, 0, 20.0, created=4900),
        make_reading(3, 2, 30.0),
        make_reading(4, 3, 99.0, created=0),
        make_reading(5, 3, None, created=4700),
    ]
    cleaned = clean_history(frame(spark, READINGS_SCHEMA, rows))
    expected_by_second = {
        0: (20.0, 100.0, True),
        2: (30.0, 200.0, True),
        3: (25.0, 300.0, False),
    }
    expected = [
        (second, *expected_by_second.get(second, (25.0, 200.0, False)))
        for second in range(60)
    ]
    assert_same_rows(
        cleaned.select(TIME, VALUE, "message_delay", "is_observed"), expected
    )
    assert cleaned.select("actual_id").distinct().count() == 60


def test_infinite_value_is_excluded_from_minute_mean(spark):
    rows = [make_reading(1, 0, 10.0), make_reading(2, 1, float("inf"))]
    assert collect_rows(
        clean_history(frame(spark, READINGS_SCHEMA, rows)).select(VALUE).distinct()
    ) == [(10,)]


def test_window_closes_when_any_sensor_on_same_device_reaches_window_end(spark):
    rows = [
        make_reading(1, 59),
        make_reading(2, 900, device="A"),
        make_reading(3, 0),
        make_reading(4, 60, sensor=2),
        make_reading(5, 58),
    ]
    assert collect_statuses(spark, rows) == [
        "released",
        "open",
        "released",
        "open",
        "late",
    ]


def test_allowed_lateness_delays_window_close(spark):
    rows = [
        make_reading(seq, timestamp)
        for seq, timestamp in enumerate([0, 69, 1, 70, 2, 245, 119, 239])
    ]
    expected = ["released"] * 4 + ["late", "open", "late", "open"]
    assert collect_statuses(spark, rows, allowed_seconds=10) == expected


def test_burst_ends_only_after_gap_over_one_second(spark):
    rows = [
        make_reading(seq, 0, ms=ms)
        for seq, ms in enumerate([0, 1000, 1000, 2001, 2001])
    ]
    bursts = with_burst_start(frame(spark, READINGS_SCHEMA, rows), ["device"])
    assert_same_rows(bursts.groupBy("first_ms").count(), [(0, 3), (2001, 2)])


def test_repeated_upsert_preserves_values_and_does_not_rewrite_other_partitions(
    spark, tmp_path
):
    table = merged_seconds_table(spark, str(tmp_path))
    upsert_readings(
        table,
        frame(
            spark,
            READINGS_SCHEMA,
            [make_reading(1, 0, 1.0), make_reading(2, 86400, 2.0)],
        ),
    )
    first_day_files = {file for file in table.read().inputFiles() if "=0/" in file}
    for _ in range(2):
        upsert_readings(
            table, frame(spark, READINGS_SCHEMA, [make_reading(3, 86401, None)])
        )
    counts = table.read().groupBy("merge_action", VALUE).count()
    assert_same_rows(counts, [("inserted", 1.0, 60), ("updated", None, 60)])
    assert first_day_files and first_day_files < set(table.read().inputFiles())


def test_coordinator_clears_device_rows_only_on_fresh_start(spark, tables, tmp_path):
    rows = [
        make_reading(1, 0),
        make_reading(2, 0, device="A"),
        make_reading(3, 0, device="b"),
    ]
    source = table_path(tables(readings=rows), "readings")

    def run_job(work_dir, devices=None):
        paths = {"sink": f"{tmp_path}/sink", "work": f"{tmp_path}/{work_dir}"}
        job = CoordinatorFlush(spark, StreamConfig(source, devices=devices, **paths))
        return job.run().finish().actuals.read().groupBy("device").count()

    assert_same_rows(run_job("first"), [("a", 60), ("A", 60), ("b", 60)])
    assert_same_rows(run_job("first"), [("a", 60), ("A", 60), ("b", 60)])
    assert_same_rows(run_job("second", ["a"]), [("a", 60), ("b", 60)])
