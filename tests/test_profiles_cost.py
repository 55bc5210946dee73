"""Tests for shuffle cost, task size and malformed input when deriving device series."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from tests.building import MIDNIGHT_EPOCH_SECONDS, frame
from tests.comparing import assert_same_rows, collect_rows
from tests.shuffles import shuffled_rows
from wattloom.plans.profiles import derive_device_series, derive_series
from wattloom.schemas import LINES_SCHEMA
from wattloom.session import ROWS_PER_TASK_SETTING, overridden


def test_large_file_keeps_rows_per_task_bounded(spark, tables):
    times = (
        datetime.fromtimestamp(MIDNIGHT_EPOCH_SECONDS + second, UTC)
        for second in range(4000)
    )
    lines = [
        ("a", line_no, f"1,100,{time:%Y-%m-%d %H:%M:%S}+00")
        for line_no, time in enumerate(times, 2)
    ]
    data_dir = tables(device_csv_lines=[("a", 1, "id,aprt_power,timestamp"), *lines])
    with overridden(spark, {ROWS_PER_TASK_SETTING: "400"}), shuffled_rows(
        spark
    ) as shuffle_metrics:
        derived_df = derive_device_series(spark, data_dir)
    assert shuffle_metrics.most_in_a_task < 1200
    # The lines are on the streamed side of the final join to device start times, so are not buffered.
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Sort" not in derived_df._jdf.queryExecution().executedPlan().toString()
        assert len(collect_rows(derived_df)) == 4 * len(lines)


def test_lines_are_parsed_once_and_derived_rows_are_not_shuffled(spark, tmp_path):
    times = (
        datetime.fromtimestamp(MIDNIGHT_EPOCH_SECONDS + second, UTC)
        for second in range(1000)
    )
    lines = [
        ("a", line_no, f"1,100,{time:%Y-%m-%d %H:%M:%S}+00")
        for line_no, time in enumerate(times, 2)
    ]
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    instrumented_df = frame(spark, LINES_SCHEMA, lines).withColumn(
        "line_text", count_reads_udf("line_text")
    )
    with shuffled_rows(spark) as shuffle_metrics:
        derive_series(instrumented_df, str(tmp_path))
    assert read_count.value == len(lines)
    assert shuffle_metrics.rows < 2.1 * len(lines)


def test_output_files_are_sorted_despite_nulls_duplicates_and_overflow(
    spark, tmp_path, as_if_large
):
    # The malformed lines are synthetic test data.
    lines = [
        ("a b", 2, "1,7.5e1,2026-04-30 00:00:02+00"),
        *2 * [("a b", 3, "1,1,2026-04-30 00:00:00+00")],
        ("a b", 4, "1,100,2026-04-30 01:00:00+01"),
        ("a b", 5, None),
        ("a b", 6, ""),
        ("a b", 7, "1,1e999,2026-04-30 00:00:03+00"),
        ("a b", None, "1,100,2026-04-30 00:00:04+00"),
        (None, 2, "1,100,2026-04-30 00:00:05+00"),
    ]
    derived_df = derive_series(
        frame(spark, LINES_SCHEMA, lines), str(tmp_path), {3: "1.065", 2: "0.87"}
    )
    expected = [(2, 0, 87.0), (3, 0, 106.5), (2, 2, 65.2), (3, 2, 79.9)]
    assert_same_rows(
        derived_df.drop("timestamp_text"), [("a b", *row) for row in expected], 0
    )
    files = sorted(tmp_path.glob("export=current/device=a+b/*.csv"))
    output_lines = [
        line for file in files for line in file.read_text().splitlines()[1:]
    ]
    assert output_lines == [
        f"{sensor_id},{watts},2026-04-30 00:00:0{second}+00"
        for sensor_id, second, watts in expected
    ]


def test_empty_input_returns_no_series(spark, tables):
    assert derive_device_series(spark, tables()).isEmpty()
