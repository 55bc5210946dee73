"""Tests that scans over split series match window functions and spread hot keys across tasks."""

from itertools import accumulate
from random import Random
from time import monotonic

import pytest
from pyspark.sql import functions as F

from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from wattloom.operators import ordering
from wattloom.operators.user_functions import LookBack, WindowFold, apply_per_minute
from wattloom.schemas import READINGS_SCHEMA, VALUE
from wattloom.session import overridden


@pytest.mark.parametrize("hot_rows", ["1", "100", "100000"])
def test_scans_match_sequential_reference(spark, hot_rows):
    rng, rows, expected = Random(1), [], []
    lengths = {"hot": 900, "warm": 150, "single": 1, **dict.fromkeys("abcdefgh", 5)}
    for key, length in lengths.items():
        sort_keys = sorted(rng.sample(range(-(2**61), 2**61), length))
        values = [rng.choice([None, rng.randint(-99, 99)]) for _ in sort_keys]
        rows += [(key, *row) for row in zip(sort_keys, values)]
        non_null_prefixes = list(
            accumulate(([] if v is None else [v] for v in values), initial=[])
        )
        for index, sort_key in enumerate(sort_keys):
            exclusive_prefix = non_null_prefixes[index]
            inclusive_prefix = non_null_prefixes[index + 1]
            running_stats = (
                (sum(inclusive_prefix), max(inclusive_prefix))
                if inclusive_prefix
                else (None, None)
            )
            preceding_stats = (
                (max(exclusive_prefix), min(exclusive_prefix))
                if exclusive_prefix
                else (None, None)
            )
            expected.append(
                (key, sort_key, index + 1, length, *running_stats, *preceding_stats)
            )
    rng.shuffle(rows)

    series_df = frame(spark, "key string, place bigint, value bigint", rows)
    with overridden(spark, {ordering.HOT_ROWS_SETTING: hot_rows}):
        result_df = ordering.SeriesOrder(series_df, ["key"], ["place"]).scan(
            series_df,
            position=ordering.position(),
            length=ordering.series_length(),
            total=ordering.running_sum("value"),
            highest=ordering.running_max("value"),
            highest_before=ordering.max_before("value"),
            lowest_before=ordering.min_before("value"),
        )
    assert_same_rows(result_df.drop("value"), expected)


@pytest.mark.parametrize("time", ["id", "7L"], ids=["moving clock", "stuck clock"])
def test_hot_key_is_distributed_across_tasks(spark, time):
    df = spark.range(600_000).selectExpr(
        "'hub' AS key", f"{time} AS time", "id * id AS row_id"
    )
    settings = {
        ordering.HOT_ROWS_SETTING: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        order = ordering.SeriesOrder(df, ["key"], ["time", "row_id"])
        numbered_df = order.scan(df, n=ordering.position()).withColumn(
            "task", F.spark_partition_id()
        )
        correct_count = F.count_if((F.col("n") - 1) ** 2 == F.col("row_id"))
        partition_sizes = [
            size
            for _, size in collect_rows(numbered_df.groupBy("task").agg(correct_count))
        ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 200_000


def test_planning_is_fast_at_max_block_count(spark):
    df = spark.range(50_000).selectExpr("'hub' AS key", "id")
    settings = {ordering.HOT_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "20000"}
    with overridden(spark, settings):
        order = ordering.SeriesOrder(df, ["key"], ["id"])
    start_time = monotonic()
    assert order.scan(df, n=ordering.position()).where("n = id + 1").count() == 50_000
    assert monotonic() - start_time < 60


@pytest.mark.usefixtures("as_if_large")
def test_look_back_crosses_chunk_boundaries(spark):
    values = [float(index * index % 101) for index in range(1500)]
    readings = [(seq, "a", 0, 1, value, 30, None) for seq, value in enumerate(values)]
    lagged_product = LookBack(
        lambda lag: F.col(VALUE) * lag(VALUE, 3), F.sum, look_back=3
    )
    result_df = apply_per_minute(
        frame(spark, READINGS_SCHEMA, readings),
        {"total": F.sum(VALUE)},
        {"product": lagged_product},
    )
    product_sum = sum(lagged * current for lagged, current in zip(values, values[3:]))
    assert_same_rows(result_df, [("a", 1, 0, sum(values), product_sum)])


def test_rejects_lag_exceeding_look_back(spark):
    out_of_range_lag = LookBack(lambda lag: lag(VALUE, 2), F.max)
    with pytest.raises(ValueError, match="does not reach"):
        apply_per_minute(
            frame(spark, READINGS_SCHEMA, []), {}, {"too_far": out_of_range_lag}
        )


def test_window_fold_processes_all_rows_in_order(spark):
    readings = [(seq, "a", 0, 1, 1.0, 30, None) for seq in reversed(range(5000))]
    sum_fold = WindowFold(lambda rows: F.aggregate(rows[VALUE], F.lit(0.0), _add), _add)
    order_fold = WindowFold(
        lambda rows: rows["arrival_seq"], lambda left, right: F.concat(left, right)
    )
    result_df = apply_per_minute(
        frame(spark, READINGS_SCHEMA, readings),
        {},
        {"sum": sum_fold, "order": order_fold},
    )
    assert collect_rows(result_df) == [("a", 1, 0, 5000.0, tuple(range(5000)))]


def _add(left, right):
    return left + right
