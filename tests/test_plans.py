"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.joins import join_lookup
from wattloom.plans import accuracy, arrivals, features, file_checks, history, quality
from wattloom.session import overridden


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(quality.series_summary(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(sensor_id)]" in plan
    assert "struct<device:string,sensor_id:bigint,sensor_energy_value:double>" in plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (history.dedup_keep_last, 1),
        (history.gap_fill_backfill, 2),
        (accuracy.forecast_accuracy, 2),
        (accuracy.forecast_coverage, 1),
        (arrivals.idle_gap_batches, 1),
        (features.lag_samples, 1),
    ],
)
def test_core_plans_have_expected_shuffles_and_no_python_udfs_or_joins(
    spark, sample_dir, query, shuffles
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan and "Join" not in plan


def test_latest_rows_are_limited_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(features.latest_600_actuals(spark, sample_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*600, Partial", plan)


def test_line_regex_is_evaluated_once(spark, sample_dir):
    assert (
        get_executed_plan(file_checks.gaps_per_minute_report(spark, sample_dir)).count(
            "RLIKE"
        )
        == 1
    )


def test_join_lookup_enables_skew_join_between_aggregations_on_join_key(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 99) key", "id"
    )
    starts_df = df.groupBy("key").agg(F.min("id").alias("start"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def uses_skew_join(joined_df: DataFrame) -> bool:
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") - F.col("start")))
        totals_df.collect()
        return "skew=true" in get_executed_plan(totals_df)

    with overridden(spark, settings):
        assert not uses_skew_join(df.join(starts_df, "key"))
        assert uses_skew_join(join_lookup(df, starts_df, ["key"]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", [arrivals.idle_gap_batches, arrivals.late_readings])
def test_hot_key_adds_at_most_one_file_scan(spark, sample_dir, query):
    assert get_executed_plan(query(spark, sample_dir)).count("FileScan") <= 2


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_filter_is_pushed_down(spark, sample_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(arrivals.late_readings(spark, sample_dir))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(device", plan)
