"""Tests for the shuffle cost of coordinator ingestion."""

from pyspark.sql import functions as F

from tests.shuffles import make_minute_bursts, shuffled_rows
from wattloom.operators.ordering import HOT_ROWS_SETTING, repartition_by_key
from wattloom.session import ROWS_PER_TASK_SETTING, overridden
from wattloom.streaming.flushes import coordinator_flush_stream


def test_flush_shuffles_each_reading_once(spark, tables):
    readings = make_minute_bursts(10, 10)
    with shuffled_rows(spark) as shuffle_metrics:
        assert coordinator_flush_stream(
            spark, tables(readings=readings)
        ).count() == len(readings)
    assert shuffle_metrics.rows < 1.2 * len(readings)


def test_repartition_by_key_isolates_hot_key_and_preserves_rows(spark):
    df = spark.range(4000).selectExpr("if(id % 2 = 0, 0, nullif(id, 1)) key")
    with overridden(spark, {HOT_ROWS_SETTING: "100", ROWS_PER_TASK_SETTING: "200"}):
        split = repartition_by_key(df, ["key"])
    assert split.hot.count() == split.gathered.count() == 2000
    partition_sizes_df = split.gathered.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.where("count > 200").isEmpty()
