"""Tests for per-task row counts when upserting cleaned minutes into the actuals table."""

from tests.building import MIDNIGHT_EPOCH_SECONDS, make_actual_rows
from tests.comparing import collect_rows
from tests.shuffles import make_minute_bursts, shuffled_rows
from wattloom.plans.history import actuals_minute_upsert
from wattloom.session import ROWS_PER_TASK_SETTING, overridden


def test_upsert_bounds_rows_per_task(spark, tables):
    existing_rows = make_actual_rows(
        "meter0", range(600), start=MIDNIGHT_EPOCH_SECONDS - 100
    )
    data_dir = tables(readings=make_minute_bursts(1, 200), actual_values=existing_rows)
    with overridden(spark, {ROWS_PER_TASK_SETTING: "400"}), shuffled_rows(
        spark
    ) as shuffle_metrics:
        merged_df = actuals_minute_upsert(spark, data_dir)
    action_counts = dict(collect_rows(merged_df.groupBy("merge_action").count()))
    assert action_counts == {"kept": 100, "updated": 500, "inserted": 11_500}
    assert shuffle_metrics.most_in_a_task < 1200
