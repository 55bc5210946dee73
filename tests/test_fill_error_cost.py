"""Tests for per-task row counts when computing the mean imputation error."""

from tests.building import MIDNIGHT_EPOCH_SECONDS
from tests.comparing import collect_rows
from tests.shuffles import make_minute_bursts, shuffled_rows
from wattloom.plans.quality import mean_fill_error
from wattloom.session import ROWS_PER_TASK_SETTING, overridden


def test_mean_fill_error_bounds_rows_per_task(spark, tables):
    on_time = make_minute_bursts(1, 200)[1:]
    data_dir = tables(
        readings=[
            *on_time,
            (20_000, "meter0", 10**9, 1, 8.0, MIDNIGHT_EPOCH_SECONDS, None),
        ]
    )
    with overridden(spark, {ROWS_PER_TASK_SETTING: "400"}), shuffled_rows(
        spark
    ) as shuffle_metrics:
        assert collect_rows(mean_fill_error(spark, data_dir)) == [
            ("meter0", 1, 1, 3.0, 3.0)
        ]
    assert shuffle_metrics.most_in_a_task < 1200
