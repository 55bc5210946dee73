"""Tests for the shuffle cost of streaming forecasts."""

from tests.building import make_model_row
from tests.shuffles import make_minute_bursts, shuffled_rows
from wattloom.streaming.minutes import minute_forecast_stream


def test_closed_minutes_are_cleaned_and_forecast_without_extra_row_shuffles(
    spark, tables
):
    readings = make_minute_bursts(10, 10)
    models = [make_model_row(i, f"meter{i}") for i in range(10)]
    with shuffled_rows(spark) as shuffle_metrics:
        forecasts_df = minute_forecast_stream(
            spark, tables(readings=readings, model_store=models)
        )
    assert forecasts_df.count() == 10 * 9 * 60
    assert shuffle_metrics.rows < 2.4 * len(readings)
