"""Test the coordinator's end-to-end shuffle volume."""

from tests.building import MIDNIGHT_EPOCH_SECONDS, make_model_row
from tests.shuffles import make_minute_bursts, shuffled_rows
from wattloom.streaming.coordinator import coordinator_retrain_stream


def test_actuals_and_forecasts_are_shuffled_at_minute_granularity(spark, tables):
    readings = make_minute_bursts(10, 10)
    models = [
        make_model_row(i, f"meter{i}", uploaded=MIDNIGHT_EPOCH_SECONDS)
        for i in range(10)
    ]
    with shuffled_rows(spark) as metrics:
        flushes = coordinator_retrain_stream(
            spark, tables(readings=readings, model_store=models)
        )
    assert flushes.where("size(predictions) = 60").count() == 100
    assert flushes.where("model_version = 'initial'").count() == 90
    assert metrics.rows < 1.4 * len(readings)
