"""Helpers for forcing large-data code paths and running test queries concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from wattloom.operators.ordering import HOT_ROWS_SETTING
from wattloom.session import overridden
from wattloom.sinks.stores import SHARDS_SETTING
from wattloom.streaming.state import COMPACTION_INTERVAL_SETTING

MAX_CONCURRENT_QUERIES = 5


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: hot keys, chunking, sharding, no auto-broadcast."""
    settings = {
        HOT_ROWS_SETTING: "10",
        SHARDS_SETTING: "3",
        COMPACTION_INTERVAL_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings), patch(
        "wattloom.operators.series.CHUNK_ROWS", 600
    ):
        yield


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[str, Future]:
    """Run ``check(name)`` for each selected test that uses the requesting fixture.

    A query on small tables leaves most cores idle, so several run concurrently. Each test then
    reads its own result from the returned futures.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in test_items]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(check, name) for name in names}
