"""Tests for scratch storage and for jobs leaving the caller's session unchanged."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from wattloom.session import new_scratch_path, run_concurrently, staged
from wattloom.sinks.database import Database
from wattloom.streaming.minutes import messages_to_actuals_stream


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf=settings)


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs://shared/tmp/"})
    assert new_scratch_path(spark, "job").startswith("hdfs://shared/tmp/wattloom/job-")


def test_cluster_does_not_fall_back_to_local_storage():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "job")
    with pytest.raises(ValueError, match="database.url"):
        Database.from_settings(
            mock_cluster_session({"spark.checkpoint.dir": "/shared"})
        )


def test_staging_dir_is_removed_on_exit(spark):
    with staged(spark.range(3)) as df:
        staging_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3 and staging_dir.exists()
    assert not staging_dir.exists()


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
