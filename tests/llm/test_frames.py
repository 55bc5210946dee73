"""Test the lifecycle and cleanup of intermediate tables."""

import pytest

from tests.comparing import collect_rows
from wattloom.filesystem import FileSystem
from wattloom.llm.frames import saved, scratch


def test_failure_deletes_scratch_tables_and_preserves_saved_tables(spark):
    with pytest.raises(RuntimeError), scratch() as save:
        temp_df = save(spark.range(4))
        temp_files = temp_df.inputFiles()
        total_df = saved(temp_df.selectExpr("sum(id) AS total"))
        raise RuntimeError
    assert temp_files and not any(
        FileSystem(spark, path).exists(path) for path in temp_files
    )
    assert collect_rows(total_df) == [(6,)]
