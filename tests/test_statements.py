"""Tests that each query matches its reference SQL statement, where one exists."""

from functools import partial

import pytest

from tests.building import write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.running import run_checks_concurrently
from wattloom.queries import all_queries
from wattloom.statements import load_sql_statements

QUERIES = all_queries()
SQL_QUERY_NAMES = sorted(load_sql_statements())


def compare(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return run_checks_concurrently(request, partial(compare, spark, sample_dir))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, data_dir).collect()
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_tables_return_empty_results(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


@pytest.mark.parametrize(
    "other", [[(1, 2.001)], [(1, None)], [(2, 2.0)], [], 2 * [(1, 2.0)]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)
