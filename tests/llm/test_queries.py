"""Test the built-in queries on the sample tables against reference SQL or by held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from wattloom.llm import queries, statements
from wattloom.llm.tables import load


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.passage_removals, statements.PASSAGE_REMOVALS_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result, (columns, expected) = query(spark, sample_dir), run_sql(
        statement, sample_dir
    )
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs = load(spark, sample_dir, "documents")
    held_out = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert held_out.select(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_quality_recall_per_label_on_held_out_documents(spark, sample_dir):
    labels = load(spark, sample_dir, "labels")
    held_out = (
        queries.document_quality(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    accuracy = F.expr("avg(int(quality = predicted))")
    recalls = dict(held_out.groupBy("quality").agg(accuracy).collect())
    assert recalls[0] > 0.9 and recalls[1] > 0.97


def test_sequence_packing_is_near_optimal(spark, sample_dir):
    layout = queries.sequence_layout(spark, sample_dir)
    n_sequences, n_tokens = layout.select(
        F.count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert n_sequences < n_tokens / queries.SEQUENCE_TOKENS + 2
