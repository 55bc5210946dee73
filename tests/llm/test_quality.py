"""Test the quality classifier on synthetic high- and low-quality texts and edge-case rows."""

from random import Random

import pytest

from tests.building import frame
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from wattloom.llm.quality import filter_quality, score_quality, train_quality_model

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(rng: Random, n_batches: int) -> list[tuple[str, int]]:
    def generate_batch():
        clean_text = generate_text(rng, 60)
        uppercase_text = generate_text(rng, 60).upper().replace(" ", "!! ")
        return (
            (clean_text, 1),
            (generate_text(rng, 200), 1),
            (uppercase_text, 0),
            ((generate_text(rng, 3) + " ") * 20, 0),
        )

    return [example for _ in range(n_batches) for example in generate_batch()]


@pytest.fixture(scope="module")
def tables(spark):
    texts, labels = zip(*generate_labelled_texts(Random(1), 20))
    docs = [*enumerate(texts), (0, texts[0]), (None, "no id"), (90, None)]
    labels = [
        *enumerate(labels),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (90, 1),
        (99, 0),
    ]
    return with_conflicting_columns(frame(spark, DOCS_SCHEMA, docs)), frame(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(tables):
    return train_quality_model(*tables, steps=4000)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = Random(2)
    repetitive_suffix_text = generate_text(rng, 500) + " again and" * 40_000
    rows = [*generate_labelled_texts(rng, 10), (repetitive_suffix_text, 0)]
    docs = with_conflicting_columns(frame(spark, "text string, truth int", rows))
    scored_rows = collect_dicts(score_quality(docs, model))
    assert [round(row["score"]) for row in scored_rows] == [
        row["truth"] for row in scored_rows
    ]
    filtered_df = filter_quality(docs, model)
    assert sorted(collect_rows(filtered_df)) == sorted(
        collect_rows(docs.where("truth = 1"))
    )


def test_scores_are_independent_of_partitioning(spark, model):
    docs = frame(
        spark,
        "text string",
        [(text,) for text in 2 * [*EDGE_CASE_TEXTS, "a b c a b c"]],
    )
    scores, repartitioned_scores = (
        set(collect_rows(score_quality(docs.repartition(n), model))) for n in (1, 5)
    )
    assert scores == repartitioned_scores and len(scores) == len(EDGE_CASE_TEXTS) + 1
    assert {(None, 0.5), ("", 0.5)} < scores and all(
        0 <= score <= 1 for _, score in scores
    )


def test_empty_training_sample_yields_neutral_scores(spark, tables):
    docs, labels = tables
    untrained_model = train_quality_model(docs.limit(0), labels)
    for model in (untrained_model, train_quality_model(docs, labels, max_bytes=0)):
        assert collect_rows(score_quality(docs, model).select("score").distinct()) == [
            (0.5,)
        ]
    assert score_quality(docs.limit(0), model).isEmpty()
