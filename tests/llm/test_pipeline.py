"""Test that each pipeline stage removes only the test data injected for that stage."""

from random import Random

import corpus_pipeline
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from wattloom.llm.frames import saved
from wattloom.llm.tables import load


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(1)
    passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 15)
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(40)} | {
        40: None,
        41: "",
    }
    low_quality_texts = {
        doc_id: generate_text(rng, 100).upper().replace(" ", "$$$ ")
        for doc_id in range(100, 120)
    }
    labels = [(doc_id, 1, 0) for doc_id in range(20)] + [
        (doc_id, 0, 0) for doc_id in range(100, 110)
    ]
    texts[1] += f"\n{passage}"
    injected_texts = {
        200: texts[0],
        201: apply_random_edits(rng, texts[0], 2),
        202: passage,
    }
    injected_texts |= {
        203: f"{passage}\n{generate_text(rng, 50)}",
        204: f"{generate_text(rng, 80)} {benchmark_text}",
    }
    all_texts = texts | low_quality_texts | injected_texts
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in all_texts.items()
    ]
    rows += [rows[2], (None, texts[3], None, None, None)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = input_df = with_conflicting_columns(load(spark, data_dir, "documents"))
    *filter_stages, (_, pack_stage) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), expected_dropped_ids in zip(
        filter_stages,
        [set(low_quality_texts), {200, 201, None}, {202}, {204}],
        strict=True,
    ):
        ids_before, docs = set(collect_rows(docs.select("doc_id"))), saved(
            stage(spark, docs, data_dir)
        )
        assert docs.dtypes == input_df.dtypes
        assert {
            doc_id
            for (doc_id,) in ids_before - set(collect_rows(docs.select("doc_id")))
        } == expected_dropped_ids

    output_rows = collect_dicts(docs)
    texts[203] = injected_texts[203].removeprefix(f"{passage}\n")
    assert sorted((row["doc_id"], row["text"]) for row in output_rows) == sorted(
        texts.items()
    )
    assert all(row["n_chars"] == len(row["text"] or "") for row in output_rows)
    assert {
        row["doc_id"] for row in collect_dicts(pack_stage(spark, docs, data_dir))
    } == set(texts)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
