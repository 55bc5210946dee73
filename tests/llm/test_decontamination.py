"""Test decontamination against a brute-force n-gram search."""

import re
from random import Random

import pytest

from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    lower,
    generate_text,
    assign_random_ids,
)
from wattloom.llm import decontamination
from wattloom.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_words(text: str | None) -> tuple:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def expected_report(doc_id: int, text: str | None, items: list[tuple]) -> tuple:
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = extract_words(item_text)
        for start in range(max(len(words) - 9, 1)):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    words = extract_words(text)
    spans = [
        (offset, n)
        for offset in range(len(words))
        for n in range(1, min(10, len(words) - offset) + 1)
    ]
    hits = tuple(
        (offset, n)
        for offset, n in spans
        if words[offset : offset + n] in item_ids_by_ngram
    )
    hit_positions = {pos for offset, n in hits for pos in range(offset, offset + n)}
    item_ids = {
        item_id
        for offset, n in hits
        for item_id in item_ids_by_ngram[words[offset : offset + n]]
    } - {None}
    return (
        doc_id,
        len(words),
        len(hit_positions),
        hits,
        tuple(sorted(item_ids)),
        bool(hits),
    )


@pytest.mark.parametrize("k, filter_slots", [(6, 1 << 19), (2, 1)])
def test_finds_all_benchmark_ngram_occurrences(spark, monkeypatch, k, filter_slots):
    monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", filter_slots)
    rng = Random(1)
    long_text = generate_text(rng, 40)
    short_text = generate_text(rng, 7)
    null_id_text = generate_text(rng, 12)
    items = [
        (1, long_text),
        (2, long_text),
        (2, long_text),
        (3, short_text),
        (4, "One?"),
        (5, "é i"),
        (6, "ha " * 12),
    ]
    items += [
        (None, null_id_text),
        (7, None),
        (8, "?!"),
        (9, " ".join(rng.choices("xy", k=30))),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        short_text,
        null_id_text,
        long_text.upper(),
        "É I",
        "ha-" * 30,
        f"{long_text} {long_text}",
    ]
    texts += [
        f"{generate_text(rng, 8000)} {short_text}",
        " ".join(rng.choices("xy", k=400)),
    ]
    for start in range(31):
        passage = ",\n".join(long_text.split()[start : start + 9 + start % 3])
        texts.append(
            f"{generate_text(rng, start % 6)} {passage} {generate_text(rng, start % 4)}"
        )
    texts = assign_random_ids(rng, texts)
    report_df = find_contamination(
        make_edge_case_documents(spark, texts),
        frame(spark, BENCHMARK_SCHEMA, items),
        k=k,
    )
    assert sorted(collect_rows(report_df)) == sorted(
        expected_report(*doc, items) for doc in texts.items()
    )


def test_repeated_shared_prompt_avoids_join_explosion(spark):
    # Joining every match position to every benchmark item would produce 400 million rows.
    prompt, n = "a b c d e f g h i j ", 20_000
    benchmark_df = spark.range(n).selectExpr("id AS item_id", f"'{prompt}' AS text")
    docs = frame(spark, DOCS_SCHEMA, [(1, prompt * n), (2, "clean")])
    report_df = find_contamination(docs, benchmark_df).selectExpr(
        "n_hit", "size(hits)", "size(item_ids)"
    )
    assert sorted(collect_rows(report_df)) == [(0, 0, 0), (10 * n, n, n)]
    assert collect_rows(drop_contaminated(docs, benchmark_df)) == [(2, "clean")]


def test_only_contaminated_documents_are_dropped(spark):
    docs = make_edge_case_documents(
        spark, {1: "a leaked answer", 2: "a clean and longer text", 3: None}
    )
    clean_df = drop_contaminated(
        docs, frame(spark, BENCHMARK_SCHEMA, [(1, "Leaked answer.")])
    )
    assert clean_df.columns == docs.columns and sorted(
        collect_rows(clean_df.select("doc_id"))
    ) == [(2,), (3,)]


def test_empty_tables(spark):
    report_df = find_contamination(
        frame(spark, DOCS_SCHEMA, [(1, "a " * 20)]), frame(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_rows(report_df) == [(1, 20, 0, (), (), False)]
    assert find_contamination(
        frame(spark, DOCS_SCHEMA, []), frame(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
