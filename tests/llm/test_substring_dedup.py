"""Test substring deduplication against a reference implementation that tracks every k-word window."""

from random import Random

import pytest

from tests.building import frame
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    apply_random_edits,
    generate_text,
    assign_random_ids,
    split_on_whitespace,
)
from tests.test_plans import get_executed_plan
from wattloom.llm import de_bruijn, kmers
from wattloom.llm.substring_dedup import remove_repeated_passages


def find_duplicate_word_positions(texts: dict, k: int) -> dict[int, set[int]]:
    seen = set()
    duplicate_positions = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = split_on_whitespace(texts[doc_id])
        for start in range(len(words) - k + 1):
            if (window := tuple(words[start : start + k])) in seen:
                duplicate_positions[doc_id].update(range(start, start + k))
            seen.add(window)
    return duplicate_positions


def assert_removes_duplicate_passages(spark, texts: dict, k: int) -> None:
    duplicate_positions = find_duplicate_word_positions(texts, k)
    results = collect_dicts(
        remove_repeated_passages(make_edge_case_documents(spark, texts), k)
    )
    assert sorted(row["doc_id"] for row in results) == sorted(texts)
    for row in results:
        text, expected_removed = (
            texts[row["doc_id"]],
            duplicate_positions[row["doc_id"]],
        )
        words = split_on_whitespace(text)
        assert split_on_whitespace(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in expected_removed
        ]
        assert expected_removed or row["text"] == text
        assert (row["n_words"], row["n_removed"], row["words"]) == (
            len(words),
            len(expected_removed),
            "x",
        )
        assert [pos for span in row["removed"] for pos in range(*span)] == sorted(
            expected_removed
        )


def test_removes_duplicate_documents_passages_and_repeats_across_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(kmers, "BATCH_BYTES", 3000)
    rng = Random(1)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 20)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *5 * [base],
        base.replace(" ", "\r\n\t"),
        base.upper(),
        long_text,
        long_text[999:],
    ]
    texts += [apply_random_edits(rng, base, 3) for _ in range(30)]
    texts += [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, n % 3)}"
        for n in range(20)
    ]
    texts += [
        passage.partition(" ")[2],
        "a " * 100,
        "x y z " * 30,
        f"{passage} {passage}",
    ]
    assert_removes_duplicate_passages(spark, assign_random_ids(rng, texts), 20)


def test_handles_highly_branched_graph_with_hash_collisions(spark, monkeypatch):
    original_kmer_hashes = kmers._kmer_hashes

    def compute_colliding_hashes(texts, k):
        hashes, bounds = original_kmer_hashes(texts, k)
        return hashes >> 55 << 55, bounds

    monkeypatch.setattr(kmers, "_kmer_hashes", compute_colliding_hashes)
    rng = Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 25))) for _ in range(60)]
    assert_removes_duplicate_passages(spark, assign_random_ids(rng, texts), 6)


def test_unitigs_split_only_at_branch_nodes(spark):
    walks = [(1, 0, 5, "a b c d e f g"), (2, 10, 5, "x b c d e f y")]
    walks = frame(spark, "doc_id long, start int, n_edges int, words string", walks)
    assert sorted(collect_rows(de_bruijn.compact_unitigs(walks, 3))) == [
        (1, 0, 1, "a b c"),
        (1, 1, 3, "b c d e f"),
        (1, 4, 1, "e f g"),
        (2, 10, 1, "x b c"),
        (2, 14, 1, "e f y"),
    ]


def test_downstream_filter_does_not_evaluate_udf_twice(spark):
    result = remove_repeated_passages(frame(spark, DOCS_SCHEMA, [(1, "a b")])).where(
        "n_removed = 0"
    )
    assert get_executed_plan(result).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    result = remove_repeated_passages(frame(spark, DOCS_SCHEMA, rows))
    assert collect_rows(result) == [(*row, 0, 0, ()) for row in rows]
