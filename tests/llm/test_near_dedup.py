"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tests.building import frame
from tests.comparing import collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    apply_random_edits,
    generate_text,
    assign_random_ids,
)
from wattloom.llm import near_dedup
from wattloom.llm.components import connected_components
from wattloom.llm.minhash import MinHash


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def expected_groups(texts: dict, n: int, threshold: str) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = corpus.split_on_whitespace(corpus.lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (n_shared := len(shingles[a] & shingles[b]))
        and Fraction(n_shared, len(shingles[a]) + len(shingles[b]) - n_shared)
        >= Fraction(threshold)
    ]
    labels = reference_connected_components(texts, edges)
    return sorted(
        (node, len(shingles[node]), label, node == label)
        for node, label in labels.items()
    )


def test_groups_exact_transitive_and_threshold_matches(spark):
    rng = Random(1)
    base_text = generate_text(rng, 200)
    long_text = generate_text(rng, 30_000)
    texts = [
        *2 * EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "words two",
        base_text,
        base_text.replace(" ", "\n "),
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 300)]
    for _ in range(8):
        texts.append(base_text := apply_random_edits(rng, base_text, 4))
    for prefix, n_shared in (("at", 85), ("below", 84)):
        texts += [
            " ".join(f"{prefix}{i}" for i in range(size + 2))
            for size in (100, n_shared)
        ]
    texts = assign_random_ids(rng, texts)
    groups_df = near_dedup.near_duplicate_groups(
        make_edge_case_documents(spark, texts), MinHash(3, 0.85)
    )
    assert sorted(collect_rows(groups_df)) == expected_groups(texts, 3, "0.85")


def test_finds_all_matches_in_buckets_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 2)
    rng = Random(2)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 100)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(50)]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(40)]
    texts = assign_random_ids(rng, texts)
    deduped_df = near_dedup.drop_near_duplicates(make_edge_case_documents(spark, texts))
    expected_ids = [
        doc_id for doc_id, _, _, is_kept in expected_groups(texts, 5, "0.8") if is_kept
    ]
    assert 10 < len(expected_ids) < 80
    actual = collect_rows(deduped_df.select("doc_id", "text", "label"))
    assert sorted(actual) == [(doc_id, texts[doc_id], "x") for doc_id in expected_ids]


def test_empty_input_returns_no_groups(spark):
    assert near_dedup.near_duplicate_groups(frame(spark, DOCS_SCHEMA, [])).isEmpty()


def test_minhash_signatures_approximate_jaccard_similarity():
    minhash = MinHash(shingle_words=1, n_hashes=1000)
    texts = [" ".join(map(str, range(start, start + 900))) for start in (0, 100)]
    left, right = minhash.signatures(minhash.sets(pa.array(texts)))
    assert (left == right).mean() == pytest.approx(0.8, abs=0.04)


def test_connected_components_handles_path_star_and_degenerate_edges(spark):
    path = Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (7, 7),
        (50, 50),
    ]
    components_df = connected_components(
        frame(spark, "a long, b long", [*edges, edges[0], (None, 3)])
    )
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(collect_rows(components_df)) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )
