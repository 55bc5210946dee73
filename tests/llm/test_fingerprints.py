"""Test winnowing against a reference implementation and verify its match guarantee."""

from random import Random

import numpy as np
import pytest

from tests.building import frame
from tests.comparing import collect_dicts, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from wattloom.llm.arrays import mix64
from wattloom.llm.fingerprints import (
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
    winnow,
)


def reference_winnow(text: str | None, k: int, window_size: int) -> tuple[tuple, tuple]:
    if not text:
        return (), ()
    code_points = [*map(ord, text), *[2**32 - 1] * (k - len(text))]
    powers = [pow(0x9E3779B97F4A7C15, k - 1 - pos, 2**64) for pos in range(k)]
    raw_hashes = [
        sum(map(int.__mul__, code_points[i : i + k], powers))
        for i in range(len(code_points) - k + 1)
    ]
    hashes = (
        mix64(np.array([value % 2**64 for value in raw_hashes], np.uint64)) >> 16
    ).tolist()
    starts = range(max(len(hashes) - window_size + 1, 1))
    windows = (range(len(hashes))[start : start + window_size] for start in starts)
    selected_positions = sorted(
        {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
    )
    return tuple(hashes[pos] for pos in selected_positions), tuple(selected_positions)


@pytest.mark.parametrize("k, window", [(1, 1), (5, 4), (12, 21)])
def test_selects_rightmost_minimum_hash_per_window(spark, k, window):
    rng = Random(k)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 90,
        "ab" * 45,
        "ab" * 45,
        generate_text(rng, 11_000),
    ]
    texts += [generate_text(rng, 9)[:length] for length in range(1, 36)]
    docs = with_conflicting_columns(
        frame(spark, "text string", [(text,) for text in texts])
    )
    actual = [
        row["fingerprint"]
        for row in collect_dicts(fingerprint_documents(docs, k, window))
    ]
    assert actual == [reference_winnow(text, k, window) for text in texts]


def test_shared_passage_at_guarantee_threshold_matches_at_correct_offset(spark):
    rng, rows = Random(1), []
    for _ in range(200):
        passage = generate_text(rng, 32)[:32]
        left_pad, right_pad = (
            generate_text(rng, rng.randint(0, 9), alphabet) for alphabet in ("AB", "CD")
        )
        rows.append(
            (
                left_pad + passage + left_pad,
                right_pad + passage + right_pad,
                len(left_pad) - len(right_pad),
            )
        )
    pairs_df = frame(spark, "left string, right string, shift int", rows)
    matches_df = pairs_df.select(
        "shift", matching_positions(winnow("left"), winnow("right"))
    )
    assert all(
        shift in [a - b for a, b in positions]
        for shift, positions in collect_rows(matches_df)
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c, d = (generate_text(Random(seed), 2000) for seed in range(4))
    rows = [(a, a), (a + b + c, a + b + d), (a, b), (None, ""), (a, None)]
    pairs_df = frame(spark, "left string, right string", rows)
    similarities = [
        value
        for (value,) in collect_rows(
            pairs_df.select(jaccard_similarity(winnow("left"), winnow("right")))
        )
    ]
    assert similarities == pytest.approx([1, 0.5, 0, 1, 0], abs=0.02)
    assert fingerprint_documents(frame(spark, "text string", [])).isEmpty()
