"""Test vectorized word and n-gram operations against plain Python equivalents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_on_whitespace
from wattloom.llm import arrays

TEXTS_STRATEGY = st.lists(st.none() | st.text("ab \n\x00é😀", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, n):
    words = arrays.split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    hashes, bounds = arrays.ngram_hashes(arrays.word_hashes(words), words.bounds, n)
    pairs = set()
    for text, start, stop in zip(texts, bounds, bounds[1:]):
        expected_words = split_on_whitespace(text)
        ngrams = [
            tuple(expected_words[i : i + n]) for i in range(len(expected_words) - n + 1)
        ]
        pairs.update(zip(ngrams, hashes[start:stop].tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * pos + "b" + "a" * (39 - pos) for pos in range(40)]
    words = arrays.split_words(
        pa.array([" ".join([*variants, "a" * 40, "a" * 40 + "\0"])])
    )
    assert len(set(arrays.word_hashes(words).tolist())) == 42


def test_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, "int64")})
        for keys in ([1, 2], [], [2, 2, 3])
    ]
    groups = [
        group["key"].to_pylist()
        for group in arrays.iter_sorted_groups(batches, ["key"])
    ]
    assert groups == [[1], [2, 2, 2], [3]]
