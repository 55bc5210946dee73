"""Vectorized word tokenization and n-gram hashing of text batches using flat NumPy arrays.

A ragged array is a flat array plus ``offsets``: row i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Process text in chunks of about this size so that temporary arrays fit in the CPU cache.
RUN_BYTES = 1 << 18

# SplitMix64 constants.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of words delimited by ASCII whitespace, grouped by source text."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of True within each row and return their starts, ends and per-row offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a ragged array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def chunk_rows_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into chunks of about ``target_size``. Oversized rows are not split."""
    split_indices = (
        np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return map(
        slice, [0, *split_indices.tolist()], [*split_indices.tolist(), len(sizes)]
    )


def chunk_texts(texts: pa.Array, target_bytes: int = RUN_BYTES) -> Iterator[slice]:
    return chunk_rows_by_size(np.diff(to_utf8_bytes(texts)[1]) + 1, target_bytes)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from batches sorted by integer keys, avoiding a round trip per group."""
    group_batches, current_key = [], None
    for batch in filter(len, batches):
        row_keys = np.column_stack([batch[key].to_numpy() for key in keys])
        split_indices = np.flatnonzero((row_keys[1:] != row_keys[:-1]).any(axis=1)) + 1
        for start, stop in zip([0, *split_indices], [*split_indices, len(batch)]):
            if group_batches and tuple(row_keys[start]) != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch.slice(start, stop - start))
            current_key = tuple(row_keys[start])
    if group_batches:
        yield pa.Table.from_batches(group_batches)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of UTF-8 bytes, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of Unicode code points, treating nulls as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    decoded = [text.decode("utf-8", "replace") for text in encoded]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return code_points, counts_to_offsets([len(text) for text in decoded])


def split_words(texts: pa.Array) -> WordSpans:
    data, text_offsets = to_utf8_bytes(texts)
    word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return WordSpans(data, text_offsets, *find_true_runs(word_mask, text_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def word_hashes(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, reading in 8-byte blocks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining_bytes = ends - starts
        blocks = (
            uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(mix64(blocks) + remaining_bytes.view(np.uint64))

    hashes = hash_blocks(words.starts, words.ends)
    long_indices = np.flatnonzero(words.ends - words.starts > 8)
    n_tail_blocks = (words.ends[long_indices] - words.starts[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, n_tail_blocks)
    tail_hashes = hash_blocks(
        words.starts[word_indices] + 8 * concat_ranges(1, n_tail_blocks),
        words.ends[word_indices],
    )
    hashes[long_indices] += row_sums(tail_hashes, counts_to_offsets(n_tail_blocks))
    return hashes


def rolling_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``n`` symbols, finalized with :func:`mix64`.

    Vectorized across all positions: each step doubles the window length or extends it by one.
    """
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, length = symbols, 1
    for bit in f"{n:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(_GOLDEN_RATIO_64, length, 1 << 64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN_RATIO_64) + symbols[length:]
            length += 1
    return mix64(hashes)


def ngram_hashes(
    symbols: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of n-gram hashes, excluding n-grams that cross row boundaries."""
    hashes = rolling_hashes(symbols, n)
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    valid_mask = np.ones(len(symbols), bool)
    valid_mask[concat_ranges(offsets[:-1] + counts, np.diff(offsets) - counts)] = False
    return hashes[valid_mask[: len(hashes)]], counts_to_offsets(counts)


def pad_rows(
    symbols: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad non-empty rows shorter than ``n`` with a reserved symbol so that each yields one n-gram."""
    counts = np.diff(offsets)
    pad_lengths = np.where(counts > 0, np.maximum(n - counts, 0), 0)
    if not pad_lengths.any():
        return symbols, offsets
    padded = np.insert(
        symbols, np.repeat(offsets[1:], pad_lengths), np.iinfo(symbols.dtype).max
    )
    return padded, counts_to_offsets(counts + pad_lengths)
