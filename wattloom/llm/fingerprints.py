"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``k`` code points is hashed, and the minimum of each ``window`` consecutive hashes
is kept with its position, taking the rightmost on ties. Two texts that share ``k + window - 1``
consecutive code points therefore share a fingerprint at the same offset in that passage. Shared
passages shorter than ``k`` produce no match. Fingerprinting is map-only and needs no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName, as_column
from wattloom.llm import arrays

NGRAM_CHARS = 12
WINDOW_SIZE = 21

# Hashes use 48 bits, leaving 16 bits of a 64-bit integer for the position within a block.
_POSITION_BITS = np.uint64(16)
_MAX_POSITIONS = 1 << 16
_REVERSED_POSITIONS = np.arange(_MAX_POSITIONS, dtype=np.uint64)[::-1].copy()


def fingerprint_documents(
    docs: DataFrame, k: int = NGRAM_CHARS, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add a ``fingerprint`` of each full ``text``; see ``winnow``. Duplicate rows are kept."""
    return docs.withColumn("fingerprint", winnow("text", k, window))


def winnow(
    text: ColumnOrName, k: int = NGRAM_CHARS, window: int = WINDOW_SIZE
) -> Column:
    """Return a struct of the selected ``hashes`` and their zero-based code point ``positions``.

    A null or empty text has no hashes. Any other text has at least one: a text shorter than ``k``
    is treated as a single n-gram, and one with fewer than ``window`` n-grams as a single window.
    """
    if k < 1 or not 1 <= window <= _MAX_POSITIONS // 2:
        raise ValueError(
            f"k must be positive, and the window from 1 to {_MAX_POSITIONS // 2}"
        )

    @F.arrow_udf("struct<hashes: array<bigint>, positions: array<int>>")
    def winnowed(texts: pa.Array) -> pa.Array:
        chunks = arrays.chunk_texts(texts, _MAX_POSITIONS)
        return pa.concat_arrays([_winnow(texts[chunk], k, window) for chunk in chunks])

    return winnowed(text)


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left_hashes = as_column(left)["hashes"]
    right_hashes = as_column(right)["hashes"]
    intersection = F.array_intersect(left_hashes, right_hashes)
    union = F.array_union(left_hashes, right_hashes)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def matching_positions(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Pair each position of a shared hash in ``left`` with its first position in ``right``."""

    @F.arrow_udf("array<struct<left: int, right: int>>")
    def matches(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = list(map(_match_positions, left_batch, right_batch))
        return arrays.to_list_array(
            pa.concat_arrays(pairs), arrays.counts_to_offsets(list(map(len, pairs)))
        )

    return matches(left, right)


def fingerprint_digest(fingerprint: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of a fingerprint's hashes and positions."""
    return F.sha2(F.to_json(fingerprint), 256)


def _match_positions(ours: pa.StructScalar, theirs: pa.StructScalar) -> pa.StructArray:
    match_indices = pc.index_in(ours["hashes"].values, theirs["hashes"].values)
    positions = [
        ours["positions"].values,
        theirs["positions"].values.take(match_indices),
    ]
    return pa.StructArray.from_arrays(positions, ["left", "right"]).filter(
        match_indices.is_valid()
    )


def _winnow(texts: pa.Array, k: int, window: int) -> pa.StructArray:
    ngrams, offsets = arrays.ngram_hashes(
        *arrays.pad_rows(*arrays.to_code_points(texts), k), k
    )
    # The padding value is greater than any hash, so it is never selected.
    ngrams, offsets = arrays.pad_rows(ngrams, offsets, window)
    hashes = ngrams >> _POSITION_BITS
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    min_indices = _rightmost_minima(hashes, window)[
        arrays.concat_ranges(offsets[:-1], n_windows)
    ]
    selected = min_indices[np.diff(min_indices, prepend=-1) != 0]
    selected_offsets = np.searchsorted(selected, offsets)
    positions = selected - np.repeat(offsets[:-1], np.diff(selected_offsets))
    fields = [hashes[selected].view(np.int64), positions.astype(np.int32)]
    list_arrays = [arrays.to_list_array(field, selected_offsets) for field in fields]
    return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window.

    The low bits store the reversed position, which breaks ties to the right and encodes the index.
    The window width doubles on each pass, so the number of passes is logarithmic in its size.
    """
    min_indices = [np.empty(0, np.int64)]
    for block_start in range(0, len(hashes) - window + 1, _MAX_POSITIONS - window + 1):
        keys = hashes[block_start : block_start + _MAX_POSITIONS] << _POSITION_BITS
        keys |= _REVERSED_POSITIONS[: len(keys)]
        width = 1
        while width < window:
            step = min(width, window - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        min_indices.append(
            block_start
            + _MAX_POSITIONS
            - 1
            - (keys.view(np.int64) & (_MAX_POSITIONS - 1))
        )
    return np.concatenate(min_indices)
