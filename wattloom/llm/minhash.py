"""Shingling, MinHash signatures, LSH banding and pairwise set comparison within a tile."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm import arrays

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that control the similarity threshold and recall.

    ``miss_chance`` bounds two false negative rates for sets exactly at the threshold: sharing no
    band, and failing signature verification. The longest band length within that bound is used.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 160
    miss_chance: float = 1e-8
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.n_hashes) < 1:
            raise ValueError(
                "the threshold must lie above 0, up to 1, and the counts be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def band_length(self) -> int:
        def meets_recall_target(length: int) -> bool:
            return (1 - self.threshold**length) ** (
                self.n_hashes // length
            ) <= self.miss_chance

        return max(filter(meets_recall_target, range(1, self.n_hashes + 1)), default=1)

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions, derived from ``miss_chance``."""
        n, p = self.n_hashes, self.threshold
        binomial_pmf = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_chance))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = arrays.split_words(pc.ascii_lower(texts))
        n = self.shingle_words
        padded = arrays.pad_rows(arrays.word_hashes(words), words.bounds, n)
        shingles, bounds = arrays.ngram_hashes(*padded, n)
        return [
            _distinct(text_shingles)
            for text_shingles in np.split(shingles.view(np.int64), bounds[1:-1])
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using hash functions ``a * x + b mod 2**32``."""
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            1 << 32, size=(2, self.n_hashes, 1), dtype=np.uint32
        )
        multipliers |= 1
        min_hashes = np.full(
            (len(sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                hashes += offsets
                np.minimum(signature, hashes.min(axis=1), out=signature)
        return min_hashes

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per signature and band, hashed from its index and values."""
        length = self.band_length
        n_bands = self.n_hashes // length
        keys = arrays.mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
        for position in range(length):
            keys = arrays.mix64(
                keys + signatures[:, position : n_bands * length : length]
            )
        return keys.view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def merge_similar(
    labels: np.ndarray,
    signatures: np.ndarray,
    sets: tuple[np.ndarray, np.ndarray],
    ratio: tuple[int, int],
    min_matches: int,
) -> np.ndarray:
    """Merge the labels of similar sets into the smallest, skipping pairs with the same label.

    Pairs are filtered by signature first, then verified by exact Jaccard similarity.
    """
    labels = labels.copy()
    sizes = np.diff(sets[1])
    bitsets = None
    for row in range(1, len(labels)):
        candidates = np.flatnonzero(labels[:row] != labels[row])
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_matches
        ]
        if not len(candidates):
            continue
        bitsets = _build_shingle_bitsets(*sets) if bitsets is None else bitsets
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        similar = candidates[
            ratio[1] * overlap >= ratio[0] * (sizes[candidates] + sizes[row] - overlap)
        ]
        if len(similar):
            labels_to_merge = _distinct(labels[np.append(similar, row)])
            labels[(labels == labels_to_merge[:, None]).any(axis=0)] = labels_to_merge[
                0
            ]
    return labels


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _build_shingle_bitsets(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two sets."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[shingle_ids]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[shared_mask]
    width = is_shared.sum() // 64 + 1
    bitsets = np.zeros((len(bounds) - 1) * width, np.uint64)
    np.add.at(
        bitsets,
        rows * width + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    return bitsets.reshape(-1, width)
