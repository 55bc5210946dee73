"""Count word k-mers across a corpus to find text spans made of repeated k-mers.

Nearly every word starts a k-mer, so one row per k-mer would be several times the corpus size.
Instead, each task first deduplicates k-mers within its batch of documents, which also reduces skew
from very frequent k-mers. It then shuffles the rest as 8-byte entries, in one list per hash bucket.
Each bucket finds duplicates across batches and shuffles their positions back to the source batches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.frames import use_small_batches
from wattloom.session import get_parallelism

# Bytes of text whose k-mers a task holds in memory at once.
BATCH_BYTES = 8 << 20
BUCKET_BYTES = 4 << 20
# Split spans at multiples of this value so very long texts don't produce oversized rows.
STRETCH_KMERS = 8192

# Each entry packs 40 hash bits with the k-mer's position relative to its list's ``base``.
_POSITION_BITS = 24
_MAX_POSITIONS = 1 << _POSITION_BITS
_BUCKET_SCHEMA = (
    "bucket bigint, batch bigint, base bigint, entries array<bigint>, "
    "doc_ids array<bigint>, bounds array<bigint>, marks binary"
)
_INT64_LIST_TYPE = pa.list_(pa.int64())


def find_repeated_spans(docs: DataFrame, k: int) -> DataFrame:
    """Return the spans of repeated k-mers, as ``stretches``, for each ``doc_id`` that has any.

    The array is a flat list of zero-based [start, end) k-mer positions. First occurrences are
    included. Hash collisions can cause false positives but never false negatives. Ids must be
    unique and non-null.
    """
    with use_small_batches(docs.sparkSession):
        (total_bytes,) = docs.select(F.sum(F.octet_length("text"))).first()
    n_buckets = min(
        max((total_bytes or 0) // BUCKET_BYTES, 2 * get_parallelism(docs.sparkSession)),
        _MAX_POSITIONS,
    )
    return (
        docs.select("doc_id", "text")
        # Positions are relative to a batch, so a retried task must produce the same batches.
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(_partition_kmers, k, n_buckets), _BUCKET_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_filter_repeated_kmers, _BUCKET_SCHEMA)
        .repartition("batch")
        .sortWithinPartitions("batch", F.col("marks").isNull())
        .mapInArrow(_build_repeated_spans, "doc_id bigint, stretches array<int>")
    )


def _partition_kmers(
    k: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"], BATCH_BYTES):
            doc_ids, texts = batch["doc_id"][chunk].to_numpy(), batch["text"][chunk]
            parts = [_kmer_hashes(texts[part], k) for part in arrays.chunk_texts(texts)]
            hashes = np.concatenate([part_hashes for part_hashes, _ in parts])
            bounds = arrays.counts_to_offsets(
                np.concatenate([np.diff(part_bounds) for _, part_bounds in parts])
            )
            duplicate_mask = np.zeros(len(hashes), bool)
            for base in range(0, len(hashes), _MAX_POSITIONS):
                order = np.argsort(hashes[base : base + _MAX_POSITIONS])
                sorted_hashes = hashes[base:][order]
                is_first, is_duplicate = _first_and_duplicate_masks(sorted_hashes)
                duplicate_mask[base:][order[is_duplicate]] = True
                yield _split_into_buckets(
                    doc_ids[0],
                    base,
                    sorted_hashes[is_first],
                    order[is_first],
                    n_buckets,
                )
            yield _build_batch_metadata(doc_ids, bounds, duplicate_mask)


def _kmer_hashes(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts)
    return arrays.ngram_hashes(arrays.word_hashes(words), words.bounds, k)


def _first_and_duplicate_masks(
    sorted_hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    is_boundary = np.ones(len(sorted_hashes) + 1, bool)
    is_boundary[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    return is_boundary[:-1], ~(is_boundary[:-1] & is_boundary[1:])


def _split_into_buckets(
    batch: int, base: int, hashes: np.ndarray, positions: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Bucket sorted hashes by their high bits, which are omitted from the packed entries."""
    buckets = (hashes >> np.uint64(64 - _POSITION_BITS)).view(
        np.int64
    ) * n_buckets >> _POSITION_BITS
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    entries = hashes.view(np.int64) << _POSITION_BITS | positions
    n = len(bucket_starts)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_starts],
            "batch": np.full(n, batch),
            "base": np.full(n, base),
            "entries": arrays.to_list_array(
                entries, np.append(bucket_starts, len(entries))
            ),
            "doc_ids": pa.nulls(n, _INT64_LIST_TYPE),
            "bounds": pa.nulls(n, _INT64_LIST_TYPE),
            "marks": pa.nulls(n, pa.binary()),
        }
    )


def _build_batch_metadata(
    doc_ids: np.ndarray, bounds: np.ndarray, marks: np.ndarray
) -> pa.RecordBatch:
    """Build a metadata row with a batch's document ids, offsets and within-batch duplicate mask.

    The row is routed through a negative bucket id, which never holds k-mers.
    """
    return pa.record_batch(
        {
            "bucket": np.minimum(doc_ids[:1], ~doc_ids[:1]),
            "batch": doc_ids[:1],
            "base": [0],
            "entries": pa.array([[]], _INT64_LIST_TYPE),
            "doc_ids": [doc_ids],
            "bounds": [bounds],
            "marks": [np.packbits(marks).tobytes()],
        }
    )


def _filter_repeated_kmers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in arrays.iter_sorted_groups(batches, ["bucket"]):
        entries, bounds = arrays.from_list_array(group["entries"])
        order = np.argsort(entries)
        duplicate_indices = np.sort(
            order[_first_and_duplicate_masks(entries[order] >> _POSITION_BITS)[1]]
        )
        duplicate_offsets = np.searchsorted(duplicate_indices, bounds)
        positions = arrays.to_list_array(
            entries[duplicate_indices] & (_MAX_POSITIONS - 1), duplicate_offsets
        )
        group = group.set_column(
            group.column_names.index("entries"), "entries", positions
        )
        keep_mask = (np.diff(duplicate_offsets) > 0) | group[
            "marks"
        ].is_valid().to_numpy()
        yield from group.filter(keep_mask).to_batches()


def _build_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in arrays.iter_sorted_groups(batches, ["batch"]):
        doc_ids, bounds = (
            group[name][0].values.to_numpy() for name in ("doc_ids", "bounds")
        )
        packed_mask = np.frombuffer(group["marks"][0].as_py(), np.uint8)
        duplicate_mask = np.unpackbits(packed_mask, count=bounds[-1]).view(bool)
        positions, list_offsets = arrays.from_list_array(group["entries"])
        duplicate_mask[
            positions + np.repeat(group["base"].to_numpy(), np.diff(list_offsets))
        ] = True

        n_parts = np.diff(bounds) // STRETCH_KMERS + 1
        split_points = np.repeat(
            bounds[:-1], n_parts
        ) + STRETCH_KMERS * arrays.concat_ranges(0, n_parts)
        starts, ends, _ = arrays.find_true_runs(duplicate_mask, split_points)
        span_offsets = np.searchsorted(starts, bounds)
        spans = (
            np.column_stack([starts, ends])
            - np.repeat(bounds[:-1], np.diff(span_offsets))[:, None]
        )
        spans_by_doc = arrays.to_list_array(
            spans.ravel().astype(np.int32), 2 * span_offsets
        )
        result = pa.record_batch({"doc_id": doc_ids, "stretches": spans_by_doc})
        yield result.filter(np.diff(span_offsets) > 0)
