"""Exact substring deduplication across a corpus, using De Bruijn graph compaction.

1. Count word k-mers and keep the spans of repeated ones (``kmers``).
2. Treat these spans as paths and compact their graph into unitigs (``de_bruijn``). Every
   occurrence of a k-mer then maps to the same offset in the same unitig.
3. Compare the occurrences of each unitig word for word and keep the one with the earliest source
   position. Remove the words covered by all other occurrences from their documents.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm import arrays, de_bruijn
from wattloom.llm.frames import (
    CheckpointFn,
    hint_shuffle_hash,
    let,
    deduplicate_by_id,
    saved,
    scratch,
    temp_column_name,
    with_struct_fields,
)
from wattloom.llm.kmers import find_repeated_spans

WINDOW_WORDS = 20

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RESULT_SCHEMA = (
    "struct<text: string, n_words: bigint, n_removed: bigint, "
    "removed: array<struct<start: bigint, stop: bigint>>>"
)


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window_size`` words that also starts earlier.

    Earlier means a smaller ``doc_id`` or a smaller offset in the same text, in the original input.
    Each passage is removed with its trailing whitespace; the rest is unchanged. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed`` (zero-based word spans).

    Null text stays null and has zero words. Rows with a null id are dropped, and duplicate ids
    keep the row with the greatest text.
    """
    if window_size < 2:
        raise ValueError("a window has at least two words")
    docs = deduplicate_by_id(docs, "doc_id", "text")
    spans_col = temp_column_name()
    with scratch() as checkpoint:
        repeats = saved(
            find_repeated_windows(docs, window_size, checkpoint)
        ).withColumnRenamed("repeats", spans_col)

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = arrays.chunk_texts(texts)
        return pa.concat_arrays(
            [_remove_spans(texts[chunk], spans[chunk], window_size) for chunk in chunks]
        )

    joined = docs.join(hint_shuffle_hash(repeats), "doc_id", "left")
    return with_struct_fields(joined, remove_spans_udf("text", spans_col)).drop(
        spans_col
    )


def find_repeated_windows(
    docs: DataFrame, k: int, checkpoint: CheckpointFn = saved
) -> DataFrame:
    """Return the spans of previously seen k-mers per ``doc_id``, omitting documents with none."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    candidate_spans = checkpoint(find_repeated_spans(docs, k))
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    path_spans = de_bruijn.spans_between(F.col("stretches"), 2)
    candidate_docs = docs.join(hint_shuffle_hash(candidate_spans), "doc_id")
    paths = candidate_docs.select(
        "doc_id", de_bruijn.explode_paths(words, path_spans, F.lit(0), k)
    )
    endpoints = F.array("start", F.col("start") + F.col("n_edges"))
    first_occurrences = (
        de_bruijn.compact_unitigs(paths, k, checkpoint)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(endpoints)).alias("sources"))
    )
    # First occurrences lie within candidate spans, so pairing up the sorted endpoints of both
    # gives the interval difference.
    boundaries = F.sort_array(F.concat("stretches", F.coalesce("sources", F.array())))
    spans = let(boundaries, lambda bounds: de_bruijn.spans_between(bounds, 2))
    repeats = F.filter(spans, lambda span: span.start < span.stop).alias("repeats")
    repeats_by_doc = candidate_spans.join(first_occurrences, "doc_id", "left").select(
        "doc_id", repeats
    )
    return repeats_by_doc.where(F.size("repeats") > 0)


def _remove_spans(texts: pa.Array, spans: pa.ListArray, k: int) -> pa.StructArray:
    words = arrays.split_words(texts)
    doc_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    removal_mask = np.zeros(len(words.starts), bool)
    removal_mask[arrays.concat_ranges(doc_offsets + starts, stops - starts + k - 1)] = (
        True
    )

    run_starts, run_stops, run_offsets = arrays.find_true_runs(
        removal_mask, words.bounds
    )
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(run_offsets))
    next_word_starts = np.append(words.starts, len(words.data))[run_stops]
    n_bytes = (
        np.minimum(next_word_starts, words.text_bounds[doc_indices + 1])
        - words.starts[run_starts]
    )
    data = np.delete(
        words.data, arrays.concat_ranges(words.starts[run_starts], n_bytes)
    )
    offsets = (
        words.text_bounds - arrays.counts_to_offsets(n_bytes)[run_offsets]
    ).astype(np.int32)
    deduplicated_texts = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )

    removed_bounds = [
        run_starts - words.bounds[doc_indices],
        run_stops - words.bounds[doc_indices],
    ]
    fields = {
        "text": pc.if_else(texts.is_valid(), deduplicated_texts, None),
        "n_words": np.diff(words.bounds),
        "n_removed": arrays.row_sums(run_stops - run_starts, run_offsets),
        "removed": arrays.to_list_array(
            pa.StructArray.from_arrays(removed_bounds, ["start", "stop"]), run_offsets
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
