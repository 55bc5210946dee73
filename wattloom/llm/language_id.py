"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. It predicts language probabilities for every byte,
which are mean-pooled per document. Inference is map-only and needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm import gru
from wattloom.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_sums,
    to_utf8_bytes,
    chunk_texts,
    to_list_array,
)
from wattloom.llm.frames import (
    sample_key_threshold,
    hash_sample_key,
    with_struct_fields,
)
from wattloom.operators.ordering import top_n_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Texts are split into overlapping segments so that a long text can be processed as a batch.
SEGMENT_BYTES = 176
CONTEXT_BYTES = 8
INFERENCE_BATCH_SIZE = 384
TRAINING_BATCH_SIZE = 64
TRAINING_SEQUENCE_BYTES = 40

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, lang_probs: map<string, double>>"
)


class LanguageModel(NamedTuple):
    languages: list[str]
    network: gru.GRUNetwork


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    excerpt_chars: int = 1000,
    units: int = 16,
    steps: int = 250,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> LanguageModel:
    """Train a network to predict ``lang`` from ``text``, weighting all languages equally.

    Samples up to ``docs_per_language`` documents per language by ``doc_id`` and takes
    ``excerpt_chars`` characters at a random offset in each. Rows with a null language or no
    letters are ignored. If no rows remain, the model predicts ``und`` for every text.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    sample = (
        _sample(labelled, counts, docs_per_language, excerpt_chars) if counts else []
    )

    languages, class_counts = np.unique(
        np.array([row.lang for row in sample], object), return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = gru.init_network(len(languages), units, rng)
    if sample:
        batches = _sample_training_batches(
            pa.array([row.text for row in sample]), class_counts, rng
        )
        gru.train(
            network, batches, np.linspace(learning_rate, 0, steps, endpoint=False)
        )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``lang_probs``, based only on ``text``.

    Null texts and texts with no letters get ``und``, a score of 0 and an empty probability map.
    Ties go to the language that sorts first. Duplicate rows are kept and get identical results.
    """
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.create_map()).cast(
        _PREDICTION_SCHEMA
    )
    if not model.languages:
        return with_struct_fields(docs, undetermined)

    @F.arrow_udf("array<double>")
    def predict_language_probs(texts: pa.Array) -> pa.Array:
        mean_probs = np.concatenate(
            [
                _pool_probabilities(model, texts[chunk])
                for chunk in chunk_texts(texts, 1 << 22)
            ]
        )
        return to_list_array(
            mean_probs.ravel(), np.arange(len(texts) + 1) * len(model.languages)
        )

    probs = predict_language_probs("text")
    languages = F.lit(model.languages)
    top_language = F.element_at(
        languages, F.array_position(probs, F.array_max(probs)).cast("int")
    )
    prediction = F.struct(
        top_language, F.array_max(probs), F.map_from_arrays(languages, probs)
    ).cast(_PREDICTION_SCHEMA)
    return with_struct_fields(
        docs, F.when(F.col("text").rlike(r"\p{L}"), prediction).otherwise(undetermined)
    )


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``: contiguous UTF-8 byte ranges of ``text`` with one predicted language.

    Spans cover the whole text and use zero-based offsets. The array is empty if the text is null
    or empty, or if the model has no languages.
    """
    spans_type = "array<struct<start: bigint, length: bigint, lang: string>>"

    def predict_chunk_spans(texts: pa.Array) -> pa.Array:
        data, bounds = _encode_texts(texts)
        batch_labels = (
            probs.argmax(axis=1).T[mask.T]
            for probs, mask in _predict_segments(model, data, bounds)
        )
        labels = np.concatenate([np.empty(0, np.intp), *batch_labels])
        breakpoints = np.union1d(np.flatnonzero(np.diff(labels)) + 1, bounds)
        starts = breakpoints[:-1]
        span_bounds = np.searchsorted(breakpoints, bounds)
        text_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
        fields = [
            starts - text_starts,
            np.diff(breakpoints),
            pa.array(model.languages).take(labels[starts]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "length", "lang"])
        return to_list_array(spans, span_bounds)

    @F.arrow_udf(spans_type)
    def predict_spans(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_chunk_spans(texts[chunk]) for chunk in chunk_texts(texts, 1 << 22)]
        )

    return docs.withColumn(
        "lang_spans",
        predict_spans("text") if model.languages else F.array().cast(spans_type),
    )


def _sample(
    labelled: DataFrame,
    counts: dict[str, int],
    docs_per_language: int,
    excerpt_chars: int,
) -> list:
    """Collect a stratified sample of text excerpts, sorted by language."""
    thresholds = [
        sample_key_threshold(docs_per_language, count) for count in counts.values()
    ]
    threshold = F.map_from_arrays(F.lit(list(counts)), F.lit(thresholds))[F.col("lang")]
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    excerpts = (
        labelled.withColumn("draw", hash_sample_key("doc_id"))
        .where((F.col("draw") < threshold) & F.col("text").rlike(r"\p{L}"))
        .withColumn(
            "text",
            F.substring(
                "text", F.pmod(F.hash("text"), max_offset + 1) + 1, excerpt_chars
            ),
        )
    )
    sampled = top_n_per_key(
        excerpts, ["lang"], ["draw", "text"], docs_per_language, "rank"
    )
    return sorted(sampled.select("lang", "text").collect())


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_utf8_bytes(pc.ascii_lower(texts))


def _build_padded_sequences(
    data: np.ndarray, starts: np.ndarray, length: int, text_starts, text_ends
) -> np.ndarray:
    """Return ``length`` symbols from each start, time-major and padded outside the text bounds."""
    positions = starts + np.arange(length)[:, None]
    in_bounds = (positions >= text_starts) & (positions < text_ends)
    return np.where(
        in_bounds, data.take(positions, mode="clip"), np.int16(gru.PAD_SYMBOL)
    )


def _sample_training_batches(
    excerpts: pa.Array, class_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, bounds = _encode_texts(excerpts)
    while True:
        classes = rng.integers(len(class_counts), size=TRAINING_BATCH_SIZE)
        indices = counts_to_offsets(class_counts)[classes] + rng.integers(
            class_counts[classes]
        )
        text_starts = bounds[indices]
        text_ends = bounds[indices + 1]
        starts = rng.integers(
            text_starts,
            np.maximum(text_ends - TRAINING_SEQUENCE_BYTES, text_starts),
            endpoint=True,
        )
        yield _build_padded_sequences(
            data, starts, TRAINING_SEQUENCE_BYTES, text_starts, text_ends
        ), classes


def _count_segments(bounds: np.ndarray) -> np.ndarray:
    return -(-np.diff(bounds) // SEGMENT_BYTES)


def _predict_segments(
    model: LanguageModel, data: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-byte probabilities and a non-padding mask for each batch of segments."""
    counts = _count_segments(bounds)
    text_starts = np.repeat(bounds[:-1], counts)
    text_ends = np.repeat(bounds[1:], counts)
    starts = text_starts + SEGMENT_BYTES * concat_ranges(0, counts) - CONTEXT_BYTES
    length = SEGMENT_BYTES + 2 * CONTEXT_BYTES
    segment_slice = slice(CONTEXT_BYTES, -CONTEXT_BYTES)
    for batch_start in range(0, len(starts), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        symbols = _build_padded_sequences(
            data, starts[batch], length, text_starts[batch], text_ends[batch]
        )
        yield gru.predict_probabilities(model.network, symbols)[segment_slice], symbols[
            segment_slice
        ] != gru.PAD_SYMBOL


def _pool_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    data, bounds = _encode_texts(texts)
    batch_sums = (
        (probs * mask[:, None]).sum(axis=0).T
        for probs, mask in _predict_segments(model, data, bounds)
    )
    segment_sums = np.concatenate([np.empty((0, len(model.languages))), *batch_sums])
    totals = row_sums(segment_sums, counts_to_offsets(_count_segments(bounds)))
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), np.finfo(float).tiny)
