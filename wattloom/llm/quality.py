"""Document quality classification with supervised subword embeddings.

Words, word trigrams and character n-grams are hashed to indices in a learned embedding table. The
embeddings are averaged per document, weighting the four feature types equally, and a softmax layer
produces class probabilities. The model is trained by stochastic gradient descent on a bounded
sample. Scoring is map-only and needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.frames import (
    sample_key_threshold,
    hash_sample_key,
    use_small_batches,
    with_struct_fields,
)
from wattloom.session import staged

CHARACTER_NGRAMS = (2, 4)
WORD_NGRAM = 3
# Every repeat of a word trigram within a text maps to this feature index. Averaging the n-gram
# embeddings alone could not distinguish repetitive text from other text.
REPEAT_FEATURE_INDEX = 0


class QualityModel(NamedTuple):
    vectors: np.ndarray  # shape: (hash buckets, dimensions)
    output: np.ndarray  # shape: (dimensions, classes)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 16 << 20,
    hash_bits: int = 18,
    dimensions: int = 8,
    steps: int = 12_000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on document ``text`` and binary ``quality`` labels joined on ``doc_id``.

    Uses a random sample of up to ``max_documents`` full texts totalling at most ``max_bytes``.
    Labels other than 0 and 1 are ignored, and conflicting labels resolve to the minimum. Null
    texts are treated as empty. With no labelled documents, every score is 0.5.
    """
    texts, targets = _sample(docs, labels, max_documents, max_bytes)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.zeros((1 << hash_bits, dimensions), np.float32),
        rng.normal(size=(dimensions, 2)).astype(np.float32),
    )
    if targets:
        bags = [
            bag
            for chunk in arrays.chunk_texts(texts)
            for bag in _build_feature_bags(texts[chunk], hash_bits)
        ]
        order = np.concatenate(
            [rng.permutation(len(bags)) for _ in range(0, steps, len(bags))]
        )
        for lr, index in zip(np.linspace(learning_rate, 0, steps).tolist(), order):
            _sgd_step(model, *bags[index], targets[index], lr)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``: the probability that quality is 1, based only on the full ``text``.

    Null or empty texts have no n-grams and score 0.5. Duplicate rows are kept with equal scores.
    """
    return with_struct_fields(
        docs, F.struct(_make_scoring_udf(model)("text").alias("score"))
    )


def filter_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose ``score_quality`` score is at least ``threshold``."""
    # Nondeterministic, so Spark neither duplicates the costly UDF nor pushes it below a repartition.
    return docs.where(
        _make_scoring_udf(model).asNondeterministic()("text") >= threshold
    )


def _make_scoring_udf(model: QualityModel):
    # Averaging and the output layer are linear, so tasks only need each embedding's log-odds.
    log_odds = (model.vectors @ (model.output[:, 1] - model.output[:, 0])).astype(
        np.float64
    )
    hash_bits = len(log_odds).bit_length() - 1

    def compute_mean_log_odds(texts: pa.Array) -> np.ndarray:
        means_by_type = [
            arrays.row_sums(log_odds.take(feature_ids), bounds)
            / np.maximum(np.diff(bounds), 1)
            for feature_ids, bounds in _extract_features(texts, hash_bits)
        ]
        return np.mean(means_by_type, axis=0)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        logits = np.concatenate(
            [compute_mean_log_odds(texts[chunk]) for chunk in arrays.chunk_texts(texts)]
        )
        return pa.array((1 + np.tanh(logits / 2)) / 2)

    return predict_quality


def _sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, list[int]]:
    """Sample by id to avoid shuffling the corpus text, and check text sizes before collecting."""
    labelled = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = (
        labelled.withColumn("draw", hash_sample_key("doc_id"))
        .where(F.col("draw") < sample_key_threshold(max_documents, labelled.count()))
        .orderBy("draw")
        .limit(max_documents)
    )
    sampled_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "quality")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
        .where(F.octet_length("text") <= max_bytes)
    )
    with use_small_batches(docs.sparkSession), staged(sampled_docs) as sample:
        sizes = sorted(
            sample.select("draw", F.octet_length("text").alias("size")).collect()
        )
        n_within_budget = np.searchsorted(
            np.cumsum([row.size for row in sizes]), max_bytes, "right"
        )
        max_sample_key = sizes[n_within_budget - 1].draw if n_within_budget else -1.0
        rows = sorted(sample.where(F.col("draw") <= max_sample_key).collect())
    return pa.array([row.text for row in rows], pa.string()), [
        row.quality for row in rows
    ]


def _extract_features(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a ragged array of per-text feature ids for each n-gram type."""

    def to_feature_ids(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - hash_bits)).view(np.int64)

    words = arrays.split_words(texts)
    hashes = arrays.word_hashes(words)
    yield to_feature_ids(hashes), words.bounds

    trigrams, bounds = arrays.ngram_hashes(hashes, words.bounds, WORD_NGRAM)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    text_trigram_keys = trigrams + text_indices
    order = np.argsort(text_trigram_keys)
    feature_ids = to_feature_ids(trigrams)
    # A text's average is the same whichever occurrence of a trigram keeps its feature id.
    feature_ids[order[1:][np.diff(text_trigram_keys[order]) == 0]] = (
        REPEAT_FEATURE_INDEX
    )
    yield feature_ids, bounds

    code_points = arrays.to_code_points(texts)
    for n in CHARACTER_NGRAMS:
        char_ngrams, bounds = arrays.ngram_hashes(*code_points, n)
        yield to_feature_ids(char_ngrams), bounds


def _build_feature_bags(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature ids and their weights in the document embedding."""
    features_by_type = list(_extract_features(texts, hash_bits))
    for index in range(len(texts)):
        text_features = [
            ids[bounds[index] : bounds[index + 1]] for ids, bounds in features_by_type
        ]
        counts = np.array([len(ids) for ids in text_features])
        feature_ids, inverse = np.unique(
            np.concatenate(text_features), return_inverse=True
        )
        weights = np.bincount(
            inverse,
            np.repeat(1 / np.maximum(counts * len(features_by_type), 1), counts),
        )
        yield feature_ids.astype(np.int32), weights.astype(np.float32)


def _sgd_step(
    model: QualityModel,
    feature_ids: np.ndarray,
    weights: np.ndarray,
    label: int,
    lr: float,
):
    """Apply one in-place SGD update for a single document's cross-entropy loss."""
    embeddings = model.vectors.take(feature_ids, axis=0)
    doc_embedding = weights @ embeddings
    logits = doc_embedding @ model.output
    grad = np.exp(logits - logits.max())
    grad /= grad.sum()
    grad[label] -= 1
    model.vectors[feature_ids] = embeddings - np.outer(
        weights, lr * model.output @ grad
    )
    model.output[:] -= lr * np.outer(doc_embedding, grad)
