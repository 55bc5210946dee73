"""Detect benchmark contamination in training documents by winnowing, using only SQL functions.

A window of L words contains L - k + 1 k-grams, and its fingerprint is their minimum hash. Identical
windows have identical fingerprints, so there are no false negatives. Adjacent windows usually share
a fingerprint, so there are far fewer fingerprints than words. Document fingerprints are joined to
benchmark fingerprints, then each match is extended to its surrounding windows and verified by exact
word comparison.

Texts are scanned once and never shuffled: a size-bounded Bloom filter discards most fingerprints
during the scan, and the remaining candidates carry only a few words of context.
"""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frames import let, deduplicate_by_id, saved
from wattloom.operators.joins import join_lookup

WINDOW_WORDS = 10
NGRAM_WORDS = 6
# Caps the filter at 4 MB. Beyond a few million fingerprints, more false positives reach the join.
MAX_FILTER_SLOTS = 1 << 19

_WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"
_LOW_32_MASK = (1 << 32) - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    k: int = NGRAM_WORDS,
) -> DataFrame:
    """Report, per ``doc_id``, where its ``text`` matches a window of a benchmark item's ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item, or the entire item if it is shorter. ``k`` affects
    performance only, never the result. The output columns are ``n_words``, ``n_hit`` (words covered
    by a match), ``hits`` (zero-based ``start`` and ``length``, in words), ``item_ids`` and
    ``contaminated``.

    A null text has no words, and an item with no words has no windows. Items with a null
    ``item_id`` still match but are not listed. Documents with a null id are dropped, and duplicate
    ids keep the greatest text. An empty benchmark flags no documents.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    windows = _build_benchmark_windows(benchmark, window, k)
    word_counts, matches = _find_window_matches(docs, windows, k)
    # Aggregate per document and window first, so repeated matches don't fan out the item join.
    match_spans = matches.groupBy("doc_id", "window").agg(
        F.collect_set(F.struct("start", "length")).alias("hits")
    )
    match_spans = saved(match_spans)
    matched_items = join_lookup(
        match_spans.drop("hits"), windows.select("window", "item_id"), ["window"]
    )
    matches_by_doc = (
        match_spans.unionByName(matched_items, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    hits = F.coalesce("hits", F.array())
    hit_positions = F.transform(
        hits, lambda hit: F.sequence(hit.start, hit.start + hit.length - 1)
    )
    return word_counts.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size(F.array_distinct(F.flatten(hit_positions))).cast("long").alias("n_hit"),
        hits.alias("hits"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (F.size(hits) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    k: int = NGRAM_WORDS,
) -> DataFrame:
    """Return documents not flagged by ``find_contamination``, unmodified and deduplicated by id."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    windows = _build_benchmark_windows(benchmark, window, k)
    _, matches = _find_window_matches(docs.select("doc_id", "text"), windows, k)
    contaminated = saved(matches.select("doc_id").distinct())
    return docs.join(contaminated, docs["doc_id"] == contaminated["doc_id"], "anti")


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and every occurrence of a benchmark window."""
    # Safe to collect: at most one row per length, up to the full window size.
    counts_by_length = dict(
        windows.groupBy("length").agg(F.count_distinct("fingerprint")).collect()
    )
    might_contain = _build_bloom_filter(windows, sum(counts_by_length.values()))

    def scan_words(words: Column) -> Column:
        seeds = [
            _find_candidate_seeds(words, length, k, might_contain)
            for length in sorted(counts_by_length) or [k]
        ]
        return F.struct(F.size(words).alias("n_words"), F.concat(*seeds).alias("seeds"))

    scanned = saved(
        docs.select("doc_id", let(_extract_words(), scan_words).alias("scan"))
    )
    seeds = scanned.select("doc_id", F.inline("scan.seeds"))
    join_keys = ["length", "fingerprint"]
    matched_seeds = join_lookup(
        seeds, windows.select(*join_keys).distinct(), join_keys, "semi"
    )
    offset = F.explode(_start_positions(F.size("context"), F.col("length")))
    candidates = matched_seeds.withColumn("shift", offset).select(
        "doc_id",
        (F.col("context_start") + F.col("shift")).alias("start"),
        "length",
        F.array_join(
            F.slice("context", F.col("shift") + 1, F.col("length")), " "
        ).alias("window"),
    )
    matches = join_lookup(
        candidates, windows.select("window").distinct(), ["window"], "semi"
    )
    return scanned.select("doc_id", "scan.n_words"), matches


def _extract_words() -> Column:
    text = F.coalesce("text", F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _start_positions(n_items: Column, length: Column | int) -> Column:
    """Return the zero-based start position of every sliding window of ``length`` items."""
    return F.when(n_items >= length, F.sequence(F.lit(0), n_items - length)).otherwise(
        F.array()
    )


def _pack_hashes_with_positions(words: Column, k: Column | int) -> Column:
    """Pack each k-gram's hash (high 32 bits) and position (low 32 bits) into a long."""

    def hash_ngrams(word_hashes: Column) -> Column:
        def pack(start: Column) -> Column:
            return (
                F.shiftleft(F.xxhash64(F.slice(word_hashes, start + 1, k)), 32) + start
            )

        return F.transform(_start_positions(F.size(words), k), pack)

    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)


def _unpack_fingerprint(packed_hash: Column) -> Column:
    return F.shiftrightunsigned(packed_hash, 32)


def _build_benchmark_windows(benchmark: DataFrame, window: int, k: int) -> DataFrame:
    """Return each benchmark item's distinct windows with their lengths and fingerprints."""
    if min(window, k) < 1:
        raise ValueError("a window and a gram have at least one word")

    def extract_windows(words: Column) -> Column:
        length = F.greatest(F.least(F.size(words), F.lit(window)), F.lit(1))
        return F.transform(
            _start_positions(F.size(words), length),
            lambda i: F.slice(words, i + 1, length),
        )

    windows = benchmark.select(
        "item_id", F.explode(let(_extract_words(), extract_windows)).alias("words")
    )
    min_hash = F.array_min(
        _pack_hashes_with_positions(F.col("words"), F.least(F.size("words"), F.lit(k)))
    )
    fingerprinted = windows.select(
        "item_id",
        F.size("words").alias("length"),
        _unpack_fingerprint(min_hash).alias("fingerprint"),
        F.array_join("words", " ").alias("window"),
    )
    return saved(fingerprinted.distinct())


def _find_candidate_seeds(
    words: Column, length: int, k: int, might_contain: Callable[[Column], Column]
) -> Column:
    """Return fingerprints that pass the Bloom filter, with context for all enclosing windows."""
    k = min(k, length)
    max_offset = length - k

    def compute_window_minima(hashes: Column) -> Column:
        starts = _start_positions(F.size(words), length)
        return F.transform(
            starts, lambda i: F.array_min(F.slice(hashes, i + 1, max_offset + 1))
        )

    def build_seed(packed_hash: Column) -> Column:
        position = packed_hash.bitwiseAND(_LOW_32_MASK).cast("int")
        context_start = F.greatest(position - max_offset, F.lit(0))
        return F.struct(
            F.lit(length).alias("length"),
            _unpack_fingerprint(packed_hash).alias("fingerprint"),
            context_start.alias("context_start"),
            F.slice(words, context_start + 1, position + length - context_start).alias(
                "context"
            ),
        )

    winnowed = F.array_distinct(
        let(_pack_hashes_with_positions(words, k), compute_window_minima)
    )
    return F.transform(
        F.filter(winnowed, lambda x: might_contain(_unpack_fingerprint(x))), build_seed
    )


def _build_bloom_filter(
    windows: DataFrame, n_fingerprints: int
) -> Callable[[Column], Column]:
    """Build a blocked Bloom filter predicate. Each fingerprint sets three bits in a 64-bit slot."""
    n_slots = min(n_fingerprints, MAX_FILTER_SLOTS) | 1

    def slot_index(fingerprint: Column) -> Column:
        return (fingerprint % n_slots).cast("int")

    def bit_indices(fingerprint: Column) -> list[Column]:
        return [
            (F.shiftright(fingerprint, shift) % 64).cast("int")
            for shift in (14, 20, 26)
        ]

    key = F.col("fingerprint")
    set_bits = windows.select(
        slot_index(key).alias("slot"),
        F.explode(F.array(*bit_indices(key))).alias("bit"),
    )
    masks_by_slot = dict(
        set_bits.groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))")).collect()
    )
    slots_json = json.dumps([masks_by_slot.get(index, 0) for index in range(n_slots)])
    slots = F.from_json(F.lit(slots_json), "array<bigint>")

    def might_contain(fingerprint: Column) -> Column:
        mask = slots[slot_index(fingerprint)]
        first, second, third = (
            F.getbit(mask, bit) == 1 for bit in bit_indices(fingerprint)
        )
        return first & second & third

    return might_contain
