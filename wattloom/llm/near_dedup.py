"""Near-duplicate document clustering with MinHash LSH.

1. Deduplicate documents by shingle set, so that only one representative per set is searched.
2. Hash each signature band to a bucket. Buckets with the same smallest document id (the pivot)
   form a candidate group, so a pair that shares many bands is still compared about once.
3. Compare each candidate group in a single task as a tile: first by signature, then by full set.
   A tile emits a spanning forest rather than all matching pairs. A group too large for one tile
   is partitioned into several, with the pivot replicated to each.
4. Merge the forests into connected components with the large-star/small-star algorithm.
5. This resolves a large cluster of near-duplicates in linear time. If a large candidate group still
   spans several components, prefix filtering (Xiao et al., 2008) selects the documents that could
   connect two of them, and these are compared across tiles. Bucket sizes are never capped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.components import connected_components
from wattloom.llm.frames import (
    CheckpointFn,
    hint_shuffle_hash,
    deduplicate_by_id,
    saved,
    scratch,
)
from wattloom.llm.minhash import MinHash, merge_similar, set_digest
from wattloom.operators.joins import join_lookup
from wattloom.session import get_parallelism

# Target documents per block. Blocks hold fewer when documents exceed SHINGLES_PER_DOCUMENT.
BLOCK_DOCUMENTS = 1024
SHINGLES_PER_DOCUMENT = 512
# Maximum number of high-frequency shingles sent to every task; the rest go through a join.
HOT_SHINGLES = 100_000

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_digest binary, bands array<bigint>"
)
_SHINGLE_SET_SCHEMA = "doc_id bigint, signature array<smallint>, shingles array<bigint>"


def near_duplicate_groups(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` per ``doc_id``.

    Text is ASCII-lowercased, split on ASCII whitespace and reduced to its distinct shingles. A text
    shorter than a shingle counts as one shingle. Documents share an edge if their Jaccard
    similarity is at least the threshold, and each group is a connected component.

    Null texts and texts with no words match nothing. Rows with a null id are dropped, and rows
    with the same id are deduplicated to the text that sorts last.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    sketches = saved(
        docs.mapInArrow(partial(_compute_sketches, scheme), _SKETCH_SCHEMA)
    )
    by_set = sketches.where("n_shingles > 0").groupBy("set_digest", "n_shingles")

    distinct_sets = by_set.agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
    )
    buckets = distinct_sets.select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    with scratch() as checkpoint:
        members = checkpoint(_build_candidate_groups(buckets))
        candidates = docs.join(
            hint_shuffle_hash(members.select("doc_id").distinct()), "doc_id", "semi"
        )
        sets = checkpoint(
            candidates.mapInArrow(
                partial(_compute_shingle_sets, scheme), _SHINGLE_SET_SCHEMA
            )
        )
        components = saved(_find_components(members, sets, scheme, checkpoint))

    representatives = by_set.agg(F.min("doc_id").alias("node")).join(
        components, "node", "left"
    )
    roots = representatives.select(
        "set_digest", F.coalesce("parent", "node").alias("root")
    )
    component_id = F.coalesce("root", "doc_id")
    return join_lookup(sketches, roots, ["set_digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the unmodified row with the smallest id per group from ``near_duplicate_groups``."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = saved(
        near_duplicate_groups(docs, scheme).where(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        hint_shuffle_hash(duplicates), docs["doc_id"] == duplicates["doc_id"], "anti"
    )


def _find_components(
    members: DataFrame, sets: DataFrame, scheme: MinHash, checkpoint: CheckpointFn
) -> DataFrame:
    block_counts = members.groupBy("pivot").agg(
        _count_blocks(F.sum(_document_weight())).alias("n_blocks")
    )
    members = join_lookup(members, block_counts, ["pivot"])
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    assigned_block = F.array(_assign_block(F.col("n_blocks")))
    tiles = F.when(F.col("doc_id") == F.col("pivot"), all_blocks).otherwise(
        assigned_block
    )
    assignments = members.select(
        "pivot", "doc_id", F.col("doc_id").alias("label"), F.explode(tiles)
    )
    edges = _find_similarity_edges(
        assignments.withColumnRenamed("col", "tile"), sets, scheme
    )
    components = connected_components(edges, checkpoint)

    large_groups = members.where("n_blocks > 1").join(
        components, F.expr("doc_id = node"), "left"
    )
    labelled = large_groups.withColumn("label", F.coalesce("parent", "doc_id"))
    unresolved = checkpoint(
        _filter_multi_label_keys(labelled, "pivot")
        .select("doc_id", "n_shingles", "label")
        .distinct()
    )
    if unresolved.isEmpty():
        return components
    prefixes = checkpoint(
        _build_prefix_buckets(unresolved.join(sets, "doc_id"), scheme, checkpoint)
    )
    candidates = checkpoint(
        _build_candidate_groups(_filter_multi_label_keys(prefixes, "bucket"))
    )
    if candidates.isEmpty():
        return components
    edges = _find_similarity_edges(_assign_comparison_tiles(candidates), sets, scheme)
    return connected_components(components.union(edges), checkpoint)


def _build_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Return the documents in buckets with at least two members, deduplicated per ``pivot``."""
    pivots = buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    return (
        join_lookup(buckets, pivots.where("n > 1"), ["bucket"])
        .drop("bucket", "n")
        .distinct()
    )


def _filter_multi_label_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key has more than one distinct ``label``."""
    keys = (
        df.groupBy(key)
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .where("mixed")
    )
    return join_lookup(df, keys, [key], "semi")


def _build_prefix_buckets(
    labelled_sets: DataFrame, scheme: MinHash, checkpoint: CheckpointFn
) -> DataFrame:
    """Bucket sets by rare shingles so that similar sets with different labels share a bucket.

    Such sets can only share shingles that occur under multiple labels. Their intersection is
    bounded by their rarest shared shingle plus all more frequent ones. A shingle is pruned if that
    bound cannot reach the threshold, even against the smallest set containing it.
    """
    size, (numerator, denominator) = F.col("n_shingles"), scheme.ratio
    exploded_shingles = F.explode_outer("shingles").alias("bucket")
    stats = (
        labelled_sets.select(size, "label", exploded_shingles)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("frequency"),
            F.min(size).alias("smallest"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )
    )
    stats = checkpoint(stats.where("mixed"))
    frequency_order = [F.desc("frequency"), "bucket"]
    hot = (
        stats.where(F.col("frequency") > BLOCK_DOCUMENTS)
        .sort(*frequency_order)
        .take(HOT_SHINGLES)
    )
    pruned = labelled_sets.withColumn(
        "shingles", _prune_hot_shingles([row.bucket for row in hot], scheme)
    )
    pruned = pruned.withColumn("n_trimmed", size - F.size("shingles"))
    shingles = pruned.select("doc_id", size, "label", "n_trimmed", exploded_shingles)

    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(*frequency_order))
    max_overlap = F.col("most_shared")
    min_union = size + F.greatest("smallest", max_overlap) - max_overlap
    return (
        join_lookup(shingles, stats, ["bucket"])
        .withColumn("most_shared", F.col("n_trimmed") + rank)
        .where(denominator * max_overlap >= numerator * min_union)
        .select("doc_id", size, "label", "bucket")
    )


def _prune_hot_shingles(hot: list[int], scheme: MinHash) -> Column:
    """Return ``shingles`` without the high-frequency entries that cannot be in the set's prefix.

    Most shingles in a large group are shared by its members, so this keeps hot keys out of the join.
    """
    numerator, denominator = scheme.ratio

    @F.arrow_udf("array<bigint>")
    def prune_shingles(sets: pa.Array) -> pa.Array:
        shingles, bounds = arrays.from_list_array(sets)
        ranks = (
            pc.index_in(shingles, pa.array(hot, pa.int64()))
            .fill_null(len(hot))
            .to_numpy()
        )
        pruned_sets = []
        for row_slice in map(slice, bounds, bounds[1:]):
            suffix_length = (
                numerator * (row_slice.stop - row_slice.start) - 1
            ) // denominator
            n_pruned = min(np.count_nonzero(ranks[row_slice] < len(hot)), suffix_length)
            pruned_sets.append(
                shingles[row_slice][np.argsort(ranks[row_slice])[n_pruned:]]
            )
        return pa.array(pruned_sets, pa.list_(pa.int64()))

    return prune_shingles("shingles")


def _assign_comparison_tiles(members: DataFrame) -> DataFrame:
    """Assign two-block tiles that cover every pair with different labels in a candidate group.

    The highest-weight label gets dedicated trailing blocks, which need no comparison to each other.
    """
    label_weights = members.groupBy("pivot", "label").agg(
        F.sum(_document_weight()).alias("weight")
    )
    dominant = F.max(F.struct("weight", "label"))
    layout = label_weights.groupBy("pivot").agg(
        dominant["label"].alias("main_label"),
        _count_blocks(dominant["weight"]).alias("n_main"),
        _count_blocks(F.sum("weight") - dominant["weight"]).alias("n_other"),
    )
    n_main = F.col("n_main")
    n_other = F.col("n_other")
    block = F.col("block")
    n_blocks = n_main + n_other
    is_main = F.col("label") == F.col("main_label")
    assigned_block = F.when(is_main, n_other + _assign_block(n_main)).otherwise(
        _assign_block(n_other)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_main, n_other).otherwise(n_blocks) - 1
    )
    tile = F.least(block, "partner") * n_blocks + F.greatest(block, "partner")
    return (
        join_lookup(members, layout, ["pivot"])
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(F.array_remove(partner_blocks, block)))
        .select("pivot", "doc_id", "label", tile.alias("tile"))
    )


def _document_weight() -> Column:
    return F.greatest("n_shingles", F.lit(SHINGLES_PER_DOCUMENT))


def _count_blocks(weight: Column) -> Column:
    return F.ceil(weight / (BLOCK_DOCUMENTS * SHINGLES_PER_DOCUMENT))


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _find_similarity_edges(
    assignments: DataFrame, sets: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return edges connecting the labels of similar documents within each tile."""
    return (
        join_lookup(assignments, sets, ["doc_id"])
        .repartition(get_parallelism(assignments.sparkSession), "pivot", "tile")
        .sortWithinPartitions("pivot", "tile", "label")
        .mapInArrow(partial(_compare_tiles, scheme), "node bigint, parent bigint")
    )


def _iter_shingles_and_signatures(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"], 1 << 20):
            sets = scheme.sets(batch["text"][chunk])
            yield batch["doc_id"][chunk], sets, scheme.signatures(sets)


def _compute_sketches(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, sets, signatures in _iter_shingles_and_signatures(scheme, batches):
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_shingles": [len(shingles) for shingles in sets],
                "set_digest": [set_digest(shingles) for shingles in sets],
                "bands": list(scheme.bands(signatures)),
            }
        )


def _compute_shingle_sets(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, sets, signatures in _iter_shingles_and_signatures(scheme, batches):
        # Truncating MinHash values to 16 bits can add matches but never remove them.
        truncated = list(signatures.astype(np.int16))
        yield pa.record_batch(
            {"doc_id": doc_ids, "signature": truncated, "shingles": sets}
        )


def _compare_tiles(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ratio = scheme.ratio
    min_matches = scheme.least_agreement
    edges = [np.empty((2, 0), np.int64)]
    for tile in arrays.iter_sorted_groups(batches, ["pivot", "tile"]):
        labels = tile["label"].to_numpy()
        sets = arrays.from_list_array(tile["shingles"])
        signatures = arrays.from_list_array(tile["signature"])[0].reshape(len(tile), -1)
        merged = merge_similar(labels, signatures, sets, ratio, min_matches)
        edges.append(np.stack([labels, merged])[:, labels != merged])
    nodes, parents = np.unique(np.concatenate(edges, axis=1), axis=1)
    yield pa.record_batch({"node": nodes, "parent": parents})
