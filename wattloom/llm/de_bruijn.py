"""Build the compacted De Bruijn graph of word sequences.

Each word k-mer is an edge from the node for its first k - 1 words to the node for its last k - 1,
so a word sequence is a walk. A junction is a node with in-degree or out-degree above one, counting
the start or end of a walk as an edge. A unitig is a non-branching path between two junctions: any
walk that traverses one of its edges traverses all of them.

Walks and unitigs are stored as rows of ``words``, joined by single spaces, with their source
coordinates: ``doc_id``, ``start`` (a word offset) and ``n_edges``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.frames import CheckpointFn, let, saved
from wattloom.operators.joins import join_lookup

_VISITS_SCHEMA = (
    "doc_id bigint, start int, step int, node bigint, edge_in bigint, edge_out bigint"
)
_NO_EDGE = 0


def explode_paths(words: Column, spans: Column, offset: Column, k: int) -> Column:
    """Emit one row per edge span in ``spans``, where ``words`` starts at word ``offset``."""

    def build_path(tokens: Column, span: Column) -> Column:
        n_edges = span.stop - span.start
        return F.struct(
            (offset + span.start).alias("start"),
            n_edges.alias("n_edges"),
            F.array_join(F.slice(tokens, span.start + 1, n_edges + k - 1), " ").alias(
                "words"
            ),
        )

    return F.inline(
        let(
            words,
            lambda tokens: F.transform(spans, lambda span: build_path(tokens, span)),
        )
    )


def spans_between(boundaries: Column, step: int) -> Column:
    """Return a span from every ``step``-th boundary to the next. Needs at least two boundaries."""

    def make_span(index: Column) -> Column:
        return F.struct(
            boundaries[index].alias("start"), boundaries[index + 1].alias("stop")
        )

    return F.transform(
        F.sequence(F.lit(0), F.size(boundaries) - 2, F.lit(step)), make_span
    )


def compact_unitigs(
    walks: DataFrame, k: int, checkpoint: CheckpointFn = saved
) -> DataFrame:
    """Return each unitig of the graph formed by the walks, with its earliest source coordinates.

    Unitigs are deduplicated by their exact words. Nodes are identified by hash, so a collision
    only introduces an extra junction.
    """
    walks = checkpoint(_keep_earliest_occurrences(walks))
    visits = walks.mapInArrow(partial(_emit_node_visits, k), _VISITS_SCHEMA)
    has_branch = [F.min(edge) != F.max(edge) for edge in ("edge_in", "edge_out")]
    nodes = visits.groupBy("node").agg(
        (has_branch[0] | has_branch[1]).alias("is_junction")
    )

    interior_visits = visits.where(
        (F.col("edge_in") != _NO_EDGE) & (F.col("edge_out") != _NO_EDGE)
    )
    split_points = (
        join_lookup(interior_visits, nodes.where("is_junction"), ["node"], "semi")
        .groupBy("doc_id", "start")
        .agg(F.sort_array(F.collect_list("step")).alias("cuts"))
    )
    boundaries = F.concat(
        F.array(F.lit(0)), F.coalesce("cuts", F.array()), F.array("n_edges")
    )
    spans = let(boundaries, lambda x: spans_between(x, 1))
    unitigs = walks.join(split_points, ["doc_id", "start"], "left").select(
        "doc_id", explode_paths(F.split("words", " "), spans, F.col("start"), k)
    )
    return _keep_earliest_occurrences(unitigs)


def _keep_earliest_occurrences(occurrences: DataFrame) -> DataFrame:
    source = F.min(F.struct("doc_id", "start", "n_edges")).alias("source")
    return occurrences.groupBy("words").agg(source).select("source.*", "words")


def _emit_node_visits(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node visited by each walk, with its incoming and outgoing edges."""
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["words"]):
            walks = batch[chunk]
            words = arrays.split_words(walks["words"])
            hashes = arrays.word_hashes(words)
            nodes, node_offsets = arrays.ngram_hashes(hashes, words.bounds, k - 1)
            edges, edge_offsets = arrays.ngram_hashes(hashes, words.bounds, k)
            edges = edges.view(np.int64) | 1
            counts = np.diff(node_offsets)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(walks["doc_id"].to_numpy(), counts),
                    "start": np.repeat(walks["start"].to_numpy(), counts),
                    "step": arrays.concat_ranges(0, counts).astype(np.int32),
                    "node": nodes.view(np.int64),
                    "edge_in": np.insert(edges, edge_offsets[:-1], _NO_EDGE),
                    "edge_out": np.insert(edges, edge_offsets[1:], _NO_EDGE),
                }
            )
