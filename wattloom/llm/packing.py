"""Bin packing of document pieces into training sequences, using greedy matching and best fit.

A sequence holds at most two pieces larger than a third of its capacity, so placing them is a
matching problem. A greedy pass solves it by pairing the largest remaining piece with the largest
that still fits. Smaller pieces are then placed by best-fit decreasing.

Pieces are hash-partitioned into shards of a fixed target size, each packed by one task. All shards
have a similar length distribution, so sharding wastes only about one sequence per shard.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import collect_in_order
from wattloom.llm.frames import hint_shuffle_hash, saved

PIECES_PER_SHARD = 50_000

_PIECE_KEY_COLUMNS = ["doc_id", "piece"]
_SHARD_SHIFT = 32


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Expects the output of ``tokenize_pieces``: rows uniquely keyed by ``doc_id`` and ``piece``, with
    a ``length`` from 1 to ``capacity``. A null key or a null or out-of-range length raises
    ``ValueError``. Ties in length are broken by key. Empty input produces no sequences.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"))
    lengths = pieces.select(*_PIECE_KEY_COLUMNS, F.col("length").cast("long"))
    has_key = F.col("doc_id").isNotNull() & F.col("piece").isNotNull()
    is_valid = has_key & F.col("length").between(1, capacity)
    n_pieces, n_valid = lengths.select(F.count("*"), F.count_if(is_valid)).first()
    if n_valid < n_pieces:
        raise ValueError(f"every piece needs a name and a length from 1 to {capacity}")

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in _PIECE_KEY_COLUMNS),
            ]
        )
        local_ids, offsets = np.array(
            arrange(shard["length"].to_pylist(), capacity), np.int64
        ).T
        sequence_ids = local_ids + (key[0].as_py() << _SHARD_SHIFT)
        key_columns = {name: shard[name] for name in _PIECE_KEY_COLUMNS}
        return pa.table({**key_columns, "sequence_id": sequence_ids, "offset": offsets})

    n_shards = max(-(-n_pieces // shard_pieces), 1)
    zero = F.lit(0).cast("long")
    schema = lengths.select(
        *_PIECE_KEY_COLUMNS, zero.alias("sequence_id"), zero.alias("offset")
    ).schema
    sharded = lengths.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS), F.lit(n_shards))
    )
    assignments = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    return pieces.join(hint_shuffle_hash(assignments), _PIECE_KEY_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, total ``length`` and ordered ``pieces``."""
    piece_struct = F.struct("doc_id", "piece", "offset", "length")
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("length"),
        collect_in_order(piece_struct, "offset").alias("pieces"),
    )


def arrange(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Return a (sequence, offset) pair per item. ``lengths`` must be in descending order."""
    assignments = [(0, 0)] * len(lengths)
    used_capacity = []

    def assign_item(item: int, sequence: int | None) -> int:
        if sequence is None:
            sequence = len(used_capacity)
            used_capacity.append(0)
        assignments[item] = sequence, used_capacity[sequence]
        used_capacity[sequence] += lengths[item]
        return sequence

    n_large = sum(3 * length > capacity for length in lengths)
    unmatched, free_space = _SizeIndex(), _SizeIndex()
    for item in reversed(range(n_large)):
        unmatched.add(lengths[item], item)
    while (largest := unmatched.take_at_most(capacity)) is not None:
        sequence = assign_item(largest, None)
        if (
            paired_item := unmatched.take_at_most(capacity - used_capacity[sequence])
        ) is not None:
            assign_item(paired_item, sequence)
        free_space.add(capacity - used_capacity[sequence], sequence)

    for item in range(n_large, len(lengths)):
        sequence = assign_item(item, free_space.take_at_least(lengths[item]))
        free_space.add(capacity - used_capacity[sequence], sequence)
    return assignments


class _SizeIndex:
    """A sorted multimap keyed by size that pops values by floor or ceiling lookup."""

    def __init__(self):
        self._sizes, self._filed = [], defaultdict(list)

    def add(self, size: int, value: int) -> None:
        if not self._filed[size]:
            insort(self._sizes, size)
        self._filed[size].append(value)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        values = self._filed[self._sizes[index]]
        if len(values) == 1:
            del self._sizes[index]
        return values.pop()
