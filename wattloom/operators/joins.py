"""Joins large tables to per-device or per-sensor lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join to a lookup table so that adaptive query execution can always split a hot key.

    ``lookup`` grows with the fleet, so Spark decides whether it is small enough to broadcast.
    Otherwise, Spark splits a skewed partition only if both sides come directly from a shuffle and
    no downstream operator relies on their partitioning. An aggregation on the same keys, before or
    after the join, would disable this skew join optimization. Adding a hash of the keys as an extra
    join key ensures that no other operator shares the join's partitioning.
    """
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*join_keys)) for side in (df, lookup)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")
