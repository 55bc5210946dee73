"""Partitioned Parquet output tables whose current data can be loaded by any Spark reader."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.session import create_empty_df, estimate_num_tasks
from wattloom.sinks.folders import PartitionFolders, Writer, resolve_write_tag

WRITE_COLUMN = "write"
TASK_COLUMN = "_task"
_TASK_RANGES_SCHEMA = pa.schema(
    {"_partition": pa.int64(), "_first": pa.int32(), "_count": pa.int32()}
)


class Table:
    """A table with an explicit schema. Reads return an empty DataFrame until the first write.

    Data is partitioned by the integer expressions in ``partitions``. Each partition has one
    ``write=<tag>`` subdirectory per write that added rows to it. Retrying a write with the same
    tag skips the partitions that already contain that tag. An append-only table can also be
    consumed as a topic by a streaming query.

    Files are sorted by ``order``, so readers can use Parquet statistics for data skipping when
    filtering by device or topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        order: Sequence[str] = (),
        partitions: Mapping[str, Column] | None = None,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = parsed_schema.toNullable()
        self.order = order
        self.partitions = partitions or {}
        self.file_format = file_format
        self.write_options = write_options or {}
        self._folders = PartitionFolders(spark, path)
        self._depth = max(len(self.partitions), 1)
        self.path = self._folders.path

    def has_rows(self) -> bool:
        return bool(self._folders.files.first_name(self.path))

    def read(self) -> DataFrame:
        return self._scan([""]).drop(WRITE_COLUMN)

    def read_around(self, df: DataFrame, without: str | None = None) -> DataFrame:
        """List and read only the partitions ``df`` maps to, excluding write tag ``without``."""
        existing_df = self._scan(self._partitions_of(df) if self.has_rows() else [])
        return existing_df.where(~F.col(WRITE_COLUMN).eqNullSafe(without)).drop(
            WRITE_COLUMN
        )

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        self._add(partial(self._write, df, tag))

    def arrange(self, df: DataFrame, n_rows: int, *order: str) -> DataFrame:
        """Range-partition ``df`` for writing before it is exploded into about ``n_rows`` rows.

        This shuffles far less data than repartitioning after the explode. Large partitions are
        split by ``order``. Pass the exploded rows to :meth:`append_arranged`.
        """
        n_tasks = estimate_num_tasks(self.spark, n_rows)
        return df.repartitionByRange(n_tasks, *self.partitions.values(), *order)

    def assign_tasks(
        self, df: DataFrame, group_key: Column, n_rows: Column
    ) -> tuple[DataFrame, int]:
        """Return ``df`` with each row's write task ID in ``TASK_COLUMN``, and the number of tasks.

        Unlike :meth:`arrange`, this handles inputs where some rows are merged and others exploded.
        Each partition gets tasks in proportion to the ``n_rows`` aggregate, and its rows are hashed
        to those tasks by ``group_key``. The broadcast lookup table has one row per partition.
        """
        keyed_df = df.withColumn(
            "_partition", F.xxhash64(F.struct(*self.partitions.values()))
        )
        partition_sizes = dict(keyed_df.groupBy("_partition").agg(n_rows).collect())
        total_rows = sum(partition_sizes.values())
        ranges = []
        n_tasks = 0
        rows_per_task = total_rows / estimate_num_tasks(self.spark, total_rows)
        for partition, size in sorted(partition_sizes.items()):
            n_partition_tasks = math.ceil(size / rows_per_task)
            ranges.append(
                {
                    "_partition": partition,
                    "_first": n_tasks,
                    "_count": n_partition_tasks,
                }
            )
            n_tasks += n_partition_tasks
        ranges_df = F.broadcast(
            self.spark.createDataFrame(
                pa.Table.from_pylist(ranges, _TASK_RANGES_SCHEMA)
            )
        )
        task_id = (F.col("_first") + F.pmod(F.hash(group_key), "_count")).alias(
            TASK_COLUMN
        )
        assigned_df = keyed_df.join(ranges_df, "_partition", "left").select(
            task_id, *df.columns
        )
        return assigned_df, max(n_tasks, 1)

    def append_arranged(self, df: DataFrame, tag: str | None = None) -> None:
        """Append a DataFrame that is already partitioned for writing, without a shuffle."""
        self._add(partial(self._write, df, tag, rebalance=False))

    def replace(self, df: DataFrame) -> None:
        self._folders.finish_replacing(self._depth)
        self._folders.replace(self._depth, partial(self._write, df, None))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions ``updates_df`` maps to with ``merge_fn(existing, updates_df)``.

        Each partition update is all-or-nothing. With a tag, an interrupted merge is safe to retry
        before any other merge runs, even if ``merge_fn`` is not idempotent. Set ``arranged`` if
        ``merge_fn`` repartitions its rows with :meth:`arrange`.
        """
        self._folders.finish_replacing(self._depth)
        if not self.has_rows():
            initial_df = merge_fn(self.read(), updates_df)
            write_fn = partial(self._write, initial_df, tag, rebalance=not arranged)
            self._folders.replace(self._depth, write_fn)
            return
        affected = self._partitions_of(updates_df)
        if not (
            tag and self._present([f"{name}/{WRITE_COLUMN}={tag}" for name in affected])
        ):
            self._rewrite(affected, lambda df: merge_fn(df, updates_df), tag, arranged)

    def replace_matching(
        self,
        keys: Sequence[Column],
        deletes_df: DataFrame,
        new_df: DataFrame | None = None,
        arranged: bool = False,
    ) -> None:
        """Delete the rows that match ``deletes_df`` on all keys, and insert ``new_df``.

        Only partitions with matching rows are rewritten. The operation is idempotent as long as
        every key in ``new_df`` also appears in ``deletes_df``. Set ``arranged`` if ``new_df`` is
        already partitioned for writing.
        """
        self._folders.finish_replacing(self._depth)
        join_keys = {f"_key{index}": key for index, key in enumerate(keys)}
        delete_keys_df = deletes_df.withColumns(join_keys).select(*join_keys).distinct()

        def join_delete_keys(df: DataFrame, how: str) -> DataFrame:
            return df.join(delete_keys_df, list(join_keys), how).drop(*join_keys)

        affected = []
        if self.has_rows():
            # Deduplicate keys before the join, since each key may have many existing rows.
            existing_df = self.read_around(deletes_df).withColumns(join_keys)
            keys_df = existing_df.select(
                *join_keys, self._partition().alias("_folder")
            ).distinct()
            affected = self._partitions_of(join_delete_keys(keys_df, "semi"), "_folder")
        inserts_df = (
            create_empty_df(self.spark, self.schema) if new_df is None else new_df
        )
        inserts_df, is_affected = inserts_df.select(
            *self.schema.names
        ), self._partition().isin(affected)

        def apply_changes(df: DataFrame) -> DataFrame:
            retained_df = join_delete_keys(df.withColumns(join_keys), "anti")
            if arranged:
                retained_df = retained_df.withColumns(self.partitions).hint(
                    "rebalance", *self.partitions
                )
            return retained_df.select(*self.schema.names).union(
                inserts_df.where(is_affected)
            )

        self._rewrite(affected, apply_changes, arranged=arranged)
        if new_df is not None:
            self._check_columns()
            append_fn = self.append_arranged if arranged else self.append
            append_fn(inserts_df.where(~is_affected))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing all existing rows with the same keys."""
        self.replace_matching([F.col(key) for key in keys], df, df)

    def _add(self, write_fn: Writer) -> None:
        self._folders.finish_replacing(self._depth)
        self._folders.add(len(self.partitions) + 1, write_fn)

    def _rewrite(
        self,
        partitions: Sequence[str],
        transform_fn: Callable[[DataFrame], DataFrame],
        tag: str | None = None,
        arranged: bool = False,
    ) -> None:
        if partitions:
            self._check_columns()
            df = transform_fn(self._scan(partitions).drop(WRITE_COLUMN))
            write_fn = partial(self._write, df, tag, rebalance=not arranged)
            self._folders.replace(self._depth, write_fn, partitions)

    def _check_columns(self) -> None:
        """Raise if the schema would drop existing columns, such as those of another model kind."""
        path = self.path
        while "=" in (name := self._folders.files.first_name(path)):
            path = f"{path}/{name}"
        existing_cols = (
            self.spark.read.parquet(f"{path}/{name}").columns if name else []
        )
        if missing_cols := set(existing_cols) - set(self.schema.names):
            raise ValueError(
                f"a merge would drop the stored columns {sorted(missing_cols)}"
            )

    def _partition(self) -> Column:
        segments = (
            F.concat(F.lit(f"{name}="), value)
            for name, value in self.partitions.items()
        )
        return F.concat_ws("/", *segments)

    def _partitions_of(self, df: DataFrame, column: str | None = None) -> list[str]:
        """Collect one path per partition to the driver, as Spark's own readers and writers do."""
        return [
            name
            for (name,) in df.select(column or self._partition()).distinct().collect()
        ]

    def _present(self, partitions: Sequence[str]) -> list[str]:
        paths = (f"{self.path}/{name}" for name in sorted(partitions))
        return list(filter(self._folders.files.first_name, paths))

    def _scan(self, partitions: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add(WRITE_COLUMN, "string")
        if not (paths := self._present(partitions)):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.load(paths, self.file_format).select(*schema.names)

    def _write(
        self, df: DataFrame, tag: str | None, path: str, rebalance: bool = True
    ) -> None:
        df = df.select(*self.schema.names).to(self.schema)
        df = df.withColumns(
            {**self.partitions, WRITE_COLUMN: F.lit(resolve_write_tag(tag))}
        )
        if self.partitions and rebalance:
            # Rebalancing splits partitions too large for one task and coalesces small ones.
            df = df.hint("rebalance", *self.partitions)
        if self.order:
            df = df.sortWithinPartitions(*self.partitions, WRITE_COLUMN, *self.order)
        writer = df.write.options(**self.write_options)
        writer.save(
            path, self.file_format, partitionBy=[*self.partitions, WRITE_COLUMN]
        )
