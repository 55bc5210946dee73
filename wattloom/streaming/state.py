"""Parquet-backed state that streaming jobs persist across micro-batches.

Spark's state store sends all rows for a key to a single task, and one device can produce a third of
all rows. Storing state as Parquet lets jobs use the same skew-safe operators as the batch plans.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.filesystem import FileSystem
from wattloom.operators.joins import join_lookup
from wattloom.session import create_empty_df

COMPACTION_INTERVAL_SETTING = "spark.wattloom.batchesPerFold"
DEFAULT_COMPACTION_INTERVAL = 30
BATCH = "batch"


def get_compaction_interval(spark: SparkSession) -> int:
    return int(
        spark.conf.get(COMPACTION_INTERVAL_SETTING, str(DEFAULT_COMPACTION_INTERVAL))
    )


class BatchFolders:
    """One write-once directory per micro-batch. A compaction marker makes earlier batches obsolete.

    Directories are found by scanning back to the last marker, so lookup cost does not grow with
    history. An instance deletes only the obsolete directories that it wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema).toNullable()
        self._files = FileSystem(spark, path)
        self._written_here: list[int] = []

    def has(self, batch_id: int) -> bool:
        return self._files.exists(self._folder(batch_id))

    def since_mark(self, before: int | None = None) -> range:
        """Return the batch IDs from the last marker up to ``before`` (exclusive), or to the end."""
        if before is None:
            written_ids = (
                int(name.partition("=")[2]) for name in self._files.names(self.path)
            )
            before = max(written_ids, default=-1) + 1
        for batch_id in reversed(range(before)):
            if self._files.exists(f"{self._folder(batch_id)}/_mark"):
                return range(batch_id, before)
        return range(before)

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType(list(self.schema)).add(BATCH, "long")
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def write(self, df: DataFrame, batch_id: int, mark: bool = False) -> None:
        if self.has(batch_id):
            return
        staging_path = f"{self.path}/_writing-{uuid.uuid4().hex}"
        df.select(*self.schema.names).to(self.schema).write.parquet(staging_path)
        if mark:
            self._files.make_folder(f"{staging_path}/_mark")
            # Retain batches from the previous marker onward, since a retry of this batch reads them.
            min_retained_id = self.since_mark(batch_id).start
            while self._written_here and self._written_here[0] < min_retained_id:
                self._files.remove(self._folder(self._written_here.pop(0)))
        self._files.rename(staging_path, self._folder(batch_id))
        self._written_here.append(batch_id)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"


class KeyedStateStore:
    """Stores each key's rows from the latest micro-batch that updated it.

    A batch writes only the keys it changes, so unchanged keys add no write cost. It must supply all
    rows for each changed key, and at least one. Batches are compacted into a single snapshot every
    ``spark.wattloom.batchesPerFold`` batches. Without ``keys``, each batch overwrites the whole state.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ):
        self.folders = BatchFolders(spark, path, schema)
        self.keys = list(keys)
        self.schema = self.folders.schema

    def read(
        self, before: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state or the state before a batch, optionally only for keys in ``wanted``."""
        batch_ids = self.folders.since_mark(before)
        df = self.folders.read(batch_ids)
        if wanted is not None:
            df = join_lookup(df, wanted.select(*self.keys), self.keys, "semi")
        if len(batch_ids) > 1:
            latest_batch_per_key = df.groupBy(*self.keys).agg(F.max(BATCH).alias(BATCH))
            df = join_lookup(df, latest_batch_per_key, [*self.keys, BATCH], "semi")
        return df.select(*self.schema.names)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(*self.schema.names)
        should_compact = len(
            self.folders.since_mark(batch_id)
        ) >= get_compaction_interval(df.sparkSession)
        if self.keys and should_compact:
            unchanged = join_lookup(
                self.read(batch_id), df.select(*self.keys), self.keys, "anti"
            )
            df = df.unionByName(unchanged)
        self.folders.write(df, batch_id, mark=should_compact or not self.keys)
