"""Spark session utilities and the shared scratch directory for intermediate results."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.filesystem import FileSystem

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one writes timestamp statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a Python stack trace for every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ROWS_PER_TASK_SETTING = "spark.wattloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 20_000
# IDs and timestamps increase in small steps, which suits Parquet v2 delta encoding.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}
_CACHE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with this library's defaults. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("wattloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Name an unused folder, under ``spark.checkpoint.dir``, that every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/wattloom/{name}-{uuid.uuid4().hex[:12]}"


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that keeps each task within ``spark.wattloom.rowsPerTask`` rows.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
    Meter data compresses so well that such a task can receive more rows than it can sort in memory.
    """
    max_rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    min_tasks = min(spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK)
    return max(1, min_tasks, math.ceil(n_rows / max_rows_per_task))


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).withColumns(columns).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty and can prune from query plans."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def materialize(
    rows: DataFrame, folder: str | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to avoid recomputing an expensive result.

    This truncates lineage, survives executor loss, and gives Catalyst accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "rows")
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staged(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a temporary directory that is deleted on exit."""
    staging_dir = new_scratch_path(rows.sparkSession, "staged")
    try:
        yield materialize(rows, staging_dir, **options)
    finally:
        FileSystem(rows.sparkSession, staging_dir).remove(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Partitions lost with an executor are recomputed."""
    # Without this setting, a cached plan keeps every shuffle partition and writes a tiny file for each.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with _CACHE_LOCK, overridden(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently. Wait for all, then raise the first error, if any."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
