"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import evaluate_once
from wattloom.operators.ordering import top_n_per_key
from wattloom.session import materialize, overridden, staged

CheckpointFn = Callable[[DataFrame], DataFrame]

_SAMPLE_KEY_RANGE = 1 << 53
# Both the JVM and Python retain the memory allocated for their largest batch.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # A scan decodes this many rows into one array, regardless of text length.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}
_CHECKPOINT_CONF = _SMALL_BATCH_CONF | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Both writer and reader tasks buffer an entire row group in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
}


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the same small batch sizes as ``saved``."""
    return overridden(spark, _SMALL_BATCH_CONF)


def saved(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint directory, clean up shuffle files and reload the rows."""
    with overridden(rows.sparkSession, _CHECKPOINT_CONF):
        return materialize(rows, **_SMALL_ROW_GROUP_OPTIONS)


@contextmanager
def scratch() -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like ``saved`` whose tables are deleted on context exit."""
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with overridden(rows.sparkSession, _CHECKPOINT_CONF):
                return stack.enter_context(staged(rows, **_SMALL_ROW_GROUP_OPTIONS))

        yield checkpoint


def deduplicate_by_id(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_by`` values per id.

    Ids are counted first to avoid shuffling a table that has no duplicates.
    """
    rows = rows.where(F.col(key).isNotNull())
    if rows.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").isEmpty():
        return rows
    rank_col = temp_column_name()
    return top_n_per_key(
        rows, [key], [F.desc(name) for name in order_by], 1, rank_col
    ).drop(rank_col)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus.

    The table is never broadcast. Each task hashes its own partition, so the texts on the other side
    of the join don't need to be sorted.
    """
    return df.hint("shuffle_hash")


def temp_column_name() -> str:
    """Return a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    The struct is evaluated once, even if the caller later filters on its fields.
    """
    temp_col = temp_column_name()
    rows = rows.select("*", evaluate_once(struct_col.alias(temp_col)))
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def hash_sample_key(*columns: str) -> Column:
    """Return a deterministic key in [0, 1) per row. Rows with the smallest keys form a sample."""
    return F.pmod(F.xxhash64(*columns), F.lit(_SAMPLE_KEY_RANGE)) / _SAMPLE_KEY_RANGE


def sample_key_threshold(sample_size: int, n_rows: int) -> float:
    """Return a sample key cutoff that keeps at least ``sample_size`` rows with high probability.

    It oversamples only modestly, so pre-filtering on it keeps the number of rows sent to a single
    task from growing with the table.
    """
    return (1.5 * sample_size + 50) / max(n_rows, 1)
