"""Read Parquet tables and topics with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.filesystem import FileSystem
from wattloom.operators.filters import filter_by_devices
from wattloom.schemas import INPUT_TABLE_SCHEMAS
from wattloom.sinks.stores import create_devices_df, device_table


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), INPUT_TABLE_SCHEMAS[name])


def read_table(
    spark: SparkSession, path: str, schema: str, devices: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table, pruning partitions when a sharded table is filtered by ``devices``."""
    if devices is not None and FileSystem(spark, path).first_name(path).startswith(
        "shard_of_"
    ):
        df = device_table(spark, path, schema).read_around(
            create_devices_df(spark, devices)
        )
    else:
        df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    return filter_by_devices(df, devices)


def stream_topic(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a topic from the beginning, processing the oldest files first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
