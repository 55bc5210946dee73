"""A raw text archive partitioned by device, with a configurable file name prefix and suffix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import integer_divide
from wattloom.functions.names import decode_file_name, encode_file_name
from wattloom.operators.joins import join_lookup
from wattloom.sinks.device_csv import few_listing_tasks
from wattloom.sinks.folders import PartitionFolders, resolve_write_tag
from wattloom.sinks.named_files import WRITE_RESULTS_SCHEMA, write_named_files

DEFAULT_PREFIX = "test-out"
DEFAULT_SUFFIX = ".tmp"
FILE_BYTES = 32 * 2**20


class TextArchive:
    """Stores text in ``<path>/write=<tag>/device=<name>/<prefix><n><suffix>`` files.

    Device names are URL-encoded. Records are concatenated without a delimiter, so each write also
    saves its record counts in ``_receipts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prefix: str = DEFAULT_PREFIX,
        suffix: str = DEFAULT_SUFFIX,
        file_bytes: int = FILE_BYTES,
    ):
        if prefix.startswith(("_", ".")) or "/" in prefix + suffix:
            raise ValueError(
                f"{prefix!r} and {suffix!r} do not make a plain, visible file name"
            )
        self.spark = spark
        self.prefix = prefix
        self.suffix = suffix
        self.file_bytes = file_bytes
        self._folders = PartitionFolders(spark, path)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Archive each ``text`` by ``device``, splitting high-volume devices across files."""
        n_files = integer_divide(F.sum(F.octet_length("text") + 1), self.file_bytes) + 1
        file_counts_df = df.groupBy("device").agg(n_files.alias("n_files"))
        file_path = F.concat(
            F.lit("device="),
            encode_file_name("device"),
            F.lit(f"/{self.prefix}"),
            F.pmod("turn", "n_files").cast("string"),
            F.lit(self.suffix),
        )
        # Add the salt immediately after the scan so each row gets the same value on a task retry.
        salted_df = df.withColumn("turn", F.xxhash64(F.monotonically_increasing_id()))
        joined_df = join_lookup(salted_df, file_counts_df, ["device"])

        def write_files(staging_dir: str) -> None:
            write_dir = f"{staging_dir}/write={resolve_write_tag(tag)}"
            results_df = write_named_files(
                joined_df.withColumn("file", file_path), write_dir
            )
            results_df.write.parquet(f"{write_dir}/_receipts/counts")

        self._folders.add(1, write_files)

    def measure(self) -> DataFrame:
        """Return the message, byte and character counts of each device's archived files."""
        write_dirs = [
            f"{self._folders.path}/{name}" for name in self._folders.partitions(1)
        ]
        with few_listing_tasks(self.spark):
            files_df = self.spark.read.load(
                write_dirs, "binaryFile", recursiveFileLookup=True
            )
            counts_df = self.spark.read.load(
                [f"{path}/_receipts/counts" for path in write_dirs],
                "parquet",
                WRITE_RESULTS_SCHEMA,
            )
        sizes_df = files_df.select(
            F.col("path").alias("file"),
            F.col("length").alias("n_bytes"),
            F.length(F.col("content").cast("string")).alias("n_chars"),
        )
        device = decode_file_name(
            F.regexp_extract("file", r"device=([^/]*)/[^/]*\z", 1)
        )
        return (
            counts_df.unionByName(sizes_df, allowMissingColumns=True)
            .groupBy(device.alias("device"))
            .agg(
                F.sum("n_texts").alias("n_messages"),
                F.zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
                F.zeroifnull(F.sum("n_chars")).alias("n_chars"),
            )
        )
