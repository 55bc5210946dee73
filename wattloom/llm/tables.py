"""Schemas and loaders for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# A file of this size is often a single row group, which only one task can read.
SMALL_FILE_BYTES = 64 << 20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's declared columns, casting them since stored numeric widths may differ."""
    schema = StructType.fromDDL(CORPUS_TABLES[table_name])
    df = spark.read.parquet(table_path(data_dir, table_name))
    return df.select(*(df[field.name].cast(field.dataType) for field in schema))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table, repartitioning across all cores if it is a single small file."""
    docs = load(spark, data_dir, "documents")
    if len(docs.inputFiles()) == 1:
        metadata = docs.select("_metadata.file_size").first()
        if metadata and metadata.file_size < SMALL_FILE_BYTES:
            return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs
