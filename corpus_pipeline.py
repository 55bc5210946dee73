"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
Empty input produces empty output. From the second stage on, rows with a null ``doc_id`` are dropped
and the rest are deduplicated by ``doc_id``, keeping the row with the maximum ``text`` value.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.frames import saved
from wattloom.llm.near_dedup import drop_near_duplicates
from wattloom.llm.packing import assemble_sequences, pack_pieces
from wattloom.llm.quality import filter_quality, train_quality_model
from wattloom.llm.queries import SEQUENCE_TOKENS, document_pieces
from wattloom.llm.substring_dedup import remove_repeated_passages
from wattloom.llm.tables import load, load_documents
from wattloom.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset.

    Null and empty texts are retained. If no document is labelled, nothing is filtered out.
    """
    return filter_quality(
        docs, train_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping each group's lowest ID.

    Documents with no words are always retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words and update ``n_chars``.

    Documents with every word removed are dropped; those that had no words are retained.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col("given")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    filtered_df = deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full.

    Documents with no words are retained.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document pieces with their token ``ids`` and positions in the packed sequences.

    A null or empty text produces only the EOS token. Use ``packing.assemble_sequences`` to
    concatenate the pieces.
    """
    packed_df = pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the checkpoint directory."""
    docs = load_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
