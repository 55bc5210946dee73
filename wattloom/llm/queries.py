"""Queries that run each operator with production parameters on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.decontamination import find_contamination
from wattloom.llm.language_id import identify_languages, train_language_model
from wattloom.llm.minhash import MinHash
from wattloom.llm.near_dedup import near_duplicate_groups
from wattloom.llm.packing import pack_pieces
from wattloom.llm.quality import score_quality, train_quality_model
from wattloom.llm.substring_dedup import remove_repeated_passages
from wattloom.llm.tables import load, load_documents
from wattloom.llm.tokenizing import load_tokenizer, tokenize_pieces
from wattloom.llm.url_filter import apply_url_rules
from wattloom.llm.warc import read_archive, write_archive
from wattloom.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096
URL_POLICY = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``; reproducible in any engine with CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    is_held_out = in_fold(2, 4)
    model = train_language_model(load(spark, data_dir, "documents").where(~is_held_out))
    predictions = identify_languages(load_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text digest."""
    cleaned = remove_repeated_passages(load_documents(spark, data_dir)).fillna(
        {"text": ""}
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add a checksum of each piece's token ids."""
    tokenizer = load_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_pieces(docs, tokenizer, EOS_TOKEN_ID, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", checksum, "ids")


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = document_pieces(load_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL policy's allow or block verdict and the matching rule for each page."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_POLICY))
    rules = spark.tvf.inline(rule_array).toDF("verdict", "host", "path")
    verdicts = apply_url_rules(
        load(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` third from training."""
    is_held_out = in_fold(1, 3)
    labels = load(spark, data_dir, "labels").where(~is_held_out)
    model = train_quality_model(load(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(load_documents(spark, data_dir), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    contamination = find_contamination(
        load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    scheme = MinHash(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(load_documents(spark, data_dir), scheme)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    folder = folder or new_scratch_path(spark, "archive")
    write_archive(load(spark, data_dir, "pages"), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archive(spark, folder).select(*columns)
