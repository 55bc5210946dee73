"""Writes web pages as WARC 1.1 records in seekable Zstandard bundles, and reads them back.

Records are serialized and parsed with SQL functions; ``bundles`` handles framing and indexing.
Duplicate payloads are stored once, and the other pages get ``revisit`` records.
"""

from datetime import UTC, datetime

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import evaluate_once
from wattloom.llm import bundles
from wattloom.llm.frames import deduplicate_by_id, saved
from wattloom.operators.joins import join_lookup

MIN_REVISIT_BYTES = 100
RESPONSE, REVISIT = "response", "revisit"

_ID_PREFIX = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_BLANK_LINE = 2 * _LINE_END


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    **bundle_options,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets the
    response record and the others get revisit records. ``captured_at`` defaults to the current
    time. See ``bundles.write_bundles`` for ``bundle_options``.

    Null html is treated as empty. A page without a URL uses its record id as the target URI, and
    line breaks in URLs are percent-encoded. Rows with a null id are dropped, and duplicate ids keep
    the row with the greatest html and URL. A record that exceeds the frame size gets its own frame.
    Empty input produces an archive with no bundles.
    """
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    pages = pages.fillna({"html": ""}).withColumn("digest", F.sha2("html", 256))
    dedup_candidates = pages.where(F.octet_length("html") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    revisits = saved(_find_revisits(saved(dedup_candidates)))

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = pages.join(revisits, "page_id", "left").select(
        _record_id("page_id").alias("record_id"),
        _record(warc_date).cast("binary").alias("record"),
    )
    bundles.write_bundles(records, archive_dir, ".warc.zst", **bundle_options)


def read_archive(
    spark: SparkSession,
    archive_dir: str,
    page_ids: DataFrame | None = None,
    filesystem: fs.FileSystem | None = None,
) -> DataFrame:
    """Read an archive's records, optionally filtered to the ``page_id`` values in ``page_ids``.

    The columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``html``. A revisit has the size and SHA-256 of the
    full payload and null html. Evaluating the html or digest of a corrupt response raises an error.
    """
    index = bundles.read_index(spark, archive_dir)
    if page_ids is not None:
        record_ids = page_ids.select(_record_id("page_id").alias("record_id"))
        index = index.join(record_ids, "record_id", "semi")
    headers = F.substring_index(F.col("record").cast("string"), _BLANK_LINE, 2)
    records = bundles.read_bundles(index, archive_dir, filesystem).select(
        "record",
        evaluate_once(
            F.substring_index(headers, _BLANK_LINE, 1).alias("warc"),
            F.substring_index(headers, _BLANK_LINE, -1).alias("http"),
        ),
    )

    def extract_field(
        name: str, pattern: str = "(.*)", header_col: str = "warc"
    ) -> Column:
        return F.nullif(
            F.regexp_extract(header_col, rf"(?dm)^{name}: {pattern}(?<!\r)", 1),
            F.lit(""),
        )

    def extract_page_id(name: str) -> Column:
        return extract_field(name, rf"<{_ID_PREFIX}(-?\d+)>").cast("long")

    warc_size, http_size = (
        F.octet_length(header_col) + len(_BLANK_LINE) for header_col in ("warc", "http")
    )
    block_size = extract_field("Content-Length").cast("int")
    payload = F.substring("record", warc_size + http_size + 1, block_size - http_size)
    record_type = extract_field("WARC-Type")
    digest = extract_field("WARC-Payload-Digest", "sha256:(.*)")

    def with_digest_check(value: Column) -> Column:
        is_corrupt = (record_type == RESPONSE) & (F.sha2(payload, 256) != digest)
        return F.when(
            is_corrupt, F.raise_error("a payload fails its digest")
        ).otherwise(value)

    return records.select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        F.nullif(
            extract_field("WARC-Target-URI"), extract_field("WARC-Record-ID", "<(.*)>")
        ).alias("url"),
        extract_field("WARC-Date").cast("timestamp").alias("captured_at"),
        record_type.alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        extract_field("Content-Length", header_col="http")
        .cast("long")
        .alias("payload_bytes"),
        with_digest_check(digest).alias("payload_digest"),
        with_digest_check(
            F.when(record_type == RESPONSE, payload.cast("string"))
        ).alias("html"),
    )


def restore_pages(
    spark: SparkSession,
    archive_dir: str,
    page_ids: DataFrame | None = None,
    filesystem: fs.FileSystem | None = None,
) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of archived pages, with revisits resolved."""
    records = saved(read_archive(spark, archive_dir, page_ids, filesystem))
    revisits = records.where(F.col("record_type") == REVISIT).drop("html")
    originals = read_archive(
        spark, archive_dir, revisits.selectExpr("refers_to AS page_id"), filesystem
    )
    resolved = join_lookup(
        revisits, originals.selectExpr("page_id AS refers_to", "html"), ["refers_to"]
    )
    responses = records.where(F.col("record_type") == RESPONSE)
    return responses.unionByName(resolved).select("page_id", "url", "html")


def _find_revisits(digests: DataFrame) -> DataFrame:
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    duplicates = join_lookup(digests, originals.where("n > 1"), ["digest"]).where(
        "page_id > refers_to"
    )
    return duplicates.select("page_id", "refers_to")


def _record_id(page_id_col: str) -> Column:
    return F.concat(F.lit(_ID_PREFIX), F.col(page_id_col).cast("string"))


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws(_LINE_END, F.lit(first_line), *lines), F.lit(_BLANK_LINE)
    )


def _record(warc_date: str) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("html"),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": F.concat(F.lit("<"), _record_id("page_id"), F.lit(">")),
            "WARC-Date": F.lit(warc_date),
            "WARC-Target-URI": F.coalesce(url, _record_id("page_id")),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.concat(F.lit("<"), _record_id("refers_to"), F.lit(">")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
        },
    )
    return F.concat(warc_header, http_header, payload, F.lit(_BLANK_LINE))
