"""Tests for writing and reading CSV and text files."""

from pathlib import Path

from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from wattloom.filesystem import arrow_location
from wattloom.operators.decoding import good_lines
from wattloom.sinks.text_archive import TextArchive


def test_text_archive_splits_files_on_record_boundaries(spark, tmp_path):
    texts_df = frame(
        spark, "device string, text string", 100 * [("hub", "<é\n>")] + [("b", "")]
    )
    archive = TextArchive(spark, str(tmp_path), "raw-", ".gz", file_bytes=200)
    assert collect_rows(archive.measure()) == []
    archive.append(texts_df, "once")
    archive.append(texts_df, "once")

    files = list(tmp_path.glob("*/device=hub/*"))
    assert len(files) > 1
    assert all(
        file.name.startswith("raw-") and file.name.endswith(".gz") for file in files
    )
    assert all(file.read_text("utf-8").replace("<é\n>", "") == "" for file in files)
    assert_same_rows(archive.measure(), [("hub", 100, 500, 400), ("b", 1, 0, 0)])


def test_arrow_location_uses_session_s3a_settings():
    # Dummy credentials and endpoints.
    settings = {
        "fs.s3a.access.key": "user",
        "fs.s3a.secret.key": "word",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.endpoint": "all.example",
        "fs.s3a.bucket.meters.endpoint": "own.example",
    }
    fs, path = arrow_location("s3a://meters/raw%20text", settings.get)
    (options,) = fs.__reduce__()[1]
    assert path == "meters/raw text"
    assert (options["access_key"], options["endpoint_override"]) == (
        "user",
        "own.example",
    )
