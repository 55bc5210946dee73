"""Test WARC archive round trips, the on-disk format and single-record reads."""

import hashlib
import struct
from datetime import UTC, datetime
from random import Random

import pyarrow as pa
import pytest
import zstandard
from pyarrow import fs
from pyspark.errors import PythonException

from tests.building import frame
from tests.comparing import assert_same_rows, collect_dicts, collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from wattloom.llm import bundles
from wattloom.llm.warc import read_archive, restore_pages, write_archive

SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2026, 4, 30, 12, tzinfo=UTC)
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (-5, "http://a.example/é x", "é" * 50),
    (2, None, "é" * 50),
    (3, "http://a.example/\r\nWARC-Type: revisit", "x" * 99),
    (4, "http://b.example/", "x" * 99),
    (5, "http://c.example/", None),
    (6, "http://d.example/", ""),
    (7, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n😀\r\n"),
    (8, "http://f.example/", generate_text(Random(0), 50_000)),
    *(
        (
            page_id,
            f"http://g.example/{page_id}",
            generate_text(Random(page_id % 20), 30),
        )
        for page_id in range(100, 160)
    ),
]


def write(spark, archive_dir) -> str:
    edge_case_rows = [PAGES[0], (-5, None, None), (None, "http://no.id/", "x")]
    pages = with_conflicting_columns(frame(spark, SCHEMA, PAGES + edge_case_rows))
    write_archive(
        pages, str(archive_dir), CAPTURED_AT, frame_bytes=2000, bundle_frames=5
    )
    return str(archive_dir)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write(spark, archive_dir)
    return archive_dir


def test_deduplicates_payloads_of_at_least_100_bytes(spark, archive):
    expected, first_id_by_payload = [], {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, CAPTURED_AT, *type_and_ref, len(payload), digest))
    assert_same_rows(read_archive(spark, str(archive)).drop("url", "html"), expected)


def test_pages_round_trip(spark, archive):
    expected = [
        (page_id, url and url.replace("\r\n", "%0D%0A"), html or "")
        for page_id, url, html in PAGES
    ]
    assert_same_rows(restore_pages(spark, str(archive)), expected)


def test_bundles_are_standard_zstd_record_streams_with_seek_table(archive):
    files = list((archive / "bundles").iterdir())
    n_records = 0
    assert len(files) > 2
    for file in files:
        compressed = file.read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", compressed[-9:])
        sizes = list(struct.iter_unpack("<II", compressed[-9 - 8 * n_frames : -9]))
        stream = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        assert file.name.endswith(".warc.zst") and magic == 0x8F92EAB1 and n_frames <= 5
        assert [*map(sum, zip(*sizes))] == [
            len(compressed) - 17 - 8 * n_frames,
            len(stream),
        ]
        while stream:
            header, _, stream = stream.partition(b"\r\n\r\n")
            length = int(header.rpartition(b"\r\nContent-Length: ")[2])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and stream[length : length + 4] == b"\r\n\r\n"
            )
            stream = stream[length + 4 :]
            n_records = n_records + 1
    assert n_records == len(PAGES)


def test_single_record_read_skips_other_frames(spark, tmp_path):
    archive_dir = write(spark, tmp_path)
    index_entry = collect_dicts(
        bundles.read_index(spark, archive_dir).where("frame = 1")
    )[0]
    file = tmp_path / "bundles" / index_entry["bundle"]
    with pa.OSFile(str(file)) as handle:
        first_frame_bytes = bundles.read_frame_offsets(handle)[1]
    # Deliberately corrupt the first frame.
    file.write_bytes(
        bytes(first_frame_bytes.item()) + file.read_bytes()[first_frame_bytes:]
    )

    requested_ids = frame(
        spark, "page_id bigint", [(int(index_entry["record_id"].rpartition(":")[2]),)]
    )
    assert collect_rows(
        read_archive(spark, archive_dir, requested_ids).select("page_id")
    ) == collect_rows(requested_ids)
    with pytest.raises(PythonException):
        read_archive(spark, archive_dir).collect()


def test_tasks_access_bundles_through_session_filesystem(spark, tmp_path, monkeypatch):
    (tmp_path / "bucket").mkdir()
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        "wattloom.filesystem.arrow_location", lambda *_: (filesystem, "bucket")
    )
    archive_dir = write(spark, tmp_path / "archive")
    assert any((tmp_path / "bucket").glob("*.warc.zst"))
    assert read_archive(spark, archive_dir).count() == len(PAGES)


def test_empty_archive_is_readable_and_not_overwritten(spark, tmp_path):
    write_archive(frame(spark, SCHEMA, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(frame(spark, SCHEMA, []), str(tmp_path))
