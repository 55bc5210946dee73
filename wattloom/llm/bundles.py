"""Random-access record storage in seekable Zstandard files.

A bundle is a sequence of independent frames, each containing whole records, followed by a seek
table in the Zstandard seekable format, which other decoders skip. An archive is a directory of
bundles with a Parquet index that maps each record ID to its bundle, frame and offset in that frame.

The index is the source of truth for an archive's contents. Spark commits it last, so orphaned
bundles from failed tasks are never read. Tasks access bundles through PyArrow, using the session's
credentials and endpoint for S3. Pass a ``filesystem`` if neither these nor the environment's
defaults are suitable.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.filesystem import FileSystem
from wattloom.llm.arrays import counts_to_offsets
from wattloom.session import get_parallelism

FRAME_BYTES = 256 << 10
FRAMES_PER_BUNDLE = 1024
FRAMES_PER_READ = 16

# Magic numbers for the seek table's skippable frame and footer.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_PAIR, _FOOTER = "<II", "<IBI"
_CHECKSUM_FLAG = 0x80
_INDEX_SCHEMA = (
    "record_id string, bundle string, frame bigint, offset bigint, length bigint"
)


def write_bundles(
    records_df: DataFrame,
    folder: str,
    suffix: str = ".zst",
    frame_bytes: int = FRAME_BYTES,
    bundle_frames: int = FRAMES_PER_BUNDLE,
    filesystem: fs.FileSystem | None = None,
) -> None:
    """Write the ``record_id`` and binary ``record`` columns to a new archive."""
    files = FileSystem(records_df.sparkSession, folder)
    if files.exists(f"{folder}/index"):
        raise FileExistsError(f"{folder} holds an archive already")
    files.make_folder(f"{folder}/bundles")
    location = _resolve_bundle_location(records_df.sparkSession, folder, filesystem)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _group_into_frames(
            chain.from_iterable(batch.to_pylist() for batch in batches), frame_bytes
        )
        for first_frame in frames:
            indexed_frames = zip(range(bundle_frames), chain([first_frame], frames))
            yield _write_bundle(*location, suffix, indexed_frames)

    records_df.select("record_id", "record").mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_bundles(
    index_df: DataFrame, folder: str, filesystem: fs.FileSystem | None = None
) -> DataFrame:
    """Return ``record_id`` and ``record`` for each index row, reading only the required frames."""
    spark = index_df.sparkSession
    read_partition = partial(
        _read_records, *_resolve_bundle_location(spark, folder, filesystem)
    )
    frame_group = F.floor(F.col("frame") / FRAMES_PER_READ)
    return (
        index_df.repartition(get_parallelism(spark), "bundle", frame_group)
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, "record_id string, record binary")
    )


def read_frame_offsets(file: pa.NativeFile) -> np.ndarray:
    """Read a bundle's seek table and return each frame's start offset plus the final end offset."""
    footer_size = struct.calcsize(_FOOTER)
    table_end = file.size() - footer_size
    n_frames, flags, magic = struct.unpack(
        _FOOTER, file.read_at(footer_size, table_end)
    )
    if magic != _FOOTER_MAGIC:
        raise ValueError("the bundle does not end in a seek table")
    n_fields = 3 if flags & _CHECKSUM_FLAG else 2
    table_size = 4 * n_fields * n_frames
    return counts_to_offsets(
        np.frombuffer(file.read_at(table_size, table_end - table_size), "<u4")[
            ::n_fields
        ]
    )


def _resolve_bundle_location(
    spark: SparkSession, folder: str, filesystem: fs.FileSystem | None
) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and directory that tasks use to access an archive's bundles."""
    files = FileSystem(spark, folder)
    if filesystem is None:
        return files.for_tasks(f"{folder}/bundles")
    uri_parts = urlsplit(files.uri(f"{folder}/bundles"))
    bucket = "" if filesystem.type_name == "hdfs" else uri_parts.netloc
    return filesystem, bucket + unquote(uri_parts.path)


def _group_into_frames(rows: Iterable[dict], frame_bytes: int) -> Iterator[list[dict]]:
    frame, size = [], 0
    for row in rows:
        if frame and size + len(row["record"]) > frame_bytes:
            yield frame
            frame, size = [], 0
        frame.append(row)
        size += len(row["record"])
    if frame:
        yield frame


def _write_bundle(
    files: fs.FileSystem,
    folder: str,
    suffix: str,
    frames: Iterable[tuple[int, list[dict]]],
) -> pa.RecordBatch:
    """Write to a hidden temp file, then rename it to its content hash so retries are idempotent."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    content_hash = hashlib.sha256()
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    seek_entries = []
    index_rows = []
    with files.open_output_stream(temp_path, compression=None) as file:
        for frame_index, rows in frames:
            offsets = counts_to_offsets([len(row["record"]) for row in rows]).tolist()
            compressed = compressor.compress(b"".join(row["record"] for row in rows))
            file.write(compressed)
            content_hash.update(compressed)
            seek_entries.append(struct.pack(_PAIR, len(compressed), offsets[-1]))
            for row, start, stop in zip(rows, offsets, offsets[1:]):
                index_rows.append((row["record_id"], frame_index, start, stop - start))
        seek_table = b"".join(seek_entries) + struct.pack(
            _FOOTER, len(seek_entries), 0, _FOOTER_MAGIC
        )
        file.write(struct.pack(_PAIR, _TABLE_MAGIC, len(seek_table)) + seek_table)
    bundle_name = content_hash.hexdigest()[:32] + suffix
    files.move(temp_path, f"{folder}/{bundle_name}")
    record_ids, *position_columns = map(list, zip(*index_rows))
    column_names = ["record_id", "bundle", "frame", "offset", "length"]
    return pa.record_batch(
        [record_ids, [bundle_name] * len(record_ids), *position_columns], column_names
    )


def _read_records(
    files: fs.FileSystem, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle_name, bundle_rows in groupby(index_rows, lambda row: row["bundle"]):
        with files.open_input_file(f"{folder}/{bundle_name}") as file:
            offsets = read_frame_offsets(file).tolist()
            for frame_index, frame_rows in groupby(
                bundle_rows, lambda row: row["frame"]
            ):
                start, stop = offsets[frame_index : frame_index + 2]
                frame = decompressor.decompress(file.read_at(stop - start, start))
                rows = list(frame_rows)
                record_ids = [row["record_id"] for row in rows]
                records = [
                    frame[row["offset"] : row["offset"] + row["length"]] for row in rows
                ]
                yield pa.record_batch({"record_id": record_ids, "record": records})
