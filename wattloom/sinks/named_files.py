"""Write text files with custom file names, which Spark's built-in writers do not support."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.filesystem import FileSystem

WRITE_RESULTS_SCHEMA = "file string, n_texts bigint"


def write_named_files(df: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's ``text`` to its ``file`` under ``output_dir``, as UTF-8 with no delimiter.

    Returns one result row per file. The write is lazy and runs when the result is evaluated. Files
    are renamed into place only when complete, so task retries do not create duplicates.
    Each file is written by a single task, so the caller must keep file sizes bounded.
    """
    fs, base_path = FileSystem(df.sparkSession, output_dir).for_tasks(output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for name, slices in groupby(
            _iter_file_slices(batches), key=lambda item: item[0]
        ):
            count = _write_file(
                fs, f"{base_path}/{name}", (chunk for _, chunk in slices)
            )
            results.append({"file": name, "n_texts": count})
        if results:
            yield pa.RecordBatch.from_pylist(results)

    return (
        df.select("file", F.col("text").cast("binary"))
        .repartition("file")
        .sortWithinPartitions("file")
        .mapInArrow(write_partition, WRITE_RESULTS_SCHEMA)
    )


def _iter_file_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield ``(file name, text slice)`` pairs from batches sorted by file name."""
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file"])
        run_ends = file_runs.run_ends.to_pylist()
        for name, start, end in zip(
            file_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield name, batch["text"][start:end]


def _write_file(fs: ArrowFileSystem, path: str, chunks: Iterable[pa.Array]) -> int:
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.writing-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    count = 0
    with fs.open_output_stream(temp_path, compression=None) as output:
        for chunk in chunks:
            output.write(b"".join(chunk.to_pylist()))
            count += len(chunk)
    fs.move(temp_path, path)
    return count
