"""Helpers for running streaming jobs over several micro-batches with injected write failures."""

import os
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException

from wattloom.streaming.job import StreamJob

N_SEGMENTS = 3
LOG_ORDER_COLUMNS = {
    "readings": "arrival_seq",
    "sensor_messages": "message_id",
    "appliance_messages": "message_id",
    "user_messages": "message_id",
    "documents": "doc_id",
    "device_csv_lines": "line_no",
    "batch_csv_lines": "line_no",
    "actual_values": "sensor_timestamp",
    "forecast_values": "sensor_timestamp",
}


def copy_tables_as_topics(data_dir: str, output_dir: Path) -> str:
    """Copy the tables, splitting each log into ordered segment files with redelivered rows last."""
    output_dir.mkdir()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem not in LOG_ORDER_COLUMNS:
            shutil.copyfile(path, output_dir / path.name)
            continue
        (output_dir / path.name).mkdir()
        for index, segment in enumerate(
            _split_into_segments(pq.read_table(path), LOG_ORDER_COLUMNS[path.stem])
        ):
            file = output_dir / path.name / f"{index}.parquet"
            pq.write_table(segment.take(list(reversed(range(len(segment))))), file)
            os.utime(file, (1000 + index, 1000 + index))
    return str(output_dir)


def _split_into_segments(table: pa.Table, order_col: str) -> list[pa.Table]:
    table = table.sort_by(order_col)
    if order_col == "message_id":
        ids = table[order_col].to_pylist()
        is_duplicate = [False, *(left == right for left, right in zip(ids, ids[1:]))]
        table = table.take(sorted(range(len(ids)), key=is_duplicate.__getitem__))
    size = -(-len(table) // N_SEGMENTS)
    return [table.slice(start, size) for start in range(0, len(table), size)]


def inject_write_failures(monkeypatch) -> None:
    """Make jobs read one file per batch and fail twice, each time after a different half of the writes."""
    original_init = StreamJob.__init__
    original_run = StreamJob.run
    crashed_jobs = set()

    def init_with_small_batches(job: StreamJob, spark, config) -> None:
        original_init(job, spark, replace(config, files_per_batch=1))

    def run_with_crashes(job: StreamJob) -> StreamJob:
        if job in crashed_jobs:
            return original_run(job)
        crashed_jobs.add(job)
        original_process = job.process
        pending_crashes = {0: slice(0, None, 2), 1: slice(1, None, 2)}

        def process_with_partial_writes(batch) -> None:
            original_process(batch)
            if write_slice := pending_crashes.pop(batch.number, None):
                for write in batch.writes[write_slice]:
                    write()
                raise RuntimeError("planned crash")

        job.process = process_with_partial_writes
        while pending_crashes:
            try:
                original_run(job)
            except StreamingQueryException as error:
                assert "planned crash" in str(error)
            else:
                raise AssertionError("the job ended before all planned crashes")
        return original_run(job)

    monkeypatch.setattr(StreamJob, "__init__", init_with_small_batches)
    monkeypatch.setattr(StreamJob, "run", run_with_crashes)
