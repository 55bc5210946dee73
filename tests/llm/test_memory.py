"""Test that per-task memory usage stays bounded for long texts."""

import subprocess
import sys
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import generate_text
from wattloom.llm.frames import saved, scratch

# The JVM heap size is fixed at session startup, so this script must run in a separate process.
SMALL_HEAP_DEDUP_SCRIPT = """
import sys
from wattloom.llm.near_dedup import near_duplicate_groups
from wattloom.session import build_session

folder = sys.argv[1]
settings = {"spark.driver.memory": "512m", "spark.sql.shuffle.partitions": "2"}
spark = build_session("local[2]", settings | {"spark.checkpoint.dir": f"{folder}/shared"})
near_duplicate_groups(spark.read.parquet(f"{folder}/documents")).write.parquet(f"{folder}/groups")
"""


def test_long_texts_are_deduplicated_in_a_small_heap(tmp_path):
    # One file with 600 MB of synthetic 150 kB texts, mostly whitespace to keep hashing fast.
    rng, doc_ids = Random(1), range(4000)
    texts = pa.array([generate_text(rng, 50).ljust(150_000) for _ in range(4)])
    docs = pa.table({"doc_id": doc_ids, "text": pa.chunked_array(1000 * [texts])})
    pq.write_table(
        docs, tmp_path / "documents", use_dictionary=False, compression="zstd"
    )

    command = [sys.executable, "-c", SMALL_HEAP_DEDUP_SCRIPT, tmp_path]
    repo_root = Path(__file__).parents[2]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=600
    )
    assert "OutOfMemoryError" not in result.stderr
    assert result.returncode == 0, result.stderr
    groups = pq.read_table(tmp_path / "groups").sort_by("doc_id")
    assert groups["component_id"].to_pylist() == [doc_id % 4 for doc_id in doc_ids]


def test_long_rows_are_saved_in_small_row_groups(spark):
    digests_expr = "transform(sequence(1, 4000), no -> sha2(concat(id, ' ', no), 512))"
    df = spark.range(60, numPartitions=1).selectExpr(
        f"array_join({digests_expr}, ' ') AS text"
    )
    with scratch() as save:
        for saved_df in (saved(df), save(df)):
            (metadata,) = map(pq.read_metadata, saved_df.inputFiles())
            row_group_sizes = [
                metadata.row_group(i).total_byte_size
                for i in range(metadata.num_row_groups)
            ]
            assert metadata.num_rows == 60
            assert max(row_group_sizes) < 12 << 20
