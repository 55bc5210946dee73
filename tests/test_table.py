"""Tests that table and state store writes are idempotent and preserve data from earlier runs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import frame
from tests.comparing import collect_rows
from wattloom.filesystem import FileSystem
from wattloom.session import overridden
from wattloom.sinks.stores import (
    SHARDS_SETTING,
    period_partition_spec,
    create_devices_df,
    device_table,
    reset_devices,
)
from wattloom.sinks.table import Table
from wattloom.sources.tables import read_table
from wattloom.streaming.state import COMPACTION_INTERVAL_SETTING, KeyedStateStore

SCHEMA = "device string, sensor_id bigint, n bigint"


@pytest.fixture
def rows(spark):
    return lambda **values: frame(
        spark, SCHEMA, [(device, 1, n) for device, n in values.items()]
    )


def collect_sorted_pairs(df) -> list[tuple]:
    return sorted(collect_rows(df.select("device", "n")))


def read_and_verify_table(table: Table) -> list[tuple]:
    """Return the table's sorted (device, n) pairs, asserting they match a direct Parquet read."""
    assert collect_sorted_pairs(table.read()) == (
        pairs := collect_sorted_pairs(table.spark.read.parquet(table.path))
    )
    return pairs


def test_tagged_append_is_idempotent_and_empty_append_is_noop(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.append(rows(a=1), "first")
    table.append(rows(a=2), "first")
    table.append(rows(b=3), "second")
    table.append(rows(), "third")
    assert read_and_verify_table(table) == [("a", 1), ("b", 3)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "write=first",
        "write=second",
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(a=1))
    failing_df = rows(b=2, c=0).repartition(2).withColumn("n", F.expr("2 div n"))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert read_and_verify_table(table) == [("a", 1)]
    table.replace(rows(b=1))
    assert read_and_verify_table(table) == [("b", 1)]
    (backup_dir,) = tmp_path.glob("_replaced/*")
    assert collect_sorted_pairs(read_table(spark, str(backup_dir), SCHEMA)) == [
        ("a", 1)
    ]


def test_interleaved_appends_upserts_and_resets(spark, tmp_path, rows):
    with overridden(spark, {SHARDS_SETTING: "5"}):
        device_table(spark, str(tmp_path), SCHEMA, "n").append(
            rows(a=1, A=1, b=1, c=1, d=1)
        )
    table = device_table(spark, str(tmp_path), SCHEMA, "n")
    assert list(table.partitions) == ["shard_of_5"]

    table.append(rows(a=2, b=2))
    for n in range(6, 8):
        table.upsert(rows(c=n, f=n), ["device"])
    reset_devices(table, create_devices_df(spark, ["a", "unknown"]))
    table.append(rows(e=9))
    reset_devices(table, create_devices_df(spark, ["d"]), rows(d=10))
    assert read_and_verify_table(table) == [
        ("b", 1),
        ("b", 2),
        ("c", 7),
        ("d", 10),
        ("e", 9),
        ("f", 7),
    ]

    device_df = read_table(spark, str(tmp_path), SCHEMA, ["b"])
    assert collect_sorted_pairs(device_df) == [("b", 1), ("b", 2)]
    assert len({file.split("/")[-3] for file in device_df.inputFiles()}) == 1


def test_new_device_does_not_rewrite_existing_files(spark, tmp_path, rows):
    with overridden(spark, {SHARDS_SETTING: "1"}):
        table = device_table(spark, str(tmp_path), SCHEMA, "n")
    table.append(rows(a=1))
    original_files = set(table.read().inputFiles())
    reset_devices(table, create_devices_df(spark, ["b"]), rows(b=2))
    table.upsert(rows(c=3), ["device"])
    assert original_files < set(table.read().inputFiles())


def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(
        spark, str(tmp_path), SCHEMA, partitions=period_partition_spec(F.col("n"), 10)
    )
    table.append(rows(a=1, b=11))
    original_rename = FileSystem.rename

    def fail_on_partition_commit(fs, source: str, target: str) -> None:
        if source.endswith("_ready/period_of_10s=10"):
            raise OSError("planned crash")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned crash"):
        patch.setattr(FileSystem, "rename", fail_on_partition_commit)
        table.merge(
            rows(c=2, d=12),
            lambda existing_df, new_df: existing_df.union(new_df),
            "once",
        )
    table.merge(
        rows(c=2, d=12), lambda existing_df, new_df: existing_df.union(new_df), "once"
    )
    assert read_and_verify_table(table) == [("a", 1), ("b", 11), ("c", 2), ("d", 12)]


def test_merge_rejects_writes_to_unread_partitions(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path), SCHEMA, partitions=period_partition_spec(F.col("n"), 10)
    )
    table.append(rows(a=1, b=11))
    with pytest.raises(ValueError, match="would drop"):
        table.merge(rows(a=1), lambda existing_df, new_df: rows(c=12))
    assert read_and_verify_table(table) == [("a", 1), ("b", 11)]


def test_merge_rejects_schema_that_drops_columns(spark, tmp_path, rows):
    device_table(spark, str(tmp_path), SCHEMA, "n").append(rows(a=1))
    narrow_table = device_table(
        spark, str(tmp_path), "device string, sensor_id bigint", "sensor_id"
    )
    with pytest.raises(ValueError, match="stored columns"):
        narrow_table.upsert(rows(a=2), ["device"])


@pytest.mark.parametrize("operation", [Table.append, Table.replace])
def test_write_rejects_directory_with_unmanaged_files(spark, tmp_path, rows, operation):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="did not write"):
        operation(Table(spark, str(tmp_path), SCHEMA), rows(a=1))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_state_compaction_keeps_idle_keys_and_deletes_only_own_stale_batches(
    spark, tmp_path, rows
):
    KeyedStateStore(spark, str(tmp_path), SCHEMA, ["device"]).write(
        rows(a=0, idle=0), 0
    )
    state = KeyedStateStore(spark, str(tmp_path), SCHEMA, ["device"])
    with overridden(spark, {COMPACTION_INTERVAL_SETTING: "2"}):
        for batch_id in range(1, 8):
            state.write(rows(a=batch_id), batch_id)
    assert collect_sorted_pairs(state.read()) == [("a", 7), ("idle", 0)]
    assert collect_sorted_pairs(state.read(before=6, wanted=rows(a=0))) == [("a", 5)]
    assert [batch_id for batch_id in range(8) if state.folders.has(batch_id)] == [
        0,
        4,
        5,
        6,
        7,
    ]
