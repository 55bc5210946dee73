"""Commit partition directories staged by a Spark writer.

This works like Spark's dynamic partition overwrite, with two differences: replaced directories are
backed up under ``_replaced``, and an interrupted overwrite is completed by the next write. It
requires atomic renames, as streaming checkpoints do, and does not support concurrent writers.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import SparkSession

from wattloom.filesystem import FileSystem

Writer = Callable[[str], None]


def resolve_write_tag(tag: str | None) -> str:
    """Validate and return ``tag``, or generate one. An explicit tag makes the write idempotent."""
    if tag is not None and not re.fullmatch(r"[\w.-]{1,100}", tag, re.ASCII):
        raise ValueError(
            f"a tag may hold letters, digits, '_', '.' and '-', not {tag!r}"
        )
    return tag or uuid.uuid4().hex


class PartitionFolders:
    """A directory of Hive-style ``<column>=<value>`` partitions, which may be nested."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark, self.path)

    def partitions(self, depth: int, root: str | None = None) -> list[str]:
        """List the relative paths of the partitions at the given depth."""
        root, paths = root or self.path, [""]
        for _ in range(depth):
            paths = [
                posixpath.join(parent, name)
                for parent in paths
                for name in self.files.names(f"{root}/{parent}")
            ]
            if invalid := [
                path for path in paths if "=" not in posixpath.basename(path)
            ]:
                raise ValueError(
                    f"{root} holds {invalid[0]}, which this library did not write"
                )
        return paths

    def add(self, depth: int, write_fn: Writer) -> None:
        """Stage a write and commit only the partitions that do not already exist."""
        if "=" not in (self.files.first_name(self.path) or "="):
            raise ValueError(f"{self.path} holds files that this library did not write")
        staging_dir = self._stage(write_fn)
        for partition in self.partitions(depth, staging_dir):
            if not self.files.exists(f"{self.path}/{partition}"):
                self._move(partition, staging_dir, self.path)
        self.files.remove(staging_dir)

    def replace(
        self, depth: int, write_fn: Writer, targets: Collection[str] | None = None
    ) -> None:
        """Stage a write and overwrite the target partitions (all partitions by default)."""
        to_replace = self.partitions(depth) if targets is None else targets
        staging_dir = self._stage(write_fn)
        if targets is not None and (
            unexpected := set(self.partitions(depth, staging_dir)) - set(targets)
        ):
            raise ValueError(
                f"a merge would drop the stored rows of {sorted(unexpected)}"
            )
        for partition in to_replace:
            self.files.make_folder(f"{staging_dir}/{partition}")
        self.files.rename(staging_dir, f"{self.path}/_ready")
        self.finish_replacing(depth)

    def finish_replacing(self, depth: int) -> None:
        """Commit any pending overwrite. An empty staged directory removes its target partition."""
        ready_dir = f"{self.path}/_ready"
        backup_dir = f"{self.path}/_replaced/{uuid.uuid4().hex}"
        if not self.files.exists(ready_dir):
            return
        for partition in self.partitions(depth, ready_dir):
            if self.files.exists(f"{self.path}/{partition}"):
                self._move(partition, self.path, backup_dir)
            if self.files.first_name(f"{ready_dir}/{partition}"):
                self._move(partition, ready_dir, self.path)
        self._move("_ready", self.path, backup_dir)

    def _stage(self, write_fn: Writer) -> str:
        staging_dir = f"{self.path}/_writing-{uuid.uuid4().hex}"
        try:
            write_fn(staging_dir)
        except Exception:
            self.files.remove(staging_dir)
            raise
        return staging_dir

    def _move(self, partition: str, source: str, target: str) -> None:
        self.files.make_folder(posixpath.dirname(f"{target}/{partition}"))
        self.files.rename(f"{source}/{partition}", f"{target}/{partition}")
