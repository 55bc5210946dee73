"""Directory operations for any Hadoop-compatible file system."""

from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
# Maps PyArrow S3 options to Hadoop S3A config key suffixes.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def arrow_location(
    uri: str, get_conf: Callable[[str], str | None]
) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path. S3A uses Hadoop's credentials and endpoint."""
    scheme, bucket, path, *_ = urlsplit(uri)
    if scheme != "s3a":
        return fs.FileSystem.from_uri(uri)
    options = {
        option: get_conf(f"fs.s3a.bucket.{bucket}.{key}") or get_conf(f"fs.s3a.{key}")
        for option, key in _S3_OPTIONS.items()
    }
    return fs.S3FileSystem(**options), bucket + unquote(path)


class FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        self._scala = spark._jvm.scala
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path(path).getFileSystem(self._settings)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def for_tasks(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return a PyArrow file system and path for use in Python code on executors."""
        return arrow_location(self.uri(path), self._settings.get)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def first_name(self, directory: str) -> str:
        """Return any non-hidden entry name without a full listing, or '' if there is none."""
        if self.exists(directory):
            entries = self._system.listStatusIterator(self._path(directory))
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if not name.startswith(_HIDDEN_PREFIXES):
                    return name
        return ""

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names visible to Spark readers, or [] for a missing directory."""
        if not self.exists(directory):
            return []
        # Join the paths in the JVM: one Py4J call per entry would slow a stream as its tables grow.
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        joined_paths = self._scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        self._system.delete(self._path(directory), True)
