"""Lightweight file utilities for any file system available through the cluster's Hadoop configuration."""

import re
import uuid

from pyspark.sql import SparkSession

_TRANSFER_BYTES = 4 << 20


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_TRANSFER_BYTES)), b""))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        for offset in range(0, len(content), _TRANSFER_BYTES):
            stream.write(content[offset : offset + _TRANSFER_BYTES])
    finally:
        stream.close()


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, content)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(
            f"cannot publish {path}: is another job writing to the same folder?"
        )


class OwnedPaths:
    """Tracks the paths a writer created during this run and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        """Track a path that is about to be written, unless it already exists."""
        if not exists(self._spark, path):
            self._paths.add(path)
        return path

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create and track a uniquely named directory. It is deleted on application exit unless released earlier."""
        folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        filesystem, hadoop_path = _get_filesystem_and_path(self._spark, folder)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        self._paths.add(folder)
        return folder

    def release(self, path: str) -> None:
        """Delete a tracked path. Untracked paths are ignored."""
        if path in self._paths:
            filesystem, hadoop_path = _get_filesystem_and_path(self._spark, path)
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)
            self._paths.remove(path)

    def release_all(self) -> None:
        """Delete all tracked paths."""
        for path in list(self._paths):
            self.release(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
