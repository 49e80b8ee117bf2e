"""Helpers for small metadata files on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists, including hidden ones."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents. Do nothing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class ManagedFolder:
    """A uniquely named directory under `parent`, created and owned by this object.

    This is the library's only way to delete files, which protects pre-existing data.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted, non-hidden names in a directory, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Write a small file atomically. Raise `FileExistsError` if it already exists."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{directory}/.draft-{uuid.uuid4().hex}"
    )
    _, target_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{directory}/{name} was written by another job")
