"""File-system steps the catalog cannot do itself: removing files a job wrote.

Paths go through Hadoop's FileSystem, so the same code serves local disks,
HDFS and object stores.  Only folders a :class:`WrittenPaths` record holds are
ever removed, that is, folders this process wrote itself.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


class WrittenPaths:
    """Folders this process wrote; the only ones it may remove."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    @staticmethod
    def _plain(path: str) -> str:
        """A path without the scheme that Spark puts before local files."""
        return re.sub("^file:/+", "/", path).rstrip("/")

    def add(self, path: str) -> None:
        self._paths.add(self._plain(path))

    def owns(self, path: str) -> bool:
        path = self._plain(path)
        return any(path == p or path.startswith(p + "/") for p in self._paths)


def remove_written(spark: SparkSession, written: WrittenPaths, path: str) -> bool:
    """Remove ``path`` recursively when this process wrote it; returns whether it did."""
    if not written.owns(path):
        return False
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(hadoop_path, True))


def _file_system(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under a folder, by name; none if it doesn't exist."""
    folder, fs = _file_system(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(folder) if s.isDirectory()) if fs.exists(folder) else []


def exists(spark: SparkSession, path: str) -> bool:
    file, fs = _file_system(spark, path)
    return fs.exists(file)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file, fs = _file_system(spark, path)
    fs.create(file).close()


def move_files(spark: SparkSession, source: str, target: str) -> int:
    """Move a folder's data files into another one of the same store; those moved before are no longer there."""
    folder, fs = _file_system(spark, source)
    into, _ = _file_system(spark, target)
    if not fs.exists(folder):
        return 0
    files = [s.getPath() for s in fs.listStatus(folder) if s.isFile() and s.getPath().getName()[0] not in "._"]
    fs.mkdirs(into)
    for file in files:
        if not fs.rename(file, into):
            raise OSError(f"could not move {file} to {target}")
    return len(files)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data file under ``root`` (path and length), listed by Spark without reading contents."""
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length")
        )
        return listing
    except Exception as exc:  # a root that does not exist yet holds no files
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "path string, length bigint")
        raise
