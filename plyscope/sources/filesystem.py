"""File system operations that have no DataFrame API. They work on any path that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a pattern, without fetching their names."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or pattern."""
    return count(spark, pattern) > 0


def is_file(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or the first match of a pattern, is a file."""
    fs, hadoop_path = resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return bool(matches) and matches[0].isFile()


def find_first_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first file that matches a pattern, recursing into matched folders and skipping their hidden entries."""
    fs, hadoop_path = resolve_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or ():
        path = status.getPath().toString()
        if file := (
            path if status.isFile() else find_first_file(spark, f"{path}/[!_.]*")
        ):
            return file
    return None


def overlap(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are the same, or one is nested under the other."""
    first, second = sorted(
        f"{qualify_path(spark, location)}/" for location in (path, other_path)
    )
    return second.startswith(first)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def appearing_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to ``path`` if the ``with`` block succeeds."""
    staging_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    fs, staging_hadoop_path = resolve_path(spark, staging_path)
    try:
        yield staging_path
        if not fs.rename(staging_hadoop_path, resolve_path(spark, path)[1]):
            raise OSError(f"{path} could not be created.")
    finally:
        fs.delete(staging_hadoop_path, True)
