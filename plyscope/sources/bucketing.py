"""Parquet directories bucketed by a key, so that joins on that key avoid shuffling them.

Spark only supports bucketing for named tables, so a directory is registered as a table just long enough to write it
or plan a read. A marker file records the bucket count, so the data needs no persistent catalog and stays plain Parquet.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from plyscope.sources import filesystem

_BUCKET_MARKER_PREFIX = "_BUCKETS-"


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return the bucket count to use for a new directory."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str, key: str, num_buckets: int
) -> None:
    """Write a new bucketed directory. Input partitioned to match the buckets produces one file per bucket."""
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, path=filesystem.qualify_path(spark, path)
        )
    filesystem.touch(spark, f"{path}/{_BUCKET_MARKER_PREFIX}{num_buckets}")


def get_stored_num_buckets(spark: SparkSession, path: str) -> int | None:
    """Return the bucket count of a directory or of all its subdirectories, or None if missing or inconsistent."""
    markers = filesystem.glob(
        spark, f"{path}/{{{_BUCKET_MARKER_PREFIX}*,[!_.]*/{_BUCKET_MARKER_PREFIX}*}}"
    )
    num_writes = filesystem.count(
        spark, f"{path}/{{batch=*,*-snapshot}}"
    ) + filesystem.exists(spark, f"{path}/part-*")
    bucket_counts = {int(marker.rpartition("-")[2]) for marker in markers}
    return (
        bucket_counts.pop()
        if len(bucket_counts) == 1 and len(markers) == num_writes
        else None
    )


def read_bucketed(
    spark: SparkSession, schema: str, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory recursively as a bucketed table."""
    location = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).select("*")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table does not delete its files."""
    table_name = f"plyscope_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
