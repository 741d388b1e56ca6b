"""Intermediate tables written to the cluster's shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plyscope.sources import filesystem


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, below the folder named by ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in a scratch table that is not deleted, for results that are read after the caller returns."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a new scratch table, yield it as a DataFrame, and delete the table on exit."""
    with temporary_path(spark, purpose) as path:
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path`, and delete anything written there on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = filesystem.resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plyscope-"))
    return sc.getCheckpointDir()
