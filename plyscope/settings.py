"""Spark tuning settings for the jobs. They do not affect results, and jobs restore any setting they change."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Use Parquet's two-level list encoding, which halves the time Spark takes to write gold's board tensors.
LEGACY_PARQUET_CONF = {"spark.sql.parquet.writeLegacyFormat": "true"}

# A Python worker buffers one or two input batches. By default, a batch of archive blocks can reach 64 MB.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# The CLI applies these to sessions that it creates.
RECOMMENDED_CONF = LEGACY_PARQUET_CONF | {
    # Parsing and replaying games is expensive per byte, so even small inputs benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Streaming jobs apply these when starting a query, unless the session already sets them.
STATE_STORE_CONF = {
    # Per-game state never expires, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects an aggregation after a stateful operator because a watermark could drop rows between them.
    # None of the jobs uses a watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@contextmanager
def session_defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that the session already sets."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, values[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
