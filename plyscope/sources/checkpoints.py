"""Reader for the checkpoint files that a single-machine ingest wrote alongside its archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_checkpoint_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``NAME.checkpoint.json`` in a directory as the checkpoint for the sibling archive ``NAME.pgn``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.checkpoint.json")
        .load(path)
    )
    archive_name = F.regexp_replace(
        "_metadata.file_name", r"\.checkpoint\.json\z", ".pgn"
    )
    return files.select(
        F.xxhash64(archive_name).alias("archive_id"),
        F.col("content").cast("string").alias("payload"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("saved_at"),
    )
