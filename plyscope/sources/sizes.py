"""The row count of a silver table's largest game, which the writing job records as a marker file in the table's folder.

Readers pass this statistic along with the rows, so operators can rule out skewed games without an extra pass. It only
affects the query plan, so rows added to the table by other writers are still handled correctly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.sources import filesystem

_LARGEST_GAME_MARKER_PREFIX = "_LARGEST_GAME-"


def record_max_game_size(games: DataFrame, row_count: Column | str, path: str) -> None:
    """Write a marker file with the maximum ``row_count`` of the ``games`` that were just added to the table."""
    filesystem.touch(
        games.sparkSession,
        f"{path}/{_LARGEST_GAME_MARKER_PREFIX}{games.agg(F.max(row_count)).first()[0] or 0}",
    )


def get_max_game_size(spark: SparkSession, path: str) -> int | None:
    """Return the row count of the table's largest game, or None if the writer did not record it."""
    markers = filesystem.glob(spark, f"{path}/{_LARGEST_GAME_MARKER_PREFIX}*")
    return max((int(marker.rpartition("-")[2]) for marker in markers), default=None)
