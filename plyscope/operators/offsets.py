"""Operators on game offsets within an archive: range filters, limits, and stored offset indexes.

The data is skewed (one archive may hold half of all games), so these operators avoid windows over a whole archive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyscope.operators.games import deduplicate_games
from plyscope.operators.skew import with_running_total, stretch
from plyscope.schemas import GAME_KEY, OFFSET_INDEX

# Approximate size of one game, used as the unit when bucketing offsets into segments.
_ESTIMATED_GAME_BYTES = 2048

_SEGMENT_KEY = ["archive_id", "stretch"]


def filter_offset_range(
    games: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Return the distinct games that start in an inclusive offset range, which is pushed down to the Parquet scan."""
    return deduplicate_games(
        games.filter(F.col("game_offset").between(min_offset, max_offset))
    )


def limit_games_per_archive(games: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` distinct games of each archive, with a 0-based ``game_no``."""
    if limit <= int(
        games.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark's window group limit discards later games before the shuffle.
        rank = F.dense_rank().over(
            Window.partitionBy("archive_id").orderBy("game_offset")
        )
        first_games = deduplicate_games(
            games.withColumn("game_no", rank).filter(F.col("game_no") <= limit)
        )
        return first_games.withColumn("game_no", F.col("game_no").cast("bigint") - 1)
    ranked = with_running_total(
        deduplicate_games(games),
        ["archive_id"],
        "game_offset",
        F.lit(1),
        _ESTIMATED_GAME_BYTES,
    )
    return (
        ranked.withColumn("game_no", F.col("before"))
        .filter(F.col("game_no") < limit)
        .drop("before", "total")
    )


def valid_entries(index: DataFrame) -> DataFrame:
    """Truncate each archive's index before its first non-increasing offset, which an interrupted scan can leave."""
    joined = _with_segment(index).join(_summarise_segments(index), _SEGMENT_KEY)
    return joined.filter(
        F.col("first_fall").isNull() | (F.col("entry_no") < F.col("first_fall"))
    ).select(*OFFSET_INDEX)


def summarise_repair(index: DataFrame, repaired: DataFrame) -> DataFrame:
    """For each archive, count the ``index`` entries kept in or dropped from ``repaired``, with the last valid offset."""
    is_kept = F.col("kept")
    combined = index.withColumn("kept", F.lit(False)).unionByName(
        repaired.withColumn("kept", F.lit(True))
    )
    return combined.groupBy("archive_id").agg(
        F.count_if(~is_kept).alias("entries"),
        F.count_if(is_kept).alias("valid_entries"),
        (F.count_if(~is_kept) - F.count_if(is_kept)).alias("dropped_entries"),
        F.max(F.when(is_kept, F.col("game_offset"))).alias("last_valid_offset"),
    )


def check_index_coverage(games: DataFrame, index: DataFrame) -> DataFrame:
    """Compare each archive's index with its games. It is ``usable`` if it lists exactly their offsets, in order."""
    is_game = F.col("is_game")
    entries = F.col("entries")
    offsets = (
        games.select(*GAME_KEY, F.lit(True).alias("is_game"))
        .union(index.select(*GAME_KEY, F.lit(False)))
        .groupBy(*GAME_KEY)
        .agg(F.max(is_game).alias("is_game"), F.count_if(~is_game).alias("entries"))
    )
    order_violations = _summarise_segments(index).select("archive_id", "first_fall")
    unindexed = F.count_if(is_game & (entries == 0))
    dangling = F.sum(F.when(is_game, 0).otherwise(entries))
    return (
        offsets.unionByName(order_violations, allowMissingColumns=True)
        .groupBy("archive_id")
        .agg(
            F.count_if(is_game).alias("games"),
            F.sum(entries).alias("entries"),
            unindexed.alias("unindexed_games"),
            dangling.alias("dangling_entries"),
            (F.sum(entries) - F.count_if(entries > 0)).alias("repeated_entries"),
            ((unindexed == 0) & (dangling == 0) & F.min("first_fall").isNull()).alias(
                "usable"
            ),
        )
    )


def _with_segment(index: DataFrame) -> DataFrame:
    return index.withColumn("stretch", stretch(F.col("entry_no"), unit=16))


def _summarise_segments(index: DataFrame) -> DataFrame:
    """Return one row per index segment with ``first_fall``, the archive's first non-increasing entry, if any.

    That entry is either inside a segment or at its start, where it must be compared with the previous segment.
    """
    offset = F.col("game_offset")
    previous_offset = F.lag(offset).over(
        Window.partitionBy(*_SEGMENT_KEY).orderBy("entry_no")
    )
    segments = (
        _with_segment(index)
        .withColumn("falls", offset <= previous_offset)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.min("entry_no").alias("first_entry"),
            F.min_by(offset, "entry_no").alias("first_offset"),
            F.max_by(offset, "entry_no").alias("last_offset"),
            F.min(F.when(F.col("falls"), F.col("entry_no"))).alias("fall_within"),
        )
    )
    archive_window = Window.partitionBy("archive_id")
    starts_out_of_order = F.col("first_offset") <= F.lag("last_offset").over(
        archive_window.orderBy("stretch")
    )
    first_violation = F.when(starts_out_of_order, F.col("first_entry")).otherwise(
        F.col("fall_within")
    )
    return segments.withColumn("fall", first_violation).select(
        *_SEGMENT_KEY, F.min("fall").over(archive_window).alias("first_fall")
    )
