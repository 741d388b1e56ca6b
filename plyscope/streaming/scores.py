"""Incremental updates of the score table from the engine's log.

The stream's checkpoint tracks which log files have been merged, so each run reads only new files. Merging a search is
idempotent, so a batch that is retried after a failure needs no journal.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plyscope.operators.scoring import scores_in_reach
from plyscope.plans.scoring import DEFAULT_DEPTH, ScoreSource, make_on_demand_scores
from plyscope.plans.upkeep import merge_scores
from plyscope.sources import filesystem
from plyscope.sources.catalog import POSITION_SCORES, SCORE_LOG
from plyscope.sources.engine import Scorer
from plyscope.sources.table import table_exists
from plyscope.streaming import feeds

# Every batch scans the table and log files are small, so process a backlog in a few large batches.
_MAX_FILES_PER_BATCH = 1_000_000


def start_score_merge(
    searches: DataFrame, path: str, interval: str | None = None, name: str = "log"
) -> StreamingQuery:
    """Start a query that upserts the best search for each position into the table at ``path``.

    The checkpoint is stored under ``name`` in a hidden directory of the table, so both are moved or deleted together.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_scores(batch_df, path)

    return feeds.start(searches, f"{path}/_followed/{name}", merge_batch, interval)


def start_score_merge_from_log(
    spark: SparkSession, log_path: str, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume :func:`start_score_merge` on a stored log. Multiple logs may feed one table, but not concurrently."""
    if filesystem.overlap(spark, log_path, path):
        raise ValueError(f"{path} cannot be both input and output.")
    stream_name = hashlib.sha256(
        filesystem.qualify_path(spark, log_path).encode()
    ).hexdigest()[:16]
    return start_score_merge(
        SCORE_LOG.stream(spark, log_path, _MAX_FILES_PER_BATCH),
        path,
        interval,
        stream_name,
    )


def make_table_backed_scores(
    log_path: str, path: str, scorer: Scorer, depth: int = DEFAULT_DEPTH
) -> ScoreSource:
    """Like :func:`~plyscope.plans.scoring.make_on_demand_scores`, but look up scores in the table at ``path``.

    The table is updated from the log and persists across runs, so later runs avoid reshuffling older searches.
    """
    return make_on_demand_scores(
        log_path, scorer, depth, lookup=_TableLookup(log_path, path)
    )


@dataclass(frozen=True)
class _TableLookup:
    log_path: str
    path: str

    def in_reach(self, validated_games: DataFrame, log: DataFrame) -> DataFrame:
        spark = validated_games.sparkSession
        if table_exists(spark, self.log_path):
            start_score_merge_from_log(
                spark, self.log_path, self.path
            ).awaitTermination()
        return scores_in_reach(
            validated_games, POSITION_SCORES.read_or_empty(spark, self.path)
        )

    def add(self, searches: DataFrame) -> None:
        """Do nothing, since the stream reads new searches from the log."""
