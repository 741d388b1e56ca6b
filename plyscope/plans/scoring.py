"""Resolve position scores from the score log, from a table bucketed by position, or by running an engine."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice, tee
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.functions.clocks import utc_now
from plyscope.operators import scoring
from plyscope.operators.games import deduplicate_games
from plyscope.operators.skew import can_broadcast
from plyscope.operators.validation import explode_positions, extract_game_positions
from plyscope.sources.catalog import POSITION_SCORES, SCORE_LOG
from plyscope.sources.engine import Scorer
from plyscope.sources.scratch import staged
from plyscope.sources.table import get_last_write_id

DEFAULT_DEPTH = 14

# Approximate number of engine searches per task, which amounts to a few minutes of work.
POSITIONS_PER_TASK = 5_000

# More tasks than this would overload the Spark scheduler, so larger workloads are split into multiple jobs.
_TASKS_PER_JOB = 100_000

_SEARCH_RESULT_SCHEMA = pa.schema(
    {"position_key": pa.string(), "cp": pa.int64()}
    | dict.fromkeys(["mate", "wins", "draws", "losses", "search_depth"], pa.int32())
)

# The score log; the table maintained by ``merge_scores``, which is never shuffled; or a function that takes each step's
# materialized, validated games and returns the rows they need from either (see ``make_on_demand_scores``).
ScoreSource = DataFrame | Callable[[DataFrame], DataFrame]


class LookupStrategy(Protocol):
    """Strategy for looking up the scores of successive ingest steps in a growing score log."""

    def in_reach(self, validated: DataFrame, log: DataFrame) -> DataFrame:
        """Return the search results or best scores that the materialized, validated games may need."""

    def add(self, search_results: DataFrame) -> None:
        """Register search results that were just appended to the log."""


class ScoreLookup:
    """Looks up scores for successive ingest steps, shuffling the log at most once across all of them.

    Small steps broadcast their positions. The first large step writes the log's best scores to a snapshot under
    ``folder``, bucketed by position; after that, only each step's own positions are shuffled.
    """

    def __init__(self, folder: str):
        self._folder, self._path = folder, None

    def in_reach(self, validated: DataFrame, log: DataFrame) -> DataFrame:
        """Return the scores that the games may need; see :func:`~plyscope.operators.scoring.scores_in_reach`."""
        spark = validated.sparkSession
        num_positions = scoring.count_positions(validated)
        if self._path is None and not can_broadcast(num_positions):
            self._path = f"{self._folder}/{get_last_write_id(spark, self._folder) + 1:06d}-snapshot"
            self.add(log)
        scores = POSITION_SCORES.read(spark, self._path) if self._path else log
        return scoring.scores_in_reach(validated, scores, num_positions)

    def add(self, search_results: DataFrame) -> None:
        """Append new search results to the snapshot, if any. They must be for previously unscored positions."""
        if self._path:
            POSITION_SCORES.append(
                scoring.select_best_scores(search_results), self._path
            )


@dataclass(frozen=True)
class _OnDemandScoreLog:
    log_path: str
    scorer: Scorer
    depth: int
    known: DataFrame | None
    lookup: LookupStrategy | None

    def __call__(self, validated: DataFrame) -> DataFrame:
        lookup_scores = self.lookup.in_reach if self.lookup else scoring.scores_in_reach
        log = _read_full_log(validated.sparkSession, self.log_path, self.known)
        existing_scores = lookup_scores(validated, log)
        positions = explode_positions(validated).select("position_key").distinct()
        unscored = positions.join(
            scoring.get_scored_positions(existing_scores), "position_key", "left_anti"
        )
        batches = _search_and_log(
            unscored, log, self.log_path, self.scorer, self.depth, POSITIONS_PER_TASK
        )
        for batch in batches if self.lookup else ():
            self.lookup.add(batch)
        return (
            lookup_scores(
                validated,
                _read_full_log(validated.sparkSession, self.log_path, self.known),
            )
            if batches
            else existing_scores
        )


def score_positions(
    spark: SparkSession,
    games: DataFrame,
    log_path: str,
    scorer: Scorer,
    depth: int = DEFAULT_DEPTH,
    known_scores: DataFrame | None = None,
    positions_per_task: int = POSITIONS_PER_TASK,
) -> DataFrame:
    """Search each distinct position in ``games`` that has no score in the log, and append the results to the log.

    The log doubles as the checkpoint. Each task commits its results independently, so an interruption loses only the
    running tasks. A rerun searches only positions that are still unscored, including failed searches. ``known_scores``
    is an additional, read-only log. Returns the log at ``log_path``.
    """
    log = _read_full_log(spark, log_path, known_scores)
    positions = (
        extract_game_positions(deduplicate_games(games))
        .select("position_key")
        .distinct()
    )
    unscored = positions.join(
        scoring.get_scored_positions(log), "position_key", "left_anti"
    )
    _search_and_log(unscored, log, log_path, scorer, depth, positions_per_task)
    return SCORE_LOG.read_or_empty(spark, log_path)


def make_on_demand_scores(
    log_path: str,
    scorer: Scorer,
    depth: int = DEFAULT_DEPTH,
    known_scores: DataFrame | None = None,
    lookup: LookupStrategy | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a score source that reads the log and fills in each step's missing scores like :func:`score_positions`."""
    return _OnDemandScoreLog(log_path, scorer, depth, known_scores, lookup)


def wrap_with_score_lookup(scores: ScoreSource, folder: str) -> ScoreSource:
    """Wrap a log-backed score source in a :class:`ScoreLookup` that may write under ``folder``; pass others through."""
    if isinstance(scores, _OnDemandScoreLog):
        return replace(scores, lookup=scores.lookup or ScoreLookup(folder))
    if not isinstance(scores, DataFrame) or scoring.is_score_table(scores):
        return scores
    lookup = ScoreLookup(folder)
    return lambda validated: lookup.in_reach(validated, scores)


def resolve_scores(validated: DataFrame, scores: ScoreSource) -> DataFrame:
    """Return the score log or score table rows that the materialized, validated games may need."""
    return (
        scoring.scores_in_reach(validated, scores)
        if isinstance(scores, DataFrame)
        else scores(validated)
    )


def build_scored_silver(validated: DataFrame, scores: ScoreSource) -> DataFrame:
    """Build scored silver rows from materialized, validated games."""
    return scoring.build_silver_rows(
        validated, scoring.select_best_scores(resolve_scores(validated, scores))
    )


def search_positions(
    positions: DataFrame, scorer: Scorer, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return a score log row, without ``score_id``, for each ``position_key``. The scorer is called once per task."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, scorer_keys = tee(
            key for batch in batches for key in batch["position_key"].to_pylist()
        )
        rows = (
            {"position_key": key} | result._asdict()
            for key, result in zip(keys, scorer(scorer_keys, depth), strict=True)
        )
        while chunk := list(islice(rows, 1_000)):
            yield pa.RecordBatch.from_pylist(chunk, _SEARCH_RESULT_SCHEMA)

    schema = ", ".join(
        f"{name} {SCORE_LOG.columns[name]}" for name in _SEARCH_RESULT_SCHEMA.names
    )
    results = positions.select("position_key").mapInArrow(search_partition, schema)
    return results.fillna({"search_depth": depth}).withColumn("scored_at", utc_now())


def _read_full_log(
    spark: SparkSession, log_path: str, known_scores: DataFrame | None
) -> DataFrame:
    log = SCORE_LOG.read_or_empty(spark, log_path)
    return log if known_scores is None else log.unionByName(known_scores)


def _search_and_log(
    unscored: DataFrame,
    log: DataFrame,
    log_path: str,
    scorer: Scorer,
    depth: int,
    positions_per_task: int,
) -> list[DataFrame]:
    """Search the unscored positions, append the results to the log, and return the appended batches."""
    spark = unscored.sparkSession
    batches = []
    last_id = 0
    # Each job handles one hash range. The work list is sorted by hash, so a job can skip data outside its range.
    hashed = unscored.selectExpr(
        "position_key",
        "shiftrightunsigned(xxhash64(position_key), 11) / pow(2, 53) as share",
    )
    with staged(spark, hashed.sortWithinPartitions("share"), "unscored") as work_list:
        num_positions = work_list.count()
        num_jobs = math.ceil(num_positions / positions_per_task / _TASKS_PER_JOB)
        for job_index in range(num_jobs):
            last_id = max(
                last_id,
                (batches[-1] if batches else log).agg(F.max("score_id")).first()[0]
                or 0,
            )
            job_positions = work_list.filter(
                (F.col("share") >= job_index / num_jobs)
                & (F.col("share") < (job_index + 1) / num_jobs)
            )
            num_tasks = max(
                min(spark.sparkContext.defaultParallelism, num_positions),
                math.ceil(num_positions / num_jobs / positions_per_task),
            )
            results = search_positions(
                job_positions.repartition(num_tasks, "position_key"), scorer, depth
            )
            # IDs are interleaved across tasks. Positions are hash-partitioned, so a retried task assigns the same IDs.
            row_index = F.monotonically_increasing_id() % (1 << 33)
            results_with_ids = results.withColumn(
                "score_id", row_index * num_tasks + F.spark_partition_id() + last_id + 1
            )
            batches.append(SCORE_LOG.append_by_task(results_with_ids, log_path))
    return batches
