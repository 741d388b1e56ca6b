"""Ingest games from the stored offset index in numbered batches, recording statistics for each batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.operators.skew import best_rows
from plyscope.operators.validation import MISSING_SCORE
from plyscope.plans.ingest import GAMES_PER_STEP
from plyscope.plans.lake import open_lake
from plyscope.plans.scoring import ScoreSource
from plyscope.schemas import GAME_KEY
from plyscope.sources.archives import Selection
from plyscope.sources.catalog import INGESTED_SILVER
from plyscope.sources.indexed import IndexedArchives
from plyscope.sources.scratch import staged
from plyscope.sources.table import Table

GAMES_PER_BATCH = 128

# If a batch grows or another selection covers more of it, its extent (offset range and size) changes and it is pending.
_BATCH_KEY = ["archive_id", "batch_no"]
_EXTENT_COLUMNS = [*_BATCH_KEY, "first_offset", "last_offset", "game_bytes"]
_OUTCOME_COLUMNS = [
    "written_games",
    "rejected_games",
    "written_moves",
    "cp_sum",
    "max_offset",
    "waiting_games",
]

BATCHES_TABLE = Table(dict.fromkeys([*_EXTENT_COLUMNS, *_OUTCOME_COLUMNS], "bigint"))


def ingest_indexed(
    spark: SparkSession,
    archives_path: str,
    index_path: str,
    scores: ScoreSource,
    output: str,
    batch_games: int = GAMES_PER_BATCH,
    selection: Selection = Selection(),
    games_per_step: int = GAMES_PER_STEP,
    layout: Table = INGESTED_SILVER,
) -> DataFrame:
    """Read the selected games by offset and ingest them into the :mod:`~plyscope.plans.lake` at ``output``.

    Each archive is split into batches of ``batch_games`` games. Returns one row per batch with its first and last
    offset, its size in bytes, the written and rejected game counts, the number of moves written and the sum of their
    scores, the last offset written, and the number of games rejected only for a missing score.

    Each step processes many whole batches in parallel, then records them in ``<output>/batches``. Later runs skip
    recorded batches unless they have grown or have games with missing scores. Archives are scanned only where they are
    not yet indexed, and only as far as the selection requires.
    """
    if batch_games < 1:
        raise ValueError(f"A batch needs at least one game, not {batch_games}.")
    archives = IndexedArchives(spark, archives_path, index_path)
    batches_path = f"{output}/batches"
    archives.update(selection)
    spans = archives.spans(selection).withColumn(
        "batch_no", F.expr(f"game_no div {batch_games}")
    )
    selected_batches = spans.groupBy(_BATCH_KEY).agg(*_extent_aggregations())
    recorded_batches = read_batches(spark, batches_path)
    pending_batches = selected_batches.join(
        recorded_batches.filter("waiting_games = 0"), _EXTENT_COLUMNS, "left_anti"
    )
    with (
        open_lake(spark, output, scores, layout) as lake,
        staged(
            spark, spans.join(pending_batches, _BATCH_KEY, "left_semi"), "spans"
        ) as games,
    ):

        def record_batch_stats(step_games: DataFrame) -> None:
            unscored_games = (
                lake.quarantine()
                .filter(F.col("status") == MISSING_SCORE)
                .select(*GAME_KEY, "status")
            )
            batch_stats = (
                step_games.join(unscored_games, list(GAME_KEY), "left")
                .groupBy(_BATCH_KEY)
                .agg(*_extent_aggregations(), *_outcome_aggregations())
            )
            with staged(
                spark,
                batch_stats.join(
                    recorded_batches, [*_EXTENT_COLUMNS, "written_games"], "left_anti"
                ),
                "batches",
            ) as new_records:
                if not new_records.isEmpty():
                    BATCHES_TABLE.append(new_records, batches_path)

        lake.store_open_games(games, archives.with_text)
        lake.admit_waiting(games.filter("not is_open"))
        lake.ingest(
            games,
            archives.with_text,
            games_per_step,
            record_batch_stats,
            archives.seeks,
            F.col("game_no") % batch_games,
        )
    return read_batches(spark, batches_path).join(
        selected_batches, _EXTENT_COLUMNS, "left_semi"
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest record for each combination of batch and extent."""
    return best_rows(
        BATCHES_TABLE.read_or_empty(spark, path), _EXTENT_COLUMNS, ["written_games"]
    )


def _extent_aggregations() -> list[Column]:
    return [
        F.min("game_offset").alias("first_offset"),
        F.max("game_offset").alias("last_offset"),
        F.sum(F.col("end") - F.col("game_offset")).alias("game_bytes"),
    ]


def _outcome_aggregations() -> list[Column]:
    is_written = F.col("moves").isNotNull()
    return [
        F.count_if(is_written).alias("written_games"),
        F.count_if(~is_written).alias("rejected_games"),
        F.zeroifnull(F.sum("moves")).alias("written_moves"),
        F.zeroifnull(F.sum("cp_sum")).alias("cp_sum"),
        F.max(F.when(is_written, F.col("game_offset"))).alias("max_offset"),
        F.count("status").alias("waiting_games"),
    ]
