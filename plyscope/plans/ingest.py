"""Ingest games into the silver table.

An ingest writes the ``silver`` and ``quarantine`` tables under its output directory. Every game ends up in exactly one
of them; an invalid game never fails a run. Games are parsed and replayed once, into a staging table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.operators import annotations, checkpoints, scoring
from plyscope.operators.games import deduplicate_games
from plyscope.operators.validation import OK, build_validated_games
from plyscope.plans.concurrency import run_concurrently
from plyscope.plans.lake import Lake, open_lake, reset_ledger_and_feed
from plyscope.plans.scoring import ScoreSource, resolve_scores, build_scored_silver
from plyscope.schemas import GAME_KEY
from plyscope.settings import SMALL_ARROW_BATCH_CONF, session_defaults
from plyscope.sources.archives import Selection, read_games
from plyscope.sources.catalog import (
    CHECKPOINTS,
    GAMES,
    INGESTED_SILVER,
    OFFSET_INDEX,
    QUARANTINE,
)
from plyscope.sources.indexed import IndexedArchives, build_index_entries
from plyscope.sources.scratch import staged
from plyscope.sources.sizes import record_max_game_size
from plyscope.sources.table import Table, table_exists

GAMES_PER_STEP = 1_000_000

_GAME_KEY_COLUMNS = list(GAME_KEY)


class _CheckpointStore:
    """Tracks a run's checkpoints and persists them to ``path``, unless it is None."""

    def __init__(
        self, spark: SparkSession, path: str | None, inherited: DataFrame | None = None
    ):
        stored = (
            CHECKPOINTS.read_or_empty(spark, path)
            if path
            else CHECKPOINTS.scan(spark, [])
        )
        self.saved = stored if inherited is None else stored.unionByName(inherited)
        self._path = path

    def pending(self, games: DataFrame) -> DataFrame:
        return checkpoints.get_pending_games(games, self.saved).select(games.columns)

    def advance(self, step_games: DataFrame) -> None:
        written_games = step_games.filter(F.col("moves").isNotNull())
        if self._path and not self.pending(written_games).isEmpty():
            self.saved = CHECKPOINTS.replace(
                checkpoints.advance_checkpoints(self.saved, written_games), self._path
            )


def ingest_archives(
    spark: SparkSession,
    archives_path: str,
    scores: ScoreSource,
    output: str,
    max_games: int | None = None,
    index_path: str | None = None,
    layout: Table = INGESTED_SILVER,
) -> DataFrame:
    """Overwrite the silver and quarantine tables with the games in the archives, and return the written silver table.

    Builds an offset index of the full archives unless one exists at ``index_path``, by default ``<output>/index``.
    ``max_games`` limits the run to the first games of each archive, counted before validation. Such a run reads only
    those games' bytes and builds no index, unless ``index_path`` is given.
    """
    if max_games is None:
        index_path = index_path or f"{output}/index"
    games = read_games(spark, archives_path, Selection(max_games))
    with (
        session_defaults(spark, SMALL_ARROW_BATCH_CONF),
        staged(spark, build_validated_games(games, "game_no"), "checked") as validated,
    ):

        def write_index() -> None:
            if index_path and not table_exists(spark, index_path):
                all_games = (
                    validated
                    if max_games is None
                    else read_games(spark, archives_path, text=False)
                )
                OFFSET_INDEX.replace(build_index_entries(all_games), index_path)

        def write_silver() -> DataFrame:
            return layout.overwrite(
                build_scored_silver(validated, scores), f"{output}/silver"
            )

        silver, _ = run_concurrently(spark, write_silver, write_index)
        run_concurrently(
            spark,
            lambda: QUARANTINE.overwrite(
                scoring.find_unwritten_games(validated, silver), f"{output}/quarantine"
            ),
            lambda: record_max_game_size(
                validated, F.array_size("moves"), f"{output}/silver"
            ),
            lambda: reset_ledger_and_feed(silver, output),
        )
    return silver


def ingest_annotated(spark: SparkSession, games: DataFrame, output: str) -> DataFrame:
    """Overwrite the silver and quarantine tables, scoring moves from ``[%eval]`` annotations, and return silver."""
    with staged(
        spark, annotations.validate_annotated_games(deduplicate_games(games)), "checked"
    ) as validated:
        QUARANTINE.overwrite(
            validated.filter(F.col("status") != OK), f"{output}/quarantine"
        )
        return INGESTED_SILVER.overwrite(
            annotations.build_annotated_silver(validated), f"{output}/silver"
        )


def validate_games(
    spark: SparkSession, games: DataFrame, score_log: DataFrame, output: str
) -> DataFrame:
    """Dry-run an ingest: split games into the ``accepted`` and ``quarantine`` tables and return each game's status."""
    validation_results = build_validated_games(deduplicate_games(games)).select(
        *QUARANTINE.columns, "first_ply", "moves", "positions"
    )
    with staged(spark, validation_results, "checked") as validated:
        rejected = scoring.rejected_games(
            validated, resolve_scores(validated, score_log)
        )
        rejected = QUARANTINE.overwrite(rejected, f"{output}/quarantine")
        accepted = GAMES.overwrite(
            validated.join(rejected, _GAME_KEY_COLUMNS, "left_anti"),
            f"{output}/accepted",
        )
    return rejected.unionByName(
        accepted.withColumn("status", F.lit(OK)), allowMissingColumns=True
    ).drop("pgn")


def resume_ingest(
    spark: SparkSession,
    games: DataFrame,
    scores: ScoreSource,
    output: str,
    checkpoint_path: str | None,
    resume: bool = True,
    inherited: DataFrame | None = None,
    games_per_step: int = GAMES_PER_STEP,
    layout: Table = INGESTED_SILVER,
) -> DataFrame:
    """Append pending games to silver in steps of ``games_per_step``, and return the resulting state of each archive.

    Games are processed in file order and checkpoints, if enabled, advance after each step, so a checkpoint never passes
    a pending game. A failure between the write and the checkpoint update is safe: games in the ledger are not written
    again. Games quarantined only for a missing score are ingested once it is available. ``inherited`` holds the
    checkpoints of an earlier ingest with a different output. If ``resume`` is false, checkpoints do not skip any games.
    """
    checkpoint_store = _CheckpointStore(spark, checkpoint_path, inherited)
    game_keys = games.select(_GAME_KEY_COLUMNS).distinct()

    def with_text(requested_keys: DataFrame) -> DataFrame:
        return deduplicate_games(
            games.select(*GAMES.columns).join(requested_keys, _GAME_KEY_COLUMNS)
        )

    with (
        open_lake(spark, output, scores, layout) as lake,
        staged(
            spark,
            checkpoint_store.pending(game_keys) if resume else game_keys,
            "pending",
        ) as pending,
    ):
        lake.admit_waiting(game_keys)
        lake.ingest(pending, with_text, games_per_step, checkpoint_store.advance)
    return _summarise_ingest_state(game_keys, lake, checkpoint_store.saved)


def ingest_incremental(
    spark: SparkSession,
    archives_path: str,
    scores: ScoreSource,
    output: str,
    checkpoint_path: str | None = None,
    selection: Selection = Selection(),
    games_per_step: int = GAMES_PER_STEP,
    layout: Table = INGESTED_SILVER,
    index_path: str | None = None,
) -> DataFrame:
    """Incrementally update silver from archives added or appended to since the last run, and return it.

    With :func:`~plyscope.plans.scoring.make_on_demand_scores` as ``scores``, this is the end-to-end pipeline from PGN
    files to scored moves. Like :func:`resume_ingest`, it can be interrupted and rerun at any time. The offset index, by
    default ``<output>/index``, is extended to cover the new bytes, and pending games are then read at their offsets.
    A ``selection`` that does not start at offset 0 neither uses nor advances the checkpoints, since earlier games may
    still be pending.
    """
    archives = IndexedArchives(spark, archives_path, index_path or f"{output}/index")
    archives.update(selection)
    spans = archives.spans(selection)
    checkpoint_store = _CheckpointStore(
        spark,
        None if selection.lowest > 0 else checkpoint_path or f"{output}/checkpoints",
    )
    with (
        open_lake(spark, output, scores, layout) as lake,
        staged(spark, checkpoint_store.pending(spans), "spans") as pending,
    ):
        lake.store_open_games(pending, archives.with_text)
        lake.admit_waiting(spans.filter("not is_open"))
        lake.ingest(
            pending.filter("not is_open"),
            archives.with_text,
            games_per_step,
            checkpoint_store.advance,
            archives.seeks,
        )
    return layout.read_or_empty(spark, f"{output}/silver")


def _summarise_ingest_state(
    game_keys: DataFrame, lake: Lake, saved_checkpoints: DataFrame
) -> DataFrame:
    """Return skipped, written and rejected game counts, silver row count and checkpoint for each input archive."""
    combined = (
        game_keys.withColumn("delivered", F.lit(1))
        .unionByName(lake.ledger(), allowMissingColumns=True)
        .unionByName(
            lake.quarantine().select(*GAME_KEY, "status"), allowMissingColumns=True
        )
        .unionByName(
            checkpoints.get_checkpoint_offsets(saved_checkpoints),
            allowMissingColumns=True,
        )
    )
    state = combined.groupBy("archive_id").agg(
        F.count("delivered").alias("games"),
        (F.count("delivered") - F.count("moves") - F.count("status")).alias(
            "skipped_games"
        ),
        F.count("moves").alias("written_games"),
        F.count("status").alias("rejected_games"),
        F.coalesce(F.sum("moves"), F.lit(0)).alias("written_moves"),
        F.max("checkpoint_offset").alias("max_offset"),
    )
    return state.filter(F.col("games") > 0).drop("games")
