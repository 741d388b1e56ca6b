"""Tables that a resumable ingest maintains under its output folder, and the incremental steps that write them.

- Each step appends one batch to ``silver`` and writes the rejected games to ``quarantine``.
- ``ledger`` has one row per game in silver. Ledger batch N covers silver batches up to N, so batches left unrecorded
  by an interrupted run are identified by batch ID, and older silver files are never rescanned.
- An *open* game is the last game of an archive that may still be growing. ``open_games`` stores every version seen.
  Their moves are in silver batch 0, the only batch that is overwritten; ``silver_changes`` is its change feed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.operators.changes import changes_towards
from plyscope.operators.scoring import find_unwritten_games
from plyscope.operators.skew import (
    best_rows,
    prefilter_by_keys,
    with_running_total,
    salted_join,
)
from plyscope.operators.validation import MISSING_SCORE, build_validated_games
from plyscope.plans.scoring import (
    ScoreSource,
    wrap_with_score_lookup,
    build_scored_silver,
)
from plyscope.schemas import GAME_KEY
from plyscope.sources import filesystem
from plyscope.sources.catalog import (
    FINAL_FILES_GLOB,
    GAMES,
    INGESTED_SILVER,
    LEDGER,
    INGEST_CHANGE_FEED,
    QUARANTINE,
    get_change_feed_path,
)
from plyscope.sources.scratch import staged, temporary_path
from plyscope.sources.sizes import record_max_game_size
from plyscope.sources.table import (
    Table,
    table_exists,
    get_last_write_id,
    list_writes_after,
)

# Adds the ``pgn`` column to materialized rows that identify games.
TextLoader = Callable[[DataFrame], DataFrame]

# A version with a null ``pgn`` is a tombstone: the game has been closed.
_PENDING_GAMES_TABLE = Table(GAMES.columns | {"end": "bigint"})

_GAME_KEY_COLUMNS = list(GAME_KEY)


def reset_ledger_and_feed(silver: DataFrame, folder: str) -> None:
    """Rebuild the ledger and clear the change feed after ``silver`` has overwritten a lake's silver table."""
    spark = silver.sparkSession
    ledger_path = f"{folder}/ledger"
    feed_path = get_change_feed_path(f"{folder}/silver")
    if table_exists(spark, ledger_path):
        LEDGER.overwrite(_aggregate_game_totals(silver), ledger_path)
    if table_exists(spark, feed_path):
        INGEST_CHANGE_FEED.overwrite(INGEST_CHANGE_FEED.scan(spark, []), feed_path)


@contextmanager
def open_lake(
    spark: SparkSession,
    folder: str,
    scores: ScoreSource,
    layout: Table = INGESTED_SILVER,
) -> Iterator["Lake"]:
    """Open the tables under ``folder`` for one run, updating the ledger first."""
    with temporary_path(spark, "scores") as scratch_path:
        lake = Lake(spark, folder, wrap_with_score_lookup(scores, scratch_path), layout)
        lake.update_ledger()
        yield lake


@dataclass(frozen=True)
class Lake:
    """Writes each game exactly once to either silver or the quarantine, even if a run is interrupted."""

    spark: SparkSession
    folder: str
    scores: ScoreSource
    layout: Table

    def ledger(self) -> DataFrame:
        """Return ``moves`` and ``cp_sum`` for each game in silver, excluding open games."""
        return LEDGER.read_or_empty(self.spark, self._ledger)

    def quarantine(self) -> DataFrame:
        """Return the rejected games with their rejection reasons."""
        return QUARANTINE.read_or_empty(self.spark, self._quarantine)

    def update_ledger(self) -> DataFrame:
        """Append totals for the silver files that the ledger does not cover yet, and return the new rows."""
        if table_exists(self.spark, self._ledger):
            folders = list_writes_after(
                self.spark, self._silver, get_last_write_id(self.spark, self._ledger)
            )
        else:
            folders = filesystem.glob(self.spark, f"{self._silver}/{FINAL_FILES_GLOB}")
        totals = _aggregate_game_totals(INGESTED_SILVER.scan(self.spark, folders))
        if folders:
            totals = LEDGER.append(
                totals, self._ledger, get_last_write_id(self.spark, self._silver)
            )
            record_max_game_size(totals, "moves", self._silver)
        return totals

    def ingest(
        self,
        games: DataFrame,
        load_text: TextLoader,
        games_per_step: int,
        on_step_complete: Callable[[DataFrame], None],
        seekable: bool = False,
        index_in_batch: Column | int = 0,
    ) -> None:
        """Ingest ``games`` (materialized rows with unique keys) in file order, ``games_per_step`` at a time.

        ``on_step_complete`` receives each step's rows with their ledger columns, which are null for rejected games.
        Already processed games are included but not reread. The rest are read, replayed and staged once: per step
        if ``load_text`` is ``seekable``, otherwise in a single pass. A step never starts in the middle of a batch.
        """
        if games_per_step < 1:
            raise ValueError(f"A step needs at least one game, not {games_per_step}.")
        num_games, step_col = games.count(), F.col("step")
        if not num_games:
            return
        steps = range(-(-num_games // games_per_step))
        open_totals = _aggregate_game_totals(
            INGESTED_SILVER.read_or_empty(self.spark, self._open_moves)
        )
        processed = (
            self.ledger()
            .union(open_totals)
            .union(self.quarantine().selectExpr(*_GAME_KEY_COLUMNS, "null", "null"))
        )
        processed = (
            prefilter_by_keys(processed, games, _GAME_KEY_COLUMNS, num_games)
            .groupBy(_GAME_KEY_COLUMNS)
            .agg(F.expr("max(struct(moves, cp_sum)) done"))
        )
        games_with_step = (
            _assign_steps(games, games_per_step, index_in_batch)
            if steps[1:]
            else games.selectExpr("*", "0L as step")
        )
        with staged(
            self.spark,
            games_with_step.join(processed, _GAME_KEY_COLUMNS, "left"),
            "plan",
            ["step"],
        ) as plan:
            for step_group in [[step_id] for step_id in steps] if seekable else [steps]:
                pending = plan.filter(
                    step_col.between(step_group[0], step_group[-1])
                    & F.col("done").isNull()
                ).drop("done")
                with self._checked(pending, load_text) as validated:
                    for step_id in step_group:
                        ledger_rows = self._append(
                            validated.filter(step_col == step_id)
                        )
                        totals = {
                            name: F.coalesce(name, f"done.{name}")
                            for name in ("moves", "cp_sum")
                        }
                        on_step_complete(
                            plan.filter(step_col == step_id)
                            .join(ledger_rows, _GAME_KEY_COLUMNS, "left")
                            .withColumns(totals)
                        )

    def admit_waiting(self, games: DataFrame) -> None:
        """Move closed ``games`` from the quarantine to silver if their missing scores are now available."""
        quarantine = self.quarantine()
        with self._now_scored(games) as newly_scored:
            if not newly_scored.isEmpty():
                self.layout.append(
                    newly_scored.join(self.ledger(), _GAME_KEY_COLUMNS, "left_anti"),
                    self._silver,
                )
                self.update_ledger()
                QUARANTINE.replace(
                    quarantine.join(newly_scored, _GAME_KEY_COLUMNS, "left_anti"),
                    self._quarantine,
                )

    def store_open_games(self, spans: DataFrame, load_text: TextLoader) -> None:
        """Upsert the open games in the materialized ``spans``, and retract those that have been closed.

        Nothing is written unless a game's text or status has changed. New versions are written first and the change
        feed batch with the same ID last, so the next run recovers from an interruption between the two writes.
        """
        versions_path = f"{self.folder}/open_games"
        feed_path = get_change_feed_path(self._silver)

        def read_latest_versions() -> DataFrame:
            return best_rows(
                _PENDING_GAMES_TABLE.read_or_empty(self.spark, versions_path),
                _GAME_KEY_COLUMNS,
                ["end"],
            ).filter("pgn is not null")

        stored_versions = read_latest_versions()
        joined_spans = spans.join(
            stored_versions.selectExpr(*_GAME_KEY_COLUMNS, "`end` as noted_end"),
            _GAME_KEY_COLUMNS,
            "left",
        )
        with staged(
            self.spark,
            joined_spans.filter("coalesce(`end` != noted_end, is_open)"),
            "changed",
        ) as changed:
            if not changed.isEmpty():
                open_games, closed_games = (
                    changed.filter(F.col("is_open") == is_open)
                    for is_open in (True, False)
                )
                _PENDING_GAMES_TABLE.append(
                    load_text(open_games).unionByName(
                        closed_games, allowMissingColumns=True
                    ),
                    versions_path,
                )
            elif table_exists(self.spark, versions_path):
                with self._now_scored(stored_versions) as newly_scored:
                    if not newly_scored.isEmpty():
                        _PENDING_GAMES_TABLE.append(
                            stored_versions.join(
                                newly_scored, _GAME_KEY_COLUMNS, "left_semi"
                            ),
                            versions_path,
                        )
        published = INGEST_CHANGE_FEED.read_or_empty(self.spark, feed_path)
        if unpublished := list_writes_after(
            self.spark, versions_path, get_last_write_id(self.spark, feed_path)
        ):
            moves = self._replace_open_games(
                read_latest_versions(),
                _PENDING_GAMES_TABLE.scan(self.spark, unpublished),
            )
            changes = changes_towards(moves.select(*INGESTED_SILVER.columns), published)
            INGEST_CHANGE_FEED.append(
                changes, feed_path, get_last_write_id(self.spark, versions_path)
            )
        elif not table_exists(self.spark, feed_path):
            INGEST_CHANGE_FEED.append(published, feed_path, 0)

    def _replace_open_games(self, games: DataFrame, changed: DataFrame) -> DataFrame:
        """Overwrite the moves of open games, skipping any game that another kind of ingest has already finalized."""
        finalized = prefilter_by_keys(
            self.ledger(), games, _GAME_KEY_COLUMNS, games.count()
        )
        quarantine = self.quarantine()
        with staged(
            self.spark,
            build_validated_games(
                games.join(finalized, _GAME_KEY_COLUMNS, "left_anti")
            ),
            "open",
        ) as validated:
            moves = self.layout.overwrite(
                build_scored_silver(validated, self.scores), self._open_moves
            )
            keys = validated.select(_GAME_KEY_COLUMNS).union(
                changed.select(_GAME_KEY_COLUMNS)
            )
            rejected = find_unwritten_games(validated, moves)
            if (
                not quarantine.join(keys, _GAME_KEY_COLUMNS, "left_semi")
                .union(rejected)
                .isEmpty()
            ):
                QUARANTINE.replace(
                    quarantine.join(keys, _GAME_KEY_COLUMNS, "left_anti").union(
                        rejected
                    ),
                    self._quarantine,
                )
        return moves

    def _append(self, validated: DataFrame) -> DataFrame:
        """Append validated games to silver or the quarantine, and return the new ledger rows."""
        if validated.isEmpty():
            return LEDGER.scan(self.spark, [])
        self.layout.append(build_scored_silver(validated, self.scores), self._silver)
        ledger_rows = self.update_ledger()
        QUARANTINE.append(
            find_unwritten_games(validated, ledger_rows), self._quarantine
        )
        return ledger_rows

    @contextmanager
    def _checked(self, games: DataFrame, load_text: TextLoader) -> Iterator[DataFrame]:
        if not (expected_count := games.count()):
            yield games.limit(0)
            return
        with staged(
            self.spark,
            build_validated_games(load_text(games), "step"),
            "checked",
            ["step"],
        ) as validated:
            if (actual_count := validated.count()) != expected_count:
                raise RuntimeError(
                    f"{actual_count} games were read instead of {expected_count}; the archives must have changed."
                )
            yield validated

    @contextmanager
    def _now_scored(self, games: DataFrame) -> Iterator[DataFrame]:
        """Yield silver rows for the ``games`` that were quarantined for a missing score that is now available."""
        unscored = self.quarantine().filter(F.col("status") == MISSING_SCORE)
        if (
            unscored.isEmpty()
            or (
                unscored := unscored.join(games, _GAME_KEY_COLUMNS, "left_semi")
            ).isEmpty()
        ):
            yield self.layout.scan(self.spark, [])
            return
        with staged(
            self.spark,
            build_validated_games(unscored.select(*GAMES.columns)),
            "waiting",
        ) as validated:
            with staged(
                self.spark, build_scored_silver(validated, self.scores), "admitted"
            ) as newly_scored:
                yield newly_scored

    @property
    def _silver(self) -> str:
        return f"{self.folder}/silver"

    @property
    def _open_moves(self) -> str:
        return f"{self.folder}/silver/batch=0"

    @property
    def _quarantine(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def _ledger(self) -> str:
        return f"{self.folder}/ledger"


def _aggregate_game_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy(_GAME_KEY_COLUMNS).agg(
        F.count("*").alias("moves"), F.sum("cp_score").alias("cp_sum")
    )


def _assign_steps(
    games: DataFrame, games_per_step: int, index_in_batch: Column | int
) -> DataFrame:
    """Number games by offset, archive by archive, and assign each game the ``step`` in which its batch starts."""
    archives = (
        games.groupBy("archive_id")
        .count()
        .selectExpr("*", "0 as all", "xxhash64(archive_id) as turn")
    )
    archives = with_running_total(
        archives, ["all"], "turn", F.col("count"), unit=2.0**43
    )
    archive_starts = archives.selectExpr("archive_id", "before as earlier")
    ranked = salted_join(
        with_running_total(games, ["archive_id"], "game_offset", F.lit(1)),
        archive_starts,
        "archive_id",
    )
    batch_start = F.col("earlier") + F.greatest(
        F.col("before") - index_in_batch, F.lit(0)
    )
    return ranked.select(
        *games.columns, F.floor(batch_start / games_per_step).alias("step")
    )
