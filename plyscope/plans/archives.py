"""Jobs on raw archives that need no scores. The input is a PGN file, a directory of PGN files or a table of blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.operators import annotations, offsets
from plyscope.operators.games import deduplicate_games, summarise_games
from plyscope.operators.skew import salted_join
from plyscope.plans.concurrency import run_concurrently
from plyscope.schemas import GAME_KEY
from plyscope.sources.archives import Selection, list_archive_ids, read_games
from plyscope.sources.catalog import GAMES, OFFSET_INDEX
from plyscope.sources.indexed import IndexedArchives, build_index_entries
from plyscope.sources.scratch import staged
from plyscope.sources.table import Table, table_exists, publish


def build_index(spark: SparkSession, archives_path: str, index_path: str) -> DataFrame:
    """Write the byte offset of every game to the index, and return the full index.

    Entries for the scanned archives are replaced; entries for other archives are preserved.
    """
    archives = IndexedArchives(spark, archives_path, index_path)
    if index_exists := table_exists(spark, index_path):
        archives.forget()
    entries = build_index_entries(
        read_games(spark, archives_path, text=False, segments=archives.place_segments())
    )
    if index_exists:
        existing_entries = OFFSET_INDEX.read(spark, index_path)
        scanned_ids = list_archive_ids(spark, archives_path)
        entries = entries.unionByName(
            salted_join(
                existing_entries, scanned_ids, "archive_id", "left_anti", by="entry_no"
            )
        )
    return run_concurrently(
        spark, lambda: OFFSET_INDEX.replace(entries, index_path), archives.place_blocks
    )[0]


def repair_index(
    spark: SparkSession, index_path: str, repaired_path: str | None = None
) -> DataFrame:
    """Truncate each archive's index to its valid prefix, in place by default, and summarise the dropped entries."""
    index = OFFSET_INDEX.read(spark, index_path)
    repaired = OFFSET_INDEX.replace(
        offsets.valid_entries(index), repaired_path or index_path
    )
    return offsets.summarise_repair(index, repaired)


def split_archives(
    spark: SparkSession, archives_path: str, games_path: str
) -> DataFrame:
    """Write each game's PGN text to a table. Files are sorted by offset, so offset range queries scan little data."""
    return GAMES.overwrite(
        read_games(spark, archives_path), games_path, [archives_path]
    )


def fetch_games(
    spark: SparkSession,
    archives_path: str,
    index_path: str,
    games_path: str,
    selection: Selection,
) -> DataFrame:
    """Read only the selected games at their indexed offsets and write their PGN text to a table."""
    archives = IndexedArchives(spark, archives_path, index_path)
    archives.update(selection)
    with staged(spark, archives.spans(selection), "spans") as spans:
        return GAMES.overwrite(
            archives.with_text(spans), games_path, [archives_path, index_path]
        )


def summarise_archives(
    spark: SparkSession, archives_path: str, summaries_path: str
) -> DataFrame:
    """Write the event, players, result and length of each game, including malformed games."""
    return publish(summarise_games(read_games(spark, archives_path)), summaries_path)


def score_annotations(games: DataFrame, path: str) -> DataFrame:
    """Write each game's evaluation annotations, and return one row per move with its score and judgement.

    Games that cannot be judged go to the ``usable=false`` partition, with the reason in ``set_aside``.
    """
    evaluated_games = annotations.with_evaluations(deduplicate_games(games)).select(
        *GAME_KEY,
        "first_ply",
        "moves",
        "evaluations",
        "set_aside",
        F.col("set_aside").isNull().alias("usable"),
    )
    stored_games = Table(
        dict(evaluated_games.dtypes), partition_by=["usable"]
    ).overwrite(evaluated_games, path)
    moves = annotations.explode_annotated_moves(stored_games.filter("usable"))
    return moves.select(
        *GAME_KEY, "ply", "move", "cp_score", "mate_in", "eval_delta", "judgement"
    )
