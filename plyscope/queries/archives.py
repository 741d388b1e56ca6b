"""Queries over raw archives, their offset indexes, and their ingestion into silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.operators import checkpoints, offsets
from plyscope.operators.games import fingerprint_games, find_duplicate_games, with_tags
from plyscope.plans import archives, batches, ingest, study
from plyscope.schemas import GAME_KEY
from plyscope.sources.catalog import load, get_table_path
from plyscope.sources.indexed import IndexedArchives
from plyscope.sources.scratch import materialize, new_scratch_path


def archive_offset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the archives and write an index with the byte offset of every game."""
    index = archives.build_index(
        spark,
        get_table_path(data_dir, "archive_blocks"),
        new_scratch_path(spark, "index"),
    )
    return index.withColumnRenamed("entry_no", "game_no")


def archive_split_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archives into games and write a table with the PGN text of each."""
    return archives.split_archives(
        spark,
        get_table_path(data_dir, "archive_blocks"),
        new_scratch_path(spark, "games"),
    )


def archive_game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a short summary of every game in the archives, without running an engine."""
    return archives.summarise_archives(
        spark,
        get_table_path(data_dir, "archive_blocks"),
        new_scratch_path(spark, "summaries"),
    )


def archive_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives into the silver table, with one scored row per move."""
    scores = load(spark, data_dir, "engine_scores")
    return ingest.ingest_archives(
        spark,
        get_table_path(data_dir, "archive_blocks"),
        scores,
        new_scratch_path(spark, "ingest"),
    )


def indexed_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offset index, use it to ingest the archives, and return a summary of each batch of games."""
    blocks_path = get_table_path(data_dir, "archive_blocks")
    index_path = f"{new_scratch_path(spark, 'index')}/index"
    IndexedArchives(spark, blocks_path, index_path).update()
    scores = load(spark, data_dir, "engine_scores")
    return batches.ingest_indexed(
        spark, blocks_path, index_path, scores, new_scratch_path(spark, "ingest")
    ).drop("waiting_games")


def archive_to_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study from archives through silver and gold, and return error counts by time control and rating."""
    scores = load(spark, data_dir, "engine_scores")
    return study.run_study(
        spark,
        get_table_path(data_dir, "archive_blocks"),
        scores,
        new_scratch_path(spark, "study"),
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted ingest from each archive's checkpoint, and return the resulting progress per archive."""
    output_path = new_scratch_path(spark, "ingest")
    return ingest.resume_ingest(
        spark,
        load(spark, data_dir, "pgn_games"),
        load(spark, data_dir, "engine_scores"),
        output_path,
        f"{output_path}/checkpoints",
        inherited=load(spark, data_dir, "ingest_checkpoints"),
    )


def pending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that a resumed ingest still has to process."""
    games = load(spark, data_dir, "pgn_games").select(*GAME_KEY).distinct()
    return checkpoints.get_pending_games(
        games, load(spark, data_dir, "ingest_checkpoints")
    )


def games_in_offset_range(
    spark: SparkSession,
    data_dir: str,
    min_offset: int = 5_000,
    max_offset: int = 50_000,
) -> DataFrame:
    """Return the games that start within a byte offset range, to inspect or reprocess part of the archives."""
    games = offsets.filter_offset_range(
        load(spark, data_dir, "pgn_games"), min_offset, max_offset
    )
    return games.select(
        *GAME_KEY, F.octet_length("pgn").cast("bigint").alias("pgn_bytes"), "pgn"
    )


def first_games(spark: SparkSession, data_dir: str, limit: int = 64) -> DataFrame:
    """Return the first ``limit`` games of each archive in file order, as selected by a trial ingest's game limit."""
    sites = with_tags(load(spark, data_dir, "pgn_games"), "site").select(
        *GAME_KEY, "site"
    )
    return offsets.limit_games_per_archive(sites, limit).select(
        *GAME_KEY, "game_no", "site"
    )


def archive_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that appear at more than one location in the archives and would be double-counted in reports."""
    return find_duplicate_games(
        materialize(fingerprint_games(load(spark, data_dir, "pgn_games")), "identities")
    )


def index_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each stored index to its valid prefix, and return how much of each was retained."""
    return archives.repair_index(
        spark,
        get_table_path(data_dir, "offset_index"),
        new_scratch_path(spark, "index"),
    )


def index_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored indexes no longer match their archives."""
    return offsets.check_index_coverage(
        load(spark, data_dir, "pgn_games"), load(spark, data_dir, "offset_index")
    )
