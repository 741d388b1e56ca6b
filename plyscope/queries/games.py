"""Queries over the PGN text of input games and the scores they need. Duplicate games are counted once."""

from pyspark.sql import DataFrame, SparkSession

from plyscope.operators import annotations, games, scoring, validation
from plyscope.plans import archives, ingest, upkeep
from plyscope.sources.catalog import load
from plyscope.sources.scratch import new_scratch_path


def game_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header tags of every game in long format."""
    return games.explode_game_tags(load(spark, data_dir, "pgn_games"))


def game_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed game-level silver columns for each game."""
    return games.extract_game_metadata(load(spark, data_dir, "pgn_games"))


def time_control_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct time control string with its classification."""
    return games.classify_time_controls(load(spark, data_dir, "pgn_games"))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and archives per event."""
    return games.count_games_by_event(load(spark, data_dir, "pgn_games"))


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by recorded result."""
    return games.count_games_by_result(load(spark, data_dir, "pgn_games"))


def mainline_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mainline move, with the piece moved and a check flag."""
    return games.explode_mainline_moves(_load_distinct_games(spark, data_dir))


def move_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving player's remaining time after each move, parsed from the PGN comments."""
    return games.extract_move_clocks(_load_distinct_games(spark, data_dir))


def game_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial position and the position after each move for all playable games."""
    return validation.extract_game_positions(_load_distinct_games(spark, data_dir))


def game_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each game as accepted or rejected by an ingest, with the rejection reason."""
    raw_games = load(spark, data_dir, "pgn_games")
    score_log = load(spark, data_dir, "engine_scores")
    return ingest.validate_games(
        spark, raw_games, score_log, new_scratch_path(spark, "validation")
    )


def annotated_move_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify moves using their PGN evaluation annotations, excluding games with missing evaluations."""
    return archives.score_annotations(
        load(spark, data_dir, "pgn_games"), new_scratch_path(spark, "annotations")
    )


def annotations_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full silver table scored from PGN evaluation annotations, so that all reports run without an engine."""
    return ingest.ingest_annotated(
        spark, load(spark, data_dir, "pgn_games"), new_scratch_path(spark, "ingest")
    )


def player_error_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's errors across all their annotated games."""
    return annotations.build_player_profiles(_load_distinct_games(spark, data_dir))


def annotation_engine_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between annotation-based and engine-based move judgements."""
    scores = scoring.select_best_scores(load(spark, data_dir, "engine_scores"))
    return annotations.compute_engine_agreement(
        _load_distinct_games(spark, data_dir), scores
    )


def unscored_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engine's work list: positions that occur in games but have no score in the log."""
    return scoring.get_unscored_positions(
        game_positions(spark, data_dir), load(spark, data_dir, "engine_scores")
    )


def score_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the score log into a table with the best score for each position."""
    score_log = load(spark, data_dir, "engine_scores")
    return upkeep.merge_scores(score_log, new_scratch_path(spark, "scores"), loads=2)


def search_depth_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much engine evaluations vary with search depth, to help choose a depth with stable results."""
    return scoring.compute_depth_agreement(load(spark, data_dir, "engine_scores"))


def _load_distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.deduplicate_games(load(spark, data_dir, "pgn_games"))
