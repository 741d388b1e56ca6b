"""Analyses of the silver table, deduplicated to the latest record for each move."""

from pyspark.sql import DataFrame, SparkSession

from plyscope.operators import moves, studies
from plyscope.sources.catalog import load


def wdl_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's win, draw and loss chances as a move-by-move series."""
    return moves.build_wdl_timeline(load(spark, data_dir, "silver_moves"))


def wdl_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the engine's winning chances with White's observed win rate, per time control."""
    return studies.wdl_calibration(load(spark, data_dir, "silver_moves"))


def game_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise errors and time usage for each side of each game."""
    return studies.build_game_scorecards(load(spark, data_dir, "silver_moves"))


def error_rates_by_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error rates by opening."""
    return studies.error_rates_by_opening(load(spark, data_dir, "silver_moves"))


def first_error_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a survival analysis of moves until a player's first error, by time control."""
    return studies.first_error_survival(load(spark, data_dir, "silver_moves"))


def error_severity_by_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error severity by piece type."""
    return studies.error_severity_by_piece(load(spark, data_dir, "silver_moves"))


def error_rate_by_time_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time pressure: the error rate by the fraction of starting time the player had left."""
    return studies.error_rate_by_time_left(load(spark, data_dir, "silver_moves"))


def time_ratio_sharpness_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error rates on a grid of time ratio and sharpness."""
    return studies.time_ratio_sharpness_grid(load(spark, data_dir, "silver_moves"))


def error_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of error counts over time control, rating bin and piece, including all subtotals."""
    return studies.error_rate_cube(load(spark, data_dir, "silver_moves"))


def rating_trend_by_time_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope of error rate against rating for each time control."""
    return studies.rating_trend(load(spark, data_dir, "silver_moves"))


def result_by_error_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game results by the difference in errors between the two sides."""
    return studies.result_by_error_balance(load(spark, data_dir, "silver_moves"))


def error_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an error is followed by an error from the opponent."""
    return studies.error_transitions(load(spark, data_dir, "silver_moves"))


def trap_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 recurring positions in which players make errors most often."""
    return studies.find_trap_positions(load(spark, data_dir, "silver_moves"), top=100)


def error_rate_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard errors of the error rates by time control, rating and piece, to assess significance."""
    return studies.error_rate_uncertainty(load(spark, data_dir, "silver_moves"))


def judgement_definition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the judgements, which grade any swing, with grading only drops in the moving player's winning chance."""
    return studies.compare_judgement_definitions(load(spark, data_dir, "silver_moves"))
