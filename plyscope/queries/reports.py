"""Error reports and per-move listings over the silver table. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from plyscope.functions.sharpness import MEASURES
from plyscope.operators import moves, positions, reports
from plyscope.operators.tallies import (
    build_clock_counts,
    build_move_counts,
    rating_category,
)
from plyscope.plans.reports import publish_reports
from plyscope.schemas import MOVE_KEY
from plyscope.sources.catalog import load, get_table_path
from plyscope.sources.scratch import new_scratch_path


def error_rates_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: the rate of each error type by rating and time control."""
    return reports.error_rates_by_rating(
        build_move_counts(load(spark, data_dir, "silver_moves"))
    )


def judgement_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating report in long format, one row per time control, rating bin and observed judgement."""
    shares = reports.judgement_shares(
        build_move_counts(load(spark, data_dir, "silver_moves")),
        "time_control_type",
        "breakpoint",
    )
    return shares.select(
        "time_control_type",
        rating_category(),
        "judgement",
        "moves",
        "total_in_bin",
        "share",
    )


def error_rates_by_time_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of each error type by time control, ordered from slowest to fastest."""
    return reports.error_rates_by_time_control(
        build_move_counts(load(spark, data_dir, "silver_moves"))
    )


def inaccuracy_rate_by_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inaccuracy rate for each piece type."""
    return reports.error_rates_by_piece(
        build_move_counts(load(spark, data_dir, "silver_moves")), ["Inaccuracy"]
    )


def judgement_pivot_by_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot judgement shares into columns, with one row per time control and piece type."""
    index = ["time_control_type", "piece_type"]
    shares = reports.judgement_shares(
        build_move_counts(load(spark, data_dir, "silver_moves")), *index
    )
    return reports.sort_report(reports.pivot_judgements(shares, index), *index)


def error_rate_by_think_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate in bullet games by seconds spent on a move."""
    return reports.error_rate_by_think_time(
        build_clock_counts(load(spark, data_dir, "silver_moves"))
    )


def error_rate_by_time_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate in bullet games by the fraction of remaining time spent on a move."""
    return reports.error_rate_by_time_ratio(
        build_clock_counts(load(spark, data_dir, "silver_moves"))
    )


def severity_by_time_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of each error type in bullet games by the fraction of remaining time spent."""
    return reports.severity_by_time_ratio(
        build_clock_counts(load(spark, data_dir, "silver_moves"))
    )


def severity_by_sharpness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of each error type by the sharpness of the position before the move."""
    return reports.severity_by_sharpness(
        build_move_counts(load(spark, data_dir, "silver_moves"))
    )


def silver_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit silver, publish all seven error reports, and return the underlying counts."""
    return publish_reports(
        spark,
        get_table_path(data_dir, "silver_moves"),
        new_scratch_path(spark, "reports"),
    )


def time_control_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of moves across time controls."""
    return reports.time_control_mix(load(spark, data_dir, "silver_moves"))


def elo_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of moves by the rating gap between White and Black."""
    return reports.elo_gap_histogram(load(spark, data_dir, "silver_moves"))


def error_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every move judged an error, with its change in winning chances and its labels."""
    return moves.error_moves(load(spark, data_dir, "silver_moves"))


def move_think_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time spent on each move, both absolute and as a fraction of the remaining time."""
    return moves.compute_think_times(load(spark, data_dir, "silver_moves"))


def sharpness_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five alternative sharpness measures for each move."""
    return moves.with_sharpness(load(spark, data_dir, "silver_moves")).select(
        *MOVE_KEY, *MEASURES
    )


def sharpness_measure_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well each sharpness measure separates errors from other moves."""
    return positions.compare_sharpness_measures(load(spark, data_dir, "silver_moves"))


def square_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return square occupancy by piece, after errors and after other moves."""
    return positions.compute_square_occupancy(load(spark, data_dir, "silver_moves"))
