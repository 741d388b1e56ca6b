"""Audit, approximation and maintenance queries for the silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.functions.boards import tensor_ones
from plyscope.operators import audits, sketches
from plyscope.operators.moves import with_labels
from plyscope.plans import gold, upkeep
from plyscope.schemas import MOVE_KEY
from plyscope.sources.catalog import load, get_table_path
from plyscope.sources.scratch import new_scratch_path


def silver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts of moves, games and errors."""
    return audits.compute_totals(
        audits.count_rows_per_game(load(spark, data_dir, "silver_moves"))
    )


def duplicate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves duplicated by reruns or repeated deliveries."""
    return audits.duplicate_moves(load(spark, data_dir, "silver_moves"))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the contents of each batch file."""
    return audits.summarise_batches(load(spark, data_dir, "silver_moves"))


def describe_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for move number, score, score change and the moving player's rating."""
    moves = with_labels(load(spark, data_dir, "silver_moves"))
    return audits.describe(
        moves, ["fullmove_number", "cp_score", "eval_delta", "player_elo"]
    )


def infinite_time_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves with an infinite time ratio."""
    return audits.find_infinite_time_ratios(load(spark, data_dir, "silver_moves"))


def one_row_per_game_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative row per game id, showing which ids are shared by multiple games."""
    columns = [
        "white_elo",
        "black_elo",
        "eco",
        "time_control",
        "result",
        "move",
        "cp_score",
    ]
    return audits.summarise_by_game_id(load(spark, data_dir, "silver_moves"), columns)


def game_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with missing moves or inconsistent scores between consecutive moves."""
    return audits.find_discontinuous_games(load(spark, data_dir, "silver_moves"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of games and boards, as a cheap estimate of the engine workload."""
    return sketches.estimate_distinct_counts(load(spark, data_dir, "silver_moves"))


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and tail quantiles of scores, ratings and clocks per time control."""
    return sketches.estimate_move_quantiles(load(spark, data_dir, "silver_moves"))


def approx_frequent_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent boards, whose scores are the best candidates for caching."""
    return sketches.find_frequent_boards(load(spark, data_dir, "silver_moves"))


def silver_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small batch files into one table partitioned by time control, and return its control totals."""
    consolidated = upkeep.consolidate_silver(
        spark,
        [get_table_path(data_dir, "silver_moves")],
        new_scratch_path(spark, "silver"),
    )
    return audits.compute_control_totals(consolidated)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the batch files into a table with one row per move."""
    delivered = load(spark, data_dir, "silver_moves")
    merged = upkeep.merge_silver(delivered, new_scratch_path(spark, "silver"), loads=2)
    return merged.select(
        *MOVE_KEY,
        "move",
        "cp_score",
        "eval_delta",
        "winning_chance",
        "clock",
        "batch_file"
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the gold table, and return it with each tensor replaced by its nonzero indices."""
    gold_df = gold.build_gold(
        spark, get_table_path(data_dir, "silver_moves"), new_scratch_path(spark, "gold")
    )
    nonzero_indices = F.array_join(
        tensor_ones(F.col("fen_tensor")).cast("array<string>"), ","
    )
    return gold_df.withColumn("tensor_ones", nonzero_indices).drop("fen_tensor")
