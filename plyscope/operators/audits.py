"""Data quality checks and profiling for the silver table, to run before building downstream tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscope import schemas
from plyscope.functions import labels
from plyscope.operators.moves import (
    deduplicate_moves,
    with_clock_use,
    with_judgement,
    with_ply,
    with_previous_ply,
)
from plyscope.operators.skew import route_hot_keys, with_running_total, value_at_rank
from plyscope.operators.validation import OK
from plyscope.schemas import SILVER_GAME_KEY, get_game_key, get_move_key

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def count_rows_per_game(moves: DataFrame) -> DataFrame:
    """Return the row ``count`` and number of ``errors`` for each game."""
    by_game = with_judgement(moves).groupBy(*get_game_key(moves))
    return by_game.agg(
        F.count("*").alias("count"), F.count_if("is_error").alias("errors")
    )


def compute_totals(sizes: DataFrame) -> DataFrame:
    """Aggregate :func:`count_rows_per_game` output into one row of exact row, game id, game and error counts."""
    return sizes.agg(
        _sum_or_zero("count").alias("total_moves"),
        F.count_distinct("game_id").alias("total_game_ids"),
        F.count("*").alias("total_games"),
        _sum_or_zero("errors").alias("error_moves"),
    )


def find_games_with_duplicate_moves(moves: DataFrame) -> DataFrame:
    """Return the games that contain duplicate moves, with their row ``count``.

    Plies are tracked in a bitmask, so each task shuffles only one small row per 64 plies of a game.
    """
    ply = labels.ply(F.col("turn"), F.col("fullmove_number"))
    ply_mask = F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(ply, 64).cast("int")
        )
    )
    blocks = moves.groupBy(*get_game_key(moves), F.shiftright(ply, 6)).agg(
        F.count("*").alias("rows"), ply_mask.alias("seen")
    )
    games = blocks.groupBy(*get_game_key(moves)).agg(
        F.sum("rows").alias("count"), F.sum(F.bit_count("seen")).alias("moves")
    )
    return games.filter(F.col("count") > F.col("moves")).drop("moves")


def find_duplicate_move_keys(moves: DataFrame) -> DataFrame:
    """Return the move keys that appear in more than one row, with their number of ``copies``."""
    return (
        moves.groupBy(*get_move_key(moves))
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def duplicate_moves(moves: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Return the duplicate move keys, with the number of distinct batch files and scores for each.

    Duplicates are rare, so rows are filtered to them before the expensive distinct counts. Hot games skip that filter.
    Pass the output of :func:`count_rows_per_game` as ``sizes`` if it is already available.
    """

    def filter_duplicates(df: DataFrame) -> DataFrame:
        counted = df.withColumn(
            "copies", F.count("*").over(Window.partitionBy(*get_move_key(moves)))
        )
        return counted.filter("copies > 1").drop("copies")

    candidates = route_hot_keys(
        moves, get_game_key(moves), filter_duplicates, lambda df: df, sizes
    )
    counts = candidates.groupBy(*get_move_key(moves)).agg(
        F.count("*").alias("copies"),
        F.count_distinct("batch_file").alias("batch_files"),
        F.count_distinct("cp_score", "eval_delta").alias("score_versions"),
    )
    return counts.filter("copies > 1")


def summarise_batches(moves: DataFrame) -> DataFrame:
    """Return the row count, game count and offset range per batch file. A redelivered file has ``repeated_rows``."""
    return (
        _aggregate_by_ply_block(moves, "batch_file")
        .groupBy("batch_file")
        .agg(
            F.sum("moves").alias("moves"),
            F.count_distinct("game_offset").alias("games"),
            F.min("game_offset").alias("min_offset"),
            F.max("game_offset").alias("max_offset"),
            F.sum(F.col("moves") - F.col("move_keys")).alias("repeated_rows"),
        )
    )


def compute_control_totals(moves: DataFrame) -> DataFrame:
    """Compute control totals per time control, for reconciling a copy of a silver table with its source."""
    blocks = _aggregate_by_ply_block(
        moves,
        "time_control",
        F.count_if(F.col("clock").isNull()).alias("null_clocks"),
        F.count_if(F.abs("mate_in") == math.inf).alias("infinite_mates"),
        F.sum("cp_score").alias("cp_sum"),
    )
    return blocks.groupBy("time_control").agg(
        F.sum("moves").alias("moves"),
        F.count_distinct(*get_game_key(moves)).alias("games"),
        *(
            F.sum(name).alias(name)
            for name in ("move_keys", "null_clocks", "infinite_mates", "cp_sum")
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the data type, row count and null count of every column in a single pass."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact summary statistics for integer columns, one row per column.

    Quartiles use the nearest rank and are derived from value counts, which avoids sorting the table.
    """
    stat_exprs = (
        f"struct('{name}' AS column_name, count({name}) AS value_count, count_if({name} IS NULL) AS null_count,"
        f" avg({name}) AS mean, stddev_samp({name}) AS std, min({name}) AS min_value, max({name}) AS max_value)"
        for name in columns
    )
    summaries = df.selectExpr(f"array({', '.join(stat_exprs)}) AS figures").select(
        F.inline("figures")
    )

    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    ranks = {
        name: F.floor((F.col("total") - 1) * quantile + 0.5)
        for name, quantile in QUARTILES.items()
    }
    quartiles = (
        with_running_total(counts, ["column_name"], "value", F.col("count"))
        .groupBy("column_name")
        .agg(
            *(
                value_at_rank("value", "count", rank).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
    return summaries.join(quartiles, "column_name", "left").select(
        *summaries.columns[:-1], *QUARTILES, "max_value"
    )


def find_infinite_time_ratios(moves: DataFrame) -> DataFrame:
    """Return the moves with an infinite ``time_ratio``, where the clock changed although no time was available."""
    infinite_ratios = with_clock_use(moves).filter(F.abs("time_ratio") == math.inf)
    return infinite_ratios.select(
        *get_move_key(moves), "start_clock", "clock", "time_ratio"
    )


def summarise_by_game_id(moves: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each ``game_id``, return ``columns`` from the first move of its first game, plus game and row counts."""
    first_move_priority = F.struct(-F.col("ply"), *schemas.DELIVERY_COLUMNS)
    games = (
        with_ply(moves)
        .groupBy(*get_game_key(moves))
        .agg(
            F.max_by(F.struct(*columns), first_move_priority).alias("first"),
            F.count("*").alias("moves"),
        )
    )
    per_game_id = games.groupBy("game_id").agg(
        F.min("game_offset").alias("game_offset"),
        F.min_by("first", F.struct(*reversed(get_game_key(moves)))).alias("first"),
        F.count("*").alias("games"),
        F.sum("moves").alias("moves"),
    )
    return per_game_id.select(*SILVER_GAME_KEY, "first.*", "games", "moves")


def find_discontinuous_games(moves: DataFrame) -> DataFrame:
    """Return the games that start after ply 1, have missing plies, or have inconsistent consecutive scores."""
    lagged = with_previous_ply(with_ply(deduplicate_moves(moves)), "cp_score")
    games = lagged.groupBy(*get_game_key(moves)).agg(
        F.min("ply").alias("first_ply"),
        F.max("ply").alias("last_ply"),
        (F.max("ply") - F.min("ply") + 1 - F.count("*")).alias("missing_plies"),
        F.count_if(
            F.col("cp_score") - F.col("eval_delta") != F.col("previous_cp_score")
        ).alias("score_breaks"),
    )
    return games.filter(
        (F.col("first_ply") > 1)
        | (F.col("missing_plies") > 0)
        | (F.col("score_breaks") > 0)
    )


def summarise_ingested_games(silver: DataFrame) -> DataFrame:
    """Return the move count, final score, final board and sum of score deltas for each ingested game."""
    return (
        with_ply(silver)
        .groupBy(*schemas.GAME_KEY, "game_id", "time_control")
        .agg(
            F.count("*").alias("moves"),
            F.max_by("cp_score", "ply").alias("final_cp"),
            F.max_by("board_fen", "ply").alias("final_board"),
            F.sum("eval_delta").alias("delta_sum"),
        )
    )


def reconcile_indexed_games(
    index: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return each indexed game's ingest ``status`` and, if present, its :func:`summarise_ingested_games` metrics."""
    key = list(schemas.GAME_KEY)
    games = index.join(summarise_ingested_games(silver), key, "left").join(
        quarantine.select(*key, "status"), key, "left"
    )
    status = (
        F.when(F.col("moves").isNotNull(), OK)
        .otherwise(F.col("status"))
        .alias("status")
    )
    return games.select(
        *key,
        F.col("entry_no").alias("game_no"),
        status,
        "moves",
        "final_board",
        "delta_sum",
    ).fillna({"moves": 0})


def _aggregate_by_ply_block(
    moves: DataFrame, group_column: str, *agg_exprs: Column
) -> DataFrame:
    """Count rows and distinct ``move_keys`` per game and 64-ply block, using a bitmask to avoid shuffling the keys."""
    move_keys = F.expr("bit_count(bit_or(shiftleft(1L, int(ply & 63))))").alias(
        "move_keys"
    )
    blocks = with_ply(moves).groupBy(
        group_column, *get_game_key(moves), F.shiftright("ply", 6)
    )
    return blocks.agg(F.count("*").alias("moves"), move_keys, *agg_exprs)


def _sum_or_zero(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
