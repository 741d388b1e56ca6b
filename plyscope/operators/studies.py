"""Analyses of where and when errors happen. Each deduplicates silver, keeping the latest record of each move."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscope.functions.labels import time_control_type
from plyscope.functions.scores import judgement, win_chance
from plyscope.operators import tallies
from plyscope.operators.moves import (
    filter_errors,
    deduplicate_moves,
    with_clock_use,
    with_labels,
    with_previous_ply,
)
from plyscope.operators.reports import share_of_group
from plyscope.operators.skew import with_running_total, value_at_rank
from plyscope.operators.tallies import (
    COUNT_COLUMNS,
    aggregate_counts,
    build_move_counts,
)
from plyscope.schemas import get_game_key

# Swings range from 0 to 2; this unit splits that range into about 1,400 buckets for exact ranking.
_SWING_UNIT = 1e-6

_FACTORS = ("time_control_type", "breakpoint", "piece_type")


def build_game_scorecards(moves: DataFrame) -> DataFrame:
    """Return error counts, swing statistics and the minimum clock for each side of each game."""
    return (
        build_move_counts(deduplicate_moves(moves))
        .groupBy(*get_game_key(moves), "turn")
        .agg(
            *tallies.count_aggregations(),
            F.avg("swing").alias("mean_swing"),
            F.max("swing").alias("max_swing"),
            _first_error_move().alias("first_error_move"),
            F.min("clock").alias("min_clock"),
        )
    )


def error_rates_by_opening(moves: DataFrame) -> DataFrame:
    """Return the rate of each judgement per opening, over all moves of that opening's games."""
    game_counts = aggregate_counts(
        build_move_counts(deduplicate_moves(moves)), "eco", *get_game_key(moves)
    )
    opening_counts = game_counts.groupBy("eco").agg(
        F.count("*").alias("games"), *tallies.count_aggregations()
    )
    return opening_counts.select("eco", "games", "moves", *tallies.judgement_rates())


def first_error_survival(moves: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier survival curve of error-free play by move number.

    A side that makes no error is censored at its last move.
    """
    sides = (
        with_labels(deduplicate_moves(moves))
        .groupBy("time_control_type", *get_game_key(moves), "turn")
        .agg(
            _first_error_move().alias("first_error"),
            F.max("fullmove_number").alias("last_move"),
        )
    )
    event_counts = sides.groupBy(
        "time_control_type",
        F.coalesce("first_error", "last_move").alias("fullmove_number"),
    ).agg(F.count("*").alias("sides"), F.count("first_error").alias("first_errors"))
    window = Window.partitionBy("time_control_type")
    survival = F.product(1 - F.col("first_errors") / F.col("at_risk")).over(
        window.orderBy("fullmove_number")
    )
    return (
        event_counts.withColumn(
            "at_risk", F.sum("sides").over(window.orderBy(F.desc("fullmove_number")))
        )
        .filter(F.col("first_errors") > 0)
        .select(
            "time_control_type",
            "fullmove_number",
            "at_risk",
            "first_errors",
            survival.alias("survival"),
        )
    )


def error_severity_by_piece(moves: DataFrame) -> DataFrame:
    """Return the distribution of each piece's errors across judgements, with their mean and exact median swing."""
    errors = filter_errors(build_move_counts(deduplicate_moves(moves))).filter(
        F.col("piece_type").isNotNull()
    )
    ranked = with_running_total(
        aggregate_counts(errors, "piece_type", "swing"),
        ["piece_type"],
        "swing",
        F.col("moves"),
        _SWING_UNIT,
    )
    lower, upper = (
        value_at_rank("swing", "moves", F.shiftright(F.col("total") - offset, 1))
        for offset in (1, 0)
    )
    piece_stats = ranked.groupBy("piece_type").agg(
        *tallies.count_aggregations(),
        (F.sum(F.col("swing") * F.col("moves")) / F.sum("moves")).alias("mean_swing"),
        ((lower + upper) / 2).alias("median_swing"),
    )
    return piece_stats.select(
        "piece_type",
        F.col("moves").alias("errors"),
        *tallies.judgement_rates("share"),
        "mean_swing",
        "median_swing",
    )


def error_rate_by_time_left(moves: DataFrame) -> DataFrame:
    """Return the error rate by the player's remaining time, binned in tenths of the starting time."""
    timed_moves = with_clock_use(deduplicate_moves(moves), unique=True).filter(
        F.col("start_clock").isNotNull() & (F.col("game_time") > 0)
    )
    decile = _decile(10 * F.col("start_clock") / F.col("game_time")).alias("decile")
    counts = aggregate_counts(
        build_move_counts(timed_moves), "time_control_type", decile
    )
    return counts.select("time_control_type", "decile", "moves", *tallies.error_rate())


def time_ratio_sharpness_grid(moves: DataFrame) -> DataFrame:
    """Return error rates on a dense 10 by 10 grid of time use and sharpness, to separate the two effects."""
    timed_moves = build_move_counts(
        with_clock_use(deduplicate_moves(moves), unique=True)
    ).filter(
        F.col("clock_delta").isNotNull()
        & F.col("time_ratio").between(0, 1)
        & F.col("total_chance").between(0, 1)
    )
    cells = timed_moves.select(
        _decile(10 * F.col("time_ratio")).alias("ratio_bin"),
        _decile(10 * F.col("total_chance")).alias("sharpness_bin"),
        *COUNT_COLUMNS,
    )
    empty_cells = moves.sparkSession.range(0, 100, 1, 1).select(
        _decile(F.col("id") / 10),
        _decile(F.col("id") % 10),
        *(F.lit(0).alias(column) for column in COUNT_COLUMNS),
    )
    grid = aggregate_counts(cells.union(empty_cells), "ratio_bin", "sharpness_bin")
    return grid.select("ratio_bin", "sharpness_bin", "moves", *tallies.error_rate())


def error_rate_cube(moves: DataFrame) -> DataFrame:
    """Return counts for every combination and subtotal (``ALL``) of time control, rating bin and piece.

    Moves are pre-aggregated per game, so the cube expands a few rows per game instead of every move.
    """
    dimensions = ["time_control_type", "category", "piece_type"]
    game_counts = aggregate_counts(
        build_move_counts(deduplicate_moves(moves)), *_FACTORS, *get_game_key(moves)
    )
    cube = (
        game_counts.fillna("NONE", ["piece_type"])
        .cube(*_FACTORS)
        .agg(
            F.count_distinct(*get_game_key(moves)).alias("games"),
            *tallies.count_aggregations(),
        )
        .withColumn("category", tallies.rating_category())
    )
    return (
        cube.fillna("ALL", dimensions)
        .select(*dimensions, "games", *COUNT_COLUMNS, *tallies.error_rate())
        .drop("errors")
    )


def rating_trend(moves: DataFrame) -> DataFrame:
    """Return the least-squares slope of the error rate per 100 rating points, for rated players by time control."""
    rated_moves = with_labels(deduplicate_moves(moves)).filter(F.col("player_elo") > 0)
    error_indicator = F.col("is_error").cast("double")
    slope = F.when(
        F.min("player_elo") < F.max("player_elo"),
        F.regr_slope(error_indicator, "player_elo"),
    )
    return rated_moves.groupBy("time_control_type").agg(
        F.count("*").alias("moves"),
        F.avg("player_elo").alias("mean_elo"),
        F.avg(error_indicator).alias("error_rate"),
        (100 * slope).alias("slope_per_100"),
    )


def result_by_error_balance(moves: DataFrame) -> DataFrame:
    """Count game results by time control and error balance (White's error count minus Black's)."""
    games = (
        with_labels(deduplicate_moves(moves))
        .groupBy(*get_game_key(moves))
        .agg(
            F.min_by("time_control", "ply").alias("time_control"),
            F.min_by("result", "ply").alias("result"),
            F.sum(
                F.when(~F.col("is_error"), 0).when(F.col("turn"), 1).otherwise(-1)
            ).alias("balance"),
        )
    )
    result = F.col("result")
    return games.groupBy(
        time_control_type(F.col("time_control")).alias("time_control_type"), "balance"
    ).agg(
        F.count("*").alias("games"),
        F.count_if(result == 1).alias("white_wins"),
        F.count_if(result == -1).alias("black_wins"),
        F.count_if(~result.isin(1, -1)).alias("undecided"),
    )


def error_transitions(moves: DataFrame) -> DataFrame:
    """Return the distribution of a move's judgement given that of the opponent's previous move.

    The label ``None`` means no error.
    """
    move_pairs = with_previous_ply(
        with_labels(deduplicate_moves(moves)).fillna("None", ["judgement"]), "judgement"
    )
    return (
        move_pairs.filter(F.col("previous_judgement").isNotNull())
        .groupBy("time_control_type", "previous_judgement", "judgement")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "share", share_of_group("moves", "time_control_type", "previous_judgement")
        )
    )


def find_trap_positions(moves: DataFrame, top: int = 100) -> DataFrame:
    """Return the ``top`` recurring positions ranked by error count, each with its most common error."""
    position_moves = with_previous_ply(
        with_labels(deduplicate_moves(moves)), "board_fen"
    ).select(
        F.col("previous_board_fen").alias("board_before"),
        "turn",
        F.when(F.col("is_error"), F.col("move")).alias("error"),
    )
    error_counts = (
        position_moves.filter(F.col("board_before").isNotNull())
        .groupBy("board_before", "turn", "error")
        .agg(F.count("*").alias("moves"), F.count("error").alias("errors"))
    )
    positions = error_counts.groupBy("board_before", "turn").agg(
        F.sum("moves").alias("moves"),
        F.sum("errors").alias("errors"),
        (F.sum("errors") / F.sum("moves")).alias("error_rate"),
        F.min(F.struct(-F.col("errors"), "error"))["error"].alias("common_error"),
    )
    sort_order = [F.desc("errors"), "moves", "board_before", "turn"]
    top_positions = (
        positions.filter(F.col("moves") >= 2).orderBy(*sort_order).limit(top)
    )
    return top_positions.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def wdl_calibration(moves: DataFrame) -> DataFrame:
    """Compare the engine's winning chance with White's actual win rate and compute the Brier score, per 10% bin."""
    chance = F.col("winning_chance")
    white_won = (F.col("result") == 1).cast("double")
    per_mille = F.floor(1000 * chance + 0.5)
    return (
        with_labels(deduplicate_moves(moves))
        .groupBy("time_control_type", _decile(per_mille / 100).alias("decile"))
        .agg(
            F.count("*").alias("moves"),
            F.avg(chance).alias("mean_chance"),
            F.avg(white_won).alias("white_win_rate"),
            F.avg((chance - white_won) * (chance - white_won)).alias("brier"),
        )
    )


def error_rate_uncertainty(moves: DataFrame) -> DataFrame:
    """Return the error rate by time control, by rating and by piece, with standard errors clustered by game.

    ``design_effect`` is the ratio of the clustered variance to the variance if all moves were independent.
    """
    levels = {
        "time_control": F.col("time_control_type"),
        "rating": tallies.rating_category(),
        "piece": F.coalesce("piece_type", F.lit("NONE")),
    }
    factor_levels = F.array(
        *(
            F.struct(F.lit(name).alias("factor"), level.alias("level"))
            for name, level in levels.items()
        )
    )
    game_key = get_game_key(moves)
    base_counts = aggregate_counts(
        build_move_counts(deduplicate_moves(moves)).repartition(*game_key),
        *_FACTORS,
        *game_key,
    )
    game_counts = aggregate_counts(
        base_counts.select(F.inline(factor_levels), *game_key, *COUNT_COLUMNS),
        "factor",
        "level",
        *game_key,
    )
    # Games with equal counts contribute equally, so group them to leave few rows per level for the window sums.
    histogram = game_counts.groupBy(
        "factor", "level", "moves", tallies.errors().alias("errors")
    ).count()
    num_games = F.col("count")
    n = F.col("moves")
    e = F.col("errors")
    level_moves, level_errors = (
        F.sum(num_games * count).over(Window.partitionBy("factor", "level"))
        for count in (n, e)
    )
    residual = (
        e.cast("decimal(19)") * level_moves - n.cast("decimal(19)") * level_errors
    )
    totals = (
        histogram.withColumn("residual", residual.cast("double"))
        .groupBy("factor", "level")
        .agg(
            F.sum(num_games).alias("games"),
            F.sum(num_games * n).alias("moves"),
            F.sum(num_games * e).alias("errors"),
            F.sum(num_games * F.col("residual") ** 2).alias("scatter"),
        )
    )
    rate = e / n
    std_error = (
        F.sqrt(F.try_divide("games", F.col("games") - 1) * F.col("scatter")) / n**2
    )
    design_effect = F.try_divide(std_error**2, rate * (1 - rate) / n)
    metrics = {
        "error_rate": rate,
        "std_error": std_error,
        "design_effect": design_effect,
    }
    return totals.withColumns(metrics).drop("scatter")


def compare_judgement_definitions(moves: DataFrame) -> DataFrame:
    """Cross-tabulate moves by two definitions of judgement.

    ``judgement`` grades a swing in either direction, measured on a scale from -1 to 1. ``drop_judgement`` grades only
    a drop in the moving player's winning chance, on a scale from 0 to 1. The label ``None`` means no error.
    """
    mover_sign = F.when(F.col("turn"), 1).otherwise(-1)
    score = F.col("cp_score")
    eval_delta = F.col("eval_delta")
    chance_drop = mover_sign * (win_chance(score - eval_delta) - win_chance(score)) / 2
    return (
        with_labels(deduplicate_moves(moves))
        .withColumns(
            {
                "drop_judgement": judgement(chance_drop),
                "mover_gained": mover_sign * eval_delta > 0,
            }
        )
        .fillna({"judgement": "None", "drop_judgement": "None", "mover_gained": False})
        .groupBy("time_control_type", "judgement", "drop_judgement", "mover_gained")
        .agg(F.count("*").alias("moves"))
        .withColumn("share", share_of_group("moves", "time_control_type"))
    )


def _first_error_move() -> Column:
    return F.min(F.when(F.col("is_error"), F.col("fullmove_number")))


def _decile(tenths: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(9), F.floor(tenths))).cast("int")
