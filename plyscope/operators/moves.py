"""Labels and features of silver moves, and the filters that reports apply to them."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyscope import schemas
from plyscope.functions import boards, clocks, labels, scores, sharpness
from plyscope.functions.bins import is_finite
from plyscope.operators.skew import best_rows, route_hot_keys, salted_join
from plyscope.schemas import get_game_key, get_move_key


def deduplicate_moves(moves: DataFrame) -> DataFrame:
    """Keep the most recently written row for each move and add ``ply``. Each task shuffles at most one row per move."""
    return with_ply(
        best_rows(moves, get_move_key(moves), list(schemas.DELIVERY_COLUMNS))
    )


def with_ply(moves: DataFrame) -> DataFrame:
    """Add ``ply``, the half-move number."""
    return moves.withColumn("ply", labels.ply(F.col("turn"), F.col("fullmove_number")))


def with_judgement(moves: DataFrame) -> DataFrame:
    """Add ``swing``, ``judgement`` and ``is_error`` from ``cp_score`` and ``eval_delta``."""
    swing = F.col("swing")
    return moves.withColumn(
        "swing", scores.win_swing(F.col("cp_score"), F.col("eval_delta"))
    ).withColumns(
        {
            "judgement": scores.judgement(swing),
            "is_error": swing >= scores.INACCURACY_SWING,
        }
    )


def with_labels(moves: DataFrame) -> DataFrame:
    """Add the judgement columns, time control and piece labels, the mover's rating and sharpness."""
    return with_judgement(moves).withColumns(
        {
            "time_control_type": labels.time_control_type(F.col("time_control")),
            "piece_type": labels.piece_type(F.col("piece_moved")),
            "player_elo": labels.player_elo(
                F.col("turn"), F.col("white_elo"), F.col("black_elo")
            ),
            "total_chance": sharpness.total_chance(
                F.col("winning_chance"), F.col("losing_chance")
            ),
        }
    )


def with_clock_use(
    moves: DataFrame,
    unique: bool = False,
    sizes: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``start_clock``, ``clock_delta`` and ``time_ratio``.

    ``start_clock`` is the same side's clock at the nearest lower move number, or the maximum if that move is duplicated.
    Heavily duplicated games (hot keys) are detected with an extra count. To skip it, pass ``unique`` if the moves are
    already deduplicated, or precomputed game ``sizes``. ``within`` lists columns that distinguish versions of a game.
    """
    game_key = [*get_game_key(moves), *within]
    side = [*game_key, "turn"]
    if unique:
        with_start_clock = _with_previous_clock(moves, side)
    else:
        by_window = partial(_start_clock_by_window, side=side)
        by_join = partial(_start_clock_by_join, side=side)
        with_start_clock = route_hot_keys(moves, game_key, by_window, by_join, sizes)
    clock_columns = F.col("start_clock"), F.col("increment"), F.col("clock")
    return with_start_clock.withColumns(
        {
            "clock_delta": clocks.clock_delta(*clock_columns),
            "time_ratio": clocks.time_ratio(*clock_columns),
        }
    )


def _with_previous_clock(unique_moves: DataFrame, side: list[str]) -> DataFrame:
    window = Window.partitionBy(side).orderBy("fullmove_number")
    return unique_moves.withColumn("start_clock", F.lag("clock").over(window))


def _start_clock_by_window(moves: DataFrame, side: list[str]) -> DataFrame:
    """Lag the previous move's maximum clock onto the first row of each move, then forward-fill it to the duplicates."""
    window = Window.partitionBy(side).orderBy("fullmove_number", "clock")
    is_first_copy = F.lag("fullmove_number").over(window) < F.col("fullmove_number")
    # Use NaN as a sentinel for a missing clock, because the forward fill skips nulls.
    first_copy_clock = F.when(
        is_first_copy, F.coalesce(F.lag("clock").over(window), F.lit(math.nan))
    )
    forward_filled = F.last("start_clock", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return moves.withColumn("start_clock", first_copy_clock).withColumn(
        "start_clock", F.nanvl(forward_filled, F.lit(None))
    )


def _start_clock_by_join(moves: DataFrame, side: list[str]) -> DataFrame:
    """Aggregate duplicates before the window and join the result back, so they are never shuffled to a single task.

    Duplicates may be identical in every column, so the join is salted by partition id.
    """
    join_key = [*side, "fullmove_number"]
    per_move = moves.groupBy(join_key).agg(F.max("clock").alias("clock"))
    start_clocks = _with_previous_clock(per_move, side).drop("clock")
    return salted_join(moves, start_clocks, join_key, by=F.spark_partition_id())


def with_previous_ply(moves: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous_<column>`` from the move exactly one ply earlier, or null if that move is missing.

    ``moves`` must be deduplicated and have a ``ply`` column.
    """
    window = Window.partitionBy(*get_game_key(moves)).orderBy("ply")
    is_consecutive = F.lag("ply").over(window) == F.col("ply") - 1
    return moves.withColumns(
        {
            f"previous_{name}": F.when(is_consecutive, F.lag(name).over(window))
            for name in columns
        }
    )


def with_gold_features(
    silver: DataFrame, unique: bool = False, sizes: DataFrame | None = None
) -> DataFrame:
    """Add all gold columns except the tensor. See :func:`with_clock_use` for ``unique`` and ``sizes``."""
    return with_labels(with_clock_use(silver, unique, sizes))


def build_gold_rows(
    silver: DataFrame, unique: bool = False, sizes: DataFrame | None = None
) -> DataFrame:
    """Add all gold columns. Rows are sorted by gold's partition column first, to avoid sorting the large tensors."""
    ordered = with_gold_features(silver, unique, sizes).sortWithinPartitions(
        "time_control_type"
    )
    return ordered.withColumn("fen_tensor", boards.board_tensor(F.col("board_fen")))


def filter_time_controls(moves: DataFrame, *names: str) -> DataFrame:
    """Keep the silver rows with the named time controls. Filtering on the stored code allows predicate pushdown."""
    return moves.filter(
        F.col("time_control").isin([labels.TIME_CONTROLS.index(name) for name in names])
    )


def filter_category(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep the rows where ``column`` is one of ``values``."""
    return df.filter(F.col(column).isin(list(values)))


def filter_timed(df: DataFrame) -> DataFrame:
    """Keep the rows of games played with a clock."""
    return filter_category(df, "time_control_type", labels.TIMED_CONTROLS)


def filter_errors(moves: DataFrame) -> DataFrame:
    """Keep the labelled moves that have a non-null ``judgement``."""
    return moves.filter(F.col("judgement").isNotNull())


def filter_finite(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where ``column`` is not null, NaN or infinite."""
    return df.filter(is_finite(F.col(column)))


def error_moves(moves: DataFrame) -> DataFrame:
    """Return the moves judged as errors, with White's win chance before and after each."""
    return filter_errors(with_labels(moves)).select(
        *get_move_key(moves),
        "move",
        scores.win_chance(F.col("cp_score") - F.col("eval_delta")).alias(
            "chance_before"
        ),
        scores.win_chance(F.col("cp_score")).alias("chance_after"),
        "swing",
        "judgement",
        "time_control_type",
        "piece_type",
        "player_elo",
    )


def compute_think_times(moves: DataFrame) -> DataFrame:
    """Compute the time spent on each move, in seconds and as a fraction of the time available."""
    return with_clock_use(moves).select(
        *get_move_key(moves), "clock", "start_clock", "clock_delta", "time_ratio"
    )


def build_wdl_timeline(moves: DataFrame) -> DataFrame:
    """Return each game's win, draw and loss chances as a series with a contiguous 0-based index."""
    index = (
        F.row_number().over(Window.partitionBy(*get_game_key(moves)).orderBy("ply")) - 1
    )
    return with_labels(deduplicate_moves(moves)).select(
        *get_game_key(moves),
        index.cast("bigint").alias("move_index"),
        "ply",
        "winning_chance",
        "drawing_chance",
        "losing_chance",
    )


def with_sharpness(moves: DataFrame) -> DataFrame:
    """Add all five sharpness measures for the position before the move."""
    chances = F.col("winning_chance"), F.col("losing_chance")
    return moves.withColumns(
        {name: measure(*chances) for name, measure in sharpness.MEASURES.items()}
    )
