"""Replay games and validate them for ingestion.

A game's ``status`` is the first of these that applies: ``bad_rating``, ``malformed``, ``no_moves``, ``illegal_move``,
``missing_score``, ``ok``. ``bad_ply`` is the ply of the illegal move or unscored position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyscope.functions import boards, movetext
from plyscope.functions.replay import position_keys
from plyscope.operators.games import (
    METADATA_COLUMNS,
    RATING_TAGS,
    explode_plies,
    with_main_line,
    with_metadata,
)
from plyscope.schemas import GAME_KEY, REJECTED_GAMES

OK, MISSING_SCORE = "ok", "missing_score"

VALIDATED_COLUMNS = (
    *REJECTED_GAMES,
    *METADATA_COLUMNS,
    "first_ply",
    "moves",
    "clocks",
    "positions",
)


def with_positions(games: DataFrame) -> DataFrame:
    """Add ``positions``, ``status`` and ``bad_ply`` to games with a parsed main line. Only the moves are validated."""
    num_moves = F.array_size("moves")
    num_replayed = F.array_size("positions") - 1
    status = (
        F.when(num_moves.isNull(), "malformed")
        .when(num_moves == 0, "no_moves")
        .when(num_replayed < num_moves, "illegal_move")
    )
    return games.withColumn(
        "positions", position_keys(F.col("fen"), F.col("moves"))
    ).withColumns(
        {
            "status": status.otherwise(OK),
            "bad_ply": F.when(
                num_replayed < num_moves, F.col("first_ply") + num_replayed
            ),
        }
    )


def with_validation_status(parsed_games: DataFrame) -> DataFrame:
    """Add positions, ``clocks``, the game-level silver columns and the status. Does not check for missing scores."""
    has_bad_rating = F.greatest(*(F.col(column).isNull() for column in RATING_TAGS))
    return with_metadata(with_positions(parsed_games)).withColumns(
        {
            "status": F.when(has_bad_rating, "bad_rating").otherwise(F.col("status")),
            "bad_ply": F.when(~has_bad_rating, F.col("bad_ply")),
            "clocks": F.transform(
                F.transform("notes", movetext.clock_reading), movetext.clock_seconds
            ),
        }
    )


def build_validated_games(games: DataFrame, *keep: str) -> DataFrame:
    """Parse and validate distinct games, selecting the ``VALIDATED_COLUMNS`` needed for ingestion plus ``keep``."""
    return with_validation_status(with_main_line(games)).select(
        *VALIDATED_COLUMNS, *keep
    )


def explode_positions(replayed_games: DataFrame) -> DataFrame:
    """Explode each game with status ``ok`` into one row per position.

    The starting position has ``index`` 0 and is one ply before the first move.
    """
    positions = F.when(F.col("status") == OK, F.col("positions"))
    return explode_plies(
        replayed_games, positions, "position_key", F.col("first_ply") - 1
    )


def with_last_move(positions: DataFrame) -> DataFrame:
    """Add the ``move`` that led to each position of the validated games, and its ``clock``."""
    move_index = F.col("index") - 1
    return positions.withColumns(
        {"move": F.get("moves", move_index), "clock": F.get("clocks", move_index)}
    )


def extract_game_positions(games: DataFrame) -> DataFrame:
    """Return the starting position and the position after each move of every replayable game, without tag checks."""
    positions = explode_positions(with_positions(with_main_line(games)))
    return positions.select(
        *GAME_KEY,
        "ply",
        boards.piece_placement(F.col("position_key")).alias("board_fen"),
        "position_key"
    )
