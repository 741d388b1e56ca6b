"""Table keys and schemas.

Schemas are explicit and never inferred, so a batch of games without clocks cannot determine the type of ``clock``.
Scores and chances are always from White's perspective.
"""

from pyspark.sql import DataFrame

# Identifies a game in an archive.
GAME_KEY = ("archive_id", "game_offset")

# Game and move keys in silver and gold. Some servers use one id for all their games, so the id alone is not unique.
SILVER_GAME_KEY = ("game_id", "game_offset")
MOVE_KEY = (*SILVER_GAME_KEY, "turn", "fullmove_number")

# Silver written by an ingest job, and every table derived from it, also records each move's source archive.
LINEAGE_COLUMNS = {"archive_id": "bigint"}

ARCHIVE_BLOCKS = {"archive_id": "bigint", "block_no": "bigint", "content": "binary"}

GAMES = {"archive_id": "bigint", "game_offset": "bigint", "pgn": "string"}

REJECTED_GAMES = GAMES | {"status": "string", "bad_ply": "bigint"}

OFFSET_INDEX = {"archive_id": "bigint", "entry_no": "bigint", "game_offset": "bigint"}

CHECKPOINTS = {"archive_id": "bigint", "payload": "string", "saved_at": "timestamp_ntz"}

LEDGER = {
    "archive_id": "bigint",
    "game_offset": "bigint",
    "moves": "bigint",
    "cp_sum": "bigint",
}

SCORE_LOG = {
    "score_id": "bigint",
    "position_key": "string",
    "search_depth": "int",
    "cp": "bigint",
    "mate": "int",
    "wins": "int",
    "draws": "int",
    "losses": "int",
    "scored_at": "timestamp_ntz",
}

# When a position has multiple searches, the maximum by these columns takes precedence.
SEARCH_PRECEDENCE = ("search_depth", "score_id")

POSITION_SCORES = {
    "position_key": "string",
    "score_id": "bigint",
    "search_depth": "int",
    "cp_score": "bigint",
    "mate_in": "double",
    "winning_chance": "double",
    "drawing_chance": "double",
    "losing_chance": "double",
}

# cp_score, mate_in and board_fen describe the position after the move; the chance columns describe the one before it.
SILVER = {
    "game_id": "string",
    "game_offset": "bigint",
    "site": "string",
    "white_elo": "bigint",
    "black_elo": "bigint",
    "white_rating_diff": "bigint",
    "black_rating_diff": "bigint",
    "eco": "string",
    "time_control": "bigint",
    "game_time": "bigint",
    "increment": "bigint",
    "result": "bigint",
    "termination": "string",
    "turn": "boolean",
    "move": "string",
    "fullmove_number": "bigint",
    "cp_score": "bigint",
    "winning_chance": "double",
    "drawing_chance": "double",
    "losing_chance": "double",
    "piece_moved": "bigint",
    "board_fen": "string",
    "is_check": "boolean",
    "mate_in": "double",
    "clock": "double",
    "eval_delta": "bigint",
}

# Write time and batch file of a silver row. The latest record for a move is the maximum by these columns.
DELIVERY_COLUMNS = {"written_at": "timestamp_ntz", "batch_file": "string"}

GOLD = {
    "game_id": "string",
    "game_offset": "bigint",
    "eco": "string",
    "game_time": "bigint",
    "increment": "bigint",
    "result": "bigint",
    "termination": "string",
    "turn": "boolean",
    "move": "string",
    "fullmove_number": "bigint",
    "cp_score": "bigint",
    "winning_chance": "double",
    "drawing_chance": "double",
    "losing_chance": "double",
    "piece_type": "string",
    "is_check": "boolean",
    "mate_in": "double",
    "clock": "double",
    "eval_delta": "bigint",
    "judgement": "string",
    "time_control_type": "string",
    "player_elo": "bigint",
    "time_ratio": "double",
    "total_chance": "double",
    "fen_tensor": "array<tinyint>",
}


def get_game_key(moves: DataFrame) -> tuple[str, ...]:
    """Return the key columns of a game in ``moves``. Games from different archives can share both id and offset."""
    return (
        *(name for name in LINEAGE_COLUMNS if name in moves.columns),
        *SILVER_GAME_KEY,
    )


def get_move_key(moves: DataFrame) -> tuple[str, ...]:
    """Return the key columns of a move in ``moves``."""
    return (*get_game_key(moves), "turn", "fullmove_number")
