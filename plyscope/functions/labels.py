"""Labels for the integer-coded silver columns, and helpers for plies and the side to move."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered labels. Time control codes are zero-based indices; piece codes are one-based.
TIME_CONTROLS = ("UNKNOWN", "UNLIMITED", "STANDARD", "RAPID", "BLITZ", "BULLET")
PIECES = ("PAWN", "KNIGHT", "BISHOP", "ROOK", "QUEEN", "KING")
JUDGEMENTS = ("Inaccuracy", "Mistake", "Blunder")

TIMED_CONTROLS = TIME_CONTROLS[TIME_CONTROLS.index("STANDARD") :]


def time_control_type(code: Column) -> Column:
    """Return the label for a ``time_control`` code, or null for an unknown code."""
    return _label_at(code, TIME_CONTROLS)


def piece_type(code: Column) -> Column:
    """Return the label for a ``piece_moved`` code, or null for an unknown code."""
    return _label_at(code - 1, PIECES)


def label_sort_key(label: Column, ordered_labels: Sequence[str]) -> Column:
    """Return a key that sorts labels in their declared order rather than alphabetically."""
    return F.array_position(F.lit(list(ordered_labels)), label)


def player_elo(is_white_turn: Column, white_elo: Column, black_elo: Column) -> Column:
    """Return the rating of the player who made the move."""
    return F.when(is_white_turn, white_elo).otherwise(black_elo)


def ply(is_white_turn: Column, fullmove_number: Column) -> Column:
    """Return the half-move number: 1 for White's first move, 2 for Black's."""
    return 2 * fullmove_number - is_white_turn.cast("bigint")


def is_white_ply(ply_number: Column) -> Column:
    """Check whether the ply is a move by White."""
    return ply_number % 2 == 1


def ply_to_fullmove_number(ply_number: Column) -> Column:
    """Convert a ply to its fullmove number."""
    return F.shiftright(ply_number + 1, 1)


def _label_at(index: Column, labels: Sequence[str]) -> Column:
    return F.get(F.lit(list(labels)), index.try_cast("int"))
