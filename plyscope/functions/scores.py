"""Column expressions for normalising engine evaluations and classifying moves."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Centipawn score for checkmate. A mate in n scores MATE_SCORE - n.
MATE_SCORE = 100_000

# Slope of the logistic curve from centipawns to winning chances.
WIN_CURVE_SLOPE = 0.00368208

# Minimum swing in winning chances for each judgement.
INACCURACY_SWING = 0.1
MISTAKE_SWING = 0.2
BLUNDER_SWING = 0.3


def white_cp(cp: Column, mate: Column, white_to_move: Column) -> Column:
    """Combine centipawn and mate scores into a single score from White's perspective.

    ``mate`` is negative if Black mates and 0 if the side to move is checkmated.
    """
    white_mates = (mate > 0) | ((mate == 0) & ~white_to_move)
    return F.coalesce(
        cp, F.when(white_mates, MATE_SCORE).otherwise(-MATE_SCORE) - mate.cast("bigint")
    )


def mate_distance(mate: Column) -> Column:
    """Return the signed number of moves to mate, or +infinity if no mate was found or it is already checkmate."""
    return F.when(mate != 0, mate.cast("double")).otherwise(math.inf)


def wdl_chances(wins: Column, draws: Column, losses: Column) -> dict[str, Column]:
    """Convert per mille WDL values to probabilities, keyed by column name. If any is null, assume a certain draw."""
    has_wdl = (wins + draws + losses).isNotNull()
    return {
        "winning_chance": F.when(has_wdl, wins / 1000).otherwise(0.0),
        "drawing_chance": F.when(has_wdl, draws / 1000).otherwise(1.0),
        "losing_chance": F.when(has_wdl, losses / 1000).otherwise(0.0),
    }


def win_chance(cp: Column) -> Column:
    """Map centipawns to White's winning chances, from -1 to 1. This is not the engine's ``winning_chance``."""
    return 2 / (1 + F.exp(-WIN_CURVE_SLOPE * cp)) - 1


def win_swing(cp_score: Column, eval_delta: Column) -> Column:
    """Return the absolute change in winning chances caused by a move."""
    return F.abs(win_chance(cp_score) - win_chance(cp_score - eval_delta))


def judgement(swing: Column) -> Column:
    """Classify a swing as a blunder, mistake or inaccuracy. Return null if it is below all thresholds."""
    return (
        F.when(swing >= BLUNDER_SWING, "Blunder")
        .when(swing >= MISTAKE_SWING, "Mistake")
        .when(swing >= INACCURACY_SWING, "Inaccuracy")
    )
