"""Position sharpness metrics, computed from the engine's win and loss probabilities.

All metrics are symmetric in the two probabilities and are low when a draw is likely.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound applied to probabilities before taking a logarithm or dividing.
CHANCE_FLOOR = 1e-12

# A sum of log-odds within this tolerance of zero is treated as zero.
LOGIT_TOLERANCE = 1e-9


def total_chance(win: Column, loss: Column) -> Column:
    """Return the probability of a decisive result."""
    return win + loss


def sharp_logit(win: Column, loss: Column) -> Column:
    """Return the inverse square of the draw margin in log-odds, or +infinity if the draw probability is zero."""
    margin = F.log(_apply_chance_floor(1 / _apply_chance_floor(win) - 1)) + F.log(
        _apply_chance_floor(1 / _apply_chance_floor(loss) - 1)
    )
    return F.when(F.abs(margin) < LOGIT_TOLERANCE, math.inf).otherwise(
        F.pow(2 / margin, 2)
    )


def sharp_harmonic(win: Column, loss: Column) -> Column:
    """Return twice the harmonic mean of the probabilities, which is high only if both sides can win."""
    win = _apply_chance_floor(win)
    loss = _apply_chance_floor(loss)
    return 4 * win * loss / (win + loss)


def sharp_entropy(win: Column, loss: Column) -> Column:
    """Return the entropy of the winner of a decisive game, weighted by the probability of a decisive result."""
    decisive_chance = _apply_chance_floor(win) + _apply_chance_floor(loss)
    p = _apply_chance_floor(win) / decisive_chance
    q = _apply_chance_floor(loss) / decisive_chance
    return -(win + loss) * (p * F.log(p) + q * F.log(q))


def sharp_gaussian(
    win: Column, loss: Column, alpha: float = 1.0, sigma: float = 0.1
) -> Column:
    """Return a Gaussian of width ``sigma`` centred on ``win = loss = 0.5``, weighted by ``(win + loss) ** alpha``."""
    squared_distance = F.pow(win - 0.5, 2) + F.pow(loss - 0.5, 2)
    return F.pow(win + loss, alpha) * F.exp(-squared_distance / (2 * sigma**2))


MEASURES = {
    "total_chance": total_chance,
    "sharp_logit": sharp_logit,
    "sharp_harmonic": sharp_harmonic,
    "sharp_entropy": sharp_entropy,
    "sharp_gaussian": sharp_gaussian,
}


def _apply_chance_floor(chance: Column) -> Column:
    """Clamp a probability to at least ``CHANCE_FLOOR``. Unlike ``greatest``, this preserves nulls."""
    return F.when(chance < CHANCE_FLOOR, CHANCE_FLOOR).otherwise(chance)
