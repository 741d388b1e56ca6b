"""Explanatory logistic regressions: error odds ratios, and the win curve from centipawns to game results."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyscope.functions.scores import MATE_SCORE
from plyscope.models.features import FEATURES, REVEALING_FEATURES
from plyscope.models.logistic import fit_logistic
from plyscope.models.matrices import packed
from plyscope.operators.moves import deduplicate_moves, with_labels
from plyscope.sources.scratch import staged

PREDICTORS = tuple(name for name in FEATURES if name not in REVEALING_FEATURES)

MAX_SLOPE = 0.1


def fit_error_odds_ratios(features_df: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Estimate the odds ratio of an error per standard deviation of each predictor, holding the others fixed.

    The fit minimises the mean log loss plus ``penalty`` times the squared weights of the standardised predictors.
    The ``intercept`` row gives the odds with every predictor at its mean. The result is empty if all labels are equal.
    """
    spark = features_df.sparkSession
    with staged(
        spark, features_df.select(packed(PREDICTORS), "is_error"), "predictors"
    ) as examples:
        (fit,) = fit_logistic(examples, len(PREDICTORS), penalty, tolerance=1e-12)
    intercept = fit.weights[0]
    coefficients = fit.weights[1:]
    standardised_weights = np.append(
        coefficients * fit.std, intercept + coefficients @ fit.mean
    )
    odds_ratios = pa.table(
        {
            "feature": [*PREDICTORS, "intercept"],
            "odds_ratio": np.exp(standardised_weights),
        }
    )
    return spark.createDataFrame(
        odds_ratios if 0 < fit.errors < fit.rows else odds_ratios.schema.empty_table()
    )


def fit_win_curve(moves: DataFrame) -> DataFrame:
    """Fit the slope of the logistic curve from centipawns to White's points for each time control.

    Mate scores and zero scores are excluded. Moves are pre-aggregated by score, so each time control is fitted on
    fewer than 100,000 rows regardless of the number of moves.
    """
    scored = with_labels(deduplicate_moves(moves)).where(
        F.abs("cp_score").between(1, MATE_SCORE // 2 - 1)
    )
    per_score = scored.groupBy("time_control_type", "cp_score").agg(
        F.count("*").alias("moves"), F.sum((F.col("result") + 1) / 2).alias("points")
    )
    return per_score.groupBy("time_control_type").applyInPandas(
        _fit_slope,
        "time_control_type string, moves bigint, slope double, log_loss double",
    )


def _fit_slope(key: tuple, per_score: pd.DataFrame) -> pd.DataFrame:
    """Minimise the log loss by bisecting on the sign of its derivative, as the loss is convex in the slope."""
    cp, moves, points = (
        per_score[name].to_numpy(float) for name in ("cp_score", "moves", "points")
    )

    def compute_log_losses(slope: float) -> tuple[np.ndarray, np.ndarray]:
        return np.logaddexp(0, -slope * cp), np.logaddexp(0, slope * cp)

    def compute_gradient(slope: float) -> float:
        win_nll, loss_nll = compute_log_losses(slope)
        return cp @ ((moves - points) * np.exp(-win_nll) - points * np.exp(-loss_nll))

    low = 0.0
    high = 0.0 if compute_gradient(0.0) >= 0 else MAX_SLOPE
    while low < (middle := (low + high) / 2) < high:
        low, high = (low, middle) if compute_gradient(middle) > 0 else (middle, high)
    win_nll, loss_nll = compute_log_losses(high)
    return pd.DataFrame(
        [
            (
                *key,
                int(moves.sum()),
                high,
                (points @ win_nll + (moves - points) @ loss_nll) / moves.sum(),
            )
        ]
    )
