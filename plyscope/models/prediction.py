"""Models that predict errors without using the engine's evaluation of the move being predicted.

Games are assigned to folds by a hash of their key, so that no model is evaluated on a game it was trained on.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plyscope.functions import clocks
from plyscope.functions.boards import squares, squares_to_matrix
from plyscope.functions.labels import PIECES, TIMED_CONTROLS
from plyscope.functions.scores import win_chance
from plyscope.models.features import one_hot
from plyscope.models.logistic import fit_logistic
from plyscope.models.matrices import feature_matrix, project
from plyscope.operators.moves import deduplicate_moves, with_labels
from plyscope.operators.skew import with_running_total
from plyscope.schemas import SILVER_GAME_KEY, get_game_key, get_move_key

# The first plies of a game are mostly played from memory.
OPENING_PLIES = 8

# Rating imputed for unrated players.
TYPICAL_RATING = 1500

# Standard piece values, in pawns.
PIECE_VALUES = {"P": 1, "N": 3, "B": 3, "R": 5, "Q": 9}

# Forecast horizons, in plies. The final class covers games where the next error comes later or never.
HORIZONS = (1, 2, 6, 16)
FORECASTS = (*(f"within_{plies}" for plies in HORIZONS), "later")

# Target rows per training task. Each task shuffles histograms for all active tree nodes, however few rows it has.
ROWS_PER_TASK = 250_000

# Scores lie between 0 and 1; this unit splits that range into about 30,000 buckets for exact ranking.
_SCORE_UNIT = 1e-9


def build_move_features(moves: DataFrame, folds: int) -> DataFrame:
    """Build ``is_error``, ``fold`` and ``features`` per move. Features exclude its own scores and all later moves."""
    game_window = _game_window(moves)
    preceding_window = game_window.rowsBetween(Window.unboundedPreceding, -1)
    lead = F.col("lead")
    sharpness = F.col("total_chance")
    features = _feature_array(
        sharpness,
        sharpness**2,
        sharpness == 0,
        lead,
        F.abs(lead),
        lead**2,
        lead**8,
        F.col("player_elo"),
        F.col("player_elo") == 0,
        F.avg("swing").over(preceding_window),
        F.col("time_spent"),
        F.sqrt("time_spent"),
        F.col("time_left"),
        F.col("time_left") < 0.15,
        F.col("clock").isNull(),
        F.log("ply"),
        F.col("ply") <= OPENING_PLIES,
        F.col("is_check"),
        *one_hot(F.col("time_control_type"), TIMED_CONTROLS).values(),
        *one_hot(F.col("piece_type"), PIECES).values(),
    )
    enriched = _with_time_features(moves).withColumn(
        "lead", _to_mover_perspective(win_chance(F.lag("cp_score").over(game_window)))
    )
    return enriched.select(
        *get_move_key(moves),
        F.col("is_error").cast("int"),
        sharpness,
        _fold_column(folds),
        features,
    )


def cross_val_predict(examples: DataFrame, folds: int) -> DataFrame:
    """Add each move's out-of-fold error ``probability``, from a logistic model trained on the other folds."""
    (num_features,) = examples.select(F.size("features")).first() or (0,)
    fits = fit_logistic(
        examples, num_features, penalty=0.001, tolerance=1e-3, folds=folds
    )
    weights = np.array([fit.weights for fit in fits])

    def predict_proba(batch: pa.RecordBatch) -> np.ndarray:
        row_weights = weights[batch["fold"].to_numpy()]
        log_odds = row_weights[:, :1] + (
            row_weights[:, 1:] * feature_matrix(batch)
        ).sum(axis=1, keepdims=True)
        return np.exp(-np.logaddexp(0, -log_odds))

    return project(
        examples, examples.drop("features").columns, ["probability"], predict_proba
    )


def compute_roc_auc(scored: DataFrame, *score_columns: str) -> DataFrame:
    """Compute the ROC AUC of each score column against ``is_error``. Scores must lie between 0 and 1."""
    grouped = scored.unpivot("is_error", list(score_columns), "score", "value").groupBy(
        "score", "value"
    )
    counts = grouped.agg(
        F.sum("is_error").cast("double").alias("errors"),
        F.sum(1 - F.col("is_error")).alias("others"),
    )
    ranked = with_running_total(
        counts, ["score"], "value", F.col("others"), _SCORE_UNIT
    )
    concordant_pairs = F.col("errors") * (F.col("before") + F.col("others") / 2)
    auc = F.try_divide(F.sum(concordant_pairs), F.sum("errors") * F.sum("others"))
    return ranked.groupBy("score").agg(auc.alias("area_under_roc"))


def build_move_sequences(moves: DataFrame, folds: int, length: int = 4) -> DataFrame:
    """Build a ``features`` vector of board and clock history for each move, labelled with the plies to the next error.

    Each ply is described by both sides' piece placement, its scores and its clock. The features cover the current ply,
    the cumulative means over all plies so far, recency-weighted versions of those means, and each of the last
    ``length`` plies (excluding placement). ``plies_to_error`` is null if no error follows; ``horizon`` is the index
    of its class in ``FORECASTS``.
    """
    game_window = _game_window(moves)
    key = list(get_move_key(moves))
    cumulative_window = game_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ply = F.col("ply")
    lead = _to_mover_perspective(win_chance(F.col("cp_score")))
    plies_since_error = ply - F.coalesce(
        F.max(F.when(F.col("is_error"), ply)).over(cumulative_window), F.lit(0)
    )
    combined_elo = sum(
        F.when(F.col(elo_column) > 0, F.col(elo_column)).otherwise(TYPICAL_RATING)
        for elo_column in ("white_elo", "black_elo")
    )
    metrics = lead, *map(
        F.col,
        ["total_chance", "swing", "time_spent", "time_left", "player_elo", "is_error"],
    )
    plies = _with_time_features(moves).select(
        *key,
        "ply",
        (F.row_number().over(game_window) == 1).alias("starts_game"),
        squares(F.col("board_fen")).alias("board"),
        _to_mover_perspective(F.lit(1.0)).alias("side"),
        F.coalesce(ply**3, F.lit(0.0)).alias("lateness"),
        F.coalesce(F.col("is_error") & ply.isNotNull(), F.lit(False)).alias("errs"),
        F.array(*(metric.cast("double") for metric in metrics)).alias("readings"),
        _feature_array(
            ply, F.col("time_control"), combined_elo, F.abs(lead), plies_since_error
        ),
    )

    def featurise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for games in _rebatch_by_game(batches):
            columns = [
                *games.select(key).columns,
                _plies_to_error(games),
                _build_sequence_features(games, length),
            ]
            yield pa.record_batch(columns, names=[*key, "plies_to_error", "features"])

    # The windows already partition by game, so each game's cumulative means take one NumPy call and no extra shuffle.
    schema = f"{plies.select(key).schema.toNullable().toDDL()}, plies_to_error bigint, features array<double>"
    sequences = plies.sortWithinPartitions(*get_game_key(moves), "ply").mapInArrow(
        featurise_partition, schema
    )
    horizon = F.coalesce(
        sum(
            (F.col("plies_to_error") > max_plies).cast("int") for max_plies in HORIZONS
        ),
        F.lit(len(HORIZONS)),
    )
    vector = array_to_vector(F.col("features")).alias("features")
    return sequences.select(
        *key, "plies_to_error", horizon.alias("horizon"), _fold_column(folds), vector
    )


def fit_forecaster(
    sequences: DataFrame, seed: int = 0
) -> RandomForestClassificationModel:
    """Fit a random forest on materialised :func:`build_move_sequences` output to predict the next error's horizon."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(FORECASTS)}}
    label = F.col("horizon").cast("double").alias("label", metadata=label_metadata)
    forest = RandomForestClassifier(
        numTrees=12,
        maxDepth=7,
        minInstancesPerNode=100,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    num_cores = sequences.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(math.ceil(sequences.count() / num_cores / ROWS_PER_TASK), 1)
    return forest.fit(
        sequences.select(label, "features").coalesce(num_cores * tasks_per_core)
    )


def forecast(model: RandomForestClassificationModel, sequences: DataFrame) -> DataFrame:
    """Replace ``features`` with ``FORECASTS``: the probabilities, summing to 1, of the first horizon with an error."""
    probabilities = {name: F.col("chances")[i] for i, name in enumerate(FORECASTS)}
    scored = model.transform(sequences).withColumn(
        "chances", vector_to_array(F.col("probability"))
    )
    return (
        scored.withColumns(probabilities)
        .select(*sequences.columns, *FORECASTS)
        .drop("features")
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean log loss of the forecasts and of the best constant baseline."""
    true_class_probability = F.greatest(
        F.get(F.array(*FORECASTS), "horizon"), F.lit(1e-6)
    )
    per_horizon = forecasts.groupBy("horizon").agg(
        F.count("*").alias("moves"), F.sum(-F.log(true_class_probability)).alias("loss")
    )
    total_moves = F.sum("moves")
    return per_horizon.agg(
        total_moves.alias("moves"),
        (F.sum("loss") / total_moves).alias("log_loss"),
        (
            F.log(total_moves) - F.sum(F.col("moves") * F.log("moves")) / total_moves
        ).alias("constant_log_loss"),
    )


def _with_time_features(moves: DataFrame) -> DataFrame:
    """Deduplicate and label moves, then add ``time_spent`` and ``time_left`` as ratios clamped to [0, 1]."""
    game_window = _game_window(moves)
    # The same side's previous move is two plies back, so this can reuse the window shared by all other features.
    start_clock = F.when(
        F.lag("ply", 2).over(game_window) == F.col("ply") - 2,
        F.lag("clock", 2).over(game_window),
    )
    ratios = {
        "time_spent": clocks.time_ratio(
            F.col("start_clock"), F.col("increment"), F.col("clock")
        ),
        "time_left": F.try_divide("start_clock", "game_time"),
    }
    clamped = {
        name: F.greatest(F.least(ratio, F.lit(1.0)), F.lit(0.0))
        for name, ratio in ratios.items()
    }
    return (
        with_labels(deduplicate_moves(moves))
        .withColumn("start_clock", start_clock)
        .withColumns(clamped)
    )


def _rebatch_by_game(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches on game boundaries so that no game is split across batches."""

    def concat_batches(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(parts).combine_chunks().to_batches()
            if any(map(len, parts))
            else []
        )

    pending = []
    for batch in batches:
        if game_starts := _game_bounds(batch)[:-1]:
            yield from concat_batches([*pending, batch[: game_starts[-1]]])
            pending, batch = [], batch[game_starts[-1] :]
        pending.append(batch)
    yield from concat_batches(pending)


def _game_bounds(plies: pa.RecordBatch) -> list[int]:
    return [*np.flatnonzero(plies["starts_game"]).tolist(), len(plies)]


def _plies_to_error(games: pa.RecordBatch) -> pa.Array:
    bounds = _game_bounds(games)
    error_indices = np.append(np.flatnonzero(games["errs"]), len(games))
    next_error = error_indices[
        np.searchsorted(error_indices, np.arange(len(games)), "right")
    ]
    in_other_game = next_error >= np.repeat(bounds[1:], np.diff(bounds))
    return pc.subtract(
        games["ply"].take(pa.array(next_error, mask=in_other_game)), games["ply"]
    )


def _build_sequence_features(games: pa.RecordBatch, length: int) -> pa.Array:
    """Extend the ``features`` of complete games. Null metrics become 0 and are excluded from the unweighted means."""
    num_rows = len(games)
    bounds = _game_bounds(games)
    metrics = games["readings"].flatten()
    values, is_valid = (
        np.asarray(array).reshape(num_rows, -1)
        for array in (metrics.fill_null(0), metrics.is_valid())
    )
    placement = (
        squares_to_matrix(games["board"]).astype(np.float32) @ _placement_weights()
    )
    white_material, black_material = (
        side[:, :4].sum(axis=1) for side in np.hsplit(placement, 2)
    )
    ply_features = np.column_stack(
        [
            white_material + black_material,
            (white_material - black_material) * games["side"].to_numpy(),
            values[:, :-1],
        ]
    )
    index_in_game = (np.arange(num_rows) - np.repeat(bounds[:-1], np.diff(bounds)))[
        :, None
    ]
    lag_features = [
        np.where(index_in_game >= lag, np.roll(ply_features, lag, axis=0), 0)
        for lag in range(length)
    ]

    def cumsum_by_game(terms: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [game.cumsum(axis=0) for game in np.split(terms, bounds[1:-1])]
        )

    def cumulative_mean(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total_weight = cumsum_by_game(weights)
        return np.divide(
            cumsum_by_game(terms),
            total_weight,
            out=np.zeros_like(terms),
            where=total_weight != 0,
        )

    base_features = np.hstack([ply_features, placement, values[:, -1:]])
    recency_weights = games["lateness"].to_numpy()[:, None]
    valid_mask = np.hstack(
        [
            np.ones((num_rows, 2)),
            is_valid[:, :-1],
            np.ones_like(placement),
            is_valid[:, -1:],
        ]
    )
    means = cumulative_mean(base_features, valid_mask), cumulative_mean(
        base_features * recency_weights, recency_weights
    )
    features = np.hstack([feature_matrix(games), placement, *lag_features, *means])
    return pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _game_window(moves: DataFrame) -> WindowSpec:
    return Window.partitionBy(*get_game_key(moves)).orderBy("ply")


def _fold_column(folds: int) -> Column:
    return F.pmod(F.xxhash64(*SILVER_GAME_KEY), folds).cast("int").alias("fold")


def _to_mover_perspective(white_value: Column) -> Column:
    return white_value * F.when(F.col("turn"), 1).otherwise(-1)


def _placement_weights() -> np.ndarray:
    """Build the matrix mapping a board tensor to each side's material per quadrant, pawn advance and king position."""
    colour, piece, rank, file = np.indices((2, 6, 8, 8)).reshape(4, -1)
    relative_rank = np.where(colour, 7 - rank, rank)
    piece_value = np.array([*PIECE_VALUES.values(), 0])[piece]
    quadrant_material = [
        piece_value * (relative_rank // 4 == half) * (file // 4 == wing)
        for half in (0, 1)
        for wing in (0, 1)
    ]
    features = [
        *quadrant_material,
        relative_rank * (piece == 0),
        file * (piece == 5),
        relative_rank * (piece == 5),
    ]
    return np.column_stack(
        [feature * (colour == side) for side in (0, 1) for feature in features]
    ).astype(np.float32)


def _feature_array(*features: Column) -> Column:
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    ).alias("features")
