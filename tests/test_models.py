"""Compare the models with in-memory NumPy references and evaluate the predictors on held-out games."""

import math
import os
import random
from functools import cache

import numpy as np
import pandas as pd
import pytest

from plyscope.models import prediction
from plyscope.models.logistic import fit_logistic
from plyscope.models.regression import fit_win_curve
from plyscope.plans import models as jobs
from plyscope.queries import sql
from plyscope.schemas import MOVE_KEY
from plyscope.sources.catalog import load
from tests.samples import make_df, make_silver_row, write_data_folder
from tests.support import get_final_plan, collect_rows, run_sql, settings

ROW_LABELS = (*MOVE_KEY, "is_error")


@cache
def expected_frame(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, sql.build_sql_query(name)).to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def sum_by_move(pdf: pd.DataFrame, values: np.ndarray) -> np.ndarray:
    return (
        pd.DataFrame(values)
        .groupby([pdf[name].to_numpy() for name in MOVE_KEY])
        .sum()
        .to_numpy()
    )


def test_logistic_fit_handles_separable_data_and_outliers(spark):
    rows = [([float(x), 1e6 * (x == 3), 0.3], int(x > 45)) for x in range(50)]
    (fit,) = fit_logistic(
        spark.createDataFrame(rows, "features array<double>, is_error int"),
        3,
        1e-6,
        1e-6,
    )
    assert (fit.rows, fit.errors, fit.weights[3]) == (50, 4, 0)
    assert [int(fit.weights @ [1, *features] > 0) for features, _ in rows] == [
        label for _, label in rows
    ]


def test_win_curve_slope_is_clamped_to_bounds(spark):
    rows = [
        make_silver_row(1, cp_score=9000, result=1),
        make_silver_row(2, cp_score=9000, result=-1, time_control=4),
    ]
    fits = fit_win_curve(make_df(spark, "silver_moves", rows)).collect()
    assert {fit.time_control_type: fit.slope for fit in fits} == {
        "BULLET": 0.1,
        "BLITZ": 0.0,
    }


def test_classifier_beats_sharpness_baseline_on_held_out_games(
    spark, sample_data, tmp_path
):
    scored_pdf = jobs.classify_errors(
        load(spark, sample_data, "silver_moves"), str(tmp_path)
    ).toPandas()
    assert (
        len(scored_pdf) == len(expected_frame(sample_data, "silver_upsert"))
        and scored_pdf.probability.between(0, 1).all()
    )
    assert abs(scored_pdf.probability.mean() - scored_pdf.is_error.mean()) < 0.01
    roc_auc = {
        name: area_under_roc(scored_pdf.is_error, scored_pdf[name])
        for name in ("probability", "total_chance")
    }
    assert roc_auc["probability"] > roc_auc["total_chance"] + 0.03
    assert dict(spark.read.parquet(f"{tmp_path}/quality").collect()) == pytest.approx(
        roc_auc, abs=1e-9
    )


def test_classifier_has_no_leakage_from_move_score_or_future_data(
    spark, awkward_data, tmp_path
):
    def predict_probabilities(name: str, game_rows: list[dict]) -> list[float]:
        moves_df = load(spark, awkward_data, "silver_moves").union(
            make_df(spark, "silver_moves", game_rows)
        )
        scored_df = jobs.classify_errors(moves_df, f"{tmp_path}/{name}").where(
            "game_id = 'g' AND fullmove_number <= 2"
        )
        return [row.probability for row in scored_df.orderBy(*MOVE_KEY).collect()]

    outcome = {"result": 1, "termination": "Time forfeit", "white_rating_diff": 9}
    blunder = {"cp_score": 99997, "eval_delta": 5000, "mate_in": 3.0}
    baseline = predict_probabilities(
        "calm", [make_silver_row(ply) for ply in range(1, 5)]
    )
    perturbed = predict_probabilities(
        "wild",
        [
            make_silver_row(ply, **outcome, **(blunder if ply >= 4 else {}))
            for ply in range(1, 9)
        ],
    )
    assert len(baseline) == 4 and baseline == pytest.approx(perturbed, abs=1e-12)


def test_sequences_shuffle_only_to_deduplicate_and_group_by_game(spark):
    moves_df = make_df(
        spark, "silver_moves", [make_silver_row(ply) for ply in range(1, 4)]
    ).repartition(2)
    assert (
        get_final_plan(prediction.build_move_sequences(moves_df, 5)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize("batch_rows", [1, 4, 100])
def test_sequences_are_independent_of_arrow_batch_boundaries(spark, batch_rows):
    error_plies = {1: {2, 7}, 2: set(), 3: {1, 3}}
    plies = {1: [1, 2, 3, 6, 7, 8], 2: [1], 3: [1, 2, 3]}
    rows = [
        make_silver_row(
            ply,
            game_offset=game,
            eval_delta=200 * (ply in error_plies[game]),
            white_elo=1000 * game,
            black_elo=None,
        )
        for game in plies
        for ply in plies[game]
    ]
    with settings(
        spark,
        {"execution.arrow.maxRecordsPerBatch": batch_rows, "shuffle.partitions": 1},
    ):
        actual = prediction.build_move_sequences(
            make_df(spark, "silver_moves", rows), 5
        ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        game, ply = row.game_offset, 2 * row.fullmove_number - row.turn
        assert row.plies_to_error == min(
            (error_ply - ply for error_ply in error_plies[game] if error_ply > ply),
            default=None,
        )
        ply_history = np.array(
            [past_ply for past_ply in plies[game] if past_ply <= ply]
        )
        is_error = np.isin(ply_history, list(error_plies[game]))
        ratings = 1000 * game * (ply_history % 2)
        _, lag_features, means, weighted_means = np.split(
            row.features.toArray(), [19, 51, 74]
        )
        assert lag_features[7::8].tolist() == [*ratings[::-1], 0, 0, 0][:4]
        assert [means[7], means[-1]] == pytest.approx([1000 * game, is_error.mean()])
        assert [weighted_means[7], weighted_means[-1]] == pytest.approx(
            np.average([ratings, is_error], 1, ply_history**3)
        )


def test_forecaster_coalesces_training_data_to_default_parallelism(spark, monkeypatch):
    monkeypatch.setattr(
        prediction.RandomForestClassifier,
        "fit",
        lambda _, df: df.rdd.getNumPartitions(),
    )
    cores = spark.sparkContext.defaultParallelism
    moves_df = make_df(spark, "silver_moves", [make_silver_row()])
    assert (
        prediction.fit_forecaster(
            prediction.build_move_sequences(moves_df, 5).repartition(3 * cores)
        )
        == cores
    )


def test_forecaster_learns_nonlinear_xor_pattern(spark, tmp_path):
    """In these synthetic games, a move is an error iff exactly one of the previous two boards had a queen."""
    rng, rows = random.Random(3), []
    for game in range(250):
        has_queen = [rng.random() < 0.3 for _ in range(41)]
        for ply in range(1, 41):
            board = "k7/8/8/8/8/8/8/K6Q" if has_queen[ply] else "k7/8/8/8/8/8/8/K7"
            is_error = ply > 2 and has_queen[ply - 1] != has_queen[ply - 2]
            rows.append(
                make_silver_row(
                    ply, game_offset=game, board_fen=board, eval_delta=200 * is_error
                )
            )
    forecasts = jobs.forecast_errors(
        make_df(spark, "silver_moves", rows), str(tmp_path)
    ).toPandas()
    np.testing.assert_allclose(forecasts[list(prediction.FORECASTS)].sum(axis=1), 1)
    assert (forecasts.groupby("game_offset").held_out.nunique() == 1).all()
    held_out = forecasts[forecasts.held_out]
    assert ((held_out.within_1 > 0.5) == (held_out.plies_to_error == 1)).mean() > 0.9


def test_forecaster_learns_long_range_dependency_on_piece_position(spark, tmp_path):
    """In these synthetic games, plies 20 to 24 are errors iff the queen was on h1 for the first three plies."""
    rows = []
    for game in range(400):
        for ply in range(1, 25):
            board = (
                "k7/8/8/8/8/8/8/K6Q" if game % 2 and ply <= 3 else "k7/8/8/8/8/8/8/KQ6"
            )
            rows.append(
                make_silver_row(
                    ply,
                    game_offset=game,
                    board_fen=board,
                    eval_delta=200 * (game % 2) * (ply >= 20),
                )
            )
    forecasts = jobs.forecast_errors(
        make_df(spark, "silver_moves", rows), str(tmp_path)
    ).toPandas()
    late_moves = forecasts[
        forecasts.held_out & forecasts.fullmove_number.between(10, 11)
    ]
    assert (
        (late_moves.within_1 > 0.5) == (late_moves.plies_to_error == 1)
    ).mean() > 0.95


@pytest.mark.parametrize(("scale", "least_gain"), [("sf0.01", 0.0), ("sf0.1", 0.05)])
def test_forecaster_beats_base_rates_on_held_out_games(
    spark, tmp_path, scale, least_gain
):
    jobs.forecast_errors(
        load(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "silver_moves"),
        str(tmp_path),
    )
    (metrics,) = collect_rows(spark.read.parquet(f"{tmp_path}/quality"))
    assert metrics["log_loss"] < (1 - least_gain) * metrics["constant_log_loss"]
