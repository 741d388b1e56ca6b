"""Tests for the toxicity and quality classifiers. All insults and low-quality texts are synthetic."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from plyscope.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_quality,
    log_count_ratios,
    score_quality,
)
from plyscope.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_cumulative_link,
    fit_severity,
    score_toxicity,
    term_indicators,
)
from plyscope.llm.training import Indicators, sample_texts
from tests.llm.support import collect_by_doc_id, documents, random_words

INSULTS = {1: ["dullard", "bore"], 2: ["nitwit", "oaf"], 3: ["scoundrel", "wretch"]}


def make_labels_df(spark, values, label_column):
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id long, {label_column} int"
    )


def test_cumulative_link_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((20_000, 4)) < 0.3
    weights = np.array([0, 0.5, 1.5, 3])
    thresholds = np.array([0.5, 2, 3.5])
    levels = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    features = Indicators(
        np.nonzero(feature_mask)[1], np.append(0, np.cumsum(feature_mask.sum(axis=1)))
    )
    fitted_params = fit_cumulative_link(features, 4, levels, sparsity=0.1)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_predicts_grades_for_unseen_texts_regardless_of_padding(spark):
    rng = random.Random(1)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(900)]
    texts = [
        " ".join(
            [*random_words(rng, 40), rng.choice(INSULTS.get(grade, [""])).upper() + "!"]
        )
        for grade in grades
    ]
    texts[-1] += " " + " ".join(random_words(rng, 50_000))
    docs = documents(spark, texts)
    model = fit_severity(docs, make_labels_df(spark, grades[:600], "toxic"))
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    scores = collect_by_doc_id(score_toxicity(docs, model))
    assert [scores[n]["grade"] for n in range(600, 900)] == grades[600:]
    assert [scores[n]["severity"] for n in range(600, 900)] == pytest.approx(
        grades[600:], abs=0.3
    )
    assert sorted(collect_by_doc_id(drop_toxic(docs, model))) == [
        n for n, grade in enumerate(grades) if grade == 0
    ]


def test_binary_labels_are_split_into_grades_by_score(spark):
    rng = random.Random(2)
    insults = sum(INSULTS.values(), [])
    insult_counts = [rng.choice([0, 0, 0, 1, 3, 5]) for _ in range(600)]
    docs = documents(
        spark,
        (
            " ".join(random_words(rng, 30) + rng.sample(insults, count))
            for count in insult_counts
        ),
    )
    model = fit_severity(
        docs,
        make_labels_df(spark, [min(count, 1) for count in insult_counts], "toxic"),
        flag_grades=3,
    )
    predictions = model.assess(
        pa.array([" ".join(insults[:count]) for count in (0, 1, 3, 6)])
    ).to_pylist()
    assert [row["grade"] for row in predictions] == [0, 1, 2, 3]


def make_severity_model(
    weights: dict[str, float], thresholds: list[float]
) -> SeverityModel:
    """Build a model from per-word weights. The words must be too short to have a stem."""
    terms = term_indicators(pa.array(list(weights))).columns
    order = np.argsort(terms)
    grades = np.arange(len(thresholds) + 1, dtype=np.int32)
    return SeverityModel(
        terms[order],
        np.array(list(weights.values()))[order],
        np.array(thresholds),
        grades,
    )


def test_severity_matches_reference_for_highest_scoring_window():
    rng = random.Random(5)
    weights = {f"w{i}": rng.random() for i in range(20)}
    thresholds = [2.0, 3.5]
    texts = [rng.choices([*weights, "ok", "so"], k=length) for length in range(40)]
    predictions = replace(
        make_severity_model(weights, thresholds), window_words=8
    ).assess(pa.array(map(" ".join, texts)))
    for words, actual in zip(texts, predictions.to_pylist()):
        windows = (
            set(words[start : start + 8]) for start in range(0, len(words) + 1, 4)
        )
        max_score = max(
            sum(weights.get(word, 0) for word in window) for window in windows
        )
        exceedance_probs = [
            1 / (1 + math.exp(threshold - max_score)) for threshold in thresholds
        ]
        assert (actual["severity"], actual["p_toxic"]) == pytest.approx(
            (sum(exceedance_probs), exceedance_probs[0])
        )
        assert actual["grade"] == sum(prob >= 0.5 for prob in exceedance_probs)


def test_weak_terms_accumulate_only_within_a_window_at_any_position():
    weak_terms = [f"w{i}" for i in range(40)]
    scattered_text = " ".join(f"{word}{' ok' * 999}" for word in weak_terms)
    texts = [
        scattered_text,
        f"{scattered_text} {' '.join(weak_terms[:9])}",
        f"{'ok ' * 1996}{' '.join(weak_terms[:9])} {scattered_text}",
    ]
    predictions = make_severity_model(dict.fromkeys(weak_terms, 0.5), [4.0]).assess(
        pa.array(texts)
    )
    assert predictions.field("grade").to_pylist() == [0, 1, 1]


def test_log_count_ratios_favour_class_with_higher_feature_frequency():
    rows = [np.array(row) for row in ([0, 2], [0, 2], [0, 2], [1, 2])]
    ratios = log_count_ratios(rows, np.array([True, True, True, False]))
    positive_freqs = np.array([3, 0, 3, 0]) / 7
    negative_freqs = np.array([0, 1, 1, 0]) / 3
    assert ratios[:4] == pytest.approx(
        np.log((positive_freqs + 0.2) / (negative_freqs + 0.2))
    )


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(3)
    feature_mask = rng.random((80, 6)) < 0.5
    scales = rng.uniform(-2, 2, 6)
    signs = np.where(
        feature_mask @ rng.standard_normal(6) + rng.standard_normal(80) > 0, 1.0, -1.0
    )
    design = np.column_stack([feature_mask * scales, np.ones(80)]) * signs[:, None]
    duals, gram = np.zeros(80), design @ design.T
    for _ in range(30_000):
        duals = (duals + (1 - gram @ duals) / np.trace(gram)).clip(0, 0.5)
    weights, bias = dual_coordinate_descent(
        list(map(np.flatnonzero, feature_mask)), signs, scales, 0.5, tolerance=1e-3
    )
    assert [*(weights / scales), bias] == pytest.approx(duals @ design, abs=0.01)


def test_quality_model_generalizes_to_unseen_words(spark):
    rng = random.Random(4)
    formatters = [
        " ".join,
        " ".join,
        " | ".join,
        lambda w: "!! ".join(w).upper(),
        lambda w: f"{w[0]} " * 40,
    ]
    kinds = [rng.randrange(len(formatters)) for _ in range(500)]
    docs = documents(
        spark,
        (formatters[kind](random_words(rng, 40, vocabulary=10**9)) for kind in kinds),
    )
    model = fit_quality_model(
        docs, make_labels_df(spark, [int(kind < 2) for kind in kinds[:300]], "quality")
    )
    assert sorted(collect_by_doc_id(filter_by_quality(docs, model))) == [
        n for n, kind in enumerate(kinds) if kind < 2
    ]


@pytest.mark.parametrize(
    "values, quality, severity",
    [([], 0.5, 0), ([None, None], 0.5, 0), ([1, 1], 0.75, 1), ([0], 1 / 3, 0)],
)
def test_missing_or_single_class_labels_yield_constant_scores(
    spark, values, quality, severity
):
    docs = documents(spark, ["a b", "c d", None])
    scores = score_quality(
        docs, fit_quality_model(docs, make_labels_df(spark, values, "quality"))
    )
    assert [row.score for row in scores.collect()] == pytest.approx([quality] * 3)
    scores = score_toxicity(
        docs, fit_severity(docs, make_labels_df(spark, values, "toxic"), flag_grades=3)
    )
    assert [row[1:] for row in scores.collect()] == [(severity,) * 3] * 3


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(spark, (f"text {i % 3000:05d}" for i in range(6000)))
    sample = {
        row.text for row in sample_texts(docs, max_rows=100, max_bytes=10**6).collect()
    }
    assert len(sample) == 100
    assert sample == {
        row.text for row in sample_texts(docs.repartition(7), 100, 10**6).collect()
    }
    assert sample_texts(docs, max_rows=100, max_bytes=255).count() == 25


def test_oversized_text_does_not_evict_later_texts_from_sample(spark):
    short_texts = [f"text {i:05d}" for i in range(200)]
    docs = documents(spark, [*short_texts, *(letter * 2995 for letter in "abc")])
    assert (
        sorted(
            row.text
            for row in sample_texts(docs, max_rows=1000, max_bytes=3000).collect()
        )
        == short_texts
    )


def test_duplicate_texts_are_labelled_by_majority_vote(spark):
    docs = documents(spark, ["a", "a", "a", "b", "b", "c"])
    labels = make_labels_df(spark, [1, 0, 1, 2, 1, None], "label")
    assert sorted(
        sample_texts(docs, 10, 100, labels).select("text", "label").collect()
    ) == [("a", 1), ("b", 1)]
