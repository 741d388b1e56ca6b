"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

Each text is represented by its set of words and word stems. All grades share one weight per term and differ only in
their threshold: ``P(grade > k) = sigmoid(dot(weights, terms) - thresholds[k])``, with thresholds in ascending order.
Weights are sparse and non-negative, so padding an insult with harmless text does not lower its grade. To keep
incidental matches in a long, harmless text from accumulating, texts are scored in overlapping windows and graded by the
highest-scoring window. Scoring takes a single pass with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.llm.tasks import text_udf_column, shared
from plyscope.llm.training import Indicators, collect_labelled_sample, sigmoid
from plyscope.llm.words import ALPHANUMERIC, Words, concat_ranges, mix64, split_words

# Windows overlap by 50%, so any passage of up to half this length is fully contained in one window.
WINDOW_WORDS = 1_000

_STEM_BYTES = (4, 6, 8)
_TERM_BITS = 31
# A term is a candidate feature if a G-test associates it with toxic texts at p < 0.001.
_MIN_G_STATISTIC = 10.83
_MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class SeverityModel:
    """Fitted ordinal regression model.

    ``weights`` is aligned with the sorted ``terms``. ``thresholds[k]`` separates ``grades[k]`` from the next grade.
    """

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray
    window_words: int = WINDOW_WORDS

    def assess(self, texts: pa.Array) -> pa.Array:
        """Score ``texts`` and return a struct array with the columns described in :func:`score_toxicity`."""
        windows, first_window_idx = _split_into_windows(
            split_words(texts, ALPHANUMERIC), self.window_words
        )
        scores = np.maximum.reduceat(
            _build_term_indicators(windows).within(self.terms).dot(self.weights),
            first_window_idx,
        )
        p_above = sigmoid(scores[:, None] - self.thresholds)
        grade_probs = -np.diff(p_above, prepend=1.0, append=0.0)
        columns = {
            "severity": grade_probs @ self.grades,
            "grade": self.grades[(p_above >= 0.5).sum(axis=1)],
            "p_toxic": np.minimum(grade_probs @ (self.grades > 0), 1.0),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    flag_grades: int = 1,
    sparsity: float = 0.3,
    max_rows: int = 20_000,
    max_bytes: int = 48 << 20,
) -> SeverityModel:
    """Fit a model to ``labels`` (``doc_id`` and a grade, 0 for harmless), using at most ``max_rows`` and ``max_bytes``.

    If the labels are binary, setting ``flag_grades`` above 1 bins the flagged texts into that many grades of roughly
    equal size, based on their scores from an initial fit. ``sparsity`` is the L1 penalty.

    Null labels are ignored and texts are deduplicated. If the labels contain only one grade, the model always predicts
    that grade. If there are no labels, it always predicts 0.
    """
    labels_df = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    features, sample_labels = collect_labelled_sample(
        docs, labels_df, term_indicators, max_rows, max_bytes
    )
    grades, levels = np.unique(sample_labels, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            np.empty(0, np.int32),
            np.empty(0),
            np.empty(0),
            np.array([grades.sum()], np.int32),
        )
    terms = _select_candidate_terms(features, levels > 0)
    features = features.within(terms)
    weights, thresholds = fit_cumulative_link(features, len(terms), levels, sparsity)
    terms = terms[weights > 0]
    features = features.within(np.flatnonzero(weights))
    weights = weights[weights > 0]
    if grades.tolist() == [0, 1] and flag_grades > 1:
        grades, levels = np.unique(
            _flags_to_grades(features.dot(weights), levels > 0, flag_grades),
            return_inverse=True,
        )
        weights, thresholds = fit_cumulative_link(
            features, len(terms), levels, sparsity
        )
    return SeverityModel(terms, weights, thresholds, grades.astype(np.int32))


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each document's expected grade (``severity``), median ``grade`` and ``P(grade > 0)`` (``p_toxic``).

    A null or empty text has no terms, so it gets the model's lowest possible scores.
    """
    return docs.select("doc_id", _toxicity_column(docs, model).alias("scores")).select(
        "doc_id", "scores.*"
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``p_toxic`` (see :func:`score_toxicity`) is below ``max_probability``."""
    return docs.filter(_toxicity_column(docs, model)["p_toxic"] < max_probability)


def term_indicators(texts: pa.Array) -> Indicators:
    """Return hashed indicator features for each text's words, stems (byte prefixes of words) and repeated stems."""
    return _build_term_indicators(split_words(texts, ALPHANUMERIC))


def _split_into_windows(words: Words, window_size: int) -> tuple[Words, np.ndarray]:
    """Return overlapping windows over all words, each as a separate text, and the index of each text's first window."""
    counts = np.maximum(-((window_size - words.counts) // (window_size // 2)), 0) + 1
    window_starts = np.repeat(words.bounds[:-1], counts) + concat_ranges(0, counts) * (
        window_size // 2
    )
    sizes = np.minimum(np.repeat(words.bounds[1:], counts) - window_starts, window_size)
    word_indices = concat_ranges(window_starts, sizes)
    columns = {
        name: getattr(words, name)[word_indices]
        for name in ("starts", "ends", "hashes")
    }
    return (
        replace(words, bounds=np.append(0, np.cumsum(sizes)), **columns),
        np.cumsum(counts) - counts,
    )


def _build_term_indicators(words: Words) -> Indicators:
    doc_indices = words.owners
    lengths = words.ends - words.starts
    terms = [(doc_indices, words.hashes)]
    for stem_size in _STEM_BYTES:
        stems = doc_indices[lengths >= stem_size], mix64(
            words.stems(stem_size)[lengths >= stem_size]
        )
        keys = np.sort(Indicators.cells(_TERM_BITS, *stems))
        repeat_doc_indices, repeated_stems = np.divmod(
            keys[1:][keys[1:] == keys[:-1]], 1 << _TERM_BITS
        )
        terms += stems, (repeat_doc_indices, mix64(repeated_stems))
    return Indicators.of(len(words.counts), _TERM_BITS, *terms)


def fit_cumulative_link(
    features: Indicators, width: int, levels: np.ndarray, sparsity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative weights and the thresholds that maximize the L1-penalized likelihood.

    Every level from 0 to the maximum must occur in ``levels``. The problem is convex and is solved by accelerated
    projected gradient descent with backtracking line search and restarts. Out-of-order thresholds have infinite loss,
    so such steps are never accepted.
    """
    n_thresholds = levels.max()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:width]
        cutpoints = np.concatenate([[-np.inf], params[width:], [np.inf]])
        if (np.diff(cutpoints) <= 0).any():
            return np.inf, params
        scores = features.dot(weights)
        upper = cutpoints[levels + 1] - scores
        lower = cutpoints[levels] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum() + sparsity * weights.sum()
        grad_upper = sigmoid(upper) - 1 / gap_factor
        grad_lower = sigmoid(lower) - 1 + 1 / gap_factor
        grad_weights = sparsity - np.bincount(
            features.columns, features.per_cell(grad_upper + grad_lower), width
        )
        return loss, np.concatenate(
            [
                grad_weights,
                np.bincount(levels, grad_upper)[:-1]
                + np.bincount(levels, grad_lower)[1:],
            ]
        )

    cum_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    lower_bounds = np.concatenate([np.zeros(width), np.full(n_thresholds, -np.inf)])
    curvature = np.concatenate(
        [np.bincount(features.columns, minlength=width) + 1, np.bincount(levels)[1:]]
    )
    best = lookahead = np.concatenate(
        [np.zeros(width), np.log(cum_probs / (1 - cum_probs))]
    )
    best_loss = np.inf
    step_size = 1.0
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        loss, gradient = loss_and_gradient(lookahead)
        new_loss = np.inf
        while np.isfinite(loss):
            delta = (
                np.maximum(lookahead - step_size * gradient / curvature, lower_bounds)
                - lookahead
            )
            new_loss = loss_and_gradient(lookahead + delta)[0]
            if (
                new_loss
                <= loss
                + gradient @ delta
                + curvature @ delta**2 / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        if new_loss >= best_loss * (1 - 1e-7):
            if not momentum_steps:
                break
            lookahead, momentum_steps = best, 0
        else:
            params, momentum_steps = lookahead + delta, momentum_steps + 1
            best, lookahead, best_loss, step_size = (
                params,
                params + (params - best) * momentum_steps / (momentum_steps + 3),
                new_loss,
                step_size * 1.2,
            )
    return best[:width], best[width:]


def _select_candidate_terms(features: Indicators, is_toxic: np.ndarray) -> np.ndarray:
    """Return the terms that are significantly more frequent in toxic texts than in the rest, according to a G-test."""
    terms, toxic_present = np.unique(
        features.columns[features.per_cell(is_toxic)], return_counts=True
    )
    sorted_terms = np.sort(features.columns)
    present = np.searchsorted(sorted_terms, terms, "right") - np.searchsorted(
        sorted_terms, terms
    )
    absent = len(is_toxic) - present
    toxic_absent = is_toxic.sum() - toxic_present
    toxic_rate = is_toxic.mean()
    observed = np.array(
        [toxic_present, present - toxic_present, toxic_absent, absent - toxic_absent]
    )
    expected = np.array(
        [
            present * toxic_rate,
            present * (1 - toxic_rate),
            absent * toxic_rate,
            absent * (1 - toxic_rate),
        ]
    )
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    return terms[(toxic_present > expected[0]) & (g_statistic >= _MIN_G_STATISTIC)]


def _flags_to_grades(
    scores: np.ndarray, is_flagged: np.ndarray, n_grades: int
) -> np.ndarray:
    bin_edges = np.quantile(scores[is_flagged], np.arange(1, n_grades) / n_grades)
    return np.where(is_flagged, 1 + np.searchsorted(bin_edges, scores), 0)


def _toxicity_column(docs: DataFrame, model: SeverityModel) -> Column:
    get_model = shared(docs.sparkSession, model)
    return text_udf_column(
        lambda texts: get_model().assess(texts),
        "struct<severity: double, grade: int, p_toxic: double>",
    )
