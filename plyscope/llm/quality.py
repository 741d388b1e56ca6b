"""A quality classifier: a support vector machine over naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary n-gram features: token unigrams and bigrams, plus n-grams of token *shapes*, which
generalise to unseen words. Each feature is scaled by its log-count ratio between high- and low-quality texts. A linear
model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008), and its margin is calibrated to a
probability by a sigmoid fitted on cross-validated margins (Platt, 1999). Scoring is a single pass with no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.llm.tasks import text_udf_column, shared
from plyscope.llm.training import Indicators, collect_labelled_sample, sigmoid
from plyscope.llm.words import (
    WITH_PUNCTUATION,
    hash_ngrams,
    concat_ranges,
    mix64,
    split_words,
)

FEATURE_BITS = 21
_NUM_FOLDS = 4
_MAX_EPOCHS = 200
_TOLERANCE = 0.05

_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    "\n",
)
_BYTE_CLASS_TABLE = np.array(
    [
        sum(n * (chr(byte) in chars) for n, chars in enumerate(_BYTE_CLASSES, 1))
        for byte in range(256)
    ]
)
_LENGTH_BIN_EDGES = 2 ** np.arange(9)


@dataclass(frozen=True)
class QualityModel:
    """A linear model in which a text's log odds are ``bias`` plus the sum of its n-gram ``weights``."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(ngram_indicators(texts).dot(self.weights) + self.bias)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 0.1,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Train on ``labels`` (``doc_id`` and a 0/1 column), using at most ``max_rows`` texts and ``max_bytes`` of text.

    Null labels are ignored and texts are deduplicated. If either class has fewer than two texts, the model always
    predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    binary_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
    )
    features, classes = collect_labelled_sample(
        docs, binary_labels, ngram_indicators, max_rows, max_bytes
    )
    rows, is_positive = features.rows(), classes > 0
    if min(is_positive.sum(), (~is_positive).sum()) < 2:
        return QualityModel(
            np.zeros(1 << FEATURE_BITS, np.float32),
            np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)),
        )
    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _NUM_FOLDS
    )
    margins = np.zeros(len(rows))
    for fold in range(_NUM_FOLDS):
        weights, bias = fit_nbsvm(
            [row for row, row_fold in zip(rows, folds) if row_fold != fold],
            is_positive[folds != fold],
            cost,
        )
        margins[folds == fold] = [
            weights[row].sum() + bias
            for row, row_fold in zip(rows, folds)
            if row_fold == fold
        ]
    slope, intercept = _fit_platt_scaling(margins, is_positive)
    weights, bias = fit_nbsvm(rows, is_positive, cost)
    return QualityModel((slope * weights).astype(np.float32), slope * bias + intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's probability of being high quality as ``score``. Null text is scored as empty text."""
    return docs.select("doc_id", _quality_score(docs, model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose :func:`score_quality` score is at least ``min_score``."""
    return docs.filter(_quality_score(docs, model) >= min_score)


def ngram_indicators(texts: pa.Array) -> Indicators:
    """Extract hashed token and shape n-grams, plus one length indicator per power of two above the token count.

    A token is a word, a run of punctuation or a line break. Its shape encodes the character classes of its first and
    last characters, and whether it repeats the previous token.
    """
    tokens = split_words(texts, WITH_PUNCTUATION)
    raw_bytes = np.frombuffer(tokens.data, np.uint8)
    token_rows = tokens.owners
    row_ids = np.arange(len(texts))
    shapes = (
        _BYTE_CLASS_TABLE[raw_bytes[tokens.starts]] << 4
        | _BYTE_CLASS_TABLE[raw_bytes[tokens.ends - 1]] << 1
    )
    shapes[1:] |= (tokens.hashes[1:] == tokens.hashes[:-1]) & (
        token_rows[1:] == token_rows[:-1]
    )
    num_length_features = len(_LENGTH_BIN_EDGES) - np.searchsorted(
        _LENGTH_BIN_EDGES, tokens.counts, "right"
    )
    features = [
        (
            np.repeat(row_ids, num_length_features),
            mix64(-concat_ranges(1, num_length_features)),
        )
    ]
    for unigrams, width in ((tokens.hashes, 2), (mix64(shapes), 3)):
        hashes, bounds = hash_ngrams(unigrams, tokens.bounds, width)
        features += (token_rows, unigrams), (
            np.repeat(row_ids, np.diff(bounds)),
            hashes,
        )
    return Indicators.of(len(texts), FEATURE_BITS, *features)


def fit_nbsvm(
    rows: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit an NBSVM and return its weights and bias. Log-count ratios are folded in, so inputs need no scaling."""
    return dual_coordinate_descent(
        rows,
        np.where(is_positive, 1.0, -1.0),
        log_count_ratios(rows, is_positive),
        cost,
    )


def log_count_ratios(rows: list[np.ndarray], is_positive: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive rows to that in negative rows.

    The two smoothing pseudo-counts are split by class size, so a rare n-gram does not favour the minority class.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for row, label in zip(rows, is_positive.tolist()):
        counts[int(label)][row] += 1
    totals = counts.sum(axis=1) + 1
    smoothing = 2 / totals.sum()
    return np.log(
        (counts[1] / totals[1] + smoothing) / (counts[0] / totals[0] + smoothing)
    )


def dual_coordinate_descent(
    rows: list[np.ndarray],
    signs: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Minimise ``(|w|^2 + b^2) / 2 + cost * sum(hinge(sign * (w @ x + b)))``, where ``x`` is a row times ``scales``.

    Returns ``w * scales`` and ``b``. After a full pass, later passes visit only the support vectors until those
    converge. The solver stops when a full pass finds no projected gradient above ``tolerance``.
    """
    squared_scales = scales**2
    hessian_diag = [squared_scales[row].sum() + 1 for row in rows]
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng, full_pass = np.random.default_rng(0), True
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(
            len(rows) if full_pass else np.flatnonzero(duals)
        ).tolist():
            gradient = signs[i] * (weights[rows[i]].sum() + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (dual - duals[i]) * signs[i]:
                weights[rows[i]] += step * squared_scales[rows[i]]
                bias, duals[i], max_violation = (
                    bias + step,
                    dual,
                    max(max_violation, abs(gradient)),
                )
        if full_pass and max_violation < tolerance:
            break
        full_pass = max_violation < tolerance
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept by damped Newton steps, with a weak prior at slope 1, intercept 0."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    params = prior
    for _ in range(100):
        probs = sigmoid(design @ params)
        hessian = design.T * (probs * (1 - probs)) @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (probs - targets) + 0.1 * (params - prior)
        )
        params = params - step / (1 + 2 * np.abs(step).max())
    return params


def _quality_score(docs: DataFrame, model: QualityModel) -> Column:
    get_model = shared(docs.sparkSession, model)
    return text_udf_column(lambda texts: get_model().probabilities(texts), "double")
