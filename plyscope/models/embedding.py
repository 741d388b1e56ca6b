"""A wide sparse matrix of move and board features, and its truncated singular value decomposition (SVD).

Columns are scaled but not centred, to keep the board features sparse. The judgement is not used as a feature. Boards
are passed around as 64-character strings and expanded to tensors only inside the task that needs them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.functions.boards import (
    PIECE_PLANES,
    TENSOR_SIZE,
    squares,
    squares_to_matrix,
)
from plyscope.models import matrices
from plyscope.models.features import FEATURES, encoded
from plyscope.models.matrices import feature_matrix
from plyscope.models.moments import Moments, merged_moments
from plyscope.schemas import get_move_key

MOVE_FEATURES = (*FEATURES, "clock", "total_chance")
BOARD_FEATURES = tuple(
    f"fen_{piece}_{square:02d}" for piece in PIECE_PLANES for square in range(64)
)
WIDE_FEATURES = MOVE_FEATURES + BOARD_FEATURES

DEFAULT_DIMENSIONS = 20


def build_wide_features(gold: DataFrame) -> DataFrame:
    """Return the move key, ``features`` and ``squares`` of rows with a clock and a piece. Requires ``board_fen``."""
    encoded_moves = encoded(gold.dropna(subset=["clock", "piece_type"]))
    board = squares(F.col("board_fen")).alias("squares")
    return encoded_moves.select(
        *get_move_key(gold), matrices.packed(MOVE_FEATURES), board
    )


@dataclass(frozen=True)
class WideScaler:
    """Divides each of the ``WIDE_FEATURES`` by its population standard deviation, or by 1 if it is constant."""

    moments: Moments

    @classmethod
    def fit(cls, wide_df: DataFrame) -> "WideScaler":
        """Compute the moments of the :func:`build_wide_features` output in a single pass."""
        return cls(
            merged_moments(
                wide_df.select("features", "squares"),
                _compute_wide_moments,
                len(WIDE_FEATURES),
            )
        )

    @property
    def scale(self) -> np.ndarray:
        """The divisor of each feature."""
        return np.where(self.moments.varies, self.moments.std(ddof=0), 1.0)

    def profile(self, spark: SparkSession) -> DataFrame:
        """Return each feature's non-zero count, scale and mean after scaling."""
        stats = {
            "feature": WIDE_FEATURES,
            "nonzeros": self.moments.nonzeros.astype(np.int64),
            "scale": self.scale,
            "scaled_mean": self.moments.mean / self.scale,
        }
        return spark.createDataFrame(pa.table(stats))

    def transform(self, wide_df: DataFrame) -> DataFrame:
        """Return each row's move key with the ``indices`` and scaled ``values`` of its non-zero features."""
        scale, key = self.scale, get_move_key(wide_df)

        def sparsify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                move_features = feature_matrix(batch)
                flat_indices = np.flatnonzero(
                    np.hstack([move_features != 0, squares_to_matrix(batch["squares"])])
                )
                row_offsets = np.searchsorted(
                    flat_indices, np.arange(len(batch) + 1) * len(scale)
                ).astype(np.int32)
                indices = (flat_indices % len(scale)).astype(np.int32)
                values = np.ones(len(indices))
                values[indices < len(MOVE_FEATURES)] = move_features[move_features != 0]
                list_arrays = [
                    pa.ListArray.from_arrays(row_offsets, entries)
                    for entries in (indices, values / scale[indices])
                ]
                yield pa.record_batch(
                    [*batch.select(key).columns, *list_arrays],
                    names=[*key, "indices", "values"],
                )

        key_schema = ", ".join(map(" ".join, wide_df.select(*key).dtypes))
        return wide_df.mapInArrow(
            sparsify, f"{key_schema}, indices array<int>, values array<double>"
        )


@dataclass(frozen=True)
class BoardEmbedding:
    """Truncated SVD of the scaled wide matrix. ``weights`` projects unscaled rows onto the leading components."""

    moments: Moments
    singular_values: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, wide_df: DataFrame, dimensions: int = DEFAULT_DIMENSIONS
    ) -> "BoardEmbedding":
        """Decompose the Gram matrix of the :func:`build_wide_features` output, reusing the scaler's single pass."""
        scaler = WideScaler.fit(wide_df)
        moments, scale = scaler.moments, scaler.scale
        gram = (
            moments.scatter + moments.rows * np.outer(moments.mean, moments.mean)
        ) / np.outer(scale, scale)
        eigenvalues, eigenvectors = matrices.leading_eigenpairs(gram, dimensions)
        return cls(moments, np.sqrt(eigenvalues), eigenvectors / scale[:, None])

    def variance_profile(self, spark: SparkSession) -> DataFrame:
        """Return singular values and explained variance ratios. The data is uncentred, so ratios need not decrease."""
        explained = (self.weights * (self.moments.scatter @ self.weights)).sum(axis=0)
        total = self.moments.rows * self.moments.varies.sum()
        return spark.createDataFrame(
            matrices.variance_profile(
                explained, total, singular_value=self.singular_values
            )
        )

    def transform(self, wide_df: DataFrame) -> DataFrame:
        """Project each :func:`build_wide_features` row to ``svd_1``, ``svd_2``, ..., keeping its move key."""
        move_weights, board_weights = np.split(self.weights, [len(MOVE_FEATURES)])

        def project_batch(batch: pa.RecordBatch) -> np.ndarray:
            return (
                feature_matrix(batch) @ move_weights
                + squares_to_matrix(batch["squares"]).astype(float) @ board_weights
            )

        output_columns = [f"svd_{i + 1}" for i in range(len(self.singular_values))]
        return matrices.project(
            wide_df, get_move_key(wide_df), output_columns, project_batch
        )


def _compute_wide_moments(batch: pa.RecordBatch) -> Moments:
    """Compute batch moments. Board columns are summed over non-zero rows only, so cost scales with the piece count."""
    move_features = feature_matrix(batch)
    tensors = squares_to_matrix(batch["squares"])
    move_moments = Moments.of(move_features)
    centred = move_features - move_moments.mean
    rows, columns = np.divmod(np.flatnonzero(tensors), TENSOR_SIZE)
    nonzeros = np.bincount(columns, minlength=TENSOR_SIZE)
    rows_by_column = np.split(
        rows[np.argsort(columns.astype(np.int16), kind="stable")],
        nonzeros.cumsum()[:-1],
    )
    cross_scatter = np.array(
        [centred[indices].sum(axis=0) for indices in rows_by_column]
    )
    board_gram = np.array(
        [
            tensors[indices].sum(axis=0, dtype=np.min_scalar_type(len(indices)))
            for indices in rows_by_column
        ]
    )
    board_mean = nonzeros / len(batch)
    scatter = np.block(
        [
            [move_moments.scatter, cross_scatter.T],
            [cross_scatter, board_gram - np.outer(nonzeros, board_mean)],
        ]
    )
    return Moments(
        len(batch),
        *map(
            np.append,
            move_moments[1:5],
            (nonzeros, board_mean == 1, board_mean > 0, board_mean),
        ),
        scatter,
    )
