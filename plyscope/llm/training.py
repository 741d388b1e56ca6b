"""Shared training utilities: size-limited sampling and sparse binary feature matrices."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyscope.llm.tasks import text_udf_column, release_memory, sanitized_text
from plyscope.llm.words import distinct
from plyscope.sources.scratch import staged

# The hash pre-filter oversamples the row and byte limits by this factor, targeting at least _MIN_CANDIDATES rows.
_OVERSAMPLING_FACTOR = 2
_MIN_CANDIDATES = 1000


@dataclass(frozen=True)
class Indicators:
    """A binary CSR matrix. The sorted column indices of row ``i`` are ``columns[bounds[i]:bounds[i + 1]]``."""

    columns: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def cells(num_bits: int, row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Pack each row index and 64-bit hash into a cell ID. The top ``num_bits`` (at most 31) give the column."""
        return row_indices << num_bits | (hashes >> np.uint64(64 - num_bits)).view(
            np.int64
        )

    @classmethod
    def of(
        cls, num_rows: int, num_bits: int, *features: tuple[np.ndarray, np.ndarray]
    ) -> "Indicators":
        """Build a matrix from ``(row_indices, hashes)`` pairs, as accepted by :meth:`cells`."""
        cell_ids = distinct(
            np.concatenate([cls.cells(num_bits, *pair) for pair in features])
        )
        return cls(
            (cell_ids & ((1 << num_bits) - 1)).astype(np.int32),
            np.searchsorted(cell_ids, np.arange(num_rows + 1) << num_bits),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows(self) -> list[np.ndarray]:
        return [
            self.columns[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per non-zero entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        non_empty = np.diff(self.bounds) > 0
        sums[non_empty] = np.add.reduceat(
            weights[self.columns], self.bounds[:-1][non_empty], dtype=np.float64
        )
        return sums

    def within(self, vocabulary: np.ndarray) -> "Indicators":
        """Keep only the columns in a sorted vocabulary, reindexed by their position in it."""
        prefilter = np.zeros(1 << 20, bool)
        prefilter[vocabulary & (len(prefilter) - 1)] = True
        candidates = np.flatnonzero(prefilter[self.columns & (len(prefilter) - 1)])
        vocab_indices = np.searchsorted(vocabulary, self.columns[candidates]).clip(
            max=len(vocabulary) - 1
        )
        in_vocab = vocabulary[vocab_indices] == self.columns[candidates]
        return Indicators(
            vocab_indices[in_vocab], np.searchsorted(candidates[in_vocab], self.bounds)
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def sample_texts(
    docs: DataFrame, max_rows: int, max_bytes: int, labels: DataFrame | None = None
) -> DataFrame:
    """Sample distinct, untruncated texts by ascending hash ``key``, skipping any that would exceed ``max_bytes``.

    With ``labels`` (``doc_id`` and an integer ``label``), only labelled texts are sampled. A text with several labels
    gets the most frequent one, with ties going to the lowest. The sample does not depend on partitioning.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    sizes = keyed.select("doc_id", "key", F.octet_length("text").alias("bytes"))
    if labels is None:
        candidates = sizes.drop("doc_id").distinct()
    else:
        labels_by_text = (
            sizes.distinct()
            .join(labels.filter("label is not null").distinct(), "doc_id")
            .groupBy("key", "bytes")
        )
        candidates = labels_by_text.agg(
            F.mode("label", deterministic=True).alias("label")
        )
    with staged(
        spark, candidates.filter(F.col("bytes") <= max_bytes), "sample"
    ) as candidates:
        num_rows, total_bytes = candidates.agg(F.count("*"), F.sum("bytes")).first()
        fraction = max(
            _OVERSAMPLING_FACTOR
            * min(max_rows / (num_rows or 1), max_bytes / (total_bytes or 1)),
            _MIN_CANDIDATES / (num_rows or 1),
        )
        sampled = (
            candidates.filter(F.col("key") / 2.0**64 + 0.5 <= fraction)
            .orderBy("key")
            .limit(max_rows)
            .toArrow()
        )
    remaining_bytes = accumulate(
        sampled["bytes"].to_pylist(),
        lambda budget, size: budget - size * (size <= budget),
        initial=max_bytes,
    )
    sampled = sampled.filter(
        sampled["bytes"].to_numpy() <= np.fromiter(remaining_bytes, np.int64)[:-1]
    )
    return (
        keyed.drop("doc_id")
        .join(F.broadcast(spark.createDataFrame(sampled)), "key")
        .dropDuplicates(["key"])
    )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurise: Callable[[pa.Array], Indicators],
    max_rows: int,
    max_bytes: int,
) -> tuple[Indicators, np.ndarray]:
    """Featurise a :func:`sample_texts` sample on the executors and collect its features and labels."""

    def featurise_batch(texts: pa.Array) -> pa.Array:
        features = featurise(texts)
        return pa.ListArray.from_arrays(
            features.bounds.astype(np.int32), features.columns
        )

    sample = sample_texts(docs, max_rows, max_bytes, labels)
    featurised = sample.select(
        "key", "label", text_udf_column(featurise_batch, "array<int>").alias("features")
    )
    examples = _to_sorted_examples(featurised.toArrow())
    release_memory()
    return examples


def _to_sorted_examples(table: pa.Table) -> tuple[Indicators, np.ndarray]:
    order = np.argsort(table["key"].to_numpy())
    rows = [row.values.to_numpy() for row in table["features"]]
    columns = np.concatenate([np.empty(0, np.int32), *(rows[i] for i in order)])
    bounds = np.cumsum([0, *(len(rows[i]) for i in order)])
    return Indicators(columns, bounds), table["label"].to_numpy()[order]
