"""Maximum inner product search over one-bit quantized vectors, based on RaBitQ (Gao and Long, 2024).

Vectors are centred, randomly rotated and quantized to the sign of each component. The sign bits and three scalars
give an unbiased estimate of any inner product, along with an error bound. A vector is scored exactly only if its upper
bound reaches the k-th best exact score so far, so there is no shortlist size to tune.

The index is partitioned once, into blocks that fit in task memory. Queries are written to the shared scratch directory,
which must be accessible to PyArrow, and each task streams them against its block. Vectors are never replicated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyscope.llm.words import get_bytes_and_offsets
from plyscope.sources import filesystem
from plyscope.sources.scratch import materialize, new_scratch_path

# Queries are quantized to this many bits per component, so an inner product with a code takes one popcount per bit.
_QUERY_BITS = 4
_BLOCK_BYTES = 32 << 20
# Minimum number of query-vector pairs that justifies the overhead of a separate task.
_MIN_PAIRS = 1_000_000


@dataclass(frozen=True)
class Quantizer:
    """The centre and rotation used to quantize vectors. The rotation also pads them to a multiple of 64 dimensions."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int) -> "Quantizer":
        gaussian = np.random.default_rng(seed).standard_normal(
            (64 * math.ceil(len(centre) / 64), len(centre))
        )
        basis, upper_triangular = np.linalg.qr(gaussian)
        return cls(centre, (basis * np.sign(np.diag(upper_triangular))).T)

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Encode vectors as packed sign bits, ``scale`` and ``offset`` correction terms, and an ``error`` factor."""
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        n_bits = rotated.shape[1]
        squared_norm = (rotated**2).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros(len(vectors)), where=l1_norm > 0
        )
        error = np.sqrt(np.maximum(scale**2 * n_bits - squared_norm, 0) / (n_bits - 1))
        signs = pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary())
        fields = {
            "signs": signs,
            "scale": scale,
            "offset": residuals @ self.centre,
            "error": error,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class CodeBlock:
    """A block of quantized codes in a memory layout suited to scanning."""

    def __init__(self, quantizer: Quantizer, codes: pa.StructArray):
        self._quantizer = quantizer
        self._words = (
            np.frombuffer(get_bytes_and_offsets(codes.field("signs"))[0], np.uint64)
            .reshape(len(codes), -1)
            .T.copy()
        )
        self._ones = np.bitwise_count(self._words).sum(axis=0, dtype=np.float64)
        self._scale, self._offset, self._error = (
            codes.field(name).to_numpy() for name in ("scale", "offset", "error")
        )

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's estimated inner product with the query, and the standard error of that estimate."""
        centre = self._quantizer.centre
        rotated = (query - centre) @ self._quantizer.rotation
        min_value = rotated.min()
        step = np.ptp(rotated) / ((1 << _QUERY_BITS) - 1)
        levels = np.rint((rotated - min_value) / (step or 1)).astype(np.uint8)
        binary_dot = np.zeros(len(self._ones), np.int32)
        for bit in reversed(range(_QUERY_BITS)):
            binary_dot <<= 1
            for words, bit_plane in zip(
                self._words, np.packbits(levels >> bit & 1).view(np.uint64)
            ):
                binary_dot += np.bitwise_count(words & bit_plane)
        signed_dot = (
            2 * step * binary_dot
            + 2 * min_value * self._ones
            - (step * levels.sum() + min_value * len(levels))
        )
        return (
            self._scale * signed_dot + self._offset + query @ centre,
            self._error * np.linalg.norm(rotated),
        )


@dataclass(frozen=True)
class VectorIndex:
    """A quantized index of ``size`` vectors. ``rows`` has the columns ``id``, ``vector`` and ``code``."""

    quantizer: Quantizer
    rows: DataFrame
    size: int


def build_index(embeddings: DataFrame, seed: int = 0) -> VectorIndex:
    """Encode the valid ``vec_id`` and ``embedding`` rows and materialize them in the shared scratch directory.

    Rows are dropped if the id or vector is null, or if the vector is zero, has a null or non-finite component, or does
    not have the most common dimension. For duplicate ids, the smallest vector is kept. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(embeddings)
    dim = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    means = (
        vectors.filter(F.size("vector") == dim)
        .select(F.posexplode("vector"))
        .groupBy("pos")
        .avg("col")
        .collect()
    )
    quantizer = Quantizer.around(
        np.array([mean for _, mean in sorted(means)] or [0.0]), seed
    )

    @F.arrow_udf("struct<signs: binary, scale: double, offset: double, error: double>")
    def encode(column: pa.Array) -> pa.Array:
        return quantizer.encode(_to_matrix(column, dim))

    rows = materialize(
        _deduplicate_vectors(vectors, dim).withColumn("code", encode("vector")),
        "vector-index",
    )
    return VectorIndex(quantizer, rows, rows.count())


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    exclude_self: bool = True,
    index_block: int = 65_536,
    query_block: int = 4_096,
) -> DataFrame:
    """Return up to ``k`` neighbours per query by largest inner product, as ``query_id, rank, vec_id, score``.

    ``queries`` are filtered and deduplicated as in :func:`build_index`. Scores are exact, in double precision, and ties
    are broken by smaller id. The error bound is ``confidence`` standard errors: a borderline top-k neighbour is missed
    with roughly the normal tail probability at that z-score, and higher-scoring neighbours far less often. The result
    is empty if the index or the queries are empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    quantizer = index.quantizer
    dim = len(index.quantizer.centre)
    query_path = new_scratch_path(spark, "queries")
    valid_queries = _deduplicate_vectors(_filter_valid_vectors(queries), dim)
    valid_queries.write.parquet(query_path)
    n_pairs = (
        index.size * spark.read.schema(valid_queries.schema).parquet(query_path).count()
    )
    uri = (
        filesystem.qualify_path(spark, query_path)
        .replace("s3a://", "s3://", 1)
        .removeprefix("file:")
    )
    index_rows, query_rows = (
        max(min(block_size, _BLOCK_BYTES // (8 * dim)), 1)
        for block_size in (index_block, query_block)
    )
    n_partitions = max(
        math.ceil(index.size / index_rows),
        min(spark.sparkContext.defaultParallelism, n_pairs // _MIN_PAIRS),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if index_batches := list(batches):
            block = _IndexBlock(quantizer, pa.concat_batches(index_batches))
            for query_batch in _read_parquet_batches(uri, query_rows):
                yield block.search(query_batch, k, confidence, exclude_self)

    candidates = index.rows.repartition(max(n_partitions, 1), "id").mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _IndexBlock:
    """One partition of the index, held in memory by a single task."""

    def __init__(self, quantizer: Quantizer, rows: pa.RecordBatch):
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], len(quantizer.centre))
        self._codes = CodeBlock(quantizer, rows["code"])

    def search(
        self, queries: pa.RecordBatch, k: int, confidence: float, exclude_self: bool
    ) -> pa.RecordBatch:
        ids, vectors = self._ids, self._vectors
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_id, query in zip(
            queries["id"].to_numpy(), _to_matrix(queries["vector"], vectors.shape[1])
        ):
            estimates, errors = self._codes.estimate(query)
            is_eligible = ids != query_id if exclude_self else np.ones(len(ids), bool)
            # Score the top estimates exactly to get a cutoff, then prune vectors whose upper bound falls below it.
            shortlist = np.argpartition(-estimates, min(8 * k, len(ids) - 1))[
                : 8 * k + 1
            ]
            cutoff = np.sort(vectors[shortlist[is_eligible[shortlist]]] @ query)[
                -k:
            ].min(initial=np.inf)
            needs_rescore = (
                estimates + confidence * errors >= cutoff - 1e-9 * abs(cutoff)
                if np.isfinite(cutoff)
                else is_eligible.copy()
            )
            needs_rescore[shortlist] = True
            candidates = np.flatnonzero(needs_rescore & is_eligible)
            scores = (vectors[candidates] * query).sum(axis=1)
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )


def _read_parquet_batches(uri: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Stream a Parquet directory in batches, without prefetching."""
    dataset = pq.ParquetDataset(uri)
    for path in dataset.files:
        with pq.ParquetFile(path, filesystem=dataset.filesystem) as file:
            yield from file.iter_batches(batch_size, use_threads=False)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    return vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    return (
        vectors.filter(F.size("vector") == dim)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, dim)
    )
