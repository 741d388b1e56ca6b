"""Distributed connected components that never require the whole graph to fit in a single task.

Each iteration hooks every vertex to its smallest neighbour and shortcuts the resulting trees (based on Liu and Tarjan,
2019). Before an iteration is materialised, each task also contracts the components within its own partition. The
algorithm converges when the edges form stars; the number of iterations is logarithmic in the longest path length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyscope.llm.staging import (
    StageFn,
    broadcast_if_small,
    explode_salt_mask,
    salt,
    collect_salt_mask,
)

_MAX_BUFFERED_EDGES = 1_000_000


def connected_components(links: DataFrame, stage: StageFn) -> DataFrame:
    """Given (``id``, ``root``) links, return one row per linked vertex with its component's smallest id as ``root``.

    Self-loops are ignored. ``stage`` materialises a DataFrame and returns it read back from storage.
    """

    def contract_and_stage(df: DataFrame) -> DataFrame:
        return stage(df.mapInArrow(_contract_edges, "id long, root long"))

    # Most links are redundant. Contracting them first lets each task in the first iteration cover far more vertices.
    edges = contract_and_stage(stage(_orient_edges(links)))
    while True:
        edges = contract_and_stage(edges)
        endpoints = edges.selectExpr(
            "id", "stack(2, id, root, root, root) as (vertex, lower)"
        )
        vertices = endpoints.groupBy("vertex").agg(
            F.min("lower").alias("parent"),
            F.max("lower").alias("highest"),
            collect_salt_mask("id").alias("salts"),
        )
        # In a star, every vertex is either the root or adjacent only to the root.
        unconverged = stage(vertices.filter("parent < highest"))
        if unconverged.isEmpty():
            return vertices.selectExpr("vertex as id", "parent as root")
        parents = unconverged.selectExpr("vertex as id", "parent")
        grandparents = unconverged.select(
            "vertex", "parent", explode_salt_mask("salts")
        ).toDF("root", "grandparent", "salt")
        edges = edges.join(broadcast_if_small(parents), "id", "left").withColumn(
            "salt", salt("id")
        )
        edges = edges.join(broadcast_if_small(grandparents), ["root", "salt"], "left")
        hooked_edges = edges.selectExpr(
            "if(parent < root, parent, id) as id", "coalesce(grandparent, root) as root"
        )
        edges = _orient_edges(hooked_edges)


def _orient_edges(links: DataFrame) -> DataFrame:
    return links.filter("id != root").selectExpr(
        "greatest(id, root) as id", "least(id, root) as root"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= _MAX_BUFFERED_EDGES:
            yield to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield to_star_edges(np.hstack(buffer))


def to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root vertex to the smallest vertex in its connected component."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(vertices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = parents != np.arange(len(vertices))
    return pa.record_batch(
        {"id": vertices[is_non_root], "root": vertices[parents[is_non_root]]}
    )
