"""The chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018), over MinHash sketches.

Each tree node samples a few sketch positions, ``1 / threshold`` on average, and has a child for each MinHash value
that occurs there. A set is routed to the children that match its own values. Sufficiently similar sets tend to share a
path at every depth, while dissimilar sets diverge quickly. Small nodes are compared exhaustively, large nodes are split
again, and multiple independent trees recover the pairs that a single tree misses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscope.llm.blocks import BlockComparison
from plyscope.llm.staging import StageFn, join_group_stats
from plyscope.llm.words import concat_ranges, get_bytes_and_offsets, mix64

SKETCH_SIZE = 128

# Number of tree levels traversed between shuffles. Nodes still unresolved at MAX_DEPTH are compared in blocks.
LEVELS_PER_PASS = 4
MAX_DEPTH = 12

# The first pass estimates the size of large nodes from a sample with about this many members per full leaf.
_SAMPLES_PER_LEAF = 16
_ROWS_PER_CHUNK = 2048


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest that pairs two sets of Jaccard similarity ``threshold`` with probability ``recall``.

    This holds even for nodes that remain large down to ``MAX_DEPTH``. Most pairs reach a leaf (a node of at most
    ``leaf_size`` sets) after one pass. For those, and for more similar pairs, the miss rate is hundreds of times lower.
    """

    threshold: float
    recall: float = 0.999
    leaf_size: int = 250
    seed: int = 0

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size > 1
        ):
            raise ValueError(
                "The threshold must be from 0.5 to 1, the recall between 0 and 1, and a leaf above 1."
            )

    def sketch(self, hash_sets: list[np.ndarray]) -> list[bytes]:
        """MinHash each set of 64-bit hashes, keeping the low 16 bits of its minimum under ``SKETCH_SIZE`` permutations."""
        masks, multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, SKETCH_SIZE, 1), dtype=np.uint32
        )
        multipliers |= 1
        signatures = np.full((len(hash_sets), SKETCH_SIZE), 0xFFFFFFFF, np.uint32)
        for signature, hashes in zip(signatures, hash_sets):
            for start in range(0, len(hashes), _ROWS_PER_CHUNK):
                permuted = (
                    hashes[start : start + _ROWS_PER_CHUNK].astype(np.uint32) ^ masks
                )
                permuted *= multipliers
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return list(map(bytes, signatures.astype(np.uint16)))

    def calibrate(self) -> tuple[int, int]:
        """Return the number of trees and the minimum number of matching positions for two sketches to be similar."""
        match_counts = np.arange(SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_SIZE, k)) for k in range(SKETCH_SIZE + 1)]
        )
        match_pmf = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_SIZE - match_counts)
        )
        max_miss_rate = 1 - self.recall
        min_matches = int(
            np.searchsorted(np.cumsum(match_pmf), max_miss_rate / 1000, "right")
        )
        fanout, extra_child_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.zeros(SKETCH_SIZE + 1)
        for _ in range(MAX_DEPTH):
            child_miss_prob = 1 - match_counts / SKETCH_SIZE * (1 - miss_prob)
            miss_prob = child_miss_prob**fanout * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        miss_prob[:min_matches], num_trees = 1, 1
        while match_pmf @ miss_prob**num_trees > max_miss_rate:
            num_trees += 1
        return num_trees, min_matches

    def descend(
        self, batches: Iterator[pa.RecordBatch], keep: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Route each row's sketch (``payload``) ``LEVELS_PER_PASS`` levels down from its ``nodes``.

        Emit one row per node reached, with the ``keep`` columns and the node ID as ``group``.
        """
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                chunk = batch[start : start + _ROWS_PER_CHUNK]
                sketches = _unpack_sketches(chunk["payload"])
                nodes = chunk["nodes"].flatten().to_numpy().view(np.uint64)
                row_indices = np.repeat(
                    np.arange(len(chunk)), chunk["nodes"].value_lengths().to_numpy()
                )
                for _ in range(LEVELS_PER_PASS):
                    node_hashes = mix64(nodes)
                    fanouts = (1 / self.threshold + node_hashes / 2.0**64).astype(
                        np.int64
                    )
                    branch_hashes = mix64(
                        np.repeat(node_hashes, fanouts)
                        + concat_ranges(0, fanouts).view(np.uint64)
                    )
                    row_indices = np.repeat(row_indices, fanouts)
                    nodes = mix64(
                        branch_hashes
                        + sketches[row_indices, branch_hashes % SKETCH_SIZE]
                    )
                yield chunk.select(keep).take(row_indices).append_column(
                    "group", pa.array(nodes.view(np.int64))
                )


def find_candidate_links(
    sketches: DataFrame, forest: ChosenPathForest, stage: StageFn
) -> tuple[DataFrame, DataFrame]:
    """Return (``id``, ``root``) links that span the similar sketches, given rows of ``id`` and sketch (``payload``).

    Also return a centrality score (``company``) for the sets in large nodes, which is highest at a group's centre.
    """
    num_trees, min_matches = forest.calibrate()
    comparison = BlockComparison(
        _unpack_sketches,
        lambda block: _count_pairwise_matches(block) >= min_matches,
        forest.leaf_size,
        stage,
    )
    roots = sketches.withColumn(
        "nodes",
        F.array(*(F.xxhash64(F.lit(forest.seed), F.lit(t)) for t in range(num_trees))),
    )
    compared = comparison.within_blocks(
        _assign_initial_nodes(roots, forest, comparison)
    )
    centrality = (
        compared.filter("hub is not null")
        .groupBy("id")
        .agg(F.sum("blocks").alias("company"))
    )
    pass_results = []
    cross_block_groups = []
    depth = LEVELS_PER_PASS
    while True:
        pass_results.append(compared)
        unresolved = comparison.unresolved(compared)
        should_split = (F.col("stray_blocks") > 1) & F.lit(depth < MAX_DEPTH)
        num_to_split, num_terminal = unresolved.agg(
            F.count_if(should_split), F.count_if(~should_split)
        ).first()
        if num_terminal:
            cross_block_groups.append(unresolved.filter(~should_split))
        if not num_to_split:
            break
        parents = join_group_stats(compared, unresolved.filter(should_split), "inner")
        members = _expand_child_nodes(
            parents.withColumn("nodes", F.array("group")), forest, "id", "payload"
        )
        assignments = comparison.seated(
            members, comparison.crowds(members, _pick_representative())
        )
        compared = comparison.within_blocks(assignments)
        depth = depth + LEVELS_PER_PASS
    compared = reduce(DataFrame.unionByName, pass_results)
    links = compared.select("id", "root")
    if cross_block_groups:
        links = links.union(
            comparison.across_blocks(
                compared, reduce(DataFrame.union, cross_block_groups)
            )
        )
    return links, centrality


def _assign_initial_nodes(
    roots: DataFrame, forest: ChosenPathForest, comparison: BlockComparison
) -> DataFrame:
    """Assign all sets to the nodes and blocks of the first pass.

    Most nodes are singletons, so only IDs are shuffled, and sketches are joined back after singletons are dropped. A
    small group of near-duplicates produces identical leaves in many trees; these are deduplicated and compared once.
    The sample affects only how nodes are split into blocks.
    """
    stride = max(forest.leaf_size // _SAMPLES_PER_LEAF, 1)
    sample = _expand_child_nodes(
        roots.filter(F.pmod(F.xxhash64("id"), stride) == 0), forest, "id"
    )
    large_groups = comparison.crowds(
        sample.withColumn("weight", F.lit(stride)), _pick_representative()
    )
    block_window = Window.partitionBy("group", "block")
    assignments = comparison.seated(
        _expand_child_nodes(roots, forest, "id").drop("weight"), large_groups
    ).withColumns(
        {
            "size": F.count("*").over(block_window),
            "roster": F.bit_xor(F.xxhash64("id")).over(block_window),
        }
    )
    non_singletons = assignments.filter("size > 1").selectExpr(
        "if(hub is null, roster, group) as group", "block", "id", "hub", "blocks"
    )
    return (
        non_singletons.repartition("id")
        .distinct()
        .join(roots.drop("nodes"), "id")
        .withColumn("weight", F.lit(1))
    )


def _expand_child_nodes(
    parents: DataFrame, forest: ChosenPathForest, *keep: str
) -> DataFrame:
    schema = parents.select(*keep, F.col("id").alias("group")).schema
    children = parents.select("id", "payload", "nodes").mapInArrow(
        partial(forest.descend, keep=list(keep)), schema
    )
    return children.withColumn("weight", F.lit(1))


def _pick_representative() -> Column:
    return F.min_by("id", F.xxhash64("group", "id"))


def _unpack_sketches(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(get_bytes_and_offsets(sketches)[0], np.uint16).reshape(
        -1, SKETCH_SIZE
    )


def _count_pairwise_matches(sketches: np.ndarray) -> np.ndarray:
    """Count the positions with equal MinHash values for every pair of sketches."""
    chunk_starts = range(0, len(sketches), 64)
    return np.vstack(
        [
            (sketches[start : start + 64, None] == sketches)
            .view(np.uint8)
            .sum(2, np.uint8)
            for start in chunk_starts
        ]
    )
