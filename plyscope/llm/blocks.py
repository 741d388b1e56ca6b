"""Pairwise comparison within groups of any size, using blocks of bounded size.

A group that fits in one block is compared exhaustively. A larger group is split into blocks, and its representative
(``hub``) is replicated to each of them. Members connected to the hub within their block are transitively connected to
each other, so only the unmatched members (counted by ``stray_blocks``) need cross-block comparison. A very large group
of near-duplicates therefore takes linear work. The output contains only spanning links, never all pairs.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.llm.staging import StageFn, join_group_stats


@dataclass(frozen=True)
class BlockComparison:
    """Blockwise comparison of group members, given as rows of ``group``, ``id``, ``weight`` and ``payload``.

    ``unpack`` decodes an Arrow array of payloads into a sequence, and ``similar`` maps a slice of that sequence to a
    symmetric boolean matrix. ``capacity`` is the approximate total weight per block.
    """

    unpack: Callable[[pa.Array], Sequence]
    similar: Callable[[Sequence], np.ndarray]
    capacity: int
    stage: StageFn

    def crowds(self, members: DataFrame, hub_agg: Column) -> DataFrame:
        """Return the multi-block groups, with their number of ``blocks`` and the ``hub`` selected by ``hub_agg``."""
        group_stats = members.groupBy("group").agg(
            self._blocks(F.col("weight")).alias("blocks"), hub_agg.alias("hub")
        )
        return self.stage(group_stats.filter("blocks > 1"))

    def seated(self, members: DataFrame, large_groups: DataFrame) -> DataFrame:
        """Assign each member to a ``block``, replicating each hub to every block of its group.

        ``hub`` is null for groups that are not in ``large_groups``.
        """
        num_blocks = F.coalesce("blocks", F.lit(1))
        block_ids = F.when(
            F.col("id") == F.col("hub"), F.sequence(F.lit(0), num_blocks - 1)
        ).otherwise(F.array(_block_id(num_blocks)))
        return join_group_stats(members, large_groups, "left").withColumn(
            "block", F.explode(block_ids)
        )

    def within_blocks(self, assignments: DataFrame) -> DataFrame:
        """Add the ``root`` of each member's connected component within its block, preferring the hub as the root.

        The payload is retained only for members of multi-block groups.
        """
        compared = self._connect(assignments, F.col("id") != F.col("hub")).filter(
            "not id <=> hub or block = 0"
        )
        return self.stage(
            compared.withColumn(
                "payload", F.when(F.col("hub").isNotNull(), F.col("payload"))
            )
        )

    def unresolved(self, compared: DataFrame) -> DataFrame:
        """Return the multi-block groups with members that are not connected to the hub.

        ``stray_blocks`` is the number of blocks needed for those members, and ``hub_blocks`` the number for the rest.
        """
        is_unmatched = F.col("root") != F.col("hub")
        weight = F.col("weight")
        block_counts = (
            self._blocks(F.when(is_unmatched, weight).otherwise(0)).alias(
                "stray_blocks"
            ),
            self._blocks(F.when(is_unmatched, 0).otherwise(weight)).alias("hub_blocks"),
        )
        return self.stage(
            compared.filter("hub is not null")
            .groupBy("group")
            .agg(*block_counts)
            .filter("stray_blocks > 0")
        )

    def across_blocks(
        self, compared: DataFrame, unresolved_groups: DataFrame
    ) -> DataFrame:
        """Compare each block of unmatched members with every block of its group and return (``id``, ``root``) links."""
        is_unmatched = F.col("root") != F.col("hub")
        unmatched_blocks = F.col("stray_blocks")
        matched_blocks = F.col("hub_blocks")
        own_block = F.when(is_unmatched, _block_id(unmatched_blocks)).otherwise(
            unmatched_blocks + _block_id(matched_blocks)
        )
        other_block = F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
                    unmatched_blocks
                )
                - 1,
            )
        )
        members = join_group_stats(compared, unresolved_groups, "inner")
        replicated = members.select(
            "group", "id", "payload", own_block.alias("own"), other_block.alias("other")
        )
        block_pair_key = F.shiftleft(F.least("own", "other"), 32) + F.greatest(
            "own", "other"
        )
        return self._connect(
            replicated.select("group", "id", "payload", block_pair_key.alias("block"))
        ).select("id", "root")

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(F.sum(F.least(weight, F.lit(self.capacity))) / self.capacity)

    def _connect(self, assignments: DataFrame, *sort_cols: Column) -> DataFrame:
        """Add ``root`` to each row: the first id in sort order among the transitively similar rows of its block."""
        unpack, similar = self.unpack, self.similar

        def connect_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, offsets in _align_batches_to_blocks(batches):
                payloads = unpack(batch["payload"])
                root_indices = [
                    start + _find_component_roots(similar(payloads[start:end]))
                    for start, end in pairwise(offsets)
                ]
                yield batch.append_column(
                    "root", batch["id"].take(np.concatenate(root_indices))
                )

        sorted_df = assignments.repartition("group", "block").sortWithinPartitions(
            "group", "block", *sort_cols, "id"
        )
        return sorted_df.mapInArrow(
            connect_blocks, assignments.withColumn("root", F.col("id")).schema
        )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "id"), num_blocks)


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no block spans two batches, and yield each batch with its block offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_boundary = (np.diff(rows["group"].to_numpy()) != 0) | (
            np.diff(rows["block"].to_numpy()) != 0
        )
        offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    yield from ((rows, [0, len(rows)]) for rows in pending if len(rows))


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of a symmetric adjacency matrix, return the smallest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if not min_labels.any() or (min_labels == labels).all():
            return min_labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
