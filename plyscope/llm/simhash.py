"""SimHash near-duplicate detection: documents are linked if their 64-bit fingerprints have a small Hamming distance.

Texts are read once and never shuffled. Each distinct fingerprint is assigned to one *bucket* per
:mod:`~plyscope.llm.golay` key, and candidate pairs in a bucket are verified by exact distance. No link is missed.

Many similar texts can create a hot bucket, which is split using the pigeonhole principle: the bits that vary among its
members are divided round-robin into ``max_distance + 1`` blocks, and each member is assigned to one sub-bucket per
block, keyed by its bits in that block. This repeats until all buckets are small. Tasks emit only spanning links.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plyscope.llm import golay
from plyscope.llm.components import connected_components, to_star_edges
from plyscope.llm.staging import (
    StageFn,
    broadcast_if_small,
    explode_salt_mask,
    join_with_prefilter,
    salt,
    collect_salt_mask,
    scratch_tables,
    join_group_stats,
)
from plyscope.llm.tasks import text_udf_column
from plyscope.llm.words import NON_WHITESPACE, concat_ranges, split_words
from plyscope.sources.scratch import materialize

# Approximate maximum number of fingerprints compared pairwise in one bucket. Must be at least 32.
BUCKET_SIZE = 1024

# A bucket is hot if it has more sampled members than this. Sampling affects only the execution plan, not the result.
_HOT_BUCKET_SAMPLES = 32
_FINGERPRINTS_PER_CHUNK = 2_000
_LINKS_AT_ONCE = 1_000_000


def fingerprint(width: int = 4, seed: int = 42) -> Column:
    """Return the SimHash of the ``text`` column as a signed long: the bits set in over half of the shingles' XXH64.

    Shingles are all runs of ``width`` words, with A-Z lower-cased and joined by single spaces. A shorter text is one
    shingle. A text that is null or has no words has the fingerprint 0.
    """
    return text_udf_column(
        partial(_compute_fingerprints, width=width, seed=seed), "long"
    )


def fingerprint_groups(
    docs: DataFrame, max_distance: int = 4, width: int = 4, seed: int = 42
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Texts without words are linked like any others. Rows are linked by fingerprint alone, so a duplicate ``doc_id`` may
    appear in several groups. ``component_id`` is null only if every ``doc_id`` in the group is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(width, seed).alias("id")), "fingerprints"
    )
    agg_exprs = (
        F.min("doc_id").alias("first"),
        F.count("*").alias("copies"),
        collect_salt_mask("doc_id").alias("salts"),
    )
    with scratch_tables(docs.sparkSession, "simhash") as stage:
        distinct = stage(fingerprints.groupBy("id").agg(*agg_exprs))
        roots = connected_components(
            find_spanning_links(distinct.select("id"), max_distance, stage), stage
        )
        duplicates = distinct.join(roots, "id", "left").filter(
            "copies > 1 or root is not null"
        )
        duplicates = stage(
            duplicates.withColumns(
                {"root": F.coalesce("root", "id"), "salt": salt("id")}
            )
        )
        component_ids = duplicates.groupBy("root").agg(
            F.min("first").alias("component_id"), collect_salt_mask("id").alias("met")
        )
        assignments = duplicates.join(
            component_ids.withColumn("salt", explode_salt_mask("met")), ["root", "salt"]
        )
        assignments = materialize(
            assignments.select(
                "id", explode_salt_mask("salts").alias("salt"), "component_id"
            ),
            "components",
        )
    joined = fingerprints.withColumn("salt", salt("doc_id")).join(
        broadcast_if_small(assignments), ["id", "salt"], "left"
    )
    return joined.selectExpr(
        "doc_id", "id as fingerprint", "coalesce(component_id, doc_id) as component_id"
    )


def deduplicate_by_simhash(
    docs: DataFrame, max_distance: int = 4, width: int = 4, seed: int = 42
) -> DataFrame:
    """Keep the rows whose ``doc_id`` is null or is the smallest in one of the :func:`fingerprint_groups`."""
    groups = fingerprint_groups(docs, max_distance, width, seed)
    duplicate_ids = (
        groups.groupBy("doc_id")
        .agg(F.max("component_id").alias("best"))
        .filter("best < doc_id")
        .drop("best")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return join_with_prefilter(
        rows, materialize(duplicate_ids, "dropped"), "doc_id", "left_anti"
    ).select("row.*")


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, stage: StageFn
) -> DataFrame:
    """Return (``id``, ``root``) edges that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialised and hold distinct fingerprints in its ``id`` column.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys cover distances from 0 to {golay.MAX_DISTANCE}, not {max_distance}."
        )
    # Key generation expands the data about 100x, so Spark would allocate far too few tasks based on the input size.
    fingerprints = fingerprints.repartition(
        int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    sample_stride = BUCKET_SIZE // _HOT_BUCKET_SAMPLES
    sampled_members = _assign_buckets(
        fingerprints.filter(F.pmod(F.xxhash64("id"), sample_stride) == 0)
    )
    hot_buckets = stage(
        sampled_members.groupBy("group")
        .count()
        .filter(F.col("count") > _HOT_BUCKET_SAMPLES)
        .select("group")
    )
    members = _assign_buckets(fingerprints)
    if not hot_buckets.isEmpty():
        # Hot buckets overlap heavily, so merge them into one before splitting.
        hot_members = (
            join_group_stats(members, hot_buckets, "left_semi")
            .selectExpr("-1L as group", "id")
            .distinct()
        )
        sub_buckets = _split_large_buckets(hot_members, max_distance + 1, stage)
        members = reduce(
            DataFrame.unionByName,
            sub_buckets,
            join_group_stats(members, hot_buckets, "left_anti"),
        )
    sorted_members = members.repartition("group").sortWithinPartitions("group")
    return sorted_members.mapInArrow(
        partial(_verify, max_distance=max_distance), "id long, root long"
    )


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINTS_PER_CHUNK):
                values = batch["id"].to_numpy()[start : start + _FINGERPRINTS_PER_CHUNK]
                keys = golay.compute_fuzzy_keys(values)
                yield pa.record_batch(
                    {
                        "group": keys[keys >= 0],
                        "id": np.repeat(values, (keys >= 0).sum(axis=1)),
                    }
                )

    return fingerprints.mapInArrow(explode_keys, "group long, id long")


def _split_large_buckets(
    members: DataFrame, num_blocks: int, stage: StageFn
) -> Iterator[DataFrame]:
    """Split groups into small buckets so that any two members differing in fewer than ``num_blocks`` bits share one."""
    varying_bits_sql = "filter(sequence(0, 63), place -> bit_get(varying, place) = 1)"
    block_bits_sql = (
        f"filter({varying_bits_sql}, (place, turn) -> turn % {num_blocks} = hand)"
    )
    mask_sql = (
        f"aggregate({block_bits_sql}, 0L, (bits, place) -> bits | shiftleft(1L, place))"
    )
    while True:
        members = stage(members)
        group_stats = members.groupBy("group").agg(
            F.expr("count(*) as size"), F.expr("bit_or(id) ^ bit_and(id) as varying")
        )
        oversized = group_stats.filter(F.col("size") > BUCKET_SIZE)
        oversized = stage(
            oversized.selectExpr(
                "group",
                f"transform(sequence(0, {num_blocks - 1}), hand -> {mask_sql}) as masks",
            )
        )
        if oversized.isEmpty():
            yield members
            return
        yield join_group_stats(members, oversized, "left_anti")
        masked = join_group_stats(members, oversized, "inner").withColumn(
            "mask", F.explode("masks")
        )
        members = masked.selectExpr("xxhash64(`group`, mask, id & mask) as group", "id")


def _verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket of the sorted input. Each batch's last bucket carries over to the next."""
    groups = values = np.empty(0, np.int64)
    for batch in batches:
        carry_over = groups == groups[-1:]
        groups = np.append(groups[carry_over], batch["group"])
        values = np.append(values[carry_over], batch["id"])
        rows = np.arange(len(groups))
        links = []
        num_buffered = 0
        for gap in count(1):
            rows = rows[: np.searchsorted(rows, len(groups) - gap)]
            rows = rows[groups[rows] == groups[rows + gap]]
            if not len(rows):
                break
            matches = rows[
                np.bitwise_count((values[rows] ^ values[rows + gap]).view(np.uint64))
                <= max_distance
            ]
            links.append(np.stack([values[matches], values[matches + gap]]))
            if (num_buffered := num_buffered + len(matches)) > _LINKS_AT_ONCE:
                links = [np.stack(to_star_edges(np.hstack(links)).columns)]
                num_buffered = 0
        if links:
            yield to_star_edges(np.hstack(links))


def _compute_fingerprints(texts: pa.Array, width: int, seed: int) -> np.ndarray:
    words = split_words(texts, NON_WHITESPACE)
    text, offsets = words.spaced()
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + width, np.repeat(words.bounds[1:], shingle_counts)
    )
    shingles = map(
        text.__getitem__,
        map(slice, offsets[shingle_starts].data, (offsets[shingle_ends] - 1).data),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingle_starts)
    )
    has_words = shingle_counts > 0
    bit_counts = np.zeros((len(shingle_counts), 64), np.uint64)
    doc_starts = (np.cumsum(shingle_counts) - shingle_counts)[has_words]
    # Count two bit positions per pass, using the low and high 32 bits of one 64-bit sum.
    for bit in range(32):
        sums = np.add.reduceat(hashes >> bit & (1 << 32 | 1), doc_starts)
        bit_counts[has_words, bit], bit_counts[has_words, bit + 32] = (
            sums & 0xFFFFFFFF,
            sums >> 32,
        )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
