"""Group near-duplicate documents by word shingle similarity and keep one document per group.

Words are runs of non-whitespace characters (ASCII whitespace only), with A-Z lower-cased. A document's shingle set
holds its distinct ``width``-word n-grams, or its whole word sequence if that is shorter. Two documents are linked if
the Jaccard similarity of their sets meets the threshold, and groups are the connected components. The steps are:

1. Sketch all texts in one pass and deduplicate documents with identical shingle sets.
2. Generate candidate links between sketches with a chosen-path join, favouring recall. These links form *clusters*.
3. Co-locate each cluster's texts and compare their full sets, which splits the cluster into verified groups.
   A large cluster connected only by boilerplate is first split by its members' rarest shingles.

Only the texts needed in step 3 are shuffled. Shingles and rows use 64-bit hashes; whole sets use 128-bit hashes.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscope.llm.blocks import BlockComparison
from plyscope.llm.chosen_path import ChosenPathForest, find_candidate_links
from plyscope.llm.components import connected_components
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
from plyscope.llm.tasks import (
    text_udf_column,
    iter_text_slices,
    unique_column_name,
    sanitized_text,
)
from plyscope.llm.words import NON_WHITESPACE, distinct, hash_ngrams, split_words
from plyscope.sources.scratch import materialize

# Approximate limits for a step 3 block: bytes of text, and document count as a multiple of the leaf size.
_BLOCK_BYTES = 4 << 20
_LEAVES_PER_BLOCK = 4
_COLUMNS_PER_CHUNK = 2048
# Texts are replicated once per block of unmatched cluster members. Above this limit, splitting the cluster is cheaper.
_MAX_STRAY_BLOCKS = 4


def duplicate_groups(
    docs: DataFrame, forest: ChosenPathForest = ChosenPathForest(0.8), width: int = 5
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and ``kept`` (the row has that id).

    Text that is null or has no words has no shingles and matches nothing. Each row is compared on its own text, even
    if its ``doc_id`` is not unique. Null ids sort last.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept")
    component_id = F.col("leader.doc_id").alias("component_id")
    return _assign_duplicate_groups(docs, forest, width).select(
        "doc_id", "n_shingles", component_id, is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, forest: ChosenPathForest = ChosenPathForest(0.8), width: int = 5
) -> DataFrame:
    """Keep exactly one row, with the smallest ``doc_id``, from each group found by :func:`duplicate_groups`.

    Rows with the same id and text are deduplicated to one. Rows with no words are always kept.
    """
    rows = _assign_duplicate_groups(docs, forest, width).filter("n_shingles > 0")
    id_stats = rows.groupBy("id").agg(
        F.expr("bool_or(id = leader.id) as leads"), F.count("*").alias("n")
    )
    duplicate_ids = materialize(id_stats.filter("not leads or n > 1"), "duplicates")
    key_col = unique_column_name(docs, "row_key")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return join_with_prefilter(
            docs.withColumn(key_col, _row_id()),
            ids.select(F.col("id").alias(key_col)),
            key_col,
            how,
        )

    deduplicated = filter_by_ids(duplicate_ids, "left_anti")
    repeated_leaders = duplicate_ids.filter("leads")
    if not repeated_leaders.isEmpty():
        deduplicated = deduplicated.union(
            filter_by_ids(repeated_leaders, "left_semi").dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    sets = []
    for batch_slice in iter_text_slices(texts):
        words = split_words(texts[batch_slice], NON_WHITESPACE)
        shingles, bounds = hash_ngrams(words.hashes, words.bounds, width)
        sets += [
            distinct(shingles[start:end]) for start, end in pairwise(bounds.tolist())
        ]
    return sets


def similar_sets(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity meets the threshold. Ignore the diagonal."""
    sizes = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_repeat = np.diff(elements[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    # Intersection sizes are the incidence matrix times its transpose, so only elements in multiple sets are needed.
    is_shared = equals_prev | equals_next
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    chunk_bounds = np.flatnonzero(
        np.diff(columns // _COLUMNS_PER_CHUNK, prepend=-1, append=-1)
    )
    overlap = np.zeros((len(sets), len(sets)))
    for start, end in pairwise(chunk_bounds):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlap += incidence @ incidence.T
    overlap *= threshold.denominator + threshold.numerator
    overlap -= threshold.numerator * sizes
    return overlap >= threshold.numerator * sizes[:, None]


def _row_id() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _assign_duplicate_groups(
    docs: DataFrame, forest: ChosenPathForest, width: int
) -> DataFrame:
    """Return a materialized table of each row's ``doc_id``, ``id``, ``n_shingles`` and group ``leader``."""
    if width < 1:
        raise ValueError("A shingle needs at least one word.")

    def summarise(texts: pa.Array) -> list[tuple]:
        sets = shingle_sets(texts, width)
        return [
            (len(s), blake2b(s, digest_size=16).digest(), sketch)
            for s, sketch in zip(sets, forest.sketch(sets))
        ]

    summary = text_udf_column(
        summarise, "struct<n_shingles: long, fingerprint: binary, payload: binary>"
    ).alias("summary")
    text_bytes = F.octet_length(F.col("text").cast("string")).alias("bytes")
    summaries = docs.select(
        F.col("doc_id").cast("long"), _row_id().alias("id"), text_bytes, summary
    )
    self_leader = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id"
    ).alias("leader")
    with scratch_tables(docs.sparkSession, "near-duplicates") as stage:
        row_position = F.monotonically_increasing_id().alias("place")
        rows = stage(
            summaries.select("doc_id", "id", "bytes", "summary.*", row_position)
        )
        non_empty_rows = rows.filter("n_shingles > 0")
        representative = F.min(F.struct(self_leader, "bytes", "payload")).alias("first")
        representatives = non_empty_rows.groupBy("fingerprint").agg(
            representative, collect_salt_mask("place").alias("salts")
        )
        sets = stage(
            representatives.select("fingerprint", "salts", "first.leader.id", "first.*")
        )
        links, neighbour_counts = find_candidate_links(
            sets.select("id", "payload"), forest, stage
        )
        clusters = connected_components(links, stage).withColumnRenamed("root", "group")
        candidates = stage(
            clusters.join(sets.drop("payload"), "id").join(
                neighbour_counts, "id", "left"
            )
        )
        verified = candidates.join(
            broadcast_if_small(
                _verify_candidates(docs, candidates, forest, width, stage)
            ),
            "id",
        )
        leaders = _select_group_leaders(sets, verified).withColumn(
            "salt", explode_salt_mask("salts")
        )
        grouped_rows = non_empty_rows.withColumn("salt", salt("place")).join(
            leaders, ["fingerprint", "salt"]
        )
        empty_rows = rows.filter("n_shingles = 0").select(
            "doc_id", "id", "n_shingles", self_leader
        )
        return materialize(
            empty_rows.union(grouped_rows.select(*empty_rows.columns)),
            "duplicate-groups",
        )


def _select_group_leaders(sets: DataFrame, verified: DataFrame) -> DataFrame:
    """Return each set's ``fingerprint`` and ``salts``, with the minimum ``leader`` among sets with its ``root``."""
    groups = verified.groupBy("root").agg(
        F.min("leader").alias("leader"), collect_salt_mask("id").alias("met")
    )
    with_leaders = verified.select(
        "fingerprint", "salts", "root", salt("id").alias("salt")
    ).join(groups.withColumn("salt", explode_salt_mask("met")), ["root", "salt"])
    candidates = sets.unionByName(with_leaders, allowMissingColumns=True)
    return candidates.groupBy("fingerprint", "salts").agg(
        F.min("leader").alias("leader")
    )


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    forest: ChosenPathForest,
    width: int,
    stage: StageFn,
) -> DataFrame:
    """Return ``id`` and ``root`` rows, where candidates connected by exact Jaccard similarity share a root."""
    threshold = Fraction(forest.threshold).limit_denominator(10_000)
    similarity_fn = partial(similar_sets, threshold=threshold)
    comparison = BlockComparison(
        partial(shingle_sets, width=width), similarity_fn, _BLOCK_BYTES, stage
    )
    min_weight = _BLOCK_BYTES // (_LEAVES_PER_BLOCK * forest.leaf_size)
    members = candidates.select(
        "group", "id", "company", F.greatest("bytes", F.lit(min_weight)).alias("weight")
    )
    large_groups = comparison.crowds(members, F.max(F.struct("company", "id"))["id"])
    texts = join_with_prefilter(
        docs.select(_row_id().alias("id"), "text"), members.drop("company"), "id"
    )
    payloads = texts.dropDuplicates(["id"]).select(
        "group", "id", "weight", sanitized_text().alias("payload")
    )
    compared = comparison.within_blocks(comparison.seated(payloads, large_groups))
    if compared.filter("root != hub").isEmpty():
        return compared.select("id", "root")
    unresolved = comparison.unresolved(compared)
    sparse_groups = unresolved.filter(F.col("stray_blocks") > _MAX_STRAY_BLOCKS)
    if sparse_groups.isEmpty():
        return _resolve_components(comparison, compared, unresolved)
    dense_rows, sparse_rows = (
        join_group_stats(compared, sparse_groups, how)
        for how in ("left_anti", "left_semi")
    )
    regrouped = stage(
        sparse_rows.drop("group").join(
            _group_by_prefix_filter(sparse_rows, threshold, width, stage), "id"
        )
    )
    large_groups = comparison.crowds(
        regrouped, F.expr("max(struct(id = hub, root = hub, id)).id")
    )
    recompared = comparison.within_blocks(
        comparison.seated(regrouped.select(payloads.columns), large_groups)
    )
    return _resolve_components(comparison, dense_rows, unresolved).union(
        _resolve_components(comparison, recompared, comparison.unresolved(recompared))
    )


def _resolve_components(
    comparison: BlockComparison, compared: DataFrame, unresolved: DataFrame
) -> DataFrame:
    small_group_rows, large_group_rows = (
        compared.filter(f"hub is {null_check}").select("id", "root")
        for null_check in ("null", "not null")
    )
    links = large_group_rows.union(comparison.across_blocks(compared, unresolved))
    return small_group_rows.union(connected_components(links, comparison.stage))


def _group_by_prefix_filter(
    members: DataFrame, threshold: Fraction, width: int, stage: StageFn
) -> DataFrame:
    """Assign a new ``group`` to each ``id`` that may have a match, by prefix and position filters (Xiao et al., 2008).

    With shingles sorted rarest first, the overlap of two sets is bounded by the length of each set's suffix (``rest``)
    starting at their first shared shingle. A shingle therefore only connects sets whose suffix is long enough, and no
    similar pair is split across groups.
    """
    shingles = text_udf_column(
        partial(_int64_shingle_sets, width=width), "array<long>", once=True
    ).alias("shingles")
    sets = members.withColumnRenamed("payload", "text").select("group", "id", shingles)
    postings = sets.withColumn("size", F.size("shingles").cast("long")).withColumn(
        "shingle", F.explode("shingles")
    )
    postings = stage(
        postings.select(
            "id",
            "size",
            F.xxhash64("group", "shingle").alias("root"),
            salt("id").alias("salt"),
        )
    )
    frequency_window = Window.partitionBy("id").orderBy(F.desc("holders"), "root")
    ranked = _with_shingle_stat(postings, F.count("*").alias("holders")).withColumn(
        "rest", F.row_number().over(frequency_window)
    )
    (numerator, denominator), suffix_length, size = (
        threshold.as_integer_ratio(),
        F.col("rest").cast("long"),
        F.col("size"),
    )
    prefixes = stage(
        ranked.filter(
            (F.col("holders") > 1) & (suffix_length * denominator >= size * numerator)
        )
    )
    position_filter = (
        suffix_length * (denominator + numerator)
        >= (size + F.col("smallest")) * numerator
    )
    links = (
        _with_shingle_stat(prefixes, F.min("size").alias("smallest"))
        .filter(position_filter)
        .select("id", "root")
    )
    return connected_components(links, stage).withColumnRenamed("root", "group")


def _with_shingle_stat(postings: DataFrame, agg_expr: Column) -> DataFrame:
    shingle_stats = postings.groupBy("root").agg(
        agg_expr, collect_salt_mask("id").alias("met")
    )
    return postings.join(
        shingle_stats.withColumn("salt", explode_salt_mask("met")).drop("met"),
        ["root", "salt"],
    )


def _int64_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return [shingles.view(np.int64) for shingles in shingle_sets(texts, width)]
