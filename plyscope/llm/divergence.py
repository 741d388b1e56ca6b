"""Compare the term distributions of sources within each language, and find each source's overrepresented terms.

A source's *share* of a term is its smoothed relative frequency,
``1 + floor(FIXED_POINT_SCALE * (count + prior) / (total + prior * terms))``, over the vocabulary that
:mod:`plyscope.llm.term_counts` retains for its language. All terms with a zero count have the same share, the source's
*base*. Sources are compared by the L1 distance between their shares. This can be computed from the bases and non-zero
counts alone, so dense vectors are never stored or shuffled. All arithmetic uses integers.

Terms are partitioned into blocks and sources into tiles. Each task processes one pair of tiles for one block, which
bounds its memory use regardless of vocabulary size or number of sources.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscope.llm.staging import MAX_BROADCAST_ROWS
from plyscope.llm.term_counts import GROUP_COLUMNS, MAX_PART_TERMS, count_terms
from plyscope.operators.skew import lookup, salted_join
from plyscope.sources.scratch import materialize

FIXED_POINT_SCALE = 1_000_000_000

_BLOCK_TERMS = 1 << 14
_TILE_SOURCES = 32

_DISTANCES_SCHEMA = "lang string, source string, item string, value long"


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    prior: int = 5,
    top_terms: int = 50,
    part_terms: int = MAX_PART_TERMS,
) -> DataFrame:
    """Report pairwise source distances and overrepresented terms from ``text``, ``lang`` and ``source`` columns.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is ``pair``, the items are
    all other sources in the language and the value is the distance. Where it is ``term``, the items are the source's
    ``top_terms`` terms whose share most exceeds the language-wide share. Ranks start at 1 and are ordered by
    descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as empty, and rows are not deduplicated. A source with no terms still
    gets ``pair`` rows; if the language's vocabulary is empty, their distance is 0. Empty input returns no rows.
    """
    if min_documents < 1 or prior < 1:
        raise ValueError("min_documents and prior must be at least 1.")
    groups, counts = count_terms(docs, min_documents, part_terms)
    vocabulary = counts.groupBy("lang", "term_id").agg(
        F.sum("count").alias("lang_count")
    )
    group_stats = materialize(
        _compute_group_stats(groups, counts, vocabulary), "source-figures"
    )
    totals = group_stats.select(*GROUP_COLUMNS, "total", "lang_total", "terms")
    if group_stats.count() <= MAX_BROADCAST_ROWS:
        counts = counts.join(F.broadcast(totals), GROUP_COLUMNS)
    else:
        counts = salted_join(counts, totals, GROUP_COLUMNS, "inner", by="term_id")

    def smoothed_share(count_expr: str, total_expr: str) -> Column:
        numerator = f"cast({count_expr} + {prior} as decimal(20)) * {FIXED_POINT_SCALE}"
        return F.expr(
            f"if(terms = 0, 0, 1 + {numerator} div ({total_expr} + {prior} * terms))"
        )

    shares = counts.withColumn("share", smoothed_share("count", "total"))
    pairs = _compute_pairwise_distances(
        shares, group_stats.withColumn("base", smoothed_share("0", "total"))
    )
    excess = (F.col("share") - smoothed_share("lang_count", "lang_total")).alias(
        "value"
    )
    terms = lookup(shares, vocabulary, ["lang", "term_id"], "inner").select(
        *GROUP_COLUMNS, F.col("term").alias("item"), excess
    )
    return _rank_findings(pairs, "pair").union(
        _rank_findings(terms.filter("value > 0"), "term").filter(
            F.col("rank") <= top_terms
        )
    )


def _compute_group_stats(
    groups: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute each group's ``total`` count and its language's ``lang_total``, ``terms``, ``last_id`` and ``sources``."""
    language_stats = (
        vocabulary.unionByName(groups, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.sum("lang_count"), F.count("term_id"), F.max("term_id"), F.count("source")
        )
        .toDF("lang", "lang_total", "terms", "last_id", "sources")
    )
    totals = (
        counts.unionByName(groups, allowMissingColumns=True)
        .groupBy(GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"))
    )
    return salted_join(totals, language_stats, "lang", by="source").fillna(0)


def _compute_pairwise_distances(shares: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Compute the L1 distance from each source to every other source (``item``) in the same language."""
    entry = F.struct((F.col("term_id") % _BLOCK_TERMS).alias("slot"), "share")
    block = F.expr(f"term_id div {_BLOCK_TERMS}").alias("block")
    sparse_vectors = shares.groupBy(*GROUP_COLUMNS, block).agg(
        F.collect_list(entry).alias("entries")
    )
    blocks = group_stats.withColumn(
        "block", F.expr(f"explode(sequence(0, last_id div {_BLOCK_TERMS}))")
    )
    num_tiles = F.ceil(F.col("sources") / _TILE_SOURCES)
    replicated = blocks.join(sparse_vectors, [*GROUP_COLUMNS, "block"], "left").select(
        *GROUP_COLUMNS,
        "block",
        "base",
        "entries",
        F.when(F.col("block") == 0, F.col("terms")).otherwise(0).alias("terms"),
        F.pmod(F.xxhash64("source"), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other_tile"),
    )
    tile_pairs = replicated.withColumns(
        {"low": F.least("tile", "other_tile"), "high": F.greatest("tile", "other_tile")}
    )
    block_distances = tile_pairs.groupBy("lang", "block", "low", "high").applyInArrow(
        _compute_block_distances, _DISTANCES_SCHEMA
    )
    return block_distances.groupBy(*GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_block_distances(seats: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the distances between the sources in a pair of tiles.

    ``seats`` has one row per source. The first block counts all ``terms`` as if both sources had zero counts. Each
    block then corrects for the actual shares, first for one source and then for the other.
    """
    bases, term_counts, tiles, other_tiles = (
        seats[name].to_numpy() for name in ("base", "terms", "tile", "other_tile")
    )
    entries = seats["entries"].combine_chunks()
    entry_counts = entries.value_lengths().fill_null(0).to_numpy()
    slots, shares = (column.to_numpy() for column in entries.flatten().flatten())
    offsets = np.append(0, np.cumsum(entry_counts))
    entry_bases = np.repeat(bases, entry_counts)
    distances = (term_counts - entry_counts)[:, None] * np.abs(bases[:, None] - bases)
    for source_idx, source_slice in enumerate(map(slice, offsets, offsets[1:])):
        dense_shares = np.full(_BLOCK_TERMS, bases[source_idx])
        dense_shares[slots[source_slice]] = shares[source_slice]
        aligned_shares = dense_shares[slots]
        cumulative_deltas = np.append(
            0,
            np.cumsum(
                np.abs(shares - aligned_shares) - np.abs(entry_bases - aligned_shares)
            ),
        )
        distances[source_idx] += np.abs(shares[source_slice] - bases[:, None]).sum(
            axis=1
        ) + np.diff(cumulative_deltas[offsets])
    left, right = np.nonzero(
        (other_tiles[:, None] == tiles) & ~np.eye(len(seats), dtype=bool)
    )
    pairs = (
        seats.select(GROUP_COLUMNS)
        .take(left)
        .append_column("item", seats["source"].take(right))
    )
    return pairs.append_column("value", pa.array(distances[left, right]))


def _rank_findings(findings: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return findings.select(
        *GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
