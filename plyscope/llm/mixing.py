"""Mix sources to target weights by upsampling or downsampling their documents.

A single aggregation computes each source's token count, which determines its sampling rate. Each document is emitted
``floor(rate)`` times, plus once more with probability equal to the fractional part of the rate. Sampling uses a hash
of the document, so it is deterministic across reruns and task retries. Documents are never partitioned by source, so
a dominant source does not cause skew.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscope.llm.staging import explode_all_salts, salt
from plyscope.llm.tasks import unique_column_name
from plyscope.sources.scratch import materialize

# Broadcast the rates table up to this size. Larger tables use a salted shuffle join.
MAX_BROADCAST_BYTES = 32 << 20
_RATE_ROW_BYTES = 64

SourceWeights = Mapping[str | None, float] | Callable[[Column], Column]


def round_robin_weights(weights: Sequence[float]) -> Callable[[Column], Column]:
    """Assign the weights to sources round-robin, with sources sorted by code point and nulls last."""

    def assign_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(value) for value in weights])[source_index % len(weights)]

    return assign_weight


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    n_words = F.regexp_count(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"\S+")
    )
    return n_words.cast("long")


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    volume: float = 1.0,
    max_repeats: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``size`` and ``copies``, with the ``source_size``, ``target`` and ``rate`` of its source.

    A budget of ``volume`` times the total token count is allocated to sources by weight. ``weights`` either maps each
    source to its weight (0 if missing) or computes the weight from the ``source`` column of a table with one row per
    source. Each target is capped at ``max_repeats`` times the source size; the excess is redistributed among the other
    sources, or discarded if all are capped. ``tokens`` is a document's token count and defaults to :func:`word_count`.

    Null is treated as a regular source. A source with no tokens has target and rate 0. A document with no tokens is
    sampled at its source's rate. Rows get the same random draw if they have the same ``doc_id``, or a null ``doc_id``
    and the same text.
    """
    tokens = (
        word_count() if tokens is None else F.coalesce(tokens.cast("long"), F.lit(0))
    )
    docs_with_rates, stats_col = _with_sampling_rates(
        docs, weights, volume, max_repeats, tokens
    )
    copies = _sample_copy_count(F.col(stats_col)["rate"], seed)
    return docs_with_rates.select(
        "doc_id", tokens.alias("size"), f"{stats_col}.*", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    volume: float = 1.0,
    max_repeats: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Emit each row unchanged, repeated according to its ``copies`` value from :func:`plan_mix`."""
    docs_with_rates, stats_col = _with_sampling_rates(
        docs, weights, volume, max_repeats, word_count() if tokens is None else tokens
    )
    copies = _sample_copy_count(F.col(stats_col)["rate"], seed).cast("int")
    return docs_with_rates.withColumn(
        stats_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(stats_col)


def _with_sampling_rates(
    docs: DataFrame,
    weights: SourceWeights,
    volume: float,
    max_repeats: float,
    tokens: Column,
) -> tuple[DataFrame, str]:
    """Add a struct column with the source's size, target and rate. Return the DataFrame and the column's name."""
    if volume < 0 or max_repeats <= 0:
        raise ValueError(
            "The volume must not be negative, and max_repeats must be positive."
        )
    source = F.col("source").cast("string")
    sizes = docs.groupBy(source.alias("source")).agg(
        F.coalesce(F.sum(tokens.cast("long")), F.lit(0)).alias("size")
    )
    weight = (
        weights(F.col("source"))
        if callable(weights)
        else _lookup_source_weight(weights)
    )
    sources = materialize(
        sizes.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0))),
        "source-sizes",
    )
    estimated_bytes = F.sum(
        F.coalesce(F.octet_length("source"), F.lit(0)) + _RATE_ROW_BYTES
    )
    total_tokens, table_bytes = (
        value or 0 for value in sources.agg(F.sum("size"), estimated_bytes).first()
    )

    token_cap = F.col("size") * float(max_repeats)
    target = F.least(
        token_cap,
        F.col("weight")
        * _solve_tokens_per_weight(sources, volume * total_tokens, token_cap),
    )
    rate = F.coalesce(F.try_divide(target, "size"), F.lit(0.0))
    stats_col, key_col, salt_col = (
        unique_column_name(docs, name) for name in ("share", "source_key", "task")
    )
    source_stats = F.struct(
        F.col("size").alias("source_size"), target.alias("target"), rate.alias("rate")
    )
    rates = sources.select(
        F.col("source").alias(key_col), source_stats.alias(stats_col)
    )
    same_source = source.eqNullSafe(F.col(key_col))
    if table_bytes <= MAX_BROADCAST_BYTES:
        return docs.join(F.broadcast(rates), same_source).drop(key_col), stats_col
    salted_rates = rates.withColumn(salt_col, explode_all_salts())
    return (
        docs.join(salted_rates, same_source & (salt("doc_id") == F.col(salt_col))).drop(
            key_col, salt_col
        ),
        stats_col,
    )


def _solve_tokens_per_weight(
    sources: DataFrame, budget: float, token_cap: Column
) -> float:
    """Solve for tokens per unit of weight by water-filling, so uncapped sources absorb the excess of capped ones."""
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= token_cap
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, token_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, capped_tokens, uncapped_weight = sources.agg(*aggregates).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = max(
            tokens_per_weight, (budget - (capped_tokens or 0.0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit([*named_weights]).cast("array<string>"),
        F.lit([*named_weights.values()]).cast("array<double>"),
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        F.try_element_at(weight_map, "source")
    )


def _sample_copy_count(rate: Column, seed: int) -> Column:
    hash_key = F.coalesce(
        F.col("doc_id").cast("string"), F.col("text").cast("string"), F.lit("")
    )
    uniform_draw = (
        F.conv(
            F.substring(F.md5(F.concat(F.lit(f"{seed}:"), hash_key)), 1, 13), 16, 10
        ).cast("long")
        / 16.0**13
    )
    return F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long")
