"""Additive move and judgement counts, the input to all error reports.

A count row has dimension columns and the four ``COUNT_COLUMNS``. It can represent one move or a sum of count rows.
A report therefore returns the same rows from raw moves, a shared pre-aggregate or a stream's running totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.functions.bins import RATING_BINS, EqualWidthBins
from plyscope.operators.moves import (
    filter_time_controls,
    with_clock_use,
    with_judgement,
    with_labels,
)

JUDGEMENT_COUNT_COLUMNS = {
    "Inaccuracy": "inaccuracies",
    "Mistake": "mistakes",
    "Blunder": "blunders",
}
COUNT_COLUMNS = ("moves", *JUDGEMENT_COUNT_COLUMNS.values())


def with_counts(judged_moves: DataFrame) -> DataFrame:
    """Add the count columns to each move: 1 for ``moves``, and a 0/1 indicator for each ``judgement`` label."""
    indicators = {
        column: F.col("judgement").eqNullSafe(label).cast("bigint")
        for label, column in JUDGEMENT_COUNT_COLUMNS.items()
    }
    return judged_moves.withColumns({"moves": F.lit(1).cast("bigint")} | indicators)


def build_move_counts(silver: DataFrame) -> DataFrame:
    """Add labels, count columns and ``breakpoint`` (the upper edge of the rating bin) to silver rows."""
    return with_rating_bin(with_counts(with_labels(silver)))


def build_clock_counts(
    silver: DataFrame, time_control: str = "BULLET", sizes: DataFrame | None = None
) -> DataFrame:
    """Filter silver to one time control and add clock usage, judgement and count columns.

    ``sizes`` is forwarded to ``with_clock_use``.
    """
    return with_counts(
        with_judgement(
            with_clock_use(filter_time_controls(silver, time_control), sizes=sizes)
        )
    )


def with_rating_bin(moves: DataFrame) -> DataFrame:
    """Add ``breakpoint``, the upper edge of the ``player_elo`` bin. Add the bin label after aggregating."""
    return moves.withColumn("breakpoint", RATING_BINS.breakpoint(F.col("player_elo")))


def rating_category() -> Column:
    """Return the label of the rating bin identified by ``breakpoint``."""
    return RATING_BINS.category(F.col("breakpoint")).alias("category")


def count_aggregations() -> list[Column]:
    """Return a sum expression for each count column, aliased to the same name."""
    return [F.sum(column).alias(column) for column in COUNT_COLUMNS]


def aggregate_counts(counts: DataFrame, *dimensions: str | Column) -> DataFrame:
    """Group by the dimensions and sum the count columns."""
    return counts.groupBy(*dimensions).agg(*count_aggregations())


def aggregate_counts_by_bin(
    counts: DataFrame, value_column: str, bins: EqualWidthBins
) -> DataFrame:
    """Sum the counts per ``bin`` of ``value_column``, including empty bins. Values outside all bins are dropped."""
    return with_empty_bins(
        counts.select(bins.index(F.col(value_column)).alias("bin"), *COUNT_COLUMNS),
        bins,
    )


def with_empty_bins(binned: DataFrame, bins: EqualWidthBins) -> DataFrame:
    """Sum the counts by the existing ``bin`` column, filling empty bins with zeros."""
    zero_counts = binned.sparkSession.range(0, bins.count, 1, 1).select(
        F.col("id").cast("int").alias("bin"),
        *(F.lit(0).cast("bigint").alias(column) for column in COUNT_COLUMNS),
    )
    return aggregate_counts(
        binned.select("bin", *COUNT_COLUMNS).union(zero_counts), "bin"
    ).filter(F.col("bin").isNotNull())


def errors() -> Column:
    """Return the total of inaccuracies, mistakes and blunders."""
    return F.col("inaccuracies") + F.col("mistakes") + F.col("blunders")


def rate(count: Column) -> Column:
    """Return ``count`` divided by ``moves``, or 0 if there are no moves."""
    return F.coalesce(F.try_divide(count, "moves"), F.lit(0.0))


def judgement_rates(suffix: str = "rate") -> list[Column]:
    """Return one rate column per judgement, by default ``inaccuracy_rate``, ``mistake_rate`` and ``blunder_rate``."""
    return [
        rate(F.col(column)).alias(f"{label.lower()}_{suffix}")
        for label, column in JUDGEMENT_COUNT_COLUMNS.items()
    ]


def error_rate() -> list[Column]:
    """Return the ``errors`` and ``error_rate`` columns, derived from the counts."""
    return [errors().alias("errors"), rate(errors()).alias("error_rate")]
