"""Error reports. Each is a small aggregation over the count tables from :mod:`~plyscope.operators.tallies`.

The denominator of every rate is all moves in the group, including those without a judgement.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscope.functions.bins import RATING_BINS, RATING_GAP_BINS, EqualWidthBins
from plyscope.functions.labels import (
    JUDGEMENTS,
    PIECES,
    TIME_CONTROLS,
    label_sort_key,
    time_control_type,
)
from plyscope.operators import tallies
from plyscope.operators.moves import filter_timed
from plyscope.operators.tallies import (
    COUNT_COLUMNS,
    JUDGEMENT_COUNT_COLUMNS,
    aggregate_counts,
    aggregate_counts_by_bin,
    rating_category,
)

THINK_TIME_BINS = EqualWidthBins(99, high=100.0)
TIME_RATIO_BINS = EqualWidthBins(99)
SEVERITY_RATIO_BINS = EqualWidthBins(49)
SHARPNESS_BINS = EqualWidthBins(29)

_LABEL_ORDERS = {
    "time_control_type": TIME_CONTROLS,
    "piece_type": PIECES,
    "judgement": JUDGEMENTS,
}


def sort_report(report: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending, with labels in their declared order and nulls first."""
    return report.orderBy(
        *(
            (
                label_sort_key(F.col(key), _LABEL_ORDERS[key])
                if key in _LABEL_ORDERS
                else key
            )
            for key in keys
        )
    )


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return a count as a fraction of its group's total. Use only on tables already aggregated to a bounded size."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def error_rates_by_rating(move_counts: DataFrame) -> DataFrame:
    """Compute the rate of each judgement by time control and player rating; null where a judgement does not occur.

    For charts, ``plot_edge`` places the unbounded top bin one step beyond the time control's last finite bin.
    """
    finite_edge = F.when(F.col("breakpoint") < math.inf, F.col("breakpoint"))
    top_bin_edge = (
        F.max(finite_edge).over(Window.partitionBy("time_control_type"))
        + RATING_BINS.step
    )
    report = aggregate_counts(move_counts, "time_control_type", "breakpoint").select(
        "time_control_type",
        rating_category(),
        "breakpoint",
        F.coalesce(finite_edge, top_bin_edge).alias("plot_edge"),
        "moves",
        _rate_or_null(F.col("moves") - tallies.errors()).alias("no_error_rate"),
        *_judgement_rates_or_null(),
    )
    return sort_report(report, "time_control_type", "breakpoint")


def judgement_shares(move_counts: DataFrame, *dimensions: str) -> DataFrame:
    """Return the count and share of each judgement that occurs in a group, including null, in long format."""
    counts = {None: F.col("moves") - tallies.errors()} | {
        name: F.col(c) for name, c in JUDGEMENT_COUNT_COLUMNS.items()
    }
    structs = (
        F.struct(F.lit(name).cast("string").alias("judgement"), n.alias("moves"))
        for name, n in counts.items()
    )
    return (
        aggregate_counts(move_counts, *dimensions)
        .select(
            *dimensions,
            F.inline(F.array(*structs)),
            F.col("moves").alias("total_in_bin"),
        )
        .filter(F.col("moves") > 0)
        .withColumn("share", F.col("moves") / F.col("total_in_bin"))
    )


def pivot_judgements(
    shares: DataFrame, index_cols: Sequence[str], value_col: str = "share"
) -> DataFrame:
    """Pivot :func:`judgement_shares` to one column per judgement plus ``no_error``; null where one is absent."""
    columns = ["no_error", *map(str.lower, JUDGEMENTS)]
    labeled = shares.withColumn(
        "judgement", F.coalesce(F.lower("judgement"), F.lit(columns[0]))
    )
    return labeled.groupBy(*index_cols).pivot("judgement", columns).sum(value_col)


def error_rates_by_time_control(move_counts: DataFrame) -> DataFrame:
    """Compute the rate of each judgement for every timed format with at least one error."""
    counts = filter_timed(aggregate_counts(move_counts, "time_control_type")).filter(
        tallies.errors() > 0
    )
    return sort_report(
        counts.select("time_control_type", "moves", *_judgement_rates_or_null()),
        "time_control_type",
    )


def error_rates_by_piece(
    move_counts: DataFrame, judgements: Sequence[str] = JUDGEMENTS
) -> DataFrame:
    """Compute the rates of the given judgements for each piece that has any. Unknown pieces form their own group."""
    has_judgement = sum(F.col(JUDGEMENT_COUNT_COLUMNS[name]) for name in judgements) > 0
    counts = aggregate_counts(move_counts, "piece_type").filter(has_judgement)
    return sort_report(
        counts.select("piece_type", "moves", *_judgement_rates_or_null(judgements)),
        "piece_type",
    )


def binned_error_rate(
    counts: DataFrame, value_col: str, bins: EqualWidthBins
) -> DataFrame:
    """Compute the overall error rate in each bin of ``value_col``."""
    return _build_histogram(counts, value_col, bins, tallies.error_rate())


def binned_severity(
    counts: DataFrame, value_col: str, bins: EqualWidthBins
) -> DataFrame:
    """Compute the rate of each judgement in each bin of ``value_col``."""
    return _build_histogram(counts, value_col, bins, tallies.judgement_rates())


def error_rate_by_think_time(clock_counts: DataFrame) -> DataFrame:
    """Compute the error rate by seconds spent. Each side's first move has no previous clock and is excluded."""
    return binned_error_rate(clock_counts, "clock_delta", THINK_TIME_BINS)


def error_rate_by_time_ratio(clock_counts: DataFrame) -> DataFrame:
    """Compute the error rate by fraction of available time spent. Moves missing either clock go in the first bin."""
    return binned_error_rate(clock_counts, "time_ratio", TIME_RATIO_BINS)


def severity_by_time_ratio(clock_counts: DataFrame) -> DataFrame:
    """Compute the rate of each judgement by fraction of available time spent."""
    return binned_severity(clock_counts, "time_ratio", SEVERITY_RATIO_BINS)


def severity_by_sharpness(move_counts: DataFrame) -> DataFrame:
    """Compute the rate of each judgement by the pre-move probability of a decisive result."""
    return binned_severity(move_counts, "total_chance", SHARPNESS_BINS)


def compact_move_counts(move_counts: DataFrame) -> DataFrame:
    """Pre-aggregate to at most a few thousand rows that yield the same reports. Each bin keeps its minimum value."""
    keys = (
        "time_control_type",
        "breakpoint",
        "piece_type",
        SHARPNESS_BINS.index(F.col("total_chance")).alias("cell"),
    )
    return (
        move_counts.groupBy(*keys)
        .agg(F.min("total_chance").alias("total_chance"), *tallies.count_aggregations())
        .drop("cell")
    )


def compact_clock_counts(clock_counts: DataFrame) -> DataFrame:
    """Pre-aggregate counts for the three clock reports, like :func:`compact_move_counts`."""
    seconds = F.col("clock_delta")
    ratio = F.col("time_ratio")
    keys = (
        THINK_TIME_BINS.index(seconds),
        TIME_RATIO_BINS.index(ratio),
        SEVERITY_RATIO_BINS.index(ratio),
    )
    min_values = F.min(seconds).alias("clock_delta"), F.min(ratio).alias("time_ratio")
    return (
        clock_counts.groupBy(*keys)
        .agg(*min_values, *tallies.count_aggregations())
        .select("clock_delta", "time_ratio", *COUNT_COLUMNS)
    )


def report_counts(move_counts: DataFrame, clock_counts: DataFrame) -> DataFrame:
    """Combine the counts for all seven reports into one table, keyed by ``report`` and non-empty ``bucket``."""

    def explode_by_report(source: DataFrame, **buckets: Column) -> DataFrame:
        pairs = (
            F.struct(F.lit(name).alias("report"), b.cast("string").alias("bucket"))
            for name, b in buckets.items()
        )
        return source.select(F.inline(F.array(*pairs)), *COUNT_COLUMNS)

    move_buckets = explode_by_report(
        move_counts,
        error_rates_by_rating=F.concat_ws(" ", "time_control_type", rating_category()),
        error_rates_by_time_control=F.col("time_control_type"),
        inaccuracy_rate_by_piece=F.coalesce("piece_type", F.lit("NONE")),
        severity_by_sharpness=SHARPNESS_BINS.index(F.col("total_chance")),
    )
    clock_buckets = explode_by_report(
        clock_counts,
        error_rate_by_think_time=THINK_TIME_BINS.index(F.col("clock_delta")),
        error_rate_by_time_ratio=TIME_RATIO_BINS.index(F.col("time_ratio")),
        severity_by_time_ratio=SEVERITY_RATIO_BINS.index(F.col("time_ratio")),
    )
    return aggregate_counts(
        move_buckets.union(clock_buckets).filter(F.col("bucket").isNotNull()),
        "report",
        "bucket",
    )


def rating_report_with_games(gold: DataFrame, game_key: Sequence[str]) -> DataFrame:
    """Count the games, moves and errors in a gold table by time control and player rating."""
    dimensions = ("time_control_type", "breakpoint")
    per_game = aggregate_counts(
        tallies.with_rating_bin(tallies.with_counts(gold)), *dimensions, *game_key
    )
    counts = per_game.groupBy(*dimensions).agg(
        F.count("*").alias("games"), *tallies.count_aggregations()
    )
    return counts.select(
        "time_control_type",
        rating_category(),
        "games",
        *COUNT_COLUMNS,
        *tallies.error_rate(),
    ).drop("errors")


def time_control_mix(moves: DataFrame) -> DataFrame:
    """Return the number and percentage of silver rows in each time control."""
    counts = moves.groupBy("time_control").agg(F.count("*").alias("moves"))
    return counts.select(
        "time_control",
        time_control_type(F.col("time_control")).alias("time_control_type"),
        "moves",
        (100 * share_of_group("moves")).alias("percentage"),
    )


def elo_gap_histogram(moves: DataFrame) -> DataFrame:
    """Count silver rows by binned rating difference (White minus Black)."""
    bin_edge = RATING_GAP_BINS.breakpoint(F.col("white_elo") - F.col("black_elo"))
    return (
        moves.groupBy(bin_edge.alias("breakpoint"))
        .agg(F.count("*").alias("moves"))
        .select(
            RATING_GAP_BINS.category(F.col("breakpoint")).alias("category"),
            "breakpoint",
            "moves",
        )
        .orderBy("breakpoint")
    )


def _build_histogram(
    counts: DataFrame, value_col: str, bins: EqualWidthBins, metrics: list[Column]
) -> DataFrame:
    center = bins.center(F.col("bin")).alias("bin_center")
    return aggregate_counts_by_bin(counts, value_col, bins).select(
        "bin", center, "moves", *metrics
    )


def _rate_or_null(count: Column) -> Column:
    return F.when(count > 0, count / F.col("moves"))


def _judgement_rates_or_null(judgements: Sequence[str] = JUDGEMENTS) -> list[Column]:
    return [
        _rate_or_null(F.col(JUDGEMENT_COUNT_COLUMNS[name])).alias(
            f"{name.lower()}_rate"
        )
        for name in judgements
    ]
