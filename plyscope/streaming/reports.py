"""Streaming reports over silver. Every batch overwrites ``<output>/report``.

Each report is a streaming aggregation in complete mode, with one state row per report row. Its input is either batch
files or a table's change feed with a ``sign`` column (see :func:`~plyscope.sources.catalog.stream_delivered`).
"""

import json
from collections import Counter
from collections.abc import Callable
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plyscope.functions.bins import EqualWidthBins
from plyscope.functions.clocks import clock_delta
from plyscope.functions.labels import player_elo, time_control_type
from plyscope.functions.sharpness import total_chance
from plyscope.operators import tallies
from plyscope.operators.changes import with_sign
from plyscope.operators.moves import filter_time_controls, with_judgement
from plyscope.operators.reports import SHARPNESS_BINS, THINK_TIME_BINS
from plyscope.operators.tallies import COUNT_COLUMNS, aggregate_counts
from plyscope.schemas import get_game_key
from plyscope.sources.table import Table
from plyscope.streaming import feeds
from plyscope.streaming.keyed import (
    counted_moves,
    difference,
    latest_moves,
    reduced_by_task,
)

_COUNT_COLUMNS = dict.fromkeys(COUNT_COLUMNS, "bigint")
BIN_COUNTS = Table({"bin": "int"} | _COUNT_COLUMNS)
RATING_COUNTS = Table(
    {"time_control_type": "string", "category": "string"} | _COUNT_COLUMNS
)
HOURLY_PROGRESS = Table(
    {"hour_start": "timestamp_ntz"}
    | dict.fromkeys(["batch_files", "games", "moves", "max_offset"], "bigint")
)


def start_bin_counts(
    judged_moves: DataFrame,
    value_col: Column,
    bins: EqualWidthBins,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts each ``judgement`` per bin of ``value_col``. Empty bins are included in the report."""
    counts = aggregate_counts(
        _compute_signed_counts(judged_moves), bins.index(value_col).alias("bin")
    )
    return _start_report(
        counts,
        BIN_COUNTS,
        output,
        interval,
        partial(tallies.with_empty_bins, bins=bins),
    )


def start_sharpness_counts(
    moves: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts each judgement by sharpness."""
    sharpness = total_chance(F.col("winning_chance"), F.col("losing_chance"))
    return start_bin_counts(
        with_judgement(moves), sharpness, SHARPNESS_BINS, output, interval
    )


def start_think_time_counts(
    moves: DataFrame,
    output: str,
    interval: str | None = None,
    time_control: str = "BULLET",
) -> StreamingQuery:
    """Start a query that counts each judgement by seconds spent. A late move also corrects the move after it."""
    clock_columns = ["start_clock", "increment", "clock"]
    judged_moves = with_judgement(filter_time_controls(moves, time_control)).selectExpr(
        "*", "double(null) as start_clock"
    )
    timed_moves = counted_moves(
        judged_moves,
        ["turn", "fullmove_number", "judgement", *clock_columns],
        _diff_with_start_clocks,
    )
    return start_bin_counts(
        timed_moves,
        clock_delta(*map(F.col, clock_columns)),
        THINK_TIME_BINS,
        output,
        interval,
    )


def start_rating_counts(
    moves: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts each judgement by time control and rating. A rescored move replaces its earlier version.

    A change feed already includes retractions for replaced rows, so consuming one requires no per-game state.
    """
    label_columns = {
        "time_control_type": time_control_type(F.col("time_control")),
        "player_elo": player_elo(F.col("turn"), F.col("white_elo"), F.col("black_elo")),
    }
    labelled_moves = tallies.with_rating_bin(
        with_judgement(moves).withColumns(label_columns)
    ).select("*", tallies.rating_category())
    if "sign" not in moves.columns:
        labelled_moves = latest_moves(
            labelled_moves, ["time_control_type", "category", "judgement"], difference
        )
    counts = aggregate_counts(
        _compute_signed_counts(labelled_moves), "time_control_type", "category"
    )
    return _start_report(
        counts.filter(F.col("moves") > 0), RATING_COUNTS, output, interval
    )


def start_ingest_progress(
    moves: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains exact counts of the batch files, games and moves written per hour.

    A late row updates the hour it belongs to. A retracted move is subtracted from the hour in which it was retracted.
    """
    hour_start = F.window("written_at", "1 hour")["start"].alias("hour_start")
    written_moves = with_sign(moves).select(
        hour_start, "batch_file", *get_game_key(moves), F.col("sign").alias("moves")
    )

    def flag_distinct_keys(count_column: str, *key_columns: str) -> DataFrame:
        hourly_keys = written_moves.select("hour_start", *key_columns)
        return (
            reduced_by_task(hourly_keys, hourly_keys.columns)
            .dropDuplicates()
            .select("hour_start", F.lit(1).alias(count_column))
        )

    metric_dfs = (
        written_moves,
        flag_distinct_keys("batch_files", "batch_file"),
        flag_distinct_keys("games", *get_game_key(moves)),
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    sums = (F.sum(name).alias(name) for name in ("batch_files", "games", "moves"))
    hourly_totals = metrics.groupBy("hour_start").agg(
        *sums, F.max("game_offset").alias("max_offset")
    )
    return _start_report(hourly_totals, HOURLY_PROGRESS, output, interval)


def read_bin_counts(
    spark: SparkSession, output: str, bins: EqualWidthBins
) -> DataFrame:
    """Return the latest published counts, or zeros if no batch has been processed yet."""
    return tallies.with_empty_bins(
        BIN_COUNTS.read_or_empty(spark, f"{output}/report"), bins
    )


def _start_report(
    totals: DataFrame,
    table: Table,
    output: str,
    interval: str | None,
    finalize: Callable[[DataFrame], DataFrame] = lambda report: report.repartition(1),
) -> StreamingQuery:
    def write_report(report: DataFrame, _: int) -> None:
        table.overwrite(finalize(report), f"{output}/report")

    return feeds.start(totals, output, write_report, interval, "complete")


def _compute_signed_counts(judged_moves: DataFrame) -> DataFrame:
    counts = tallies.with_counts(with_sign(judged_moves))
    return counts.withColumns(
        {name: F.col(name) * F.col("sign") for name in COUNT_COLUMNS}
    )


def _diff_with_start_clocks(
    before: Counter[str], after: Counter[str]
) -> dict[str, int]:
    return difference(_with_start_clocks(before), _with_start_clocks(after))


def _with_start_clocks(move_counts: Counter[str]) -> Counter[str]:
    """Set each move's ``start_clock`` to the maximum clock at the same side's closest preceding move number."""

    def ply_key(entry: tuple[dict, int]) -> tuple[int, bool]:
        return entry[0]["fullmove_number"], entry[0]["turn"]

    timed_counts, last_clocks = Counter(), {}
    entries = sorted(
        ((json.loads(move), count) for move, count in move_counts.items() if count > 0),
        key=ply_key,
    )
    for (_, turn), (*versions,) in groupby(entries, ply_key):
        for move, count in versions:
            timed_counts[json.dumps(move | {"start_clock": last_clocks.get(turn)})] = (
                count
            )
        last_clocks[turn] = max(
            (move["clock"] for move, _ in versions if move.get("clock") is not None),
            default=None,
        )
    return timed_counts
