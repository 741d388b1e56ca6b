"""Single-pass approximate statistics over silver, for sizing jobs without shuffling the table."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyscope.operators.moves import with_labels

# 2**14 registers give a HyperLogLog sketch a standard error below 1%.
_HLL_PRECISION = 14

QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
QUANTILE_MEASURES = ("cp_score", "eval_delta", "player_elo", "clock")


def estimate_distinct_counts(moves: DataFrame) -> DataFrame:
    """Estimate distinct games and boards per time control. The ``ALL`` row merges the other rows' sketches."""
    sketches = (
        with_labels(moves)
        .groupBy("time_control_type")
        .agg(
            F.count("*").alias("moves"),
            F.hll_sketch_agg(
                F.xxhash64("game_id", "game_offset"), _HLL_PRECISION
            ).alias("games"),
            F.hll_sketch_agg(F.xxhash64("board_fen"), _HLL_PRECISION).alias("boards"),
        )
    )
    default_total_row = moves.sparkSession.range(0, 1, 1, 1).select(
        F.lit("ALL").alias("time_control_type"), F.lit(0).alias("moves")
    )
    return (
        sketches.withColumn(
            "time_control_type", F.explode(F.array("time_control_type", F.lit("ALL")))
        )
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("time_control_type")
        .agg(
            F.sum("moves").alias("moves"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in ("games", "boards")
            ),
        )
    )


def estimate_move_quantiles(moves: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the quartiles and p99 of scores, ratings and clocks per time control, within ``rank_error``."""
    probabilities = list(QUANTILES.values())
    accuracy = math.ceil(1 / rank_error)
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, accuracy
            ).alias("at"),
        )
        for name in QUANTILE_MEASURES
    )
    return (
        with_labels(moves)
        .groupBy("time_control_type")
        .agg(F.array(*summaries).alias("summaries"))
        .select("time_control_type", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns({name: F.col("at")[i] for i, name in enumerate(QUANTILES)})
        .drop("at")
    )


def find_frequent_boards(moves: DataFrame, support: float = 0.0005) -> DataFrame:
    """Return every board with a frequency of at least ``support``, and none with a frequency below half of that.

    Uses lossy counting. Each batch emits only boards whose local frequency exceeds ``support / 2``, so the long tail
    of one-off boards is never shuffled, and an estimate undercounts by at most ``support / 2`` of the total row count.
    """
    epsilon = support / 2

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(batch["board_fen"])
            frequent = counts.filter(
                pc.greater(counts.field("counts"), epsilon * batch.num_rows)
            )
            yield pa.record_batch(frequent.flatten(), names=["board_fen", "moves"])

    return (
        moves.select("board_fen")
        .mapInArrow(count_per_batch, "board_fen string, moves bigint")
        .groupBy("board_fen")
        .agg(F.sum("moves").alias("estimated_moves"))
        .filter(F.col("estimated_moves") >= epsilon * moves.agg(F.count("*")).scalar())
    )
