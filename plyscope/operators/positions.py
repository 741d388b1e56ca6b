"""Error statistics by piece placement and position sharpness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscope.functions.bins import is_finite
from plyscope.functions.boards import PIECE_PLANES, TENSOR_SIZE, expand_fen_ranks
from plyscope.functions.sharpness import MEASURES
from plyscope.operators.moves import with_judgement, with_sharpness


def compute_square_occupancy(moves: DataFrame) -> DataFrame:
    """Count how often each piece occupies each square after a move, and after an error.

    This equals the sum of the board tensors, without building them. Whole boards rarely repeat but their ranks do, so
    ranks are aggregated first and only the distinct ones are exploded into squares.
    """
    ranks = (
        with_judgement(moves)
        .select(
            "is_error", F.posexplode(F.split("board_fen", "/")).alias("row", "rank")
        )
        .groupBy("row", "rank")
        .agg(F.count("*").alias("moves"), F.count_if("is_error").alias("errors"))
    )
    squares = ranks.select(
        "*",
        F.posexplode(F.split(expand_fen_ranks(F.col("rank")), "")).alias(
            "file", "letter"
        ),
    )

    # Empty squares get an extra plane, so summing over the planes of any square gives the number of boards.
    plane = F.position("letter", F.lit(PIECE_PLANES + "1")) - 1
    index = F.col("tensor_index")
    zeros = moves.sparkSession.range(0, TENSOR_SIZE, 1, 1).select(
        F.col("id").cast("int"), F.lit(0), F.lit(0)
    )
    sums = (
        squares.select(
            (64 * plane + 8 * (7 - F.col("row")) + F.col("file")).alias("tensor_index"),
            "moves",
            "errors",
        )
        .union(zeros)
        .groupBy(index)
        .agg(F.sum("moves").alias("moves"), F.sum("errors").alias("errors"))
        .withColumn("boards", F.sum("moves").over(Window.partitionBy(index % 64)))
    )
    return sums.filter(index < TENSOR_SIZE).select(
        index,
        _char_at(PIECE_PLANES, index / 64).alias("piece"),
        F.concat(
            _char_at("abcdefgh", index % 8), _char_at("12345678", index % 64 / 8)
        ).alias("square"),
        "moves",
        "errors",
        F.try_divide("moves", "boards").alias("occupancy"),
        F.try_divide("errors", "moves").alias("error_rate"),
    )


def compare_sharpness_measures(moves: DataFrame) -> DataFrame:
    """Compare how well each sharpness measure separates errors from other moves, ignoring non-finite values."""

    def build_measure_stats(name: str) -> Column:
        value = F.when(is_finite(F.col(name)), F.col(name))
        on_errors = F.when(F.col("is_error"), value)
        on_others = F.when(~F.col("is_error"), value)
        # Point-biserial correlation: the difference between the group means, times stddev(flag) / stddev(value).
        flag_stddev = F.sqrt(
            F.count(on_errors).cast("double") * F.count(on_others)
        ) / F.count(value)
        correlation = F.try_divide(
            (F.avg(on_errors) - F.avg(on_others)) * flag_stddev, F.stddev_pop(value)
        )
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("moves"),
            F.avg(on_errors).alias("mean_on_errors"),
            F.avg(on_others).alias("mean_on_others"),
            F.when(F.min(value) < F.max(value), correlation).alias("correlation"),
        )

    summary = with_sharpness(with_judgement(moves)).agg(
        F.array(*map(build_measure_stats, MEASURES)).alias("measures")
    )
    return summary.select(F.inline("measures"))


def _char_at(text: str, position: Column) -> Column:
    return F.substr(F.lit(text), position.cast("int") + 1, F.lit(1))
