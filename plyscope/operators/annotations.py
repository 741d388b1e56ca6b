"""Score and classify moves from the ``[%eval ...]`` annotations in their games, for users without an engine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.functions import labels, movetext, scores
from plyscope.operators import tallies
from plyscope.operators.games import explode_plies, with_main_line, with_tags
from plyscope.operators.moves import with_judgement
from plyscope.operators.reports import share_of_group
from plyscope.operators.scoring import to_silver_schema, score_moves
from plyscope.operators.validation import (
    VALIDATED_COLUMNS,
    OK,
    explode_positions,
    with_validation_status,
    with_last_move,
    with_positions,
)
from plyscope.schemas import GAME_KEY


def with_evaluations(games: DataFrame) -> DataFrame:
    """Add the main line, its ``evaluations`` and ``set_aside`` (the rejection reason, if any) to deduplicated games.

    A move without an evaluation would be treated as error-free, so the whole game is rejected. A mating move needs
    no evaluation and is assigned ``#0``.
    """
    evaluations = F.zip_with(
        "moves",
        "notes",
        lambda move, note: F.when(move.endswith("#"), "#0").otherwise(
            movetext.extract_evaluation(note)
        ),
    )
    rejection_reason = (
        F.when(F.col("moves").isNull(), "malformed")
        .when(F.array_size("moves") == 0, "no_moves")
        .when(F.array_contains("evaluations", ""), "missing_annotation")
    )
    return (
        with_main_line(games)
        .withColumn("evaluations", evaluations)
        .withColumn("set_aside", rejection_reason)
    )


def explode_annotated_moves(evaluated_games: DataFrame) -> DataFrame:
    """Explode games accepted by :func:`with_evaluations` into one scored, classified row per move. Does not shuffle."""
    plies = explode_plies(evaluated_games, _usable_moves(), "move", F.col("first_ply"))
    return _with_annotated_scores(plies, F.col("index"))


def validate_annotated_games(games: DataFrame) -> DataFrame:
    """Validate deduplicated games for ingestion without an engine. ``missing_annotation`` replaces ``missing_score``."""
    status = F.coalesce(F.when(F.col("status") == OK, F.col("set_aside")), "status")
    return (
        with_validation_status(with_evaluations(games))
        .withColumn("status", status)
        .select(*VALIDATED_COLUMNS, "evaluations")
    )


def build_annotated_silver(validated_games: DataFrame) -> DataFrame:
    """Build silver rows for the accepted games. Annotations have no win/draw/loss probabilities, so sharpness is 0."""
    positions = with_last_move(explode_positions(validated_games)).filter(
        F.col("index") > 0
    )
    default_chances = scores.wdl_chances(*[F.lit(None)] * 3)
    return to_silver_schema(
        _with_annotated_scores(positions, F.col("index") - 1).withColumns(
            default_chances
        )
    )


def build_player_profiles(games: DataFrame) -> DataFrame:
    """Aggregate each player's game, move and error counts over their annotated games, across both colours."""
    moves = explode_annotated_moves(
        with_evaluations(with_tags(games, "white", "black"))
    )
    player = (
        F.when(labels.is_white_ply(F.col("ply")), F.col("white"))
        .otherwise(F.col("black"))
        .alias("player")
    )
    # Count each game on the player's first move, and only once if both sides have the same name.
    is_first_move = (F.col("index") == 0) | (
        (F.col("index") == 1) & (F.col("white") != F.col("black"))
    )
    profiles = (
        tallies.with_counts(moves)
        .groupBy(player)
        .agg(F.count_if(is_first_move).alias("games"), *tallies.count_aggregations())
    )
    return profiles.withColumn("error_rate", tallies.rate(tallies.errors()))


def compute_engine_agreement(games: DataFrame, position_scores: DataFrame) -> DataFrame:
    """Count moves by annotation judgement and engine judgement, where ``None`` means no error.

    Covers games that are fully annotated, playable and fully scored. Only annotated games are replayed.
    """
    replayed = with_positions(
        with_evaluations(games).withColumn("moves", _usable_moves())
    )
    positions = _with_annotated_scores(
        explode_positions(replayed), F.col("index") - 1
    ).select(
        *GAME_KEY,
        "ply",
        "position_key",
        F.col("judgement").alias("annotation_judgement")
    )
    return (
        with_judgement(score_moves(positions, position_scores))
        .groupBy("annotation_judgement", F.col("judgement").alias("engine_judgement"))
        .agg(F.count("*").alias("moves"))
        .fillna("None")
        .withColumn("share", share_of_group("moves"))
    )


def _usable_moves() -> Column:
    return F.when(F.col("set_aside").isNull(), F.col("moves"))


def _with_annotated_scores(plies: DataFrame, move_index: Column) -> DataFrame:
    """Add scores and judgements. The start position has no annotation, so the first move is compared against 0."""

    def to_white_cp(evaluation: Column, white_moved: Column) -> Column:
        return scores.white_cp(
            movetext.parse_evaluation_cp(evaluation),
            movetext.parse_evaluation_mate(evaluation),
            ~white_moved,
        )

    eval_after = F.col("_after")
    eval_before = F.col("_before")
    white_moved = labels.is_white_ply(F.col("ply"))
    scored = (
        plies.withColumns(
            {
                "_after": F.get("evaluations", move_index),
                "_before": F.get("evaluations", move_index - 1),
            }
        )
        .withColumns(
            {
                "cp_score": to_white_cp(eval_after, white_moved),
                "mate_in": scores.mate_distance(
                    movetext.parse_evaluation_mate(eval_after)
                ),
            }
        )
        .withColumn(
            "eval_delta",
            F.col("cp_score")
            - F.coalesce(to_white_cp(eval_before, ~white_moved), F.lit(0)),
        )
    )
    return with_judgement(scored).drop("_after", "_before")
