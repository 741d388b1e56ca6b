"""Join engine scores to positions and build silver rows from scored games.

Position keys are heavily skewed: the starting position occurs in every game and common openings in many. The score
joins therefore count positions first and salt the hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscope import schemas
from plyscope.functions import boards, labels, scores
from plyscope.operators.games import METADATA_COLUMNS, with_move_attributes
from plyscope.operators.skew import (
    best_rows,
    can_broadcast,
    adaptive_salted_join,
    prefilter_by_keys,
)
from plyscope.operators.validation import (
    MISSING_SCORE,
    OK,
    explode_positions,
    with_last_move,
)
from plyscope.schemas import GAME_KEY

CHANCE_COLUMNS = ("winning_chance", "drawing_chance", "losing_chance")

# Approximate per-task limit on the positions in a hash join's build side.
_MAX_HASH_JOIN_POSITIONS = 1_000_000


def is_score_table(known: DataFrame) -> bool:
    """Return whether ``known`` is a score table (silver score columns) rather than the raw engine log."""
    return "cp_score" in known.columns


def get_successful_searches(engine_log: DataFrame) -> DataFrame:
    """Filter the engine log to successful searches and convert their scores to the silver format."""
    mate = F.col("mate")
    score_columns = {
        "cp_score": scores.white_cp(
            F.col("cp"), mate, boards.is_white_to_move(F.col("position_key"))
        ),
        "mate_in": scores.mate_distance(mate),
    }
    chances = scores.wdl_chances(F.col("wins"), F.col("draws"), F.col("losses"))
    return (
        engine_log.filter(_search_succeeded())
        .withColumns(score_columns | chances)
        .select(*schemas.POSITION_SCORES)
    )


def select_best_scores(known: DataFrame) -> DataFrame:
    """Deduplicate the engine log to the deepest successful search per position, breaking ties by the latest.

    A score table is already deduplicated and is returned unchanged.
    """
    if is_score_table(known):
        return known
    return best_rows(
        get_successful_searches(known), ["position_key"], schemas.SEARCH_PRECEDENCE
    )


def get_score_upserts(incoming: DataFrame, score_table: DataFrame) -> DataFrame:
    """Return the :func:`select_best_scores` rows to upsert. ``replaces`` is true for updates and false for inserts.

    Incoming keys are shuffled to match the table's bucketing, so only the matching table rows are shuffled.
    """
    precedence = F.struct(*schemas.SEARCH_PRECEDENCE)
    # Unlike an outer join, a semi join is pushed down to each of the table's directories.
    matched = score_table.join(
        incoming.select("position_key").hint("merge"), "position_key", "left_semi"
    )
    existing = matched.select("position_key", precedence.alias("held"))
    joined = incoming.join(existing, "position_key", "left").withColumn(
        "replaces", F.isnotnull("held")
    )
    return joined.filter(~F.col("replaces") | (precedence > F.col("held"))).drop("held")


def get_scored_positions(known: DataFrame) -> DataFrame:
    """Return the distinct ``position_key`` values that have a score in the engine log or a score table."""
    return (
        (known if is_score_table(known) else known.filter(_search_succeeded()))
        .select("position_key")
        .distinct()
    )


def get_unscored_positions(positions: DataFrame, engine_log: DataFrame) -> DataFrame:
    """Build the engine's work queue: positions with no successful search, and how often they occur in games."""
    searches = engine_log.groupBy("position_key").agg(
        F.max(_search_succeeded()).alias("scored"), F.count("*").alias("searches")
    )
    unscored = _join_on_position(positions, searches).filter(
        ~F.col("scored").eqNullSafe(True)
    )
    return unscored.groupBy("position_key").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct(*GAME_KEY).alias("games"),
        F.coalesce(F.max("searches"), F.lit(0)).alias("failed_searches"),
    )


def compute_depth_agreement(engine_log: DataFrame) -> DataFrame:
    """For each pair of search depths, compare the winning chances of the positions searched at both.

    Uses the latest successful search per position and depth. Differences are classified with the move judgement
    thresholds, so ``unstable_share`` is how often a change of depth alone would be classified as an error.
    """
    chance = scores.win_chance(F.max_by("cp_score", "score_id")).alias("chance")
    per_depth = (
        get_successful_searches(engine_log)
        .groupBy("position_key", F.col("search_depth").alias("depth"))
        .agg(chance)
    )
    per_position = per_depth.groupBy("position_key").agg(
        F.collect_list(F.struct("depth", "chance")).alias("ladder")
    )
    pairs = per_position.withColumn("shallow", F.explode("ladder")).withColumn(
        "deep", F.explode("ladder")
    )
    gap = F.abs(F.col("deep.chance") - F.col("shallow.chance"))
    gap_counts = (
        F.count_if(scores.judgement(gap) == name).alias(f"{name.lower()}_gaps")
        for name in labels.JUDGEMENTS
    )
    return (
        pairs.filter("shallow.depth < deep.depth")
        .groupBy(
            F.col("shallow.depth").alias("shallow_depth"),
            F.col("deep.depth").alias("deep_depth"),
        )
        .agg(
            F.count("*").alias("positions"),
            F.avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
            *gap_counts,
        )
        .withColumn(
            "unstable_share",
            F.expr("(inaccuracy_gaps + mistake_gaps + blunder_gaps) / positions"),
        )
    )


def score_moves(positions: DataFrame, position_scores: DataFrame) -> DataFrame:
    """Return one row per move for games in which every position has a score.

    Each move gets the score of the position after it, the chances of the position before it, and the score change in
    ``eval_delta``. A game with any missing score is dropped entirely, as an unscored move would look error-free.
    """
    ply_window = Window.partitionBy(*GAME_KEY).orderBy("ply")
    game_window = ply_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {name: F.lag(name).over(ply_window) for name in CHANCE_COLUMNS} | {
        "eval_delta": F.col("cp_score") - F.lag("cp_score").over(ply_window),
        "has_gap": F.max(F.col("cp_score").isNull()).over(game_window),
    }
    scored = _join_on_position(positions, position_scores).withColumns(window_columns)
    return scored.filter(~F.col("has_gap") & F.col("eval_delta").isNotNull()).drop(
        "has_gap"
    )


def build_silver_rows(checked: DataFrame, position_scores: DataFrame) -> DataFrame:
    """Return ``archive_id``, the silver columns, ``score_id`` and ``search_depth`` for every move of accepted games.

    ``checked`` comes from :func:`~plyscope.operators.validation.build_validated_games` and is read twice, so
    materialize it first. Game-level columns are joined last to keep them out of both shuffles of the moves.
    """
    positions = with_last_move(explode_positions(checked)).select(
        *GAME_KEY, "ply", "position_key", "move", "clock"
    )
    moves = score_moves(positions, position_scores)
    enriched = moves.join(
        checked.select(*GAME_KEY, *METADATA_COLUMNS), list(GAME_KEY), "left"
    )
    return to_silver_schema(enriched, "score_id", "search_depth")


def to_silver_schema(moves: DataFrame, *keep: str) -> DataFrame:
    """Add the columns derived from ``ply``, ``move`` and ``position_key``, then project to the silver schema."""
    enriched = with_move_attributes(moves).withColumn(
        "board_fen", boards.piece_placement(F.col("position_key"))
    )
    return enriched.select("archive_id", *schemas.SILVER, *keep)


def count_positions(checked: DataFrame) -> int:
    """Count the positions, including repeats, in materialized validated games."""
    return checked.agg(F.sum(F.array_size("moves") + 1)).first()[0] or 0


def scores_in_reach(
    checked: DataFrame, known: DataFrame, positions: int | None = None
) -> DataFrame:
    """Prefilter the engine log or a score table to the positions in ``checked``, without shuffling the scores.

    ``checked`` should be materialized. ``positions`` is its position count, computed if omitted. A small key set is
    broadcast. A large one is shuffled to match the score table's bucketing, with the table as the streamed side. The
    engine log is not bucketed, so in that case it is returned unfiltered.
    """
    positions = count_positions(checked) if positions is None else positions
    position_keys = explode_positions(checked).select("position_key")
    if can_broadcast(positions):
        return prefilter_by_keys(known, position_keys, ["position_key"], positions)
    if not is_score_table(known):
        return known
    # If the positions were partitioned by the join key alone, Spark might shuffle the scores to match them instead.
    distinct_keys = position_keys.withColumn(
        "hash", F.xxhash64("position_key")
    ).distinct()
    num_partitions = int(checked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strategy = (
        "shuffle_hash"
        if positions
        <= _MAX_HASH_JOIN_POSITIONS * min(num_partitions, len(known.inputFiles()))
        else "merge"
    )
    return known.join(distinct_keys.hint(strategy), "position_key", "left_semi")


def rejected_games(checked: DataFrame, known: DataFrame) -> DataFrame:
    """Return the games that ingestion rejects, with their text, final ``status`` and ``bad_ply``."""
    positions = explode_positions(checked).select(*GAME_KEY, "ply", "position_key")
    unscored = _join_on_position(positions, get_scored_positions(known), "left_anti")
    first_unscored = unscored.groupBy(*GAME_KEY).agg(F.min("ply").alias("first_gap"))
    rejected = checked.join(first_unscored, list(GAME_KEY), "left").filter(
        (F.col("status") != OK) | F.col("first_gap").isNotNull()
    )
    return _to_rejected_schema(
        rejected.withColumn("bad_ply", F.coalesce("first_gap", "bad_ply"))
    )


def find_unwritten_games(checked: DataFrame, silver: DataFrame) -> DataFrame:
    """Find rejected games by anti-joining to written silver, avoiding a second scan of the scores.

    Unlike in :func:`rejected_games`, ``bad_ply`` stays null for a missing score.
    """
    return _to_rejected_schema(
        checked.join(silver.select(*GAME_KEY).distinct(), list(GAME_KEY), "left_anti")
    )


def _join_on_position(
    positions: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    return adaptive_salted_join(
        positions, lookup_df, "position_key", how, by=F.xxhash64(*GAME_KEY)
    )


def _to_rejected_schema(games: DataFrame) -> DataFrame:
    return games.replace(OK, MISSING_SCORE, ["status"]).select(*schemas.REJECTED_GAMES)


def _search_succeeded() -> Column:
    return F.col("cp").isNotNull() | F.col("mate").isNotNull()
