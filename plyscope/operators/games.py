"""Parse PGN text into tags, metadata and moves.

The operators take ``(archive_id, game_offset, pgn)`` rows. Those that need only the header extract it first and
deduplicate games themselves; those that read movetext expect the output of :func:`deduplicate_games`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.functions import boards, clocks, labels, movetext, tags
from plyscope.operators.skew import adaptive_salted_join
from plyscope.schemas import GAME_KEY

# Integer silver columns, mapped to their source tags.
RATING_TAGS = {
    "white_elo": "WhiteElo",
    "black_elo": "BlackElo",
    "white_rating_diff": "WhiteRatingDiff",
    "black_rating_diff": "BlackRatingDiff",
}

# Columns extracted from the header, mapped to (tag name, default if the tag is missing).
TAG_COLUMNS = {
    "event": ("Event", "?"),
    "site": ("Site", "?"),
    "white": ("White", "?"),
    "black": ("Black", "?"),
    "result_text": ("Result", "*"),
    "eco": ("ECO", ""),
    "termination": ("Termination", ""),
    "time_control_text": ("TimeControl", ""),
    "fen": ("FEN", None),
} | {column: (name, "0") for column, name in RATING_TAGS.items()}

METADATA_COLUMNS = (
    "game_id",
    "site",
    *RATING_TAGS,
    "eco",
    "time_control",
    "game_time",
    "increment",
    "result",
    "termination",
)

# Two games are duplicates if their moves and all of these tags match.
IDENTIFYING_TAGS = ("Event", "Site", "Date", "Round", "White", "Black", "Result", "FEN")


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per game key."""
    return games.dropDuplicates(list(GAME_KEY))


def with_tags(games: DataFrame, *columns: str) -> DataFrame:
    """Add the given ``TAG_COLUMNS`` as strings."""
    values = {
        column: tags.extract_tag(F.col("_header"), *TAG_COLUMNS[column])
        for column in columns
    }
    return (
        games.withColumn("_header", tags.header(F.col("pgn")))
        .withColumns(values)
        .drop("_header")
    )


def select_game_tags(games: DataFrame, *columns: str) -> DataFrame:
    """Return the key and the given ``TAG_COLUMNS`` of each distinct game, without shuffling the PGN text."""
    return with_tags(games, *columns).select(*GAME_KEY, *columns).distinct()


def explode_game_tags(games: DataFrame) -> DataFrame:
    """Return one row per distinct game and tag. If a tag name is repeated, keep its last value."""
    names, values = tags.extract_all_tags(tags.header(F.col("pgn")))
    tag_arrays = deduplicate_games(
        games.select(*GAME_KEY, names.alias("names"), values.alias("values"))
    )
    exploded = tag_arrays.withColumn("names", F.reverse("names")).select(
        "*", F.posexplode_outer("names").alias("back", "tag_name")
    )
    last_occurrences = exploded.filter(
        F.array_position("names", F.col("tag_name")) == F.col("back") + 1
    )
    return last_occurrences.select(
        *GAME_KEY,
        "tag_name",
        F.element_at("values", -1 - F.col("back")).alias("tag_value"),
    )


def with_time_control(df: DataFrame) -> DataFrame:
    """Add ``time_control``, ``game_time`` and ``increment`` from ``time_control_text``."""
    game_time, increment = clocks.parse_time_control(F.col("time_control_text"))
    return df.withColumns({"game_time": game_time, "increment": increment}).withColumns(
        {
            "time_control": clocks.classify_time_control(
                F.col("game_time"), F.col("increment")
            ),
            "game_time": F.coalesce("game_time", F.lit(0)),
        }
    )


def with_metadata(games: DataFrame) -> DataFrame:
    """Add the game-level silver columns. A rating is 0 if its tag is missing and null if it is not a number."""
    tagged = with_tags(
        games,
        "site",
        "eco",
        "termination",
        "result_text",
        "time_control_text",
        *RATING_TAGS,
    )
    ratings = {column: tags.whole_number(F.col(column)) for column in RATING_TAGS}
    codes = {
        "game_id": tags.game_id(F.col("site")),
        "result": tags.result_code(F.col("result_text")),
    }
    return (
        with_time_control(tagged)
        .withColumns(ratings | codes)
        .drop("result_text", "time_control_text")
    )


def extract_game_metadata(games: DataFrame) -> DataFrame:
    """Return the key and the game-level silver columns of each distinct game."""
    headers = games.select(*GAME_KEY, tags.header(F.col("pgn")).alias("pgn")).distinct()
    return with_metadata(headers).select(*GAME_KEY, *METADATA_COLUMNS)


def with_main_line(games: DataFrame) -> DataFrame:
    """Add ``fen``, ``first_ply``, the array of main-line ``moves``, and the annotations after each move (``notes``).

    ``moves`` is null unless the game is well-formed: brackets are balanced, any FEN tag is valid and every move is SAN.
    """
    line, moves = F.col("_line"), F.col("moves")
    return (
        with_tags(games, "fen")
        .withColumn("_line", movetext.extract_movetext(F.col("pgn")))
        .withColumns(
            {
                "_line": movetext.extract_main_line(line),
                "first_ply": boards.first_ply(F.col("fen")),
            }
        )
        .withColumns({"moves": movetext.words(line), "notes": movetext.notes(line)})
        .withColumn(
            "moves",
            F.when(
                F.col("first_ply").isNotNull() & movetext.all_valid_san(moves), moves
            ),
        )
        .drop("_line")
    )


def explode_plies(
    games: DataFrame, values: Column, name: str, first_ply: Column
) -> DataFrame:
    """Explode a per-game array into one row per element, adding it as ``name`` with its 0-based ``index`` and ``ply``.

    An inner explode would make Spark push a non-empty filter down to the scan, parsing each game a second time.
    """
    exploded = games.select("*", F.posexplode_outer(values).alias("index", name))
    return exploded.filter(F.col("index").isNotNull()).withColumn(
        "ply", first_ply + F.col("index")
    )


def with_move_attributes(plies: DataFrame) -> DataFrame:
    """Add the silver columns derived from ``ply`` and ``move``."""
    ply, move = F.col("ply"), F.col("move")
    return plies.withColumns(
        {
            "turn": labels.is_white_ply(ply),
            "fullmove_number": labels.ply_to_fullmove_number(ply),
            "piece_moved": movetext.piece_moved(move),
            "is_check": movetext.gives_check(move),
        }
    )


def explode_mainline_moves(games: DataFrame) -> DataFrame:
    """Return one row per main-line move of each well-formed game. Move legality is not checked."""
    plies = explode_plies(
        with_main_line(games), F.col("moves"), "move", F.col("first_ply")
    )
    return with_move_attributes(plies).select(
        *GAME_KEY, "ply", "turn", "fullmove_number", "move", "piece_moved", "is_check"
    )


def extract_move_clocks(games: DataFrame) -> DataFrame:
    """Return the mover's remaining seconds after each main-line move of each well-formed game; null if not recorded."""
    annotations = F.when(F.col("moves").isNotNull(), F.col("notes"))
    plies = explode_plies(
        with_main_line(games), annotations, "note", F.col("first_ply")
    )
    readings = plies.withColumn("reading", movetext.clock_reading(F.col("note")))
    return readings.select(
        *GAME_KEY, "ply", movetext.clock_seconds(F.col("reading")).alias("clock")
    )


def summarise_games(games: DataFrame) -> DataFrame:
    """Return the event, players, result and half-move count of each game. The count is null for malformed games."""
    columns = ("event", "white", "black", "result_text")
    parsed = with_main_line(with_tags(games, *columns))
    return parsed.select(
        *GAME_KEY, *columns, F.array_size("moves").cast("bigint").alias("moves")
    )


def fingerprint_games(games: DataFrame) -> DataFrame:
    """Return each row's number of ``moves`` and ``identity``, a SHA-256 of its main line and ``IDENTIFYING_TAGS``."""
    parsed = with_main_line(games).withColumn("header", tags.header(F.col("pgn")))
    tag_values = (
        tags.extract_tag(F.col("header"), name).alias(name) for name in IDENTIFYING_TAGS
    )
    hash_input = F.to_json(F.struct("moves", *tag_values))
    move_count = F.array_size("moves").cast("bigint").alias("moves")
    return parsed.select(
        *GAME_KEY, move_count, F.unhex(F.sha2(hash_input, 256)).alias("identity")
    )


def find_duplicate_games(fingerprints: DataFrame) -> DataFrame:
    """Find non-empty duplicate games in stored :func:`fingerprint_games` output, with the key of their first copy."""
    non_empty = deduplicate_games(fingerprints.filter("moves > 0"))
    groups = non_empty.groupBy("identity").agg(
        F.count("*").alias("copies"), F.min(F.struct(*GAME_KEY)).alias("first")
    )
    first_key_columns = (
        F.col("first")[name].alias(f"first_{name}") for name in GAME_KEY
    )
    duplicates = adaptive_salted_join(
        non_empty,
        groups.filter("copies > 1"),
        "identity",
        "inner",
        by=F.xxhash64(*GAME_KEY),
    )
    return duplicates.select(*GAME_KEY, "copies", *first_key_columns, "moves")


def count_games_by_event(games: DataFrame) -> DataFrame:
    """Count the distinct games and archives for each event."""
    per_archive = (
        select_game_tags(games, "event").groupBy("event", "archive_id").count()
    )
    return per_archive.groupBy("event").agg(
        F.sum("count").alias("games"), F.count("*").alias("archives")
    )


def count_games_by_result(games: DataFrame) -> DataFrame:
    """Return the count and share of distinct games for each ``Result`` tag."""
    counts = (
        select_game_tags(games, "result_text")
        .groupBy("result_text")
        .agg(F.count("*").alias("games"))
    )
    total = games.agg(F.count_distinct(*GAME_KEY)).scalar()
    result = tags.result_code(F.col("result_text")).alias("result")
    return counts.select(
        "result_text", result, "games", (F.col("games") / total).alias("share")
    )


def classify_time_controls(games: DataFrame) -> DataFrame:
    """Return each distinct ``TimeControl`` tag with its game count, classification and parsed fields."""
    counts = (
        select_game_tags(games, "time_control_text")
        .groupBy("time_control_text")
        .agg(F.count("*").alias("games"))
    )
    return with_time_control(counts).select(
        F.col("time_control_text").alias("tag_value"),
        "games",
        "time_control",
        labels.time_control_type(F.col("time_control")).alias("time_control_type"),
        "game_time",
        "increment",
    )
