"""PGN movetext parsing: the main line, and the clock and evaluation annotations in comments.

Each function scans the text in the JVM. To avoid repeated scans, put a result in its own column before reusing it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyscope.functions.tags import header

# A move in standard algebraic notation.
SAN_PATTERN = r"(?:O-O(?:-O)?|[NBRQK][a-h]?[1-8]?x?[a-h][1-8]|(?:[a-h]x)?[a-h][1-8](?:=[NBRQ])?)[+#]?"

# Text allowed between moves: whitespace, annotation symbols, comments, move numbers, NAGs and results.
_NON_MOVE_PATTERN = r"[\s?!*]*+(?:(?:\{[^}]*\}|\d+\.+|\$\d+|1-0|0-1|1/2-1/2)[\s?!*]*)*+"

# An unmatched brace is captured as a token, so it fails SAN validation.
_NEXT_TOKEN_PATTERN = r"\G" + _NON_MOVE_PATTERN + r"([^\s{}$?!]+|\S)"

# A parenthesis or unmatched closing brace outside comments, plus the text up to the next one.
_VARIATION_SEGMENT_PATTERN = r"[()}](?:[^(){}]+|\{[^}]*\}?)*+"

_COMMENT_PATTERN = r"(\{[^}]*\}?)|;[^\n]*"
_CLOCK_PATTERN = r"\[%clk\s*(\d+:\d+:\d+(?:\.\d+)?)\]"
_EVALUATION_PATTERN = (
    r"\[%eval\s*(#[+-]?0*[1-9]\d*|[+-]?(?:\d+(?:\.\d*)?|\.\d+))(?:,\d+)?\]"
)


def extract_movetext(pgn: Column) -> Column:
    """Extract the text after the PGN tags, stripping semicolon (rest-of-line) comments."""
    text = F.substr(
        F.make_valid_utf8(pgn).cast("binary"), F.octet_length(header(pgn)) + 1
    ).cast("string")
    return F.when(
        pgn.contains(";"), F.regexp_replace(text, _COMMENT_PATTERN, "$1")
    ).otherwise(text)


def extract_main_line(text: Column) -> Column:
    """Strip variations at any nesting depth from the movetext; null if their parentheses are unbalanced."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        opens_variation = segment.startswith("(")
        closes_variation = segment.startswith(")") & (acc["depth"] > 0)
        depth = F.when(opens_variation, acc["depth"] + 1).when(
            closes_variation, acc["depth"] - 1
        )
        appended_text = F.concat_ws(" ", acc["text"], F.substr(segment, F.lit(2)))
        return F.struct(
            depth.alias("depth"),
            F.when(depth == 0, appended_text).otherwise(acc["text"]).alias("text"),
        )

    # Prepend ")" and start at depth 1 so that the leading text is handled like any other segment.
    segments = F.regexp_extract_all(
        F.concat(F.lit(")"), text), F.lit(_VARIATION_SEGMENT_PATTERN), 0
    )
    initial_state = F.struct(F.lit(1).alias("depth"), F.lit("").alias("text"))
    main_line = F.aggregate(
        segments,
        initial_state,
        merge_segment,
        lambda acc: F.when(acc["depth"] == 0, acc["text"]),
    )
    return F.when(text.contains("("), main_line).otherwise(text)


def words(main_line: Column) -> Column:
    """Split a main line into move tokens, without validating them as SAN."""
    return F.regexp_extract_all(main_line, F.lit(_NEXT_TOKEN_PATTERN), 1)


def notes(main_line: Column) -> Column:
    """Extract the text between each token from :func:`words` and the next, which contains that move's comments."""
    return F.regexp_extract_all(
        main_line, F.lit(f"{_NEXT_TOKEN_PATTERN}({_NON_MOVE_PATTERN})"), 2
    )


def all_valid_san(moves: Column) -> Column:
    """Check whether every token in the array is a move in standard algebraic notation."""
    return F.array_join(moves, " ").rlike(rf"\A(?:{SAN_PATTERN}(?: |\z))*+\z")


def piece_moved(move: Column) -> Column:
    """Return the code of the moved piece: the promoted piece for a promotion, the king for castling."""
    piece_letter = F.substring(F.substring_index(move, "=", -1), 1, 1)
    return (
        F.when(move.startswith("O"), 6)
        .otherwise(F.position(piece_letter, F.lit("NBRQK")) + 1)
        .cast("bigint")
    )


def gives_check(move: Column) -> Column:
    """Return whether the move is marked as check or mate."""
    return move.endswith("+") | move.endswith("#")


def clock_reading(note: Column) -> Column:
    """Extract ``h:mm:ss`` from the first ``[%clk ...]`` in a move's comments; empty if there is none."""
    return F.regexp_extract(note, _CLOCK_PATTERN, 1)


def clock_seconds(reading: Column) -> Column:
    """Convert a :func:`clock_reading` to seconds, keeping any fractional part; null if it is empty."""
    hours = F.substring_index(reading, ":", 1).try_cast("int")
    minutes = F.substring_index(F.substring_index(reading, ":", 2), ":", -1).try_cast(
        "int"
    )
    return F.when(
        reading != "",
        3600.0 * hours
        + 60.0 * minutes
        + F.substring_index(reading, ":", -1).cast("double"),
    )


def extract_evaluation(note: Column) -> Column:
    """Extract the first ``[%eval ...]`` value in a move's comments, such as ``-0.29`` or ``#2``; empty if none."""
    return F.regexp_extract(note, _EVALUATION_PATTERN, 1)


def parse_evaluation_cp(evaluation: Column) -> Column:
    """Convert an :func:`extract_evaluation` value from pawns to centipawns.

    Uses decimal arithmetic because 0.29 * 100 is slightly below 29 in double precision.
    """
    pawns = F.when(
        (evaluation != "") & ~evaluation.startswith("#"), evaluation
    ).try_cast("decimal(18,2)")
    return (pawns * 100).cast("bigint")


def parse_evaluation_mate(evaluation: Column) -> Column:
    """Parse the signed distance to mate from an :func:`extract_evaluation` value; null if it is not a mate score."""
    return F.when(evaluation.startswith("#"), F.substr(evaluation, F.lit(2))).try_cast(
        "int"
    )
