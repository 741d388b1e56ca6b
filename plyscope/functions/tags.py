"""Column expressions for parsing a PGN header, the leading ``[Name "value"]`` lines of a game."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match any blank lines, then the lines that start with a bracket. Possessive groups avoid a Java regex stack overflow.
_HEADER_PATTERN = r"\A(?:[ \t\r]*\n)*+(?:\[[^\n]*\n?)*+"

_TAG_LINE_PATTERN = r'(?md)^\[({name}) "(.*)"\][ \t\r]*$'


def header(pgn: Column) -> Column:
    """Extract the leading tag lines of a game. Later lines that start with a bracket are movetext and are excluded."""
    return F.regexp_extract(pgn, _HEADER_PATTERN, 0)


def extract_tag(header_text: Column, name: str, default: str | None = None) -> Column:
    """Return the raw value of a tag, or ``default`` if it is missing. For duplicate tags, use the last value."""
    values = F.regexp_extract_all(
        header_text, F.lit(_TAG_LINE_PATTERN.format(name=name)), 2
    )
    value = F.try_element_at(values, F.lit(-1))
    return value if default is None else F.coalesce(value, F.lit(default))


def extract_all_tags(header_text: Column) -> tuple[Column, Column]:
    """Return all tag names and values as two arrays in header order, skipping lines that are not valid tags."""
    pattern = F.lit(_TAG_LINE_PATTERN.format(name=r"\w+"))
    return F.regexp_extract_all(header_text, pattern, 1), F.regexp_extract_all(
        header_text, pattern, 2
    )


def game_id(site: Column) -> Column:
    """Extract the last path segment of the ``Site`` tag, where servers put the game ID."""
    return F.substring_index(site, "/", -1)


def result_code(text: Column) -> Column:
    """Encode a result as 1 if White won, -1 if Black won, and 0 for a draw, an unfinished game or any other value."""
    return F.when(text == "1-0", 1).when(text == "0-1", -1).otherwise(0).cast("bigint")


def whole_number(text: Column) -> Column:
    """Parse a rating or rating change. Stricter than a cast: anything but optionally signed digits returns null."""
    return F.when(text.rlike(r"\A[+-]?\d{1,18}\z"), text).cast("bigint")
