"""Time control parsing and clock usage metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyscope.functions.labels import TIME_CONTROLS

# A game's expected duration is its base time plus this many increments.
EXPECTED_MOVES = 40

# Maximum expected duration of each time control category, in seconds. Anything longer is STANDARD.
BULLET_MAX_SECONDS = 179
BLITZ_MAX_SECONDS = 479
RAPID_MAX_SECONDS = 1499

# Match "time+increment", or fall back to the first two digit sequences in free text without a plus sign ("G/25 d5").
_TIME_CONTROL_PLUS_PATTERN = r"\A\s*(-?\d{1,15})\s*\+\s*([+-]?\d{1,15})\s*\z"
_TIME_CONTROL_FALLBACK_PATTERN = r"\A\D*+(\d{1,15}+)(?:\D++(\d{1,15}+)(?!\d)|\D*+\z)"


def parse_time_control(text: Column) -> tuple[Column, Column]:
    """Parse a ``TimeControl`` tag into base time and increment. The base time is null if the tag has none."""

    def extract_number(group: int) -> Column:
        plus_match, fallback_match = (
            F.regexp_extract(text, pattern, group)
            for pattern in (_TIME_CONTROL_PLUS_PATTERN, _TIME_CONTROL_FALLBACK_PATTERN)
        )
        return F.nullif(
            F.when(text.contains("+"), plus_match).otherwise(fallback_match), F.lit("")
        ).cast("bigint")

    return extract_number(1), F.coalesce(extract_number(2), F.lit(0))


def classify_time_control(base_time: Column, increment: Column) -> Column:
    """Return the ``time_control`` code for a base time and increment; UNLIMITED if the base time is null."""
    expected_seconds = base_time + EXPECTED_MOVES * increment
    get_code = TIME_CONTROLS.index
    return (
        F.when(expected_seconds.isNull(), get_code("UNLIMITED"))
        .when(expected_seconds <= BULLET_MAX_SECONDS, get_code("BULLET"))
        .when(expected_seconds <= BLITZ_MAX_SECONDS, get_code("BLITZ"))
        .when(expected_seconds <= RAPID_MAX_SECONDS, get_code("RAPID"))
        .otherwise(get_code("STANDARD"))
        .cast("bigint")
    )


def clock_delta(start_clock: Column, increment: Column, clock: Column) -> Column:
    """Return the seconds spent on a move; negative if the opponent granted time, null if a clock is missing."""
    return start_clock + increment - clock


def time_ratio(start_clock: Column, increment: Column, clock: Column) -> Column:
    """Return the fraction of the available time spent on a move, or 0 if a clock is missing.

    If no time was available, the ratio is NaN or a signed infinity, which distinguishes such moves from instant ones.
    """
    available = start_clock + increment
    spent = available - clock
    return F.coalesce(
        F.when(available == 0, spent * math.inf).otherwise(spent / available),
        F.lit(0.0),
    )


def utc_now() -> Column:
    """Return the query's current time as a timezone-naive UTC timestamp, matching all stored timestamps."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
