"""A learned index that maps the rank of a token boundary to its offset in the text.

A token is a word with its leading whitespace, or the trailing whitespace of a text. Boundary ``r`` follows the first
``r`` tokens. Boundary offsets are approximated by piecewise linear interpolation between *knots*, with a bounded
prediction error. A one-byte residual per boundary then recovers the exact offset.

The index is a quarter of the size of the raw offsets. It can be persisted and queried with native Spark expressions,
so choosing new split points for each training epoch requires neither a Python UDF nor retokenisation.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plyscope.llm.tasks import text_udf_column
from plyscope.llm.words import NON_WHITESPACE, concat_ranges, get_bytes_and_offsets

MAX_ERROR = 31

_INDEX_SCHEMA = (
    "struct<ranks: array<int>, offsets: array<int>, residuals: array<tinyint>>"
)


def build_boundary_index(max_error: int = MAX_ERROR) -> Column:
    """Build the index of the ``text`` column: knot ``ranks`` and ``offsets``, plus per-boundary ``residuals``.

    A null or empty text has a single boundary at 0.
    """
    if not 0 <= max_error <= np.iinfo(np.int8).max:
        raise ValueError(
            f"An error of {max_error} does not fit a residual of one byte."
        )
    return text_udf_column(partial(fit_indexes, max_error=max_error), _INDEX_SCHEMA)


def token_count(index: Column) -> Column:
    """Return the number of tokens, which is also the highest rank."""
    return F.size(index["residuals"]).cast("long") - 1


def offset_at(index: Column, rank: Column) -> Column:
    """Return the code point offset of the boundary at ``rank``: the interpolated prediction plus its residual."""
    knot_idx = F.size(F.filter(index["ranks"], lambda knot_rank: knot_rank <= rank)) - 1
    start_rank, end_rank, start_offset, end_offset = (
        F.get(index[field], knot_idx + step).cast("long")
        for field in ("ranks", "offsets")
        for step in (0, 1)
    )
    delta = F.call_function(
        "div", (rank - start_rank) * (end_offset - start_offset), end_rank - start_rank
    )
    return (
        start_offset
        + F.coalesce(delta, F.lit(0))
        + F.get(index["residuals"], rank.cast("int"))
    )


def fit_indexes(texts: pa.Array, max_error: int = MAX_ERROR) -> pa.StructArray:
    """Fit an index per text, bisecting segments until they meet the error bound. For use inside Spark tasks."""
    offsets, bounds = _find_token_boundaries(texts)
    is_knot = np.zeros(len(offsets), bool)
    residuals = np.zeros(len(offsets), np.int64)
    left, right = bounds[:-1], bounds[1:] - 1
    while len(left):
        is_knot[left] = is_knot[right] = True
        sizes = right - left + 1
        steps = concat_ranges(0, sizes)
        starts = np.repeat(left, sizes)
        rise = np.repeat(offsets[right] - offsets[left], sizes)
        run = np.repeat(np.maximum(right - left, 1), sizes)
        residuals[starts + steps] = errors = (
            offsets[starts + steps] - offsets[starts] - steps * rise // run
        )
        needs_split = (
            np.maximum.reduceat(np.abs(errors), np.cumsum(sizes) - sizes) > max_error
        )
        middle = (left + right)[needs_split] // 2
        left = np.append(left[needs_split], middle)
        right = np.append(middle, right[needs_split])
    knots = np.flatnonzero(is_knot)
    knot_bounds = np.searchsorted(knots, bounds)
    ranks = knots - np.repeat(bounds[:-1], np.diff(knot_bounds))
    fields = {
        "ranks": _to_list_array(knot_bounds, ranks.astype(np.int32)),
        "offsets": _to_list_array(knot_bounds, offsets[knots].astype(np.int32)),
        "residuals": _to_list_array(bounds, residuals.astype(np.int8)),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _find_token_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each boundary's code point offset within its text, and each text's bounds in that array."""
    data, text_offsets = get_bytes_and_offsets(texts)
    in_word = np.frombuffer(data.translate(NON_WHITESPACE), bool)
    is_token_end = np.zeros(len(data) + 1, bool)
    is_token_end[1:-1] = in_word[:-1] & ~in_word[1:]
    is_token_end[text_offsets[text_offsets > 0]] = True
    token_ends = np.flatnonzero(is_token_end)
    tokens_before = np.searchsorted(token_ends, text_offsets, side="right")
    byte_offsets = np.insert(token_ends, tokens_before[:-1], text_offsets[:-1])
    bounds = tokens_before + np.arange(len(text_offsets))
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    offsets = byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    return offsets - np.repeat(offsets[bounds[:-1]], np.diff(bounds)), bounds


def _to_list_array(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
