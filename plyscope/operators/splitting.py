"""Split raw PGN archives into games, parallelizing within each archive.

A game starts at a non-blank line and ends at the first blank line after both a tag line and a non-tag line. Whether a
blank line ends a game can therefore depend on all preceding input, but no task should read a whole archive. Blocks
are grouped into consecutive *runs* and processed in three steps:

1. Scan each run and summarize its outcome for every possible initial parser state. This summary is its *outline*.
2. Fold each archive's outlines in order to get every run's byte offset and the partial game carried over from
   earlier runs. There is one outline per run, and the number of runs is about the square root of the block count.
3. Extract the games from each run, starting with the carried-over one.

Steps 1 and 3 stream the bytes, which are shuffled once, or not at all if each task can fetch its own. A byte order
mark (BOM) before a tag counts as three bytes of that tag's line and is stripped from the text.

If only offsets are needed, the outlines compact partial games to a few bytes. Even an archive with no game boundaries
(one huge game) is then indexed without being collected in a single task.
"""

import re
from codecs import BOM_UTF8
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyscope.operators.skew import stretch

# Parser state: bit flags for the line types seen in the current game. A paragraph after a complete game starts the next.
_TAGS, _TEXT, _COMPLETE = 1, 2, 3

_WHITESPACE = b" \t\r\n"
_BLANK_LINES = re.compile(rb"\n(?:[ \t\r]*+\n)++")

# Run boundaries are aligned to multiples of this many blocks, so a small archive is a single run.
_RUN_GRANULARITY = 16
_ROWS_PER_BATCH = 1_000
_ROWS_PER_SLICE = 500

# Takes a block row as a named tuple and returns its bytes.
Fetch = Callable[[tuple], bytes]


def split_games(
    blocks: DataFrame,
    text: bool = True,
    fetch: Fetch = attrgetter("content"),
    num_partitions: int | None = None,
) -> DataFrame:
    """Split ``(archive_id, block_no, content)`` blocks into one row per game, regardless of block boundaries.

    Returns ``archive_id``, ``game_no`` (zero-based), ``game_offset``, ``game_bytes`` (length up to the next game),
    ``is_last``, ``is_open`` (appended bytes could still extend the game) and, if ``text`` is true, ``pgn`` (see
    :func:`decode_game_text`). Malformed and truncated games are included. For blocks without a ``content`` column, pass
    a ``fetch`` function and a suitable ``num_partitions``.
    """
    run_key = ["archive_id", "run"]
    keep = bytes if text else _compact_game_fragment
    repartition_args = [num_partitions, *run_key] if num_partitions else run_key
    run_no = stretch(
        F.floor(F.col("block_no") / _RUN_GRANULARITY), unit=1 / _RUN_GRANULARITY
    )
    runs = blocks.withColumn("run", run_no).repartition(*repartition_args)
    outlines = _map_ordered_groups(
        runs,
        run_key,
        "block_no",
        partial(_scan_game_boundaries, fetch=fetch, keep=keep),
        "archive_id bigint, run bigint, first_block bigint, size bigint, lead binary, "
        "starts array<bigint>, tails array<binary>, tail_sizes array<bigint>",
    )
    initial_states = _map_ordered_groups(
        outlines.repartition("archive_id"),
        ["archive_id"],
        "run",
        partial(_chain_outlines, keep=keep),
        "archive_id bigint, run bigint, first_block bigint, inherited binary, omitted bigint, "
        "offset bigint, game_no bigint, is_last boolean",
    )
    runs_with_state = runs.join(
        initial_states.repartition(*repartition_args).hint("merge"), run_key, "left"
    ).withColumn(
        "inherited",
        F.when(F.col("block_no") == F.col("first_block"), F.col("inherited")),
    )
    index_schema = "archive_id bigint, game_no bigint, game_offset bigint, game_bytes bigint, is_last boolean, is_open boolean"
    extract = partial(_extract_games, fetch=fetch, text=text)
    return _map_ordered_groups(
        runs_with_state,
        run_key,
        "block_no",
        extract,
        index_schema + ", pgn string" * text,
    )


def decode_game_text(content: bytes) -> str:
    """Decode a game with LF line endings, U+FFFD for invalid UTF-8, and no leading BOM or trailing whitespace."""
    return (
        _strip_bom(content.rstrip(_WHITESPACE))
        .decode(errors="replace")
        .replace("\r\n", "\n")
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small zero-copy slices of each batch, to limit how many rows are converted to Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield batch.slice(start, _ROWS_PER_SLICE)


def take_leading_chunks(
    chunks: Iterable[bytes], games: float, highest: float
) -> Iterator[bytes]:
    """Yield an archive's chunks until a game starts beyond the first ``games`` games or byte offset ``highest``."""
    buffered = []
    accumulator = _GameAccumulator()
    offset = 0

    def buffer_chunks() -> Iterator[bytes]:
        for chunk in chunks:
            buffered.append(chunk)
            yield chunk

    for paragraph, kind in _split_paragraphs(buffer_chunks()):
        yield from buffered
        buffered.clear()
        if accumulator.add(paragraph, kind) is not None and (
            accumulator.starts > games or offset > highest
        ):
            return
        offset += len(paragraph)


class _GameAccumulator:
    """Buffers the paragraphs of the current game and counts game starts."""

    def __init__(self, seen: int = _COMPLETE):
        self.seen = seen
        self.paragraphs = []
        self.starts = 0

    @property
    def text(self) -> bytes:
        return b"".join(self.paragraphs)

    def add(self, paragraph: bytes, kind: int) -> bytes | None:
        """Append a paragraph. If it starts a new game, flush and return the previously buffered text."""
        flushed = None
        if kind and self.seen == _COMPLETE:
            flushed = self.text
            self.seen, self.paragraphs, self.starts = 0, [], self.starts + 1
        self.seen |= kind
        self.paragraphs.append(paragraph)
        return flushed


def _split_paragraphs(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """Split the stream wherever text follows a blank line. Preserves every byte and yields at least one paragraph."""
    remainder = b""
    for chunk in chunks:
        buffer, start = remainder + chunk, 0
        for separator in _BLANK_LINES.finditer(
            buffer, len(remainder.rstrip(_WHITESPACE)), len(buffer.rstrip(_WHITESPACE))
        ):
            paragraph = buffer[start : separator.end()]
            start = separator.end()
            yield paragraph, _classify_paragraph(paragraph)
        remainder = buffer[start:]
    yield remainder, _classify_paragraph(remainder)


def _classify_paragraph(paragraph: bytes) -> int:
    lines = b"\n" + _strip_bom(paragraph).rstrip(_WHITESPACE)
    num_tag_lines = lines.count(b"\n[")
    return (
        0
        if len(lines) == 1
        else _TAGS * (num_tag_lines > 0) | _TEXT * (num_tag_lines < lines.count(b"\n"))
    )


def _strip_bom(text: bytes) -> bytes:
    return text[len(BOM_UTF8) :] if text.startswith(BOM_UTF8 + b"[") else text


def _compact_game_fragment(part_of_game: bytes) -> bytes:
    """Shrink a partial game to a few bytes, preserving its outer whitespace and the game boundaries around it."""
    *preceding, last = (
        _compact_paragraph(paragraph)
        for paragraph, _ in _split_paragraphs([part_of_game])
    )
    return (
        b"".join(
            {
                _classify_paragraph(paragraph): paragraph for paragraph in preceding
            }.values()
        )
        + last
    )


def _compact_paragraph(paragraph: bytes) -> bytes:
    """Shrink a paragraph to a prefix of its first line plus one placeholder for each line type that follows."""
    start = len(paragraph) - len(paragraph.lstrip(_WHITESPACE))
    end = len(paragraph.rstrip(_WHITESPACE))
    if not end:
        return paragraph
    prefix = paragraph[start : min(start + len(BOM_UTF8) + 1, end)].partition(b"\n")[0]
    num_lines = paragraph.count(b"\n", start, end)
    num_tag_lines = paragraph.count(b"\n[", start, end)
    return (
        paragraph[:start]
        + prefix
        + b"\n[" * (num_tag_lines > 0)
        + b"\n*" * (num_tag_lines < num_lines)
        + paragraph[end:]
    )


def _scan_game_boundaries(
    blocks: Iterator[tuple], fetch: Fetch, keep: Callable[[bytes], bytes]
) -> Iterator[tuple]:
    """Step 1: outline a run. ``lead`` ends at the first paragraph break; ``starts`` and ``tails`` cover the rest, per initial state."""
    first = next(blocks)
    paragraphs = _split_paragraphs(map(fetch, chain([first], blocks)))
    lead, _ = next(paragraphs)
    size = len(lead)
    accumulators = [_GameAccumulator(state) for state in (_TAGS, _TEXT, _COMPLETE)]
    for paragraph, kind in paragraphs:
        size += len(paragraph)
        for acc in accumulators:
            acc.add(paragraph, kind)
    starts = [acc.starts for acc in accumulators]
    tails = [acc.text for acc in accumulators]
    yield first.archive_id, first.run, first.block_no, size, keep(lead), starts, [
        *map(keep, tails)
    ], [*map(len, tails)]


def _chain_outlines(
    outlines: Iterator[tuple], keep: Callable[[bytes], bytes]
) -> Iterator[tuple]:
    """Step 2: resolve each run's initial state, assuming a leading blank line. Runs where no game ends get no carryover."""
    carryover, offset, end, game_no = b"\n\n", -2, 0, 0
    for run, next_run in pairwise(chain(outlines, [None])):
        acc, is_last = _GameAccumulator(), next_run is None
        flushed_size = sum(
            len(acc.add(paragraph, kind) or b"")
            for paragraph, kind in _split_paragraphs([carryover + run.lead])
        )
        starts, tail, tail_size = (
            by_state[acc.seen - 1]
            for by_state in (run.starts, run.tails, run.tail_sizes)
        )
        inherited = carryover if flushed_size or starts or is_last else b""
        yield run.archive_id, run.run, run.first_block, inherited, end - offset - len(
            inherited
        ), offset, game_no, is_last
        if starts:
            carryover, offset = tail, end + run.size - tail_size
        else:
            carryover, offset = keep(acc.text + tail), (
                end - len(carryover) + flushed_size if flushed_size else offset
            )
        game_no += max(acc.starts + starts - 1, 0)
        end += run.size


def _extract_games(
    blocks: Iterator[tuple], fetch: Fetch, text: bool
) -> Iterator[tuple]:
    """Step 3: emit a run's games. The trailing open game is left to the next run, if there is one."""
    first = next(blocks)
    if not first.inherited:
        return
    acc = _GameAccumulator()

    def iter_raw_games() -> Iterator[tuple[bytes, bool]]:
        for paragraph, kind in _split_paragraphs(
            chain([first.inherited, fetch(first)], map(fetch, blocks))
        ):
            if flushed := acc.add(paragraph, kind):
                yield flushed, False
        if first.is_last:
            yield acc.text, True

    offset = first.offset
    omitted = first.omitted
    game_no = first.game_no
    for raw_game, is_last in iter_raw_games():
        if content := raw_game.rstrip(_WHITESPACE):
            is_open = is_last and not (
                acc.seen == _COMPLETE and _BLANK_LINES.search(raw_game, len(content))
            )
            index_row = (
                first.archive_id,
                game_no,
                offset,
                omitted + len(raw_game),
                is_last,
                is_open,
            )
            yield (*index_row, decode_game_text(content)) if text else index_row
            game_no += 1
        offset = offset + omitted + len(raw_game)
        omitted = 0


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield from map(
            namedtuple("Record", batch.schema.names), *batch.to_pydict().values()
        )


def _map_ordered_groups(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    step: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each sorted group through ``step`` with no per-group overhead. ``df`` must be partitioned by ``group``."""
    column_names = [field.split()[0] for field in schema.split(",")]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(_records(batches), attrgetter(*group))
        results = chain.from_iterable(step(records) for _, records in groups)
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], names=column_names
            )

    return df.sortWithinPartitions(*group, order_col).mapInArrow(
        process_partition, schema
    )
