"""Readers for PGN archives, stored either as files or as a table of raw blocks.

Spark lists the files and each task reads its own byte ranges with PyArrow, so both need access to the storage.
"""

import math
from codecs import BOM_UTF8
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.operators.blocks import BLOCK_KEY, filter_blocks
from plyscope.operators.skew import with_running_total, salted_join
from plyscope.operators.splitting import take_leading_chunks, split_games
from plyscope.sources import filesystem
from plyscope.sources.catalog import ARCHIVE_BLOCKS
from plyscope.sources.packed import MemberBoundary, read_last_bzip2_block, unpack
from plyscope.sources.segments import (
    SEGMENTS,
    find_files_with_stale_segments,
    find_segments,
    plan_file_splits,
    with_last_boundary,
)
from plyscope.sources.table import Table

# Plain and bzip2 files are splittable. gzip and zstd files are parallelised by member, each decompressed by one task.
PGN_SUFFIXES = (".pgn", ".pgn.bz2", ".pgn.gz", ".pgn.zst")

BLOCK_BYTES = 1 << 20

# Blocks ingested from files. Those from compressed files also record the file size at read time and the last
# member boundary passed.
INGESTED_BLOCKS = Table(
    ARCHIVE_BLOCKS.columns
    | dict.fromkeys(
        ["bytes", "packed_size", "packed_boundary", "plain_boundary"], "bigint"
    )
)

_BYTES_PER_TASK = 128 << 20

# A deliberately high game size, used to estimate how many bytes to read for a given number of games.
_ESTIMATED_GAME_BYTES = 4096


@dataclass(frozen=True)
class Selection:
    """Selects, per archive, the games among the first ``max_games`` with offsets from ``lowest`` to ``highest``."""

    max_games: int | None = None
    lowest: int = 0
    highest: int | None = None

    def contains(self) -> Column:
        """Return a predicate on ``game_no`` and ``game_offset`` that matches the selected games."""
        predicate = F.col("game_offset") >= self.lowest
        if self.max_games is not None:
            predicate &= F.col("game_no") < self.max_games
        return (
            predicate
            if self.highest is None
            else predicate & (F.col("game_offset") <= self.highest)
        )

    def passed(self) -> Column:
        """Return a predicate that matches games past the end of the selection."""
        limits_exceeded = F.col("game_no") >= F.lit(self.max_games), F.col(
            "game_offset"
        ) > F.lit(self.highest)
        return F.coalesce(limits_exceeded[0] | limits_exceeded[1], F.lit(False))

    def reach(self) -> float:
        """Estimate how many leading bytes of an archive contain the selected games."""
        bytes_for_max_games = (
            None if self.max_games is None else self.max_games * _ESTIMATED_GAME_BYTES
        )
        estimates = [
            max(estimate, 0)
            for estimate in (self.highest, bytes_for_max_games)
            if estimate is not None
        ]
        return min(estimates, default=math.inf) + 4 * _ESTIMATED_GAME_BYTES


def read_games(
    spark: SparkSession,
    path: str,
    selection: Selection = Selection(),
    text: bool = True,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Read a PGN file, a directory of them, or a block table using :func:`~plyscope.operators.splitting.split_games`.

    Each archive is read only slightly past the last selected game. To also skip the data before the first selected
    game, use :class:`~plyscope.sources.indexed.IndexedArchives`. See :func:`split_files` for ``segments``.
    """
    if has_pgn_files(spark, path):
        games = split_files(
            path, list_archive_files(spark, path), selection, text, segments
        )
    else:
        games = split_games(
            take_leading_blocks(ARCHIVE_BLOCKS.read(spark, path), selection), text
        )
    return games.filter(selection.contains())


def split_files(
    path: str,
    files: DataFrame,
    selection: Selection,
    text: bool,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Split files from :func:`list_archive_files` into games, at least up to the first game past the selection.

    If ``files`` has ``start`` and ``first_game`` columns, splitting resumes at that byte offset and game number.
    Compressed files may also have an ``end`` offset, after which no games are needed. Seeking in them uses their
    :mod:`~plyscope.sources.segments`, which are discovered here if whole files are read and none are provided.
    """
    is_resumed = "start" in files.columns
    starts = (
        files
        if is_resumed
        else files.selectExpr("*", "0L as start", "0L as first_game")
    )
    games = _split_uncompressed_files(
        _limit_files_to_selection(starts.filter(is_uncompressed()), selection), text
    )
    compressed_files = starts.filter(~is_uncompressed())
    if not compressed_files.isEmpty():
        games = games.unionByName(
            split_games(
                _read_compressed_blocks(path, compressed_files, selection, segments),
                text,
            )
        )
    return placed(games, starts) if is_resumed else games


def placed(games: DataFrame, starts: DataFrame) -> DataFrame:
    """Convert game offsets and numbers from relative to absolute, using each archive's ``start`` and ``first_game``."""
    absolute_columns = {
        "game_offset": F.expr("game_offset + start"),
        "game_no": F.expr("game_no + first_game"),
    }
    starts = starts.select("archive_id", "start", "first_game")
    return (
        salted_join(games, starts, "archive_id")
        .withColumns(absolute_columns)
        .select(*games.columns)
    )


def take_leading_blocks(blocks: DataFrame, selection: Selection) -> DataFrame:
    """Return enough leading blocks of each archive to reach either its end or a game past the selection."""
    if selection.reach() == math.inf:
        return blocks
    ranked = with_running_total(
        blocks.select(*BLOCK_KEY), ["archive_id"], "block_no", F.lit(1)
    )
    first_blocks = filter_blocks(blocks, ranked.filter("before = 0 and total > 1"))
    num_blocks = math.ceil(
        selection.reach()
        / (first_blocks.agg(F.avg(F.octet_length("content"))).first()[0] or 1)
    )
    while True:
        leading_keys = ranked.filter(F.col("before") < num_blocks)
        truncated_keys = leading_keys.filter(F.col("total") > num_blocks)
        if _all_past_selection(
            truncated_keys,
            split_games(filter_blocks(blocks, truncated_keys), text=False),
            selection,
        ):
            return filter_blocks(blocks, leading_keys)
        num_blocks *= 4


def has_pgn_files(spark: SparkSession, path: str) -> bool:
    """Return whether the archives at ``path`` are PGN files rather than a block table."""
    return path.endswith(PGN_SUFFIXES) or filesystem.exists(
        spark, _build_pgn_glob(path)
    )


def has_only_uncompressed_files(spark: SparkSession, path: str) -> bool:
    """Return whether the archives at ``path`` are all uncompressed files."""
    num_uncompressed = filesystem.count(
        spark, path if path.endswith(".pgn") else f"{path}/*.pgn"
    )
    return 0 < num_uncompressed == filesystem.count(spark, _build_pgn_glob(path))


def list_archive_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``archive_id`` of every archive at ``path``, including empty ones."""
    archives = (
        list_archive_files(spark, path)
        if has_pgn_files(spark, path)
        else ARCHIVE_BLOCKS.read(spark, path)
    )
    return archives.select("archive_id").distinct()


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``archive_id``, ``uri`` and ``size`` of each PGN file.

    The id is a hash of the file name, so it stays stable if the directory moves.
    """
    files = spark.read.format("binaryFile").load(_build_pgn_glob(path))
    return files.select(
        _archive_id_column(),
        F.col("_metadata.file_path").alias("uri"),
        F.col("length").alias("size"),
    )


def read_new_blocks(spark: SparkSession, path: str, taken: DataFrame) -> DataFrame:
    """Incrementally read plain or compressed PGN files as ``INGESTED_BLOCKS``, resuming after the blocks in ``taken``.

    Files may have been appended to. An uncompressed file that has shrunk raises ``ValueError``.
    """
    resume_offsets = taken.groupBy("archive_id").agg(
        F.sum("bytes").alias("start"),
        (F.max("block_no") + 1).alias("next_block"),
        *(
            F.max_by(name, "block_no").alias(name)
            for name in ("packed_size", "packed_boundary", "plain_boundary")
        ),
    )
    files = (
        list_archive_files(spark, path)
        .join(resume_offsets, "archive_id", "left")
        .fillna(0)
    )
    if truncated_file := files.filter(
        is_uncompressed() & (F.col("size") < F.col("start"))
    ).first():
        raise ValueError(
            f"{truncated_file.uri} is shorter than the {truncated_file.start} bytes that were read from it before."
        )
    changed_files = files.filter(
        ~is_uncompressed() & (F.col("size") != F.col("packed_size"))
    ).selectExpr("*", "bigint(null) as `end`")
    compressed_splits = _repartition_file_splits(
        plan_file_splits(
            changed_files, find_segments(changed_files, _open), BLOCK_BYTES
        )
    )
    plain_blocks = _read_byte_ranges(
        _plan_byte_ranges(files.filter(is_uncompressed()), F.col("next_block"))
    )
    return compressed_splits.mapInArrow(
        _decompress_remaining, INGESTED_BLOCKS.schema
    ).unionByName(plain_blocks, allowMissingColumns=True)


def find_new_segments(files: DataFrame, segments: DataFrame) -> DataFrame:
    """Find the :mod:`~plyscope.sources.segments` after the known ones in files from :func:`list_archive_files`."""
    return find_segments(
        with_last_boundary(files.filter(~is_uncompressed()), segments), _open
    )


def find_recompressed_files(files: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the ``archive_id`` of each file from :func:`list_archive_files` whose known segments are stale."""
    return find_files_with_stale_segments(files, segments, _open)


def is_uncompressed() -> Column:
    """Return a predicate that matches the uncompressed files from :func:`list_archive_files`."""
    return F.col("uri").endswith(".pgn")


def estimate_num_tasks(ranges: DataFrame) -> int:
    """Estimate a task count from the total ``bytes``. Spark's own estimate would only see the tiny metadata rows."""
    total_bytes = ranges.agg(F.sum("bytes")).first()[0] or 0
    return (
        max(
            total_bytes // _BYTES_PER_TASK,
            min(
                total_bytes // BLOCK_BYTES,
                ranges.sparkSession.sparkContext.defaultParallelism,
            ),
        )
        + 1
    )


def read_range(uri: str, start: int, size: int) -> bytes:
    """Read ``size`` bytes of a file at offset ``start``. Intended for use on executors."""
    with _open(uri) as file:
        return file.read_at(size, start)


def _open(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.open_input_file(path)


def _plan_byte_ranges(files: DataFrame, first_block: Column | int = 0) -> DataFrame:
    """Divide uncompressed files into block-sized byte ranges from offset ``start``, without reading any content."""
    pending_files = files.filter("size > start")
    block_offsets = F.posexplode(
        F.sequence("start", F.col("size") - 1, F.lit(BLOCK_BYTES))
    )
    return pending_files.select("*", block_offsets.alias("place", "byte")).select(
        "archive_id",
        (F.col("place") + first_block).cast("bigint").alias("block_no"),
        "uri",
        "byte",
        F.least(F.col("size") - F.col("byte"), F.lit(BLOCK_BYTES)).alias("bytes"),
    )


def _read_byte_ranges(ranges: DataFrame) -> DataFrame:
    """Read byte ranges into rows of ``archive_id``, ``block_no``, ``bytes`` and ``content``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            content = read_range(block.pop("uri"), block.pop("byte"), block["bytes"])
            yield pa.RecordBatch.from_pylist([block | {"content": content}])

    schema = "archive_id bigint, block_no bigint, bytes bigint, content binary"
    return ranges.repartitionByRange(estimate_num_tasks(ranges), *BLOCK_KEY).mapInArrow(
        read_partition, schema
    )


def _limit_files_to_selection(files: DataFrame, selection: Selection) -> DataFrame:
    """Cap ``size`` at a limit large enough to reach either the end of each file or a game past the selection."""
    byte_limit = selection.reach()
    while byte_limit < math.inf:
        truncated_files = files.filter(F.col("size") > byte_limit).withColumn(
            "size", F.lit(byte_limit)
        )
        if _all_past_selection(
            truncated_files,
            placed(
                _split_uncompressed_files(truncated_files, text=False), truncated_files
            ),
            selection,
        ):
            return files.withColumn("size", F.least("size", F.lit(byte_limit)))
        byte_limit *= 4
    return files


def _all_past_selection(
    archives: DataFrame, games: DataFrame, selection: Selection
) -> bool:
    ids_past_selection = (
        games.filter(selection.passed()).select("archive_id").distinct()
    )
    return (
        archives.select("archive_id").distinct().subtract(ids_past_selection).isEmpty()
    )


def _split_uncompressed_files(files: DataFrame, text: bool) -> DataFrame:
    ranges = _plan_byte_ranges(files)
    return split_games(
        ranges,
        text,
        lambda block: read_range(block.uri, block.byte, block.bytes),
        estimate_num_tasks(ranges),
    )


def _read_compressed_blocks(
    path: str, files: DataFrame, selection: Selection, segments: DataFrame | None
) -> DataFrame:
    """Read compressed files as blocks from offset ``start``. Large bzip2 reads use Spark's native file splitting.

    The end of a selection is only known during decompression, so one task reads from the first split until it finds it.
    """
    is_full_scan = selection.reach() == math.inf
    end = F.col("end") if "end" in files.columns else F.lit(None).cast("bigint")
    is_large_read = F.coalesce(
        end > _BYTES_PER_TASK, F.lit(selection.reach() > _BYTES_PER_TASK)
    )
    use_spark_reader = (
        F.col("uri").endswith(".bz2") & (F.col("start") == 0) & is_large_read
    )
    initial_offsets = dict.fromkeys(
        ["packed_boundary", "plain_boundary", "next_block"], F.lit(0).cast("bigint")
    )
    files = files.withColumns(
        initial_offsets | {"end": end, "shared": use_spark_reader}
    )
    if segments is None:
        segments = (
            find_segments(files.filter(~use_spark_reader), _open)
            if is_full_scan
            else SEGMENTS.scan(files.sparkSession, [])
        )
    parts = plan_file_splits(files.filter(~use_spark_reader), segments, BLOCK_BYTES)
    parts = parts if is_full_scan else parts.filter("is_first").drop("end")
    parts = _repartition_file_splits(
        parts.unionByName(files.filter(use_spark_reader), allowMissingColumns=True)
    )
    blocks = parts.mapInArrow(
        partial(_decompress_selected, selection=selection), ARCHIVE_BLOCKS.schema
    )
    # Safe to collect: these are a subset of the files that the driver has just listed.
    if uris := [
        row.uri for row in files.filter(use_spark_reader).select("uri").collect()
    ]:
        lines = files.sparkSession.read.text(
            _build_pgn_glob(path), lineSep="\n", pathGlobFilter="*.bz2"
        )
        lines = lines.filter(F.col("_metadata.file_path").isin(uris)).select(
            _archive_id_column(),
            F.col("_metadata.file_block_start"),
            F.col("value").cast("binary"),
        )
        blocks = blocks.union(
            lines.mapInArrow(_join_lines_into_blocks, ARCHIVE_BLOCKS.schema)
        )
    return blocks


def _repartition_file_splits(parts: DataFrame) -> DataFrame:
    num_tasks = estimate_num_tasks(
        parts.selectExpr("coalesce(`end` - start, size - packed_boundary) as bytes")
    )
    return parts.repartition(
        max(num_tasks, parts.sparkSession.sparkContext.defaultParallelism),
        "archive_id",
        "next_block",
    )


def _decompress_selected(
    batches: Iterator[pa.RecordBatch], selection: Selection
) -> Iterator[pa.RecordBatch]:
    """Decompress file splits into blocks, up to the end of the selection.

    For a ``shared`` file, yield only what Spark's text reader strips: the byte order mark and the trailing newline.
    """
    max_games, max_offset = (
        math.inf if limit is None else limit
        for limit in (selection.max_games, selection.highest)
    )
    for file in _iter_rows(batches):
        chunks = (content for content, _ in _decompress_file(file))
        if file["shared"]:
            chunks = {next(chunks)[: len(BOM_UTF8)]} & {BOM_UTF8}
            with _open(file["uri"]) as stream:
                if read_last_bzip2_block(stream, file["size"]).endswith(b"\n"):
                    yield _make_block_batch(
                        file["archive_id"], 2 * file["size"] + BLOCK_BYTES, b"\n"
                    )
        elif selection.reach() < math.inf:
            chunks = take_leading_chunks(
                chunks, max_games - file["first_game"], max_offset - file["start"]
            )
        for block_no, content in enumerate(chunks, file["next_block"] - 1):
            yield _make_block_batch(file["archive_id"], block_no, content)


def _decompress_remaining(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file in _iter_rows(batches):
        for block_no, (content, boundary) in enumerate(
            _decompress_file(file), file["next_block"]
        ):
            values = (
                file["archive_id"],
                block_no,
                content,
                len(content),
                file["size"],
                *boundary,
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(INGESTED_BLOCKS.columns, values))]
            )


def _decompress_file(file: dict) -> Iterator[tuple[bytes, MemberBoundary]]:
    suffix = file["uri"].rpartition(".")[2]
    boundary = MemberBoundary(file["packed_boundary"], file["plain_boundary"])
    with _open(file["uri"]) as stream:
        yield from unpack(
            stream,
            suffix,
            file["size"],
            BLOCK_BYTES,
            file["start"],
            boundary,
            file["end"],
        )


def _join_lines_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into blocks numbered from the split's start offset. Relies on splits being read in order."""
    blocks_per_split = Counter()
    for batch in batches:
        for split, lines in groupby(zip(*batch.to_pydict().values()), itemgetter(0, 1)):
            archive_id, start = split
            block_no = 2 * start + blocks_per_split[split]
            yield _make_block_batch(
                archive_id,
                block_no,
                b"\n" * (block_no > 0) + b"\n".join(map(itemgetter(2), lines)),
            )
            blocks_per_split[split] += 1


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _make_block_batch(archive_id: int, block_no: int, content: bytes) -> pa.RecordBatch:
    return pa.record_batch(
        {"archive_id": [archive_id], "block_no": [block_no], "content": [content]}
    )


def _build_pgn_glob(path: str) -> str:
    """Build a glob for the PGN files at ``path``. It is not recursive, so output can be written to a subdirectory."""
    return (
        path if path.endswith(PGN_SUFFIXES) else f"{path}/*{{{','.join(PGN_SUFFIXES)}}}"
    )


def _archive_id_column() -> Column:
    return F.xxhash64("_metadata.file_name").alias("archive_id")
