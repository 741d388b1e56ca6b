"""Seek tables for compressed archives, which let a file be split across tasks and read starting from the middle.

Parallel compressors and appending writers produce multi-member files (see :mod:`plyscope.sources.packed`), but none of
the formats records the member offsets. These are discovered without any single task reading a whole file:

1. Divide the file into cells of ``SEGMENT_BYTES``, and search each for a candidate: the first offset that decompresses.
2. From each candidate except the last, decompress members until one ends beyond the cell. That range is a *segment*.
3. A candidate is valid if the segment of a valid candidate ends there. Bytes inside a member can resemble a member
   start, so the table ends before the first candidate that no segment reaches. The rest is still read, by one task.

A single-member file has no segments, and is not decompressed to build its seek table.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyscope.operators.skew import with_running_total, salted_join
from plyscope.sources import packed
from plyscope.sources.scratch import materialize, staged
from plyscope.sources.table import Table

SEGMENT_BYTES = 1 << 20

# The compressed (``packed``) and uncompressed (``plain``) byte range of each segment.
SEGMENTS = Table(
    dict.fromkeys(
        ["archive_id", "packed_start", "packed_end", "plain_start", "plain_end"],
        "bigint",
    )
)

_BYTES_PER_TASK = 32 << 20

# Up to this size, decompressing in a single task is faster than distributing the work.
_MIN_BYTES = 8 << 20

_SEGMENT_KEY = ["archive_id", "packed_start"]

# Opens a file by URI inside a task.
FileOpener = Callable[[str], pa.NativeFile]


def find_segments(files: DataFrame, open_file: FileOpener) -> DataFrame:
    """Find and materialize the ``SEGMENTS`` of compressed files, starting at each file's member boundary.

    ``files`` needs the columns ``archive_id``, ``uri``, ``size``, ``packed_boundary`` and ``plain_boundary``. A file
    with only a few megabytes past its boundary is skipped until it has grown.
    """
    spark = files.sparkSession
    files = files.select(
        "archive_id", "uri", "size", "packed_boundary", "plain_boundary"
    )
    files = files.filter(f"size - packed_boundary > {_MIN_BYTES}")
    unread_bytes = files.selectExpr("sum(size - packed_boundary)").first()[0]
    if not unread_bytes:
        return SEGMENTS.scan(spark, [])
    num_tasks = max(
        unread_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )

    def inspect_cells(
        cells: DataFrame, inspect_fn: Callable, *columns: str
    ) -> DataFrame:
        return _inspect_files(
            cells.repartition(num_tasks, "archive_id", "cell"),
            open_file,
            inspect_fn,
            *columns,
        )

    cell_range_expr = (
        f"sequence(packed_boundary div {SEGMENT_BYTES}, (size - 1) div {SEGMENT_BYTES})"
    )
    cells = files.selectExpr("*", f"explode({cell_range_expr}) as cell").withColumns(
        {
            "cell_start": F.col("cell") * SEGMENT_BYTES,
            "cell_end": (F.col("cell") + 1) * SEGMENT_BYTES,
        }
    )
    with staged(
        spark, inspect_cells(cells, _find_first_member, "packed_start"), "places"
    ) as candidates:
        last_candidates = candidates.groupBy("archive_id").agg(
            F.max("packed_start").alias("last_place")
        )
        segment_starts = salted_join(
            candidates, last_candidates, "archive_id", by="cell"
        ).filter("packed_start < last_place")
        with staged(
            spark,
            inspect_cells(segment_starts, _find_segment_end, "packed_end", "bytes"),
            "segments",
        ) as segments:
            return materialize(_validate_segments(candidates, segments), "segments")


def with_last_boundary(files: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``packed_boundary`` and ``plain_boundary``, the end offsets of each file's last segment (0 if it has none)."""
    boundary_aggs = F.max("packed_end").alias("packed_boundary"), F.max(
        "plain_end"
    ).alias("plain_boundary")
    joined = files.join(
        segments.groupBy("archive_id").agg(*boundary_aggs), "archive_id", "left"
    )
    return joined.fillna(0, ["packed_boundary", "plain_boundary"])


def find_files_with_stale_segments(
    files: DataFrame, segments: DataFrame, open_file: FileOpener
) -> DataFrame:
    """Return the ``archive_id`` of each file whose last segment no longer ends at the start of a member."""

    def keep_if_stale(file: pa.NativeFile, suffix: str, row: dict) -> tuple | None:
        return (
            None
            if packed.is_member_start(file, suffix, row["size"], row["packed_boundary"])
            else ()
        )

    segmented_files = with_last_boundary(
        files.select("archive_id", "uri", "size"), segments
    ).filter("packed_boundary > 0")
    return _inspect_files(segmented_files, open_file, keep_if_stale).select(
        "archive_id"
    )


def plan_file_splits(
    files: DataFrame, segments: DataFrame, block_bytes: int
) -> DataFrame:
    """Divide each file's uncompressed range from ``start`` to ``end`` (null: end of file) into splits for separate tasks.

    Each split has its file's columns, with its own boundary, ``start`` and ``end``, plus an ``is_first`` flag.
    Its blocks of ``block_bytes`` are numbered from its ``next_block``, and sort after those of all earlier splits.
    """
    boundaries = files.selectExpr(
        "archive_id", "packed_boundary as packed_end", "plain_boundary as plain_end"
    )
    tail_splits = boundaries.union(segments.select(boundaries.columns)).groupBy(
        "archive_id"
    )
    tail_splits = tail_splits.agg(
        F.max("packed_end").alias("packed_start"),
        F.max("plain_end").alias("plain_start"),
    )
    splits = segments.unionByName(tail_splits, allowMissingColumns=True)
    splits = salted_join(splits, files, "archive_id", "inner", by="packed_start")
    # Each split has one partial block in addition to its full blocks, and starts in a later cell than the previous one.
    full_blocks = f"(plain_start - plain_boundary) div {block_bytes}"
    partial_blocks = (
        f"packed_start div {SEGMENT_BYTES} - packed_boundary div {SEGMENT_BYTES}"
    )
    split_exprs = {
        "is_first": "plain_start <= start",
        "next_block": f"next_block + {full_blocks} + {partial_blocks}",
        "packed_boundary": "packed_start",
        "plain_boundary": "plain_start",
        "start": "greatest(start, plain_start)",
        "end": "least(`end`, plain_end)",
    }
    splits_in_range = splits.filter(
        "(plain_end is null or plain_end > start) and (`end` is null or plain_start < `end`)"
    )
    return splits_in_range.withColumns(
        {name: F.expr(expr) for name, expr in split_exprs.items()}
    ).select(*files.columns, "is_first")


def _validate_segments(candidates: DataFrame, segments: DataFrame) -> DataFrame:
    segment_ends = segments.selectExpr("archive_id", "packed_end as packed_start")
    unmatched = candidates.filter("packed_start > packed_boundary").join(
        segment_ends, _SEGMENT_KEY, "left_anti"
    )
    unmatched = unmatched.groupBy("archive_id").agg(
        F.min("packed_start").alias("stray")
    )
    valid_segments = salted_join(segments, unmatched, "archive_id", by="cell").filter(
        "stray is null or packed_start < stray"
    )
    return with_running_total(
        valid_segments, ["archive_id"], "cell", F.col("bytes")
    ).selectExpr(
        *_SEGMENT_KEY,
        "packed_end",
        "plain_boundary + before as plain_start",
        "plain_boundary + before + bytes as plain_end",
    )


def _find_first_member(
    file: pa.NativeFile, suffix: str, cell: dict
) -> tuple[int] | None:
    if cell["cell_start"] <= cell["packed_boundary"]:
        return (cell["packed_boundary"],)
    offset = packed.find_member(
        file, suffix, cell["size"], cell["cell_start"], cell["cell_end"]
    )
    return None if offset is None else (offset,)


def _find_segment_end(
    file: pa.NativeFile, suffix: str, cell: dict
) -> packed.MemberBoundary | None:
    return packed.measure_members(
        file, suffix, cell["size"], cell["packed_start"], cell["cell_end"]
    )


def _inspect_files(
    df: DataFrame, open_file: FileOpener, inspect_fn: Callable, *columns: str
) -> DataFrame:
    """Add the integers returned by ``inspect_fn(file, suffix, row)`` as ``columns``. Drop rows where it returns None."""

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                with open_file(row["uri"]) as file:
                    values = inspect_fn(file, row["uri"].rpartition(".")[2], row)
                if values is not None:
                    results.append(row | dict(zip(columns, values)))
            if results:
                yield pa.RecordBatch.from_pylist(results)

    return df.mapInArrow(
        inspect_batches,
        Table(dict(df.dtypes) | dict.fromkeys(columns, "bigint")).schema,
    )
