"""Byte-range reads from archives that are stored as a table of blocks.

Blocks vary in length, so these operators use a *block index* that holds each block's start offset in its archive
(``byte``) and its length (``bytes``). The required blocks are looked up in the index, and only those are read.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.operators.skew import can_broadcast, with_running_total, salted_join
from plyscope.operators.splitting import decode_game_text, slice_batches

BLOCK_KEY = ["archive_id", "block_no"]

# The range join between games and the blocks they overlap uses 64 KB bins.
_RANGE_BIN_BITS = 16


def filter_blocks(blocks: DataFrame, required_keys: DataFrame) -> DataFrame:
    """Return the blocks whose key is in ``required_keys``. Min/max key bounds are pushed down to skip row groups."""
    keys = required_keys.select(*BLOCK_KEY).distinct()
    count, *bounds = keys.agg(
        F.count("*"), *(agg_fn(name) for name in BLOCK_KEY for agg_fn in (F.min, F.max))
    ).first()
    candidates = blocks.filter(
        F.col("archive_id").between(*bounds[:2])
        & F.col("block_no").between(*bounds[2:])
    )
    return candidates.join(
        F.broadcast(keys) if can_broadcast(2 * count) else keys, BLOCK_KEY, "left_semi"
    )


def get_new_block_sizes(blocks: DataFrame, block_index: DataFrame) -> DataFrame:
    """Return the key and size in ``bytes`` of each block that is not yet in ``block_index``."""
    if block_index.inputFiles():
        blocks = filter_blocks(
            blocks, blocks.select(*BLOCK_KEY).join(block_index, BLOCK_KEY, "left_anti")
        )
    return blocks.selectExpr(*BLOCK_KEY, "bigint(octet_length(content)) as bytes")


def assign_block_offsets(sizes: DataFrame, block_index: DataFrame) -> DataFrame:
    """Assign byte offsets to the new blocks in ``sizes``, continuing from the blocks already in ``block_index``."""
    indexed = block_index.groupBy("archive_id").agg(
        F.max("block_no").alias("last_block"), F.sum("bytes").alias("length")
    )
    cumulative = with_running_total(sizes, ["archive_id"], "block_no", F.col("bytes"))
    late_block_error = F.raise_error(
        F.concat(
            F.lit("A block has come after later ones were indexed in archive "),
            "archive_id",
        )
    )
    offset = F.when(
        F.col("block_no") < F.col("last_block"), late_block_error
    ).otherwise(F.expr("before + coalesce(length, 0)"))
    return salted_join(cumulative, indexed, "archive_id", by="block_no").select(
        *BLOCK_KEY, offset.alias("byte"), "bytes"
    )


def trim_blocks_before(
    blocks: DataFrame, block_index: DataFrame, starts: DataFrame
) -> DataFrame:
    """Return the blocks of the archives in ``starts``, dropping all content before each archive's ``start`` offset."""
    starts = starts.select("archive_id", "start")
    required = salted_join(
        block_index, starts, "archive_id", "inner", by="block_no"
    ).filter("byte + bytes > start")
    content = "substring(content, int(greatest(start - byte, 0)) + 1) as content"
    return (
        filter_blocks(blocks, required)
        .join(required, BLOCK_KEY)
        .selectExpr(*BLOCK_KEY, content)
    )


def extract_games_from_blocks(
    blocks: DataFrame, block_index: DataFrame, spans: DataFrame
) -> DataFrame:
    """Add ``pgn`` to the distinct games in ``spans`` by reading the byte range ``[game_offset, end)`` of each."""
    columns = spans.columns
    start = F.greatest("game_offset", "byte")
    end = F.least("end", F.expr("byte + bytes"))
    overlaps = (
        spans.withColumn(
            "cell", _explode_range_bins(F.col("game_offset"), F.col("end"))
        )
        .join(
            block_index.withColumn(
                "cell", _explode_range_bins(F.col("byte"), F.expr("byte + bytes"))
            ),
            ["archive_id", "cell"],
        )
        .filter((start < end) & (F.shiftright(start, _RANGE_BIN_BITS) == F.col("cell")))
    )
    byte_range = F.struct(
        *columns, (start - F.col("byte")).alias("skip"), (end - start).alias("take")
    )
    by_block = overlaps.groupBy(BLOCK_KEY).agg(
        F.collect_list(byte_range).alias("pieces")
    )
    slices = (
        filter_blocks(blocks, by_block)
        .join(by_block, BLOCK_KEY)
        .select("block_no", "content", F.inline("pieces"))
    )
    part = F.struct(
        "block_no",
        F.expr("substring(content, int(skip) + 1, int(take))").alias("content"),
    )
    by_game = slices.select(*columns, part.alias("part")).groupBy(columns)
    sorted_parts = by_game.agg(
        F.sort_array(F.collect_list("part"))["content"].alias("parts")
    )
    return sorted_parts.mapInArrow(
        _decode_pgn, spans.schema.toNullable().add("pgn", "string")
    )


def _decode_pgn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = [
            decode_game_text(b"".join(parts)) for parts in batch["parts"].to_pylist()
        ]
        yield batch.drop_columns("parts").append_column(
            "pgn", pa.array(texts, pa.string())
        )


def _explode_range_bins(start: Column, end: Column) -> Column:
    return F.explode(
        F.sequence(
            F.shiftright(start, _RANGE_BIN_BITS), F.shiftright(end, _RANGE_BIN_BITS)
        )
    )
