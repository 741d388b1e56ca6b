"""Archives with a persisted offset index, which gives random access to any game without a scan.

Small sidecar tables are stored next to the index. ``<index>_extents`` tracks how far each archive has been scanned, so
unchanged archives are not opened. ``<index>_blocks`` holds the byte offset of each block in a block table, and
``<index>_segments`` holds the seek points of compressed files.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.operators.blocks import (
    BLOCK_KEY,
    trim_blocks_before,
    extract_games_from_blocks,
    assign_block_offsets,
    get_new_block_sizes,
    filter_blocks,
)
from plyscope.operators.skew import best_rows, salted_join
from plyscope.operators.splitting import decode_game_text, split_games
from plyscope.schemas import GAME_KEY
from plyscope.sources.archives import (
    BLOCK_BYTES,
    Selection,
    list_archive_files,
    list_archive_ids,
    find_new_segments,
    has_pgn_files,
    has_only_uncompressed_files,
    is_uncompressed,
    take_leading_blocks,
    placed,
    read_range,
    find_recompressed_files,
    split_files,
    estimate_num_tasks,
)
from plyscope.sources.catalog import ARCHIVE_BLOCKS, OFFSET_INDEX
from plyscope.sources.scratch import staged
from plyscope.sources.segments import SEGMENTS
from plyscope.sources.table import Table, table_exists

# The last game found by a scan (-1 if none), its end offset and whether it may be incomplete. ``size`` is the file size
# in bytes or the number of blocks, and is null if the scan stopped early.
_ARCHIVE_EXTENTS = Table(
    dict.fromkeys(["archive_id", "size", "game_no", "end"], "bigint")
    | {"is_open": "boolean"}
)

_BLOCK_LOCATIONS = Table(
    dict.fromkeys(["archive_id", "block_no", "byte", "bytes"], "bigint")
)


def build_index_entries(games: DataFrame) -> DataFrame:
    """Convert split games to offset index rows."""
    return games.select("archive_id", F.col("game_no").alias("entry_no"), "game_offset")


@dataclass(frozen=True)
class IndexedArchives:
    """The PGN files or block table at ``path``, together with their index. Archives must be append-only."""

    spark: SparkSession
    path: str
    index_path: str

    @property
    def seeks(self) -> bool:
        """Whether the archives are seekable, so reading games in many small batches costs the same as in one."""
        return has_only_uncompressed_files(self.spark, self.path)

    def update(self, selection: Selection = Selection()) -> None:
        """Incrementally index the games appended since each archive's last entry, as far as the selection requires.

        Archives without entries are scanned from the start. Nothing is read or written for up-to-date archives.
        """
        index = OFFSET_INDEX.read_or_empty(self.spark, self.index_path)
        last_entries = index.groupBy("archive_id").agg(
            F.expr("max(entry_no) game_no"), F.expr("max(game_offset) game_offset")
        )
        pending = (
            self._sizes()
            .join(last_entries, "archive_id", "left")
            .fillna({"game_no": -1, "game_offset": 0})
            .join(
                self._beside(_ARCHIVE_EXTENTS, "extents"),
                ["archive_id", "size", "game_no"],
                "left_anti",
            )
            .filter(~selection.passed() | F.expr("reachable < game_offset"))
            .withColumnsRenamed({"game_offset": "start", "game_no": "last_game"})
            .withColumn("first_game", F.expr("greatest(last_game, 0)"))
        )
        with staged(self.spark, pending, "archives") as pending:
            if pending.isEmpty():
                return
            with staged(self.spark, self._scan(pending, selection), "offsets") as games:
                scanned_games = salted_join(
                    games, pending.select("archive_id", "last_game"), "archive_id"
                )
                OFFSET_INDEX.append(
                    build_index_entries(scanned_games.filter("game_no > last_game")),
                    self.index_path,
                )
                extents = pending.join(
                    games.filter("is_last"), "archive_id", "left"
                ).fillna({"game_no": -1})
                extent_columns = {
                    "size": F.when(~selection.passed(), F.col("size")),
                    "end": F.expr("game_offset + game_bytes"),
                }
                _ARCHIVE_EXTENTS.append(
                    extents.withColumns(extent_columns), self._path_of("extents")
                )

    def place_blocks(self, blocks: DataFrame | None = None) -> None:
        """For a block table, record the byte offsets of ``blocks`` (default: all). Each block is measured only once."""
        if not has_pgn_files(self.spark, self.path):
            locations = self._beside(_BLOCK_LOCATIONS, "blocks")
            with staged(
                self.spark,
                get_new_block_sizes(
                    self._blocks() if blocks is None else blocks, locations
                ),
                "sizes",
            ) as sizes:
                _BLOCK_LOCATIONS.append(
                    assign_block_offsets(sizes, locations), self._path_of("blocks")
                )

    def place_segments(
        self, files: DataFrame | None = None, extend: bool = True
    ) -> DataFrame:
        """Update the :mod:`~plyscope.sources.segments` of ``files`` (default: all) and return all known segments.

        Segments of recompressed files are dropped. New segments are searched for only if ``extend`` is true.
        """
        if has_pgn_files(self.spark, self.path) and not self.seeks:
            files = (
                list_archive_files(self.spark, self.path) if files is None else files
            )
            if not (
                recompressed := find_recompressed_files(files, self._segments())
            ).isEmpty():
                self._drop(recompressed, SEGMENTS, "segments", "packed_start")
            if (
                extend
                and not (
                    new_segments := find_new_segments(files, self._segments())
                ).isEmpty()
            ):
                SEGMENTS.append(new_segments, self._path_of("segments"))
        return self._segments()

    def forget(self) -> None:
        """Delete these archives' rows from the sidecar tables, for use when reindexing."""
        ids = list_archive_ids(self.spark, self.path)
        self._drop(ids, _ARCHIVE_EXTENTS, "extents", "end")
        self._drop(ids, _BLOCK_LOCATIONS, "blocks", "block_no")
        self._drop(ids, SEGMENTS, "segments", "packed_start")

    def spans(self, selection: Selection = Selection()) -> DataFrame:
        """Return each selected game's key, ``game_no``, ``end`` byte offset and ``is_open`` flag.

        An open game is the last in its archive and may be incomplete. The index must be up to date for the selection.
        """
        index = OFFSET_INDEX.read_or_empty(
            self.spark, self.index_path
        ).withColumnRenamed("entry_no", "game_no")
        extents = best_rows(
            self._beside(_ARCHIVE_EXTENTS, "extents"), ["archive_id"], ["end", "size"]
        ).drop("size")
        end_offsets = index.selectExpr(
            "archive_id",
            "game_no - 1 as game_no",
            "game_offset as `end`",
            "false as is_open",
        )
        active_entries = salted_join(
            index, list_archive_ids(self.spark, self.path), "archive_id", "left_semi"
        )
        join_keys = ["archive_id", "game_no"]
        end = F.col("end")
        # An interrupted update can leave a stale extent, in which case the index takes precedence.
        end_offsets = (
            end_offsets.unionByName(extents)
            .filter(end >= selection.lowest)
            .groupBy(join_keys)
        )
        end_offsets = end_offsets.agg(
            F.max(end).alias("end"), F.min("is_open").alias("is_open")
        )
        spans = active_entries.filter(selection.contains()).join(end_offsets, join_keys)
        corrupt_index_error = F.raise_error(
            f"The offsets in {self.index_path} do not rise; repair the index first."
        )
        return spans.withColumn(
            "end",
            F.when(end > F.col("game_offset"), end).otherwise(corrupt_index_error),
        )

    def with_text(self, spans: DataFrame) -> DataFrame:
        """Add a ``pgn`` column to a subset of :meth:`spans`. Materialize the input first, as it is read several times.

        For uncompressed files and block tables, little more than the requested games is read. For a compressed file,
        all segments from the first requested game to the last are decompressed in parallel.
        """
        if not has_pgn_files(self.spark, self.path):
            return extract_games_from_blocks(
                self._blocks(), self._beside(_BLOCK_LOCATIONS, "blocks"), spans
            )
        files = list_archive_files(self.spark, self.path)
        games = _read_games_from_files(files.filter(is_uncompressed()), spans)
        return (
            games
            if self.seeks
            else games.unionByName(
                self._unpacked_games(files.filter(~is_uncompressed()), spans)
            )
        )

    def _unpacked_games(self, files: DataFrame, spans: DataFrame) -> DataFrame:
        byte_ranges = spans.groupBy("archive_id").agg(
            F.min("game_offset").alias("start"), F.max("end").alias("end")
        )
        file_ranges = files.join(byte_ranges, "archive_id").withColumn(
            "first_game", F.lit(0)
        )
        games = split_files(self.path, file_ranges, Selection(), True, self._segments())
        return spans.join(games.select(*GAME_KEY, "pgn"), list(GAME_KEY))

    def _sizes(self) -> DataFrame:
        """Return each archive's ``size``, as defined in the extents table, and its number of ``reachable`` bytes."""
        if has_pgn_files(self.spark, self.path):
            return list_archive_files(self.spark, self.path).withColumn(
                "reachable", F.col("size")
            )
        indexed_bytes = (
            self._beside(_BLOCK_LOCATIONS, "blocks")
            .groupBy("archive_id")
            .agg(F.sum("bytes").alias("reachable"))
        )
        block_counts = (
            self._blocks().groupBy("archive_id").agg(F.count("*").alias("size"))
        )
        return block_counts.join(indexed_bytes, "archive_id", "left").fillna(0)

    def _scan(self, pending: DataFrame, selection: Selection) -> DataFrame:
        if has_pgn_files(self.spark, self.path):
            segments = self.place_segments(
                pending, extend=selection.reach() == math.inf
            )
            return split_files(self.path, pending, selection, False, segments)
        blocks = self._blocks()
        block_keys = salted_join(
            blocks.select(*BLOCK_KEY), pending, "archive_id", "left_semi", by="block_no"
        )
        blocks = filter_blocks(blocks, block_keys)
        # An index written without block locations is usable only after all blocks have been measured.
        if pending.filter("reachable < start").isEmpty():
            blocks = take_leading_blocks(blocks, selection)
        self.place_blocks(blocks)
        return placed(
            split_games(
                trim_blocks_before(
                    self._blocks(), self._beside(_BLOCK_LOCATIONS, "blocks"), pending
                ),
                text=False,
            ),
            pending,
        )

    def _blocks(self) -> DataFrame:
        return ARCHIVE_BLOCKS.read(self.spark, self.path)

    def _segments(self) -> DataFrame:
        return self._beside(SEGMENTS, "segments")

    def _drop(self, ids: DataFrame, table: Table, name: str, salt_column: str) -> None:
        if table_exists(self.spark, self._path_of(name)):
            remaining = salted_join(
                self._beside(table, name),
                ids,
                "archive_id",
                "left_anti",
                by=salt_column,
            )
            table.replace(remaining, self._path_of(name))

    def _beside(self, table: Table, name: str) -> DataFrame:
        return table.read_or_empty(self.spark, self._path_of(name))

    def _path_of(self, name: str) -> str:
        return f"{self.index_path.rstrip('/')}_{name}"


def _read_games_from_files(files: DataFrame, spans: DataFrame) -> DataFrame:
    """Read the PGN text of each span, fetching games that start in the same file block with a single range read."""
    columns = spans.columns
    partition_keys = ["archive_id", "block_no"]
    spans = spans.selectExpr(
        "*",
        "`end` - game_offset as bytes",
        f"game_offset div {BLOCK_BYTES} as block_no",
    )
    spans_with_uri = salted_join(
        spans, files.select("archive_id", "uri"), "archive_id", "inner"
    )

    def fetch_games(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["uri", "block_no", "game_offset", "end"]).to_pylist()
            row_offset = 0
            for (uri, _), (*games,) in groupby(
                rows, lambda game: (game["uri"], game["block_no"])
            ):
                start = games[0]["game_offset"]
                content = read_range(uri, start, games[-1]["end"] - start)
                texts = [
                    decode_game_text(
                        content[game["game_offset"] - start : game["end"] - start]
                    )
                    for game in games
                ]
                yield batch.slice(row_offset, len(games)).select(columns).append_column(
                    "pgn", pa.array(texts, pa.string())
                )
                row_offset += len(games)

    sorted_spans = spans_with_uri.repartition(
        estimate_num_tasks(spans), *partition_keys
    ).sortWithinPartitions(*GAME_KEY)
    return sorted_spans.mapInArrow(
        fetch_games, spans.select(columns).schema.toNullable().add("pgn", "string")
    )
