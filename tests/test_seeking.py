"""Tests for seeking to games via the offset index, and stopping early without one. I/O is measured in bytes read."""

import bz2
import gzip
import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from plyscope.plans import archives, ingest
from plyscope.plans.batches import ingest_indexed
from plyscope.plans.scoring import make_on_demand_scores
from plyscope.queries.archives import indexed_archive_ingest
from plyscope.sources import archives as source
from plyscope.sources.archives import Selection, read_games
from plyscope.sources.catalog import OFFSET_INDEX, load, get_table_path
from plyscope.sources.indexed import IndexedArchives
from plyscope.sources.packed import MemberBoundary, read_last_bzip2_block, unpack
from tests.plain_ingest import (
    archive_bytes,
    archived_games,
    position_scores,
    split_archive,
)
from tests.samples import make_arrow_table
from tests.support import assert_same_rows, list_parquet_files, stop_before_write
from tests.test_ingest_jobs import ENGINE, assert_ingested, club_game

CODECS = {"gz": gzip.compress, "bz2": bz2.compress, "zst": zstandard.compress}

# 4,000 synthetic games of equal length, with random comments that resist compression.
GAMES = [
    club_game(f"1. e4 {{{random.Random(seed).randbytes(1000).hex()}}}")
    for seed in range(4000)
]
LARGE = "".join(GAMES).encode()
GAME_BYTES = len(GAMES[0])
LATE_SELECTION = Selection(lowest=3900 * GAME_BYTES, highest=3909 * GAME_BYTES)


def write_blocks(
    path: Path,
    content: bytes,
    readable: range = range(1 << 40),
    block_size: int = 50_000,
) -> None:
    """Write one archive with a row group per block, corrupting blocks entirely outside the ``readable`` byte range."""
    starts = range(0, len(content), block_size)
    rows = [
        {
            "archive_id": 1,
            "block_no": start,
            "content": content[start : start + block_size],
        }
        for start in starts
    ]
    pq.write_table(
        make_arrow_table("archive_blocks", rows),
        path,
        row_group_size=1,
        use_dictionary=False,
    )
    metadata = pq.read_metadata(path)
    with path.open("r+b") as file:
        for i, start in enumerate(starts):
            if start + block_size <= readable.start or start >= readable.stop:
                file.seek(metadata.row_group(i).column(2).data_page_offset)
                file.write(b"\xff" * 64)


def reference_batch_totals(data_dir: str, games_per_batch: int) -> list[dict]:
    scores = position_scores(data_dir)
    batches = defaultdict(list)
    game_counts = defaultdict(int)
    for game in archived_games(data_dir):
        batches[
            game.archive_id, game_counts[game.archive_id] // games_per_batch
        ].append(game)
        game_counts[game.archive_id] += 1
    archive_sizes = {
        archive_id: len(content)
        for archive_id, content in archive_bytes(data_dir).items()
    }
    totals = []
    for (archive_id, batch_no), games in batches.items():
        next_batch, moves = batches.get((archive_id, batch_no + 1)), [
            row for game in games for row in game.silver(scores)
        ]
        written_offsets = {row["game_offset"] for row in moves}
        totals.append(
            {
                "archive_id": archive_id,
                "batch_no": batch_no,
                "first_offset": games[0].game_offset,
                "last_offset": games[-1].game_offset,
                "game_bytes": (
                    next_batch[0].game_offset
                    if next_batch
                    else archive_sizes[archive_id]
                )
                - games[0].game_offset,
                "written_games": len(written_offsets),
                "rejected_games": len(games) - len(written_offsets),
                "written_moves": len(moves),
                "cp_sum": sum(row["cp_score"] for row in moves),
                "max_offset": max(written_offsets, default=None),
            }
        )
    return totals


@pytest.mark.parametrize("suffix", CODECS)
@given(
    members=st.lists(st.binary(max_size=60), min_size=1, max_size=4),
    shares=st.lists(st.floats(0, 1), max_size=4),
)
def test_decompression_handles_partially_written_file_of_any_length(
    suffix, members, shares
):
    compressed = b"".join(map(CODECS[suffix], members))
    decompressed = b""
    boundary = MemberBoundary()
    for size in sorted(int(fraction * len(compressed)) for fraction in [*shares, 1]):
        for block, boundary in unpack(
            pa.BufferReader(compressed[:size]),
            suffix,
            size,
            16,
            len(decompressed),
            boundary,
        ):
            decompressed += block
    assert (decompressed, boundary) == (
        b"".join(members),
        (len(compressed), len(decompressed)),
    )


@pytest.mark.parametrize("suffix, pack", CODECS.items())
def test_decompression_resumes_at_last_member_boundary_or_restarts(suffix, pack):
    old, new = LARGE[:3000], LARGE[3000:5000]
    boundary = MemberBoundary(len(pack(old)), len(old))
    for compressed in (bytes(boundary.packed) + pack(new), pack(old + new)):
        blocks = unpack(
            pa.BufferReader(compressed),
            suffix,
            len(compressed),
            1 << 20,
            len(old),
            boundary,
        )
        assert [block for block, _ in blocks] == [new]


@pytest.mark.parametrize("length", [0, 1, *range(250_000, 250_008)])
def test_read_last_bzip2_block_returns_only_the_tail(length):
    compressed = bz2.compress(LARGE[:length], 1) + bz2.compress(b"") * (length % 2)
    tail = read_last_bzip2_block(pa.BufferReader(compressed), len(compressed))
    assert LARGE[:length].endswith(tail) and min(length, 1) <= len(tail) < 100_000


def test_batch_totals_match_reference(spark, sample_data):
    assert_same_rows(
        indexed_archive_ingest(spark, sample_data),
        reference_batch_totals(sample_data, 128),
    )


def test_indexed_ingest_resumes_after_crash_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    blocks_path = get_table_path(awkward_data, "archive_blocks")
    log_df = load(spark, awkward_data, "engine_scores")
    archives.build_index(spark, blocks_path, f"{tmp_path}/index")

    def run_ingest(**options):
        games_per_step = len(archived_games(awkward_data)) // 2 + 1
        args = spark, blocks_path, f"{tmp_path}/index", log_df, str(tmp_path), 7
        return ingest_indexed(*args, games_per_step=games_per_step, **options)

    assert all(
        row.written_games + row.rejected_games <= 3
        for row in run_ingest(selection=Selection(3)).collect()
    )
    with stop_before_write("batches", 2):
        run_ingest()
    assert_same_rows(
        run_ingest().drop("waiting_games"), reference_batch_totals(awkward_data, 7)
    )
    assert_ingested(
        spark, tmp_path, archived_games(awkward_data), position_scores(awkward_data)
    )
    files_before = list_parquet_files(tmp_path)
    run_ingest()
    assert list_parquet_files(tmp_path) == files_before


def test_games_fetched_by_offset_match_full_scan(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(source, "BLOCK_BYTES", 997)
    content = max(archive_bytes(awkward_data).values(), key=len)
    index_path = f"{tmp_path}/index"
    (tmp_path / "pgn").mkdir()
    for members in ([content[:5001]], [content[:5001], content[5001:]]):
        for suffix, compress in {
            "": bytes,
            **{f".{name}": compress for name, compress in CODECS.items()},
        }.items():
            (tmp_path / f"pgn/a.pgn{suffix}").write_bytes(
                b"".join(map(compress, members))
            )
        games_df = archives.fetch_games(
            spark, f"{tmp_path}/pgn", index_path, f"{tmp_path}/games", Selection()
        )
        assert sorted(games_df.select("game_offset", "pgn").collect()) == sorted(
            split_archive(b"".join(members)) * 4
        )


def test_offset_range_reads_only_selected_bytes_of_file(spark, tmp_path, bytes_read):
    (tmp_path / "a.pgn").write_bytes(LARGE)
    IndexedArchives(spark, str(tmp_path), f"{tmp_path}/lake/index").update()
    assert bytes_read() >= len(LARGE)
    scores = make_on_demand_scores(f"{tmp_path}/log", ENGINE)
    silver_df = ingest.ingest_incremental(
        spark, str(tmp_path), scores, f"{tmp_path}/lake", selection=LATE_SELECTION
    )
    assert sorted(row.game_offset // GAME_BYTES for row in silver_df.collect()) == list(
        range(3900, 3910)
    )
    assert bytes_read() == 10 * GAME_BYTES


def test_offset_range_reads_only_overlapping_blocks(spark, tmp_path):
    blocks_path = tmp_path / "blocks.parquet"
    index_path = f"{tmp_path}/index"
    write_blocks(blocks_path, LARGE[:5_000_000])
    IndexedArchives(spark, str(blocks_path), index_path).update()
    write_blocks(blocks_path, LARGE, readable=range(5_000_000 - GAME_BYTES, len(LARGE)))
    IndexedArchives(spark, str(blocks_path), index_path).update()
    write_blocks(
        blocks_path,
        LARGE,
        readable=range(LATE_SELECTION.lowest, LATE_SELECTION.highest + GAME_BYTES),
    )
    games_df = archives.fetch_games(
        spark, str(blocks_path), index_path, f"{tmp_path}/games", LATE_SELECTION
    )
    assert [row.pgn for row in games_df.orderBy("game_offset").collect()] == [
        game.rstrip() for game in GAMES[3900:3910]
    ]


def test_game_limit_reads_only_leading_blocks(spark, tmp_path):
    write_blocks(
        tmp_path / "blocks.parquet", LARGE, readable=range(3 * 64 * GAME_BYTES)
    )
    games_df = read_games(spark, f"{tmp_path}/blocks.parquet", Selection(64)).orderBy(
        "game_no"
    )
    assert [row.pgn for row in games_df.collect()] == [
        game.rstrip() for game in GAMES[:64]
    ]


def test_game_limit_stops_decompression_early(spark, tmp_path, bytes_read):
    compressed_size = sum(
        (tmp_path / f"a.pgn.{suffix}").write_bytes(compress(LARGE))
        for suffix, compress in CODECS.items()
    )
    games_df = read_games(spark, str(tmp_path), Selection(64))
    assert sorted(row.pgn for row in games_df.collect()) == sorted(
        game.rstrip() for game in GAMES[:64] * 3
    )
    assert bytes_read() < compressed_size / 5


def test_update_completes_truncated_index(spark, tmp_path):
    (tmp_path / "a.pgn").write_text("".join(GAMES[:9]))
    indexed = IndexedArchives(spark, str(tmp_path), f"{tmp_path}/index")
    indexed.update()
    OFFSET_INDEX.replace(
        OFFSET_INDEX.read(spark, indexed.index_path).filter("entry_no < 4"),
        indexed.index_path,
    )
    indexed.update()
    spans = sorted(
        indexed.spans().select("game_no", "game_offset", "end", "is_open").collect()
    )
    assert spans == [
        (game_no, game_no * GAME_BYTES, (game_no + 1) * GAME_BYTES, False)
        for game_no in range(9)
    ]


def test_crash_between_index_and_extents_writes_creates_no_duplicates(spark, tmp_path):
    indexed = IndexedArchives(spark, str(tmp_path), f"{tmp_path}/index")
    (tmp_path / "a.pgn").write_text(GAMES[0][:100])
    indexed.update()
    (tmp_path / "a.pgn").write_text("".join(GAMES[:3]))
    with stop_before_write("index_extents"):
        indexed.update()
    indexed.update(Selection(1))
    assert indexed.spans(Selection(1)).select(
        "game_no", "end", "is_open"
    ).collect() == [(0, GAME_BYTES, False)]


def test_index_with_decreasing_offsets_is_rejected(spark, tmp_path):
    (tmp_path / "a.pgn").write_text("".join(GAMES[:4]))
    index_df = archives.build_index(spark, str(tmp_path), f"{tmp_path}/index")
    OFFSET_INDEX.replace(
        index_df.replace(2 * GAME_BYTES, 0, ["game_offset"]), f"{tmp_path}/index"
    )
    with pytest.raises(Exception, match="repair the index"):
        IndexedArchives(spark, str(tmp_path), f"{tmp_path}/index").spans().collect()
