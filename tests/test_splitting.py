"""Splitting archives into games matches a sequential line-by-line read, regardless of block boundaries."""

import bz2
import gzip
import random
import tracemalloc
from codecs import BOM_UTF8
from urllib.parse import unquote

import pyarrow as pa
import pytest

from plyscope.operators import splitting
from plyscope.operators.splitting import split_games
from plyscope.sources import archives as source
from plyscope.sources.archives import Selection, list_archive_files, read_games
from tests.plain_ingest import archive_bytes, split_archive
from tests.samples import split_into_random_blocks, make_df
from tests.support import assert_same_rows, get_final_plan, collect_rows, settings

# Synthetic archive fragments, including invalid UTF-8.
PGN_FRAGMENTS = [
    b'[Event "x"]',
    b"[",
    b"1. e4 *",
    b" ",
    b"\t",
    b"\r",
    b"\n",
    b"\n",
    b"\n\n",
    b"\r\n\r\n",
    "é♞".encode(),
    b"\xff\xe2\x99",
]


def expected_games(archives: dict[int, bytes]) -> list[dict]:
    rows = []
    for archive_id, content in archives.items():
        games = split_archive(content)
        end_offsets = [offset for offset, _ in games[1:]] + [len(content)]
        last_game_open = len(split_archive(content + b"x")) == len(games)
        for game_no, ((offset, text), end) in enumerate(zip(games, end_offsets)):
            is_last = game_no == len(games) - 1
            location = dict(
                archive_id=archive_id,
                game_no=game_no,
                game_offset=offset,
                game_bytes=end - offset,
            )
            rows.append(
                location
                | dict(is_last=is_last, is_open=is_last and last_game_open, pgn=text)
            )
    return rows


def make_blocks_df(spark, archives: dict[int, bytes], max_block_size: int):
    rng = random.Random(max_block_size)
    blocks = [
        block
        for archive_id, content in archives.items()
        for block in split_into_random_blocks(rng, archive_id, content, max_block_size)
    ]
    rng.shuffle(blocks)
    return make_df(spark, "archive_blocks", blocks)


@pytest.mark.parametrize("text", [True, False])
@pytest.mark.parametrize("longest", [1, 7, 60, 5000])
def test_random_content_with_random_block_boundaries(spark, longest, text):
    rng = random.Random(5)
    archives = {
        archive_id: b"".join(rng.choices(PGN_FRAGMENTS, k=rng.randint(0, 120)))
        for archive_id in range(200)
    }
    assert_same_rows(
        split_games(make_blocks_df(spark, archives, longest), text),
        expected_games(archives),
    )


@pytest.mark.parametrize("longest", [1, 3])
def test_offsets_match_with_and_without_text(spark, longest):
    rng = random.Random(6)
    fragments = [*PGN_FRAGMENTS, BOM_UTF8, b"\n\n" + BOM_UTF8 + b"["]
    archives = {
        archive_id: b"".join(rng.choices(rng.sample(fragments, 6), k=150))
        for archive_id in range(150)
    }
    blocks_df = make_blocks_df(spark, archives, longest)
    assert_same_rows(
        split_games(blocks_df, text=False), collect_rows(split_games(blocks_df))
    )


@pytest.mark.parametrize(
    "unit", [b"no tags\n\n", b'[Event "x"]\n1. e4 *\n', b"one line "]
)
def test_indexing_archive_without_game_boundaries_keeps_outlines_small(
    spark, monkeypatch, unit
):
    original_chain_outlines = splitting._chain_outlines

    def chain_outlines_with_size_check(outlines, keep):
        outlines = list(outlines)
        entries = list(original_chain_outlines(outlines, keep))
        if max(len(repr(tuple(row))) for row in outlines + entries) > 300:
            raise MemoryError("the archive came together in one task")
        return entries

    monkeypatch.setattr(splitting, "_chain_outlines", chain_outlines_with_size_check)
    archives = {
        1: unit * 5000,
        2: unit * 5000 + b'\n[Event "x"]\n\n[Event "y"]\n\n1. d4 *',
    }
    assert_same_rows(
        split_games(make_blocks_df(spark, archives, 200), text=False),
        expected_games(archives),
    )


def test_leading_non_tag_line_shifts_all_later_game_boundaries(spark):
    games = b'[Event "x"]\n\n1. e4 *\n\n' * 300
    archives = {
        1: games,
        2: b"stray\n\n" + games,
        3: b"no tags\n\n" * 300,
        4: b" " * 900 + games,
    }
    expected = expected_games(archives)
    assert expected[301]["pgn"] == '1. e4 *\n\n[Event "x"]'
    assert_same_rows(split_games(make_blocks_df(spark, archives, 50)), expected)


def test_pgn_files_read_in_many_small_splits(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(source, "BLOCK_BYTES", 997)
    contents = archive_bytes(awkward_data)
    files = {
        f"archive {archive_id}.pgn": (content, content)
        for archive_id, content in contents.items()
    }
    files["packed.pgn.gz"] = contents[1], gzip.compress(contents[1])
    files["packed.pgn.bz2"] = contents[2], bz2.compress(contents[2])
    for name, (_, file_bytes) in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    (tmp_path / "notes.txt").write_text("not an archive")

    ids = {
        unquote(row.uri.split("/")[-1]): row.archive_id
        for row in list_archive_files(spark, str(tmp_path)).collect()
    }
    with settings(
        spark,
        {
            "files.maxPartitionBytes": 997,
            "files.openCostInBytes": 1,
            "execution.arrow.maxRecordsPerBatch": 9,
        },
    ):
        assert_same_rows(
            read_games(spark, str(tmp_path)),
            expected_games({ids[name]: files[name][0] for name in ids}),
        )
    assert_same_rows(
        read_games(spark, f"{tmp_path}/archive 0.pgn"),
        expected_games({ids["archive 0.pgn"]: contents[0]}),
    )


def test_byte_order_mark_is_handled_consistently_for_files_and_blocks(spark, tmp_path):
    game = '[Event "x"]\n\n1. e4 *'
    content = BOM_UTF8 + f"{game}\n\n{game}".encode()
    files = {
        "a.pgn": content,
        "a.pgn.gz": gzip.compress(content),
        "a.pgn.bz2": bz2.compress(content),
    }
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    games_df = read_games(spark, str(tmp_path)).union(
        split_games(make_blocks_df(spark, {1: content}, 2))
    )
    assert (
        sorted(games_df.select("game_offset", "pgn").collect())
        == [(0, game)] * 4 + [(25, game)] * 4
    )


@pytest.mark.parametrize(
    "selection, wanted",
    [(Selection(3), [0, 1, 2]), (Selection(None, 1, 25_000), [1, 2])],
)
def test_selection_reads_only_file_prefix(
    spark, tmp_path, monkeypatch, selection, wanted
):
    game = '[Event "x"]\n\n1. e4 {' + "long " * 2000 + "} *"
    (tmp_path / "large.pgn").write_text(f"{game}\n\n" * 200)
    original_read_range = source.read_range

    def read_prefix_only(uri: str, start: int, size: int) -> bytes:
        if start + size > 200_000:
            raise OSError("read too far")
        return original_read_range(uri, start, size)

    monkeypatch.setattr(source, "read_range", read_prefix_only)
    games_df = read_games(spark, str(tmp_path), selection).select(
        "game_no", "is_last", "pgn"
    )
    assert sorted(games_df.collect()) == [(game_no, False, game) for game_no in wanted]


def test_file_indexing_plan_excludes_content_and_pgn_columns(spark, tmp_path):
    (tmp_path / "a.pgn").write_text('[Event "x"]\n\n1. e4 *')
    plan = get_final_plan(read_games(spark, str(tmp_path), text=False))
    assert "pgn#" not in plan and "content#" not in plan


def test_block_content_is_scanned_and_shuffled_once(spark, sample_data):
    plan = get_final_plan(read_games(spark, f"{sample_data}/archive_blocks.parquet"))
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
    assert plan.count("- Exchange") == 3


def test_iterating_records_does_not_copy_entire_batch():
    batch = pa.record_batch(
        {"block_no": range(10_001), "content": [b"1. e4 *\n" * 250] * 10_001}
    )
    tracemalloc.start()
    try:
        block_numbers = [
            block.block_no for block in splitting._records([batch, batch.slice(0, 0)])
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert block_numbers == list(range(10_001))
    assert peak < batch.nbytes / 4
