"""Streaming results match batch results despite late, duplicate or partial input and mid-run crashes."""

import bz2
import gzip
import random
import shutil
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import DataFrame
from plyscope.operators import tallies
from plyscope.operators.moves import deduplicate_moves
from plyscope.plans import ingest, upkeep
from plyscope.plans.scoring import make_on_demand_scores
from plyscope.queries import sql
from plyscope.sources import catalog
from plyscope.sources.catalog import (
    GOLD,
    INGESTED_SILVER,
    OFFSET_INDEX,
    load,
    get_table_path,
)
from plyscope.sources.table import Table
from plyscope.streaming import archives, reports
from tests.plain_ingest import archived_games, position_scores
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    collect_rows,
    stop_before_write,
)
from tests.test_ingest_jobs import ENGINE, assert_ingested, club_game


def run_stream_with_crashes(
    df: DataFrame, start_query: Callable, base_dir: Path, last_write_target: str
) -> str:
    """Stream the rows as three shuffled files, crashing once before a micro-batch's last write and once after it."""
    spark = df.sparkSession
    landing_dir = base_dir / "landing"
    output_path = str(base_dir / "output")
    landing_dir.mkdir()
    rows = df.toArrow()
    shuffled_indices = random.Random(4).sample(range(len(rows)), len(rows))

    def run_stream(part: int | None = None) -> None:
        if part is not None:
            pq.write_table(
                rows.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
            )
        start_query(
            Table(dict(df.dtypes)).stream(spark, str(landing_dir), files_per_batch=1),
            output_path,
        ).awaitTermination()

    run_stream(0)
    with stop_before_write(last_write_target):
        run_stream(1)
    run_stream(2)
    for commit in Path(output_path, "progress", "commits").glob("*2*"):
        commit.unlink()
    run_stream()
    files_before = list_parquet_files(output_path)
    run_stream()
    assert list_parquet_files(output_path) == files_before
    return output_path


def test_archive_ingest(spark, awkward_data, tmp_path):
    def start_query(blocks_df: DataFrame, output_path: str):
        return archives.start_archive_ingest(
            blocks_df, load(spark, awkward_data, "engine_scores"), output_path
        )

    blocks_df = load(spark, awkward_data, "archive_blocks")
    games = archived_games(awkward_data)
    output_path = run_stream_with_crashes(
        blocks_df.union(blocks_df.limit(20)),
        start_query,
        tmp_path,
        "index_journal/buckets",
    )
    assert_ingested(spark, output_path, games, position_scores(awkward_data))
    index = sorted(OFFSET_INDEX.read(spark, f"{output_path}/index").collect())
    assert [(row.archive_id, row.game_offset) for row in index] == sorted(
        (g.archive_id, g.game_offset) for g in games
    )
    assert all(
        row.entry_no == sum(other[0] == row[0] for other in index[:i])
        for i, row in enumerate(index)
    )


def test_growing_compressed_files_are_indexed_and_ingested_exactly_once(
    spark, tmp_path
):
    input_dir = tmp_path / "pgn"
    output_path = str(tmp_path / "lake")
    input_dir.mkdir()
    content = "".join(club_game(f"1. {file}4 {file}5") for file in "abcde").encode()
    codecs = {"gz": gzip.compress, "bz2": bz2.compress, "zst": zstandard.compress}
    # The first member ends mid-game, and the second is only partially written on the first run.
    members = {
        suffix: (compress(content[:95]), compress(content[95:]))
        for suffix, compress in codecs.items()
    }

    def run_ingest(written_slice: slice) -> list[tuple]:
        for suffix, (first, second) in members.items():
            (input_dir / f"a.pgn.{suffix}").write_bytes(first + second[written_slice])
        archives.ingest_archives_incrementally(
            spark,
            str(input_dir),
            make_on_demand_scores(f"{output_path}/log", ENGINE),
            output_path,
        )
        return sorted(
            row.move
            for row in INGESTED_SILVER.read(spark, f"{output_path}/silver").collect()
        )

    assert run_ingest(slice(-12)).count("a4") == 3
    assert run_ingest(slice(None)) == sorted(
        f"{file}{rank}" for file in "abcde" * 3 for rank in "45"
    )
    offsets = sorted(
        row.game_offset
        for row in OFFSET_INDEX.read(spark, f"{output_path}/index").collect()
    )
    assert offsets == sorted([*range(0, len(content), len(content) // 5)] * 3)
    assert sum(pq.read_table(f"{output_path}/landing")["bytes"].to_pylist()) == 3 * len(
        content
    )

    files_before = list_parquet_files(output_path)
    run_ingest(slice(None))
    assert list_parquet_files(output_path) == files_before
    table_files = list_parquet_files(f"{output_path}/silver") | list_parquet_files(
        f"{output_path}/index"
    )
    (input_dir / "b.pgn").write_text(club_game("1. h4"))
    assert "h4" in run_ingest(slice(None)) and table_files <= list_parquet_files(
        output_path
    )


def test_streams_read_current_rows_of_batch_job_outputs(spark, awkward_data, tmp_path):
    blocks_path = get_table_path(awkward_data, "archive_blocks")
    log_df = load(spark, awkward_data, "engine_scores")
    for _ in range(2):
        move_count = ingest.ingest_archives(
            spark, blocks_path, log_df, str(tmp_path)
        ).count()
        upkeep.merge_silver(
            catalog.read_delivered(spark, f"{tmp_path}/silver"), f"{tmp_path}/merged"
        )
    silver_df = upkeep.consolidate_silver(
        spark, [f"{tmp_path}/silver"], f"{tmp_path}/consolidated"
    )

    def run_report(start_query: Callable, table_name: str) -> DataFrame:
        start_query(
            catalog.stream_delivered(spark, f"{tmp_path}/{table_name}"),
            f"{tmp_path}/of_{table_name}",
        ).awaitTermination()
        return spark.read.parquet(f"{tmp_path}/of_{table_name}/report")

    for table_name in ("silver", "merged"):
        assert (
            sum(
                row.moves
                for row in run_report(
                    reports.start_ingest_progress, table_name
                ).collect()
            )
            == move_count
        )
    expected_df = tallies.aggregate_counts(
        tallies.build_move_counts(silver_df),
        "time_control_type",
        tallies.rating_category(),
    )
    assert_same_rows(
        run_report(reports.start_rating_counts, "consolidated"),
        collect_rows(expected_df),
    )
