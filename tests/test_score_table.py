"""Score table merges minimize writes and shuffles, and keep the best search for each position."""

import re
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from plyscope.operators import scoring, skew
from plyscope.operators.validation import build_validated_games, explode_positions
from plyscope.plans import ingest, upkeep
from plyscope.sources.catalog import load, read_scores
from plyscope.sources.scratch import materialize
from plyscope.sources.table import list_current_folders
from plyscope.streaming.scores import (
    start_score_merge_from_log,
    make_table_backed_scores,
)
from tests.plain_ingest import position_scores
from tests.support import (
    list_parquet_files,
    get_final_plan,
    plans_run,
    settings,
    stop_before_write,
)
from tests.test_ingest_jobs import ENGINE, club_game


def searches(spark, start: int, end: int, depth: int = 14) -> DataFrame:
    """Build a synthetic score log with numeric position keys and scores equal to the search depth."""
    return spark.range(start, end, 1, 2).selectExpr(
        f"id + 1000 * {depth} AS score_id",
        "string(id) AS position_key",
        f"{depth} AS search_depth",
        f"{depth}L AS cp",
        *(f"int(null) AS {name}" for name in ("mate", "wins", "draws", "losses")),
    )


def collect_scores(scores_df: DataFrame) -> list[tuple[int, int]]:
    return sorted((int(row.position_key), row.cp_score) for row in scores_df.collect())


def list_folder_names(spark, path: Path) -> list[str]:
    return [
        folder.rpartition("/")[2] for folder in list_current_folders(spark, str(path))
    ]


def first_operators_after_bucketed_scans(plan: str) -> set[str]:
    """Return the first operator (Join, Exchange or Union) downstream of each bucketed scan."""
    nodes = re.findall(r"Join|Exchange|Union|parquet spark_catalog", plan)
    return {
        parent for parent, node in pairwise(nodes) if node == "parquet spark_catalog"
    }


def test_merge_appends_new_positions_and_skips_shallower_or_duplicate_searches(
    spark, tmp_path
):
    upkeep.merge_scores(searches(spark, 0, 200), str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    upkeep.merge_scores(
        searches(spark, 0, 100).union(searches(spark, 100, 200, depth=9)), str(tmp_path)
    )
    assert list_parquet_files(tmp_path) == files_before
    merged_df = upkeep.merge_scores(searches(spark, 150, 230, depth=9), str(tmp_path))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path) - files_before
        )
        == 30
    )
    assert collect_scores(merged_df) == [
        (key, 14 if key < 200 else 9) for key in range(230)
    ]


def test_deeper_search_rewrites_table_without_shuffling_it(spark, tmp_path):
    path = tmp_path / "scores"
    deeper_df = searches(spark, 190, 310, depth=20)
    upkeep.merge_scores(searches(spark, 0, 200), str(path))
    upkeep.merge_scores(searches(spark, 200, 300), str(path))
    with stop_before_write("scores"):
        upkeep.merge_scores(deeper_df, str(path))
    assert collect_scores(read_scores(spark, str(path))) == [
        (key, 14) for key in range(300)
    ]
    with plans_run(spark) as plans:
        merged_df = upkeep.merge_scores(deeper_df, str(path))
    assert collect_scores(merged_df) == [
        (key, 14 if key < 190 else 20) for key in range(310)
    ]
    assert (
        list_folder_names(spark, path) == ["000003-snapshot"]
        and len(list_parquet_files(path / "000003-snapshot")) == 8
    )
    assert first_operators_after_bucketed_scans(
        "".join(plan.partition("\n\n")[0] for plan in plans)
    ) == {"Join"}


def test_table_is_compacted_on_folder_limit_or_bucket_count_change(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upkeep, "MAX_SCORE_FOLDERS", 2)
    for start, folders in [
        (0, ["000001-snapshot"]),
        (99, ["000001-snapshot", "batch=2"]),
        (198, ["000003-snapshot"]),
    ]:
        upkeep.merge_scores(searches(spark, start, start + 99), str(tmp_path))
        assert list_folder_names(spark, tmp_path) == folders
    with settings(spark, {"shuffle.partitions": 3}):
        merged_df = upkeep.merge_scores(searches(spark, 297, 300), str(tmp_path))
    assert len(list_parquet_files(tmp_path / "000004-snapshot")) == 3
    assert collect_scores(merged_df) == [(key, 14) for key in range(300)]


def test_non_broadcast_lookup_does_not_shuffle_table_with_appends(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 0)
    log_df = load(spark, awkward_data, "engine_scores")
    upkeep.merge_scores(log_df.filter("contains(position_key, ' w ')"), str(tmp_path))
    merged_df = upkeep.merge_scores(log_df, str(tmp_path))
    assert list_folder_names(spark, tmp_path) == ["000001-snapshot", "batch=2"]
    validated_df = materialize(
        build_validated_games(load(spark, awkward_data, "pgn_games")), "checked"
    )
    matched_df = scoring.scores_in_reach(validated_df, merged_df)
    assert first_operators_after_bucketed_scans(get_final_plan(matched_df)) == {"Join"}
    position_keys = {
        row.position_key
        for row in explode_positions(validated_df).select("position_key").collect()
    }
    assert sorted(row.position_key for row in matched_df.collect()) == sorted(
        position_keys & position_scores(awkward_data).keys()
    )


def test_streaming_merge_reads_only_new_log_files_and_recovers_from_crash(
    spark, tmp_path
):
    log_path = str(tmp_path / "log")
    table_path = str(tmp_path / "scores")
    searches(spark, 0, 100).write.parquet(log_path)
    start_score_merge_from_log(spark, log_path, table_path).awaitTermination()
    for processed_file in list_parquet_files(log_path):
        processed_file.write_bytes(bytes(processed_file.stat().st_size))
    searches(spark, 90, 120, depth=20).write.parquet(log_path, mode="append")
    with stop_before_write("scores"):
        start_score_merge_from_log(spark, log_path, table_path).awaitTermination()
    start_score_merge_from_log(spark, log_path, table_path).awaitTermination()
    assert collect_scores(read_scores(spark, table_path)) == [
        (key, 14 if key < 90 else 20) for key in range(120)
    ]

    files_before = set(tmp_path.rglob("*"))
    start_score_merge_from_log(spark, log_path, table_path).awaitTermination()
    assert set(tmp_path.rglob("*")) == files_before
    with pytest.raises(ValueError, match="both input and output"):
        start_score_merge_from_log(spark, log_path, f"{log_path}/scores")


def test_incremental_ingests_share_score_table_and_search_each_position_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 0)
    archive_path = tmp_path / "a.pgn"
    table_path = tmp_path / "scores"
    for text in club_game("1. e4"), club_game("1. e4") + club_game("1. e4 e5"):
        archive_path.write_text(text)
        scores = make_table_backed_scores(f"{tmp_path}/log", str(table_path), ENGINE)
        silver_df = ingest.ingest_incremental(
            spark, str(archive_path), scores, f"{tmp_path}/lake"
        )
    assert sorted(row.move for row in silver_df.collect()) == ["e4", "e4", "e5"]
    assert spark.read.parquet(f"{tmp_path}/log").count() == 3
    assert (
        list_folder_names(spark, table_path) == ["000001-snapshot", "batch=2"]
        and len(pq.read_table(table_path / "batch=2")) == 1
    )
