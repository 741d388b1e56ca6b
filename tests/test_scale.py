"""Test the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plyscope.functions.boards import STARTING_FEN
from plyscope.operators import audits, moves, scoring, skew
from plyscope.operators.skew import with_running_total, stretch
from plyscope.operators.tallies import build_clock_counts
from plyscope.operators.validation import build_validated_games, explode_positions
from plyscope.plans import gold, ingest, upkeep
from plyscope.queries import archives, games, reports, silver, sql
from plyscope.sources.catalog import load, get_table_path, read_delivered, read_scores
from plyscope.sources.scratch import materialize
from tests.plain_ingest import position_scores
from tests.samples import make_df, make_silver_row
from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    get_final_plan,
    plans_run,
    settings,
)

# AQE settings scaled down for tests: auto-broadcast is disabled, and a few kilobytes count as a large partition.
SMALL_SCALE_CLUSTER_CONF = {
    "shuffle.partitions": 32,
    "autoBroadcastJoinThreshold": -1,
    "adaptive.advisoryPartitionSizeInBytes": "16k",
    "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def make_skewed_df(spark, num_rows: int = 90_000):
    """Build a DataFrame with key 0 in a third of its rows. ``noise`` stops compression from hiding the skew."""
    return spark.range(0, num_rows, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 30) AS key", "sha2(string(id), 256) AS noise"
    )


def test_report_prunes_columns_and_has_no_joins(spark, sample_data):
    plan = get_final_plan(reports.severity_by_sharpness(spark, sample_data))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<cp_score:bigint,winning_chance:double,losing_chance:double,eval_delta:bigint>"
    ]
    assert plan.count("- Exchange") == 1 and "Join" not in plan


def test_filters_are_pushed_down_to_scan(spark, sample_data):
    assert "EqualTo(time_control,5)" in get_final_plan(
        reports.error_rate_by_think_time(spark, sample_data)
    )
    assert "GreaterThanOrEqual(game_offset,5000)" in get_final_plan(
        archives.games_in_offset_range(spark, sample_data)
    )


@pytest.mark.parametrize(
    "query", [games.mainline_moves, games.move_clocks, games.player_error_profiles]
)
def test_parsing_uses_no_python_udfs_and_is_not_pushed_into_scan(
    spark, sample_data, query
):
    plan = get_final_plan(query(spark, sample_data))
    assert not re.search("Python|Arrow|Pandas", plan)
    assert "DataFilters: []" in plan


def test_games_are_replayed_once(spark, sample_data):
    for query in (
        games.game_positions,
        games.unscored_positions,
        games.annotation_engine_agreement,
    ):
        assert get_final_plan(query(spark, sample_data)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query", [games.annotation_engine_agreement, archives.first_games]
)
def test_window_group_limit_applies_before_shuffle(spark, sample_data, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, sample_data))
    )


def test_skewed_game_is_distributed_across_partitions(spark):
    moves_df = make_skewed_df(spark).selectExpr(
        "'g' AS game_id",
        "key AS game_offset",
        "true AS turn",
        "id % 10 AS fullmove_number",
        "1 AS increment",
    )
    with settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        clock_use_df = moves.with_clock_use(
            moves_df.withColumn("clock", 60.0 - F.col("fullmove_number"))
        )
        actual = clock_use_df.select(
            F.spark_partition_id(), F.col("fullmove_number") > 0, "clock_delta"
        ).collect()
    assert max(Counter(row[0] for row in actual).values()) < len(actual) / 10
    assert Counter(row[1:] for row in actual) == {
        (False, None): 9_000,
        (True, 2.0): 81_000,
    }


@pytest.mark.parametrize("query", [reports.move_think_times, silver.duplicate_moves])
@pytest.mark.parametrize("slots", [1, 5, skew.KEY_SLOTS])
def test_hot_key_path_matches_reference_sql(
    spark, awkward_data, monkeypatch, query, slots
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(skew, "KEY_SLOTS", slots)
    result_df = query(spark, awkward_data)
    assert "LeftSemi" in get_final_plan(result_df)
    assert_matches_sql(result_df, awkward_data, sql.build_sql_query(query.__name__))


@pytest.mark.parametrize("operator", [moves.with_clock_use, audits.duplicate_moves])
def test_skew_handling_is_lazy_and_adds_no_join_without_hot_keys(
    spark, sample_data, operator
):
    moves_df = load(spark, sample_data, "silver_moves")
    with plans_run(spark) as plans:
        result_df = operator(moves_df)
    plan = get_final_plan(result_df)
    assert not plans and plan.count("FileScan") == 1 and "Join" not in plan


def test_deduplication_is_lazy_and_applies_partial_limit_before_shuffle(
    spark, sample_data
):
    moves_df = load(spark, sample_data, "silver_moves")
    with plans_run(spark) as plans:
        deduplicated_df = moves.deduplicate_moves(moves_df)
    plan = get_final_plan(deduplicated_df)
    assert not plans and (plan.count("FileScan"), plan.count("- Exchange")) == (1, 1)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_first_games_are_limited_before_any_shuffle(spark, sample_data):
    plan = get_final_plan(archives.first_games(spark, sample_data))
    assert plan.count("- Exchange") == 1 and re.search(
        r"(?s)- Exchange.*WindowGroupLimit [^\n]* Partial", plan
    )


@pytest.mark.parametrize(
    "job, scans", [(silver.silver_to_gold, 2), (reports.silver_report_bundle, 4)]
)
def test_silver_scan_count_per_job(spark, awkward_data, job, scans):
    with plans_run(spark) as plans:
        job(spark, awkward_data)
    assert (
        sum(len(re.findall(r"Location: .*silver_moves", plan)) for plan in plans)
        == scans
    )


def test_gold_writes_tensors_as_two_level_parquet_lists(spark, awkward_data, tmp_path):
    gold.build_gold(
        spark, get_table_path(awkward_data, "silver_moves"), f"{tmp_path}/gold"
    )
    column_paths = {
        column.path
        for file in list_parquet_files(tmp_path / "gold")
        for column in pq.ParquetFile(file).schema
    }
    assert {path for path in column_paths if path.startswith("fen_tensor")} == {
        "fen_tensor.array"
    }
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"


def test_hot_positions_are_distributed_across_partitions_without_aqe(spark):
    common_opening_key = "r1bqkbnr/pppp1ppp/2n5/4p3/4P3/5N2/PPPP1PPP/RNBQKB1R w KQkq -"
    hot_keys = F.lit([STARTING_FEN.rsplit(" ", 2)[0], common_opening_key])
    join_key = F.coalesce(
        F.get(hot_keys, (F.col("id") % 3).cast("int")), F.col("id").cast("string")
    ).alias("position_key")
    positions_df = spark.range(90_000).select(
        F.lit(0).alias("archive_id"), F.col("id").alias("game_offset"), join_key
    )
    with settings(spark, SMALL_SCALE_CLUSTER_CONF | {"adaptive.enabled": False}):
        join_inputs = (
            materialize(df, "rows")
            for df in (positions_df, positions_df.select("position_key").distinct())
        )
        partition_sizes = Counter(
            scoring._join_on_position(*join_inputs, "inner")
            .select(F.spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == 90_000 and max(partition_sizes.values()) < 9_000


def test_skewed_position_join_scores_every_move(spark):
    positions_df = make_skewed_df(spark).selectExpr(
        "0L AS archive_id",
        "id div 3 AS game_offset",
        "id % 3 AS ply",
        "string(key) AS position_key",
        "noise",
    )
    scores_df = make_skewed_df(spark).selectExpr(
        "id AS score_id",
        "string(key) AS position_key",
        "14 AS search_depth",
        "key AS cp",
        *(f"int(null) AS {name}" for name in ("mate", "wins", "draws", "losses")),
    )
    with settings(spark, SMALL_SCALE_CLUSTER_CONF):
        scored_moves_df = scoring.score_moves(
            positions_df, scoring.select_best_scores(scores_df)
        )
        assert "skew=true" not in get_final_plan(scored_moves_df)
    assert scored_moves_df.where("cp_score = bigint(position_key)").count() == 60_000


@pytest.mark.parametrize("partitions", [4, 8, 32])
def test_large_step_does_not_shuffle_bucketed_score_table(
    spark, awkward_data, tmp_path, monkeypatch, partitions
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 0)
    upkeep.merge_scores(load(spark, awkward_data, "engine_scores"), str(tmp_path))
    validated_df = materialize(
        build_validated_games(load(spark, awkward_data, "pgn_games").limit(30)),
        "checked",
    )
    with settings(spark, SMALL_SCALE_CLUSTER_CONF | {"shuffle.partitions": partitions}):
        matched_df = scoring.scores_in_reach(
            validated_df, read_scores(spark, str(tmp_path))
        )
        plan_above_scan, bucketed_scan, _ = get_final_plan(matched_df).partition(
            "Bucketed: true"
        )
    assert (
        bucketed_scan
        and "Exchange" not in plan_above_scan
        and "Sort" not in plan_above_scan
    )
    position_keys = {
        row.position_key for row in explode_positions(validated_df).collect()
    }
    assert sorted(row.position_key for row in matched_df.collect()) == sorted(
        position_keys & position_scores(awkward_data).keys()
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("plyscope")
    ]


def test_clock_report_scans_each_silver_output_once(
    spark, awkward_data, tmp_path, monkeypatch
):
    scores_df, moves_df = (
        load(spark, awkward_data, name) for name in ("engine_scores", "silver_moves")
    )
    ingest.ingest_archives(
        spark, get_table_path(awkward_data, "archive_blocks"), scores_df, str(tmp_path)
    )
    upkeep.merge_silver(moves_df, f"{tmp_path}/merged")
    upkeep.consolidate_silver(
        spark,
        [get_table_path(awkward_data, "silver_moves")],
        f"{tmp_path}/consolidated",
    )

    def count_scans(*names: str) -> int:
        clock_counts_df = build_clock_counts(
            read_delivered(spark, *(f"{tmp_path}/{name}" for name in names))
        )
        return (
            clock_counts_df._jdf.queryExecution()
            .sparkPlan()
            .toString()
            .count("FileScan")
        )

    assert [
        count_scans("silver"),
        count_scans("merged"),
        count_scans("consolidated"),
        count_scans("merged", "consolidated"),
    ] == [1, 1, 1, 2]
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    assert count_scans("consolidated") > 1


def test_finds_games_with_duplicate_moves(spark):
    plies = {1: [1, 2, 65, 129], 2: [1, 64, 64], 3: [-63, 1, 65], 4: [200] * 5}
    rows = [
        make_silver_row(ply, game_offset=game) for game in plies for ply in plies[game]
    ]
    assert sorted(
        audits.find_games_with_duplicate_moves(
            make_df(spark, "silver_moves", rows)
        ).collect()
    ) == [("g", 2, 3), ("g", 4, 5)]


def test_range_bucket_count_and_size_stay_small_for_large_groups(spark):
    bucket_sizes_df = spark.range(4_000_000).groupBy(stretch(F.col("id"))).count()
    assert tuple(bucket_sizes_df.agg(F.count("*"), F.max("count")).first()) == (
        2_000,
        3_999,
    )


def test_running_totals_span_range_buckets_and_negative_positions(spark):
    df = spark.range(-500, 500).selectExpr(
        "id", "id % 2 = 0 AS even", "id * id * id AS position"
    )
    totals = (
        with_running_total(df, ["even"], "position", F.lit(3)).orderBy("id").collect()
    )
    assert [(row.before, row.total) for row in totals] == [
        (3 * (i // 2), 1500) for i in range(1000)
    ]


def test_describe_is_exact_for_nulls_single_values_and_large_means(spark):
    rows = [
        make_silver_row(
            ply,
            game_offset=10**15 + ply,
            piece_moved=3 if ply == 1 else None,
            cp_score=ply,
        )
        for ply in range(1, 5)
    ]
    df = make_df(spark, "silver_moves", rows)
    stats = {
        row[0]: tuple(row[1:])
        for row in audits.describe(
            df, ["cp_score", "game_offset", "piece_moved"]
        ).collect()
    }
    assert stats["cp_score"] == pytest.approx(
        (4, 0, 2.5, (5 / 3) ** 0.5, 1, 2, 3, 3, 4)
    )
    assert stats["game_offset"][3] == pytest.approx((5 / 3) ** 0.5)
    assert stats["piece_moved"] == (1, 3, 3.0, None, 3, 3, 3, 3, 3)
