"""Test the ingest jobs with reruns, game limits and interrupted writes."""

import json
import re
import shutil
import sys
from collections import defaultdict

import pytest

from plyscope.operators import offsets, skew
from plyscope.plans import archives, gold, ingest, reports, study, upkeep
from plyscope.plans.scoring import make_on_demand_scores
from plyscope.queries import archives as queries
from plyscope.sources import archives as source
from plyscope.sources import catalog, indexed
from plyscope.sources.archives import Selection
from plyscope.sources.catalog import (
    CHECKPOINTS,
    GAMES,
    INGESTED_SILVER,
    OFFSET_INDEX,
    QUARANTINE,
    load,
    get_table_path,
)
from plyscope.sources.engine import UciEngine
from tests import made_up_engine
from tests.plain_ingest import archived_games, delivered_games, position_scores
from tests.samples import write_data_folder
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    plans_run,
    collect_rows,
    settings,
    stop_before_write,
)

QUARANTINE_COLUMNS = ["archive_id", "game_offset", "pgn", "status"]
ENGINE = UciEngine([sys.executable, made_up_engine.__file__])


def club_game(moves: str) -> str:
    """Return the PGN of a synthetic game. The Site tag is constant, so all such games share one game ID."""
    return f'[Site "club"]\n[TimeControl "60+0"]\n\n{moves} *\n\n'


def assert_ingested(spark, output_dir, games, scores):
    assert_same_rows(
        INGESTED_SILVER.read(spark, f"{output_dir}/silver"),
        [row for game in games for row in game.silver(scores)],
    )
    rejected = [
        result for game in games if (result := game.verdict(scores))["status"] != "ok"
    ]
    assert_same_rows(
        QUARANTINE.read(spark, f"{output_dir}/quarantine"), rejected, QUARANTINE_COLUMNS
    )


def read_checkpoint_offsets(spark, path) -> dict[int, int]:
    rows = collect_rows(CHECKPOINTS.read_or_empty(spark, str(path)))
    return {row["archive_id"]: json.loads(row["payload"])["max_offset"] for row in rows}


def test_rerun_overwrites_index_only_for_scanned_archives(spark, tmp_path):
    game = b'[Event "x"]\n\n*\n\n'

    def index_archives(name: str, games_per_archive: dict[int, int]) -> list[tuple]:
        blocks = [
            {"archive_id": archive_id, "block_no": 0, "content": game * n}
            for archive_id, n in games_per_archive.items()
        ]
        data_dir = write_data_folder(tmp_path / name, archive_blocks=blocks)
        return sorted(
            map(
                tuple,
                archives.build_index(
                    spark,
                    get_table_path(data_dir, "archive_blocks"),
                    f"{tmp_path}/index",
                ).collect(),
            )
        )

    assert index_archives("first", {1: 1, 2: 1, 3: 1}) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]
    assert index_archives("second", {2: 2, 3: 0}) == [
        (1, 0, 0),
        (2, 0, 0),
        (2, 1, len(game)),
    ]


def test_repair_index_is_idempotent(spark, awkward_data, tmp_path):
    first_run = collect_rows(
        archives.repair_index(
            spark, get_table_path(awkward_data, "offset_index"), str(tmp_path)
        )
    )
    assert sum(row["dropped_entries"] for row in first_run) > 0
    expected = [
        row | {"entries": row["valid_entries"], "dropped_entries": 0}
        for row in first_run
    ]
    assert_same_rows(archives.repair_index(spark, str(tmp_path)), expected)


def test_limit_above_window_group_limit_threshold_selects_same_games(
    spark, awkward_data
):
    games_df = load(spark, awkward_data, "pgn_games")
    expected = collect_rows(offsets.limit_games_per_archive(games_df, 20))
    with settings(spark, {"optimizer.windowGroupLimitThreshold": 10}):
        assert_same_rows(offsets.limit_games_per_archive(games_df, 20), expected)


def test_limited_ingest_overwrites_full_ingest(
    spark, awkward_data, tmp_path, monkeypatch
):
    blocks_path = get_table_path(awkward_data, "archive_blocks")
    scores_df = load(spark, awkward_data, "engine_scores")
    games_by_archive = defaultdict(list)
    for game in archived_games(awkward_data):
        games_by_archive[game.archive_id].append(game)

    ingest.ingest_archives(spark, blocks_path, scores_df, str(tmp_path))
    assert_ingested(
        spark, tmp_path, archived_games(awkward_data), position_scores(awkward_data)
    )
    index_df = OFFSET_INDEX.read(spark, f"{tmp_path}/index")
    assert index_df.count() == len(archived_games(awkward_data))

    # A stale index, built before the archives grew, must not affect which games the limit selects.
    OFFSET_INDEX.replace(index_df.limit(1), f"{tmp_path}/index")
    stale_index_files = list_parquet_files(tmp_path / "index")
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 0)
    ingest.ingest_archives(spark, blocks_path, scores_df, str(tmp_path), max_games=6)
    assert_ingested(
        spark,
        tmp_path,
        [game for games in games_by_archive.values() for game in games[:6]],
        position_scores(awkward_data),
    )
    assert list_parquet_files(tmp_path / "index") == stale_index_files


def test_validation_stores_pgn_of_accepted_and_rejected_games(
    spark, awkward_data, tmp_path
):
    ingest.validate_games(
        spark,
        load(spark, awkward_data, "pgn_games"),
        load(spark, awkward_data, "engine_scores"),
        str(tmp_path),
    )
    validation_results = [
        game.verdict(position_scores(awkward_data))
        for game in delivered_games(awkward_data)
    ]
    accepted = [row for row in validation_results if row["status"] == "ok"]
    assert_same_rows(
        GAMES.read(spark, f"{tmp_path}/accepted"), accepted, list(GAMES.columns)
    )
    assert_same_rows(
        QUARANTINE.read(spark, f"{tmp_path}/quarantine"),
        [row for row in validation_results if row["status"] != "ok"],
    )


def test_ingest_resumes_after_each_write_failure_without_loss_or_duplicates(
    spark, awkward_data, tmp_path
):
    games_df, scores_df, initial_checkpoints_df = (
        load(spark, awkward_data, name)
        for name in ("pgn_games", "engine_scores", "ingest_checkpoints")
    )
    pending_keys = {
        (row.archive_id, row.game_offset)
        for row in queries.pending_games(spark, awkward_data).collect()
    }

    def run_ingest(resume: bool = True):
        output_dir = str(tmp_path)
        games_per_step = len(pending_keys) // 3 + 1
        return ingest.resume_ingest(
            spark,
            games_df,
            scores_df,
            output_dir,
            f"{output_dir}/checkpoints",
            resume,
            initial_checkpoints_df,
            games_per_step,
        )

    def read_processed_keys() -> set[tuple]:
        written = INGESTED_SILVER.read_or_empty(spark, f"{tmp_path}/silver").collect()
        rejected = QUARANTINE.read_or_empty(spark, f"{tmp_path}/quarantine").collect()
        return {(row.archive_id, row.game_offset) for row in written + rejected}

    max_offsets = {}
    for table_name, occurrence in [
        ("ledger", 1),
        ("quarantine", 1),
        ("checkpoints", 1),
        ("silver", 2),
    ]:
        with stop_before_write(table_name, occurrence):
            run_ingest()
        previous_offsets, max_offsets = max_offsets, read_checkpoint_offsets(
            spark, tmp_path / "checkpoints"
        )
        assert all(
            max_offsets[archive_id] >= offset
            for archive_id, offset in previous_offsets.items()
        )
        assert all(
            offset > max_offsets.get(archive_id, -1)
            for archive_id, offset in pending_keys - read_processed_keys()
        )
    assert max_offsets and pending_keys - read_processed_keys()

    state = collect_rows(run_ingest())
    expected = [
        game
        for game in delivered_games(awkward_data)
        if (game.archive_id, game.game_offset) in pending_keys
    ]
    assert_ingested(spark, tmp_path, expected, position_scores(awkward_data))
    assert_same_rows(queries.ingest_resume(spark, awkward_data), state)

    files_before, max_offsets = list_parquet_files(tmp_path), read_checkpoint_offsets(
        spark, tmp_path / "checkpoints"
    )
    assert_same_rows(run_ingest(), state)
    assert list_parquet_files(tmp_path) == files_before

    run_ingest(resume=False)
    assert_ingested(
        spark, tmp_path, delivered_games(awkward_data), position_scores(awkward_data)
    )
    assert read_checkpoint_offsets(spark, tmp_path / "checkpoints") == max_offsets


def test_large_steps_scan_score_log_once_and_materialize_pgn_once(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 0)
    games_df, scores_df = (
        load(spark, awkward_data, name) for name in ("pgn_games", "engine_scores")
    )
    games_per_step = len(delivered_games(awkward_data)) // 3 + 1
    with plans_run(spark) as plans:
        ingest.resume_ingest(
            spark,
            games_df,
            scores_df,
            str(tmp_path),
            None,
            games_per_step=games_per_step,
        )
    assert len(list(tmp_path.glob("silver/batch=*"))) == 3
    assert (
        sum(bool(re.search("Location: .*engine_scores", plan)) for plan in plans) == 1
    )
    pgn_write_paths = re.findall(r"Arguments: (file:\S+), .*\bpgn\b", "".join(plans))
    assert len({path for path in pgn_write_paths if "/quarantine/" not in path}) == 1
    assert_ingested(
        spark, tmp_path, delivered_games(awkward_data), position_scores(awkward_data)
    )


def test_engine_searches_each_position_once_across_large_steps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", 0)
    (tmp_path / "a.pgn").write_text(club_game("1. e4") + club_game("1. e4 e5"))
    scores = make_on_demand_scores(f"{tmp_path}/log", ENGINE)
    silver_df = ingest.ingest_incremental(
        spark, str(tmp_path), scores, f"{tmp_path}/lake", games_per_step=1
    )
    assert sorted(row.move for row in silver_df.collect()) == ["e4", "e4", "e5"]
    assert spark.read.parquet(f"{tmp_path}/log").count() == 3


def test_unterminated_game_triggers_no_rewrite_until_scored(
    spark, empty_data, tmp_path
):
    (tmp_path / "a.pgn").write_text(club_game("1. e4") + club_game("1. d4").rstrip())
    output_dir = f"{tmp_path}/lake"
    empty_scores_df = load(spark, empty_data, "engine_scores")
    assert ingest.ingest_incremental(
        spark, str(tmp_path), empty_scores_df, output_dir
    ).isEmpty()
    files_before = set(tmp_path.rglob("*"))
    ingest.ingest_incremental(spark, str(tmp_path), empty_scores_df, output_dir)
    assert set(tmp_path.rglob("*")) == files_before
    silver_df = ingest.ingest_incremental(
        spark,
        str(tmp_path),
        make_on_demand_scores(f"{tmp_path}/log", ENGINE),
        output_dir,
    )
    assert sorted(row.move for row in silver_df.collect()) == ["d4", "e4"]
    assert QUARANTINE.read(spark, f"{output_dir}/quarantine").isEmpty()


def test_ingest_rejects_zero_games_per_step(spark, awkward_data, tmp_path):
    games_df = load(spark, awkward_data, "pgn_games")
    scores_df = load(spark, awkward_data, "engine_scores")
    with pytest.raises(ValueError, match="at least one game"):
        ingest.resume_ingest(
            spark,
            games_df,
            scores_df,
            str(tmp_path),
            f"{tmp_path}/checkpoints",
            games_per_step=0,
        )


def test_quarantined_game_is_ingested_once_missing_score_arrives(
    spark, awkward_data, tmp_path
):
    games_df, scores_df = (
        load(spark, awkward_data, name) for name in ("pgn_games", "engine_scores")
    )

    def ingest_and_count(scores):
        ingest.resume_ingest(
            spark, games_df, scores, str(tmp_path), f"{tmp_path}/checkpoints"
        )
        return INGESTED_SILVER.read(spark, f"{tmp_path}/silver").count()

    initial_count = ingest_and_count(
        scores_df.filter("pmod(hash(position_key), 20) > 0")
    )
    with stop_before_write("quarantine"):
        ingest_and_count(scores_df)
    assert ingest_and_count(scores_df) > initial_count
    assert_ingested(
        spark, tmp_path, delivered_games(awkward_data), position_scores(awkward_data)
    )


def test_incremental_ingest_handles_appended_new_and_moved_archives(spark, tmp_path):
    input_dir = tmp_path / "pgn"
    output_dir = tmp_path / "lake"
    input_dir.mkdir()
    movetexts = ["1. e4 e5", "1. Ke2", "1. d4 d5 2. c4", "1. c4 c5 2. Nc3 Nc6", "1. f4"]
    full_pgn = "".join(map(club_game, movetexts))

    def run_ingest(path=input_dir, **options) -> list[str]:
        silver_df = ingest.ingest_incremental(
            spark,
            str(path),
            make_on_demand_scores(f"{output_dir}/log", ENGINE),
            str(output_dir),
            **options,
        )
        return sorted(row.move for row in silver_df.collect())

    (input_dir / "a.pgn").write_text(full_pgn[: full_pgn.index("Nc6") + 2])
    assert run_ingest(selection=Selection(lowest=2 * len(club_game("1. e4")))) == [
        "c4",
        "d4",
        "d5",
    ]
    assert [
        row.status
        for row in QUARANTINE.read(spark, f"{output_dir}/quarantine").collect()
    ] == ["malformed"]

    (input_dir / "a.pgn").write_text(full_pgn)
    (input_dir / "b.pgn").write_text(club_game("1. e4"))
    with stop_before_write("silver", occurrence=2):
        run_ingest(games_per_step=2)
    moves = run_ingest()
    assert moves == sorted("e4 e5 d4 d5 c4 c4 c5 Nc3 Nc6 f4 e4".split())
    assert [
        row.status
        for row in QUARANTINE.read(spark, f"{output_dir}/quarantine").collect()
    ] == ["illegal_move"]
    searched_keys = [
        row.position_key for row in spark.read.parquet(f"{output_dir}/log").collect()
    ]
    assert len(searched_keys) == len(set(searched_keys)) == 11

    files_before = list_parquet_files(output_dir)
    assert (
        run_ingest(shutil.copytree(input_dir, tmp_path / "moved")) == moves
        and list_parquet_files(output_dir) == files_before
    )


def test_incremental_ingest_does_not_reread_processed_games_or_their_silver(
    spark, tmp_path, monkeypatch
):
    games = [club_game(f"1. {file}4") for file in "abcde"]
    ingest_args = (
        spark,
        str(tmp_path),
        make_on_demand_scores(f"{tmp_path}/log", ENGINE),
        f"{tmp_path}/lake",
    )
    (tmp_path / "a.pgn").write_text("".join(games[:3]) + games[3][:20])
    ingest.ingest_incremental(*ingest_args)
    original_read_range = source.read_range
    game_size = len(games[0])

    def guarded_read_range(uri: str, start: int, length: int) -> bytes:
        if start < 2 * game_size:
            raise OSError("read finished games")
        return original_read_range(uri, start, length)

    monkeypatch.setattr(source, "read_range", guarded_read_range)
    monkeypatch.setattr(indexed, "read_range", guarded_read_range)
    (tmp_path / "a.pgn").write_text("".join(games))
    first_batch_contents = {
        file: file.read_bytes()
        for file in list_parquet_files(tmp_path / "lake/silver/batch=1")
    }
    for file, content in first_batch_contents.items():
        file.write_bytes(bytes(len(content)))
    silver_df = ingest.ingest_incremental(*ingest_args).select("game_offset", "move")
    for file, content in first_batch_contents.items():
        file.write_bytes(content)
    assert first_batch_contents
    assert sorted(silver_df.collect()) == [
        (game_no * game_size, f"{file}4") for game_no, file in enumerate("abcde")
    ]


def test_incremental_ingest_after_full_ingest_creates_no_duplicates(spark, tmp_path):
    (tmp_path / "a.pgn").write_text(club_game("1. e4") + club_game("1. d4"))
    ingest_args = (
        spark,
        str(tmp_path),
        make_on_demand_scores(f"{tmp_path}/log", ENGINE),
        f"{tmp_path}/lake",
    )
    ingest.ingest_archives(*ingest_args)
    (tmp_path / "b.pgn").write_text(club_game("1. c4"))
    assert sorted(
        row.move for row in ingest.ingest_incremental(*ingest_args).collect()
    ) == ["c4", "d4", "e4"]


def test_games_with_same_id_and_offset_in_different_archives_stay_distinct(
    spark, tmp_path
):
    (tmp_path / "a.pgn").write_text(
        club_game("1. e4 {[%clk 0:01:00]} e5 2. d4 {[%clk 0:00:45]}")
    )
    (tmp_path / "b.pgn").write_text(
        club_game("1. c4 {[%clk 0:00:20]} c5 2. d3 {[%clk 0:00:10]}")
    )
    ingest.ingest_archives(
        spark,
        str(tmp_path),
        make_on_demand_scores(f"{tmp_path}/log", ENGINE),
        f"{tmp_path}/ingest",
    )
    silver_df = catalog.read_delivered(spark, f"{tmp_path}/ingest/silver")
    assert upkeep.merge_silver(silver_df, f"{tmp_path}/merged").count() == 6
    features_df = gold.build_gold(spark, f"{tmp_path}/merged", f"{tmp_path}/gold")
    time_ratios = dict(features_df.select("move", "time_ratio").collect())
    assert (len(time_ratios), time_ratios["d4"], time_ratios["d3"]) == (6, 0.25, 0.5)
    reports.publish_reports(spark, f"{tmp_path}/merged", f"{tmp_path}/reports")
    assert spark.read.parquet(f"{tmp_path}/reports/silver_totals").first()[:3] == (
        6,
        1,
        2,
    )
    assert spark.read.parquet(f"{tmp_path}/reports/duplicate_moves").isEmpty()


def test_restarted_study_reuses_completed_stages(spark, awkward_data, tmp_path):
    blocks_path = get_table_path(awkward_data, "archive_blocks")
    scores_df = load(spark, awkward_data, "engine_scores")
    with stop_before_write("rating_report"):
        study.run_study(spark, blocks_path, scores_df, str(tmp_path))
    files_before = list_parquet_files(tmp_path)

    report = collect_rows(
        study.run_study(
            spark, f"{tmp_path}/archives-no-longer-there", scores_df, str(tmp_path)
        )
    )
    assert files_before <= list_parquet_files(tmp_path)
    updated_tables = {
        path.relative_to(tmp_path).parts[0]
        for path in list_parquet_files(tmp_path) - files_before
    }
    assert updated_tables == {"rating_report", "progress"}
    silver_df = INGESTED_SILVER.read(spark, f"{tmp_path}/silver")
    assert sum(row["moves"] for row in report) == silver_df.count() > 0

    INGESTED_SILVER.append(silver_df.limit(1), f"{tmp_path}/silver")
    with pytest.raises(RuntimeError, match="but gold has"):
        study.run_study(spark, blocks_path, scores_df, str(tmp_path))
    assert_same_rows(
        study.run_study(spark, blocks_path, scores_df, str(tmp_path), edition=2), report
    )
