"""Compare the game parsing and replay queries with a pure-Python reference implementation."""

import json
from collections import Counter, defaultdict
from contextlib import suppress

from plyscope.queries import archives, games
from tests.plain_ingest import (
    archived_games,
    delivered_games,
    classify_move,
    position_scores,
)
from tests.support import assert_same_rows, read_table_rows


def judgement_counts(judgements: list) -> dict:
    counts = Counter(judgements)
    return {
        "moves": len(judgements),
        "inaccuracies": counts["Inaccuracy"],
        "mistakes": counts["Mistake"],
        "blunders": counts["Blunder"],
        "error_rate": 1 - counts[None] / len(judgements),
    }


def test_edge_case_games_cover_every_validation_status(awkward_data):
    status_counts = Counter(
        game.verdict(position_scores(awkward_data))["status"]
        for game in delivered_games(awkward_data)
    )
    assert set(status_counts) == {
        "ok",
        "bad_rating",
        "malformed",
        "no_moves",
        "illegal_move",
        "missing_score",
    }
    assert status_counts["ok"] > 40


def test_mainline_moves_and_clocks(spark, data):
    expected = [row for game in delivered_games(data) for row in game.plies()]
    assert_same_rows(games.mainline_moves(spark, data), expected)
    assert_same_rows(games.move_clocks(spark, data), expected)


def test_game_positions(spark, data):
    expected = [
        game.key | {"ply": ply, "board_fen": key.split()[0], "position_key": key}
        for game in delivered_games(data)
        if game.playable
        for ply, key in enumerate(game.positions, game.first_ply - 1)
    ]
    assert_same_rows(games.game_positions(spark, data), expected)


def test_game_validation(spark, data):
    expected = [game.verdict(position_scores(data)) for game in delivered_games(data)]
    assert_same_rows(games.game_validation(spark, data), expected)


def test_unscored_positions(spark, data):
    keys_per_game = [game.positions for game in delivered_games(data) if game.playable]
    occurrences = Counter(
        key
        for keys in keys_per_game
        for key in keys
        if key not in position_scores(data)
    )
    game_counts = Counter(key for keys in keys_per_game for key in set(keys))
    search_counts = Counter(
        row["position_key"] for row in read_table_rows(data, "engine_scores")
    )
    expected = [
        {
            "position_key": key,
            "occurrences": count,
            "games": game_counts[key],
            "failed_searches": search_counts[key],
        }
        for key, count in occurrences.items()
    ]
    assert expected
    assert_same_rows(games.unscored_positions(spark, data), expected)


def test_annotated_move_scores(spark, data):
    expected = [row for game in delivered_games(data) for row in game.annotated()]
    assert_same_rows(games.annotated_move_scores(spark, data), expected)


def test_annotations_to_silver(spark, data):
    default_chances = {
        "winning_chance": 0.0,
        "drawing_chance": 1.0,
        "losing_chance": 0.0,
    }
    expected = [
        row | game.metadata() | default_chances | {"board_fen": key.split()[0]}
        for game in delivered_games(data)
        if game.verdict(scores={})["status"] == "missing_score"
        for row, key in zip(game.annotated(), game.positions[1:])
    ]
    assert expected
    assert_same_rows(games.annotations_to_silver(spark, data), expected)


def test_player_error_profiles(spark, data):
    judgements = defaultdict(list)
    game_keys = defaultdict(set)
    for game in delivered_games(data):
        for row in game.annotated():
            player = game.tags.get("White" if row["turn"] else "Black", "?")
            judgements[player].append(row["judgement"])
            game_keys[player].add((game.archive_id, game.game_offset))
    expected = [
        {"player": name, "games": len(game_keys[name])}
        | judgement_counts(judgements[name])
        for name in game_keys
    ]
    assert_same_rows(games.player_error_profiles(spark, data), expected)


def test_annotation_engine_agreement(spark, data):
    pair_counts = Counter(
        (
            str(annotated["judgement"]),
            str(classify_move(scored["cp_score"], scored["eval_delta"])),
        )
        for game in delivered_games(data)
        for annotated, scored in zip(
            game.annotated(), game.scored(position_scores(data))
        )
    )
    expected = [
        {
            "annotation_judgement": annotated,
            "engine_judgement": scored,
            "moves": count,
            "share": count / pair_counts.total(),
        }
        for (annotated, scored), count in pair_counts.items()
    ]
    assert_same_rows(games.annotation_engine_agreement(spark, data), expected)


def test_archives_are_split_indexed_and_summarised(spark, data):
    next_game_no = Counter()
    expected = []
    for game in archived_games(data):
        summary = {
            column: game.tags.get(column.title(), "?")
            for column in ("event", "white", "black")
        } | {
            "result_text": game.tags.get("Result", "*"),
            "moves": len(game.moves) if game.well_formed else None,
        }
        expected.append(
            game.key
            | summary
            | {"pgn": game.pgn, "game_no": next_game_no[game.archive_id]}
        )
        next_game_no[game.archive_id] += 1
    assert_same_rows(archives.archive_split_games(spark, data), expected)
    assert_same_rows(archives.archive_offset_index(spark, data), expected)
    assert_same_rows(archives.archive_game_summaries(spark, data), expected)


def test_archive_to_silver(spark, data):
    expected = [
        row
        for game in archived_games(data)
        for row in game.silver(position_scores(data))
    ]
    assert expected
    assert_same_rows(archives.archive_to_silver(spark, data), expected)


def test_archive_to_rating_report(spark, data):
    time_control_names = {
        1: "UNLIMITED",
        2: "STANDARD",
        3: "RAPID",
        4: "BLITZ",
        5: "BULLET",
    }
    bin_edges = [float("-inf"), *range(800, 2601, 200), float("inf")]
    judgements = defaultdict(list)
    game_keys = defaultdict(set)
    for game in archived_games(data):
        for row in game.silver(position_scores(data)):
            rating = row["white_elo" if row["turn"] else "black_elo"]
            category = next(
                f"({low}, {high}]"
                for low, high in zip(bin_edges, bin_edges[1:])
                if rating <= high
            )
            judgements[time_control_names[row["time_control"]], category].append(
                classify_move(row["cp_score"], row["eval_delta"])
            )
            game_keys[time_control_names[row["time_control"]], category].add(
                (game.archive_id, game.game_offset)
            )
    expected = [
        {
            "time_control_type": group_key[0],
            "category": group_key[1],
            "games": len(game_keys[group_key]),
        }
        | judgement_counts(judgements[group_key])
        for group_key in game_keys
    ]
    assert_same_rows(archives.archive_to_rating_report(spark, data), expected)


def test_ingest_resume(spark, data):
    checkpoints = {}
    for row in read_table_rows(data, "ingest_checkpoints"):
        with suppress(ValueError):
            if (
                type(offset := json.loads(row["payload"] or "").get("max_offset"))
                is int
            ):
                checkpoints[row["archive_id"]] = offset
    counts = defaultdict(Counter)
    max_offsets = dict(checkpoints)
    for game in delivered_games(data):
        if game.game_offset <= checkpoints.get(game.archive_id, -1):
            counts[game.archive_id]["skipped_games"] += 1
        elif rows := game.silver(position_scores(data)):
            counts[game.archive_id].update(written_games=1, written_moves=len(rows))
            max_offsets[game.archive_id] = game.game_offset
        else:
            counts[game.archive_id]["rejected_games"] += 1
    zero_counts = dict.fromkeys(
        ["skipped_games", "written_games", "rejected_games", "written_moves"], 0
    )
    expected = [
        zero_counts
        | dict(totals)
        | {"archive_id": archive_id, "max_offset": max_offsets.get(archive_id)}
        for archive_id, totals in counts.items()
    ]
    assert_same_rows(archives.ingest_resume(spark, data), expected)
