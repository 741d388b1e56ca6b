"""Sketch estimates stay within their error bounds of the exact values."""

from collections import Counter

import pytest

from plyscope.functions.labels import TIME_CONTROLS
from plyscope.operators.sketches import QUANTILES
from plyscope.queries import silver
from tests.support import collect_rows, settings, read_table_rows


def group_moves_by_time_control(data_dir: str) -> dict[str, list[dict]]:
    rows = [
        row | {"player_elo": row["white_elo" if row["turn"] else "black_elo"]}
        for row in read_table_rows(data_dir, "silver_moves")
    ]
    groups = {
        name: [row for row in rows if row["time_control"] == code]
        for code, name in enumerate(TIME_CONTROLS)
    }
    return {name: group for name, group in groups.items() if group} | {"ALL": rows}


def test_distinct_counts(spark, data):
    groups = group_moves_by_time_control(data)
    estimates = collect_rows(silver.approx_distinct_counts(spark, data))
    assert sorted(row["time_control_type"] for row in estimates) == sorted(groups)
    for estimate in estimates:
        moves = groups[estimate["time_control_type"]]
        assert estimate["moves"] == len(moves)
        assert estimate["games"] == pytest.approx(
            len({(m["game_id"], m["game_offset"]) for m in moves}), rel=0.03
        )
        assert estimate["boards"] == pytest.approx(
            len({m["board_fen"] for m in moves}), rel=0.03
        )


def test_quantiles(spark, data):
    groups = group_moves_by_time_control(data)
    estimates = collect_rows(silver.approx_move_quantiles(spark, data))
    num_clock_groups = (
        sum(
            any(move["clock"] is not None for move in group)
            for group in groups.values()
        )
        - 1
    )
    assert len(estimates) == 3 * (len(groups) - 1) + num_clock_groups
    for estimate in estimates:
        values = [
            v
            for move in groups[estimate["time_control_type"]]
            if (v := move[estimate["measure"]]) is not None
        ]
        assert estimate["value_count"] == len(values)
        for name, quantile in QUANTILES.items():
            assert estimate[name] in values
            assert (
                sum(value < estimate[name] for value in values)
                <= (quantile + 0.002) * len(values) + 1
            )
            assert (
                sum(value <= estimate[name] for value in values)
                >= (quantile - 0.002) * len(values) - 1
            )


@pytest.mark.parametrize("batch_rows", [100, 10_000])
def test_frequent_boards(spark, data, batch_rows):
    counts = Counter(
        move["board_fen"] for move in group_moves_by_time_control(data)["ALL"]
    )
    max_error = 0.00025 * counts.total()
    with settings(spark, {"execution.arrow.maxRecordsPerBatch": batch_rows}):
        estimates = dict(silver.approx_frequent_boards(spark, data).collect())
    assert (
        set(estimates)
        >= {board for board, count in counts.items() if count >= 2 * max_error}
        != set()
    )
    assert all(
        counts[board] >= max_error and 0 <= counts[board] - estimate <= max_error
        for board, estimate in estimates.items()
    )


def test_empty_table(spark, empty_data):
    assert list(
        map(tuple, silver.approx_distinct_counts(spark, empty_data).collect())
    ) == [("ALL", 0, 0, 0)]
    assert silver.approx_move_quantiles(spark, empty_data).count() == 0
    assert silver.approx_frequent_boards(spark, empty_data).count() == 0
