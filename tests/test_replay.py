"""Test move replay against hand-computed positions and a brute-force reference implementation."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plyscope.functions.replay import _replay_in_chunks, position_keys
from tests.plain_chess import START_FEN, Position
from tests.plain_ingest import Game
from tests.samples import TACTICAL_START_FENS, random_moves


def replay(spark, games: list[tuple[str | None, list[str] | None]]) -> list[list[str]]:
    df = spark.createDataFrame(games, "fen string, moves array<string>")
    return [
        row[0]
        for row in df.select(position_keys(F.col("fen"), F.col("moves"))).collect()
    ]


@pytest.mark.parametrize(
    ("fen", "depth", "published_count"),
    [
        (START_FEN, 2, 400),
        (
            "r3k2r/p1ppqpb1/bn2pnp1/3PN3/1p2P3/2N2Q1p/PPPBBPPP/R3K2R w KQkq - 0 1",
            2,
            2039,
        ),
        ("8/2p5/3p4/KP5r/1R3p1k/8/4P1P1/8 w - - 0 1", 3, 2812),
        ("rnbq1k1r/pp1Pbppp/2p5/8/2B5/8/PPP1NnPP/RNBQK2R w KQ - 1 8", 2, 1486),
    ],
)
def test_reference_move_generator_matches_published_perft_counts(
    fen, depth, published_count
):
    positions = [Position.from_fen(fen)]
    for _ in range(depth):
        positions = [
            position.after(move)
            for position in positions
            for move in position.legal_moves()
        ]
    assert len(positions) == published_count


def test_replay_matches_hand_computed_positions(spark):
    special_moves = "e4 d5 e5 f5 exf6 Nc6 fxg7 Be6 gxh8=Q Qd7 Nf3 O-O-O Be2 Nf6 O-O Bh6 d3 Rxh8 Nbd2"
    pinned_knight_moves = "d4 e6 e4 Bb4+ Nc3 Nf6 Ne2"
    special_keys, pinned_keys, unparsed_keys = replay(
        spark,
        [
            (None, special_moves.split()),
            (None, pinned_knight_moves.split()),
            ("junk", None),
        ],
    )
    assert special_keys[1] == "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b KQkq -"
    assert (
        special_keys[4] == "rnbqkbnr/ppp1p1pp/8/3pPp2/8/8/PPPP1PPP/RNBQKBNR w KQkq f6"
    )
    assert special_keys[9] == "r2qkbnQ/ppp1p2p/2n1b3/3p4/8/8/PPPP1PPP/RNBQKBNR b KQq -"
    assert (
        special_keys[19] == "2k4r/pppqp2p/2n1bn1b/3p4/8/3P1N2/PPPNBPPP/R1BQ1RK1 b - -"
    )
    assert (
        pinned_keys[7]
        == "rnbqk2r/pppp1ppp/4pn2/8/1b1PP3/2N5/PPP1NPPP/R1BQKB1R b KQkq -"
    )
    assert unparsed_keys is None


def test_replay_stops_before_illegal_move(spark):
    cases = {
        "too far": (START_FEN, "e4 e5 Ke3"),
        "ambiguous": (START_FEN, "Nf3 a6 d3 a5 Nd2"),
        "check ignored": (START_FEN, "e4 f5 Qh5 a6"),
        "jump over a piece": (START_FEN, "Nf3 a6 f4"),
        "pawn pushes into a piece": (START_FEN, "e4 e5 e5"),
        "pawn takes nothing": (START_FEN, "exd3"),
        "late en passant": (START_FEN, "e4 a6 e5 d5 a3 a5 exd6"),
        "en passant opens the rank": ("4k3/8/8/q2pP2K/8/8/8/8 w - d6 0 9", "exd6"),
        "check uncovered by en passant ignored": (
            "8/8/8/k2pP2Q/8/8/7p/K7 w - d6 0 9",
            "exd6 h1=N",
        ),
        "castling out of check": ("4k3/4r3/8/8/8/8/8/4K2R w K - 0 1", "O-O"),
        "castling through check": ("4kr2/8/8/8/8/8/8/4K2R w K - 0 1", "O-O"),
        "castling past a knight": ("4k3/8/8/8/8/8/8/RN2K3 w Q - 0 1", "O-O-O"),
        "castling after the rook came back": (
            "4k3/8/8/8/8/8/8/4K2R w K - 0 1",
            "Rh2 Ke7 Rh1 Ke8 O-O",
        ),
        "check by castling ignored": ("5k2/p7/8/8/8/8/8/4K2R w K - 0 1", "O-O a6"),
        "no promotion named": ("4k3/P7/8/8/8/8/8/4K3 w - - 0 1", "a8"),
        "early promotion": (START_FEN, "e4=Q"),
    }
    games = [(fen, moves.split()) for fen, moves in cases.values()]
    unplayed_counts = {
        name: len(moves) + 1 - len(keys)
        for name, (_, moves), keys in zip(cases, games, replay(spark, games))
    }
    assert unplayed_counts == dict.fromkeys(cases, 1)


def test_replay_matches_reference_on_random_games_with_illegal_moves(spark):
    rng = random.Random(11)
    games = [
        (fen, random_moves(rng, fen, 30, slips=0.05))
        for fen in TACTICAL_START_FENS * 30
    ]
    expected = [
        Game(0, 0, f'[FEN "{fen}"]\n' + " ".join(moves)).positions
        for fen, moves in games
    ]
    assert (
        50
        < sum(len(keys) == len(moves) for keys, (_, moves) in zip(expected, games))
        < len(games) - 50
    )
    assert replay(spark, games) == expected


def test_peak_memory_does_not_grow_with_batch_size():
    def measure_peak_memory(num_games: int) -> int:
        batch = pa.array([START_FEN] * num_games), pa.array(
            [["Nf3", "Nf6", "Ng1", "Ng8"] * 15] * num_games
        )
        tracemalloc.start()
        try:
            assert (
                sum(len(chunk.flatten()) for chunk in _replay_in_chunks(iter([batch])))
                == 61 * num_games
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(5_000) < 1.5 * measure_peak_memory(1_000)


def test_positions_stay_aligned_with_games_across_chunks(spark):
    games = [
        (None, ["Nf3", "Nf6", "Ng1", "Ng8"] * 50),
        (None, None),
        (None, ["e4", "e4"]),
        (None, []),
    ]
    df = spark.createDataFrame(games * 600, "fen string, moves array<string>").coalesce(
        1
    )
    keys_df = df.select(position_keys(F.col("fen"), F.col("moves")))
    assert [row[0] for row in keys_df.collect()] == replay(spark, games) * 600
