"""Boundary-case tests for the column expressions, with hand-computed expected values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plyscope.functions import boards, clocks, labels, movetext, scores, sharpness, tags
from plyscope.functions.bins import (
    RATING_BINS,
    RATING_GAP_BINS,
    EqualWidthBins,
    is_finite,
)
from plyscope.operators.checkpoints import max_offset

INF, NAN = math.inf, math.nan


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` (one argument or a tuple) to its value."""

    def assert_cases(
        function, arg_types: str, cases: dict, tolerance: float | None = None
    ):
        schema = ", ".join(
            f"argument_{i} {dtype}" for i, dtype in enumerate(arg_types.split())
        )
        df = spark.createDataFrame(
            [key if isinstance(key, tuple) else (key,) for key in cases], schema
        )
        actual = dict(
            zip(
                cases,
                (
                    row[0]
                    for row in df.select(function(*map(F.col, df.columns))).collect()
                ),
            )
        )
        assert actual == (
            cases
            if tolerance is None
            else pytest.approx(cases, abs=tolerance, nan_ok=True)
        )

    return assert_cases


def test_parses_and_classifies_time_controls(check):
    def parse(text):
        game_time, increment = clocks.parse_time_control(text)
        return F.struct(
            labels.time_control_type(
                clocks.classify_time_control(game_time, increment)
            ),
            game_time,
            increment,
        )

    untimed = [
        None,
        "",
        "-",
        "?",
        "*",
        "Unlimited",
        "300+",
        "+3",
        "40/7200+30",
        "1" * 16,
        "5+" + "1" * 16,
        "٣٠٠",
    ]
    timed = {
        "139+1": ("BULLET", 139, 1),
        "180": ("BLITZ", 180, 0),
        "0+5": ("BLITZ", 0, 5),
        " 300 + 3 ": ("BLITZ", 300, 3),
        "*479": ("BLITZ", 479, 0),
        "480++0": ("RAPID", 480, 0),
        "1499": ("RAPID", 1499, 0),
        "1500+0": ("STANDARD", 1500, 0),
        "40/7200:3600": ("STANDARD", 40, 7200),
    }
    check(parse, "string", dict.fromkeys(untimed, ("UNLIMITED", None, 0)) | timed)


def test_judgement_threshold_boundaries(check):
    judgement_by_cp = {
        54: None,
        55: "Inaccuracy",
        110: "Inaccuracy",
        111: "Mistake",
        168: "Mistake",
        169: "Blunder",
    }
    cases = {
        (sign * cp, sign * cp): label
        for cp, label in judgement_by_cp.items()
        for sign in (1, -1)
    }
    cases |= {(1400, 500): None, (-100000, -1): None, (-99999, -199999): "Blunder"}
    check(
        lambda cp, delta: scores.judgement(scores.win_swing(cp, delta)),
        "bigint bigint",
        cases,
    )


def test_converts_mate_scores_to_centipawns(check):
    cases = {
        (35, None, True): 35,
        (None, 3, False): 99997,
        (None, -2, True): -99998,
        (None, 0, True): -100000,
        (None, 0, False): 100000,
        (None, None, True): None,
    }
    check(scores.white_cp, "bigint int boolean", cases)
    check(scores.mate_distance, "int", {-2: -2.0, 0: INF, None: INF})


def test_time_ratio_returns_nan_or_infinity_on_division_by_zero(check):
    cases = {
        (180.0, 2, 175.0): 7 / 182,
        (10.0, 0, 25.0): -1.5,
        (0.0, 0, 0.0): NAN,
        (0.0, 0, 1.0): -INF,
        (0.0, 0, None): 0.0,
        (None, 2, 180.0): 0.0,
    }
    check(clocks.time_ratio, "double bigint double", cases, tolerance=0)


def test_maps_codes_to_labels(check):
    check(
        labels.time_control_type,
        "bigint",
        {-1: None, 0: "UNKNOWN", 5: "BULLET", 6: None, 2**40: None},
    )
    check(labels.piece_type, "bigint", {0: None, 1: "PAWN", 6: "KING", None: None})


def test_step_bins_are_right_closed(check):
    ratings = {
        0: "(-inf, 800]",
        800: "(-inf, 800]",
        801: "(800, 1000]",
        2600: "(2400, 2600]",
        10**18: "(2600, inf]",
    }
    check(
        lambda elo: RATING_BINS.category(RATING_BINS.breakpoint(elo)),
        "bigint",
        ratings | {None: None},
    )
    check(
        RATING_GAP_BINS.breakpoint,
        "bigint",
        {-2001: -2000, -199: 0, 0: 0, 1: 200, 2200: 2200, 2201: INF},
    )


@pytest.mark.parametrize(
    "bins",
    [
        EqualWidthBins(99),
        EqualWidthBins(49),
        EqualWidthBins(99, high=100.0),
        EqualWidthBins(7, -0.3, 0.4),
    ],
)
def test_equal_width_bins_match_numpy_at_bin_edges(spark, bins):
    edges = np.linspace(bins.low, bins.high, bins.count + 1)
    ratios = [
        spent / available * bins.high
        for available in range(1, 200)
        for spent in range(available + 1)
    ]
    values = np.concatenate(
        [ratios, edges, np.nextafter(edges, INF), np.nextafter(edges, -INF)]
    )
    df = spark.createDataFrame(
        [(value,) for value in [*values.tolist(), NAN, INF, -INF, None]], "value double"
    )
    bin_indices = [
        row[0]
        for row in df.select(bins.index(F.col("value")).alias("bin")).dropna().collect()
    ]
    assert np.bincount(bin_indices).tolist() == np.histogram(values, edges)[0].tolist()


def test_is_finite(check):
    check(
        is_finite,
        "double",
        {1e308: True, INF: False, -INF: False, NAN: False, None: None},
    )


def test_sharpness_measures(check):
    arg_types = "double double"
    check(
        sharpness.sharp_logit,
        arg_types,
        {(0.3, 0.7): INF, (0.25, 0.25): 1 / math.log(3) ** 2},
        1e-12,
    )
    check(
        sharpness.sharp_harmonic,
        arg_types,
        {(0.5, 0.5): 1, (1.0, 0.0): 0, (None, 0.1): None},
        1e-11,
    )
    check(
        sharpness.sharp_entropy,
        arg_types,
        {(0.5, 0.5): math.log(2), (0.0, 0.0): 0},
        1e-12,
    )
    check(
        sharpness.sharp_gaussian,
        arg_types,
        {(0.5, 0.5): 1, (0.4, 0.5): 0.9 * math.exp(-0.5)},
        1e-12,
    )


def test_board_tensor(check):
    white_indices = [*range(8, 16), 65, 70, 130, 133, 192, 199, 259, 324]
    black_indices = [*range(432, 440), 505, 510, 570, 573, 632, 639, 699, 764]
    cases = {
        boards.STARTING_FEN.split()[0]: white_indices + black_indices,
        None: None,
        "8/8/8/8/8/8/8/8": [],
        "7k/8/8/8/8/8/8/P7": [0, 767],
    }
    check(lambda board: boards.tensor_ones(boards.board_tensor(board)), "string", cases)
    check(
        boards.board_tensor,
        "string",
        {"8/8/8/8/8/8/8/4K3": [0] * 324 + [1] + [0] * 443},
    )


def test_first_ply_is_null_for_invalid_fen(check):
    board = "4k3/8/8/8/8/8/8/4K3"
    invalid = [
        f"{board} {suffix}"
        for suffix in (
            "w - - 0",
            "w - - 0 0",
            "x - - 0 1",
            "w  - 0 1",
            "w - e4 0 1",
            "w - - 0 1 ",
        )
    ]
    invalid += [
        "",
        "4k3/8/8/8/8/8/4K3 w - - 0 1",
        "4k4/8/8/8/8/8/7/4K3 w - - 0 1",
        "4k3/44/8/8/8/8/8/4K3 w - - 0 1",
    ]
    check(
        boards.first_ply,
        "string",
        dict.fromkeys(invalid) | {None: 1, f"{board} b Kq e3 5 21": 42},
    )


def test_parses_header_tags(check):
    cases = {
        '[Site "a"]\r\n[Site " b "c" "]\r\n\r\ne4': ' b "c" ',
        '\n \n[Board 3]\n[Site ""]': "",
        '[site "a"]\n[WebSite "b"]\n[Site "torn': "?",
        '[Event "a"]\n\n[Site "in the movetext"]': "?",
        "": "?",
    }
    check(lambda pgn: tags.extract_tag(tags.header(pgn), "Site", "?"), "string", cases)
    check(
        tags.whole_number,
        "string",
        {"+5": 5, "-007": -7, "9" * 18: 10**18 - 1}
        | dict.fromkeys(["", " 5", "5.0", "5\n"]),
    )


def test_extracts_main_line(check):
    def extract_moves(pgn):
        tokens = movetext.words(
            movetext.extract_main_line(movetext.extract_movetext(pgn))
        )
        return F.when(movetext.all_valid_san(tokens), F.array_join(tokens, " "))

    cases = {
        '[Event "Café"]\n\n1.e4!? 1...e5$2 2. Nf3+ 1/2-1/2': "e4 e5 Nf3+",
        "(d4) e4(junk (more {)} )(c4))e5": "e4 e5",
        "e4 {; ( d4\n[%clk 0:00:01]} e5 ; { ( d5\nO-O-O#": "e4 e5 O-O-O#",
        "{ only a comment } *": "",
        "e4 "
        + "(" * 3000
        + "d4"
        + ")" * 3000
        + " { long } " * 20_000
        + "e5 " * 20_000: "e4"
        + " e5" * 20_000,
    }
    malformed = [
        "e4 (d4",
        "e4 ) (",
        "e4 { e5",
        "e4 } e5",
        "e4 (}) e5",
        "e4 ({) e5",
        "e4 resigns",
        "0-0",
        "e9",
        "e4 $",
    ]
    check(extract_moves, "string", cases | dict.fromkeys(malformed))


def test_parses_piece_clock_and_evaluation(check):
    check(
        movetext.piece_moved,
        "string",
        {"e4": 1, "bxc3": 1, "Bxc3": 3, "gxh8=Q+": 5, "a1=N": 2, "O-O": 6, "Ke2": 6},
    )
    clock_cases = {
        "{[%clk 1:02:03.5] [%clk 0:00:01]}": 3723.5,
        "{a} {[%clk\r\n0:00:00]}": 0.0,
        "{[%clk 2:03]}": None,
        "": None,
    }
    check(
        lambda comment: movetext.clock_seconds(movetext.clock_reading(comment)),
        "string",
        clock_cases,
    )
    eval_cases = {
        "[%eval 0.29]": 29,
        "[%eval -0.005,20]": -1,
        "[%eval 0.0049]": 0,
        "[%eval #2]": None,
        "": None,
    }
    check(
        lambda comment: movetext.parse_evaluation_cp(
            movetext.extract_evaluation(comment)
        ),
        "string",
        eval_cases,
    )


def test_checkpoint_requires_valid_json_object_with_integer_offset(check):
    invalid_offsets = [
        "1.0",
        "1e2",
        '"1"',
        "true",
        "null",
        "012",
        "[1]",
        "1,",
        "9" * 20,
    ]
    corrupt = [f'{{"max_offset": {value}}}' for value in invalid_offsets]
    corrupt += ['{"max_offset": 5}' + suffix for suffix in ("}", " x", "{}", ',"a":1')]
    corrupt += [
        None,
        "",
        "5",
        '{"max_offset": 5',
        '{"Max_Offset": 5}',
        "{'max_offset': 5}",
        '[{"max_offset": 5}]',
    ]
    valid = {
        '{"max_offset":0}': 0,
        '\n{"games": [3],\n "max_offset" : 5000000000 }\n': 5_000_000_000,
    }
    check(max_offset, "string", dict.fromkeys(corrupt) | valid)
