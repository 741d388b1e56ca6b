"""Small test tables. All games, players, sites and scores are synthetic, including the corrupt records."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from plyscope import schemas
from plyscope.sources.table import Table
from tests.plain_chess import START_FEN, Position, shortest_san
from tests.plain_ingest import Game

TABLE_COLUMNS = {
    "archive_blocks": schemas.ARCHIVE_BLOCKS,
    "pgn_games": schemas.GAMES,
    "offset_index": schemas.OFFSET_INDEX,
    "ingest_checkpoints": schemas.CHECKPOINTS,
    "engine_scores": schemas.SCORE_LOG,
    "silver_moves": schemas.SILVER | schemas.DELIVERY_COLUMNS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# One hour before daylight saving time starts in North America.
BASE_TIMESTAMP = datetime(2024, 3, 10, 1, 0)

# Starting positions that quickly lead to castling, en passant, promotion, pins and moves that need disambiguation.
TACTICAL_START_FENS = [
    START_FEN,
    "r3k2r/pppppppp/8/8/8/8/PPPPPPPP/R3K2R w KQkq - 0 1",
    "r3k2r/1P4P1/8/2b2q2/2B2Q2/8/1p4p1/R3K2R b KQkq - 3 17",
    "4k3/p1p1p1p1/8/1P1P1P1P/p1p1p1p1/8/1P1P1P1P/4K3 w - - 0 30",
    "8/2p1p3/8/K2P3r/R3p2k/8/3P1P2/8 b - - 0 41",
    "4k3/8/8/q2pP2K/8/8/8/8 w - d6 0 9",
    "1n2k1n1/r2n1n1r/8/b6q/B6Q/8/R2N1N1R/1N2K1N1 w - e6 12 250",
]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_COLUMNS[name].items()
            }
        ),
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), Table(TABLE_COLUMNS[name]).schema
    )


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet files. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_silver_row(ply: int = 1, **overrides) -> dict:
    """Build a silver row for a typical move in a bullet game, with optional column overrides."""
    row = dict.fromkeys(schemas.SILVER, 0) | {
        "game_id": "g",
        "site": "https://example.org/g",
        "white_elo": 1500,
        "black_elo": 1500,
        "eco": "A00",
        "time_control": 5,
        "game_time": 60,
        "termination": "Normal",
        "turn": ply % 2 == 1,
        "move": "e4",
        "fullmove_number": (ply + 1) // 2,
        "winning_chance": 0.1,
        "drawing_chance": 0.8,
        "losing_chance": 0.1,
        "piece_moved": 1,
        "board_fen": START_FEN.split()[0],
        "is_check": False,
        "mate_in": math.inf,
        "clock": 60.0,
        "written_at": BASE_TIMESTAMP,
        "batch_file": "first",
    }
    return row | overrides


def make_search_row(score_id: int, position_key: str, **overrides) -> dict:
    return {
        "score_id": score_id,
        "position_key": position_key,
        "search_depth": 14,
        "scored_at": BASE_TIMESTAMP,
    } | overrides


def random_moves(
    rng: random.Random, fen: str, length: int, slips: float = 0.0
) -> list[str]:
    """Generate random legal SAN moves. With per-move probability ``slips``, end on a possibly illegal or ambiguous one."""
    position, san_moves = Position.from_fen(fen), []
    while len(san_moves) < length and (legal_moves := position.legal_moves()):
        special_moves = [
            move
            for move in legal_moves
            if move.castling or (move.piece == "P" and move.target == position.skipped)
        ]
        move = rng.choice(
            special_moves if special_moves and rng.random() < 0.6 else legal_moves
        )
        if rng.random() < slips:
            move = rng.choice(
                [move for move in position.plausible_moves() if move not in legal_moves]
                or legal_moves
            )
            san = shortest_san(position, move)
            underspecified_san = (
                san[0] + san[-2:] if san[0] in "NBRQ" else san.split("=")[0]
            )
            return [
                *san_moves,
                rng.choice(
                    [
                        san,
                        san,
                        underspecified_san,
                        "O-O",
                        "O-O-O",
                        "Kg1",
                        "exd6",
                        "e4=Q",
                    ]
                ),
            ]
        san_moves.append(shortest_san(position, move))
        position = position.after(move)
    return san_moves


def split_into_random_blocks(
    rng: random.Random, archive_id: int, content: bytes, max_length: int
) -> list[dict]:
    """Split ``content`` into blocks of 0 to ``max_length`` bytes, with gaps in the block numbers."""
    blocks, block_no = [], rng.choice([0, -40, 10**6])
    while not blocks or content:
        length = rng.randint(0, max_length)
        blocks.append(
            {
                "archive_id": archive_id,
                "block_no": block_no,
                "content": content[:length],
            }
        )
        content = content[length:]
        block_no = block_no + rng.choice([1, 1, 2, 30, 900])
    return blocks


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    pgns = [_make_edge_case_game(rng) for _ in range(150)]
    games = [
        {
            "archive_id": max(i % 12 - 5, 0),
            "game_offset": 500 * i if i > 11 or i < 6 else 0,
            "pgn": pgn,
        }
        for i, pgn in enumerate(pgns + pgns[:9])
    ]
    archives = {
        archive_id: "\n\n".join(pgns[archive_id::3]).encode() for archive_id in range(3)
    } | {3: b"", 4: b"\n \r\n"}
    archives[5] = archives[0][:700].replace(b"example", b"ex\xff\xc3")
    return {
        "pgn_games": games + games[::7],
        "archive_blocks": [
            block
            for archive_id, raw in archives.items()
            for block in split_into_random_blocks(rng, archive_id, raw, 400)
        ],
        "engine_scores": _make_edge_case_searches(rng, pgns),
        "offset_index": _make_edge_case_index(games),
        "ingest_checkpoints": [
            {"archive_id": archive_id, "payload": payload, "saved_at": BASE_TIMESTAMP}
            for archive_id, payload in {
                0: '{"games": 3, "max_offset" : 9250}',
                1: '{"max_offset": 0}',
                2: '{"max_offset": 9',
                3: None,
                4: '{"max_offset": 999999}',
                5: '{"max_offset": 8000.0}',
                77: '{"max_offset": 1}',
            }.items()
        ],
        "silver_moves": _make_edge_case_silver(rng),
    }


def _make_edge_case_game(rng: random.Random) -> str:
    fen = rng.choice(TACTICAL_START_FENS)
    tags = {
        "Event": ["Café", "Café ", "café", ""],
        "Site": [
            "https://example.org/a1",
            "club room",
            "https://example.org/",
            'a "b" ]',
        ],
        "White": ["Ana", "Åsa", "ana"],
        "Black": ["Ana", "Bo"],
        "Result": ["1-0", "0-1", "1/2-1/2", "1-0 ", "½-½"],
        "WhiteElo": [*["800", "801", "+2600", "2601"] * 5, "?", " 15", "9" * 19],
        "BlackRatingDiff": ["-4", "+5"],
        "TimeControl": [
            "60+0",
            " 240 + 2 ",
            "40/7200",
            "600+",
            "-",
            "G/25 d5",
            "-5+-1",
            "1" * 16,
            "3 " + "1" * 16,
        ],
        "ECO": ["A00", ""],
    }
    header_lines = [
        f'[{name} "{rng.choice(values)}"]'
        for name, values in tags.items()
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    header_lines += [rng.choice(["[Board 3]", '[Annotator "torn', '[whiteelo "x"]'])]
    if fen != START_FEN:
        header_lines.append(
            f'[FEN "{rng.choice([fen] * 15 + [fen.rsplit(" ", 1)[0], fen.replace("8", "7", 1)])}"]'
        )
    rng.shuffle(header_lines)

    is_annotated = rng.random() < 0.7
    tokens = [rng.choice(["", "{ [%clk 9:00:00] before play }"])]
    for i, move in enumerate(random_moves(rng, fen, rng.randint(0, 12), slips=0.02)):
        tokens.append(
            rng.choice(["", f"{i}.", f"{i}... "])
            + move
            + rng.choice([*[""] * 9, "+", "#", "?!", "$4"])
        )
        tokens.append(
            rng.choice(
                [
                    *[""] * 5,
                    "(junk { :) [%clk 0:00:01] } (e4; )\n) d5)",
                    "; { ( [%eval 9]\n",
                    "{ (a; ♞ }",
                ]
            )
        )
        evaluation = rng.choice(
            ["0.29", "-0.005", "1.125,20", "+3", "-12.5", "#3", "#-1,9"]
        )
        clock = rng.choice(["[%clk 0:02:59]", "\n[%clk\n1:00:07.4] [%clk 0:00:02]", ""])
        tokens.append(
            "{"
            + (
                f"[%eval {evaluation}]"
                if is_annotated
                else rng.choice(["", "[%eval #0]"])
            )
            + clock
            + "}"
        )
    tokens.append(
        rng.choice(
            [
                *["1-0", "*", "1/2-1/2", ""] * 8,
                "(e4",
                "e4)",
                "{ torn",
                "}",
                "(})",
                "resigns",
                "$",
            ]
        )
    )
    pgn = (
        rng.choice(["", " \n"])
        + "\n".join(header_lines)
        + rng.choice(["\n\n", "\n"])
        + " ".join(tokens)
    )
    return pgn.replace("\n", rng.choice(["\n", "\r\n"]))


def _make_edge_case_searches(rng: random.Random, pgns: list[str]) -> list[dict]:
    games = [Game(0, 0, pgn) for pgn in pgns]
    keys = sorted({key for game in games if game.well_formed for key in game.positions})
    searches = []
    for key in keys:
        for _ in range(0 if rng.random() < 0.02 else rng.choice([2, 3])):
            score = rng.choice(
                [
                    *[{"cp": rng.randint(-300, 300)}] * 9,
                    {"mate": rng.randint(-2, 2)},
                    {},
                ]
            )
            wdl = rng.choice(
                [
                    {"wins": 120, "draws": 800, "losses": 80},
                    {"wins": 0, "draws": 0, "losses": 1000},
                    {},
                ]
            )
            search_metadata = {
                "search_depth": rng.choice([10, 14, 14]),
                "scored_at": BASE_TIMESTAMP + timedelta(hours=rng.randint(0, 2)),
            }
            searches.append(
                make_search_row(len(searches), key, **score, **wdl, **search_metadata)
            )
    return searches


def _make_edge_case_index(games: list[dict]) -> list[dict]:
    def get_offsets(archive_id: int) -> list[int]:
        return sorted(
            game["game_offset"] for game in games if game["archive_id"] == archive_id
        )

    offsets_by_archive = {
        0: get_offsets(0)[:40] + get_offsets(0)[30:],
        1: get_offsets(1),
        2: get_offsets(2)[::-1],
        3: [*get_offsets(3)[:5], 0, 0, 0],
        4: [offset + 1 for offset in get_offsets(4)],
        5: get_offsets(5)[:4] + get_offsets(5)[3:],
        88: [0],
    }
    return [
        {"archive_id": archive_id, "entry_no": 4 * i, "game_offset": offset}
        for archive_id, offsets in offsets_by_archive.items()
        for i, offset in enumerate(offsets)
    ]


def _make_edge_case_silver(rng: random.Random) -> list[dict]:
    """Build silver rows where reruns conflict with the first run, even on columns that should be constant per game."""
    rows = []
    for run in range(70):
        game_fields = {
            "game_id": rng.choice(["", "?", "server", "Server", f"g{run}"]),
            "game_offset": rng.choice([0, 0, 700, 5_000_000_000]),
            "white_elo": rng.choice([0, 800, 801, 2600, 2601, 3300]),
            "black_elo": rng.choice([0, 800, 1000, 2900]),
            "eco": rng.choice(["", "A00", "a00"]),
            "time_control": rng.choice([0, 1, 2, 3, 4, 5, 5, 5]),
            "game_time": rng.choice([0, 30, 60]),
            "increment": rng.choice([0, 0, 1]),
            "result": rng.choice([-1, 0, 1]),
            "batch_file": f"batch_{run}",
            "written_at": BASE_TIMESTAMP
            + timedelta(minutes=rng.choice([0, 59, 60, 90, 3000])),
        }
        for ply in rng.sample(range(1, 16), rng.randint(1, 15)):
            wins = rng.choice([0, 100, 299, 500, 1000])
            losses = rng.choice([0, 1000 - wins, (1000 - wins) // 3])
            cp, mate_in = rng.choice(
                [
                    *[(rng.randint(-3, 3) * 55, math.inf)] * 8,
                    (-99998, -2.0),
                    (100000, math.inf),
                ]
            )
            move_fields = {
                "move": rng.choice(["e4", "Nf3", "a3"]),
                "cp_score": cp,
                "mate_in": mate_in,
                "eval_delta": rng.choice([0, 0, 0, 54, -55, 55, 111, -169, cp]),
                "winning_chance": wins / 1000,
                "drawing_chance": (1000 - wins - losses) / 1000,
                "losing_chance": losses / 1000,
                "piece_moved": rng.choice([None, 1, 2, 3, 4, 5, 6]),
                "board_fen": rng.choice(
                    [*TACTICAL_START_FENS, "8/8/8/8/8/8/8/8"]
                ).split()[0],
                "is_check": rng.random() < 0.2,
                "clock": rng.choice(
                    [None, 0.0, 0.0, 0.1, 1.0, 9.9, 33.0, 49.0, 99.0, 100.0]
                ),
            }
            rows += [make_silver_row(ply, **game_fields, **move_fields)] * (
                2 if run % 9 == 0 else 1
            )
    rng.shuffle(rows)
    return rows
