"""Replay games to compute the position after each move.

SAN specifies only the target square, so resolving the source square requires the board state. This is the only
ingestion step that Spark's built-in functions cannot express. Games are replayed in vectorised chunks, one ply per
NumPy step. Only the given move is resolved; there is no full move generation.
"""

import re
from collections.abc import Iterator
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plyscope.functions.boards import PIECE_PLANES, STARTING_FEN

# Approximate number of positions per chunk. Each holds several hundred bytes of memory until the chunk is finished.
_POSITIONS_PER_CHUNK = 50_000


def position_keys(fen: Column, moves: Column) -> Column:
    """Return the keys of the start position and the position after each SAN move, stopping at the first invalid move.

    A key is the first four FEN fields. It includes an en passant square only if an enemy pawn is adjacent to the pawn
    that advanced. A null ``fen`` defaults to the standard starting position; null ``moves`` return null.
    """
    start_fen = F.coalesce(F.when(moves.isNotNull(), fen), F.lit(STARTING_FEN))
    return F.arrow_udf(_replay_in_chunks, "array<string>")(start_fen, moves)


# Squares are indexed from a1, and sets of squares are stored as bitboards. Side 0 is White. An empty square holds 0.
_SQUARE_NAMES = [file + rank for rank in "12345678" for file in "abcdefgh"]
_NO_SQUARE = 64
_SQUARE_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_PIECE_CODES = np.frombuffer(PIECE_PLANES.encode(), np.uint8).reshape(2, 6)
_PAWN, _ROOK, _KING = 0, 3, 5

# Castling right -> (king source square, king target square, rook source square).
_CASTLING_SQUARES = {
    "K": (4, 6, 7),
    "Q": (4, 2, 0),
    "k": (60, 62, 63),
    "q": (60, 58, 56),
}

# ``homes`` is a bitboard of the kings and rooks that can still castle; ``passing`` is the en passant square.
_POSITION_DTYPE = np.dtype(
    [("board", "u1", 64), ("homes", "u8"), ("side", "i4"), ("passing", "i4")]
)

# A move requires its piece on one of ``sources``, all ``clear`` squares empty, and the castling rights in ``homes``.
_MOVE_DTYPE = np.dtype(
    {
        "names": ["sources", "clear", "homes", "piece", "placed", "target"],
        "formats": 3 * ["u8"] + 3 * ["i8"],
    }
)

_SAN_PARTS_PATTERN = re.compile(r"([NBRQK]?)([a-h]?)([1-8]?)x?([a-h][1-8])=?([NBRQ]?)")


def _to_bitboard(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, bitorder="little").view("<u8").reshape(flags.shape[:-1])


def _build_attack_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build bitboard tables of empty-board attackers by (side, piece, target) and of the squares between any two."""
    rank, file = np.divmod(np.arange(64), 8)
    file_delta = file[:, None] - file
    rank_delta = rank[:, None] - rank
    distance = np.maximum(abs(file_delta), abs(rank_delta))
    straight = (file_delta == 0) != (rank_delta == 0)
    diagonal = (abs(file_delta) == abs(rank_delta)) & (distance > 0)
    non_pawn_attacks = [
        abs(file_delta * rank_delta) == 2,
        diagonal,
        straight,
        diagonal | straight,
        distance == 1,
    ]
    attackers = np.array(
        [[diagonal & (rank_delta == forward), *non_pawn_attacks] for forward in (1, -1)]
    )
    direction = np.where(
        diagonal | straight, 3 * np.sign(file_delta) + np.sign(rank_delta), np.nan
    )
    between = (direction[:, None] == direction[..., None]) & (
        distance[:, None] < distance[..., None]
    )
    return _to_bitboard(attackers), _to_bitboard(between)


_ATTACKERS, _BETWEEN = _build_attack_tables()
_DISAMBIGUATION_MASKS = {
    hint: _to_bitboard(np.array([hint in name for name in _SQUARE_NAMES])).item()
    for hint in ["", *"abcdefgh12345678"]
}


def _parse_fen(fen: str) -> tuple:
    placement, side, rights, en_passant = fen.split()[:4]
    board = "".join(
        reversed(
            re.sub(r"\d", lambda match: "\0" * int(match[0]), placement).split("/")
        )
    )
    castling_mask = 0
    for right, (king, _, rook) in _CASTLING_SQUARES.items():
        if right in rights and board[king] + board[rook] == (
            "KR" if right.isupper() else "kr"
        ):
            castling_mask |= 1 << king | 1 << rook
    return (
        list(board.encode()),
        castling_mask,
        "wb".index(side),
        _NO_SQUARE if en_passant == "-" else _SQUARE_NAMES.index(en_passant),
    )


def _parse_san(san: str, side: int) -> tuple:
    if san.startswith("O"):
        king, target, rook = _CASTLING_SQUARES[
            ("Qq" if san.startswith("O-O-O") else "Kk")[side]
        ]
        return (
            1 << king,
            _BETWEEN[king, rook],
            1 << king | 1 << rook,
            _KING,
            _KING,
            target,
        )
    letter, file, rank, target_name, promotion = _SAN_PARTS_PATTERN.match(san).groups()
    piece, placed_piece, target = (
        PIECE_PLANES.index(letter or "P"),
        PIECE_PLANES.index(promotion or letter or "P"),
        _SQUARE_NAMES.index(target_name),
    )
    sources = (
        _ATTACKERS.item(side, piece, target)
        & _DISAMBIGUATION_MASKS[file]
        & _DISAMBIGUATION_MASKS[rank]
    )
    clear_mask = 0
    if piece == _PAWN and bool(promotion) != (target_name[1] == "81"[side]):
        sources = 0
    elif piece == _PAWN and file in ("", target_name[0]):
        push_sources = [
            target + (-8, 8)[side] * steps
            for steps in ((1, 2) if target_name[1] == "45"[side] else (1,))
        ]
        sources = sum(1 << square for square in push_sources if 0 <= square < 64)
        clear_mask = 1 << target
    return sources, clear_mask, 0, piece, placed_piece, target


def _find_unblocked_sources(
    boards: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and square of every source with an unobstructed path to its row's target."""
    row, square = np.divmod(
        np.flatnonzero(np.unpackbits(sources.view("u1"), bitorder="little").view(bool)),
        64,
    )
    is_unblocked = _BETWEEN[targets[row], square] & _to_bitboard(boards != 0)[row] == 0
    return row[is_unblocked], square[is_unblocked]


def _is_attacked(
    boards: np.ndarray, squares: np.ndarray, by_side: np.ndarray
) -> np.ndarray:
    attackers = (
        _to_bitboard(boards[:, None] == _PIECE_CODES[by_side, :, None])
        & _ATTACKERS[by_side, :, squares]
    )
    row, _ = _find_unblocked_sources(
        boards, np.bitwise_or.reduce(attackers, axis=1), squares
    )
    return np.bincount(row, minlength=len(boards)) > 0


def _find_pseudo_legal_sources(
    positions: np.ndarray, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and square of every piece that can make its row's move, ignoring king safety."""
    boards = positions["board"]
    side = positions["side"]
    target = moves["target"]
    captured = boards[np.arange(len(positions)), target]
    is_empty_capture = (
        (moves["piece"] == _PAWN)
        & (moves["clear"] == 0)
        & (captured == 0)
        & (target != positions["passing"])
    )
    is_self_capture = (captured != 0) & ((captured >= ord("a")) == side)
    is_disallowed = (
        _to_bitboard(boards != 0) & moves["clear"]
        | moves["homes"] & ~positions["homes"]
    ) != 0
    sources = (
        _to_bitboard(boards == _PIECE_CODES[side, moves["piece"], None])
        & moves["sources"]
    )
    return _find_unblocked_sources(
        boards, sources * ~(is_empty_capture | is_self_capture | is_disallowed), target
    )


def _apply_moves(
    positions: np.ndarray, moves: np.ndarray, source: np.ndarray
) -> np.ndarray:
    """Apply each move in place and return a mask of the moves that keep the moving side's king out of check."""
    row = np.arange(len(positions))
    boards = positions["board"]
    side = positions["side"].copy()
    target = moves["target"]
    is_pawn_move = moves["piece"] == _PAWN
    midpoint = (source + target) // 2
    is_safe = np.ones(len(positions), bool)
    if len(idx := np.flatnonzero(moves["homes"])):
        is_safe[idx] = ~(
            _is_attacked(boards[idx], source[idx], 1 - side[idx])
            | _is_attacked(boards[idx], midpoint[idx], 1 - side[idx])
        )
        boards[idx, np.where(target > source, source + 3, source - 4)[idx]] = 0
        boards[idx, midpoint[idx]] = _PIECE_CODES[side[idx], _ROOK]
    if len(idx := np.flatnonzero(is_pawn_move & (target == positions["passing"]))):
        boards[idx, source[idx] // 8 * 8 + target[idx] % 8] = 0
    boards[row, source], boards[row, target] = 0, _PIECE_CODES[side, moves["placed"]]
    positions["homes"] &= ~(_SQUARE_MASKS[source] | _SQUARE_MASKS[target])
    positions["side"], positions["passing"] = 1 - side, np.where(
        is_pawn_move & (abs(target - source) == 16), midpoint, _NO_SQUARE
    )
    is_king = boards == _PIECE_CODES[side, _KING, None]
    king_square = is_king.argmax(axis=1)
    return is_safe & ~(
        is_king[row, king_square] & _is_attacked(boards, king_square, 1 - side)
    )


def _clear_unusable_en_passant(positions: np.ndarray) -> None:
    """Clear the en passant square unless a pawn of the side to move is adjacent to the enemy pawn that skipped it."""
    idx = np.flatnonzero(positions["passing"] != _NO_SQUARE)
    boards = positions["board"][idx]
    side = positions["side"][idx]
    en_passant = positions["passing"][idx]
    attackers = (
        _to_bitboard(boards == _PIECE_CODES[side, _PAWN, None])
        & _ATTACKERS[side, _PAWN, en_passant]
    )
    has_enemy_pawn = (
        positions["board"][idx, en_passant - 8 + 16 * side]
        == _PIECE_CODES[1 - side, _PAWN]
    )
    positions["passing"][idx[(attackers == 0) | ~has_enemy_pawn]] = _NO_SQUARE


def _encode_empty_runs(occupancy: int) -> str:
    """Run-length encode the empty squares of a rank's occupancy mask, writing each length at the start of its run."""
    runs = (
        (is_occupied, len(list(run)))
        for is_occupied, run in groupby(occupancy >> file & 1 for file in range(8))
    )
    return "".join(
        ("" if is_occupied else str(length)).ljust(length, "\0")
        for is_occupied, length in runs
    )


_EMPTY_RUN_DIGITS = np.array(
    [_encode_empty_runs(occupancy) for occupancy in range(256)], "S8"
).view("<u8")
_CASTLING_RIGHTS = np.array(
    [
        "".join(rights) or "-"
        for rights in product(*(("", right) for right in _CASTLING_SQUARES))
    ],
    "S4",
)
_KEY_DTYPE = np.dtype(
    [
        ("ranks", [("squares", "<u8"), ("end", "S1")], 8),
        ("side", "S2"),
        ("rights", "S4"),
        ("passing", "S3"),
    ]
)


def _encode_position_keys(positions: np.ndarray) -> pa.Array:
    """Encode each position as a fixed-width key padded with zero bytes, then strip the padding."""
    boards = np.ascontiguousarray(positions["board"])
    keys = np.zeros(len(positions), _KEY_DTYPE)
    ranks = (
        boards.view("<u8")
        | _EMPTY_RUN_DIGITS[np.packbits(boards != 0, axis=1, bitorder="little")]
    )
    castling_masks = np.array(
        [
            _SQUARE_MASKS[king] | _SQUARE_MASKS[rook]
            for king, _, rook in _CASTLING_SQUARES.values()
        ]
    )
    keys["ranks"]["squares"], keys["ranks"]["end"] = ranks[:, ::-1], np.array(
        list("/////// "), "S1"
    )
    keys["side"] = np.array(["w ", "b "], "S2")[positions["side"]]
    keys["rights"] = _CASTLING_RIGHTS[
        (positions["homes"][:, None] & castling_masks == castling_masks) @ [8, 4, 2, 1]
    ]
    keys["passing"] = np.array([f" {name}" for name in [*_SQUARE_NAMES, "-"]], "S3")[
        positions["passing"]
    ]
    lengths = (keys.view("u1").reshape(-1, _KEY_DTYPE.itemsize) != 0).sum(
        axis=1, dtype="u1"
    )
    offsets = np.append(0, lengths).cumsum(dtype="i4")
    key_bytes = keys.tobytes().translate(None, b"\0")
    return pa.StringArray.from_buffers(
        len(keys), pa.py_buffer(offsets), pa.py_buffer(key_bytes)
    )


def _replay_in_chunks(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield position keys chunk by chunk, so worker memory does not depend on batch size or game length."""
    for fens, move_lists in batches:
        position_counts = move_lists.value_lengths().fill_null(0).to_numpy() + 1
        _, chunk_starts = np.unique(
            (position_counts.cumsum() - position_counts) // _POSITIONS_PER_CHUNK,
            return_index=True,
        )
        for start, end in pairwise([*chunk_starts.tolist(), len(fens)]):
            yield _replay_games(fens[start:end], move_lists[start:end])


def _replay_games(fens: pa.Array, move_lists: pa.Array) -> pa.Array:
    """Replay each game to its end or first invalid move, parsing each distinct FEN and SAN string only once."""
    encoded_fens = fens.dictionary_encode()
    encoded_sans = move_lists.flatten().dictionary_encode()
    positions = np.array(
        list(map(_parse_fen, encoded_fens.dictionary.to_pylist())), _POSITION_DTYPE
    ).take(encoded_fens.indices.to_numpy())
    move_table = np.array(
        [
            _parse_san(san, side)
            for san in encoded_sans.dictionary.to_pylist()
            for side in (0, 1)
        ],
        _MOVE_DTYPE,
    )
    san_indices = encoded_sans.indices.to_numpy()
    move_counts = move_lists.value_lengths().fill_null(0).to_numpy()
    move_offsets = move_counts.cumsum() - move_counts

    active_games = np.arange(len(positions))
    history = []
    while not history or len(active_games):
        _clear_unusable_en_passant(positions)
        ply = len(history)
        history.append((active_games, positions))
        unfinished = np.flatnonzero(move_counts[active_games] > ply)
        active_games = active_games[unfinished]
        positions = positions.take(unfinished)
        moves = move_table.take(
            2 * san_indices[move_offsets[active_games] + ply] + positions["side"]
        )
        row, source = _find_pseudo_legal_sources(positions, moves)
        positions = positions.take(row)
        legal = np.flatnonzero(_apply_moves(positions, moves.take(row), source))
        unambiguous = legal[np.bincount(row[legal])[row[legal]] == 1]
        active_games = active_games[row[unambiguous]]
        positions = positions.take(unambiguous)

    game_indices, all_positions = map(np.concatenate, zip(*history))
    offsets = np.append(0, np.bincount(game_indices)).cumsum(dtype="i4")
    keys = _encode_position_keys(
        all_positions.take(np.argsort(game_indices, kind="stable"))
    )
    return pa.ListArray.from_arrays(offsets, keys, mask=move_lists.is_null())
