"""Brute-force reference chess engine that resolves a SAN string by matching it against every legal move."""

import re
from collections.abc import Iterator
from typing import NamedTuple

START_FEN = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"
FILES = "abcdefgh"

Square = tuple[int, int]

_PIECE_DIRECTIONS = {
    "R": [(x, y) for x in (-1, 0, 1) for y in (-1, 0, 1) if abs(x) != abs(y)],
    "B": [(x, y) for x in (-1, 1) for y in (-1, 1)],
    "N": [(x, y) for x in (-2, -1, 1, 2) for y in (-2, -1, 1, 2) if abs(x) != abs(y)],
}
_PIECE_DIRECTIONS["Q"] = _PIECE_DIRECTIONS["K"] = (
    _PIECE_DIRECTIONS["R"] + _PIECE_DIRECTIONS["B"]
)
_CASTLING_RIGHTS_BY_SQUARE = {
    (4, 0): "KQ",
    (7, 0): "K",
    (0, 0): "Q",
    (4, 7): "kq",
    (7, 7): "k",
    (0, 7): "q",
}


def square_name(square: Square) -> str:
    return FILES[square[0]] + str(square[1] + 1)


class Move(NamedTuple):
    piece: str
    source: Square
    target: Square
    promotion: str = ""
    castling: str = ""


class Position(NamedTuple):
    pieces: dict[Square, str]
    white: bool
    rights: str
    skipped: Square | None

    @classmethod
    def from_fen(cls, fen: str) -> "Position":
        board, side, rights, en_passant = fen.split()[:4]
        ranks = [
            re.sub(r"\d", lambda match: " " * int(match[0]), rank)
            for rank in reversed(board.split("/"))
        ]
        pieces = {
            (x, y): piece
            for y, rank in enumerate(ranks)
            for x, piece in enumerate(rank)
            if piece != " "
        }
        ep_square = (
            None
            if en_passant == "-"
            else (FILES.index(en_passant[0]), int(en_passant[1]) - 1)
        )
        return cls(pieces, side == "w", rights.strip("-"), ep_square)

    def key(self) -> str:
        board = "/".join(
            "".join(self.pieces.get((x, y), " ") for x in range(8))
            for y in range(7, -1, -1)
        )
        en_passant = "-"
        if self.skipped:
            adjacent_pieces = [
                self.pieces.get((self.skipped[0] + dx, 4 if self.white else 3))
                for dx in (-1, 1)
            ]
            en_passant = (
                square_name(self.skipped)
                if ("P" if self.white else "p") in adjacent_pieces
                else "-"
            )
        board = re.sub(" +", lambda match: str(len(match[0])), board)
        return " ".join(
            [board, "w" if self.white else "b", self.rights or "-", en_passant]
        )

    def after(self, move: Move) -> "Position":
        pieces = dict(self.pieces)
        (_, from_rank), (to_file, to_rank) = move.source, move.target
        moved_piece = pieces.pop(move.source)
        pieces[move.target] = (
            move.promotion if self.white else move.promotion.lower()
        ) or moved_piece
        if move.piece == "P" and move.target == self.skipped:
            del pieces[to_file, from_rank]
        if move.castling:
            pieces[5 if to_file == 6 else 3, to_rank] = pieces.pop(
                (7 if to_file == 6 else 0, to_rank)
            )
        lost_rights = _CASTLING_RIGHTS_BY_SQUARE.get(
            move.source, ""
        ) + _CASTLING_RIGHTS_BY_SQUARE.get(move.target, "")
        ep_square = (
            (to_file, (from_rank + to_rank) // 2)
            if move.piece == "P" and abs(to_rank - from_rank) == 2
            else None
        )
        return Position(
            pieces,
            not self.white,
            "".join(right for right in self.rights if right not in lost_rights),
            ep_square,
        )

    def legal_moves(self) -> list[Move]:
        return list(filter(self._is_safe, self.plausible_moves()))

    def moves_named(self, san: str) -> list[Move]:
        return [
            move
            for move in self.plausible_moves()
            if _names(san.rstrip("+#"), move) and self._is_safe(move)
        ]

    def plausible_moves(self) -> Iterator[Move]:
        """Yield all pseudo-legal moves, including those that leave the king in check."""
        for source, piece in self.pieces.items():
            if piece.isupper() != self.white:
                continue
            targets = [
                sq
                for sq in self._covered(source)
                if sq not in self.pieces or self.pieces[sq].isupper() != self.white
            ]
            if piece not in "Pp":
                yield from (Move(piece.upper(), source, target) for target in targets)
                continue
            targets = [sq for sq in targets if sq in self.pieces or sq == self.skipped]
            for distance in (1, 2) if source[1] == (1 if self.white else 6) else (1,):
                push_square = source[0], source[1] + (
                    distance if self.white else -distance
                )
                if push_square in self.pieces:
                    break
                targets.append(push_square)
            for target in targets:
                yield from (
                    Move("P", source, target, promotion)
                    for promotion in ("QRBN" if target[1] in (0, 7) else [""])
                )
        back_rank = 0 if self.white else 7
        for right, san, files_between, to_file in (
            ("K", "O-O", (5, 6), 6),
            ("Q", "O-O-O", (1, 2, 3), 2),
        ):
            has_right = (right if self.white else right.lower()) in self.rights
            if has_right and all(
                (x, back_rank) not in self.pieces for x in files_between
            ):
                yield Move("K", (4, back_rank), (to_file, back_rank), castling=san)

    def _covered(self, source: Square) -> Iterator[Square]:
        piece = self.pieces[source]
        directions = (
            [(dx, 1 if piece == "P" else -1) for dx in (-1, 1)]
            if piece in "Pp"
            else _PIECE_DIRECTIONS[piece.upper()]
        )
        for dx, dy in directions:
            x, y = source[0] + dx, source[1] + dy
            while 0 <= x < 8 and 0 <= y < 8:
                yield x, y
                if (x, y) in self.pieces or piece.upper() in "PNK":
                    break
                x, y = x + dx, y + dy

    def _attacked_by(self, white: bool) -> set[Square]:
        return {
            sq
            for source, piece in self.pieces.items()
            if piece.isupper() == white
            for sq in self._covered(source)
        }

    def _is_safe(self, move: Move) -> bool:
        transit_square = (move.source[0] + move.target[0]) // 2, move.source[1]
        if move.castling and {move.source, transit_square} & self._attacked_by(
            not self.white
        ):
            return False
        next_position = self.after(move)
        king_squares = {
            sq
            for sq, piece in next_position.pieces.items()
            if piece == ("K" if self.white else "k")
        }
        return not king_squares & next_position._attacked_by(not self.white)


def _names(san: str, move: Move) -> bool:
    if move.castling or san.startswith("O"):
        return san == move.castling
    suffix = square_name(move.target) + (f"={move.promotion}" if move.promotion else "")
    if not san.endswith(suffix):
        return False
    prefix, (file, rank) = san.removesuffix(suffix).removesuffix("x"), square_name(
        move.source
    )
    if move.piece == "P":
        return (prefix or suffix[0]) == file
    return prefix in (
        move.piece + disambiguator for disambiguator in ("", file, rank, file + rank)
    )


def shortest_san(position: Position, move: Move) -> str:
    """Return the move's SAN with the minimal disambiguation needed to distinguish it from other legal moves."""
    source = square_name(move.source)
    target = square_name(move.target)
    if move.castling:
        return move.castling
    if move.piece == "P":
        prefix = f"{source[0]}x" if source[0] != target[0] else ""
        return f"{prefix}{target}={move.promotion}".rstrip("=")
    candidates = [
        move.piece + disambiguator + "x" * (move.target in position.pieces) + target
        for disambiguator in ("", *source, source)
    ]
    return next(
        (san for san in candidates if position.moves_named(san) == [move]),
        candidates[-1],
    )
