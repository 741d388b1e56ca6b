"""Sequential pure-Python reference implementation of the ingest, used as a test oracle for the Spark jobs."""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property

from tests.plain_chess import START_FEN, Position
from tests.support import read_table_rows

_SAN_PATTERN = (
    r"(O-O(-O)?|[NBRQK][a-h]?[1-8]?x?[a-h][1-8]|([a-h]x)?[a-h][1-8](=[NBRQ])?)[+#]?"
)
_SKIPPED_TOKEN_PATTERN = re.compile(
    r"[ \t\r\n]+|;.*|\$[0-9]+|[0-9]+\.+|1-0|0-1|1/2-1/2|[*?!]"
)
_WORD_PATTERN = re.compile(r".[^ \t\r\n{}();$?!]*")
_RATING_TAGS = {
    "white_elo": "WhiteElo",
    "black_elo": "BlackElo",
    "white_rating_diff": "WhiteRatingDiff",
    "black_rating_diff": "BlackRatingDiff",
}


def split_archive(content: bytes) -> list[tuple[int, str]]:
    """Return the byte offset and PGN text of each game in an archive."""
    games, offset, seen_line_types = [], 0, None
    for line in re.findall(rb"[^\n]*\n|[^\n]+", content):
        if line.strip(b" \t\r\n"):
            if seen_line_types is None:
                games.append([offset, b""])
            seen_line_types = (seen_line_types or set()) | {line.startswith(b"[")}
        elif seen_line_types == {True, False}:
            seen_line_types = None
        if seen_line_types:
            games[-1][1] += line
        offset += len(line)
    return [
        (start, raw.decode(errors="replace").replace("\r\n", "\n").rstrip(" \t\r\n"))
        for start, raw in games
    ]


@dataclass
class Game:
    archive_id: int
    game_offset: int
    pgn: str

    def __post_init__(self):
        self.key = {"archive_id": self.archive_id, "game_offset": self.game_offset}
        lines, self.tags = self.pgn.split("\n"), {}
        while lines and not lines[0].strip(" \t\r"):
            lines.pop(0)
        while lines and lines[0].startswith("["):
            if tag := re.fullmatch(
                r'\[([A-Za-z0-9_]+) "(.*)"\]', lines.pop(0).rstrip(" \t\r")
            ):
                self.tags[tag[1]] = tag[2]
        self.fen = self.tags.get("FEN", START_FEN)
        self.moves, self.comments = [], []
        is_balanced = self._read_movetext("\n".join(lines))
        self.well_formed = (
            is_balanced
            and _is_fen(self.fen)
            and all(re.fullmatch(_SAN_PATTERN, move) for move in self.moves)
        )
        self.first_ply = (
            2 * int(self.fen.split()[5]) - (" w " in self.fen)
            if self.well_formed
            else None
        )

    def _read_movetext(self, text: str) -> bool:
        pos = depth = 0
        while pos < len(text):
            if text[pos] == "{":
                end = text.find("}", pos) + 1
                if not end:
                    return False
                if depth == 0 and self.moves:
                    self.comments[-1] += text[pos:end]
            elif text[pos] in "()}":
                depth = depth + (1 if text[pos] == "(" else -1)
                end = pos + 1
                if depth < 0 or text[pos] == "}":
                    return False
            elif skipped_token := _SKIPPED_TOKEN_PATTERN.match(text, pos):
                end = skipped_token.end()
            else:
                end = _WORD_PATTERN.match(text, pos).end()
                if depth == 0:
                    self.moves.append(text[pos:end])
                    self.comments.append("")
            pos = end
        return depth == 0

    @cached_property
    def positions(self) -> list[str]:
        """Position keys at the start and after each move, stopping at the first illegal or ambiguous move."""
        position = Position.from_fen(self.fen)
        keys = [position.key()]
        for san in self.moves:
            matching_moves = position.moves_named(san)
            if len(matching_moves) != 1:
                break
            position = position.after(matching_moves[0])
            keys.append(position.key())
        return keys

    @property
    def playable(self) -> bool:
        return self.well_formed and 0 < len(self.moves) < len(self.positions)

    def metadata(self) -> dict:
        site = self.tags.get("Site", "?")
        raw_ratings = {
            column: self.tags.get(name, "0") for column, name in _RATING_TAGS.items()
        }
        return {
            "game_id": site.split("/")[-1],
            "site": site,
            "eco": self.tags.get("ECO", ""),
            "termination": self.tags.get("Termination", ""),
            "result": {"1-0": 1, "0-1": -1}.get(self.tags.get("Result"), 0),
            **{
                column: int(text) if re.fullmatch(r"[+-]?[0-9]{1,18}", text) else None
                for column, text in raw_ratings.items()
            },
            **_parse_time_control(self.tags.get("TimeControl", "")),
        }

    def plies(self) -> list[dict]:
        if not self.well_formed:
            return []
        rows = []
        for ply, (move, comment) in enumerate(
            zip(self.moves, self.comments), self.first_ply
        ):
            clock = re.search(r"\[%clk\s*(\d+):(\d+):([\d.]+)\]", comment)
            piece_letter = (
                "K" if move[0] == "O" else (re.findall("[NBRQK]", move) or ["P"])[-1]
            )
            move_fields = {
                "ply": ply,
                "turn": ply % 2 == 1,
                "fullmove_number": (ply + 1) // 2,
                "move": move,
                "piece_moved": "PNBRQK".index(piece_letter) + 1,
                "is_check": move[-1] in "+#",
                "clock": (
                    3600 * int(clock[1]) + 60 * int(clock[2]) + float(clock[3])
                    if clock
                    else None
                ),
            }
            rows.append(self.key | move_fields)
        return rows

    def annotated(self) -> list[dict]:
        rows, prev_cp = [], 0
        for row, comment in zip(self.plies(), self.comments):
            eval_match = re.search(
                r"\[%eval\s*(?:#(-?[1-9]\d*)|([+-]?[\d.]+))(,\d+)?\]", comment
            )
            mate = (
                int(eval_match[1])
                if eval_match and eval_match[1] and not row["move"].endswith("#")
                else 0
            )
            if row["move"].endswith("#"):
                cp = 100000 if row["turn"] else -100000
            elif not eval_match:
                return []
            else:
                cp = (
                    _mate_score(mate)
                    if mate
                    else int((Decimal(eval_match[2]) * 100).quantize(1, ROUND_HALF_UP))
                )
            score_fields = {
                "cp_score": cp,
                "mate_in": float(mate or math.inf),
                "eval_delta": cp - prev_cp,
            }
            rows.append(
                row | score_fields | {"judgement": classify_move(cp, cp - prev_cp)}
            )
            prev_cp = cp
        return rows

    def verdict(self, scores: dict) -> dict:
        status, bad_ply = "ok", None
        if any(self.metadata()[column] is None for column in _RATING_TAGS):
            status = "bad_rating"
        elif not self.well_formed:
            status = "malformed"
        elif not self.moves:
            status = "no_moves"
        elif not self.playable:
            status = "illegal_move"
            bad_ply = self.first_ply + len(self.positions) - 1
        elif unscored_plies := [
            ply
            for ply, key in enumerate(self.positions, self.first_ply - 1)
            if key not in scores
        ]:
            status = "missing_score"
            bad_ply = unscored_plies[0]
        return self.key | {"pgn": self.pgn, "status": status, "bad_ply": bad_ply}

    def scored(self, scores: dict) -> list[dict]:
        """Return the game's silver rows without validating ratings; empty unless it is playable and fully scored."""
        if not self.playable or any(key not in scores for key in self.positions):
            return []
        rows = []
        for row, key_before, key_after in zip(
            self.plies(), self.positions, self.positions[1:]
        ):
            post_move_fields = {
                "board_fen": key_after.split()[0],
                "cp_score": scores[key_after]["cp_score"],
                "mate_in": scores[key_after]["mate_in"],
                "eval_delta": scores[key_after]["cp_score"]
                - scores[key_before]["cp_score"],
            }
            rows.append(row | self.metadata() | scores[key_before] | post_move_fields)
        return rows

    def silver(self, scores: dict) -> list[dict]:
        return self.scored(scores) if self.verdict(scores)["status"] == "ok" else []


def classify_move(cp_score: int, eval_delta: int) -> str | None:
    swing = abs(
        math.tanh(0.00184104 * cp_score)
        - math.tanh(0.00184104 * (cp_score - eval_delta))
    )
    return [None, "Inaccuracy", "Mistake", "Blunder"][min(int(swing * 10), 3)]


@cache
def delivered_games(data_dir: str) -> list[Game]:
    return [
        Game(*row)
        for row in sorted(
            {tuple(row.values()) for row in read_table_rows(data_dir, "pgn_games")}
        )
    ]


@cache
def archive_bytes(data_dir: str) -> dict[int, bytes]:
    archives = defaultdict(bytes)
    for block in sorted(
        read_table_rows(data_dir, "archive_blocks"), key=lambda block: block["block_no"]
    ):
        archives[block["archive_id"]] += block["content"]
    return dict(archives)


@cache
def archived_games(data_dir: str) -> list[Game]:
    return [
        Game(archive_id, *game)
        for archive_id, content in archive_bytes(data_dir).items()
        for game in split_archive(content)
    ]


@cache
def position_scores(data_dir: str) -> dict[str, dict]:
    scores = {}
    for search in sorted(
        read_table_rows(data_dir, "engine_scores"),
        key=lambda row: (row["search_depth"], row["score_id"]),
    ):
        key = search["position_key"]
        cp = search["cp"]
        mate = search["mate"]
        if cp is None and mate is not None:
            cp = _mate_score(mate) if mate else -100000 if " w " in key else 100000
        if cp is not None:
            wdl_per_mille = search["wins"], search["draws"], search["losses"]
            wins, draws, losses = (
                (0, 1000, 0) if None in wdl_per_mille else wdl_per_mille
            )
            scores[key] = {
                "cp_score": cp,
                "mate_in": float(mate or math.inf),
                "winning_chance": wins / 1000,
                "drawing_chance": draws / 1000,
                "losing_chance": losses / 1000,
            }
    return scores


def _mate_score(mate: int) -> int:
    return (100000 if mate > 0 else -100000) - mate


def _is_fen(fen: str) -> bool:
    if not re.fullmatch(
        r"[1-8/PNBRQKpnbrqk]+ [wb] (-|KQ?k?q?|Qk?q?|kq?|q) (-|[a-h][36]) [0-9]+ [1-9][0-9]*",
        fen,
    ):
        return False
    return [
        sum(int(c) if c.isdigit() else 1 for c in rank)
        for rank in fen.split()[0].split("/")
    ] == [8] * 8


def _parse_time_control(text: str) -> dict:
    numbers = (
        [part.strip() for part in text.split("+", 1)]
        if "+" in text
        else [*re.findall("[0-9]+", text), "0"][:2]
    )
    if len(numbers) < 2 or not all(
        re.fullmatch("[+-]?[0-9]{1,15}", number) for number in numbers
    ):
        return {"time_control": 1, "game_time": 0, "increment": 0}
    seconds, increment = map(int, numbers)
    code = 5 - sum(seconds + 40 * increment > limit for limit in (179, 479, 1499))
    return {"time_control": code, "game_time": seconds, "increment": increment}
