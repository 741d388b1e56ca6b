"""Score positions with a user-provided chess engine. Each task starts its own process and communicates via UCI pipes."""

import re
import subprocess
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from queue import Empty, SimpleQueue
from typing import NamedTuple


class SearchResult(NamedTuple):
    """The result of a search, from White's perspective. A failed search has neither ``cp`` nor ``mate``.

    ``search_depth`` is the depth reached, if the scorer reports it.
    """

    cp: int | None = None
    mate: int | None = None
    wins: int | None = None
    draws: int | None = None
    losses: int | None = None
    search_depth: int | None = None


# Takes position keys and a depth, and yields one result per key, in order. Implement this to use another evaluator.
Scorer = Callable[[Iterator[str], int], Iterator[SearchResult]]

_SCORE_PATTERN = re.compile(
    r"info (?!string|.*\bmultipv (?!1\b)).*\bscore (cp|mate) (-?\d+)(?!\d| lowerbound| upperbound)"
)
_DEPTH_PATTERN = re.compile(r"\bdepth (\d+)")
_WDL_PATTERN = re.compile(r"\bwdl (\d+) (\d+) (\d+)")


@dataclass(frozen=True)
class UciEngine:
    """A :data:`Scorer` that runs ``command``, which must be installed on every executor.

    Each search starts a new game, so its score is independent of earlier searches.
    If the engine crashes or exceeds ``timeout_seconds``, the search fails and the engine is restarted.
    If the engine cannot be started at all, the job fails. Set ``spark.task.cpus`` to ``threads``.
    ``options`` holds additional UCI options by name. With ``MultiPV``, only the best line's score is returned.
    """

    command: Sequence[str]
    threads: int = 1
    hash_mb: int = 512
    show_wdl: bool = True
    timeout_seconds: float = 600
    options: Mapping[str, object] = field(default_factory=dict)

    def __call__(
        self, position_keys: Iterator[str], depth: int
    ) -> Iterator[SearchResult]:
        engine = None
        try:
            for key in position_keys:
                engine = engine or self._start()
                is_ready = engine.ask("ucinewgame\nisready", "readyok") is not None
                response = (
                    engine.ask(f"position fen {key} 0 1\ngo depth {depth}", "bestmove")
                    if is_ready
                    else None
                )
                if response is None:
                    engine = engine.stop()
                yield _parse_search_result(response or [], white_to_move=" w " in key)
        finally:
            if engine:
                engine.stop()

    def _start(self) -> "_Process":
        engine = _Process(self.command, self.timeout_seconds)
        options = {
            "Threads": self.threads,
            "Hash": self.hash_mb,
            "UCI_ShowWDL": self.show_wdl,
            **self.options,
        }
        uci_options = {
            name: str(value).lower() if isinstance(value, bool) else value
            for name, value in options.items()
        }
        setup_commands = "".join(
            f"setoption name {name} value {value}\n"
            for name, value in uci_options.items()
        )
        if (
            engine.ask("uci", "uciok") is None
            or engine.ask(setup_commands + "isready", "readyok") is None
        ):
            engine.stop()
            raise RuntimeError(f"{self.command} does not answer as a UCI engine.")
        return engine


class _Process:
    """A subprocess whose output is read by a background thread, so that waiting for a response can time out."""

    def __init__(self, command: Sequence[str], timeout_seconds: float):
        self._process = subprocess.Popen(
            command, stdin=subprocess.PIPE, stdout=subprocess.PIPE, errors="replace"
        )
        self._timeout_seconds = timeout_seconds
        self._lines = SimpleQueue()
        threading.Thread(target=self._read, daemon=True).start()

    def ask(self, request: str, terminator: str) -> list[str] | None:
        """Send a request and return the response lines before ``terminator``, or None on process exit or timeout."""
        deadline = time.monotonic() + self._timeout_seconds
        response = []
        with suppress(BrokenPipeError, Empty):
            print(request, file=self._process.stdin, flush=True)
            while (remaining := deadline - time.monotonic()) > 0 and (
                line := self._lines.get(timeout=remaining)
            ):
                if line.startswith(terminator):
                    return response
                response.append(line)
        return None

    def stop(self) -> None:
        self._process.kill()
        self._process.wait()
        with suppress(BrokenPipeError):
            self._process.stdin.close()

    def _read(self) -> None:
        with self._process.stdout as output:
            for line in output:
                self._lines.put(line)
        self._lines.put(None)


def _parse_search_result(response: list[str], white_to_move: bool) -> SearchResult:
    """Parse the last exact score in a response. Engines score for the side to move, so Black's scores are inverted."""
    for line in reversed(response):
        if score := _SCORE_PATTERN.match(line):
            sign = 1 if white_to_move else -1
            wdl = _WDL_PATTERN.search(line)
            wins, draws, losses = (
                map(int, wdl.groups()[::sign]) if wdl else (None, None, None)
            )
            depth = (
                int(depth_match[1])
                if (depth_match := _DEPTH_PATTERN.search(line))
                else None
            )
            return SearchResult(
                **{score[1]: sign * int(score[2])},
                wins=wins,
                draws=draws,
                losses=losses,
                search_depth=depth,
            )
    return SearchResult()
