"""Fake UCI engine that scores the side to move as the search depth plus the number of prior searches in the game.

Special board values simulate crashes, hangs, mate scores and searches that stop early.
"""

import sys
import time

CRASHES = "crashes"
HANGS = "hangs"
MATES = "mates"
IS_MATED = "mated"
STOPS_EARLY = "early"


def main() -> None:
    board, wdl, search_count, multipv = "", "", 0, 1
    for command, *args in map(str.split, sys.stdin):
        if command in ("uci", "isready"):
            print("uciok" if command == "uci" else "readyok", flush=True)
        elif args == ["name", "UCI_ShowWDL", "value", "true"]:
            wdl = "wdl 300 600 100"
        elif args[:2] == ["name", "MultiPV"]:
            multipv = int(args[-1])
        elif command == "ucinewgame":
            search_count = 0
        elif command == "position":
            board = args[1]
        elif command == "go":
            print("info depth 1 score cp 999", flush=True)
            if board == CRASHES:
                return
            time.sleep(60 * (board == HANGS))
            score = {MATES: "mate 2", IS_MATED: "mate 0"}.get(
                board, f"cp {int(args[1]) + search_count}"
            )
            search_count += 1
            print(
                f"info depth {9 if board == STOPS_EARLY else args[1]} score {score} {wdl} pv e2e4"
            )
            for pv_index in range(2, multipv + 1):
                print(f"info depth {args[1]} multipv {pv_index} score cp -666 pv a2a3")
            print(
                "info depth 99 score cp 777 lowerbound\ninfo string score cp 888\nbestmove e2e4",
                flush=True,
            )


if __name__ == "__main__":
    main()
