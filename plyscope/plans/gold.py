"""Build the gold table from silver."""

from pyspark.sql import DataFrame, SparkSession

from plyscope.operators.audits import (
    find_games_with_duplicate_moves,
    find_duplicate_move_keys,
)
from plyscope.operators.moves import build_gold_rows
from plyscope.operators.skew import prefilter_by_keys
from plyscope.schemas import get_game_key
from plyscope.settings import LEGACY_PARQUET_CONF, session_defaults
from plyscope.sources.catalog import GOLD, read_silver
from plyscope.sources.scratch import staged
from plyscope.sources.table import publish


def build_gold(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Overwrite the gold table with the labelled features of every silver row, and return the written table.

    Duplicate moves are kept, and their keys are written to ``<gold_path>_repeated_moves``. The moves are shuffled only
    once. Beforehand, an aggregate of a few bytes per game identifies the games with duplicates: only those can be large
    enough to need skew handling, and only their moves are searched for duplicate keys.
    """
    silver = read_silver(spark, silver_path)
    with staged(
        spark, find_games_with_duplicate_moves(silver), "repeats"
    ) as games_with_duplicates:
        with session_defaults(spark, LEGACY_PARQUET_CONF):
            gold = GOLD.overwrite(
                build_gold_rows(silver, sizes=games_with_duplicates),
                gold_path,
                [silver_path],
            )
        duplicate_keys = find_duplicate_move_keys(
            prefilter_by_keys(
                gold,
                games_with_duplicates,
                get_game_key(silver),
                games_with_duplicates.count(),
            )
        )
        publish(duplicate_keys, f"{gold_path.rstrip('/')}_repeated_moves")
    return gold
