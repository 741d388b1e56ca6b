"""Compaction and upsert jobs for the silver and score tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.operators.audits import find_games_with_duplicate_moves
from plyscope.operators.changes import newer_copies, signed_changes, with_sign
from plyscope.operators.scoring import select_best_scores, get_score_upserts
from plyscope.operators.skew import best_rows, split_by_keys
from plyscope.schemas import DELIVERY_COLUMNS, get_game_key, get_move_key
from plyscope.sources.bucketing import get_default_num_buckets, get_stored_num_buckets
from plyscope.sources.catalog import (
    DELIVERED_SILVER,
    MERGED_SILVER,
    POSITION_SCORES,
    SILVER,
    SILVER_CHANGE_FEED,
    get_change_feed_path,
    read_silver,
    union_moves,
)
from plyscope.sources.scratch import staged
from plyscope.sources.sizes import record_max_game_size
from plyscope.sources.table import (
    list_current_folders,
    table_exists,
    get_last_write_id,
    list_writes_after,
)

# Maximum number of folders in a score table. Each folder holds one file per bucket.
MAX_SCORE_FOLDERS = 8


def consolidate_silver(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_path: str,
    partition_by: Sequence[str] = ("time_control",),
) -> DataFrame:
    """Compact many small silver files into a few large ones, and return the result. No row is dropped or changed.

    Rebalancing merges small partitions and splits large ones, so a skewed time control is written by many tasks.
    """
    silver = read_silver(spark, *input_paths).hint("rebalance", *partition_by)
    compacted = replace(SILVER, partition_by=partition_by).overwrite(
        silver, output_path, input_paths
    )
    return _with_size_stats(compacted, output_path)


def merge_silver(
    delivered: DataFrame, path: str, loads: int = 1, feed_path: str | None = None
) -> DataFrame:
    """Upsert batch files into a table that holds the latest version of each move, and return that table.

    Changes are first appended to a change feed (default ``<path>_changes``), which streams read instead of the table.
    A move's first version is inserted; a later, different version retracts the previous one. Feed rows are immutable.

    The merge is idempotent and order-independent: a version that is no newer than the stored one is ignored.
    A large backlog can be split into several ``loads``, each of which writes a full new snapshot.
    """
    for load in split_backlog_by_time(delivered, "written_at", loads):
        _upsert_load(
            load.select(*DELIVERED_SILVER.having(load.columns).columns),
            path,
            feed_path or get_change_feed_path(path),
        )
    return _with_size_stats(DELIVERED_SILVER.read(delivered.sparkSession, path), path)


def merge_scores(log: DataFrame, path: str, loads: int = 1) -> DataFrame:
    """Upsert the score log, in ``loads`` increments, into a table with the best search result for each position.

    The table is bucketed by position, so neither merges nor ingest lookups shuffle it. An insert-only load is
    appended, and a load with no changes writes nothing. The table is rewritten bucket by bucket when a score is
    updated or it reaches ``MAX_SCORE_FOLDERS``. To change the bucket count, which does shuffle the table, merge new
    search results in a session with that many shuffle partitions.
    """
    for load in split_backlog_by_time(log, "scored_at", loads):
        _upsert_scores(select_best_scores(load), path)
    return POSITION_SCORES.read(log.sparkSession, path)


def split_backlog_by_time(
    backlog: DataFrame, time_col: str, loads: int
) -> list[DataFrame]:
    """Split a backlog into consecutive time ranges of equal length. Each row falls into exactly one range."""
    min_time, max_time = (
        backlog.agg(F.min(time_col), F.max(time_col)).first()
        if loads > 1
        else (None, None)
    )
    if min_time == max_time:
        return [backlog]
    boundaries = [
        F.lit(str(min_time + (max_time - min_time) * i / loads)).cast("timestamp_ntz")
        for i in range(1, loads)
    ]
    lower_bounds = [
        F.lit(True),
        *(F.col(time_col) >= boundary for boundary in boundaries),
    ]
    upper_bounds = [
        *(F.col(time_col) < boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        backlog.filter(lower & upper)
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def _with_size_stats(silver: DataFrame, path: str) -> DataFrame:
    record_max_game_size(silver.groupBy(*get_game_key(silver)).count(), "count", path)
    return silver


def _upsert_scores(incoming: DataFrame, path: str) -> None:
    spark = incoming.sparkSession
    folders = list_current_folders(spark, path)
    num_buckets = get_default_num_buckets(spark)
    if not folders:
        POSITION_SCORES.replace(incoming, path)
        return
    target = POSITION_SCORES.scan(spark, folders)
    can_append = (
        len(folders) < MAX_SCORE_FOLDERS
        and get_stored_num_buckets(spark, folders[0]) == num_buckets
    )
    with staged(spark, get_score_upserts(incoming, target), "scores") as upserts:
        if upserts.isEmpty():
            return
        if can_append and upserts.filter("replaces").isEmpty():
            POSITION_SCORES.append(upserts, path)
        else:
            # Both sides match the bucket partitioning, which the union preserves, so the write needs no shuffle.
            unchanged = target.join(upserts.hint("merge"), "position_key", "left_anti")
            new_rows = upserts.drop("replaces").repartition(num_buckets, "position_key")
            POSITION_SCORES.replace(unchanged.unionByName(new_rows), path)


def _upsert_load(load: DataFrame, path: str, feed_path: str) -> None:
    """Upsert one load into silver, first replaying any change feed batches that an interrupted run left unapplied.

    Feed batch N produces table snapshot N. A summary of a few bytes per game identifies the games with duplicate
    moves, and only their rows are shuffled and compared.
    """
    spark = load.sparkSession
    target = MERGED_SILVER.read_or_empty(spark, path)
    feed = SILVER_CHANGE_FEED.as_stored(spark, feed_path)
    for batch in list_writes_after(spark, feed_path, get_last_write_id(spark, path)):
        target = MERGED_SILVER.replace(
            _merge_latest_records(target, feed.scan(spark, [batch]).filter("sign = 1")),
            path,
        )
    if not table_exists(spark, feed_path):
        # Seed a new change feed with the table's existing rows.
        load = union_moves(load, target.drop("change_no"))
        target = target.limit(0)
    load, target = union_moves(load, target.drop("change_no").limit(0)), union_moves(
        target, load.limit(0)
    )
    keys = (
        union_moves(load, target)
        .select(*get_move_key(load))
        .fillna({"turn": False, "fullmove_number": 0})
    )
    with staged(
        spark, find_games_with_duplicate_moves(keys), "repeats"
    ) as conflict_keys:
        num_conflicts = conflict_keys.count()
        conflicting_load, new_moves = split_by_keys(
            load, conflict_keys, get_game_key(load), num_conflicts
        )
        conflicting_target, unchanged = split_by_keys(
            target, conflict_keys, get_game_key(load), num_conflicts
        )
        inserts = new_moves.withColumn("change_no", F.lit(0).cast("bigint"))
        with staged(
            spark, newer_copies(conflicting_load, conflicting_target), "copies"
        ) as updates:
            changes = with_sign(inserts).unionByName(signed_changes(updates))
            if not table_exists(spark, feed_path) or not changes.isEmpty():
                SILVER_CHANGE_FEED.append(
                    changes, feed_path, get_last_write_id(spark, path) + 1
                )
            elif updates.isEmpty():
                return
            MERGED_SILVER.replace(
                union_moves(
                    unchanged,
                    inserts,
                    _merge_latest_records(conflicting_target, updates),
                ),
                path,
            )


def _merge_latest_records(target: DataFrame, updates: DataFrame) -> DataFrame:
    updates, join_keys = updates.select(
        *MERGED_SILVER.having(updates.columns).columns
    ), list(get_move_key(updates))
    unchanged = union_moves(target, updates.limit(0)).join(
        updates, join_keys, "left_anti"
    )
    return unchanged.unionByName(best_rows(updates, join_keys, list(DELIVERY_COLUMNS)))
