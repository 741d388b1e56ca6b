"""Definitions of the tables that the jobs read and write."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from plyscope import schemas
from plyscope.operators.skew import with_size_bound
from plyscope.sources.sizes import get_max_game_size
from plyscope.sources.table import Table, table_exists, get_stored_columns

ARCHIVE_BLOCKS = Table(schemas.ARCHIVE_BLOCKS)
GAMES = Table(schemas.GAMES)
QUARANTINE = Table(schemas.REJECTED_GAMES)
OFFSET_INDEX = Table(schemas.OFFSET_INDEX)
CHECKPOINTS = Table(schemas.CHECKPOINTS)
SCORE_LOG = Table(schemas.SCORE_LOG)
POSITION_SCORES = Table(schemas.POSITION_SCORES, bucket_by="position_key")
LEDGER = Table(schemas.LEDGER)

SILVER = Table(schemas.SILVER, row_group_rows=100_000, optional=schemas.LINEAGE_COLUMNS)

# Silver as written by an ingest job, including each game's source archive.
INGESTED_SILVER = SILVER.having(schemas.LINEAGE_COLUMNS)

# Ingested silver plus the engine search that produced the score after each move.
SILVER_WITH_SCORE_LINEAGE = replace(
    SILVER,
    columns=INGESTED_SILVER.columns | {"score_id": "bigint", "search_depth": "int"},
)

# Silver as delivered in batch files, where reruns may duplicate moves.
DELIVERED_SILVER = replace(SILVER, columns=schemas.SILVER | schemas.DELIVERY_COLUMNS)

# The latest record for each move with the sequence number of its last change, and the corresponding change feed.
MERGED_SILVER = replace(
    DELIVERED_SILVER, columns=DELIVERED_SILVER.columns | {"change_no": "bigint"}
)
SILVER_CHANGE_FEED = replace(
    MERGED_SILVER, columns=MERGED_SILVER.columns | {"sign": "int"}
)

# The immutable files of ingested silver, and the change feed for the remaining files.
FINAL_FILES_GLOB = "{batch=[1-9]*,part-*}"
INGEST_CHANGE_FEED = replace(
    INGESTED_SILVER, columns=INGESTED_SILVER.columns | {"sign": "int"}
)

# Silver from any writer. Legacy files name the game offset "offset", and most files lack the delivery columns.
_COMPATIBLE_SILVER = replace(
    DELIVERED_SILVER,
    columns=DELIVERED_SILVER.columns | {"offset": "bigint"},
    fallbacks={
        "archive_id": "0",
        "game_offset": "`offset`",
        "batch_file": "_metadata.file_name",
        "written_at": "convert_timezone('UTC', _metadata.file_modification_time)",
    },
)

_COMPATIBLE_CHANGE_FEED = replace(
    _COMPATIBLE_SILVER, columns=_COMPATIBLE_SILVER.columns | {"sign": "int"}
)

# Row groups are small because each row contains a board tensor. Other readers only support the raw LZ4 codec.
GOLD = Table(
    schemas.GOLD,
    ["time_control_type"],
    compression="lz4_raw",
    row_group_rows=5_000,
    optional=schemas.LINEAGE_COLUMNS,
)

_INPUT_TABLES = {
    "archive_blocks": ARCHIVE_BLOCKS,
    "pgn_games": GAMES,
    "offset_index": OFFSET_INDEX,
    "ingest_checkpoints": CHECKPOINTS,
    "engine_scores": SCORE_LOG,
    "silver_moves": DELIVERED_SILVER.having(()),
}


def make_silver_layout(
    compression: str = SILVER.compression, row_group_rows: int = SILVER.row_group_rows
) -> Table:
    """Return ingested silver with a custom Parquet codec or row group size, for use as an ingest job's ``layout``."""
    return replace(
        INGESTED_SILVER, compression=compression, row_group_rows=row_group_rows
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def get_change_feed_path(path: str) -> str:
    """Return the default change feed path for a silver table."""
    return f"{path.rstrip('/')}_changes"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory with its declared schema."""
    return _INPUT_TABLES[name].read(spark, get_table_path(data_dir, name))


def read_delivered(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the silver and delivery columns of one or more tables from any writer, without deduplicating.

    Columns that are missing or untyped in a file are read as null.
    """
    moves = union_moves(
        *(_COMPATIBLE_SILVER.read(spark, path).drop("offset") for path in paths)
    )
    max_game_sizes = [get_max_game_size(spark, path) for path in paths]
    return (
        moves
        if None in max_game_sizes
        else with_size_bound(moves, schemas.get_game_key(moves), sum(max_game_sizes))
    )


def union_moves(*dfs: DataFrame) -> DataFrame:
    """Union tables of the same kind by column name. If any has ``archive_id``, it defaults to 0 for the others."""
    moves = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return moves.fillna(0, ["archive_id"]) if "archive_id" in moves.columns else moves


def stream_delivered(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Like :func:`read_delivered`, but as a stream that also picks up new files.

    If ``path`` is a change feed or has one alongside it, each move is emitted once, with a ``sign`` column that is
    -1 for the retraction of an earlier row. Tables that are rewritten without a change feed are rejected.
    """
    feed_path = (
        path
        if "sign" in get_stored_columns(spark, path)
        else get_change_feed_path(path)
    )
    if not table_exists(spark, feed_path):
        return _COMPATIBLE_SILVER.stream(spark, path, files_per_batch).drop("offset")
    changes = _COMPATIBLE_CHANGE_FEED.stream(spark, feed_path, files_per_batch)
    if "change_no" not in get_stored_columns(spark, feed_path) and feed_path != path:
        immutable_moves = _COMPATIBLE_SILVER.having(changes.columns).stream(
            spark, f"{path}/{FINAL_FILES_GLOB}", files_per_batch
        )
        changes = changes.unionByName(immutable_moves.selectExpr("*", "1 as sign"))
    return changes.drop("offset")


def read_silver(spark: SparkSession, *paths: str) -> DataFrame:
    """Like :func:`read_delivered`, without the delivery columns."""
    return read_delivered(spark, *paths).drop(*schemas.DELIVERY_COLUMNS)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the position score table or the engine score log, depending on the schema at ``path``."""
    return (
        POSITION_SCORES if "cp_score" in get_stored_columns(spark, path) else SCORE_LOG
    ).read(spark, path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read the gold columns written by any job. Filtering on ``time_control_type`` enables partition pruning."""
    return GOLD.read(spark, path)
