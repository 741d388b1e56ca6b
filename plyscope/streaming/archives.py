"""Incremental ingestion of raw archives into the ``index``, ``silver`` and ``quarantine`` tables under the output path.

New bytes can complete a game, and a late block shifts the offsets of all later games. Each batch therefore re-splits an
archive from the last game that starts before its first new byte, and replaces the stored rows from that offset onward.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plyscope.operators.blocks import BLOCK_KEY
from plyscope.operators.scoring import find_unwritten_games
from plyscope.operators.skew import prefilter_by_keys, with_running_total, salted_join
from plyscope.operators.splitting import split_games
from plyscope.operators.validation import build_validated_games
from plyscope.plans.concurrency import run_concurrently
from plyscope.plans.scoring import (
    ScoreSource,
    wrap_with_score_lookup,
    build_scored_silver,
)
from plyscope.schemas import GAME_KEY
from plyscope.sources.archives import (
    INGESTED_BLOCKS,
    has_pgn_files,
    read_new_blocks,
    placed,
)
from plyscope.sources.catalog import (
    ARCHIVE_BLOCKS,
    INGESTED_SILVER,
    OFFSET_INDEX,
    QUARANTINE,
)
from plyscope.sources.indexed import build_index_entries
from plyscope.sources.scratch import staged
from plyscope.sources.sizes import record_max_game_size
from plyscope.sources.table import Table, table_exists
from plyscope.streaming import feeds
from plyscope.streaming.state import bucketed, even_bucket, upsert

_RECEIVED_BLOCKS = Table(
    ARCHIVE_BLOCKS.columns | {"bytes": "bigint", "batch_id": "bigint"}
)


def ingest_archives_incrementally(
    spark: SparkSession,
    archives_path: str,
    scores: ScoreSource,
    output: str,
    feed: bool = False,
) -> None:
    """Ingest new data from a directory of PGN files or a table of blocks, and return once caught up.

    Spark's file source does not detect appends to a file, so new bytes are first appended to ``<output>/landing``.
    For a compressed file, members that no earlier run has read completely are decompressed in parallel.
    """
    if has_pgn_files(spark, archives_path):
        landing_path = f"{output}/landing"
        new_blocks = read_new_blocks(
            spark, archives_path, INGESTED_BLOCKS.read_or_empty(spark, landing_path)
        )
        if not table_exists(spark, landing_path) or not new_blocks.isEmpty():
            INGESTED_BLOCKS.append(new_blocks, landing_path)
        archives_path = landing_path
    start_archive_ingest(
        ARCHIVE_BLOCKS.stream(spark, archives_path), scores, output, feed=feed
    ).awaitTermination()


def start_archive_ingest(
    blocks: DataFrame,
    scores: ScoreSource,
    output: str,
    interval: str | None = None,
    feed: bool = False,
) -> StreamingQuery:
    """Start a query that updates the three tables from a stream of blocks, which may be out of order or duplicated.

    Each batch writes its games to new buckets of bounded size, so only buckets containing a stale game are rewritten.
    With ``feed``, a change feed for silver is also published for gold and the reports to consume.
    """
    spark, scores = blocks.sparkSession, wrap_with_score_lookup(
        scores, f"{output}/scores"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sized_blocks = batch_df.selectExpr(
            "*", "bigint(octet_length(content)) as bytes", f"{batch_id}L as batch_id"
        )
        new_blocks = _RECEIVED_BLOCKS.append(
            sized_blocks.filter("bytes > 0"), f"{output}/blocks", batch_id
        )
        index = bucketed(OFFSET_INDEX).read_or_empty(spark, f"{output}/index")
        with ExitStack() as stack:

            def stage(df: DataFrame) -> DataFrame:
                return stack.enter_context(staged(spark, df, "archives"))

            candidate_blocks = prefilter_by_keys(
                _RECEIVED_BLOCKS.read(spark, f"{output}/blocks"),
                new_blocks,
                ["archive_id"],
                new_blocks.count(),
            )
            block_offsets = stage(_places(candidate_blocks))
            restart_offsets = stage(
                _find_restart_offsets(
                    block_offsets.filter(F.col("batch_id") == batch_id), index
                )
            )
            validated_games = stage(
                build_validated_games(
                    _split_games_from_offsets(
                        restart_offsets, block_offsets, f"{output}/blocks"
                    ),
                    "game_no",
                )
            )
            moves = stage(build_scored_silver(validated_games, scores))
            stale_games = salted_join(
                index, restart_offsets, "archive_id", "inner"
            ).filter("game_offset >= start")
            bucket_col = even_bucket(batch_id, validated_games.count())
            affected_keys = stage(
                stale_games.select(*GAME_KEY, "bucket").union(
                    validated_games.select(*GAME_KEY, bucket_col)
                )
            )

            def upsert_table(
                table: Table, name: str, df: DataFrame, publish: bool = False
            ) -> None:
                upsert(
                    bucketed(table),
                    f"{output}/{name}",
                    batch_id,
                    affected_keys,
                    df.select("*", bucket_col),
                    publish,
                )

            run_concurrently(
                spark,
                lambda: upsert_table(INGESTED_SILVER, "silver", moves, feed),
                lambda: upsert_table(
                    QUARANTINE,
                    "quarantine",
                    find_unwritten_games(validated_games, moves),
                ),
            )
            record_max_game_size(
                validated_games, F.array_size("moves"), f"{output}/silver"
            )
            # Update the index last, because a retried batch relies on it to identify stale games.
            upsert_table(OFFSET_INDEX, "index", build_index_entries(validated_games))

    return feeds.start(blocks, output, process_batch, interval)


def _places(received_blocks: DataFrame) -> DataFrame:
    """Return each distinct block with the first batch that delivered it and its archive byte offset (``before``)."""
    first_seen_aggs = F.min("batch_id").alias("batch_id"), F.min_by(
        "bytes", "batch_id"
    ).alias("bytes")
    return with_running_total(
        received_blocks.groupBy(BLOCK_KEY).agg(*first_seen_aggs),
        ["archive_id"],
        "block_no",
        F.col("bytes"),
    )


def _find_restart_offsets(new_block_offsets: DataFrame, index: DataFrame) -> DataFrame:
    """Return the byte offset (``start``) and game number (``first_game``) from which to re-split each changed archive."""
    first_changes = new_block_offsets.groupBy("archive_id").agg(
        F.min("before").alias("changed")
    )
    earlier_games = salted_join(index, first_changes, "archive_id", "inner").filter(
        "game_offset < changed"
    )
    candidates = earlier_games.select(*GAME_KEY, "entry_no").union(
        first_changes.selectExpr("archive_id", "0L", "0L")
    )
    return candidates.groupBy("archive_id").agg(
        F.max("game_offset").alias("start"), F.max("entry_no").alias("first_game")
    )


def _split_games_from_offsets(
    restart_offsets: DataFrame, block_offsets: DataFrame, received_path: str
) -> DataFrame:
    required_blocks = salted_join(
        block_offsets, restart_offsets, "archive_id", "inner", by="block_no"
    ).filter("before + bytes > start")
    batch_paths = [
        f"{received_path}/batch={row.batch_id}"
        for row in required_blocks.select("batch_id").distinct().collect()
    ]
    stored_blocks = prefilter_by_keys(
        _RECEIVED_BLOCKS.scan(block_offsets.sparkSession, batch_paths),
        required_blocks,
        BLOCK_KEY,
        required_blocks.count(),
    )
    blocks = stored_blocks.join(
        required_blocks, [*BLOCK_KEY, "batch_id", "bytes"]
    ).dropDuplicates(BLOCK_KEY)
    trimmed_blocks = blocks.selectExpr(
        *BLOCK_KEY,
        "substring(content, int(greatest(start - before, 0)) + 1) as content",
    )
    return placed(split_games(trimmed_blocks), restart_offsets)
