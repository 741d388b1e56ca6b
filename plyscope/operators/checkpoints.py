"""Checkpoints for resuming ingestion. Each marks all games of an archive up to an offset as processed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.functions.clocks import utc_now
from plyscope.operators.skew import salted_join


def max_offset(payload: Column) -> Column:
    """The offset in ``{"max_offset": 123}``; null unless the text is one JSON object with a plain integer there."""
    # Spark ignores trailing text after a JSON value. Wrapping the payload with an end marker makes that a parse error.
    wrapped = F.concat(F.lit('{"saved":'), payload, F.lit(',"complete":true}'))
    parsed = F.from_json(
        wrapped,
        "saved struct<max_offset: bigint>, complete boolean",
        {"allowSingleQuotes": "false"},
    )
    return F.when(
        F.json_object_keys(wrapped) == F.lit(["saved", "complete"]),
        parsed["saved"]["max_offset"],
    )


def get_checkpoint_offsets(checkpoints: DataFrame) -> DataFrame:
    """Return the ``checkpoint_offset`` of each checkpointed archive, or null if its checkpoint is corrupt."""
    return checkpoints.groupBy("archive_id").agg(
        F.max(max_offset(F.col("payload"))).alias("checkpoint_offset")
    )


def get_pending_games(games: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the games past their archive's checkpoint, with its state and offset. Corrupt checkpoints skip nothing."""
    offset = F.col("checkpoint_offset")
    states = get_checkpoint_offsets(checkpoints).select(
        "archive_id",
        F.when(offset.isNull(), "corrupt").otherwise("valid").alias("checkpoint_state"),
        offset,
    )
    joined = salted_join(games, states, "archive_id").fillna(
        "missing", ["checkpoint_state"]
    )
    return joined.filter(offset.isNull() | (F.col("game_offset") > offset))


def advance_checkpoints(checkpoints: DataFrame, written_games: DataFrame) -> DataFrame:
    """Advance each checkpoint to the last written game. Offsets never decrease; corrupt checkpoints are dropped."""
    current_offsets = checkpoints.select(
        "archive_id", max_offset(F.col("payload")).alias("max_offset")
    ).dropna()
    return (
        current_offsets.union(written_games.select("archive_id", "game_offset"))
        .groupBy("archive_id")
        .agg(
            F.to_json(F.struct(F.max("max_offset").alias("max_offset"))).alias(
                "payload"
            )
        )
        .withColumn("saved_at", utc_now())
    )
