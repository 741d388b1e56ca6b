"""Staging tables for multi-step jobs, and skew-resistant joins that spread a hot key across many tasks.

The tables are written to shared storage, so they survive executor loss.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.llm.tasks import unique_column_name
from plyscope.sources.scratch import temporary_path

# Maximum number of rows to broadcast, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000
_NUM_SALTS = 64
# Maximum number of 64-bit rows in a Bloom filter. With ten million keys, it rejects over 90% of non-matching keys.
_FILTER_ROWS = 1 << 20

# Materialises a DataFrame once and returns it read back from storage.
StageFn = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[StageFn]:
    """Yield a :data:`StageFn` whose tables are deleted when the context exits."""
    with temporary_path(spark, purpose) as scratch_dir:
        paths = (f"{scratch_dir}/{i}" for i in count())

        def stage(df: DataFrame) -> DataFrame:
            df.write.parquet(path := next(paths))
            return spark.read.schema(df.schema).parquet(path)

        yield stage


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    return (
        F.broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


def join_with_prefilter(
    wide_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner, semi or anti join wide rows to a narrow, materialised lookup table, shuffling as few of them as possible.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead to prefilter the rows.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return wide_df.join(F.broadcast(lookup_df), key, how)
    row_col, bits_col = (
        unique_column_name(wide_df, name) for name in ("filter_row", "filter_bits")
    )
    key_hash = F.xxhash64(key)
    key_row = F.pmod(key_hash, _FILTER_ROWS)
    key_bits = reduce(
        Column.bitwiseOR,
        (
            _bit_mask(F.pmod(F.shiftright(key_hash, shift), 64))
            for shift in (40, 46, 52)
        ),
    )
    bloom_filter = F.broadcast(
        lookup_df.groupBy(key_row.alias(row_col)).agg(
            F.bit_or(key_bits).alias(bits_col)
        )
    )
    might_contain = (F.col(row_col) == key_row) & (
        F.col(bits_col).bitwiseAND(key_bits) == key_bits
    )
    joined = wide_df.join(bloom_filter, might_contain, "left_semi").join(
        lookup_df, key, how
    )
    return (
        joined.unionByName(wide_df.join(bloom_filter, might_contain, "left_anti"))
        if how == "left_anti"
        else joined
    )


def salt(by: str) -> Column:
    """Return a salt hashed from the ``by`` column, used to spread rows that share a join key across tasks."""
    return F.pmod(F.hash(by), _NUM_SALTS)


def explode_all_salts() -> Column:
    """Generate one row for each possible :func:`salt` value."""
    return F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))


def collect_salt_mask(by: str) -> Column:
    """Aggregate the rows' salt values into a bitmask."""
    return F.bit_or(_bit_mask(salt(by)))


def explode_salt_mask(mask_col: str) -> Column:
    """Generate one row per salt in a :func:`collect_salt_mask` bitmask, so only frequent keys are heavily replicated."""
    return F.explode(
        F.filter(
            F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
            lambda position: F.bit_get(mask_col, position) == 1,
        )
    )


def join_group_stats(members: DataFrame, group_stats: DataFrame, how: str) -> DataFrame:
    """Join (``group``, ``id``) rows to a materialised table of large groups, broadcasting or salting to avoid skew."""
    if group_stats.count() <= MAX_BROADCAST_ROWS:
        return members.join(F.broadcast(group_stats), "group", how)
    salted_stats = group_stats.withColumn("salt", explode_all_salts())
    return (
        members.withColumn("salt", salt("id"))
        .join(salted_stats, ["group", "salt"], how)
        .drop("salt")
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
