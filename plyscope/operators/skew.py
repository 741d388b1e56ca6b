"""Utilities for handling data skew in joins, windows and aggregations.

One archive may hold half of all games, the starting position occurs in every game, and a rerun may duplicate a move
any number of times. None of these groups should be processed by a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot if it has more rows than this.
HOT_KEY_ROWS = 10_000

# Keys are hashed into this many slots, which bounds the size of the broadcast list of hot slots.
KEY_SLOTS = 1 << 20

# Number of salt values, and therefore tasks, that a hot join key is spread across.
SALT_BUCKETS = 32

# A join salts at most this many keys, most frequent first. Any other key holds at most 1/MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 100_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Maximum number of key hashes (8 bytes each) to broadcast.
MAX_BROADCAST_HASHES = 4_000_000

Transform = Callable[[DataFrame], DataFrame]


def best_rows(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that ranks highest by ``order_cols``.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most one row per key.
    """
    rank_window = Window.partitionBy(*key).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn("_rank", F.row_number().over(rank_window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def with_size_bound(df: DataFrame, key: Sequence[str], most_rows: int) -> DataFrame:
    """Record in column metadata that no ``key`` has more than ``most_rows`` rows, for :func:`route_hot_keys`."""
    return df.withMetadata(key[-1], {"key": list(key), "most_rows": most_rows})


def route_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    default_fn: Transform,
    hot_fn: Transform,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``hot_fn`` to rows with hot keys and ``default_fn``, which may shuffle by ``key``, to the rest.

    Both transforms give the same result, but ``hot_fn`` is more expensive. Duplicate rows compress so well that
    Spark's size-based skew detection can miss them. The plan counts rows per key instead, and adaptive query execution
    (AQE) prunes the hot branch if no key is hot. Keys that share a hash slot with a hot key also take the hot branch,
    so any number of keys may be hot.

    This call is lazy unless ``sizes``, a materialized table with each key's ``count``, is passed. Counting is skipped
    entirely if a bound set by :func:`with_size_bound` rules out hot keys.
    """
    bounds = [field.metadata for field in df.schema if "most_rows" in field.metadata]
    if any(
        bound["most_rows"] <= HOT_KEY_ROWS and set(bound["key"]) <= set(key)
        for bound in bounds
    ):
        return default_fn(df)
    hot_keys = (df.groupBy(*key).count() if sizes is None else sizes).filter(
        F.col("count") > HOT_KEY_ROWS
    )
    if sizes is not None and hot_keys.isEmpty():
        return default_fn(df)
    slot = F.pmod(F.xxhash64(*key), KEY_SLOTS)
    hot_slots = F.broadcast(hot_keys.select(slot.alias("_slot")).distinct())
    normal_df, hot_df = (
        df.join(hot_slots, slot == F.col("_slot"), how)
        for how in ("left_anti", "left_semi")
    )
    return default_fn(normal_df).unionByName(hot_fn(hot_df))


def can_broadcast(num_keys: int) -> bool:
    """Return whether ``num_keys`` key hashes fit within the broadcast limit."""
    return num_keys <= MAX_BROADCAST_HASHES


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], num_keys: int
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``. Hash collisions may also let through all rows of a few other keys.

    ``num_keys`` is the caller's row count of ``keys_df``. If it is small enough to broadcast, ``df`` is not shuffled.
    """
    if not can_broadcast(num_keys):
        return lookup(df, keys_df, key, "left_semi")
    hashes = F.broadcast(keys_df.select(F.xxhash64(*key).alias("_wanted")))
    return df.join(hashes, F.xxhash64(*key) == F.col("_wanted"), "left_semi")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows by key hash, like :func:`prefilter_by_keys`.

    If ``keys_df`` is too large to broadcast, all rows are treated as matched. ``df`` is never shuffled.
    """
    if not can_broadcast(num_keys):
        return df, df.limit(0)
    hashes = F.broadcast(keys_df.select(F.xxhash64(*key).alias("_wanted")))
    join_condition = F.xxhash64(*key) == F.col("_wanted")
    return df.join(hashes, join_condition, "left_semi"), df.join(
        hashes, join_condition, "left_anti"
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table aggregated by ``key``, in a way that lets AQE split skewed partitions.

    Spark splits a skewed partition only if both join sides come directly from a shuffle. An aggregate is already
    partitioned by its key and would not be reshuffled. Adding the key's hash to the join keys forces that shuffle and
    gives the sort a high-cardinality prefix.
    """
    key_hash = F.xxhash64(*key)
    joined = df.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), ["_hash", *key], how
    )
    return joined.drop("_hash")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    by: Column | str = "game_offset",
    is_hot: Column | None = None,
) -> DataFrame:
    """Join like :func:`lookup`, but always spread each key over ``SALT_BUCKETS`` tasks, salting on the hash of ``by``.

    ``lookup_df`` is replicated once per salt value. If it is large, pass ``is_hot`` to salt only the matching keys.
    """
    num_salts = (
        F.lit(SALT_BUCKETS)
        if is_hot is None
        else F.when(is_hot, SALT_BUCKETS).otherwise(1)
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    join_keys = [key] if isinstance(key, str) else key
    return (
        df.withColumn("_salt", F.pmod(F.hash(by), num_salts))
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def adaptive_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, by: Column
) -> DataFrame:
    """Run a :func:`salted_join` against a large ``lookup_df``, salting only the hot keys detected by sampling.

    ``by`` is a hash used for both salting and sampling. The sample affects only the execution plan, not the result.
    """
    stride = max(HOT_KEY_ROWS // _SAMPLES_PER_HOT_KEY, 1)
    key_hash = F.xxhash64(key)
    sample_counts = (
        df.filter(F.pmod(by, stride) == 0).groupBy(key_hash.alias("_hot")).count()
    )
    frequent_keys = sample_counts.filter(
        F.col("count") * stride > HOT_KEY_ROWS
    ).orderBy(F.desc("count"), "_hot")
    hot_keys = F.broadcast(frequent_keys.limit(MAX_SALTED_KEYS).select("_hot"))
    flagged_sides = (
        side.join(hot_keys, key_hash == F.col("_hot"), "left")
        for side in (df, lookup_df)
    )
    return salted_join(*flagged_sides, key, how, by, F.col("_hot").isNotNull()).drop(
        "_hot"
    )


def stretch(position: Column, unit: float = 1.0) -> Column:
    """Assign a position in an ordered group to a range bucket, for two-stage processing within and across buckets.

    The bucket is the floored, signed square root of ``position / unit``. Both the size and the number of buckets thus
    grow only with the square root of the group size, and no pass over the data is needed to choose the boundaries.
    """
    scaled = position / unit
    return F.floor(F.signum(scaled) * F.sqrt(F.abs(scaled)))


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    weight: Column,
    unit: float = 1.0,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows, and ``total``, its sum over the group.

    ``order_col`` must be numeric and unique within a group; neither it nor the group columns may be null. Each window
    covers only one :func:`stretch` bucket, or one row per bucket.
    """
    bucket_key = [*group, "_stretch"]
    df = df.withColumn("_stretch", stretch(F.col(order_col), unit))
    preceding_buckets = (
        Window.partitionBy(*group)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*bucket_key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        df.groupBy(*bucket_key)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *bucket_key,
            F.coalesce(F.sum("_weight").over(preceding_buckets), F.lit(0)).alias(
                "before"
            ),
            F.sum("_weight").over(Window.partitionBy(*group)).alias("total"),
        )
    )
    local_sum = F.coalesce(F.sum(weight).over(preceding_rows), F.lit(0))
    return (
        df.join(bucket_offsets, bucket_key)
        .withColumn("before", F.col("before") + local_sum)
        .drop("_stretch")
    )


def value_at_rank(value_col: str, count: str, rank: Column) -> Column:
    """Return an aggregate that selects the value at a zero-based rank from :func:`with_running_total` value counts."""
    return F.min(F.when(F.col("before") + F.col(count) > rank, F.col(value_col)))
