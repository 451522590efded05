"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from nextclick.functions.arrays import array_literal

BROADCAST_BYTES_SETTING = "spark.nextclick.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# A key is hot if it has more than 1 / HOT_KEY_LIMIT of the rows, so this also bounds their number.
HOT_KEY_LIMIT = 1000

_ROW_OVERHEAD_BYTES = 48
_MIN_TASK_ROWS = 30_000
_MAX_TASK_ROWS = 300_000


class SizeEstimate(NamedTuple):
    """A DataFrame's row count, and whether it is small enough to broadcast."""

    rows: int
    fits_broadcast: bool


_size_cache: WeakKeyDictionary[DataFrame, tuple[int, int]] = WeakKeyDictionary()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure(df: DataFrame) -> SizeEstimate:
    """Count rows and check the uncompressed size against the broadcast limit. Sizes are cached."""
    if df not in _size_cache:
        row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        _size_cache[df] = df.agg(F.count("*"), zeroifnull(F.sum(row_bytes))).first()
    n_rows, n_bytes = _size_cache[df]
    return SizeEstimate(n_rows, n_bytes <= get_broadcast_limit(df.sparkSession))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salt: Column | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table with few rows per key, handling skew in ``df``.

    A small lookup is broadcast, and a large one uses :func:`salted_join`. Hot keys can't be
    detected in advance for a stream, so aggregate it first or join each micro-batch.

    The lookup is read twice, and should be cheap to compute.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if measure(lookup).fits_broadcast:
        return df.join(broadcast(lookup), join_keys, how)
    if df.isStreaming:
        return df.join(lookup.hint("merge"), join_keys, how)
    return salted_join(df, lookup, join_keys, how, salt)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    salt: Column | None = None,
) -> DataFrame:
    """Run one shuffle join, salting each hot key in proportion to its share of the rows.

    Detecting hot keys takes an extra scan of the join keys in ``df``. Their rows are distributed by
    ``salt``, an integer that must be deterministic across task retries (default: the partition id).
    """
    key_hash = xxhash64(
        *[col(name).cast(df.schema[name].dataType) for name in join_keys]
    )
    hot_keys = broadcast(_find_hot_keys(df.select(key_hash.alias("digest"))))
    n_buckets = coalesce("_parts", lit(1))
    salted = df.join(hot_keys, key_hash == col("_busy"), "left").withColumn(
        "_salt", pmod(spark_partition_id() if salt is None else salt, n_buckets)
    )
    replicated = lookup.join(hot_keys, key_hash == col("_busy"), "left").withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    salted = salted.drop(*hot_keys.columns)
    replicated = replicated.drop(*hot_keys.columns)
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return each hot key's hash (``_busy``) and how many salt buckets it needs (``_parts``)."""
    n_rows, top_keys = key_hashes.agg(
        F.count("*"), expr(f"approx_top_k(digest, {HOT_KEY_LIMIT})")
    ).first()
    hot_keys = [
        {"_busy": key_hash, "_parts": math.ceil(HOT_KEY_LIMIT * count / n_rows)}
        for key_hash, count in top_keys
        if HOT_KEY_LIMIT * count > n_rows
    ]
    entries = array_literal(hot_keys, "struct<_busy: bigint, _parts: int>")
    return key_hashes.sparkSession.range(0, 1, 1, 1).select(inline(entries))


def choose_partition_count(
    spark: SparkSession, n_rows: int, max_task_rows: int = _MAX_TASK_ROWS
) -> int:
    """Choose enough partitions to cap rows per task, and use all cores unless tasks would be tiny.

    The minimum is two, so that a small trial run has the same query plan as a large one.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS)
    return max(2, parallelism, math.ceil(n_rows / max_task_rows))


def repartition_users(users: DataFrame, n_rows: int) -> DataFrame:
    """Repartition users for a downstream step that produces ``n_rows`` rows in total.

    Each partition is sorted so that row order is deterministic on recomputation. Spark ML relies
    on this because it samples rows and aligns their residuals by position.
    """
    n_partitions = choose_partition_count(users.sparkSession, n_rows)
    return users.repartition(n_partitions, "userid").sortWithinPartitions("userid")


def cross_join_entries(
    users: DataFrame, entries: DataFrame, index_col: str
) -> DataFrame:
    """Cross join users with entries, whose ``index_col`` must be zero-based and contiguous.

    Users are repartitioned before the explode. Every user yields the same number of rows, so
    partitions are balanced. If the entries can be broadcast, the result stays partitioned by user
    and can be ranked without a shuffle.
    """
    size = measure(entries)
    indices = sequence(lit(0), lit(max(size.rows - 1, 0)))
    return (
        repartition_users(users, users.count() * size.rows)
        .withColumn(index_col, explode(indices))
        .join(
            broadcast(entries) if size.fits_broadcast else entries.hint("merge"),
            index_col,
        )
    )
