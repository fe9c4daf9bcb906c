"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tradegrid.session import get_shuffle_partitions


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key, salting hot keys to spread them across tasks.

    A key with more rows than the average shuffle partition is split into buckets of about that size by
    the hash of ``salt_by``, and its lookup rows are replicated for each bucket. There are fewer hot keys
    than shuffle partitions, which bounds the broadcast list. Finding them takes an extra scan of the keys
    of ``df``, so materialize it if it is expensive to compute. ``how`` is inner, left, semi or anti.
    """
    hash_col, buckets_col, salt_col = (
        unique_column_name(name, df, lookup) for name in ("key_hash", "shares", "salt")
    )
    key_counts_df = df.groupBy(xxhash64(*keys).alias(hash_col)).count()
    rows_per_partition = key_counts_df.select(
        F.sum("count") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    hot_keys_df = key_counts_df.select(
        hash_col, ceil(col("count") / rows_per_partition).alias(buckets_col)
    ).where(col(buckets_col) > 1)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn(hash_col, xxhash64(*keys)).join(
            broadcast(hot_keys_df), hash_col, "left"
        )
        return joined_df.withColumn(salt_col, salt).drop(hash_col, buckets_col)

    num_buckets = coalesce(buckets_col, lit(1))
    salted_df = add_salt(df, pmod(xxhash64(salt_by), num_buckets))
    replicated_df = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def broadcast_if(can_broadcast: bool, lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if ``can_broadcast``, so the other side of the join is not shuffled."""
    return broadcast(lookup) if can_broadcast else lookup


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    can_broadcast: bool,
) -> DataFrame:
    """Left join ``lookup`` with a broadcast join if ``can_broadcast``, otherwise with ``salted_join``."""
    if can_broadcast:
        return df.join(broadcast(lookup), list(keys), "left")
    return salted_join(df, lookup, keys, salt_by)
