"""Join and union helpers for DataFrames that may have hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from orderwake.operators.hot_keys import find_hot_keys
from orderwake.operators.timeline import Timeline, next_non_null, previous_non_null

MAX_BROADCAST_HASHES = 4_000_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with at most one row per key; ``how`` is left, inner, semi or anti.

    Rows with hot keys use a broadcast join to avoid a shuffle; the broadcast size is bounded by the number of hot
    keys. For the remaining rows, Spark picks the join strategy by size. AQE skew handling alone is not enough,
    because it skips joins where one side comes directly from an aggregation on the join key.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(table, keys, how)
    is_hot = hot_keys.test()
    hot_joined = df.where(is_hot).join(broadcast(table.where(is_hot)), keys, how)
    return df.where(~is_hot).join(table, keys, how).unionByName(hot_joined)


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows of a large ``table`` that cannot match ``keys_df``, so that a later join doesn't shuffle them.

    The table is filtered during the scan by a broadcast semi join on the key hashes. If there are too many hashes
    to broadcast, it is returned unfiltered. ``keys_df`` is evaluated twice.
    """
    if keys_df.count() > MAX_BROADCAST_HASHES:
        return table
    hashes = broadcast(keys_df.select(xxhash64(*keys).alias("_hash")))
    return table.join(hashes, xxhash64(*keys) == col("_hash"), "semi")


def as_of_join(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], time: str, value: Column
) -> DataFrame:
    """Add the ``value`` of each row's previous and next update by ``time``, without a pairwise join.

    ``earlier`` comes from the key's last update at or before the row and ``later`` from its first update
    after it; each is null if no such update exists. Both inputs need ``keys``, ``time`` and ``seq``, which breaks
    ties between updates with the same time. Spark prunes the computation of either column if it is unused.
    """
    update_values = updates.select(
        *keys, time, "seq", value.alias("_update"), lit(0).alias("_side")
    )
    timeline = Timeline(
        union_by_name(update_values, df.withColumn("_side", lit(1))),
        keys,
        [time, "_side", "seq"],
    )
    scanned = timeline.scan(
        earlier=previous_non_null("_update"), later=next_non_null("_update")
    ).rows()
    return scanned.where(col("_side") == 1).select(*df.columns, "earlier", "later")
