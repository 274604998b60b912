"""Top-N and deduplication by key, with map-side reduction so that a hot key never overloads one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

# The largest group limit that Spark also applies before the shuffle by default.
MAX_TOP_ROWS = 1000


def top_n_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with their 1-based row number in ``rank_col``.

    Spark plans this as a partial and a final group limit, so each task shuffles at most ``limit`` rows
    per key.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= limit)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate a changelog, keeping the latest row per key by ``order``."""
    return top_n_by_key(df, keys, [desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate ``df``, keeping the earliest row per key by ``order``."""
    return top_n_by_key(df, keys, order, 1, "_rank").drop("_rank")
