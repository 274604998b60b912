"""A mergeable heavy-hitters sketch (Misra and Gries 1982; merge algorithm from Agarwal et al. 2012)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, struct, when


def summarise(counts: DataFrame, key: str, size: int) -> DataFrame:
    """Sum ``counts`` by ``key`` and prune the result to fewer than ``size`` counters.

    ``counts`` holds a previous summary and new occurrences in its ``count`` column. Subtracting the ``size``-th
    largest count from every counter reduces the total by at least ``size`` times the reduction for any one key.
    After any number of merges, a key is therefore undercounted by at most ``1 / size`` of all occurrences.
    """
    top_counts = (
        counts.groupBy(key)
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), key)
        .limit(size)
    )
    decrement = when(count("*") == size, F.min("count")).otherwise(0)
    with_decrement = top_counts.agg(
        collect_list(struct(key, "count")).alias("counters"), decrement.alias("toll")
    )
    counters = with_decrement.select(inline("counters"), "toll").where(
        col("count") > col("toll")
    )
    return counters.select(key, (col("count") - col("toll")).alias("count"))
