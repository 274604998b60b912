"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderwake.functions.times import int_div
from orderwake.operators.timeline import Timeline, group_sum, running_sum
from orderwake.session import materialise


def frequency_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``frequency``, ``cumulative`` and group ``total`` counts per key and distinct integer in ``value_col``.

    Unlike Spark's exact ``percentile``, this avoids collecting all of a group's values in one task.
    """
    frequencies = materialise(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    )
    timeline = Timeline(frequencies, keys, [value_col])
    return timeline.scan(
        cumulative=running_sum("frequency"), total=group_sum("frequency")
    ).rows()


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ``frequency_distribution`` to the value at the 1-based rank ``ceil(percent * n / 100)``."""
    rank = int_div(col("total") * percent + 99, 100)
    return F.min(when(col("cumulative") >= rank, col(value_col)))
