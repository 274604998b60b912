"""Split a stored log into chunks to replay through a streaming job, for backtests and restart tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderwake.operators.timeline import with_row_number


def equal_width_boundaries(
    log: DataFrame, split_col: Column, num_chunks: int
) -> list[int]:
    """Return boundaries that split the range of the integer ``split_col`` into ``num_chunks`` equal-width chunks."""
    lower, upper = log.agg(F.min(split_col), F.max(split_col)).first()
    return (
        []
        if lower is None
        else [lower + (upper - lower) * i // num_chunks for i in range(1, num_chunks)]
    )


def split_by_boundaries(
    log: DataFrame, split_col: Column, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split ``log`` into consecutive chunks: one ending at each boundary (inclusive), then the remaining rows."""
    lower_filters = [lit(True), *[split_col > boundary for boundary in boundaries]]
    upper_filters = [*[split_col <= boundary for boundary in boundaries], lit(True)]
    return [
        log.where(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def halves(log: DataFrame) -> list[DataFrame]:
    """Split ``log`` in half in ``seq`` order. If the row count is odd, the second half gets the extra row."""
    midpoint_row = (
        with_row_number(log.select("seq"), ["seq"], "number")
        .where(col("number") == log.count() // 2)
        .first()
    )
    return (
        split_by_boundaries(log, col("seq"), [midpoint_row.seq])
        if midpoint_row
        else [log.limit(0), log]
    )
