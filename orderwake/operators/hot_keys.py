"""Detect hot keys (keys with too many rows for one task) and compute the split points for slicing them."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, TimestampType

MIN_SLICE_SETTING = "spark.orderwake.minSliceRows"
MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 8
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32

_BEFORE_ALL = -(2**63)


@dataclass(frozen=True)
class HotKeyStats:
    """Hot keys of a DataFrame. ``cuts`` holds up to about ``MAX_SLICES`` sorted ``[key hash, *order]`` split points."""

    point: Sequence[Column]
    cuts: Sequence[Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def test(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self.point[0].isin(sorted({split_point[0] for split_point in self.cuts}))

    def sliced(self, df: DataFrame, slice_col: str) -> DataFrame:
        """Add ``slice_col``, the number of split points before the row, or 0 if its key is not hot.

        Uses a binary search unrolled into one projection per step, so that it stays within Spark's code generation.
        """
        point = col("_point")
        slice_index = col(slice_col)
        df = df.withColumns(
            {"_point": when(self.test(), array(*self.point)), slice_col: lit(0)}
        )
        for power in reversed(range(len(self.cuts).bit_length())):
            midpoints = from_json(
                lit(json.dumps(self.cuts[2**power - 1 :: 2 * 2**power])),
                "array<array<bigint>>",
            )
            df = df.withColumn(
                slice_col,
                2 * slice_index
                + when(point > get(midpoints, slice_index), 1).otherwise(0),
            )
        return df.drop("_point")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> HotKeyStats:
    """Detect hot keys from a bounded sample of ``df``, skipping the sample if all rows fit in one slice.

    A key is hot if it has more rows than one slice: an eighth of an evenly sized shuffle partition, but at least
    ``spark.orderwake.minSliceRows``. Sampling affects only how work is distributed, never the result.
    ``df`` is evaluated twice (count and sample), so cache or materialise an expensive input.
    """
    conf = df.sparkSession.conf
    point = [xxhash64(*keys), *[_to_sortable_long(df, name) for name in order]]
    num_slices = min(
        SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")), MAX_SLICES
    )
    row_count = df.count()
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_SETTING, str(MIN_SLICE_ROWS))), row_count // num_slices
    )
    if row_count <= rows_per_slice:
        return HotKeyStats(point, [])

    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.sample(stride / rows_per_slice, seed=0).select(array(*point)).collect()
    by_key = groupby(
        sorted(row[0] for row in sample), key=lambda sample_point: sample_point[0]
    )
    return HotKeyStats(
        point,
        [
            split
            for _, points in by_key
            for split in list(points)[stride - 1 : -1 : stride]
        ],
    )


def _to_sortable_long(df: DataFrame, name: str) -> Column:
    """Convert an integer or timestamp column to a long that preserves its sort order, with nulls first."""
    data_type = df.schema[name].dataType
    if not isinstance(data_type, IntegralType | TimestampType):
        raise TypeError(
            f"order column {name} must hold integers or timestamps, not {data_type.simpleString()}"
        )
    value = (
        unix_micros(name)
        if isinstance(data_type, TimestampType)
        else col(name).cast("long")
    )
    return coalesce(value, lit(_BEFORE_ALL))
