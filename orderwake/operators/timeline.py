"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts each group in a single task, which fails once one location or courier accounts for a third
of a log. An unpartitioned window has the same problem. ``Timeline`` splits hot groups into consecutive
slices, evaluates the window within each slice, and merges in the carry from the other slices using a table with
one summary row per slice. Without hot keys it is identical to a standard window.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from orderwake.operators.hot_keys import find_hot_keys

MAX_PARTITIONS = 2**22

_SLICE_COL = "_slice"
_GLOBAL_GROUP_COL = "_only_group"

_WindowFunction = Callable[[Column | str, WindowSpec], Column]


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps so that it can be computed per slice and then combined."""

    value: Column | str
    within_slice: _WindowFunction
    summarise: Callable[[str, Column], Column]
    across_slices: _WindowFunction
    combine: Callable[[Column, Column], Column]


def group_row_number() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> Scan:
    """Return a scan for the sum of a non-null integer column over the entire group."""
    sum_all = _cumulative_aggregate(F.sum, Window.unboundedFollowing)
    return Scan(
        value,
        sum_all,
        _unordered_aggregate(F.sum),
        sum_all,
        lambda local, carry: coalesce(carry, local),
    )


def group_min(value: Column | str) -> Scan:
    """Return a scan for the minimum over the entire group."""
    min_all = _cumulative_aggregate(F.min, Window.unboundedFollowing)
    return Scan(value, min_all, _unordered_aggregate(F.min), min_all, least)


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the running sum of a non-null integer column, including the current row."""

    def add_carry(local: Column, carry: Column) -> Column:
        return local + coalesce(carry, lit(0))

    return Scan(
        value,
        _cumulative_aggregate(F.sum, 0),
        _unordered_aggregate(F.sum),
        _cumulative_aggregate(F.sum, -1),
        add_carry,
    )


def running_min(value: Column | str) -> Scan:
    """Return a scan for the running minimum, including the current row."""
    return Scan(
        value,
        _cumulative_aggregate(F.min, 0),
        _unordered_aggregate(F.min),
        _cumulative_aggregate(F.min, -1),
        least,
    )


def max_before(value: Column | str) -> Scan:
    """Return a scan for the maximum over the preceding rows, which is null if there are none."""
    max_preceding = _cumulative_aggregate(F.max, -1)
    return Scan(
        value, max_preceding, _unordered_aggregate(F.max), max_preceding, greatest
    )


def previous_non_null(value: Column | str) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    lag_non_null = _cumulative_aggregate(lambda name: last(name, ignorenulls=True), -1)
    return Scan(
        value,
        lag_non_null,
        _non_null_boundary_aggregate(max_by),
        lag_non_null,
        coalesce,
    )


def next_non_null(value: Column | str) -> Scan:
    """Return a scan for the first non-null value after the current row."""

    def lead_non_null(name: str, window: WindowSpec) -> Column:
        return expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return Scan(
        value,
        lead_non_null,
        _non_null_boundary_aggregate(min_by),
        lead_non_null,
        coalesce,
    )


class Timeline:
    """Rows partitioned by ``keys`` (a single group if empty) and sorted by ``order``, ascending with nulls first.

    The order columns must be integers or timestamps and should uniquely identify a row within its group. Creating
    a timeline counts and samples ``df``; all scans chained on it then share one shuffle.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        if not keys:
            # Treat the whole table as one key, sliced like any other unless the table is small. The key is always 0;
            # a literal would be optimised away, and Spark would warn about an unpartitioned window over the summaries.
            df = df.withColumn(_GLOBAL_GROUP_COL, xxhash64(*order) % 1)
            keys = [_GLOBAL_GROUP_COL]
        self._keys = list(keys)
        self._order = list(order)
        self._hot = find_hot_keys(df, keys, order)
        self._rows = self._hot.sliced(df, _SLICE_COL) if self._hot else df

    def rows(self) -> DataFrame:
        """Return the input rows with the columns added by the scans."""
        return self._rows.drop(_SLICE_COL, _GLOBAL_GROUP_COL)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows used by subsequent scans."""
        return self._with(self._rows.where(condition))

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column per named scan."""
        df = self._rows.withColumns(
            {name: _to_column(scan.value) for name, scan in scans.items()}
        )
        scanned = df.withColumns(
            {
                name: scan.within_slice(name, self._window())
                for name, scan in scans.items()
            }
        )
        if not self._hot:
            return self._with(scanned)
        sort_key = struct(*self._order)
        summaries = self._slices(df).agg(
            *[
                scan.summarise(name, sort_key).alias(name)
                for name, scan in scans.items()
            ]
        )
        carry_cols = {
            name: scan.across_slices(name, self._across())
            for name, scan in scans.items()
        }
        combined_cols = {
            name: scan.combine(col(name), col(_carry_column_name(name)))
            for name, scan in scans.items()
        }
        return self._joined(scanned, summaries.withColumns(carry_cols), combined_cols)

    def scan_sum_and_dip(self, delta: Column, sum_col: str, min_col: str) -> Timeline:
        """Add ``sum_col``, the running sum of the non-null integer ``delta``, and ``min_col``, its running minimum.

        Equivalent to two chained scans, but avoids recomputing the first scan for the summaries of the second:
        a single summary holds both a slice's sum and its minimum prefix sum.
        """
        summed = self._rows.withColumn(
            sum_col, _cumulative_aggregate(F.sum, 0)(delta, self._window())
        )
        scanned = summed.withColumn(
            min_col, _cumulative_aggregate(F.min, 0)(sum_col, self._window())
        )
        if not self._hot:
            return self._with(scanned)
        summaries = self._slices(summed).agg(
            F.sum(delta).alias(sum_col), F.min(sum_col).alias(min_col)
        )
        slice_offsets = summaries.withColumn(
            sum_col,
            coalesce(_cumulative_aggregate(F.sum, -1)(sum_col, self._across()), lit(0)),
        )
        carry_df = slice_offsets.withColumn(
            min_col,
            _cumulative_aggregate(F.min, -1)(
                col(sum_col) + col(min_col), self._across()
            ),
        )
        offset = coalesce(_carry_column_name(sum_col), lit(0))
        combined_cols = {
            sum_col: col(sum_col) + offset,
            min_col: least(col(min_col) + offset, _carry_column_name(min_col)),
        }
        return self._joined(scanned, carry_df, combined_cols)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            *self._keys, *[_SLICE_COL] if self._hot else []
        ).orderBy(*self._order)

    def _slices(self, df: DataFrame) -> GroupedData:
        return df.where(self._hot.test()).groupBy(*self._keys, _SLICE_COL)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_SLICE_COL)

    def _joined(
        self, scanned: DataFrame, carry_df: DataFrame, combined_cols: dict[str, Column]
    ) -> Timeline:
        """Combine each row's slice-local result with the carry from the other slices in its group."""
        # One row per slice of a hot key, so the broadcast size is bounded by the number of split points.
        carry_df = broadcast(carry_df.toDF(*map(_carry_column_name, carry_df.columns)))
        join_condition = [
            col(name).eqNullSafe(col(_carry_column_name(name)))
            for name in (*self._keys, _SLICE_COL)
        ]
        return self._with(
            scanned.join(carry_df, join_condition, "left")
            .withColumns(combined_cols)
            .select(scanned.columns)
        )

    def _with(self, df: DataFrame) -> Timeline:
        clone = copy.copy(self)
        clone._rows = df
        return clone


def with_row_number(
    df: DataFrame, order: Sequence[str], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with the 1-based row number by ``order``, partitioned by ``keys`` if given."""
    return Timeline(df, keys, order).scan(**{name: group_row_number()}).rows()


def reassign_seq(df: DataFrame, *order: str) -> DataFrame:
    """Assign a new, unique ``seq`` from 1: consecutive by ``order`` if given, otherwise with gaps and no shuffle."""
    if order:
        return (
            with_row_number(df, order, "_number")
            .withColumn("seq", col("_number"))
            .drop("_number")
        )
    return df.withColumn("seq", unique_row_id())


def unique_row_id() -> Column:
    """Return a unique positive row ID. Unlike Spark's built-in ID, its magnitude grows only with partition size."""
    row_in_partition = monotonically_increasing_id() % 2**33
    return row_in_partition * MAX_PARTITIONS + spark_partition_id() + 1


def _cumulative_aggregate(
    aggregate: Callable[[str], Column], frame_end: int
) -> _WindowFunction:
    return lambda name, window: aggregate(name).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _unordered_aggregate(
    aggregate: Callable[[str], Column],
) -> Callable[[str, Column], Column]:
    return lambda name, _: aggregate(name)


def _non_null_boundary_aggregate(
    aggregate_by: Callable[[str, Column], Column],
) -> Callable[[str, Column], Column]:
    return lambda name, sort_key: aggregate_by(
        name, when(col(name).isNotNull(), sort_key)
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
