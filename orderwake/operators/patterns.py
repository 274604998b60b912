"""Row-pattern matching for patterns of the form ``start middle* end``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from orderwake.functions.times import elapsed, to_micros
from orderwake.operators.timeline import Timeline, previous_non_null


@dataclass(frozen=True)
class Pattern:
    """A pattern over consecutive rows of one ``key``: a start row, zero or more middle rows, then an end row.

    The end must occur less than ``within`` after the start. The three conditions must be mutually exclusive, and
    a row that satisfies none of them breaks the match. Rows are ordered by ``time``, then ``tiebreak``; rows with
    a null time are ignored.
    """

    key: str
    start: Column
    middle: Column
    end: Column
    within: timedelta
    time: str = "event_time"
    tiebreak: str = "seq"

    def deciding_rows(self, df: DataFrame) -> DataFrame:
        """Keep the rows that can start, end or break a match, dropping middle rows and rows with a null time."""
        return df.where(col(self.time).isNotNull() & ~self.middle)

    def matches(self, df: DataFrame, start_cols: Sequence[str] = ()) -> DataFrame:
        """Return the end row of each match, with the start row's time and ``start_cols`` in the ``start`` struct.

        Middle rows are filtered out at the scan, which reduces each match to two adjacent rows.
        """
        timeline = Timeline(
            self.deciding_rows(df), [self.key], [self.time, self.tiebreak]
        )
        paired = timeline.scan(
            start=previous_non_null(
                struct(self.time, *start_cols, self.start.alias("_starts"))
            )
        ).rows()
        start = col("start")
        within_limit = elapsed(start[self.time], self.time) < to_micros(self.within)
        return paired.where(self.end & start["_starts"] & within_limit).withColumn(
            "start", start.dropFields("_starts")
        )
