"""Date-based train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderwake.functions.times import utc_date


def last_arrival_date(order_log: DataFrame) -> Column:
    """Return the UTC date of the latest ``arrived_at`` as a literal column, or null for an empty log."""
    return lit(order_log.agg(utc_date(F.max("arrived_at"))).first()[0]).cast("date")
