"""Row-level business rules for orders and couriers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from orderwake.functions.times import MILLISECOND, SECOND, to_micros, shift_time
from orderwake.schemas import NEW, STATUSES, IN_PROGRESS_STATUSES

# Report labels: the three fulfilment stages and the default location for unassigned couriers.
OPEN = "Open"
IN_PROGRESS = "In Progress"
CLOSED = "Delivered"
STAGES = (OPEN, IN_PROGRESS, CLOSED)
DEPOT = "Egg Factory"

PRODUCTION_SECONDS = 5


def has_status(*statuses: str) -> Column:
    """Return whether ``status`` exactly matches one of ``statuses``."""
    return col("status").isin(*statuses)


def first_event_time(status: str) -> Column:
    """Return an aggregate expression for the earliest ``event_time`` among rows with ``status``."""
    return F.min(when(has_status(status), col("event_time")))


def stage() -> Column:
    """Map ``status`` to its fulfilment stage. Unknown statuses map to ``CLOSED``."""
    return (
        when(has_status(NEW), OPEN)
        .when(has_status(*IN_PROGRESS_STATUSES), IN_PROGRESS)
        .otherwise(CLOSED)
    )


def lifecycle_rank(status_col: str) -> Column:
    """Return the lifecycle rank of ``status_col``, from 1 (New) to 4 (Delivered), or 0 for an unknown status."""
    return array_position(lit(list(STATUSES)), col(status_col)).cast("int")


def first_courier() -> Column:
    """Return the first element of ``bunny``, or null if the array is null, is empty or starts with null."""
    return get("bunny", 0)


def is_courier_available() -> Column:
    """Return whether a courier's ``location`` is null or blank. Non-breaking spaces do not count as blank."""
    return coalesce(~col("location").rlike(r"\P{javaWhitespace}"), lit(True))


def posting() -> Column:
    """Return a courier's ``location`` for the assignment report, defaulting to the depot if null or empty."""
    return when(col("location") != "", col("location")).otherwise(DEPOT)


def route_length() -> Column:
    """Return the distance of a ``route`` as its number of streets, including duplicates and nulls."""
    return array_size("route")


def ready_time() -> Column:
    """Return the time a new order finishes production: 5 to 9 seconds after its ``event_time``."""
    return shift_time("event_time", _jittered_delay(lit(PRODUCTION_SECONDS)))


def shipped_time() -> Column:
    """Return a ready order's ship time: one millisecond after its ``event_time``, regardless of how long it waited."""
    return shift_time("event_time", MILLISECOND)


def trip_time() -> Column:
    """Return an order's trip duration in microseconds: one to two seconds per street of its ``distance``."""
    return _jittered_delay(col("distance"))


def trip_micros(distance: int, order_hash: int) -> int:
    """Compute ``trip_time`` in Python for a single order, given its ``delay_hash``."""
    return (distance + order_hash % distance) * to_micros(SECOND) if distance > 0 else 0


def delay_hash() -> Column:
    """Return the hash used to derive an order's deterministic delays."""
    return xxhash64("id", "event_time")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def _jittered_delay(seconds: Column) -> Column:
    """Return a delay in the range ``[seconds, 2 * seconds)`` as microseconds, or 0 unless ``seconds`` is positive.

    The jitter is a whole number of seconds derived from a hash of the order's ``id`` and ``event_time`` instead of a
    random generator, so task retries, batch replays and duplicate messages all produce the same delay.
    """
    min_seconds = seconds.cast("long")
    jitter = pmod(delay_hash(), min_seconds)
    return when(min_seconds > 0, (min_seconds + jitter) * to_micros(SECOND)).otherwise(
        0
    )
