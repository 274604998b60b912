"""Job state that persists across batches, kept in Spark's state store where an aggregation can express it.

All other state is versioned per batch in the job's checkpoint directory, so a batch replayed after a
failure starts from the same state as its first attempt.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from orderwake.sources.files import Folder
from orderwake.sources.stores import KeyedTable


def aggregate_changed_groups(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys`` and add ``was_known``: whether the group appeared in an earlier batch."""
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    groups = stream.withColumn("_batch_time", current_timestamp()).groupBy(*keys)
    return groups.agg(
        *aggregates, (F.min("_batch_time") < F.max("_batch_time")).alias("was_known")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream. Unlike ``dropDuplicates``, this collapses bursts of duplicates before the shuffle."""
    return (
        aggregate_changed_groups(stream, stream.columns)
        .where(~col("was_known"))
        .drop("was_known")
    )


def open_state_table(
    spark: SparkSession,
    checkpoint: str,
    name: str,
    table_schema: StructType,
    *keys: str,
) -> KeyedTable:
    """Open a keyed table in a job's checkpoint directory."""
    return KeyedTable(spark, f"{checkpoint}/tables/{name}", table_schema, keys)


class StateValue:
    """A checkpointed integer, such as a job's clock. Every batch must set it exactly once."""

    def __init__(self, spark: SparkSession, checkpoint: str, name: str):
        self._folder = Folder(spark, f"{checkpoint}/marks/{name}")
        self._first_written: int | None = None

    def before(self, batch_id: str) -> int | None:
        """Return the value as of the start of the given batch."""
        batch_number = _parse_batch_number(batch_id)
        return (
            json.loads(self._folder.read_text(str(batch_number - 1)))
            if batch_number
            else None
        )

    def raise_to(self, df: DataFrame, value: Column, batch_id: str) -> int | None:
        """Store and return the greater of the previous value and the maximum of ``value`` in ``df``."""
        candidates = [
            candidate
            for candidate in (self.before(batch_id), df.agg(F.max(value)).first()[0])
            if candidate is not None
        ]
        return self._set(max(candidates, default=None), batch_id)

    def add(self, df: DataFrame, batch_id: str) -> int:
        """Increment the value by the row count of ``df`` and return the result."""
        return self._set((self.before(batch_id) or 0) + df.count(), batch_id)

    def _set(self, value: int | None, batch_id: str) -> int | None:
        """Write the batch's state file and prune this run's older files, as only the last batch is ever replayed."""
        batch_number = _parse_batch_number(batch_id)
        if self._first_written is None and not self._folder.exists(str(batch_number)):
            self._first_written = batch_number
        self._folder.write_text(str(batch_number), json.dumps(value))
        if self._first_written is not None and batch_number - 2 >= self._first_written:
            self._folder.remove(str(batch_number - 2))
        return value


def _parse_batch_number(batch_id: str) -> int:
    return int(batch_id.rpartition("-")[2])
