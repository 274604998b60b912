"""Run a Spark SQL statement over the *current* orders, couriers and routes as a streaming job.

Spark's streaming aggregations can't retract a row when its order is updated. Instead, a job materialises the topics as
keyed tables, runs the statement over them as a batch query after each micro-batch, and emits only the rows that differ
from the previous result. This is correct for any deterministic statement and costs one execution per batch.

Most reports can be refreshed incrementally at far lower cost. If the result rows for a key depend only on the orders
that match that key in certain fields, list those fields in ``scope``. A batch of order messages then runs the statement
only over the orders whose scope values are affected by the batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from orderwake.functions.strict_json import to_json_object
from orderwake.operators.joins import prefilter_by_keys, union_by_name
from orderwake.operators.timeline import reassign_seq
from orderwake.schemas import BOOLEAN, schema
from orderwake.session import materialise, run_concurrently
from orderwake.sources.databases import open_table
from orderwake.sources.messages import (
    COURIER_FORMAT,
    ORDER_FORMAT,
    ROUTE_FORMAT,
    MessageFormat,
)
from orderwake.sources.stores import AppendLog
from orderwake.sources.topics import open_sink
from orderwake.streaming.ingest import TopicTable, decoded_stream, start_validated
from orderwake.streaming.runtime import BatchHandler, Job
from orderwake.streaming.sql import select
from orderwake.streaming.state import open_state_table

KEYED_VIEWS = {
    ORDER_FORMAT: "orders",
    COURIER_FORMAT: "bunny_location",
    ROUTE_FORMAT: "location_route",
}
LOG_VIEW = "orders_append"

_REMOVED = "_removed"


def start_state_report(
    spark: SparkSession,
    statement: str,
    report: str,
    keys: Sequence[str],
    checkpoint: str,
    orders: str | None = None,
    couriers: str | None = None,
    routes: str | None = None,
    scope: Sequence[str] = (),
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Maintain the result of a SELECT over current orders, couriers and routes in a report table.

    The statement can read ``orders``, ``orders_append``, ``bunny_location`` and ``location_route``, provided their
    topics are given, and must return rows that are unique on ``keys``. Rows no longer in the result are deleted.
    """
    topics = {ORDER_FORMAT: orders, COURIER_FORMAT: couriers, ROUTE_FORMAT: routes}
    query = ContinuousQuery(spark, statement, keys, checkpoint, topics, scope)
    table = open_table(spark, report, query.schema, keys)
    return query.start(partial(table.upsert, delete=col(_REMOVED)), aside, continuous)


def start_state_feed(
    spark: SparkSession,
    statement: str,
    sink: str,
    keys: Sequence[str],
    checkpoint: str,
    orders: str | None = None,
    couriers: str | None = None,
    routes: str | None = None,
    scope: Sequence[str] = (),
    aside: str | None = None,
    continuous: bool = False,
) -> Job:
    """Publish the change feed of a SELECT over current orders, couriers and routes to a keyed topic.

    See ``start_state_report`` for the statement's requirements. Inserted and updated rows are published as JSON
    objects, keyed by a JSON object of their ``keys``. Deleted rows are published as tombstones.
    """
    topics = {ORDER_FORMAT: orders, COURIER_FORMAT: couriers, ROUTE_FORMAT: routes}
    query = ContinuousQuery(spark, statement, keys, checkpoint, topics, scope)
    topic = open_sink(spark, sink)
    key, value = (
        to_json_object(**{name: col(name) for name in names})
        for names in (keys, query.schema.names)
    )

    def publish_changes(changes: DataFrame, batch_id: str) -> None:
        messages = changes.select(key, when(~col(_REMOVED), value), current_timestamp())
        topic.publish(
            reassign_seq(messages.toDF("msg_key", "msg_value", "arrived_at")), batch_id
        )

    return query.start(publish_changes, aside, continuous)


class ContinuousQuery:
    """A SQL statement whose input tables and latest result are stored in a job's checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        statement: str,
        keys: Sequence[str],
        checkpoint: str,
        topics: Mapping[MessageFormat, str | None],
        scope: Sequence[str],
    ):
        self._topics = {fmt: address for fmt, address in topics.items() if address}
        if not keys or not self._topics:
            raise ValueError("name at least one key and one topic")
        if scope and (len(scope) != len(keys) or ORDER_FORMAT not in self._topics):
            raise ValueError("a scope names one field of the order topic for each key")
        self._spark = spark
        self._checkpoint = checkpoint
        self._keys = list(keys)
        self._scope = list(scope)
        self._run: Callable[[Mapping[str, DataFrame]], DataFrame] = partial(
            select, spark, statement, keys=keys
        )
        self._tables = {
            fmt: TopicTable(spark, f"{checkpoint}/tables/{fmt.topic}", fmt)
            for fmt in self._topics
        }
        # Store a second copy of all order messages only if the statement may read it.
        reads_log = ORDER_FORMAT in self._topics and re.search(
            LOG_VIEW, statement, re.IGNORECASE
        )
        self._log = (
            AppendLog(spark, f"{checkpoint}/tables/log", ORDER_FORMAT.log)
            if reads_log
            else None
        )
        self.schema = self._run(self._views()).schema.toNullable()
        self._result = open_state_table(
            spark,
            checkpoint,
            "result",
            schema(self.schema, **{_REMOVED: BOOLEAN}),
            *keys,
        )

    def start(self, handler: BatchHandler, aside: str | None, continuous: bool) -> Job:
        """Call ``handler`` with each batch's result changes: one row per key, flagged if the key was removed."""
        messages = union_by_name(
            *[
                decoded_stream(self._spark, topic, fmt)
                for fmt, topic in self._topics.items()
            ]
        )

        def process_batch(decoded: DataFrame, batch_id: str) -> None:
            handler(self._changes(decoded, batch_id), batch_id)

        return start_validated(
            messages, self._checkpoint, aside, process_batch, continuous
        )

    def _changes(self, decoded: DataFrame, batch_id: str) -> DataFrame:
        writes = [
            partial(table.apply, decoded, batch_id) for table in self._tables.values()
        ]
        if self._log:
            writes.append(
                partial(self._log.append, ORDER_FORMAT.records(decoded), batch_id)
            )
        run_concurrently(self._spark, *writes)

        views, old_df = self._views(), self._result.read(batch_id).drop(_REMOVED)
        if (
            self._scope
            and self._result.exists(batch_id)
            and decoded.where(col("topic") != ORDER_FORMAT.topic).isEmpty()
        ):
            affected_keys = self._touched(decoded, batch_id)
            for name in views.keys() & {KEYED_VIEWS[ORDER_FORMAT], LOG_VIEW}:
                views[name] = prefilter_by_keys(views[name], affected_keys, self._scope)
            old_df, new_df = (
                prefilter_by_keys(df, affected_keys.toDF(*self._keys), self._keys)
                for df in (old_df, self._run(views))
            )
        else:
            new_df = self._run(views)
        return self._result.upsert(
            _compute_changes(old_df, new_df, self._keys), batch_id, col(_REMOVED)
        )

    def _views(self) -> dict[str, DataFrame]:
        views = {
            KEYED_VIEWS[fmt]: fmt.with_field_names(table.read())
            for fmt, table in self._tables.items()
        }
        return views | (
            {LOG_VIEW: ORDER_FORMAT.with_field_names(self._log.read())}
            if self._log
            else {}
        )

    def _touched(self, decoded: DataFrame, batch_id: str) -> DataFrame:
        """Return the distinct scope values in a batch's messages and in the previous versions of their orders."""
        previous_orders = self._tables[ORDER_FORMAT].rows_for(
            materialise(ORDER_FORMAT.changes(decoded).select("id")), batch_id
        )
        scope_values = ORDER_FORMAT.with_field_names(
            previous_orders.unionByName(ORDER_FORMAT.records(decoded))
        ).select(self._scope)
        if [dtype for _, dtype in scope_values.dtypes] != [
            self.schema[key].dataType.simpleString() for key in self._keys
        ]:
            raise ValueError("the fields of a scope must have the types of the keys")
        return materialise(scope_values.distinct())


def _compute_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff by ``keys``: return inserted and updated rows from ``new_df``, and deleted ``old_df`` rows flagged as removed."""
    key = struct(*keys).alias("key")
    row = struct("*")
    combined = union_by_name(
        old_df.select(key, row.alias("old")), new_df.select(key, row.alias("new"))
    )
    versions = [any_value(side, True).alias(side) for side in ("old", "new")]
    paired = combined.groupBy("key").agg(*versions, count("new").alias("n_rows"))
    duplicate_key_error = raise_error(
        concat(lit("the statement has several rows for the key "), to_json("key"))
    )
    changed = paired.where(
        when(col("n_rows") > 1, duplicate_key_error).otherwise(
            ~col("new").eqNullSafe(col("old"))
        )
    )
    return changed.withColumn("row", coalesce("new", "old")).select(
        "row.*", isnull("new").alias(_REMOVED)
    )
