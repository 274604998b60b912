"""Batch boundaries, restarts and replayed batches must not change a streaming job's final output.

Each job receives the edge-case tables in four batches. It is stopped after each, and the second batch is replayed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import pytest
from pyspark.sql.functions import col, get_json_object

from orderwake.plans.reports import (
    COUNT_REPORTS,
    DURATION_REPORT,
    UNDELIVERED_REPORT,
    read_report_rows,
)
from orderwake.queries import deployments
from orderwake.schemas import MESSAGE_SCHEMA
from orderwake.sources.messages import ORDER_FORMAT
from orderwake.sources.stores import AppendLog
from orderwake.sources.tables import STREAM_OPTIONS_PREFIX
from orderwake.streaming import (
    lifecycle,
    reports,
    sql,
    state_sql,
    windows,
)
from orderwake.streaming.runtime import Job
from tests.support import rules
from tests.support.restarts import split_rows
from tests.support.rows import collected, load, write_tables

TOPICS = ("order_messages", "courier_messages", "route_messages")


@dataclass(frozen=True)
class RestartCase:
    """Restart test case for a streaming job.

    ``start(spark, *inputs, output, checkpoint)`` starts the job and ``read(spark, output, checkpoint)`` reads its
    result. ``expected`` is either a reference SQL query or a validation function.
    """

    start: Callable
    read: Callable
    expected: str | Callable
    inputs: tuple[str, ...] = ("order_log",)
    given_at_once: tuple[str, ...] = ()
    on_one_clock: bool = False


def make_log_reader(schema):
    return lambda spark, output, _: AppendLog(spark, output, schema).read()


def make_table_reader(table_spec):
    return lambda spark, output, _: table_spec.at(spark, output).read()


def make_report_reader(report):
    return lambda spark, output, _: report.open(spark, output).read()


def read_intake(spark, output, _):
    published_df = ORDER_FORMAT.parse(AppendLog(spark, output, MESSAGE_SCHEMA).read())
    rules.index_by_key(collected(published_df), "seq")
    return published_df.withColumn("key_id", get_json_object("msg_key", "$.id"))


def start_dispatch_job(start_job, spark, orders, couriers, routes, output, checkpoint):
    return start_job(
        spark, orders, couriers, routes, output, f"{output}-updates", checkpoint
    )


def run_full_lifecycle(*args):
    lifecycle.run_lifecycle(*args, max_load=25)
    return Job()


def start_hourly_deliveries(spark, *paths):
    keys = deployments.HOURLY_DELIVERIES_TABLE.keys.names
    return sql.start_sql_job(
        spark, deployments.HOURLY_DELIVERIES_STATEMENT, "order", *paths, keys
    )


def start_in_transit_report(spark, orders, output, checkpoint):
    job_args = (
        deployments.IN_TRANSIT_STATEMENT,
        output,
        ["delivery_location"],
        checkpoint,
    )
    return state_sql.start_state_report(
        spark, *job_args, orders, scope=["deliveryLocation"]
    )


def start_undelivered_feed(spark, orders, output, checkpoint):
    job_args = deployments.UNDELIVERED_STATEMENT, output, ["id"], checkpoint
    return state_sql.start_state_feed(spark, *job_args, orders, scope=["id"])


def read_feed(spark, output, _):
    rules.read_published_messages(spark, output, ORDER_FORMAT)
    return ORDER_FORMAT.current(
        ORDER_FORMAT.decode(AppendLog(spark, output, MESSAGE_SCHEMA).read())
    ).withColumn("key_id", col("id"))


def test_rejects_interleaved_seq_files_with_one_file_per_trigger(
    spark, site, data_dirs
):
    site.spark, rows = spark.newSession(), load(data_dirs["awkward"], "order_log")
    site.spark.conf.set(f"{STREAM_OPTIONS_PREFIX}maxFilesPerTrigger", "1")
    write_tables(site.feed, order_log=rows[::2])
    with pytest.raises(ValueError, match="not written in seq order"):
        site.run(reports.start_undelivered_report, order_log=rows[1::2])
