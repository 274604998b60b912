"""Command-line interface: ``python -m orderwake <command>``.

Every command is a library function. Options are generated from its signature and help text from its docstring, which
keeps the CLI in sync with the library. DataFrame parameters are passed as Parquet paths.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderwake.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from orderwake.plans import (
    catalog,
    dispatch,
    exports,
    quality,
    recovery,
    reports,
    seeds,
)
from orderwake.plans.catalog import Catalog
from orderwake.queries.listing import QUERIES
from orderwake.schemas import TABLE_SCHEMAS
from orderwake.session import build_session
from orderwake.sources.messages import FORMATS
from orderwake.sources.stores import KeyedTable
from orderwake.sources.tables import read_folder
from orderwake.streaming import (
    alerts,
    dispatcher,
    durations,
    ingest,
    lifecycle,
    monitors,
    releases,
    routing,
    services,
    sql,
    state_sql,
    windows,
)
from orderwake.streaming import reports as live_reports
from orderwake.streaming.runtime import Job

MAX_DISPLAY_ROWS = 20


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run one of the named queries over a data folder. Show its first rows, or write all to a new ``output`` folder."""
    _write_or_show(QUERIES[name](spark, data_dir), output)


def list_queries() -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:34}{_get_help_summary(query)}")


def show_table(spark: SparkSession, table: str, output: str | None = None) -> None:
    """Show the first rows of a report or other keyed table in a folder, or copy all to a new ``output`` folder."""
    _write_or_show(KeyedTable.load(spark, table).read(), output)


def run_sql(
    spark: SparkSession,
    statement: str,
    orders: str,
    couriers: str,
    routes: str,
    reports: str | None = None,
    matches: bool = False,
    output: str | None = None,
) -> None:
    """Run Spark SQL over the topics, registered as the views orders, orders_append, bunny_location and location_route.

    ``reports`` also registers the five report tables, and ``matches`` registers the delivery_matches view.
    """
    catalog.declare_topics(spark, orders, couriers, routes)
    if reports:
        catalog.register_report_views(spark, reports)
    if matches:
        catalog.register_matches_view(spark)
    _write_or_show(spark.sql(statement), output)


def run_catalog_sql(
    spark: SparkSession, catalog: str, statement: str, output: str | None = None
) -> None:
    """Run Spark SQL over the tables of a stored catalog."""
    Catalog(spark, catalog).open()
    _write_or_show(spark.sql(statement), output)


COMMANDS: dict[str, Callable[..., object]] = {
    "intake": services.start_intake,
    "factory": services.start_factory,
    "dispatcher": dispatcher.start_dispatcher,
    "live-dispatcher": dispatcher.start_live_dispatcher,
    "delivery": services.start_delivery,
    "dispatch-pass": dispatch.run_dispatch_pass,
    "lifecycle": lifecycle.run_lifecycle,
    "courier-releases": releases.start_courier_releases,
    "route-matching": routing.start_route_matching,
    "add-couriers": seeds.add_couriers,
    "add-route": seeds.add_route,
    "publish-couriers": seeds.publish_couriers,
    "publish-routes": seeds.publish_routes,
    "enrol-couriers": seeds.enrol_couriers,
    "load-routes": seeds.load_routes,
    "monitoring": live_reports.start_monitoring,
    "fulfilment-report": live_reports.start_fulfilment_report,
    "undelivered-report": live_reports.start_undelivered_report,
    "assignment-report": live_reports.start_assignment_report,
    "deliveries-report": live_reports.start_deliveries_report,
    "duration-report": durations.start_duration_report,
    "count-report": live_reports.start_count_report,
    "sql-job": sql.start_sql_job,
    "state-report": state_sql.start_state_report,
    "state-feed": state_sql.start_state_feed,
    "declare-topics": catalog.declare_topics,
    "declare-table": catalog.declare_table,
    "drop-table": catalog.drop_table,
    "check-reports": reports.report_drift,
    "repair-duration-report": reports.repair_duration_report,
    "reset-reports": reports.reset_reports,
    "rebuild-reports": reports.rebuild_reports,
    "resend-orders": recovery.resend_orders,
    "release-couriers": recovery.release_couriers,
    "ingest": ingest.start_ingest,
    "orders-table": ingest.start_orders_table,
    "lookups": ingest.start_lookups,
    "deduplicate": ingest.start_deduplication,
    "consumer": ingest.start_consumer,
    "validate": quality.split_order_log,
    "republish-orders": exports.republish_orders,
    "republish-couriers": exports.republish_couriers,
    "compact-topic": exports.compact_topic,
    "export-by-time": exports.export_by_time,
    "status-counts": monitors.start_status_counts,
    "order-counts": monitors.start_order_counts,
    "stage-deltas": monitors.start_stage_deltas,
    "location-loads": monitors.start_location_loads,
    "hot-locations": monitors.start_hot_locations,
    "factory-batches": windows.start_factory_batches,
    "delivery-batches": windows.start_delivery_batches,
    "throughput": windows.start_throughput,
    "late-rows": windows.start_late_rows,
    "overdue-alerts": alerts.start_overdue_alerts,
    "queries": list_queries,
    "query": run_query,
    "sql": run_sql,
    "catalog-sql": run_catalog_sql,
    "show": show_table,
}

_CHOICES = {"name": QUERIES, "kind": FORMATS, "service": ingest.CONSUMERS}
_DURATION_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}

# Help text is shared because each option has the same meaning in every command.
_OPTION_HELP = {
    "order_log": "Parquet data of the decoded order topic",
    "courier_log": "Parquet data of the decoded courier topic",
    "route_log": "Parquet data of the decoded route topic",
    "intake": "Parquet data of the orders that customers place",
    "courier_roster": "Parquet data of the couriers to enrol",
    "route_sheet": "Parquet data of the routes to load",
    "orders": "the order topic",
    "couriers": "the courier topic",
    "routes": "the route topic",
    "topic": "a folder of messages, or kafka://host:port/topic",
    "kind": "what the topic holds: order, courier or route",
    "source": "the topic to read; for intake, Parquet data",
    "sink": "the topic to write to, which may be the source",
    "shipped": "the topic for Shipped messages, which may be the order topic",
    "updates": "the topic for allocations and releases, which may be the courier topic",
    "report": "the report table: a folder, or <JDBC URL>#<table>",
    "reports": "the folder or JDBC URL that holds all report tables",
    "table": "the folder of a table; for sql-job with keys also <JDBC URL>#<table>",
    **dict.fromkeys(
        ["log", "target", "folder", "changelog", "side_table", "output"],
        "the folder to write to",
    ),
    "clean": "the folder for sound rows",
    "quarantine": "the folder for faulty rows",
    "checkpoint": "the folder in which the job keeps its position and state",
    "aside": "the folder for rows that can't be used; in a streaming job <checkpoint>/aside by default",
    "continuous": "keep running instead of ending when all input is worked off",
    "renumber": "number the rows afresh, by time of arrival",
    "matches": "also declare the view delivery_matches",
    "max_load": "how many orders may be under way to one location",
    "within": "the bound on the time from New to Delivered, such as 90s or 15m",
    "idle_for": "how long nothing must have happened, such as 90s or 15m",
    "lateness": "the watermark's delay; by default 1s for orders and 1m for couriers",
    "share": "the least share of all New messages that gets a location listed",
    "counters": "how many locations are tracked at a time",
    "service": "factory, dispatcher or delivery",
    "statement": "a SELECT in Spark SQL",
    "group_by": "an expression in Spark SQL",
    "keys": "the columns that identify a row of the result",
    "scope": "for each key, the order field that it comes from, so that a batch recomputes only what it touches",
    "catalog": "the folder of a stored catalog",
    "view": "the table's name in SQL",
    "full_log": "show every valid message instead of the current records",
    "name": "one of the names that the command 'queries' lists",
    "data_dir": "the folder that holds the input tables as <name>.parquet",
    "names": "the couriers' names",
    "location": "where the route leads",
    "streets": "the route's streets, from the depot on",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "orderwake", description="Order-delivery services, reports and analytics."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_help_summary(function), description=_get_help_text(function)
        )
        type_hints = typing.get_type_hints(function)
        for parameter in inspect.signature(function).parameters.values():
            if type_hints[parameter.name] is not SparkSession:
                _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Await termination if it returns a streaming job; show the first rows if it returns a DataFrame."""
    options = vars(build_parser().parse_args(argv))
    function = COMMANDS[options.pop("command")]
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderwake").setLevel(logging.INFO)
    for name, type_hint in typing.get_type_hints(function).items():
        if name != "return" and type_hint in (SparkSession, DataFrame):
            spark = build_session(settings=spark_conf)
            options[name] = (
                spark
                if type_hint is SparkSession
                else read_folder(spark, options[name], TABLE_SCHEMAS[name])
            )
    result = function(**options)
    if isinstance(result, Job):
        result.wait()
    elif isinstance(result, DataFrame):
        _write_or_show(result, None)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    help_text = _OPTION_HELP[parameter.name]
    if type_hint is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    parser.add_argument(
        flag,
        type={
            int: int,
            float: float,
            timedelta: _parse_duration,
            timedelta | None: _parse_duration,
        }.get(type_hint, str),
        nargs="+" if type_hint == Sequence[str] else None,
        choices=_CHOICES.get(parameter.name),
        metavar=parameter.name.upper(),
        required=default is parameter.empty,
        default=None if default is parameter.empty else default,
        help=(
            help_text
            if default in (None, (), parameter.empty)
            else f"{help_text} (default: {default})"
        ),
    )


def _parse_duration(text: str) -> timedelta:
    if not (match := re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)):
        raise argparse.ArgumentTypeError(
            f"expected a whole number followed by one of {', '.join(_DURATION_UNITS)}"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _get_help_text(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_help_summary(function: Callable[..., object]) -> str:
    return _get_help_text(function).partition("\n")[0]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
