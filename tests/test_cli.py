"""Tests for the CLI, run in-process against the shared test Spark session."""

from __future__ import annotations

import pytest

from orderwake.cli import COMMANDS, main
from orderwake.plans.reports import FULFILMENT_REPORT
from orderwake.queries.reports import FULFILMENT_REPORT_SQL
from orderwake.queries.state import CURRENT_ROUTES_SQL
from orderwake.sources.stores import KeyedTable
from orderwake.sources.tables import table_path
from tests.support.rows import (
    assert_same_rows,
    at,
    order_row,
    order_message,
    run_sql,
    values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command, *more, **options):
    main(
        [
            command,
            *more,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_every_command_prints_help(capsys):
    for args in [[], *[[command] for command in COMMANDS]]:
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    run("queries")
    stdout = capsys.readouterr().out
    assert "--max-load" in stdout and "current_orders" in stdout


def test_missing_required_option_is_reported(capsys):
    with pytest.raises(SystemExit, match="2"):
        run("factory", source="in", sink="out")
    assert "--checkpoint" in capsys.readouterr().err


def test_streaming_job_processes_available_data_and_exits(spark, site, data_dirs):
    log_path = table_path(data_dirs["sample"], "order_log")
    run(
        "fulfilment-report",
        order_log=log_path,
        report=site.output,
        checkpoint=site.checkpoint,
    )
    report_df = (
        FULFILMENT_REPORT.open(spark, site.output).read().drop(FULFILMENT_REPORT.stamp)
    )
    assert_same_rows(
        report_df, run_sql(data_dirs["sample"], FULFILMENT_REPORT_SQL).to_pylist()
    )


def test_query_prints_results_or_writes_parquet(spark, site, data_dirs, capsys):
    run("query", name="courier_count", data_dir=data_dirs["sample"])
    assert "free_count" in capsys.readouterr().out
    run(
        "query", name="current_routes", data_dir=data_dirs["sample"], output=site.output
    )
    assert_same_rows(
        spark.read.parquet(site.output),
        run_sql(data_dirs["sample"], CURRENT_ROUTES_SQL).to_pylist(),
    )


def test_sql_can_query_topics_matches_and_reports(spark, site, data_dirs, tmp_path):
    couriers, routes, reports = (
        f"{tmp_path}/{name}" for name in ("couriers", "routes", "reports")
    )
    write_tables(
        site.feed,
        order_messages=[
            order_message(1, "New", "a"),
            order_message(9, "Delivered", "a"),
        ],
    )
    run("add-couriers", "--names", "Ada", "Bo", topic=couriers)
    run("add-route", "--streets", "Ash", "Elm", location="Pier", topic=routes)
    log_paths = {
        name: table_path(data_dirs["sample"], name)
        for name in ("order_log", "courier_log")
    }
    run("rebuild-reports", **log_paths, reports=reports)

    statement = """
        SELECT status, duration_seconds, route, (SELECT count(*) FROM bunny_location) AS fleet,
            (SELECT count(*) FROM order_fulfilment_report) AS stages
        FROM delivery_matches JOIN orders USING (id) JOIN location_route USING (location)"""
    topics = {
        "orders": table_path(site.feed, "order_messages"),
        "couriers": couriers,
        "routes": routes,
    }
    run(
        "sql",
        "--matches",
        statement=statement,
        **topics,
        reports=reports,
        output=site.output,
    )
    result_df = spark.read.parquet(site.output)
    assert values(result_df, *result_df.columns) == [
        ("Delivered", 8, ["Ash", "Elm"], 2, 3)
    ]


def test_duration_option_requires_unit(spark, site, capsys):
    log = [
        order_row(1, "New", 0),
        order_row(2, "New", 0, "b"),
        order_row(3, "Delivered", 89),
        order_row(4, "Delivered", 90, "b"),
    ]
    paths = {
        "order_log": table_path(write_tables(site.feed, order_log=log), "order_log"),
        "report": site.output,
    }
    with pytest.raises(SystemExit, match="2"):
        run("duration-report", **paths, checkpoint=site.checkpoint, within="90")
    assert "--within" in capsys.readouterr().err

    run("duration-report", **paths, checkpoint=site.checkpoint, within="90s")
    run("show", table=site.output, output=site.updates)
    assert values(spark.read.parquet(site.updates), "order_id", "duration_seconds") == [
        ("a", 89)
    ]


def test_reports_can_be_defined_in_sql(spark, site, tmp_path):
    write_tables(
        site.feed,
        order_messages=[order_message(1, "New", "a"), order_message(2, "Shipped", "a")],
    )
    source = {"kind": "order", "topic": table_path(site.feed, "order_messages")}

    in_transit_expr = "CASE WHEN status = 'Shipped' THEN delivery_location END"
    run(
        "count-report",
        **source,
        group_by=in_transit_expr,
        report=f"{tmp_path}/transit",
        checkpoint=f"{tmp_path}/a",
    )
    assert values(
        KeyedTable.load(spark, f"{tmp_path}/transit").read(), "group_key", "row_count"
    ) == [("Pier", 1)]

    statement = """
        SELECT window.start AS hour, status, count(*) AS messages
        FROM orders_append GROUP BY window(eventTime, '1 hour'), status"""
    paths = {"table": site.output, "checkpoint": site.checkpoint}
    run(
        "sql-job",
        "--keys",
        "hour",
        "status",
        **source,
        **paths,
        statement=statement,
        lateness="2m",
    )
    hourly_df = KeyedTable.load(spark, site.output).read()
    assert values(hourly_df, *hourly_df.columns) == [
        (at(0), "New", 1),
        (at(0), "Shipped", 1),
    ]


def test_state_report_matches_catalog_query(spark, site, tmp_path):
    write_tables(
        site.feed,
        order_messages=[order_message(1, "New", "a"), order_message(2, "Shipped", "a")],
    )
    orders = table_path(site.feed, "order_messages")
    catalog = f"{tmp_path}/catalog"
    statement = "SELECT status, count(*) AS n FROM orders GROUP BY ALL"

    paths = {"orders": orders, "report": site.output, "checkpoint": site.checkpoint}
    run("state-report", **paths, statement=statement, keys="status", scope="status")
    run(
        "declare-topics",
        orders=orders,
        couriers=f"{tmp_path}/couriers",
        routes=f"{tmp_path}/routes",
        catalog=catalog,
    )
    run("catalog-sql", catalog=catalog, statement=statement, output=site.updates)
    for result_df in (
        KeyedTable.load(spark, site.output).read(),
        spark.read.parquet(site.updates),
    ):
        assert values(result_df, "status", "n") == [("Shipped", 1)]
