"""Tests for file-backed logs, keyed tables and state values, database report tables, and Kafka record conversion.

All addresses, including the SQL injection example, are fictitious test data.
"""

from __future__ import annotations

from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from orderwake.plans import reports
from orderwake.schemas import LONG, MESSAGE_SCHEMA, STRING, schema
from orderwake.session import run_concurrently
from orderwake.sources.databases import DatabaseTable
from orderwake.sources.stores import AppendLog, KeyedTable, SequencedLog
from orderwake.sources.tables import read_table, read_tables, table_path
from orderwake.sources.topics import (
    KAFKA_OPTIONS_PREFIX,
    from_kafka,
    open_topic,
    to_kafka,
)
from orderwake.streaming.reports import start_undelivered_report
from orderwake.streaming.state import StateValue
from tests.support.rows import (
    assert_same_rows,
    at,
    collected,
    create_dataframe,
    order_row,
    order_message,
    values,
    write_tables,
)

PAIRS = schema(name=STRING, amount=LONG)


def make_pairs(spark, **amounts):
    return create_dataframe(
        spark,
        [{"name": name, "amount": amount} for name, amount in amounts.items()],
        PAIRS,
    )


def collect_as_dict(df):
    rows = df.select("name", "amount").collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.fixture(params=["folder", "database"])
def table(request, spark, tmp_path):
    if request.param == "folder":
        return KeyedTable(spark, f"{tmp_path}/pairs", PAIRS, ["name"])
    address = f"{request.getfixturevalue('database')}#pairs"
    return DatabaseTable(spark, address, PAIRS, ["name"], {"amount": "theAmount"})


def test_upsert_inserts_updates_and_deletes(spark, table):
    table.upsert(make_pairs(spark, a=1, b=2, c=3))
    table.upsert(make_pairs(spark, a=7, b=0, A=4, unknown=0), delete=col("amount") == 0)
    assert collect_as_dict(table.read()) == {"a": 7, "A": 4, "c": 3}
    table.replace(make_pairs(spark, b=5))
    assert collect_as_dict(table.read()) == {"b": 5}
    table.clear()
    assert table.read().isEmpty() and table.read().dtypes == make_pairs(spark).dtypes


def test_keys_match_exactly_including_case_whitespace_and_length(spark, table):
    amounts = {"Pier": 1, "pier": 2, "Pier ": 3, "é" * 1100: 4, "": 5, None: 6}
    table.upsert(spark.createDataFrame(list(amounts.items()), PAIRS))
    table.upsert(make_pairs(spark, Pier=7))
    assert collect_as_dict(table.read()) == amounts | {"Pier": 7}


def test_concurrent_publishers_get_unique_sequence_numbers(spark, tmp_path):
    def open_log():
        return SequencedLog(spark, str(tmp_path), schema(seq=LONG, name=STRING))

    def publish(batch_id):
        open_log().publish(
            spark.range(1, 4).toDF("seq").withColumn("name", lit(batch_id)), batch_id
        )

    run_concurrently(spark, *[partial(publish, f"job{n}-0") for n in range(3)])
    publish("job1-0")
    sequence_numbers, names = zip(
        *values(open_log().read(), "seq", "name"), strict=True
    )
    assert (
        sequence_numbers == tuple(range(1, 10))
        and names[::3] == names[1::3] == names[2::3]
    )


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS, ["name"])
    table.add(make_pairs(spark, a=1, b=1), "job-0")
    for _ in range(2):
        assert collect_as_dict(table.add(make_pairs(spark, a=2), "job-1")) == {"a": 3}
    assert collect_as_dict(table.read(before="job-1")) == {"a": 1, "b": 1}
    assert collect_as_dict(table.read()) == {"a": 3, "b": 1}


def test_compaction_preserves_rows_and_removes_only_parts_from_current_run(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), PAIRS, ["name"]).upsert(make_pairs(spark, old=1))
    existing_paths = set(tmp_path.iterdir())
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), PAIRS, ["name"], compact_after=3),
        {"old": 1},
        Random(0),
    )
    for batch_id in range(10):
        changes = {name: rng.randrange(3) for name in rng.sample("abcde", 3)}
        table.upsert(
            make_pairs(spark, **changes), f"job-{batch_id}", col("amount") == 0
        )
        previous, expected = expected, {
            name: amount for name, amount in (expected | changes).items() if amount
        }
    assert (collect_as_dict(table.read("job-9")), collect_as_dict(table.read())) == (
        previous,
        expected,
    )
    assert collect_as_dict(table.rows_for(make_pairs(spark, old=0, absent=0))) == {
        "old": 1
    }
    assert (
        existing_paths < set(tmp_path.iterdir()) and len(list(tmp_path.iterdir())) <= 7
    )


def test_keyed_table_loads_without_explicit_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable.load(spark, str(tmp_path))
    table = KeyedTable(spark, str(tmp_path), PAIRS, ["name"])
    table.replace(make_pairs(spark, a=1, b=2))
    table.upsert(make_pairs(spark, a=3))
    assert collect_as_dict(KeyedTable.load(spark, str(tmp_path)).read()) == {
        "a": 3,
        "b": 2,
    }


def test_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = AppendLog(spark, f"{tmp_path}/log", PAIRS)
    assert log.read().isEmpty()
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        log.append(
            spark.range(9).selectExpr("'x' AS name", "1 div (8 - id) AS amount"), "j-0"
        )
    log.append(make_pairs(spark, a=1), "j-0")
    assert collect_as_dict(log.append(make_pairs(spark, b=2), "j-0")) == {"a": 1}
    log.append(make_pairs(spark, c=3), "other-0")
    assert collect_as_dict(log.read()) == {"a": 1, "c": 3}


def test_empty_batches_leave_no_files(spark, tmp_path):
    assert (
        AppendLog(spark, str(tmp_path), PAIRS)
        .append(make_pairs(spark), "job-0")
        .isEmpty()
    )
    assert (
        KeyedTable(spark, str(tmp_path), PAIRS, ["name"])
        .upsert(make_pairs(spark), "job-0")
        .isEmpty()
    )
    assert not list(tmp_path.iterdir())


def test_state_value_is_monotonic_and_replayable(spark, tmp_path):
    high_water_mark = StateValue(spark, str(tmp_path), "clock")
    results = [
        high_water_mark.raise_to(spark.range(size), col("id"), f"job-{n}")
        for n, size in enumerate([0, 6, 3, 0, 9])
    ]
    assert results == [None, 5, 5, 5, 8]
    assert StateValue(spark, str(tmp_path), "clock").before("job-4") == 5
    assert len(list(tmp_path.glob("marks/clock/[0-9]*"))) == 2


def test_reports_can_be_stored_and_repaired_in_database(spark, database, tmp_path):
    log = [
        order_row(1, "New", 0),
        order_row(2, "Delivered", 9.5, bunny=["Ada"]),
        order_row(3, "New", 10, "b"),
    ]
    input_dir = write_tables(tmp_path, order_log=log, courier_log=[])
    reports.reset_reports(spark, database)
    reports.rebuild_reports(
        *read_tables(spark, input_dir, "order_log", "courier_log"), database
    )
    assert values(
        spark.read.jdbc(database, "delivered_per_bunny"), "bunnyName", "deliveredOrders"
    ) == [("Ada", 1)]
    durations_df = spark.read.jdbc(database, "delivery_duration_report")
    assert values(
        durations_df, "order_id", "duration_seconds", "deliveryTimestamp"
    ) == [("a", 9, at(9.5))]

    write_tables(input_dir, order_log=[order_row(4, "Cancelled", 5)])
    reports.repair_duration_report(
        read_table(spark, input_dir, "order_log"),
        reports.DURATION_REPORT.address(database),
    )
    assert durations_df.isEmpty()

    address = reports.UNDELIVERED_REPORT.address(database)
    start_undelivered_report(
        spark, table_path(input_dir, "order_log"), address, f"{tmp_path}/checkpoint"
    ).wait()
    assert values(
        spark.read.jdbc(database, "undelivered_orders"),
        "deliveryLocation",
        "order_count",
    ) == [("Pier", 2)]


def test_database_table_read_is_partitioned(spark, database):
    rows = [
        {
            "order_id": f"o{n}",
            "location": "Pier",
            "duration_seconds": 1,
            "delivery_timestamp": at(seconds),
        }
        for n, seconds in enumerate([None, *range(0, 400_000, 10_000)])
    ]
    table = reports.DURATION_REPORT.open(
        spark, reports.DURATION_REPORT.address(database)
    )
    table.replace(create_dataframe(spark, rows, table.schema))
    assert_same_rows(table.read(), rows)
    assert (
        table.read()
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10
    )


@pytest.mark.parametrize(
    "address", ["jdbc:derby:memory:x", "jdbc:derby:memory:x#a; DROP TABLE b"]
)
def test_database_address_requires_valid_table_name(spark, address):
    with pytest.raises(ValueError, match="table name"):
        DatabaseTable(spark, address, PAIRS, ["name"])


def test_kafka_addresses_and_client_settings(spark):
    session = spark.newSession()
    session.conf.set(f"{KAFKA_OPTIONS_PREFIX}security.protocol", "SSL")
    topic = open_topic(session, "kafka://one.example:9092,two.example:9092/orders")
    assert topic.name == "orders"
    assert topic.options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "kafka.security.protocol": "SSL",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(session, "kafka://one.example:9092")


def test_from_kafka_preserves_order_within_partition(spark):
    records = [
        (partition, offset, at(0), b"k", "é".encode())
        for partition in (0, 1)
        for offset in (7, 8)
    ]
    kafka_schema = (
        "partition int, offset long, timestamp timestamp, key binary, value binary"
    )
    messages = collected(from_kafka(spark.createDataFrame(records, kafka_schema)))
    first, second, third, fourth = (message["seq"] for message in messages)
    assert (
        first < second and third < fourth and len({first, second, third, fourth}) == 4
    )
    assert {(message["msg_key"], message["msg_value"]) for message in messages} == {
        ("k", "é")
    }


def test_to_kafka_orders_messages_by_seq_within_key(spark):
    messages = [order_message(seq, "New", "a") for seq in range(20)]
    records = collected(
        to_kafka(create_dataframe(spark, messages[::-1], MESSAGE_SCHEMA).repartition(4))
    )
    assert [record["value"] for record in records] == [
        message["msg_value"] for message in messages
    ]
