"""Build small test tables, and read and compare results. Rows are dicts; timestamps are timezone-aware UTC datetimes."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from orderwake.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2025, 3, 30, tzinfo=UTC)


def at(seconds):
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def format_timestamp(timestamp):
    return f"{timestamp:%Y-%m-%d %H:%M:%S.%f}"[:-3]


def order_row(
    seq,
    status,
    seconds=0,
    id="a",
    location="Pier",
    bunny=None,
    distance=None,
    arrived=None,
):
    """Build an order row. ``arrived`` is the arrival time in seconds after ``BASE_TIME`` and defaults to ``seq``."""
    metadata = {"seq": seq, "arrived_at": at(seq if arrived is None else arrived)}
    fields = {
        "id": id,
        "delivery_location": location,
        "event_time": at(seconds),
        "status": status,
    }
    return {**metadata, **fields, "bunny": bunny, "distance": distance}


def make_message(seq, key, fields, arrived=None):
    """Build a message from the ``key`` and ``fields`` dicts, or a tombstone if ``fields`` is None."""
    value = None if fields is None else json.dumps(key | fields)
    metadata = {"seq": seq, "arrived_at": at(seq if arrived is None else arrived)}
    return {**metadata, "msg_key": json.dumps(key), "msg_value": value}


def order_message(seq, status, id, location="Pier", arrived=None):
    fields = {
        "deliveryLocation": location,
        "eventTime": format_timestamp(at(seq)),
        "status": status,
    }
    return make_message(seq, {"id": id}, fields, arrived)


def courier_message(seq, name, location=None):
    return make_message(
        seq,
        {"bunnyName": name},
        {"location": location, "eventTime": format_timestamp(at(seq))},
    )


def route_message(seq, location, streets):
    return make_message(seq, {"location": location}, {"route": streets})


def create_dataframe(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), temp_path
        )
        temp_path.rename(table_dir / temp_path.name[1:])
    return str(data_dir)


def load(data_dir, table_name):
    """Read a table's rows, sorted in arrival order if it has a ``seq`` column."""
    return sorted(
        pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(),
        key=lambda row: row.get("seq", 0),
    )


def collected(result):
    return result.toArrow().to_pylist()


def values(result, *columns):
    """Collect the given columns of a DataFrame as a sorted list of tuples."""
    return sorted(tuple(row[name] for name in columns) for row in collected(result))


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        _to_multiset(collected(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def _to_multiset(rows):
    return Counter(
        tuple((name, _normalize_value(row[name])) for name in sorted(row))
        for row in rows
    )


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return float(f"{value:.12g}") if isinstance(value, float) else value
