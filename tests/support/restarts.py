"""Helpers for testing streaming jobs across restarts and simulated crashes."""

from __future__ import annotations

import time
from bisect import bisect_left
from pathlib import Path

from orderwake.sources.stores import AppendLog
from orderwake.sources.tables import table_path
from tests.support.rows import write_tables


def crash_before_commit(checkpoint_dir):
    """Simulate a crash between writing and committing the last batch, so that it is replayed on restart."""
    commit_dirs = list(Path(checkpoint_dir).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(file.name) for file in commit_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


def split_rows(rows, num_batches):
    """Split ``rows`` into ``num_batches`` consecutive batches."""
    return [
        rows[len(rows) * index // num_batches : len(rows) * (index + 1) // num_batches]
        for index in range(num_batches)
    ]


def split_by_arrival_time(tables, num_batches):
    """Split each table into ``num_batches`` batches, using the same arrival-time boundaries for all tables."""
    arrival_times = sorted(
        row["arrived_at"] for rows in tables.values() for row in rows
    )
    upper_bounds = [batch[-1] for batch in split_rows(arrival_times, num_batches)]
    return {
        name: [
            [
                row
                for row in rows
                if bisect_left(upper_bounds, row["arrived_at"]) == index
            ]
            for index in range(num_batches)
        ]
        for name, rows in tables.items()
    }


class JobHarness:
    """Manage the input, output and checkpoint directories of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.feed, self.output, self.checkpoint = (
            f"{base_dir}/{name}" for name in ("feed", "output", "checkpoint")
        )
        self.updates = f"{base_dir}/updates"

    def run(self, start, *extra_outputs, **rows_by_table):
        """Append rows to the job's input tables and run it until all available data is processed."""
        write_tables(self.feed, **rows_by_table)
        input_paths = [table_path(self.feed, name) for name in rows_by_table]
        start(
            self.spark, *input_paths, self.output, *extra_outputs, self.checkpoint
        ).wait()

    def set_aside(self, schema):
        return AppendLog(self.spark, f"{self.checkpoint}/aside", schema).read()


def wait_until(condition, timeout_seconds=120):
    """Poll until ``condition()`` is true, failing after ``timeout_seconds``."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the job didn't get there in time"
        time.sleep(0.2)
