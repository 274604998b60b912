"""Use Spark's event log to measure the cost of a small micro-batch after a streaming job has accumulated history."""

from __future__ import annotations

import json
from contextlib import contextmanager
from tests.support.rows import (
    at,
    courier_message,
    order_row,
    order_message,
    route_message,
)

PIER_ROUTE = {"seq": 1, "arrived_at": at(0), "location": "Pier", "route": ["Ash"]}


def _make_dispatch_scenario(size):
    """Build a backlog of orders with no route, followed by a batch with one order that ships."""
    history = {
        "order_messages": [
            order_message(seq, "EggIsReady", f"o{seq}", f"Moor {seq % 9}")
            for seq in range(size)
        ],
        "courier_messages": [courier_message(0, "Ada")],
        "route_messages": [route_message(0, "Pier", ["Ash"])],
    }
    return history, dict.fromkeys(history, []) | {
        "order_messages": [order_message(size, "EggIsReady", "new")]
    }


def _make_matching_scenario(size):
    """Build a history of matches, followed by a late row that invalidates the latest match."""
    history = [
        order_row(seq, ["New", "Delivered"][seq % 2], seq, f"o{seq // 2}")
        for seq in range(size)
    ]
    latest_match = [
        order_row(size, "New", size, "o1x"),
        order_row(size + 1, "Delivered", size + 1, "o1x"),
    ]
    return (
        {"order_log": history},
        {"order_log": latest_match},
        {"order_log": [order_row(size + 2, "Lost", size + 0.5, "o1x")]},
    )


def _make_deduplication_scenario(size):
    """Build a message history, followed by a batch with one new message and a duplicate of the oldest."""
    order_log = [order_row(seq, "New", seq, f"o{seq}") for seq in range(size + 1)]
    return {"order_log": order_log[:-1]}, {
        "order_log": [order_log[-1], order_log[0] | {"seq": size + 1}]
    }


def _make_routing_scenario(size):
    """Build a history of orders and versions of their route, followed by a batch with one new order."""
    order_log = [order_row(seq, "EggIsReady", id=f"o{seq}") for seq in range(size + 1)]
    route_versions = [
        PIER_ROUTE | {"seq": seq, "arrived_at": at(seq)} for seq in range(size)
    ]
    return {"order_log": order_log[:-1], "route_log": route_versions}, {
        "order_log": order_log[-1:],
        "route_log": [],
    }


@contextmanager
def event_log(spark, folder):
    """Write Spark's event log to ``folder`` while the context manager is active."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *listener_args, conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield folder
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


def measure_shuffle_bytes(spark, folder, action):
    """Run ``action()`` and return the total shuffle bytes written."""
    with event_log(spark, folder) as log_dir:
        action()
        task_metrics = [
            event.get("Task Metrics")
            for event in _read_spark_events(spark, log_dir, "SparkListenerTaskEnd")
        ]
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
        if metrics
    )


def _read_spark_events(spark, log_dir, *event_types):
    spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    prefixes = tuple(f'{{"Event":"{event_type}"' for event_type in event_types)
    for path in log_dir.glob("[!.]*"):
        with path.open() as log_file:
            yield from (
                json.loads(line)
                for line in log_file
                if line.startswith(prefixes) and line.endswith("\n")
            )
