"""Shared runtime for streaming jobs: startup, batch logging and shutdown."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderwake.schemas import ORDER_LOG_SCHEMA, TIMESTAMP
from orderwake.sources.stores import AppendLog
from orderwake.sources.tables import stream_folder

BATCH_INTERVAL_KEY = "spark.orderwake.batchInterval"
DEFAULT_BATCH_INTERVAL = "5 seconds"

# Default query config, unless overridden by the session. Per-order state outgrows the heap, so it is kept in
# RocksDB. Timestamps are written as TIMESTAMP_MICROS to enable data skipping on read.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
QUERY_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

BatchHandler = Callable[[DataFrame, str], object]

logger = logging.getLogger(__name__)
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Job:
    """One or more streaming queries managed as a unit."""

    queries: tuple[StreamingQuery, ...] = ()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            if query.isActive:
                query.stop()


def start(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    continuous: bool,
    mode: str = "update",
) -> Job:
    """Start a query that calls ``handler`` with each micro-batch's new or changed rows and its batch ID.

    The batch ID is stable across replays and unique among jobs that share a sink. ``mode`` is Spark's
    output mode.
    """
    query_id: Future[str] = Future()

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        start_time = time.monotonic()
        handler(batch_df, f"{query_id.result()}-{batch_number:010d}")
        logger.info(
            "%s: batch %d took %.1f s",
            checkpoint,
            batch_number,
            time.monotonic() - start_time,
        )

    writer = stream.writeStream.outputMode(mode).foreachBatch(run_batch)
    query = _start_query(stream.sparkSession, writer, checkpoint, continuous)
    query_id.set_result(query.id)
    return Job((query,))


def start_all(*job_starters: Callable[[], Job]) -> Job:
    """Start several jobs as one. If any fails to start, stop those already running."""
    combined_job = Job()
    try:
        for start_job in job_starters:
            combined_job = Job(combined_job.queries + start_job().queries)
    except BaseException:
        combined_job.stop()
        raise
    return combined_job


def start_parquet_sink(
    stream: DataFrame, path: str, checkpoint: str, continuous: bool
) -> Job:
    """Write a stream to a dedicated Parquet directory at ``path``, with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return Job((_start_query(stream.sparkSession, writer, checkpoint, continuous),))


def read_order_stream(spark: SparkSession, order_log: str, *columns: str) -> DataFrame:
    """Read an order log as a stream. Select ``columns`` here, as column pruning doesn't cross ``foreachBatch``."""
    return stream_folder(spark, order_log, ORDER_LOG_SCHEMA).select(
        *columns or ORDER_LOG_SCHEMA.names
    )


def create_heartbeat_stream(spark: SparkSession, continuous: bool) -> DataFrame:
    """Create a stream that emits one row per trigger, so timers fire even when no messages arrive.

    In a continuous job, ``arrived_at`` is the wall-clock time. Otherwise it is null and only messages advance the
    clock, which keeps replays of stored data deterministic.
    """
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return ticks.select(
        (current_timestamp() if continuous else lit(None).cast(TIMESTAMP)).alias(
            "arrived_at"
        )
    )


def open_dead_letter_log(
    spark: SparkSession, path: str | None, checkpoint: str, log_schema: StructType
) -> AppendLog:
    """Open the log for a job's rejected rows at ``path``, which defaults to ``<checkpoint>/aside``."""
    return AppendLog(spark, path or f"{checkpoint}/aside", log_schema)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, continuous: bool
) -> StreamingQuery:
    interval = spark.conf.get(BATCH_INTERVAL_KEY, DEFAULT_BATCH_INTERVAL)
    writer = (
        writer.trigger(processingTime=interval)
        if continuous
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so the original config can be restored immediately afterwards.
    with _start_lock:
        missing_keys = [
            key for key in QUERY_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in missing_keys:
                spark.conf.set(key, QUERY_DEFAULTS[key])
            return writer.option("checkpointLocation", f"{checkpoint}/query").start()
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
