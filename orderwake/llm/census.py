"""Compute a corpus-wide aggregate per hash and join it back to the documents that contain the hash.

A corpus has hundreds of hashes per document, too many to group and join back as rows. Instead, documents are
partitioned into chunks of a few megabytes, and hashes are shuffled as packed arrays:

1. *Map*: each chunk emits its distinct hashes, with one value each, to hash-range buckets. Even a hash that occurs in
   a third of all documents is emitted only once per chunk, so it does not skew its bucket.
2. *Reduce*: each bucket aggregates the values by hash and returns the aggregates to each chunk in the order emitted.
3. *Finalize*: each chunk recomputes its hashes and builds its output from the aggregates.

Only a hash's bucket and low 32 bits are shuffled, so about one hash in 7,000 collides with an unrelated hash, the
same one in every chunk. Callers use the aggregates only where a collision costs extra work and never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from orderwake.llm.batches import blobs, buffers, changes
from orderwake.llm.frames import get_shuffle_partitions

CHUNK_BYTES = 4 << 20
MIN_TASK_BYTES = 64 << 10
GROUPS_PER_TASK = 32


def aggregate_by_hash(
    texts: DataFrame,
    map_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    finalize_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Map, reduce and finalize ``texts``. Its ``text`` must be non-null, and other columns must distinguish duplicates.

    ``map_fn(chunk)`` returns sorted distinct uint64 hashes and a uint32 for each. ``reduce_fn(values, starts)`` reduces
    the runs of values that begin at ``starts`` to one uint32 each. ``finalize_fn(chunk, aggregates)`` receives the
    aggregates for the chunk's hashes and returns rows matching ``schema``. The texts are shuffled once.
    """
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    n_chunks = compute_num_groups(texts, total_bytes, CHUNK_BYTES)
    chunked = texts.withColumn(
        "chunk", pmod(xxhash64(*texts.columns), lit(n_chunks)).cast("int")
    )

    def map_chunk(chunk: pa.Table) -> pa.Table:
        hashes, values = map_fn(chunk)
        buckets = (((hashes >> 32) * np.uint64(n_chunks)) >> 32).astype(np.int32)
        bounds = np.append(np.flatnonzero(changes(buckets)), len(hashes))
        return pa.table(
            {
                "bucket": buckets[bounds[:-1]],
                "chunk": pa.repeat(chunk["chunk"][0], len(bounds) - 1),
                "hashes": blobs(hashes.astype(np.uint32), bounds),
                "values": blobs(values.astype(np.uint32), bounds),
            }
        )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        hashes, bounds = buffers(bucket["hashes"].combine_chunks(), np.uint32)
        values, _ = buffers(bucket["values"].combine_chunks(), np.uint32)
        indexed_hashes = np.sort(
            (hashes.astype(np.uint64) << 32) | np.arange(len(hashes), dtype=np.uint64)
        )
        order = indexed_hashes.astype(np.uint32)
        starts = np.flatnonzero(changes(indexed_hashes >> 32))
        aggregates = np.empty(len(hashes), np.uint32)
        aggregates[order] = np.repeat(
            reduce_fn(values[order], starts), np.diff(starts, append=len(hashes))
        )
        return bucket.select(["bucket", "chunk"]).append_column(
            "answers", blobs(aggregates, bounds)
        )

    def finalize_chunk(chunk: pa.Table, reduced: pa.Table) -> pa.Table:
        aggregates = b"".join(reduced.sort_by("bucket")["answers"].to_pylist())
        return finalize_fn(chunk, np.frombuffer(aggregates, np.uint32))

    chunks = group_round_robin(chunked, "chunk", n_chunks)
    mapped = chunks.applyInArrow(
        map_chunk, "bucket int, chunk int, hashes binary, values binary"
    )
    reduced = group_round_robin(mapped, "bucket", n_chunks).applyInArrow(
        reduce_bucket, "bucket int, chunk int, answers binary"
    )
    return chunks.cogroup(group_round_robin(reduced, "chunk", n_chunks)).applyInArrow(
        finalize_chunk, schema
    )


def compute_num_groups(df: DataFrame, total_bytes: int, group_bytes: int) -> int:
    """Return a group count that divides evenly across tasks and keeps the average group within ``group_bytes``."""
    n_tasks = min(
        get_shuffle_partitions(df.sparkSession), 1 + total_bytes // MIN_TASK_BYTES
    )
    return n_tasks * max(1, math.ceil(total_bytes / group_bytes / n_tasks))


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by ``group_col``, an integer id below ``n_groups``, assigning groups to partitions round-robin."""
    n_tasks = max(
        min(get_shuffle_partitions(df.sparkSession), n_groups),
        n_groups // GROUPS_PER_TASK,
    )
    return df.repartitionById(n_tasks, col(group_col)).groupBy(group_col)
