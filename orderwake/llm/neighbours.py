"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Each pair of
query block and shard is processed in one task, which retrieves every code within the Hamming radius and reranks those
candidates by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from orderwake.llm.batches import changes
from orderwake.llm.census import group_round_robin
from orderwake.llm.frames import bounded_sample, get_shuffle_partitions, stored
from orderwake.llm.hamming import MAX_BITS, Coder, MultiIndex, learn_coder

SHARD_BYTES = 8 << 20
BLOCK_QUERIES = 256
# Each query block replicates the index, so beyond this count, blocks grow up to the shard size before more are added.
PREFERRED_BLOCKS = 4
MAX_TRAINING_VALUES = 1 << 20
CALIBRATION_QUERIES = 200

PACK_SCHEMA = "number int, ids binary, codes binary, vectors binary"
MATCH_SCHEMA = "query_id long, vec_id long, score double, hamming int"


@dataclass(frozen=True)
class HashIndex:
    """A ``coder``, the ``n_rows`` valid ``vectors``, and a materialized table of ``n_shards`` packed shards."""

    coder: Coder
    vectors: DataFrame
    n_rows: int
    shards: DataFrame
    n_shards: int


def build_index(
    embeddings: DataFrame,
    bits: int = MAX_BITS,
    max_training_values: int = MAX_TRAINING_VALUES,
    shard_bytes: int = SHARD_BYTES,
) -> HashIndex:
    """Build an index from the ``vec_id`` and ``embedding`` of every valid row; other columns are ignored.

    A row is skipped if its id or vector is null, the vector is zero or has a null or non-finite component, or its
    dimension is not the most common one. The rotation is learned from a sample of ``max_training_values`` components.
    """
    valid_df = _usable(embeddings)
    dim_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    vectors = valid_df.where(size("embedding") == dim)
    sample = bounded_sample(
        vectors, "vec_id", n_rows, max(max_training_values // dim, bits)
    ).toArrow()
    coder = learn_coder(
        _normalize_rows(_to_scaled_matrix(sample, dim)) if n_rows else np.ones((1, 1)),
        bits,
    )
    n_shards = max(1, math.ceil(n_rows * 8 * (dim + 2) / shard_bytes))
    return HashIndex(
        coder,
        vectors,
        n_rows,
        stored(_pack_vectors(vectors, coder, n_shards), "hash-index"),
        n_shards,
    )


def search(index: HashIndex, queries: DataFrame, k: int, radius: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each valid query among the vectors within Hamming distance ``radius``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, ``score`` (cosine similarity in double precision) and
    ``hamming``. Ties go to the smaller id, and rows with the query's own id are excluded. A shard with fewer than ``k``
    candidates widens the radius, so a query gets fewer results only if fewer exist. Rows are deduplicated by id,
    keeping the best score. The search is exact when the radius is at least ``index.coder.bits``.
    """
    dim = len(index.coder.centre)
    queries = _usable(queries).where(size("embedding") == dim)
    n_queries = queries.count()
    min_blocks = math.ceil(n_queries * 8 * (dim + 2) / SHARD_BYTES)
    n_blocks = max(
        1, min_blocks, min(PREFERRED_BLOCKS, math.ceil(n_queries / BLOCK_QUERIES))
    )

    bucket_id = col("number").cast("long")
    payload = struct("ids", "codes", "vectors")
    n_tiles = index.n_shards * n_blocks
    shard_tiles = sequence(bucket_id * n_blocks, (bucket_id + 1) * n_blocks - 1)
    block_tiles = sequence(bucket_id, lit(n_tiles - 1), lit(n_blocks))
    n_partitions = min(n_tiles, 4 * get_shuffle_partitions(queries.sparkSession))
    shards = index.shards.select(
        explode(shard_tiles).alias("tile"), payload.alias("shard")
    )
    blocks = _pack_vectors(queries, index.coder, n_blocks)
    blocks = blocks.select(explode(block_tiles).alias("tile"), payload.alias("block"))
    tiles = shards.repartition(n_partitions, "tile").join(
        blocks.repartition(n_partitions, "tile").hint("merge"), "tile"
    )

    matches = tiles.mapInArrow(
        partial(_probe_shards, index.coder, k, radius), MATCH_SCHEMA
    )
    best = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), F.min("hamming").alias("hamming")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "hamming"
    ).where(col("rank") <= k)


def calibrate_radius(
    index: HashIndex, k: int, recall: float = 0.98, n_queries: int = CALIBRATION_QUERIES
) -> int:
    """Return the smallest Hamming radius that achieves the target ``recall`` of the true ``k`` nearest neighbours.

    Recall is measured by brute-force search over all rows, for a sample of ``n_queries`` indexed vectors.
    """
    sample = bounded_sample(index.vectors, "vec_id", index.n_rows, n_queries)
    ground_truth = search(index, stored(sample, "calibration"), k, index.coder.bits)
    distances = ground_truth.select("hamming").toArrow()["hamming"].to_numpy()
    return (
        int(np.quantile(distances, recall, method="higher"))
        if len(distances)
        else index.coder.bits
    )


def _usable(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _pack_vectors(vectors: DataFrame, coder: Coder, n_buckets: int) -> DataFrame:
    """Bucket vectors by id hash and pack each bucket into one row of raw id, code and vector arrays, sorted by id."""

    def pack_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        matrix = _to_scaled_matrix(table, len(coder.centre))
        arrays = {
            "ids": table["vec_id"].to_numpy(),
            "codes": coder.encode(_normalize_rows(matrix)),
            "vectors": matrix,
        }
        return pa.table(
            {
                "number": table["number"][:1],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    bucketed_df = vectors.withColumn(
        "number", pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
    )
    return group_round_robin(bucketed_df, "number", n_buckets).applyInArrow(
        pack_bucket, PACK_SCHEMA
    )


def _to_scaled_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Return the vectors as a matrix, each scaled by a power of two to keep squares finite and cosines bit-exact."""
    matrix = table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class _PackedVectors:
    """NumPy views over a packed shard or query block, with precomputed vector norms."""

    def __init__(self, row: pa.StructScalar):
        self.ids = np.frombuffer(row["ids"].as_buffer(), np.int64)
        self.codes = np.frombuffer(row["codes"].as_buffer(), np.uint64)
        self.vectors = np.frombuffer(row["vectors"].as_buffer(), np.float64).reshape(
            len(self.ids), -1
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)


def _probe_shards(
    coder: Coder, k: int, radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, block in zip(
            map(_PackedVectors, batch["shard"]),
            map(_PackedVectors, batch["block"]),
            strict=True,
        ):
            multi_index = MultiIndex(shard.codes, coder.bits)
            radii = range(min(radius, coder.bits), coder.bits + 1)
            matches = [
                _find_nearest(shard, multi_index, block, query, k, radii)
                for query in range(len(block.ids))
            ]
            rows, scores = zip(*matches, strict=True)
            query_rows = np.repeat(np.arange(len(block.ids)), list(map(len, rows)))
            rows = np.concatenate(rows)
            yield pa.record_batch(
                {
                    "query_id": block.ids[query_rows],
                    "vec_id": shard.ids[rows],
                    "score": np.concatenate(scores),
                    "hamming": np.bitwise_count(
                        block.codes[query_rows] ^ shard.codes[rows]
                    ).astype(np.int32),
                }
            )


def _find_nearest(
    shard: _PackedVectors,
    multi_index: MultiIndex,
    block: _PackedVectors,
    query: int,
    k: int,
    radii: range,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's top ``k`` rows and cosine scores for one query, widening the radius until enough ids match."""
    for radius in radii:
        rows = multi_index.within(block.codes[query], radius)
        rows = rows[shard.ids[rows] != block.ids[query]]
        id_starts = np.flatnonzero(changes(shard.ids[rows]))
        if len(id_starts) >= k:
            break
    # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
    dot_products = np.einsum(
        "ij,j->i", shard.vectors.take(rows, axis=0), block.vectors[query]
    )
    scores = np.maximum.reduceat(
        dot_products / (shard.norms[rows] * block.norms[query]), id_starts
    )
    top_k = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
    return rows[id_starts[top_k]], scores[top_k]
