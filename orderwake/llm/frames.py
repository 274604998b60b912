"""DataFrame helpers for the corpus operators: materialized intermediates, size-checked broadcasts and salted joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from orderwake.session import new_work_folder
from orderwake.sources.files import Folder

MAX_BROADCAST_BYTES = 32 << 20
BLOOM_FILTER_WORDS = 1 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Use small row groups, size-checked from the first row, to bound memory when reading and writing very wide rows.
TABLE_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower Spark's 64 MB Arrow batch limit unless it is explicitly set, since a task holds several batches at once."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared work folder, so the result survives executor loss.

    The shuffle files are no longer needed after the write, so Spark is asked to clean them up immediately.
    """
    return _write_and_reread(rows, new_work_folder(rows.sparkSession, label))


@contextmanager
def stored_meanwhile(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``stored``, but delete the table at the end of the ``with`` block. It must not be read afterwards."""
    path = new_work_folder(rows.sparkSession, label)
    yield _write_and_reread(rows, path)
    parent_dir, _, name = path.rpartition("/")
    Folder(rows.sparkSession, parent_dir).remove(name)


def pack_columns(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns, and add ``columns``."""
    return rows.select(struct("*").alias("row"), *columns)


def unpack_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and add ``extra_columns``, replacing any with the same name."""
    row = col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def broadcast_if_small(table: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Run a job to estimate the size of ``table``, and add a broadcast hint if it is within ``MAX_BROADCAST_BYTES``."""
    estimated_bytes = table.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(table) if estimated_bytes <= MAX_BROADCAST_BYTES else table


def selective_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner-join wide ``rows`` with a narrow ``table`` without shuffling the many unmatched rows.

    If the table is too large to broadcast, broadcast a Bloom filter of its keys instead, using at most
    ``BLOOM_FILTER_WORDS`` words. The filter is skipped if the join keys differ in type, since they hash differently.
    """
    right_df = broadcast_if_small(table)
    if right_df is table and rows.schema[key].dataType == table.schema[key].dataType:
        word_index = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS))
        bit1, bit2 = (
            call_function("shiftleft", lit(1).cast("long"), F.hash(key, lit(n)))
            for n in range(2)
        )
        bitmask = bit1.bitwiseOR(bit2)
        bloom_filter = table.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        may_match = (word_index == col("_word")) & (
            bitmask.bitwiseAND(col("_bits")) == bitmask
        )
        rows = rows.join(broadcast(bloom_filter), may_match, "semi")
    return rows.join(right_df, key)


def bounded_sample(rows: DataFrame, key: str, n_rows: int, limit: int) -> DataFrame:
    """Deterministically sample the ``limit`` rows with the smallest key hashes, out of ``n_rows`` in total."""
    return (
        prefilter_sample(rows, key, n_rows, limit)
        .orderBy(_uniform_hash(key), *rows.columns)
        .limit(limit)
    )


def prefilter_sample(rows: DataFrame, key: str, n_rows: int, limit: int) -> DataFrame:
    """Select slightly more rows than ``bounded_sample`` needs, using only a filter on the key hash."""
    return rows.where(_uniform_hash(key) < (1.2 * limit + 100) / max(n_rows, 1))


def with_group_aggregate(
    rows: DataFrame,
    key: str,
    name: str,
    agg_fn: Callable[[Column | str], Column],
    value: Column | str,
    salt_by: str,
) -> DataFrame:
    """Add the sum, minimum or maximum of ``value`` over each row's group as the column ``name``.

    Unlike a plain window, this spreads a skewed group across all tasks by the hash of ``salt_by``. The final
    aggregation sees only one partial result per salt. ``key`` must not be null, and ``rows`` is read twice.
    """
    salted = _add_salt(rows, salt_by)
    partial_agg = salted.groupBy(key, "_salt").agg(agg_fn(value).alias(name))
    final_agg = partial_agg.withColumn(name, agg_fn(name).over(Window.partitionBy(key)))
    return salted.join(final_agg, [key, "_salt"]).select(*rows.columns, name)


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a ``table`` with unique keys, replicating each row only for the salts its key has in ``rows``."""
    salted = _add_salt(rows, salt_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**TABLE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows.sparkSession)))
    )


def _uniform_hash(key: str) -> Column:
    return shiftrightunsigned(xxhash64(key, lit("sample")), 11) / float(1 << 53)
