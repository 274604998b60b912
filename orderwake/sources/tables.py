"""Batch and streaming readers for Parquet data with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from orderwake.operators.timeline import Timeline, previous_non_null
from orderwake.schemas import ARRIVAL_SCHEMA, TABLE_SCHEMAS
from orderwake.session import materialise, get_settings_by_prefix
from orderwake.sources.files import Folder

STREAM_OPTIONS_PREFIX = "spark.orderwake.stream."


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's ``<name>.parquet`` file or folder under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_folder(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir`` with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or recursively read all files under a folder."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_folder(
    spark: SparkSession, path: str, schema: StructType, paced: bool = True
) -> DataFrame:
    """Read a Parquet file or folder as a stream, starting from the oldest file.

    By default a micro-batch reads all available files, so row order within and across files doesn't matter.
    If ``paced`` is true, settings under ``spark.orderwake.stream.`` become reader options, e.g.
    ``maxFilesPerTrigger`` to split a backlog into smaller batches. Jobs let later batches override earlier ones, so
    rate limiting raises ``ValueError`` unless the files were written in ``seq`` order.
    """
    if get_rate_limit_options(spark, paced) and "seq" in schema.names:
        _require_files_in_order(spark, path)
    if Folder(spark, path).is_file():
        # The file source accepts a folder or a glob, but not a plain file path.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **get_rate_limit_options(spark, paced))
        .parquet(path)
    )


def get_rate_limit_options(spark: SparkSession, paced: bool) -> dict[str, str]:
    """Return the reader options that limit micro-batch size, or no options if the stream must be read in full."""
    return get_settings_by_prefix(spark, STREAM_OPTIONS_PREFIX) if paced else {}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _require_files_in_order(spark: SparkSession, path: str) -> None:
    df = read_folder(spark, path, ARRIVAL_SCHEMA).select(
        "seq", "_metadata.file_path", "_metadata.file_modification_time"
    )
    grouped_by_file = df.groupBy(
        "file_path", col("file_modification_time").alias("written")
    )
    seq_ranges_df = materialise(
        grouped_by_file.agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    )
    with_previous_df = (
        Timeline(seq_ranges_df, [], ["first"])
        .scan(before=previous_non_null(struct("file_path", "written", "last")))
        .rows()
    )
    is_out_of_order = (col("before.last") >= col("first")) | (
        col("before.written") >= col("written")
    )
    if (
        file_pair := with_previous_df.where(is_out_of_order)
        .select("before.file_path", "file_path")
        .first()
    ):
        raise ValueError(
            f"{file_pair[0]} and {file_pair[1]} were not written in seq order, so they can't be read in separate batches;"
            f" unset {STREAM_OPTIONS_PREFIX}* or rewrite the files in order"
        )
