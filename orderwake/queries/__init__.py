"""Entry points for all analyses and jobs. Each takes a Spark session and a data directory and returns a DataFrame.

The data directory holds the input tables as ``<name>.parquet``. A job processes all of its input, writes to a new
directory under ``spark.checkpoint.dir``, and returns the stored output. Most functions are paired with a constant
containing the equivalent DuckDB SQL; the tests compare the two results.
"""
