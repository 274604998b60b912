"""Schedule queued rows into rounds, subject to per-key and per-round limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from orderwake.functions.times import int_div
from orderwake.operators.joins import lookup_join, union_by_name
from orderwake.operators.timeline import with_row_number
from orderwake.schemas import LONG, schema
from orderwake.session import materialise, new_work_folder, run_concurrently

_POSITION_COL = "_place"
_KEY_RANK_COL = "_turn"


def assign_rounds(df: DataFrame, key: str, per_key: int, per_round: int) -> DataFrame:
    """Add ``round_no``. Each round takes the first ``per_round`` pending rows by ``seq``, at most ``per_key`` per key.

    A key is *saturated* if it reaches ``per_key`` in the next round. Each iteration forecasts the rounds assuming
    that the set of saturated keys stays fixed: their rows are assigned by position within the key, and the other rows
    fill the remaining slots by overall rank. Rounds before the first one that violates the assumption are committed,
    and the next iteration resumes from there. The number of iterations therefore depends on how often the throttled
    keys change, not on the size of the queue or its hot keys. Once a round has spare capacity, so do all later
    rounds, and the position within the key alone determines the round.
    """
    if min(per_key, per_round) < 1:
        return df.withColumn("round_no", lit(None).cast(LONG))
    if per_round <= per_key:
        return (
            with_row_number(df, ["seq"], _KEY_RANK_COL)
            .withColumn("round_no", _round_number(_KEY_RANK_COL, per_round))
            .drop(_KEY_RANK_COL)
        )
    spark = df.sparkSession
    output_schema = schema(df.schema, round_no=LONG)
    committed_path = new_work_folder(spark, "rounds")
    n_committed = 0

    def build_queue(pending: DataFrame) -> DataFrame:
        return materialise(
            with_row_number(pending.select(df.columns), ["seq"], _POSITION_COL, [key])
        )

    def commit_rounds(forecast: DataFrame, n_rounds: int, offset: int) -> DataFrame:
        is_accepted = coalesce(col("round_no") <= n_rounds, lit(False))
        accepted = (
            forecast.where(is_accepted)
            .withColumn("round_no", col("round_no") + offset)
            .select(output_schema.names)
        )
        jobs = (lambda: build_queue(forecast.where(~is_accepted))), (
            lambda: accepted.write.parquet(committed_path, mode="append")
        )
        return run_concurrently(spark, *jobs)[0]

    queue = build_queue(df)
    while (eligible := queue.where(col(_POSITION_COL) <= per_key)).count() > per_round:
        next_round = with_row_number(eligible, ["seq"], _KEY_RANK_COL).where(
            col(_KEY_RANK_COL) <= per_round
        )
        saturated_keys = materialise(
            next_round.where(col(_POSITION_COL) == per_key).select(key)
        )
        free_slots = per_round - per_key * saturated_keys.count()
        by_position = lookup_join(queue, saturated_keys, [key], "semi").withColumn(
            "round_no", _round_number(_POSITION_COL, per_key)
        )
        by_rank = with_row_number(
            lookup_join(queue, saturated_keys, [key], "anti"), ["seq"], _KEY_RANK_COL
        )
        forecast = materialise(
            union_by_name(
                by_position,
                by_rank.withColumn(
                    "round_no", _round_number(_KEY_RANK_COL, free_slots)
                ),
            )
        )
        n_rounds = _first_wrong_round(forecast, key, per_key, per_round, free_slots) - 1
        queue = commit_rounds(forecast, n_rounds, n_committed)
        n_committed = n_committed + n_rounds
    remaining = queue.withColumn(
        "round_no", _round_number(_POSITION_COL, per_key) + n_committed
    ).select(output_schema.names)
    return (
        remaining.unionByName(spark.read.schema(output_schema).parquet(committed_path))
        if n_committed
        else remaining
    )


def _first_wrong_round(
    forecast: DataFrame, key: str, per_key: int, per_round: int, seats: int
) -> int:
    """Return the first round that is under capacity, exceeds ``per_key``, or skips an earlier eligible row."""
    key_stats = forecast.groupBy("round_no", key).agg(
        count("*").alias("share"), F.max("seq").alias("last")
    )
    round_stats = key_stats.groupBy("round_no").agg(
        F.sum("share").alias("size"),
        F.max("share").alias("share"),
        F.max("last").alias("last"),
    )
    next_candidates = forecast.select(_KEY_RANK_COL, col("seq").alias("next"))
    joined = round_stats.join(
        next_candidates, col(_KEY_RANK_COL) == col("round_no") * seats + 1, "left"
    )
    is_invalid = (
        (col("size") < per_round)
        | (col("share") > per_key)
        | (col("last") > col("next"))
    )
    return joined.agg(
        coalesce(F.min(when(is_invalid, col("round_no"))), F.max("round_no") + 1)
    ).first()[0]


def _round_number(number: str, size: int) -> Column:
    """Map the row number column ``number`` to a round, with ``size`` rows per round; null if ``size`` is 0."""
    return int_div(col(number) + size - 1, size) if size else lit(None).cast(LONG)
