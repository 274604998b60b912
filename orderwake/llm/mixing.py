"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document gets a deterministic sampling hash from its id. A source contributes all its documents once per full
epoch of its target, plus one more copy of those whose hash is below its threshold. The threshold comes from a histogram
of size by the hash's leading bits, in which only the bucket where the target is crossed is refined by the next bits.
All budgets use the same hashes, so a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from orderwake.llm.batches import sanitize_text
from orderwake.llm.frames import (
    broadcast_if_small,
    pack_columns,
    stored,
    unpack_columns,
)
from orderwake.llm.words import WORD_PATTERN
from orderwake.operators.timeline import with_row_number

DRAW_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, materialized so that texts are read only once."""
    return stored(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed_sources = stored(
        sorted_sources.withColumn("place", monotonically_increasing_id()), "sources"
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]
    return with_row_number(indexed_sources, ["place"], "number").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each source's contribution to the mix for each budget, given as a fraction of the total size.

    ``sizes`` has ``doc_id``, ``source`` and ``size``, in any unit. A budget is allocated by weight, with each source
    capped at ``max_epochs`` times its size and the excess redistributed among the others. A null source is treated like
    any other, and a source without a weight contributes nothing. Returns ``source``, ``budget``, ``source_size``,
    ``target``, ``epochs``, ``threshold`` and ``seed``. The plan meets each target to within half the size of the
    document at the threshold.
    """
    hashed_docs = sizes.select(
        _source_join_key("source"),
        _sampling_hash("doc_id", lit(seed)).alias("draw"),
        "size",
    )
    totals = hashed_docs.groupBy("origin").agg(
        F.sum(greatest("size", lit(0))).alias("source_size")
    )
    weighted_sources = totals.join(
        weights.groupBy(_source_join_key("source")).agg(
            F.max("weight").alias("weight")
        ),
        "origin",
        "left",
    )
    sources = stored(weighted_sources.fillna({"weight": 0}), "source-sizes")

    targets = reduce(
        DataFrame.unionByName,
        (
            _allocate_budget(sources, float(budget), max_epochs)
            for budget in set(budgets)
        ),
    )
    targets = targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    remainder = (col("target") - col("epochs") * col("source_size")).alias("missing")
    partial_epochs = targets.select("origin", "budget", remainder).where(
        col("missing") > 0
    )
    plan = targets.join(
        _compute_sampling_thresholds(
            hashed_docs.where(col("size") > 0), partial_epochs
        ),
        ["origin", "budget"],
        "left",
    )
    columns = [
        col("origin")[0].alias("source"),
        "budget",
        "source_size",
        "target",
        "epochs",
        "threshold",
    ]
    return stored(
        plan.fillna({"threshold": 0}).select(*columns, lit(seed).alias("seed")),
        "mix-plan",
    )


def count_copies(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add or replace ``source_size``, ``target`` and ``copies`` (the number of times the row appears in the mix).

    Rows of a source with the same id, including null, get the same hash and are sampled together. Rows of a source
    that is not in the plan get zero copies.
    """
    budget_plan = (
        plan.where(col("budget") == budget)
        .withColumn("origin", _source_join_key("source"))
        .drop("source")
    )
    joined = pack_columns(docs, _source_join_key("source")).join(
        _with_broadcast_hint(budget_plan), "origin", "left"
    )
    extra_copy = (_sampling_hash("row.doc_id", col("seed")) < col("threshold")).cast(
        "long"
    )
    copies = coalesce(col("epochs") + extra_copy, lit(0))
    return unpack_columns(
        joined, source_size=col("source_size"), target=col("target"), copies=copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return the mixed dataset, repeating each row unchanged the number of times computed by ``count_copies``."""
    with_copies = count_copies(pack_columns(docs, "doc_id", "source"), plan, budget)
    return unpack_columns(
        with_copies.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate a budget by weight, redistributing the excess until no further source reaches its cap."""
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_epochs
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        stats = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, total_size, capped_size, uncapped_weight = (
            value or 0 for value in stats.first()
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumns(
                {"budget": lit(budget), "target": least(allocation, cap.cast("double"))}
            )
        allocation = (budget * total_size - capped_size) * weight / uncapped_weight
        prev_n_capped = n_capped


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, partial_epochs: DataFrame
) -> DataFrame:
    """For each source and budget, find the hash threshold below which the total size is closest to ``missing``."""
    boundaries = partial_epochs.withColumn("bucket", lit(0))
    preceding_window = (
        Window.partitionBy("origin", "parent")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        hashed_docs = hashed_docs.withColumn("bucket", shiftright("draw", shift))
        histogram = hashed_docs.groupBy("origin", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("least"),
            F.max("draw").alias("greatest"),
        )
        histogram = histogram.withColumn("parent", shiftright("bucket", BUCKET_BITS))
        histogram = histogram.withColumn(
            "before", coalesce(F.sum("size").over(preceding_window), lit(0))
        )
        parent_buckets = boundaries.select(
            "origin", "budget", "missing", col("bucket").alias("parent")
        )
        candidates = histogram.join(parent_buckets, ["origin", "parent"]).withColumn(
            "missing", col("missing") - col("before")
        )
        boundaries = stored(
            candidates.where((col("missing") >= 0) & (col("missing") < col("size"))),
            "boundaries",
        )
        if boundaries.where(col("least") < col("greatest")).isEmpty():
            break
        hashed_docs = stored(
            hashed_docs.join(
                _with_broadcast_hint(boundaries), ["origin", "bucket"], "semi"
            ),
            "boundary-rows",
        )
    include_boundary = (2 * col("missing") >= col("size")).cast("long")
    return boundaries.select(
        "origin", "budget", (col("least") + include_boundary).alias("threshold")
    )


def _sampling_hash(id_col: str, seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(id_col, seed), 64 - DRAW_BITS)


def _source_join_key(source_col: str) -> Column:
    """Return a null-safe join key for a source column."""
    return array(source_col).alias("origin")


def _with_broadcast_hint(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, 128 + octet_length(col("origin").cast("string")))
