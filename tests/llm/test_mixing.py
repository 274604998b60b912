"""Tests for mixing sources according to target weights."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from orderwake.llm import mixing
from tests.llm import brute_force
from tests.llm.corpora import make_documents, table, with_conflicting_columns
from tests.support.rows import collected, values

WEIGHTS = {"hot": 1.0, "small": 6.0, "tiny": 3.0, None: 2.0}
BUDGETS = (0.1, 0.5, 1.0, 4.0)


def make_weight_table(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


@pytest.fixture(scope="module")
def sizes(spark):
    """Return skewed document sizes, with enough rows in one source that its boundary bucket must be refined."""
    doc_id = col("id")
    source = (
        when(doc_id < 30, "tiny")
        .when(doc_id < 3000, "small")
        .when(doc_id >= 9000, "hot")
    )
    return spark.range(60_000).select(
        doc_id.alias("doc_id"),
        source.alias("source"),
        (doc_id * doc_id % 97).alias("size"),
    )


@pytest.fixture(scope="module")
def mixes(spark, sizes):
    plan = mixing.plan_mix(sizes, make_weight_table(spark, WEIGHTS), BUDGETS)
    hashed_df = sizes.withColumn(
        "order", shiftrightunsigned(xxhash64("doc_id", lit(0)), 1)
    )
    return {
        budget: collected(mixing.count_copies(hashed_df, plan, budget).orderBy("order"))
        for budget in BUDGETS
    }


@pytest.mark.parametrize("budget", BUDGETS)
def test_threshold_sampling_matches_sorting_by_hash(mixes, budget):
    by_source = {
        source: [row for row in mixes[budget] if row["source"] == source]
        for source in WEIGHTS
    }
    totals = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in brute_force.compute_source_targets(
        totals, WEIGHTS, budget
    ).items():
        epochs, remaining = divmod(target, totals[source])
        for row in filter(lambda row: row["size"], by_source[source]):
            assert row["copies"] == epochs + (2 * remaining >= row["size"])
            remaining -= row["size"]
        assert row["target"] == pytest.approx(target)


def test_smaller_mix_is_subset_of_larger_mixes(mixes):
    for rows in zip(*mixes.values(), strict=True):
        copies = [row["copies"] for row in rows]
        assert copies == sorted(copies) and copies[-1] == 3


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = table(
        spark,
        make_documents(["x"] * 6, sources=["b", None, "Z", "\U0001f600", "\uffee", ""]),
    )
    actual = {
        row["source"]: row["weight"]
        for row in collected(mixing.assign_round_robin_weights(docs_df, [5, 2, 1]))
    }
    assert actual == {"": 5, "Z": 2, "b": 1, "\uffee": 5, "\U0001f600": 2, None: 1}


def test_mix_repeats_whole_rows_and_handles_duplicate_ids_consistently(spark):
    rows = make_documents(
        ["a b", "a b", "c", "d e f g h i j k l m n o"],
        [1, 1, None, 2],
        ["rare", "rare", "rare", "spam"],
    )
    docs_df = with_conflicting_columns(table(spark, rows))
    mixed_df = mixing.apply_mix(
        docs_df,
        mixing.plan_mix(
            mixing.compute_document_sizes(docs_df),
            make_weight_table(spark, {"rare": 1.0}),
        ),
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(values(mixed_df, "text", "copies", "row")) == {
        ("a b", "mine", "mine"): 6,
        ("c", "mine", "mine"): 3,
    }


def test_documents_are_neither_shuffled_nor_sorted(spark, sizes):
    mixed_df = mixing.apply_mix(
        sizes, mixing.plan_mix(sizes, make_weight_table(spark, WEIGHTS))
    )
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange hash" not in plan and "Python" not in plan
