"""Tests for the Jaccard similarity join and connected components."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from orderwake.llm import jaccard
from orderwake.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collected, values


@pytest.mark.parametrize(
    ("width", "percent", "group_tokens"), [(5, 80, 400), (1, 50, jaccard.GROUP_TOKENS)]
)
@pytest.mark.parametrize("count_links", [True, False])
def test_join_matches_brute_force_regardless_of_grouping(
    spark, width, percent, group_tokens, count_links
):
    rows = make_edge_case_documents()
    rows += [
        rows[-1],
        rows[40] | {"doc_id": None},
        rows[100] | {"doc_id": rows[120]["doc_id"]},
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    joined_df = jaccard.jaccard_join(
        docs_df, width, percent / 100, group_tokens, count_links
    )
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
    expected = brute_force.jaccard_components(rows, width, percent)
    assert_same_rows(
        joined_df, [{name: row[name] for name in columns} for row in expected]
    )


def test_large_cluster_is_connected_with_few_comparisons_per_group(spark, monkeypatch):
    pair_counts = []
    group_counts = []
    within_bound = jaccard._within_bound

    def within_bound_spy(matrix_df, pairs_df, threshold):
        pair_counts.append(pairs_df.count())
        group_counts.append(matrix_df.count())
        return within_bound(matrix_df, pairs_df, threshold)

    monkeypatch.setattr(jaccard, "_within_bound", within_bound_spy)
    texts = [
        " ".join(f"w{n}" for n in range(60) if n not in omitted)
        for omitted in combinations(range(60), 2)
    ]
    joined_df = jaccard.jaccard_join(
        table(spark, make_documents(texts)),
        1,
        0.9,
        group_tokens=2048,
        count_links=False,
    )
    assert values(joined_df, "component_id") == [(0,)] * len(texts)
    # Expect one comparison per group along the trees, and one with the only set that lacks the two smallest hashes.
    assert max(pair_counts) < group_counts[0] and group_counts[0] > 100


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = [" ".join(f"w{n}" for n in range(size)) for size in (100, 90, 81, 72)]
    joined_df = jaccard.jaccard_join(
        table(spark, make_documents(texts, [4, 3, 2, 1])), width=1, threshold=0.9
    )
    assert values(joined_df, *joined_df.columns) == [
        (1, 72, 1, 0),
        (2, 81, 2, 1),
        (3, 90, 2, 2),
        (4, 100, 2, 1),
    ]


def test_collapsed_near_duplicates_are_linked_only_if_they_meet_threshold(spark):
    def make_cluster(name, n_shared, n_unique):
        shared = [f"{name}{n}" for n in range(n_shared)]
        return [
            " ".join([*shared, *(f"{name}-{copy}-{n}" for n in range(n_unique))])
            for copy in range(3)
        ]

    texts = [
        *make_cluster("close", 18, 1),
        *make_cluster("apart", 17, 1),
        *make_cluster("bridged", 17, 1),
        make_cluster("bridged", 17, 0)[0],
    ]
    joined_df = jaccard.jaccard_join(
        table(spark, make_documents(texts)), width=1, threshold=0.9
    )
    actual = [row[1:] for row in values(joined_df, "doc_id", "component_id", "n_links")]
    assert actual == [*[(0, 2)] * 3, (3, 0), (4, 0), (5, 0), *[(6, 1)] * 3, (6, 3)]


def test_candidate_groups_are_pruned_by_similarity_bound(spark):
    sets = {1: (10, range(10)), 2: (20, range(1, 11)), 3: (30, [1, *range(50, 59)])}
    rows = [
        (doc_id, 10, bytes([doc_id]), leader, 3, True, list(tokens))
        for doc_id, (leader, tokens) in sets.items()
    ]
    matrix_df = jaccard.build_token_group_matrix(
        spark.createDataFrame(rows, jaccard.PROFILE_SCHEMA), jaccard.GROUP_TOKENS
    )
    candidates = collected(jaccard.find_candidate_groups(matrix_df, Fraction(4, 5)))
    assert [
        {entry["node"]["doc_id"] for entry in row["queries"] + row["members"]}
        for row in candidates
    ] == [{1, 2}]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(Random(0), 200)
    other = generate_text(Random(1), 200)
    texts = [
        f"{text} more",
        text.replace("ka", "KA"),
        text,
        other,
        other,
        text,
        None,
        "",
        "",
    ]
    rows = make_documents(texts, [7, 9, 3, 5, 5, None, 1, 2, 4], ["web"])
    docs_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select(*rows[0]), [rows[n] for n in (2, 3, 5, 6, 7, 8)]
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = Random(0).sample(range(100, 140), 40)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 700)), (7, 7)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(node, 100) for node in range(101, 140)] + [
        (node, 500) for node in [*range(501, 700), 999]
    ]
    assert values(components_df, "node", "root") == expected


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (5, 0.0), (5, 1.5)])
def test_rejects_invalid_parameters(spark, width, threshold):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_join(table(spark, []), width, threshold)
