"""Tests for binary codes, multi-index hashing and nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pytest

from orderwake.llm import neighbours
from orderwake.llm.hamming import MultiIndex, learn_coder
from tests.llm import brute_force
from tests.llm.corpora import table, with_conflicting_columns
from tests.support.rows import values


def make_embeddings(vectors, ids=None):
    return [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in zip(ids or range(len(vectors)), vectors, strict=True)
    ]


def collect_ranked_neighbours(results_df):
    neighbours_by_query = {}
    for query_id, _, vec_id in values(results_df, "query_id", "rank", "vec_id"):
        neighbours_by_query.setdefault(query_id, []).append(vec_id)
    return neighbours_by_query


@pytest.mark.parametrize(("bits", "n_codes"), [(64, 3000), (64, 1), (37, 200), (3, 50)])
def test_multi_index_lookup_is_exact_for_every_hamming_radius(bits, n_codes):
    rng = np.random.default_rng(0)
    flips = rng.random((n_codes, bits)) < rng.random((n_codes, 1))
    query = rng.integers(0, 2**bits, dtype=np.uint64)
    codes = query ^ (flips.astype(np.uint64) << np.arange(bits, dtype=np.uint64)).sum(
        axis=1
    )
    index = MultiIndex(codes, bits)
    for radius in range(bits + 1):
        assert (
            index.within(query, radius).tolist()
            == np.flatnonzero(flips.sum(axis=1) <= radius).tolist()
        )


def test_learned_rotation_has_lower_quantisation_error_than_random_rotation():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((20, 100))
    points = centres[rng.integers(20, size=1000)] + 0.3 * rng.standard_normal(
        (1000, 100)
    )
    baseline, learned = (learn_coder(points, 16, iterations) for iterations in (0, 30))
    assert np.allclose(learned.axes.T @ learned.axes, np.eye(16))
    margins = [
        np.abs((points - coder.centre) @ coder.axes).mean()
        for coder in (baseline, learned)
    ]
    assert margins[1] > 1.1 * margins[0]


def test_sharded_search_meets_recall_target_and_is_exact_at_full_radius(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(0).standard_normal((900, 80)).tolist()
    rows = make_embeddings(vectors + vectors[:1] * 300)
    vectors_df = with_conflicting_columns(table(spark, rows, "embeddings"))
    index = neighbours.build_index(
        vectors_df, max_training_values=40_000, shard_bytes=150_000
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    expected = brute_force.find_nearest_neighbours(
        rows, lambda vec_id: vec_id % 20 == 0, 5
    )
    assert (
        index.n_shards > 4
        and collect_ranked_neighbours(
            neighbours.search(index, queries_df, 5, radius=64)
        )
        == expected
    )

    radius = neighbours.calibrate_radius(index, 5)
    actual = collect_ranked_neighbours(neighbours.search(index, queries_df, 5, radius))
    assert radius < 40 and sum(
        len({*actual[query]} & {*expected[query]}) for query in expected
    ) >= 0.9 * 5 * len(expected)


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors = [
        [1.0, 0.0],
        [1e300, 1e300],
        [-1e-300, 0.0],
        [-1e-300, 0.0],
        [0.0, 1.0],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark, make_embeddings(vectors, [1, 2, 3, 3, 3, None, 4]), "embeddings"
    )
    results_df = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.where("vec_id IN (1, 4)"),
        5,
        radius=0,
    )
    assert values(results_df, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 2, pytest.approx(0.5**0.5)),
        (1, 2, 3, 0),
    ]
