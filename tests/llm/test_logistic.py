"""Tests for logistic regression over feature blocks."""

from __future__ import annotations

import numpy as np
import pytest

from orderwake.llm import logistic


@pytest.mark.parametrize(("n_features", "max_directions"), [(5, 64), (2000, 8)])
def test_fit_converges_with_few_or_many_features(
    spark, monkeypatch, n_features, max_directions
):
    monkeypatch.setattr(logistic, "MAX_DIRECTIONS", max_directions)
    rng = np.random.default_rng(0)
    feature_mask = rng.random((300, n_features)) < 0.05
    values = rng.normal(size=n_features) / 2
    feature_mask[0], feature_mask[:, 0] = False, False
    labels = (feature_mask[:, 1] | (rng.random(300) < 0.2)).astype(np.int32)

    def iter_nonzero_entries(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            row_indices, feature_indices = np.nonzero(feature_mask[ids])
            yield ids[row_indices], feature_indices

    weights, bias = logistic.fit_logistic(
        spark.range(300),
        iter_nonzero_entries,
        7 * logistic.BLOCK_ENTRIES,
        labels,
        values,
        4.0,
    )
    residuals = 1 / (1 + np.exp(-(feature_mask * values) @ weights - bias)) - labels
    assert (
        np.linalg.norm(residuals @ (feature_mask * values) + 4.0 * weights) < 2e-6
        and abs(residuals.sum()) < 1e-6
    )
    assert weights[0] == 0
