"""Logistic regression for a bounded number of examples with thousands of features each.

Partitioning by example requires shuffling a model-sized gradient in every iteration. This module partitions by
*feature* instead, into blocks that are shuffled and materialized once. The optimal weights are a linear combination of
the examples, so a pass over the blocks takes and returns one number per example and needs no shuffle.

Each pass adds the gradient to the search directions, and Newton's method minimises the loss over the subspace they
span (sequential subspace optimisation; Narkiss and Zibulevsky, 2005).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderwake.llm.batches import (
    blobs,
    lengths_to_offsets,
    buffers,
    changes,
    lists,
    flatten_list_array,
)
from orderwake.llm.census import group_round_robin
from orderwake.llm.frames import stored_meanwhile

BLOCK_ENTRIES = 1 << 19
MAX_PASSES = 1000
MAX_DIRECTIONS = 64
# Convergence threshold on the gradient norm.
TOLERANCE = 1e-6

Entries = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]]


def fit_logistic(
    df: DataFrame,
    extract_entries: Entries,
    n_entries: float,
    labels: np.ndarray,
    values: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise total log loss plus ``penalty / 2`` times the weights' squared L2 norm.

    ``extract_entries(batches)`` takes batches of ``df`` and yields parallel arrays of indices into ``labels`` and
    ``values``. Each pair means that an example has a feature, whose value is the same for all examples that have it.
    ``n_entries`` estimates the number of pairs and does not affect the result.
    """
    index_dtype = np.min_scalar_type(len(labels))
    n_blocks = max(1, math.ceil(n_entries / BLOCK_ENTRIES))
    with stored_meanwhile(
        _build_feature_blocks(df, extract_entries, values, index_dtype, n_blocks),
        "features",
    ) as blocks:
        dual_coefs, bias = _minimise(
            lambda coefs: _project(blocks, index_dtype, coefs), labels, penalty
        )

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, _, weights in _iter_block_weights(
                batches, index_dtype, dual_coefs
            ):
                yield pa.record_batch({"feature": block["features"], "weight": weights})

        weight_table = blocks.mapInArrow(
            compute_weights, "feature int, weight double"
        ).toArrow()
    weights = np.zeros(len(values))
    weights[weight_table["feature"].to_numpy()] = weight_table["weight"].to_numpy()
    return weights, bias


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def _build_feature_blocks(
    df: DataFrame,
    extract_entries: Entries,
    values: np.ndarray,
    place: np.dtype,
    n_blocks: int,
) -> DataFrame:
    """Return one row per block: its ``features`` with their ``values``, example ``counts`` and example indices.

    The example indices are packed into ``holders`` using the dtype ``place``.
    """
    local_id_dtype = np.min_scalar_type(len(values) // n_blocks)

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for example_indices, features in extract_entries(batches):
            if len(features):
                local_ids, block_ids = np.divmod(features, n_blocks)
                order = np.argsort(
                    block_ids.astype(np.min_scalar_type(n_blocks)), kind="stable"
                )
                offsets = np.append(
                    np.flatnonzero(changes(block_ids[order])), len(order)
                )
                yield pa.record_batch(
                    {
                        "block": block_ids[order[offsets[:-1]]].astype(np.int32),
                        "numbers": blobs(
                            local_ids.astype(local_id_dtype)[order], offsets
                        ),
                        "holders": blobs(example_indices.astype(place)[order], offsets),
                    }
                )

    def merge_fragments(fragments: pa.Table) -> pa.Table:
        local_ids, _ = buffers(fragments["numbers"].combine_chunks(), local_id_dtype)
        example_indices, _ = buffers(fragments["holders"].combine_chunks(), place)
        pairs = np.sort((local_ids.astype(np.int64) << 32) | example_indices)
        starts = np.flatnonzero(changes(pairs >> 32))
        features = (pairs[starts] >> 32) * n_blocks + fragments["block"][0].as_py()
        offsets = lengths_to_offsets([len(starts)])
        return pa.table(
            {
                "features": lists(features.astype(np.int32), offsets),
                "values": lists(values[features], offsets),
                "counts": lists(np.diff(starts, append=len(pairs)), offsets),
                "holders": blobs(
                    (pairs & 0xFFFFFFFF).astype(place), lengths_to_offsets([len(pairs)])
                ),
            }
        )

    by_block = group_round_robin(
        df.mapInArrow(partition_entries, "block int, numbers binary, holders binary"),
        "block",
        n_blocks,
    )
    return by_block.applyInArrow(
        merge_fragments,
        "features array<int>, values array<double>, counts array<long>, holders binary",
    )


def _iter_block_weights(
    batches: Iterator[pa.RecordBatch], place: np.dtype, dual_coefs: np.ndarray
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Yield each block, its example indices and its part of the weights ``X.T @ dual_coefs`` for feature matrix ``X``."""
    for batch in batches:
        for row in range(len(batch)):
            block = {
                name: batch[name][row].values.to_numpy()
                for name in ("features", "values", "counts")
            }
            example_indices = buffers(batch["holders"][row : row + 1], place)[0].astype(
                np.intp
            )
            coef_sums = np.add.reduceat(
                dual_coefs.take(example_indices),
                lengths_to_offsets(block["counts"])[:-1],
            )
            yield block, example_indices, block["values"] * coef_sums


def _project(
    blocks: DataFrame, place: np.dtype, dual_coefs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each example's dot product with the weights defined by ``dual_coefs``, and those weights' L2 norm."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(len(dual_coefs))
        squared_norm = 0.0
        for block, example_indices, weights in _iter_block_weights(
            batches, place, dual_coefs
        ):
            products += np.bincount(
                example_indices,
                np.repeat(weights * block["values"], block["counts"]),
                len(dual_coefs),
            )
            squared_norm += np.square(weights).sum()
        yield pa.record_batch(
            {
                "products": lists(products, lengths_to_offsets([len(dual_coefs)])),
                "square": [squared_norm],
            }
        )

    partials = blocks.mapInArrow(
        compute_partial_products, "products array<double>, square double"
    ).toArrow()
    products = flatten_list_array(partials["products"].combine_chunks())[0].to_numpy()
    return products.reshape(-1, len(dual_coefs)).sum(axis=0), math.sqrt(
        partials["square"].to_numpy().sum()
    )


def _minimise(
    project: Callable[[np.ndarray], tuple[np.ndarray, float]],
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the dual coefficients (one per example) of the optimal weights, and the bias.

    The search directions are orthonormal. Each is stored as a row of dual coefficients and a row of dot products with
    the examples.
    """
    directions = products = np.zeros((0, len(labels)))
    steps, bias = _solve_newton(products, labels, penalty, np.zeros(0), 0.0)
    for _ in range(MAX_PASSES):
        if len(steps) == MAX_DIRECTIONS:
            norm = np.linalg.norm(steps, keepdims=True)
            directions = (steps / norm)[None] @ directions
            products = (steps / norm)[None] @ products
            steps = norm
        dual_coefs = labels - sigmoid(steps @ products + bias)
        # Orthogonalize twice: near the optimum almost everything cancels, leaving rounding error along old directions.
        for _ in range(2):
            dual_coefs -= (products @ dual_coefs) @ directions
        projected, norm = project(dual_coefs)
        if norm <= TOLERANCE:
            break
        directions = np.vstack([directions, dual_coefs / norm])
        products = np.vstack([products, projected / norm])
        steps, bias = _solve_newton(
            products, labels, penalty, np.append(steps, 0), bias
        )
    return steps @ directions, bias


def _solve_newton(
    products: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    steps: np.ndarray,
    bias: float,
) -> tuple[np.ndarray, float]:
    """Find the optimal step along each direction and the bias by Newton's method, starting from the given values."""
    design, params = np.vstack([products, np.ones(len(labels))]), np.append(steps, bias)
    ridge = np.append(np.full(len(steps), penalty), 0)

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (params @ design)).sum()
            + ridge @ params**2 / 2
        )

    for _ in range(100):
        probs = sigmoid(params @ design)
        gradient = design @ (probs - labels) + ridge * params
        weighted_design = design * np.sqrt(probs * (1 - probs))
        newton_step = np.linalg.lstsq(
            weighted_design @ weighted_design.T + np.diag(ridge), gradient
        )[0]
        squared_decrement = gradient @ newton_step
        while gradient @ newton_step > TOLERANCE and loss(params - newton_step) > loss(
            params
        ):
            newton_step /= 2
        params -= newton_step
        if squared_decrement <= TOLERANCE**2:
            break
    return params[:-1], float(params[-1])
