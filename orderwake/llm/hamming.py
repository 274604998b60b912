"""Binary quantisation of vectors, and exact Hamming radius search over the resulting codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderwake.llm.batches import lengths_to_offsets, concat_ranges

MAX_BITS = 64


@dataclass(frozen=True)
class Coder:
    """Encodes unit vectors as the sign bits of their centred projections onto the learned ``axes``."""

    centre: np.ndarray
    axes: np.ndarray

    @property
    def bits(self) -> int:
        return self.axes.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        signs = ((unit_vectors - self.centre) @ self.axes > 0).astype(np.uint64)
        return np.bitwise_or.reduce(
            signs << np.arange(self.bits, dtype=np.uint64), axis=1
        )


def learn_coder(
    unit_vectors: np.ndarray, bits: int = MAX_BITS, iterations: int = 30
) -> Coder:
    """Fit by iterative quantisation (Gong and Lazebnik, 2011), rotating the PCA axes to minimise quantisation error."""
    centre = unit_vectors.mean(axis=0)
    centred = unit_vectors - centre
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][
        :, : min(bits, MAX_BITS)
    ]
    projected = centred @ principal_axes
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((projected.shape[1],) * 2)
    ).Q
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vt
    return Coder(centre, principal_axes @ rotation)


class MultiIndex:
    """Multi-index hashing, with one hash table per code substring (Norouzi, Punjani and Fleet, 2012).

    If two codes differ in at most ``radius`` bits, one of their ``m`` substrings must differ in at most ``radius / m``.
    Probing each table within that distance of the query's substring therefore finds every code within the radius.
    Substrings are about log2(number of codes) bits long, which gives about one code per bucket.
    """

    def __init__(self, codes: np.ndarray, bits: int):
        self._codes, self._tables = codes, []
        n_tables = -(-bits // max(len(codes).bit_length(), 4))
        for bit_positions in np.array_split(np.arange(bits), n_tables):
            shift = int(bit_positions[0])
            size = 1 << len(bit_positions)
            keys = (codes >> shift).astype(np.int64) & (size - 1)
            self._tables.append(
                (
                    shift,
                    _BucketTable(keys, size),
                    _BucketTable(np.bitwise_count(np.arange(size)), bits + 1),
                )
            )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of all codes within Hamming distance ``radius`` of ``code``, in ascending order."""
        is_candidate = np.zeros(len(self._codes), bool)
        for table_index, (shift, buckets, flip_masks) in enumerate(self._tables):
            # Summed over all tables, table_radius + 1 equals radius + 1, so a code that all miss is outside the radius.
            table_radius = (radius - table_index) // len(self._tables)
            key = (int(code) >> shift) & (buckets.size - 1)
            is_candidate[buckets.entries(key ^ flip_masks.up_to(table_radius))] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]


class _BucketTable:
    """An inverted index from each integer key below ``size`` to its positions in ``keys``."""

    def __init__(self, keys: np.ndarray, size: int):
        self.size = size
        self._order = keys.argsort(kind="stable")
        self._counts = np.bincount(keys, minlength=size)
        self._bounds = lengths_to_offsets(self._counts)

    def entries(self, keys: np.ndarray) -> np.ndarray:
        return self._order[concat_ranges(self._bounds[keys], self._counts[keys])]

    def up_to(self, max_key: int) -> np.ndarray:
        return self._order[: self._bounds[min(max_key + 1, self.size)]]
