"""Buffers and a priority queue of integer tuples that spill to task-local files when they exceed a memory limit.

Tuples are rows of two-dimensional int64 arrays and are processed in blocks. Spill files are anonymous, so they are
deleted when the task ends; a retried task starts over from its shuffle input.
"""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np

BLOCK_ROWS = 1 << 15
FAN_OUT = 32
MAX_SINGLE_KEY_BINS = 1024


def spill_to_memmap(blocks: Iterable[np.ndarray], dtype: np.dtype | type) -> np.ndarray:
    """Concatenate the blocks on disk and return them as a flat, read-only, memory-mapped array."""
    with tempfile.TemporaryFile() as file:
        for block in blocks:
            file.write(np.ascontiguousarray(block, dtype).ravel())
        file.flush()
        return (
            np.asarray(np.memmap(file, dtype, "r"))
            if file.tell()
            else np.zeros(0, dtype)
        )


class SpillFile(AbstractContextManager):
    """A file shared by several buffers, which all spill once over ``max_bytes`` were appended since the last spill."""

    def __init__(self, max_bytes: int):
        self.file = tempfile.TemporaryFile()
        self._memory = max_bytes
        self._held = 0
        self._holders = set()

    def __exit__(self, *_: object) -> None:
        self._holders.clear()
        self.file.close()

    def charge(self, buffer: SpillBuffer, n_bytes: int) -> None:
        self._holders.add(buffer)
        self._held += n_bytes
        if self._held > self._memory:
            for pending_buffer in self._holders:
                pending_buffer.spill()
            self._held, self._holders = 0, set()


class SpillBuffer:
    """A spillable sequence of tuples that supports appending at the end and consuming from either end."""

    def __init__(self, spill_file: SpillFile):
        self.size = 0
        self._scratch = spill_file
        self._on_disk = deque()
        self._in_memory = deque()

    def append(self, rows: np.ndarray) -> None:
        if len(rows):
            self.size += len(rows)
            self._in_memory.append(rows)
            self._scratch.charge(self, rows.nbytes)

    def take_first(self) -> np.ndarray:
        rows = (
            self._read(*self._on_disk.popleft())
            if self._on_disk
            else self._gather(oldest=True)
        )
        self.size -= len(rows)
        return rows

    def take_last(self) -> np.ndarray:
        rows = (
            self._gather(oldest=False)
            if self._in_memory
            else self._read(*self._on_disk.pop())
        )
        self.size -= len(rows)
        return rows

    def drain(self) -> Iterator[np.ndarray]:
        while self.size:
            yield self.take_first()

    def spill(self) -> None:
        file = self._scratch.file
        while self._in_memory:
            rows = self._gather(oldest=True)
            self._on_disk.append((file.seek(0, 2), rows.shape))
            file.write(np.ascontiguousarray(rows))

    def _gather(self, oldest: bool) -> np.ndarray:
        pop_block = self._in_memory.popleft if oldest else self._in_memory.pop
        blocks = []
        n_rows = 0
        while self._in_memory and n_rows < BLOCK_ROWS:
            blocks.append(pop_block())
            n_rows += len(blocks[-1])
        return _joined(blocks if oldest else blocks[::-1])

    def _read(self, offset: int, shape: tuple[int, int]) -> np.ndarray:
        rows = np.empty(shape, np.int64)
        self._scratch.file.seek(offset)
        self._scratch.file.readinto(rows)
        return rows


class DiskQueue(AbstractContextManager):
    """A radix heap of tuples whose first field is a key below ``key_limit``. Equal keys are popped in FIFO order.

    Each key range has a spill buffer. The lowest range is split until it holds one key or at most ``front_rows``
    tuples, and only this front of the queue is sorted. Pushed keys must not be below the smallest key last peeked at.
    """

    def __init__(self, key_limit: int, max_bytes: int, front_rows: int | None = None):
        self._scratch = SpillFile(max_bytes)
        self._front_rows = front_rows or BLOCK_ROWS
        self._edges = _split_key_range(
            0,
            max(key_limit, 1),
            MAX_SINGLE_KEY_BINS if key_limit <= MAX_SINGLE_KEY_BINS else FAN_OUT,
        )
        self._bins = [SpillBuffer(self._scratch) for _ in self._edges[1:]]
        self._front = np.zeros((0, 1), np.int64)
        self._arrivals, self._n_arrivals = [], 0

    def __exit__(self, *error: object) -> None:
        self._scratch.__exit__(*error)

    def push(self, rows: np.ndarray) -> None:
        in_front_range = rows[:, 0] < self._edges[0]
        if in_front_range.any():
            self._front = _sort_by_key(
                np.concatenate([self._front, rows.compress(in_front_range, axis=0)])
            )
            rows = rows.compress(~in_front_range, axis=0)
        if len(rows):
            self._arrivals.append(rows)
            self._n_arrivals += len(rows)
        if self._n_arrivals >= BLOCK_ROWS:
            self._file_arrivals()

    def peek(self) -> np.ndarray:
        """Return the next sorted block of tuples without removing it. The block is empty only if the queue is."""
        if not len(self._front):
            self._file_arrivals()
        while not len(self._front) and self._bins:
            self._advance()
        return self._front

    def pop(self, n_rows: int) -> np.ndarray:
        """Remove and return the first ``n_rows`` tuples of the block returned by ``peek``."""
        rows, self._front = self._front[:n_rows], self._front[n_rows:]
        return rows

    def holds(self, key: int) -> bool:
        """Return whether tuples remain for ``key``, the most recently popped key. Call before the next ``push``."""
        if len(self._front):
            return self._front[0, 0] == key
        return key >= self._edges[0] and self._bins[0].size > 0

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all tuples in key order, one block at a time."""
        while n_rows := len(self.peek()):
            yield self.pop(n_rows)

    def _advance(self) -> None:
        first_bin, (low, high) = self._bins[0], self._edges[:2]
        if first_bin.size <= self._front_rows:
            blocks, remaining_capacity = [], self._front_rows
            while self._bins and self._bins[0].size <= remaining_capacity:
                buffer, self._edges = self._bins.pop(0), self._edges[1:]
                remaining_capacity -= buffer.size
                blocks.extend(buffer.drain())
            if blocks:
                self._front = _sort_by_key(_joined(blocks))
        elif high - low == 1:
            self._front = first_bin.take_first()
        else:
            edges = _split_key_range(low, high, FAN_OUT)
            self._edges = np.concatenate([edges, self._edges[2:]])
            self._bins[:1] = [SpillBuffer(self._scratch) for _ in edges[1:]]
            for rows in first_bin.drain():
                self._distribute(rows)

    def _file_arrivals(self) -> None:
        if self._arrivals:
            self._distribute(_joined(self._arrivals))
            self._arrivals, self._n_arrivals = [], 0

    def _distribute(self, rows: np.ndarray) -> None:
        edges, keys = self._edges, rows[:, 0].copy()
        if (keys[1:] >= keys[:-1]).all():
            counts = np.diff(keys.searchsorted(edges))
        else:
            one_key_per_bin = edges[-1] - edges[0] == len(self._bins)
            bins = (
                keys - edges[0]
                if one_key_per_bin
                else edges[1:].searchsorted(keys, "right")
            )
            rows = rows.take(bins.astype(np.uint16).argsort(kind="stable"), axis=0)
            counts = np.bincount(bins)
        nonempty_bins, start = counts.nonzero()[0], 0
        for bin_index, end in zip(
            nonempty_bins.tolist(), counts[nonempty_bins].cumsum().tolist(), strict=True
        ):
            self._bins[bin_index].append(rows[start:end])
            start = end


def _split_key_range(low: int, high: int, max_bins: int) -> np.ndarray:
    return np.append(np.arange(low, high, -(-(high - low) // max_bins)), high)


def _joined(blocks: list[np.ndarray]) -> np.ndarray:
    return (
        np.concatenate(blocks) if len(blocks) > 1 else np.ascontiguousarray(blocks[0])
    )


def _sort_by_key(rows: np.ndarray) -> np.ndarray:
    keys = rows[:, 0] - rows[:, 0].min()
    return rows.take(
        keys.astype(np.min_scalar_type(keys.max())).argsort(kind="stable"), axis=0
    )
