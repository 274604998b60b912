"""External-memory suffix and LCP array construction by induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it is larger than the next suffix and *S-type* if it is smaller. An S-type suffix preceded by an
L-type one is an *LMS* suffix, or *seed*. Given the sorted seeds, one ascending sweep of a priority queue sorts all
L-type suffixes, and one descending sweep sorts all S-type suffixes: each popped suffix induces the one that starts a
symbol earlier. Sweeping from unsorted seeds sorts and names the LMS substrings. The names form a reduced text of at
most half the length, whose suffixes are sorted recursively to get the order of the seeds.

Texts and queues are stored on disk. Each tuple caches its preceding symbols, so the text is read sequentially except to
refill that cache in a long induction chain. Tuples are popped in batches, each as large as possible without an induced
tuple sorting ahead of any tuple in the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderwake.llm.batches import changes
from orderwake.llm.disk_queue import (
    BLOCK_ROWS,
    DiskQueue,
    SpillFile,
    SpillBuffer,
    spill_to_memmap,
)

QUEUE_MEMORY = 16 << 20
INDUCTION_BATCH_ROWS = 2048
MAX_UNROLLED = 256

# Column indices of a suffix tuple. KEY is twice the first symbol's rank in sweep order, plus one for a sweep's initial
# tuples. MARK holds the suffix's equivalence class or its longest common prefix (LCP) length with its neighbour.
KEY, POSITION, BEFORE, MARK = range(4)


def sorted_suffixes(
    text: Iterable[np.ndarray], max_lcp: int, memory_bytes: int = QUEUE_MEMORY
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of suffix positions in descending suffix order, with each suffix's LCP with the previous one.

    ``text`` consists of blocks of bytes below 0xFF. LCP lengths are capped at ``max_lcp``. At most three queues hold
    tuples at a time, each using about ``memory_bytes`` of memory regardless of the text length.
    """
    level = _RecursionLevel(
        (block + 1 for block in text), 0xFF, memory_bytes, padding=max_lcp + 8
    )
    if level.length:
        lcp_marks = _LcpMarks(level.text, max_lcp)
        for rows in level.induce(
            lcp_marks.between_seeds(level.ordered_seeds(lcp_marks)), lcp_marks
        ):
            yield rows[:, POSITION] - 1, rows[:, MARK]


class _NoOpMarks:
    """Base strategy for computing the MARK field, used when only the suffix order is needed."""

    unrolls_runs = True

    def seed_fields(self, positions: np.ndarray) -> np.ndarray:
        """Return extra columns to attach to the seeds while they are sorted."""
        return np.zeros((len(positions), 0), np.int64)

    def hand_on(
        self, batch: np.ndarray, parents: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray | int:
        """Finalize the marks of ``batch`` in place and return the marks of the suffixes induced by ``parents``."""
        return 0

    def turn(self, l_suffixes: SpillBuffer) -> Iterator[np.ndarray]:
        """Yield the L-type suffixes in reverse order for the descending sweep."""
        while l_suffixes.size:
            yield l_suffixes.take_last()[::-1]


class _EquivalenceClassMarks(_NoOpMarks):
    """Assigns the same class id to suffixes that are equal up to their next LMS position."""

    def __init__(self) -> None:
        self._count, self._last = 0, None

    def hand_on(
        self, batch: np.ndarray, parents: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        is_new_class = changes(batch[:, KEY]) | changes(batch[:, MARK])
        is_new_class[0] = (batch[0, KEY], batch[0, MARK]) != self._last
        self._last = (batch[-1, KEY], batch[-1, MARK])
        # Unrolling a class that began in an earlier batch would misalign its runs and give them different class ids.
        self.unrolls_runs = is_new_class[0]
        batch[:, MARK] = class_ids = is_new_class.cumsum() + self._count
        self._count = class_ids[-1]
        return class_ids[parents]


class _LcpMarks(_NoOpMarks):
    """Marks each suffix with its LCP length, in bytes, with the previously popped suffix.

    The LCP of two suffixes induced consecutively into one bucket is one plus the minimum LCP between their parents.
    """

    unrolls_runs = False

    def __init__(self, text: np.ndarray, max_lcp: int):
        self._depth = max_lcp
        self._type = np.min_scalar_type(max_lcp + 1)
        self._heads = sliding_window_view(text, -(-max_lcp // 8) * 8)
        self._least_since_push = np.zeros(256, self._type)
        self._last = np.array([[-2, 0]])

    def seed_fields(self, positions: np.ndarray) -> np.ndarray:
        return self._heads[positions].view(np.int64)

    def between_seeds(self, seeds: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Compute the LCP of adjacent sorted seeds from their attached prefixes, then drop the prefix columns."""
        prev_prefix = np.zeros((1, self._heads.shape[1]), np.uint8)
        for rows in seeds:
            prefixes = np.concatenate([prev_prefix, rows[:, MARK + 1 :].view(np.uint8)])
            rows[:, MARK], prev_prefix = (
                self._shared(prefixes[:-1], prefixes[1:]),
                prefixes[-1:],
            )
            yield rows[:, : MARK + 1]

    def hand_on(
        self, batch: np.ndarray, parents: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        self._mark_first_of_each_key(batch)
        lcps = np.append(batch[:, MARK], self._depth).astype(self._type)
        order = symbols.astype(np.uint8).argsort(kind="stable")
        parents, symbols = parents[order], symbols[order]
        is_first = changes(symbols)
        is_last = np.roll(is_first, -1)
        range_min = np.roll(np.minimum.reduceat(lcps, parents + 1), 1)
        prefix_min = np.minimum.accumulate(lcps)
        suffix_min = np.minimum.accumulate(lcps[::-1])[::-1]
        range_min[is_first] = np.minimum(
            self._least_since_push[symbols[is_first]], prefix_min[parents[is_first]]
        )
        self._least_since_push = np.minimum(self._least_since_push, suffix_min[0])
        self._least_since_push[symbols[is_last]] = suffix_min[parents[is_last] + 1]
        induced_lcps = np.empty_like(range_min)
        induced_lcps[order] = np.minimum(range_min + 1, self._depth)
        return induced_lcps

    def turn(self, l_suffixes: SpillBuffer) -> Iterator[np.ndarray]:
        self._last, carry = np.array([[-2, 0]]), 0
        for rows in super().turn(l_suffixes):
            lcps = np.append(carry, rows[:, MARK])
            rows[:, MARK], carry = lcps[:-1], lcps[-1]
            yield rows

    def _mark_first_of_each_key(self, batch: np.ndarray) -> None:
        """Compute LCPs at key boundaries directly, as these few hundred tuples had no neighbour when pushed."""
        boundaries = np.flatnonzero(np.diff(batch[:, KEY], prepend=self._last[0, KEY]))
        if len(boundaries):
            neighbours = np.append(self._last[0, POSITION], batch[:, POSITION])[
                boundaries
            ]
            batch[boundaries, MARK] = self._shared(
                self._heads[neighbours], self._heads[batch[boundaries, POSITION]]
            )
        self._last = batch[-1:].copy()

    def _shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = np.ones((len(left), self._depth + 1), bool)
        np.not_equal(
            left[:, : self._depth], right[:, : self._depth], out=mismatches[:, :-1]
        )
        return mismatches.argmax(axis=1)


class _RecursionLevel:
    """One level of the recursive sort: a 1-indexed text of symbols from 1 to ``max_symbol``, zero-padded on both sides."""

    def __init__(
        self,
        symbols: Iterable[np.ndarray],
        max_symbol: int,
        memory_bytes: int,
        padding: int = 1,
    ):
        self.text = spill_to_memmap(
            chain([np.zeros(1)], symbols, [np.zeros(padding)]),
            np.min_scalar_type(max_symbol),
        )
        self.length = len(self.text) - 1 - padding
        self._top = max_symbol
        self._bits = max(max_symbol, 1).bit_length()
        self._memory = memory_bytes

    def induce(
        self, seeds: Iterable[np.ndarray], marks: _NoOpMarks, only_small: bool = False
    ) -> Iterator[np.ndarray]:
        """Run the ascending and descending sweeps from the seeds, and yield all suffix tuples in descending order.

        Set ``only_small`` when only S-type suffixes are needed, to skip L-type suffixes that induce none.
        """
        key_limit = 2 * self._top + 2
        with DiskQueue(key_limit, self._memory, INDUCTION_BATCH_ROWS) as desc_queue:
            with SpillFile(self._memory) as spill_file, DiskQueue(
                key_limit, self._memory, INDUCTION_BATCH_ROWS
            ) as asc_queue:
                l_suffixes = SpillBuffer(spill_file)
                asc_queue.push(self._tuples(np.array([self.length]), is_seed=False))
                for rows in seeds:
                    asc_queue.push(rows)
                for rows in self._sweep(asc_queue, marks, descending=False):
                    keep_mask = rows[:, KEY] & 1 == 0
                    if only_small:
                        keep_mask &= 2 * self._symbol_before(rows) < rows[:, KEY]
                    l_suffixes.append(rows.compress(keep_mask, axis=0))
                for rows in marks.turn(l_suffixes):
                    rows[:, KEY] = key_limit - 1 - rows[:, KEY]
                    desc_queue.push(rows)
            yield from self._sweep(desc_queue, marks, descending=True)

    def ordered_seeds(self, marks: _NoOpMarks) -> Iterator[np.ndarray]:
        """Yield the seed tuples in ascending order of their full suffixes."""
        ranks, offset = self._rank_seeds(), 0
        with DiskQueue(len(ranks) + 1, self._memory) as by_rank:
            for rows in self._seeds():
                block_ranks, offset = ranks[offset : offset + len(rows)].astype(
                    np.int64
                ), offset + len(rows)
                by_rank.push(
                    np.column_stack(
                        [block_ranks, rows, marks.seed_fields(rows[:, POSITION])]
                    )
                )
            for rows in by_rank.drain():
                yield rows[:, 1:]

    def _rank_seeds(self) -> np.ndarray:
        """Return the 1-based rank of each seed, in text order."""
        n_names, last_class = 0, -1
        with DiskQueue(self.length + 1, self._memory) as by_position:
            for rows in self.induce(
                self._seeds(), _EquivalenceClassMarks(), only_small=True
            ):
                follows_l_type = (
                    2 * (self._top - self._symbol_before(rows)) < rows[:, KEY]
                )
                rows = rows.compress(follows_l_type & (rows[:, KEY] & 1 == 0), axis=0)
                if len(rows):
                    names = (
                        n_names
                        + (np.diff(rows[:, MARK], prepend=last_class) != 0).cumsum()
                    )
                    n_names, last_class = int(names[-1]), rows[-1, MARK]
                    by_position.push(np.column_stack([rows[:, POSITION], names]))
            reduced = _RecursionLevel(
                (n_names + 1 - rows[:, 1] for rows in by_position.drain()),
                n_names,
                self._memory,
            )
        return (
            reduced.text[1:-1]
            if n_names == reduced.length
            else reduced._rank_suffixes()
        )

    def _rank_suffixes(self) -> np.ndarray:
        rank = self.length
        with DiskQueue(self.length + 1, self._memory) as by_position:
            for rows in self.induce(self.ordered_seeds(_NoOpMarks()), _NoOpMarks()):
                by_position.push(
                    np.column_stack([rows[:, POSITION], rank - np.arange(len(rows))])
                )
                rank -= len(rows)
            return spill_to_memmap(
                (rows[:, 1] for rows in by_position.drain()),
                np.min_scalar_type(self.length),
            )

    def _sweep(
        self, queue: DiskQueue, marks: _NoOpMarks, descending: bool
    ) -> Iterator[np.ndarray]:
        buffered, n_buffered_rows = [], 0
        while len(front := queue.peek()):
            keys = front[:, KEY]
            symbols = self._symbol_before(front)
            next_keys = 2 * (self._top - symbols if descending else symbols)
            parents = ((next_keys >= keys) & (symbols > 0)).nonzero()[0]
            batch_size = (
                keys.searchsorted(next_keys[parents].min(), "right")
                if len(parents)
                else len(front)
            )
            batch = queue.pop(batch_size)
            parents = parents[: parents.searchsorted(batch_size)]
            induced = batch.take(parents, axis=0)
            induced[:, KEY] = next_keys[parents]
            induced[:, POSITION] -= 1
            induced[:, BEFORE] >>= self._bits
            induced[:, MARK] = marks.hand_on(batch, parents, symbols[parents])
            if len(to_refill := (induced[:, BEFORE] == 0).nonzero()[0]):
                induced[to_refill, BEFORE] = self._symbols_before(
                    induced[to_refill, POSITION]
                )
            last_key = batch[-1, KEY]
            if (
                marks.unrolls_runs
                and (in_run := induced[:, KEY] == last_key).any()
                and not queue.holds(last_key)
            ):
                induced = np.concatenate(
                    [induced[~in_run], self._unrolled(induced[in_run])]
                )
            queue.push(induced)
            buffered.append(batch)
            if (n_buffered_rows := n_buffered_rows + batch_size) >= BLOCK_ROWS or len(
                buffered
            ) >= 64:
                yield np.concatenate(buffered)
                buffered, n_buffered_rows = [], 0
        if buffered:
            yield np.concatenate(buffered)

    def _unrolled(self, runs: np.ndarray) -> np.ndarray:
        """Return a key's last tuples followed by those they would induce under that key over many small batches.

        Periodic text produces long runs of one name. Only the leftmost tuple of each run keeps its preceding symbols,
        so the others induce nothing. Adjacent tuples get equal marks if they are at the same offset in runs of one class.
        """
        offsets = np.arange(min(MAX_UNROLLED, 1 + BLOCK_ROWS // len(runs)))
        symbols = self.text.take(runs[:, POSITION] - offsets[:, None], mode="clip")
        in_run = np.logical_and.accumulate(symbols == symbols[0])
        offsets, run_indices = in_run.nonzero()
        rows = runs.take(run_indices, axis=0)
        is_leftmost = offsets == in_run.sum(axis=0)[run_indices] - 1
        rows[:, POSITION] -= offsets
        rows[:, MARK] = np.where(
            offsets,
            -(changes(offsets) | changes(rows[:, MARK])).cumsum(),
            rows[:, MARK],
        )
        rows[:, BEFORE] = 0
        rows[is_leftmost, BEFORE] = self._symbols_before(rows[is_leftmost, POSITION])
        return rows

    def _seeds(self) -> Iterator[np.ndarray]:
        """Yield seed tuples in text order. Each starts a run of one symbol that is smaller than both adjacent symbols."""
        run_starts = np.zeros(0, np.int64)
        is_descent = np.zeros(0, bool)
        for start in range(1, self.length, 2 * BLOCK_ROWS):
            diffs = np.diff(
                self.text[start : min(start + 2 * BLOCK_ROWS, self.length) + 1].astype(
                    np.int64
                )
            )
            boundaries = diffs.nonzero()[0]
            run_starts = np.append(run_starts[-1:], boundaries + start + 1)
            is_descent = np.append(is_descent[-1:], diffs[boundaries] < 0)
            yield self._tuples(
                run_starts[:-1][is_descent[:-1] & ~is_descent[1:]], is_seed=True
            )

    def _tuples(self, positions: np.ndarray, is_seed: bool) -> np.ndarray:
        keys = 2 * self.text[positions].astype(np.int64) + is_seed
        marks = np.zeros_like(positions)
        return np.column_stack(
            [keys, positions, self._symbols_before(positions), marks]
        )

    def _symbols_before(self, positions: np.ndarray) -> np.ndarray:
        """Bit-pack as many preceding symbols as fit in one field (at most 8), with the nearest in the lowest bits."""
        packed = np.zeros_like(positions)
        for distance in range(min(63 // self._bits, 8), 0, -1):
            packed <<= self._bits
            packed |= self.text.take(positions - distance, mode="clip").astype(np.int64)
        return packed

    def _symbol_before(self, rows: np.ndarray) -> np.ndarray:
        return rows[:, BEFORE] & ((1 << self._bits) - 1)
