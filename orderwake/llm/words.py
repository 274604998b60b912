"""Vectorised tokenisation, shingling and 64-bit hashing for batches of texts."""

from __future__ import annotations

import numpy as np

from orderwake.llm.batches import (
    lengths_to_offsets,
    changes,
    concat_ranges,
    count_true_per_row,
    offsets_to_row_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Spans must be non-empty."""
    n_blocks = (ends - starts + 7) >> 3
    positions = np.repeat(starts, n_blocks) + 8 * concat_ranges(
        np.zeros_like(starts), n_blocks
    )
    remaining = (np.repeat(ends, n_blocks) - positions).astype(np.uint64)
    blocks = sliding_uint64(data)[positions] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining * GOLDEN_GAMMA),
        lengths_to_offsets(n_blocks)[:-1],
    )


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in UTF-8 data, leaving all other bytes unchanged."""
    return data | ((data - ord("A") < 26).view(np.uint8) << 5)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 < 5)


class TokenSpans:
    """Byte spans of the tokens (maximal non-separator runs) in a batch of texts. Splits on whitespace by default."""

    def __init__(
        self,
        data: np.ndarray,
        text_bounds: np.ndarray,
        separators: np.ndarray | None = None,
    ):
        in_token = ~(is_space(data) if separators is None else separators)
        is_boundary = np.append(changes(in_token), True)
        is_boundary[text_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_token)
        self.ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)
        self.rows = offsets_to_row_indices(self.bounds)
        self.hashes = hash_spans(data, self.starts, self.ends)

    def windows(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` tokens starting at each token, truncated at the end of its text."""
        positions = np.arange(len(self.hashes)) + self.rows * width
        padded = np.zeros(len(self.hashes) + (len(self.counts) + 1) * width, np.uint64)
        padded[positions] = self.hashes
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[offset : offset + len(window_hashes)]
        return mix64(window_hashes[positions])


def shingle_sets(
    data: np.ndarray, text_bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes and their count per text.

    A shingle is ``width`` consecutive ASCII-lowercased words. A text with fewer words produces one shingle, and
    a text with no words produces none.
    """
    words = TokenSpans(ascii_lower(data), text_bounds)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = words.windows(width)[concat_ranges(words.bounds[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = changes(shingles) | changes(offsets_to_row_indices(offsets))
    return shingles[is_first_occurrence], count_true_per_row(
        is_first_occurrence, offsets
    )
