"""Match many glob patterns at once with one Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern has a start state and one state per required character, and each state is a bit in an array of 64-bit
words. Consuming a character shifts each active bit left if the next state accepts that character, and keeps it set
where a star wildcard gives the state a self-loop:

    active = (active << 1) & enters[character] | active & stays[character]
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from orderwake.llm.batches import lengths_to_offsets

# Maximum number of state words simulated at once, across all texts in a block.
BLOCK_WORDS = 1 << 15

Intervals = list[tuple[int, int]]

_END = sys.maxunicode + 1
_ANYTHING: Intervals = [(0, _END)]
_NO_SLASH: Intervals = [(0, ord("/")), (ord("/") + 1, _END)]
_ELEMENT = re.compile(
    r"(?s)\*\*+|[*?]|\[(?P<negated>!?)(?P<members>[^\]]+)\]|\\?(?P<literal>.)"
)


def escape(text: str) -> str:
    """Escape glob metacharacters so the resulting pattern matches ``text`` literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """Compiled glob patterns, each matched against the entire text.

    ``**`` matches any text, ``*`` any text without a slash, ``?`` one non-slash character, and ``[a-z0]`` and
    ``[!a-z0]`` one character in or outside a character class. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        parsed = [list(_elements(pattern)) for pattern in patterns]
        edges = {
            edge
            for elements in parsed
            for _, intervals in elements
            for pair in intervals
            for edge in pair
        }
        # Code points between adjacent interval edges form an equivalence class for all patterns and share their masks.
        self._edges = np.array(sorted(edges | {0}))
        state_offsets = lengths_to_offsets(
            [1 + sum(not repeats for repeats, _ in elements) for elements in parsed]
        )
        self._accepting_states = state_offsets[1:] - 1
        n_words = state_offsets[-1] // 64 + 1
        self._enters, self._stays = np.zeros((2, len(self._edges), n_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, n_words), np.uint64)
        for state, elements in zip(state_offsets[:-1].tolist(), parsed, strict=True):
            _set_bit(self._initial, state)
            for repeats, intervals in elements:
                state += not repeats
                masks = self._stays if repeats else self._enters
                for interval in intervals:
                    _set_bit(masks[slice(*self._edges.searchsorted(interval))], state)
            _set_bit(self._accepting, state)

    @property
    def n_bytes(self) -> int:
        """Size of the transition masks in bytes."""
        return self._enters.nbytes + self._stays.nbytes

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first matching pattern for each text, or null if none matches."""
        strings = texts.to_pylist()
        bounds = lengths_to_offsets(list(map(len, strings)))
        char_classes = (
            self._edges.searchsorted(
                np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32), "right"
            )
            - 1
        )
        lengths = np.diff(bounds)
        pattern_indices = np.zeros(len(strings), np.int32)
        longest_first = np.argsort(-lengths)
        block_size = max(1, BLOCK_WORDS // len(self._initial))
        for start in range(0, len(strings), block_size):
            rows = longest_first[start : start + block_size]
            accepted = (
                self._run(char_classes, bounds[rows], lengths[rows]) & self._accepting
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_index]
            lowest_state = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            pattern_indices[rows] = np.where(
                bits != 0, self._accepting_states.searchsorted(lowest_state), -1
            )
        return pa.array(pattern_indices, mask=pattern_indices < 0)

    def _run(
        self, char_classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's final active states. Texts must be ordered longest first, so unfinished ones are a prefix."""
        states = np.tile(self._initial, (len(starts), 1))
        for step, n_unfinished in enumerate(
            (-lengths).searchsorted(-np.arange(lengths[0]))
        ):
            active = states[:n_unfinished]
            char_class = char_classes[starts[:n_unfinished] + step]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._stays.take(char_class, axis=0)
            active |= shifted & self._enters.take(char_class, axis=0)
        return states


def _set_bit(words: np.ndarray, state: int) -> None:
    words[..., state // 64] |= np.uint64(1 << state % 64)


def _elements(pattern: str) -> Iterator[tuple[bool, Intervals]]:
    """Parse a pattern, yielding whether each element repeats and the code point intervals it matches."""
    for element in _ELEMENT.finditer(pattern):
        if literal := element["literal"]:
            yield False, [(ord(literal), ord(literal) + 1)]
        elif members := element["members"]:
            intervals = [
                (ord(low), ord(high or low) + 1)
                for low, high in re.findall(r"(?s)(.)(?:-(.))?", members)
            ]
            yield False, _complement(intervals) if element["negated"] else intervals
        else:
            yield element[0] != "?", _ANYTHING if len(element[0]) > 1 else _NO_SLASH


def _complement(intervals: Intervals) -> Intervals:
    gaps, max_end = [], 0
    for low, high in sorted(intervals):
        gaps.append((max_end, low))
        max_end = max(max_end, high)
    return [*gaps, (max_end, _END)]
