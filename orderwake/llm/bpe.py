"""Byte-level BPE tokenization over Arrow batches, using the tokenizers library.

The library operates on characters, so each byte is mapped to a distinct printable character. Decoding looks up the
tokens and inverts that mapping. Token boundaries may fall inside a multi-byte character.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, transform
from tokenizers import Tokenizer, models, pre_tokenizers

from orderwake.llm import batches
from orderwake.llm.batches import (
    Kernel,
    blobs,
    lengths_to_offsets,
    buffers,
    is_char_start,
    lists,
    map_texts,
)

# Bytes that map to their own code point. The rest are assigned code points from 256 upwards, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of all whitespace and control characters.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

MAX_CACHE_BYTES = 48 << 20
CACHE_ENTRY_BYTES = 128
SEGMENT_BYTES = 1024

_TO_CHARACTER = {
    byte: 256 + n for n, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}
_TO_BYTE = {character: byte for byte, character in _TO_CHARACTER.items()}
_MAY_BE_SPACE = np.isin(np.arange(256), WHITESPACE_LEAD_BYTES)
_ID = np.dtype("<u4")


class ByteBpe:
    """Byte-level BPE with the standard pre-tokenization into contractions, letters, numbers, symbols and whitespace.

    ``path`` is a ``.tiktoken`` ranks file or a tokenizers ``.json`` file. It is read on the driver and shipped with
    the tasks. The methods return column expressions, so they preserve all rows and other columns. Special tokens are
    never emitted: their literal forms are encoded as ordinary text.

    Token ids are an integer array or, if ``packed``, a single binary value of little-endian uint32s, the format that
    training programs read. Decoding accepts either form.
    """

    def __init__(self, path: str | Path):
        path = Path(path)
        model = (
            _model_from_json(path)
            if path.suffix == ".json"
            else _model_from_ranks(path)
        )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._definition = tokenizer.to_str()
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in tokenizer.get_vocab().items()
        }
        if not {bytes([byte]) for byte in range(256)} <= {*id_to_bytes.values()}:
            raise ValueError(f"{path.name} has no token for some byte")
        self._tokens = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.large_binary()
        )

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode the full text as token ids. Null or empty text yields no ids."""
        tokenizer_json = self._definition
        tokens = self._tokens

        def make_kernel() -> Kernel:
            encoder = _CachingEncoder(tokenizer_json, tokens)
            return (
                (lambda texts: blobs(*encoder.ids(texts)))
                if packed
                else encoder.id_lists
            )

        return map_texts(text, make_kernel, "binary" if packed else "array<int>")

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in one Python worker instead of two. Return a struct of ``ids`` and ``decoded`` bytes."""
        tokenizer_json = self._definition
        tokens = self._tokens

        def make_kernel() -> Kernel:
            encoder = _CachingEncoder(tokenizer_json, tokens)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids, bounds = encoder.ids(texts)
                decoded = _join_token_bytes(*_lookup_token_bytes(tokens, ids), bounds)
                return batches.make_struct_array(
                    ids=(blobs if packed else lists)(ids.view("<i4"), bounds),
                    decoded=decoded,
                )

            return encode_and_decode

        return map_texts(
            text,
            make_kernel,
            f"ids {'binary' if packed else 'array<int>'}, decoded binary",
        )

    def encode_with_offsets(self, text: Column | str) -> Column:
        """Encode the full text, returning each token's ``id`` and code point offsets ``start`` and ``end`` (exclusive).

        If a character is split across tokens, each of their spans includes it.
        """
        tokenizer_json = self._definition
        tokens = self._tokens
        result_type = "array<struct<id: int, start: int, end: int>>"
        return map_texts(
            text, lambda: _CachingEncoder(tokenizer_json, tokens).located, result_type
        )

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode ids to their exact bytes. Null input yields no bytes; a null or out-of-vocabulary id fails the job."""
        return _map_ids(ids, self._tokens, _join_token_bytes, "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text. Incomplete characters, such as those at a window boundary, become U+FFFD."""
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def decode_each(self, ids: Column | str) -> Column:
        """Decode ids to one string per token. A split character is assigned to the token that completes it."""
        pieces = _map_ids(ids, self._tokens, _align_to_char_boundaries, "array<binary>")
        return transform(pieces, lambda piece: make_valid_utf8(piece.cast("string")))


def to_characters(token: bytes) -> str:
    """Convert a token's bytes to the string representation used by the tokenizers library."""
    return token.decode("latin-1").translate(_TO_CHARACTER)


def to_bytes(token: str) -> bytes:
    """Convert a token string back to bytes; the inverse of ``to_characters``."""
    return token.translate(_TO_BYTE).encode("latin-1")


class _CachingEncoder:
    """Encoder that caches token ids per distinct word, since most words in a batch have been seen before.

    A *word* starts at the beginning of a text, or at a space that is not followed by more whitespace. The
    pre-tokenizer always splits at such a space, and handles the preceding text as if the input ended there.
    """

    def __init__(self, tokenizer_json: str, tokens: pa.Array):
        # Spark allocates one core per task, but the library would start one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._lengths = np.diff(buffers(tokens)[1])
        self._cache, self._cache_bytes = {}, 0

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, bounds = buffers(texts)
        word_starts = _word_start_mask(data)
        word_starts[bounds] = True
        word_starts = np.flatnonzero(word_starts)
        words = blobs(data, word_starts).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._cache_bytes > MAX_CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        if cache_misses := [word for word in distinct_words if word not in self._cache]:
            self._learn(cache_misses)
        encoded = pa.array(map(self._cache.get, distinct_words), pa.large_binary())
        ids, word_bounds = buffers(encoded.take(words.indices), _ID)
        return ids, word_bounds[word_starts.searchsorted(bounds)]

    def id_lists(self, texts: pa.Array) -> pa.Array:
        ids, bounds = self.ids(texts)
        return lists(ids.astype(np.int32), bounds)

    def located(self, texts: pa.Array) -> pa.Array:
        (ids, bounds), (data, text_bounds) = self.ids(texts), buffers(texts)
        token_bounds = lengths_to_offsets(self._lengths[ids])
        char_offsets = lengths_to_offsets(is_char_start(data)).astype(np.int32)
        text_starts = np.repeat(char_offsets[text_bounds[:-1]], np.diff(bounds))
        starts = char_offsets[token_bounds[:-1] + 1] - 1 - text_starts
        ends = char_offsets[token_bounds[1:]] - text_starts
        return lists(
            batches.make_struct_array(id=ids.astype(np.int32), start=starts, end=ends),
            bounds,
        )

    def _learn(self, words: list[bytes]) -> None:
        """Encode words in concatenated segments, which is much faster than one by one, and cache the ids per word."""
        data, bounds = buffers(pa.array(words, pa.binary()))
        must_split = ~_word_start_mask(data)[bounds] | np.append(
            np.diff(bounds) == 1, True
        )
        segments = blobs(
            data, bounds[must_split | batches.changes(bounds // SEGMENT_BYTES)]
        ).cast(pa.string())
        encoded = self._tokenizer.encode_batch_fast(
            segments.to_pylist(), add_special_tokens=False
        )
        ids = np.concatenate([np.array(encoding.ids, _ID) for encoding in encoded])
        ids_per_word = blobs(
            ids, lengths_to_offsets(self._lengths[ids]).searchsorted(bounds)
        )
        self._cache.update(
            zip(words, ids_per_word.to_numpy(zero_copy_only=False), strict=True)
        )
        self._cache_bytes += data.nbytes + ids.nbytes + CACHE_ENTRY_BYTES * len(words)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking each space whose next byte cannot start whitespace."""
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    starts[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    return starts


def _map_ids(
    ids: Column | str,
    tokens: pa.Array,
    build_result: Callable[..., pa.Array],
    result_type: str,
) -> Column:
    """Look up token ids, then call ``build_result(bytes, byte offsets of tokens, token offsets of rows)``."""

    def decode_batches(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in id_batches:
            flat_ids, bounds = (
                batches.flatten_list_array(batch)
                if pa.types.is_list(batch.type)
                else buffers(batch, _ID)
            )
            for row_slice in batches.iter_row_slices(bounds, batches.SLICE_BYTES):
                offsets = bounds[row_slice.start : row_slice.stop + 1]
                yield build_result(
                    *_lookup_token_bytes(tokens, flat_ids[offsets[0] : offsets[-1]]),
                    offsets - offsets[0],
                )

    return arrow_udf(decode_batches, result_type)(ids)


def _lookup_token_bytes(
    tokens: pa.Array, ids: np.ndarray | pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    token_bytes = tokens.take(ids)
    if token_bytes.null_count:
        raise ValueError("an id is not in the vocabulary")
    return buffers(token_bytes)


def _join_token_bytes(
    data: np.ndarray, cuts: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    return blobs(data, cuts[bounds])


def _align_to_char_boundaries(
    data: np.ndarray, cuts: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    starts = np.append(is_char_start(data), True)
    starts[cuts[bounds]] = True
    starts = np.flatnonzero(starts)
    return lists(blobs(data, starts[starts.searchsorted(cuts, "right") - 1]), bounds)


def _model_from_ranks(path: Path) -> models.BPE:
    """Build a BPE model from ranks. Two tokens can merge if they concatenate to a third, whose rank is the priority."""
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {
        to_characters(base64.b64decode(token)): int(rank)
        for token, rank in filter(None, entries)
    }
    pairs = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in pairs if left in ranks and right in ranks
    ]
    return models.BPE(ranks, merges, ignore_merges=True)


def _model_from_json(path: Path) -> models.Model:
    tokenizer_json = path.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(f"{path.name} is no plain byte-level BPE tokenizer")
    return Tokenizer.from_str(tokenizer_json).model
