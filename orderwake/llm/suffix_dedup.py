"""Exact substring deduplication: remove passages found in earlier documents, using external-memory suffix arrays.

A suffix array only finds duplicates within its own shard, so text is partitioned by content. Each window of
``min_bytes`` has an *anchor* (a minimizer), its substring with the smallest hash, and equal windows have equal anchors.
A global aggregation assigns every occurrence of an anchor the same *route*, a partition key derived from one of its
locations. Adjacent windows usually get the same route and are shuffled together as a *passage*; windows whose anchor
occurs in no other document are not sent to any shard.

Each shard then sorts the suffixes of its passages. Equal windows end up adjacent, with a common prefix of
``min_bytes``, and all but those in the earliest document are removed.

Two steps limit the skew caused by frequent text. Identical passages are deduplicated before sorting, after which
routes with a single document can be skipped. Routes that are still too large are rerouted with whole windows as
anchors, which trims the surrounding context that kept their passages from being identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from orderwake.llm import batches
from orderwake.llm.batches import (
    blobs,
    lengths_to_offsets,
    buffers,
    changes,
    concat_ranges,
    iter_batch_slices,
    sanitize_text,
)
from orderwake.llm.census import (
    compute_num_groups,
    group_round_robin,
    aggregate_by_hash,
)
from orderwake.llm.disk_queue import DiskQueue, SpillFile, SpillBuffer, spill_to_memmap
from orderwake.llm.frames import (
    broadcast_if_small,
    pack_columns,
    stored,
    stored_meanwhile,
    unpack_columns,
    with_group_aggregate,
)
from orderwake.llm.induced_sort import QUEUE_MEMORY, sorted_suffixes
from orderwake.llm.words import GOLDEN_GAMMA, sliding_uint64, mix64

SHARD_BYTES = 2 << 20
SEGMENT_BYTES = 512
HEAVY_ROUTE_BYTES = 3 * SEGMENT_BYTES
MAX_PASSAGE_WINDOWS = 1024
# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFE

# ``variant`` is a hash of the text, used to distinguish rows with the same id.
PASSAGE_SCHEMA = "doc_id long, variant long, start long, route long, text binary"
SPAN_SCHEMA = "doc_id long, variant long, start long, end long"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    queue_memory: int = QUEUE_MEMORY,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Returns every row with two columns added or replaced: ``removed``, the maximal ranges of removed UTF-8 bytes
    (``start`` and exclusive ``end``), and ``kept``, the remaining bytes. A range may split a multi-byte character.
    Matches are computed on the original input and never span documents. ``shard_bytes`` and ``queue_memory`` do not
    affect the result, and task memory depends only on the latter.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, even if identical.
    Rows with a null id keep all their text and cause no removals from other rows.
    """
    spans = find_repeated_spans(docs, min_bytes, shard_bytes, queue_memory)
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    doc_spans = spans.groupBy("doc_id", "variant").agg(sorted_spans.alias("spans"))
    keyed_df = pack_columns(
        docs,
        col("doc_id").cast("long"),
        xxhash64(sanitize_text("text")).alias("variant"),
    )
    remove_udf = arrow_udf(
        _remove_spans, "removed array<struct<start: long, end: long>>, kept binary"
    )
    result = keyed_df.join(doc_spans, ["doc_id", "variant"], "left").withColumn(
        "cut", remove_udf(sanitize_text("row.text"), "spans")
    )
    return unpack_columns(result, removed=col("cut.removed"), kept=col("cut.kept"))


def find_repeated_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int, queue_memory: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover all text duplicated from an earlier document."""
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more")
    text = sanitize_text("text")
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64(text).alias("variant"),
        lit(0).cast("long").alias("start"),
        text.cast("binary").alias("text"),
    )
    coarse_router = _Router(min_bytes, anchor=min_bytes // 2, stretch=SEGMENT_BYTES)
    fine_router = _Router(min_bytes, anchor=min_bytes, stretch=SEGMENT_BYTES // 4)
    passages, dup_spans = _deduplicate_passages(_extract_passages(texts, coarse_router))

    is_skewed = F.sum(octet_length("text")) > HEAVY_ROUTE_BYTES
    is_single_doc = F.min("doc_id") == F.max("doc_id")
    routes = passages.groupBy("route").agg(
        is_skewed.alias("heavy"), is_single_doc.alias("alone")
    )
    excluded_routes = broadcast_if_small(
        stored(routes.where(col("heavy") | col("alone")), "withdrawn-routes")
    )
    skewed_passages = passages.join(
        excluded_routes.where(~col("alone")), "route", "semi"
    ).select(*texts.columns)
    rerouted_passages, rerouted_dup_spans = _deduplicate_passages(
        _extract_passages(skewed_passages, fine_router)
    )

    passages = passages.join(excluded_routes, "route", "anti").unionByName(
        rerouted_passages
    )
    n_shards = compute_num_groups(
        passages, passages.agg(F.sum(octet_length("text"))).first()[0] or 0, shard_bytes
    )
    sharded_df = passages.withColumn(
        "shard", pmod(xxhash64("route"), lit(n_shards)).cast("int")
    )

    def search(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search_shard(shard, min_bytes, queue_memory)

    return (
        group_round_robin(sharded_df, "shard", n_shards)
        .applyInArrow(search, SPAN_SCHEMA)
        .unionByName(dup_spans)
        .unionByName(rerouted_dup_spans)
    )


def search_shard(
    shard: Iterable[pa.RecordBatch], min_bytes: int, memory: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans in a shard that also occur in an earlier document's passage. The shard is kept on disk."""
    with SpillFile(memory) as spill_file:
        passage_index, total_bytes = SpillBuffer(spill_file), 0

        def concat_passages() -> Iterator[np.ndarray]:
            nonlocal total_bytes
            for batch in shard:
                data, batch_offsets = buffers(batch["text"])
                offsets = total_bytes + batch_offsets + np.arange(len(batch_offsets))
                fields = [
                    batch[name].to_numpy() for name in ("doc_id", "variant", "start")
                ]
                passage_index.append(
                    np.column_stack([offsets[:-1], offsets[1:] - 1, *fields])
                )
                total_bytes = int(offsets[-1])
                yield np.insert(data, batch_offsets[1:], SEPARATOR)

        repeats = _group_equal_windows(
            sorted_suffixes(concat_passages(), min_bytes, memory), min_bytes, spill_file
        )
        metadata = spill_to_memmap(passage_index.drain(), np.int64).reshape(-1, 5)
        offsets = spill_to_memmap(
            np.array_split(metadata[:, 0], 1 + metadata.nbytes // memory), np.int64
        )
        _, end_offsets, doc_ids, variants, starts = metadata.T

        def locate_passages(positions: np.ndarray) -> np.ndarray:
            return offsets.searchsorted(positions, "right") - 1

        def iter_complete_windows() -> Iterator[np.ndarray]:
            for rows in repeats.drain():
                passage_ids = locate_passages(rows[:, 1])
                yield np.column_stack([rows, doc_ids[passage_ids]])[
                    rows[:, 1] + min_bytes <= end_offsets[passage_ids]
                ]

        with DiskQueue(total_bytes, memory) as position_queue:
            for positions in _find_duplicate_windows(
                iter_complete_windows(), spill_file
            ):
                position_queue.push(positions[:, None])
            for rows in position_queue.drain():
                is_start = changes(rows[:, 0] - np.arange(len(rows)))
                passage_ids = locate_passages(rows[is_start, 0])
                shift = starts[passage_ids] - offsets[passage_ids]
                span = {
                    "start": rows[is_start, 0] + shift,
                    "end": rows[np.roll(is_start, -1), 0] + shift + min_bytes,
                }
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[passage_ids],
                        "variant": variants[passage_ids],
                        **span,
                    }
                )


def _group_equal_windows(
    suffixes: Iterable[tuple[np.ndarray, np.ndarray]],
    min_bytes: int,
    spill_file: SpillFile,
) -> SpillBuffer:
    """Return (group, position) rows, in group order, for suffixes sharing a ``min_bytes`` prefix with a neighbour."""
    repeats = SpillBuffer(spill_file)
    prev_row = np.zeros((1, 2), np.int64)
    prev_emitted = False
    for positions, lcp_lengths in suffixes:
        matches_prev = lcp_lengths >= min_bytes
        rows = np.concatenate(
            [
                prev_row,
                np.column_stack([prev_row[0, 0] + np.cumsum(~matches_prev), positions]),
            ]
        )
        should_emit = np.append(False, matches_prev) | np.append(matches_prev, False)
        should_emit[0] &= not prev_emitted
        repeats.append(rows[should_emit])
        prev_row = rows[-1:]
        prev_emitted = matches_prev[-1]
    return repeats


def _find_duplicate_windows(
    windows: Iterable[np.ndarray], spill_file: SpillFile
) -> Iterator[np.ndarray]:
    """Given (group, position, doc_id) rows, yield the positions whose doc_id is not the smallest in their group.

    A group may span any number of blocks, so its minimum is propagated in a forward pass and then a backward pass.
    """
    buffer = SpillBuffer(spill_file)
    boundary_row = np.full(4, -1)
    for rows in filter(len, windows):
        starts = np.flatnonzero(changes(rows[:, 0]))
        min_doc_ids = np.minimum.reduceat(rows[:, 2], starts)
        if rows[0, 0] == boundary_row[0]:
            min_doc_ids[0] = min(min_doc_ids[0], boundary_row[3])
        rows = np.column_stack(
            [rows, np.repeat(min_doc_ids, np.diff(starts, append=len(rows)))]
        )
        buffer.append(rows)
        boundary_row = rows[-1]
    while buffer.size:
        rows = buffer.take_last()
        rows[rows[:, 0] == boundary_row[0], 3] = boundary_row[3]
        boundary_row = rows[0]
        yield rows[rows[:, 2] > rows[:, 3], 1]


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the passages with no exact duplicate in an earlier document, and the spans of those that have one."""
    derived_columns = {
        "digest": unhex(sha2("text", 256)),
        "end": col("start") + octet_length("text"),
    }
    text = when(col("doc_id") == col("first_id"), col("text")).alias("text")
    with stored_meanwhile(
        passages.withColumns(derived_columns), "passages"
    ) as hashed_df:
        with_first_id = with_group_aggregate(
            hashed_df, "digest", "first_id", F.min, "doc_id", salt_by="doc_id"
        )
        deduped_df = stored(
            with_first_id.select("doc_id", "variant", "start", "end", "route", text),
            "folded-passages",
        )
    is_duplicate = col("text").isNull()
    return deduped_df.where(~is_duplicate).drop("end"), deduped_df.where(
        is_duplicate
    ).drop("route", "text")


@dataclass(frozen=True)
class _Router:
    """Routes windows by their ``anchor``-byte minimizers. Route keys derive from text segments of ``stretch`` bytes."""

    window: int
    anchor: int
    stretch: int

    def report(self, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor and its smallest route key, with the low bit set if it occurs in multiple texts."""
        rows, starts, _, anchors = self._runs(chunk)
        seeds = chunk["doc_id"].to_numpy().view(np.uint64) * GOLDEN_GAMMA + chunk[
            "start"
        ].to_numpy().view(np.uint64)
        route_keys = ((mix64(seeds) >> 37).astype(np.int64)[rows] << 5) | (
            (starts // self.stretch % 16) << 1
        )
        order = anchors.argsort()
        group_starts = np.flatnonzero(changes(anchors[order]))
        is_shared = np.minimum.reduceat(
            rows[order], group_starts
        ) < np.maximum.reduceat(rows[order], group_starts)
        return (
            anchors[order[group_starts]],
            np.minimum.reduceat(route_keys[order], group_starts) | is_shared,
        )

    def conclude(self, chunk: pa.Table, anchor_routes: np.ndarray) -> pa.Table:
        """Build a chunk's passages from consecutive windows with the same route, split to a bounded length."""
        rows, starts, ends, anchors = self._runs(chunk)
        routes = anchor_routes[np.unique(anchors, return_inverse=True)[1]].astype(
            np.int64
        )
        is_start = changes(routes) | changes(rows)
        first_runs = np.flatnonzero(is_start & (routes > 0))
        last_runs = np.flatnonzero(np.roll(is_start, -1) & (routes > 0))
        n_splits = -(-(ends[last_runs] - starts[first_runs]) // MAX_PASSAGE_WINDOWS)
        first_runs = np.repeat(first_runs, n_splits)
        last_runs = np.repeat(last_runs, n_splits)
        starts = starts[first_runs] + MAX_PASSAGE_WINDOWS * concat_ranges(
            np.zeros_like(n_splits), n_splits
        )
        lengths = (
            np.minimum(ends[last_runs] - starts, MAX_PASSAGE_WINDOWS) + self.window - 1
        )
        (data, offsets), rows = (
            buffers(chunk["text"].combine_chunks()),
            rows[first_runs],
        )
        byte_ranges = zip(
            (offsets[rows] + starts).tolist(), lengths.tolist(), strict=True
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "variant": chunk["variant"].take(rows),
                "start": chunk["start"].to_numpy()[rows] + starts,
                "route": routes[first_runs],
                "text": pa.array(
                    [data[pos : pos + length].tobytes() for pos, length in byte_ranges],
                    pa.binary(),
                ),
            }
        )

    def _runs(self, chunk: pa.Table) -> list[np.ndarray]:
        """Return the row, start, end and anchor of each run of consecutive windows with the same anchor."""
        texts = chunk["text"].combine_chunks()
        results = []
        for row_slice in iter_batch_slices(texts):
            data, offsets = buffers(texts[row_slice])
            anchors = self._anchors(data)
            limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
            is_boundary = np.append(changes(anchors), True)
            is_boundary[offsets] = is_boundary[limits] = True
            boundaries = np.flatnonzero(is_boundary)
            rows = batches.offsets_to_row_indices(boundaries.searchsorted(offsets))
            runs = np.flatnonzero(boundaries[:-1] < limits[rows])
            rows, starts = rows[runs], boundaries[runs]
            row_offsets = offsets[rows]
            results.append(
                (
                    rows + row_slice.start,
                    starts - row_offsets,
                    boundaries[runs + 1] - row_offsets,
                    mix64(anchors[starts]),
                )
            )
        return [np.concatenate(field) for field in zip(*results, strict=True)]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer of the window at each position: the smallest hash of its anchor-length substrings."""
        words = (
            sliding_uint64(np.append(data, np.zeros(self.window, np.uint8)))
            * GOLDEN_GAMMA
        )
        words ^= words >> 29
        n_candidates = self.window - self.anchor + 1
        hashes = np.zeros(len(data) + n_candidates - 1, np.uint64)
        for offset in [*range(0, self.anchor - 8, 8), self.anchor - 8]:
            hashes += words[offset : offset + len(hashes)]
            hashes *= GOLDEN_GAMMA
        n_covered = 1
        while step := min(n_covered, n_candidates - n_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        return hashes


def _extract_passages(texts: DataFrame, router: _Router) -> DataFrame:
    return aggregate_by_hash(
        texts, router.report, _choose_route, router.conclude, PASSAGE_SCHEMA
    )


def _choose_route(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the smallest route key reported for each anchor, or 0 if the anchor occurs in only one text."""
    is_shared = (np.diff(starts, append=len(names)) > 1) | (names[starts] & 1 == 1)
    return (np.minimum.reduceat(names, starts) | 1) * is_shared


def _remove_spans(inputs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Merge each text's sorted spans where they overlap or are adjacent, and concatenate the remaining bytes."""
    for texts, all_spans in inputs:
        for row_slice in iter_batch_slices(texts):
            (data, offsets), (spans, span_offsets) = buffers(
                texts[row_slice]
            ), batches.flatten_list_array(all_spans[row_slice])
            rows = batches.offsets_to_row_indices(span_offsets)
            starts = spans.field("start").to_numpy() + offsets[rows]
            max_ends = np.maximum.accumulate(
                spans.field("end").to_numpy() + offsets[rows]
            )
            is_start = changes(rows) | (starts > np.roll(max_ends, 1))
            rows = rows[is_start]
            starts = starts[is_start]
            ends = max_ends[np.roll(is_start, -1)]
            segment_lengths = np.diff(
                np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
            )
            kept_bytes = data[
                np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
            ]
            run_offsets = rows.searchsorted(np.arange(len(offsets)))
            removed = batches.make_struct_array(
                start=starts - offsets[rows], end=ends - offsets[rows]
            )
            kept_offsets = offsets - lengths_to_offsets(ends - starts)[run_offsets]
            yield batches.make_struct_array(
                removed=batches.lists(removed, run_offsets),
                kept=blobs(kept_bytes, kept_offsets),
            )
