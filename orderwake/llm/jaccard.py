"""Exact Jaccard similarity self-join on word shingles using a token-group matrix (after Li, Yu and Koudas, 2021).

1. Compute the document frequency of every shingle, here called a token. A token unique to one document cannot be in
   any intersection, so it counts towards its set's size and is then dropped.
2. Sets that are now identical, such as copies that differ by a unique word at one position, have the same similarity
   to every other set. Deduplicate them, and partition similar sets into *groups* of bounded size.
3. Store each group's token union in the matrix. A set's overlap with any member is at most its overlap with the
   union, which gives an upper bound on its similarity to all members.
4. Verify a group only against the sets whose upper bound reaches the threshold. One matrix product compares them with
   its members, and produces link counts and a spanning forest rather than pairs.

The matrix is sparse, and candidates are found by prefix filtering: two sets that reach the threshold share one of the
``size - ceil(threshold * size) + 1`` rarest tokens of each, so no other group can contain a match.

Counting links requires comparing all pairs of groups in a large cluster. Finding components does not: the groups are
first compared along a binary tree, and after that only where sets in different components share a prefix token.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from orderwake.llm.batches import (
    lengths_to_offsets,
    buffers,
    changes,
    lists,
    count_true_per_row,
    offsets_to_row_indices,
    iter_batch_slices,
    flatten_list_array,
    sanitize_text,
)
from orderwake.llm.census import aggregate_by_hash
from orderwake.llm.components import connected_components
from orderwake.llm.frames import (
    broadcast_if_small,
    pack_columns,
    salted_left_join,
    stored,
    unpack_columns,
    with_group_aggregate,
)
from orderwake.llm.words import shingle_sets
from orderwake.operators.latest import earliest_by_key

GROUP_TOKENS = 1 << 16
# Each member counts as at least this many tokens, which also bounds the number of members per group.
MEMBER_TOKENS = 128
PRODUCT_COLUMNS = 4096

PROFILE_SCHEMA = "doc_id long, size long, digest binary, leader long, n_probes int, cohesive boolean, tokens array<long>"
NODE_TYPE = "struct<doc_id: long, digest: binary>"


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_tokens: int = GROUP_TOKENS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Reads ``doc_id`` and ``text``, and ignores other columns. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``n_links`` (the number of other
    rows linked to it). Shingles are compared by 64-bit hashes; ``group_tokens`` does not affect the result.
    Disabling ``count_links`` omits ``n_links`` and computes the same components much faster for large clusters.

    A text with fewer than ``width`` words is a single shingle. Null texts and texts without words have no shingles and
    are never linked; nor are rows with a null id. Each row is a separate document, so duplicate rows link to each other.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    aggregated = aggregate_by_hash(
        texts,
        partial(_count_tokens, width),
        _log_document_frequency,
        partial(_build_profiles, width, threshold_fraction),
        PROFILE_SCHEMA,
    )
    profiles = stored(aggregated, "shingle-sets")
    linkable = profiles.where(col("digest").isNotNull())

    matrix = stored(build_token_group_matrix(linkable, group_tokens), "token-groups")
    if count_links:
        forest = _build_spanning_forest(
            find_candidate_groups(matrix, threshold_fraction), threshold_fraction
        )
    else:
        initial_forest = _build_spanning_forest(
            _within_bound(matrix, _find_tree_pairs(matrix), threshold_fraction),
            threshold_fraction,
        )
        known_components = connected_components(initial_forest.select("node", "root"))
        forest = _build_spanning_forest(
            find_candidate_groups(matrix, threshold_fraction, known_components),
            threshold_fraction,
        ).union(initial_forest)

    doc_digests = profiles.select("doc_id", "size", "digest")
    linked = salted_left_join(
        doc_digests.where(col("digest").isNotNull()),
        _summarize_components(matrix, forest),
        "digest",
        "doc_id",
    )
    result = linked.unionByName(
        doc_digests.where(col("digest").isNull()), allowMissingColumns=True
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_join`` component, preserving all columns.

    Documents with no words or a null id are all kept. Rows that share an id are kept if that id is the minimum of a
    component, and are deduplicated by text.
    """
    is_representative = bool_or(col("component_id") == col("doc_id")).alias("leads")
    components = jaccard_join(docs, width, threshold, count_links=False)
    id_stats = components.groupBy("doc_id").agg(
        is_representative, count("*").alias("n_rows")
    )
    duplicate_ids = stored(
        id_stats.where(~col("leads") | (col("n_rows") > 1)), "duplicates"
    )
    unaffected_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    repeated_id_docs = docs.join(
        broadcast_if_small(duplicate_ids.where("leads").select("doc_id")),
        "doc_id",
        "semi",
    )
    packed = pack_columns(repeated_id_docs, "doc_id", "text").withColumn(
        "tiebreak", to_json("row")
    )
    return unaffected_docs.union(
        unpack_columns(earliest_by_key(packed, ["doc_id", "text"], ["tiebreak"]))
    ).to(docs.schema)


def build_token_group_matrix(profiles: DataFrame, group_tokens: int) -> DataFrame:
    """Return one row per group: its ``members``, the ``union`` of their tokens, and their prefix tokens as ``probes``.

    Sets with the same MinHash are similar and share a group, which is split if it exceeds ``group_tokens``.
    The split groups form a binary tree, in which each references its ``parent`` and the root references itself.
    """
    distinct_sets = profiles.groupBy(
        "digest", "size", "leader", "n_probes", "cohesive"
    ).agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("tokens").alias("tokens"),
    )
    member_weight = greatest("size", lit(MEMBER_TOKENS))
    weighted_sets = with_group_aggregate(
        distinct_sets, "leader", "weight", F.sum, member_weight, salt_by="digest"
    )
    split_index = pmod(xxhash64("digest"), ceil(col("weight") / group_tokens))
    node = struct("doc_id", "digest")
    internal_links = when(col("cohesive"), col("copies") - 1).otherwise(0)
    member = struct(
        node.alias("node"),
        internal_links.alias("links"),
        "copies",
        "size",
        "n_probes",
        "tokens",
    )
    parent_index = shiftright(greatest(split_index - 1, lit(0)), 1)
    group_id = xxhash64("leader", split_index)
    parent_id = when(col("weight") > group_tokens, xxhash64("leader", parent_index))
    groups = weighted_sets.groupBy(
        group_id.alias("group"), parent_id.alias("parent")
    ).agg(collect_list(member).alias("members"))
    prefix_tokens = transform("members", lambda x: F.slice(x.tokens, 1, x.n_probes))
    return groups.withColumns(
        {
            "union": array_distinct(flatten("members.tokens")),
            "probes": array_distinct(flatten(prefix_tokens)),
            "least_size": array_min("members.size"),
        }
    )


def find_candidate_groups(
    matrix: DataFrame, share: Fraction, known_components: DataFrame | None = None
) -> DataFrame:
    """Return each candidate group's ``members`` with the ``queries`` from another group that may match them.

    ``share`` is the similarity threshold. Null ``queries`` mean the group is compared with itself, which always passes
    the bound. Given ``known_components`` (``node`` and ``root``), two groups are paired only if that could merge two
    components.
    """
    candidate_pairs = (
        _find_shared_token_pairs(matrix)
        if known_components is None
        else _find_cross_component_pairs(matrix, known_components)
    )
    self_pairs = matrix.where(size("members") > 1).select("members")
    return _within_bound(matrix, candidate_pairs.distinct(), share).unionByName(
        self_pairs, allowMissingColumns=True
    )


def _find_shared_token_pairs(matrix: DataFrame) -> DataFrame:
    """Return one pair, with ``source`` less than ``group``, for each prefix token that two groups share."""
    postings = matrix.select("group", explode("probes").alias("token"))
    joined = postings.withColumnRenamed("group", "source").join(postings, "token")
    return joined.where(col("source") < col("group")).select("source", "group")


def _find_tree_pairs(matrix: DataFrame) -> DataFrame:
    """Pair each group with its parent, and tree roots with each other, since edits give a cluster several MinHashes."""
    is_root = col("parent") == col("group")
    tree_edges = matrix.where(~is_root).select(col("parent").alias("source"), "group")
    return tree_edges.union(_find_shared_token_pairs(matrix.where(is_root)).distinct())


def _find_cross_component_pairs(
    matrix: DataFrame, known_components: DataFrame
) -> DataFrame:
    """Like ``_find_shared_token_pairs``, but skip pairs where all sets with the token are in one known component."""
    prefix_tokens = F.slice("tokens", 1, col("n_probes")).alias("probes")
    members = matrix.select("group", inline("members")).select(
        "group", "node", prefix_tokens
    )
    labelled_tokens = members.join(
        broadcast_if_small(known_components, 128), "node", "left"
    ).select(
        "group",
        xxhash64(coalesce("root", "node")).alias("side"),
        explode("probes").alias("token"),
    )
    # A posting that spans several components gets its own label, so it pairs with every other posting of its token.
    component_label = when(F.min("side") == F.max("side"), F.min("side")).otherwise(
        col("group")
    )
    postings = stored(
        labelled_tokens.groupBy("token", "group").agg(component_label.alias("side")),
        "cells",
    )
    token_components = postings.select("token", "side").distinct()
    source_postings = postings.select(
        "token", col("group").alias("source"), col("side").alias("own")
    )
    joined = (
        source_postings.join(token_components, "token")
        .where(col("own") < col("side"))
        .join(postings, ["token", "side"])
    )
    return joined.select(
        least("source", "group").alias("source"),
        greatest("source", "group").alias("group"),
    )


def _within_bound(matrix: DataFrame, pairs: DataFrame, share: Fraction) -> DataFrame:
    """For each pair, return the ``members`` of ``group`` and the ``queries`` of ``source`` that pass the upper bound."""
    sources = matrix.select(
        col("group").alias("source"), col("members").alias("queries")
    )
    joined = pairs.join(sources, "source").join(matrix, "group")

    def passes_upper_bound(query: Column) -> Column:
        overlap = size(array_intersect(query.tokens, "union")).cast("long")
        min_union_size = query["size"] + greatest(col("least_size") - overlap, lit(0))
        return overlap * share.denominator >= min_union_size * share.numerator

    # Exploding a one-element array keeps the optimizer from evaluating the bound a second time for the filter.
    candidates = joined.select(
        explode(array(F.filter("queries", passes_upper_bound))).alias("queries"),
        "members",
    )
    return candidates.where(size("queries") > 0)


def _build_spanning_forest(candidates: DataFrame, share: Fraction) -> DataFrame:
    return stored(
        candidates.mapInArrow(
            partial(_compare_groups, share),
            f"node {NODE_TYPE}, root {NODE_TYPE}, links long",
        ),
        "links",
    )


def _summarize_components(matrix: DataFrame, forest: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` by ``digest`` for each deduplicated set that has a link."""
    internal_links = matrix.select(inline(arrays_zip("members.node", "members.links")))
    links = (
        internal_links.unionByName(forest.drop("root"))
        .select("node.digest", "node.doc_id", "links")
        .where("links > 0")
    )
    roots = connected_components(forest.select("node", "root")).select(
        "node.digest", "root.doc_id", lit(0)
    )
    by_digest = links.union(roots).groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("component_id"), F.sum("links").alias("n_links")
    )


def _build_shingle_sets(width: int, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    texts = chunk["text"].combine_chunks()
    tokens, sizes = zip(
        *(
            shingle_sets(*buffers(texts[rows]), width)
            for rows in iter_batch_slices(texts)
        ),
        strict=True,
    )
    return np.concatenate(tokens), np.concatenate(sizes)


def _count_tokens(width: int, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.sort(_build_shingle_sets(width, chunk)[0])
    starts = np.flatnonzero(changes(tokens))
    return tokens[starts], np.diff(starts, append=len(tokens))


def _log_document_frequency(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the floor of log2 of each token's document frequency; 0 means it occurs in a single document."""
    return np.log2(np.add.reduceat(counts, starts, dtype=np.int64)).astype(np.uint32)


def _build_profiles(
    width: int, share: Fraction, chunk: pa.Table, answers: np.ndarray
) -> pa.Table:
    """Return each document's set size and, if it has enough shared tokens for a link, those tokens, rarest first.

    ``digest`` hashes the size and shared tokens. ``cohesive`` is true if two documents with that digest are linked.
    """
    tokens, sizes = _build_shingle_sets(width, chunk)
    offsets = lengths_to_offsets(sizes)
    log_doc_freq = answers[np.unique(tokens, return_inverse=True)[1]]
    n_shared = count_true_per_row(log_doc_freq > 0, offsets)
    min_overlap = np.maximum(1, -(-sizes * share.numerator // share.denominator))
    is_linkable = n_shared >= min_overlap
    digests = [None] * len(sizes)
    min_hashes = np.zeros(len(sizes), np.int64)
    token_arrays = [np.zeros(0, np.int64)]
    for row in np.flatnonzero(is_linkable):
        doc_slice = slice(offsets[row], offsets[row + 1])
        shared_tokens = tokens[doc_slice][
            np.argsort(log_doc_freq[doc_slice], kind="stable")[-n_shared[row] :]
        ]
        digests[row] = hashlib.blake2b(
            shared_tokens, digest_size=16, salt=sizes[row].tobytes()
        ).digest()
        # Take the MinHash over the rarer half so that boilerplate does not group unrelated documents together.
        min_hashes[row] = (
            shared_tokens[: len(shared_tokens) // 2 + 1].min().view(np.int64)
        )
        token_arrays.append(shared_tokens.view(np.int64))
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "size": sizes,
            "digest": pa.array(
                digests, pa.binary(), mask=chunk["doc_id"].is_null().to_numpy()
            ),
            "leader": min_hashes,
            "n_probes": (n_shared - min_overlap + 1).astype(np.int32),
            "cohesive": n_shared * share.denominator
            >= (2 * sizes - n_shared) * share.numerator,
            "tokens": lists(
                np.concatenate(token_arrays), lengths_to_offsets(n_shared * is_linkable)
            ),
        }
    )


def _compare_groups(
    share: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["queries"], batch["members"], strict=True)
        results = [
            _compare_sets(share, queries.values, members.values)
            for queries, members in pairs
        ]
        if results:
            yield pa.concat_batches(results)


def _compare_sets(
    share: Fraction, queries: pa.StructArray | None, members: pa.StructArray
) -> pa.RecordBatch:
    """For each set with a match, return its linked document count and the root (minimum id) of its local component."""
    sets = members if queries is None else pa.concat_arrays([members, queries])
    member_slice = slice(0, len(members))
    query_slice = slice(0 if queries is None else len(members), len(sets))
    sizes = sets.field("size").to_numpy()
    nodes = sets.field("node")
    overlaps = _intersection_sizes(
        sets[query_slice].field("tokens"), members.field("tokens")
    )
    union_sizes = sizes[query_slice, None] + sizes[member_slice] - overlaps
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[query_slice, member_slice] = (
        overlaps * share.denominator >= union_sizes * share.numerator
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    roots = np.full(len(sets), -1)
    matched = np.flatnonzero(adjacency.any(axis=1))
    for root in matched[np.argsort(nodes.field("doc_id").to_numpy()[matched])]:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    link_counts = adjacency[matched] @ sets.field("copies").to_numpy()
    return pa.record_batch(
        {
            "node": nodes.take(matched),
            "root": nodes.take(roots[matched]),
            "links": link_counts,
        }
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    tokens, offsets = flatten_list_array(pa.concat_arrays([left, right]))
    vocabulary, columns = np.unique(tokens.to_numpy(), return_inverse=True)
    rows = offsets_to_row_indices(offsets)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), PRODUCT_COLUMNS):
        in_block = (columns >= start) & (columns < start + PRODUCT_COLUMNS)
        incidence = np.zeros(
            (len(offsets) - 1, min(PRODUCT_COLUMNS, len(vocabulary) - start)),
            np.float32,
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
