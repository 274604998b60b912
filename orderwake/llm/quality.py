"""Filter documents by quality, using two fixed rules and a decision list learned from labelled text statistics."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from orderwake.llm.batches import (
    buffers,
    changes,
    map_texts,
    make_struct_array,
    count_true_per_row,
)
from orderwake.llm.decision_list import Rule, first_matching_rule, learn_rules
from orderwake.llm.frames import bounded_sample, prefilter_sample
from orderwake.llm.words import GOLDEN_GAMMA, TokenSpans

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MAX_TRAINING_ROWS = 50_000

# The bytes counted by each statistic. The sets are disjoint.
COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": b"!\"'()+,-./:;=?@[\\]^_`{}~",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *COUNTED_BYTES,
)

_BYTE_KINDS = bytes(
    next(
        (
            kind
            for kind, members in enumerate(COUNTED_BYTES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


def text_statistics(text: Column | str) -> Column:
    """Compute a struct of ``STATISTICS`` over the full text. All fields are 0 for null or empty text.

    ``word_chars`` counts code points. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that
    duplicate an earlier line. ``n_repeat_words`` counts words in any trigram that occurs more than once in the text.
    Words and lines are compared by 64-bit hashes.
    """
    return map_texts(
        text,
        lambda: _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )


def quality_features(stats: Column) -> dict[str, Column]:
    """Return the features available to rules: ratios of the statistics, or 0 where the denominator is 0."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "symbol_share": ("n_symbols", "word_chars"),
        "punctuation_share": ("n_punctuation", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
    }
    return {
        name: stats[numer] / greatest(stats[denom], lit(1))
        for name, (numer, denom) in ratios.items()
    }


def fails_base_rules(stats: Column) -> Column:
    """Return whether a text is too short or too repetitive."""
    n_words = stats.n_words
    return (n_words < MIN_WORDS) | (
        100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    examples: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rejection rules on top of the base rules from ``doc_id``, ``text`` and a ``label`` of 1 (good) or 0.

    Uses at most ``max_rows`` examples, sampled by id hash. Returns no rules unless both labels are present.
    """
    n_rows = examples.count()
    stats = col("statistics")
    stats_df = prefilter_sample(examples, "doc_id", n_rows, max_rows).withColumn(
        "statistics", text_statistics("text")
    )
    features = quality_features(stats)
    features_df = stats_df.withColumns(
        {**features, "failed": fails_base_rules(stats)}
    ).drop("text", "statistics")
    sample = bounded_sample(features_df, "doc_id", n_rows, max_rows).toArrow()
    passes_base_rules = ~sample["failed"].to_numpy()
    feature_values = {
        name: sample[name].to_numpy()[passes_base_rules] for name in features
    }
    return learn_rules(
        feature_values, sample["label"].to_numpy()[passes_base_rules] == 0
    )


def judge_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace ``statistics``, ``base_failed``, ``rule`` (the first matching learned rule) and ``kept``.

    A row is kept if it passes the base rules and matches no learned rule, so null or empty text is never kept. Each
    row is evaluated on its own ``text`` only, without a shuffle.
    """
    stats = col("statistics")
    rule_columns = {
        "base_failed": fails_base_rules(stats),
        "rule": first_matching_rule(rules, quality_features(stats)),
    }
    evaluated_df = docs.withColumn("statistics", text_statistics("text")).withColumns(
        rule_columns
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = buffers(texts)
    words = TokenSpans(data, offsets)
    lines = TokenSpans(data, offsets, separators=data == ord("\n"))

    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    has_words = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    line_rows = lines.rows[has_words]
    line_order, is_new_line = _group_equal_hashes(lines.hashes[has_words], line_rows)
    word_order, is_new_word = _group_equal_hashes(words.hashes, words.rows)

    ngram_starts = np.flatnonzero(
        np.arange(len(words.rows)) + REPEAT_WINDOW <= words.bounds[words.rows + 1]
    )
    order, is_first = _group_equal_hashes(
        words.windows(REPEAT_WINDOW)[ngram_starts], words.rows[ngram_starts]
    )
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[
        ngram_starts[order[~(is_first & np.roll(is_first, -1))], None]
        + np.arange(REPEAT_WINDOW)
    ] = True

    byte_kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    return make_struct_array(
        n_words=words.counts,
        word_chars=count_per_text(words.rows, words.ends - words.starts)
        - count_true_per_row(data & 0xC0 == 0x80, offsets),
        n_distinct_words=count_per_text(words.rows[word_order[is_new_word]]),
        n_repeat_words=count_true_per_row(is_repeated, words.bounds),
        n_lines=count_per_text(line_rows),
        n_dup_lines=count_per_text(line_rows[line_order[~is_new_line]]),
        **{
            name: count_true_per_row(byte_kinds == kind, offsets)
            for kind, name in enumerate(COUNTED_BYTES, 1)
        },
    )


def _group_equal_hashes(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes within each text, and a mask marking the start of each group."""
    keys = hashes + rows.astype(np.uint64) * GOLDEN_GAMMA
    order = keys.argsort()
    return order, changes(keys[order])
