"""Score toxicity with logistic regression on naive-Bayes-weighted character n-grams (Wang and Manning, 2012).

Each feature is a binary indicator for a hashed n-gram, scaled by its log-count ratio between toxic and clean documents.
Ratios are computed over all distinct training texts. Feature selection keeps exactly the statistically significant
n-grams; otherwise, noise from thousands of harmless ones would outweigh a few insults in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, when, xxhash64

from orderwake.llm.batches import (
    Kernel,
    lengths_to_offsets,
    distinct,
    map_texts,
    offsets_to_row_indices,
    iter_batch_slices,
)
from orderwake.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    stored,
    stored_meanwhile,
)
from orderwake.llm.logistic import fit_logistic, sigmoid

NGRAM_LENGTHS = range(3, 7)
HASH_BITS = 20
# Sentinel bucket present in every document. It counts documents and collects n-grams that cross the end of a text.
ALL_DOCS_BUCKET = 1 << HASH_BITS
# The 32-bit Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

MAX_TRAINING_ROWS = 20_000
# G-test threshold for feature selection; about 1 in 16,000 n-grams reaches it by chance.
MIN_G_STATISTIC = 16.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram ``buckets``, their log-count ``ratios``, and the fitted ``weights`` and ``bias``."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored as having no features."""
        buckets = self.buckets
        coefficients = self.ratios * self.weights
        bias = self.bias

        def make_kernel() -> Kernel:
            extractor = _FeatureExtractor(buckets)

            def score_texts(texts: pa.Array) -> pa.Array:
                indices, offsets = extractor.of(texts)
                return pa.array(
                    sigmoid(
                        np.bincount(
                            offsets_to_row_indices(offsets),
                            coefficients[indices],
                            len(texts),
                        )
                        + bias
                    )
                )

            return score_texts

        return map_texts(text, make_kernel, "double")


def train_toxicity(
    examples: DataFrame, max_rows: int = MAX_TRAINING_ROWS, penalty: float = 4.0
) -> ToxicityModel:
    """Train a model on rows with a non-null ``text`` and a ``label`` of 1 (toxic) or 0.

    Duplicates add no evidence, so texts are deduplicated and labelled by majority vote, with ties counted as toxic.
    N-grams are counted over all texts. The weights are fitted with an L2 ``penalty`` on a hash-based sample of at most
    ``max_rows`` texts. With no training examples, every text scores 1/3.
    """
    deduplicated = examples.groupBy("text").agg(
        (avg("label") >= 0.5).cast("int").alias("label")
    )
    with stored_meanwhile(
        deduplicated.withColumn("key", xxhash64("text")), "distinct-texts"
    ) as texts:
        return _train(texts, max_rows, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if the score is at least 0.5), using only the ``text`` column."""
    return docs.withColumn("score", model.score("text")).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, with their columns unchanged."""
    return docs.where(model.score("text") < 0.5)


def _train(texts: DataFrame, max_rows: int, penalty: float) -> ToxicityModel:
    partial_counts = texts.select("text", "label").mapInArrow(
        _count_ngrams, "bucket int, toxic long, clean long"
    )
    counts = stored(
        partial_counts.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean"))
        ),
        "n-grams",
    )
    n_toxic, n_clean = counts.where(col("bucket") == ALL_DOCS_BUCKET).select(
        "toxic", "clean"
    ).first() or (0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(
            np.zeros(0, int),
            np.zeros(0),
            np.zeros(0),
            np.log((n_toxic + 1) / (n_clean + 2)),
        )

    log_ratio = log((col("toxic") + 1) / (n_toxic + 2)) - log(
        (col("clean") + 1) / (n_clean + 2)
    )
    bucket_stats = counts.select(
        "*", log_ratio.alias("ratio"), _g_statistic(n_toxic, n_clean).alias("evidence")
    )
    selected = (
        bucket_stats.where(col("evidence") >= MIN_G_STATISTIC)
        .toArrow()
        .sort_by("bucket")
    )
    buckets = selected["bucket"].to_numpy()
    ratios = selected["ratio"].to_numpy()
    if not len(buckets):
        return ToxicityModel(buckets, ratios, np.zeros(0), np.log(n_toxic / n_clean))

    sampled_labels = bounded_sample(
        texts.select("key", "label"), "key", n_toxic + n_clean, max_rows
    )
    keys, labels = (
        column.to_numpy() for column in sampled_labels.toArrow().sort_by("key").columns
    )
    sample = texts.join(broadcast_if_small(sampled_labels.select("key")), "key", "semi")

    def iter_sparse_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        extractor = _FeatureExtractor(buckets)
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"]):
                indices, offsets = extractor.of(batch["text"][chunk])
                yield np.repeat(
                    keys.searchsorted(batch["key"][chunk].to_numpy()), np.diff(offsets)
                ), indices

    features_per_text = pc.sum(pc.add(selected["toxic"], selected["clean"])).as_py() / (
        n_toxic + n_clean
    )
    return ToxicityModel(
        buckets,
        ratios,
        *fit_logistic(
            sample,
            iter_sparse_entries,
            features_per_text * len(keys),
            labels,
            ratios,
            penalty,
        ),
    )


class _FeatureExtractor:
    """Finds which of the selected n-gram buckets occur in each text."""

    def __init__(self, buckets: np.ndarray):
        self._numbers = np.zeros(ALL_DOCS_BUCKET + 1, np.min_scalar_type(len(buckets)))
        self._numbers[buckets] = np.arange(1, len(buckets) + 1)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's features as sorted indices into ``buckets``, in CSR layout (indices, row offsets)."""
        offsets, ngrams = _hash_ngrams(texts)
        packed_pairs = []
        for buckets in ngrams:
            feature_ids = self._numbers.take(buckets)
            hits = np.flatnonzero(feature_ids > 0)
            packed_pairs.append(
                (offsets_to_row_indices(hits.searchsorted(offsets)) << 32)
                | (feature_ids[hits] - 1)
            )
        unique_pairs = distinct(np.concatenate(packed_pairs))
        return (unique_pairs & 0xFFFFFFFF).astype(np.int32), unique_pairs.searchsorted(
            np.arange(len(texts) + 1) << 32
        )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the text offsets and, for each n-gram length, the hash bucket at every character position.

    Texts are lowercased and padded with a space on each side. Control characters are treated as spaces.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    offsets = lengths_to_offsets(list(map(len, padded)))
    code_points = np.frombuffer(
        ("".join(padded) + " " * NGRAM_LENGTHS.stop).encode("utf-32-le"), np.uint32
    )
    code_points = np.maximum(code_points, ord(" "))
    hashes = np.zeros(offsets[-1], np.uint32)
    ngrams = []
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes += code_points[length - 1 : length - 1 + len(hashes)]
        hashes *= HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets = hashes >> (32 - HASH_BITS)
            buckets[
                np.maximum(offsets[1:, None] - np.arange(1, length), offsets[:-1, None])
            ] = ALL_DOCS_BUCKET
            ngrams.append(buckets)
    return offsets, ngrams


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's toxic and clean document frequencies within one partition."""
    counts = np.zeros(2 * (ALL_DOCS_BUCKET + 1), np.int32)
    for batch in batches:
        for chunk in iter_batch_slices(batch["text"]):
            offsets, ngrams = _hash_ngrams(batch["text"][chunk])
            row_bits = offsets_to_row_indices(offsets) << 32
            unique_pairs = distinct(
                np.concatenate([row_bits | buckets for buckets in ngrams])
            )
            np.add.at(
                counts,
                2 * (unique_pairs & 0xFFFFFFFF)
                + batch["label"][chunk].to_numpy()[unique_pairs >> 32],
                np.int32(1),
            )
    clean, toxic = counts.reshape(-1, 2).T.astype(np.int64)
    nonzero = np.flatnonzero(clean + toxic)
    yield pa.record_batch(
        {
            "bucket": nonzero.astype(np.int32),
            "toxic": toxic[nonzero],
            "clean": clean[nonzero],
        }
    )


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    """Compute the G statistic for the 2x2 contingency table of bucket presence and label."""
    rate = (col("toxic") + col("clean")) / (n_toxic + n_clean)
    cells = []
    for present, total in ((col("toxic"), n_toxic), (col("clean"), n_clean)):
        cells += [(present, total * rate), (total - present, total * (1 - rate))]
    return 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
