"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Each output is
materialised as Parquet in the shared folder and read back, so losing an executor recomputes at most one stage. All
stages except the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from orderwake.llm import mixing
from orderwake.llm.batches import sanitize_text
from orderwake.llm.frames import stored
from orderwake.llm.jaccard import drop_near_duplicates
from orderwake.llm.labels import get_training_examples
from orderwake.llm.queries import SOURCE_WEIGHTS, load_default_tokenizer, read_corpus
from orderwake.llm.secret_scan import redact_secrets
from orderwake.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_toxic(
        docs,
        train_toxicity(
            get_training_examples(docs, read_corpus(spark, sf_dir, "labels"), "toxic")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` from the redacted text. Null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to round-robin weights of 5, 2 and 1, preserving the total corpus size.

    Each document appears at most three times.
    """
    sizes = mixing.compute_document_sizes(docs)
    return mixing.apply_mix(
        docs,
        mixing.plan_mix(
            sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
        ),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether they round-trip exactly. Null text yields no tokens."""
    encoded = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        load_default_tokenizer().round_trip("text").alias("tokens"),
    )
    n_tokens = size("tokens.ids").cast("long").alias("n_tokens")
    round_trips = (col("tokens.decoded") == sanitize_text("text").cast("binary")).alias(
        "round_trips"
    )
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "tokens.ids", round_trips
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
