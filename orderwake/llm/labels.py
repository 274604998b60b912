"""Holdout split and labelled training examples for supervised operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit

from orderwake.llm.batches import sanitize_text
from orderwake.llm.frames import selective_join

FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from all training. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def get_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents outside the holdout set with a 0 or 1 in ``label_col``.

    If a document has several labels, the maximum is used.
    """
    valid_labels = labels.where(~is_held_out() & col(label_col).isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    joined = selective_join(docs.select("doc_id", "text"), doc_labels, "doc_id")
    return joined.withColumn("text", sanitize_text("text"))
