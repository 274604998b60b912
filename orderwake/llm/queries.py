"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from orderwake.llm import mixing, neighbours, warc
from orderwake.llm.bpe import ByteBpe
from orderwake.llm.frames import limit_arrow_batches
from orderwake.llm.jaccard import jaccard_join
from orderwake.llm.labels import is_held_out, get_training_examples
from orderwake.llm.quality import judge_quality, learn_quality_rules
from orderwake.llm.secret_scan import KINDS, PATTERNS, find_secrets
from orderwake.llm.suffix_dedup import remove_repeated_passages
from orderwake.llm.toxicity import score_toxicity, train_toxicity
from orderwake.llm.url_filter import ALLOW, BLOCK, SiteRule, filter_urls
from orderwake.session import new_work_folder
from orderwake.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``, and cap the session's Arrow batches for large rows."""
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the 50,000-token BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpe(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with round-robin source weights 5, 2, 1."""
    sizes = mixing.compute_document_sizes(read_corpus(spark, data_dir))
    copies_df = mixing.count_copies(
        sizes,
        mixing.plan_mix(
            sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
        ),
    )
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return copies_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of full regex matches, plus the spans of all findings."""

    def to_span(finding: Column) -> Column:
        start = coalesce(finding.match_start, finding.start)
        rank = array_position(lit(list(KINDS)), finding.kind)
        return struct(
            start.alias("start"),
            rank.alias("rank"),
            finding.end.alias("end"),
            finding.kind.alias("kind"),
        )

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, to_span))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    pattern_kinds = [kind for kind, _, _ in PATTERNS]
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents, at 90% Jaccard similarity of three-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir), width=3, threshold=0.9)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_corpus(spark, data_dir)
    model = train_toxicity(
        get_training_examples(docs, read_corpus(spark, data_dir, "labels"), "toxic")
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files in the shared directory, then read them back and list the records."""
    archive_dir = new_work_folder(spark, "archives")
    warc.write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    size = when(
        is_revisit, col("http_headers")["content-length"].cast("long")
    ).otherwise(octet_length("payload"))
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_warc(spark, archive_dir).select(
        warc.extract_page_id(headers["warc-record-id"]).alias("page_id"),
        size.alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        warc.extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
compared AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        CASE WHEN strlen(payload) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM compared"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``SITE_RULES``, falling back to the spam and non-content patterns."""
    classified_df = filter_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "glob")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from the labels."""
    docs = read_corpus(spark, data_dir)
    rules = learn_quality_rules(
        get_training_examples(docs, read_corpus(spark, data_dir, "labels"), "quality")
    )
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = judge_quality(docs, rules)
    return evaluated_df.select(
        "doc_id",
        *(f"statistics.{name}" for name in stat_names),
        "base_failed",
        "kept",
        "rule",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded bytes."""
    tokens = load_default_tokenizer().round_trip("text", packed=True)
    tokenized_df = read_corpus(spark, data_dir).select("doc_id", tokens.alias("tokens"))
    return tokenized_df.select(
        "doc_id",
        (octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents; return removal counts and a digest of the remainder."""
    deduped_df = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_bytes=50
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id",
        (octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50, at a radius tuned for 98% recall."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    k = 5
    index = neighbours.build_index(embeddings)
    queries = embeddings.where(col("vec_id") % 50 == 0)
    return neighbours.search(index, queries, k, neighbours.calibrate_radius(index, k))
