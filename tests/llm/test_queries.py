"""Test every corpus query against a brute-force reference on sample, edge-case and empty datasets."""

from __future__ import annotations

import re
import struct
from collections import Counter
from itertools import cycle

import duckdb
import pytest

from orderwake.llm import queries
from orderwake.llm.url_filter import SPAM_WORDS
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.corpora import make_documents, write_corpus
from tests.support.rows import assert_same_rows, collected, load
from tests.support.rules import index_by_key


def parametrize_datasets(query):
    return pytest.mark.parametrize(
        ("query", "data"), [(query, data) for data in ("sample", "awkward", "empty")]
    )


@pytest.fixture(scope="module")
def result_of(ahead, spark, corpus_dirs):
    return ahead(
        "result_of",
        lambda query, data: collected(query(spark.newSession(), corpus_dirs[data])),
    )


@pytest.fixture
def rows(result_of, query, data):
    return result_of(query=query, data=data)


@pytest.fixture
def docs(corpus_dirs, data):
    return load(corpus_dirs[data], "documents")


def pair_with_inputs(rows, inputs, key="doc_id"):
    """Pair each input row with its result row, asserting a one-to-one match on ``key``."""
    rows_by_key = index_by_key(rows, key)
    assert rows_by_key.keys() == {row[key] for row in inputs}
    return [(row, rows_by_key[row[key]]) for row in inputs]


def run_reference_sql(statement, data_dir, table_name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return conn.sql(statement).to_arrow_table().to_pylist()


@parametrize_datasets(queries.source_mix)
def test_source_mix_meets_per_source_targets(rows, docs):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc, row in pair_with_inputs(rows, docs):
        assert (
            row["size"] == len(brute_force.words(doc["text"]))
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        source_sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]
        max_doc_sizes[doc["source"]] = max(max_doc_sizes[doc["source"]], row["size"])
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_source_targets(
        source_sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    for doc, row in pair_with_inputs(rows, docs):
        assert (row["source_size"], row["target"]) == (
            source_sizes[doc["source"]],
            pytest.approx(targets[doc["source"]]),
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


@parametrize_datasets(queries.secret_spans)
def test_base_secrets_match_reference_patterns(rows, docs):
    for doc, row in pair_with_inputs(rows, docs):
        findings = brute_force.find_base_secrets(doc["text"] or "", group=0)
        spans = [":".join(map(str, finding)) for finding in findings]
        kind_counts = Counter(kind for kind, _, _ in findings)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row["base_sha256"] == digest(",".join(spans).encode())
        assert set(spans) <= set(row["spans"].split(","))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # The credentials are fake. The hex span overlaps the first letter of the api_key keyword.
    text = f"😀 Token = 'AKIA{'X7' * 8}'\npwd = 'k7!vQ#2m9z'\n{'0' * 31}api_key:12345678 secret=short"
    (row,) = collected(
        queries.secret_spans(
            spark, write_corpus(tmp_path, documents=make_documents([text]))
        )
    )
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (2, 1, 1)
    assert row["base_sha256"] == digest(
        b"assign:2:31,access:11:31,hex:52:84,assign:83:99"
    )
    assert (
        row["spans"] == "assign:2:31,access:11:31,literal:40:50,hex:52:84,assign:83:99"
    )


@parametrize_datasets(queries.near_duplicate_components)
def test_near_duplicate_components_match_all_pairs_jaccard(rows, docs):
    assert_same_rows(rows, brute_force.jaccard_components(docs, 3, 90))


@parametrize_datasets(queries.toxicity_scores)
def test_detects_toxicity_in_held_out_documents(rows, docs, corpus_dirs, data):
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for _, row in pair_with_inputs(rows, docs)
    )
    if data == "sample":
        labels = {
            row["doc_id"]: row["toxic"] for row in load(corpus_dirs[data], "labels")
        }
        confusion_matrix = Counter(
            (labels.get(row["doc_id"]), row["predicted"])
            for row in rows
            if row["held_out"]
        )
        assert (
            confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
            and confusion_matrix[0, 0] >= 20 * confusion_matrix[0, 1]
        )


@parametrize_datasets(queries.archived_pages)
def test_archived_pages_match_reference_sql(rows, corpus_dirs, data):
    assert_same_rows(
        rows, run_reference_sql(queries.ARCHIVED_PAGES_SQL, corpus_dirs[data], "pages")
    )
    assert data != "awkward" or any(row["record_type"] == "revisit" for row in rows)


@parametrize_datasets(queries.url_verdicts)
def test_url_verdicts_use_longest_matching_site_rule(rows, corpus_dirs, data):
    for page, row in pair_with_inputs(
        rows, load(corpus_dirs[data], "pages"), "page_id"
    ):
        host, path, rule, verdict = brute_force.match_site_rule(
            page["url"], queries.SITE_RULES
        )
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        spam_matches = set(re.split("[0-9.-]", host)[:-1]) & set(SPAM_WORDS)
        assert row["verdict"] == (
            verdict or ("block" if spam_matches or path.endswith(".exe") else "allow")
        )


@parametrize_datasets(queries.quality_verdicts)
def test_quality_filter_computes_exact_statistics_and_keeps_good_documents(
    rows, docs, corpus_dirs, data
):
    for doc, row in pair_with_inputs(rows, docs):
        assert brute_force.compute_base_statistics(doc["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and row["rule"] is None)
    if data == "sample":
        labels = {
            row["doc_id"]: row["quality"] for row in load(corpus_dirs[data], "labels")
        }
        confusion_matrix = Counter(
            (labels.get(row["doc_id"]), row["kept"])
            for row in rows
            if not row["base_failed"]
        )
        assert (
            confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
            and confusion_matrix[0, False] > confusion_matrix[0, True]
        )


@parametrize_datasets(queries.token_digests)
def test_token_ids_match_reference_encoder_and_round_trip(rows, docs):
    for doc, row in pair_with_inputs(rows, docs):
        token_ids = brute_force.rank_encoder().encode_ordinary(doc["text"] or "")
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(token_ids),
            digest(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        assert row["decoded_sha256"] == digest((doc["text"] or "").encode())


@parametrize_datasets(queries.repeated_passages)
def test_span_deduplication_matches_sliding_window_reference(rows, docs):
    expected = []
    for doc_id, spans, remaining_bytes in brute_force.remove_duplicate_spans(docs, 50):
        num_removed = sum(end - start for start, end in spans)
        counts = {
            "n_bytes": num_removed + len(remaining_bytes),
            "n_removed": num_removed,
            "n_spans": len(spans),
        }
        expected.append(
            {"doc_id": doc_id, **counts, "kept_sha256": digest(remaining_bytes)}
        )
    assert_same_rows(rows, expected)


@parametrize_datasets(queries.nearest_neighbours)
def test_nearest_neighbour_recall_is_at_least_90_percent(rows, corpus_dirs, data):
    embeddings = load(corpus_dirs[data], "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in embeddings}
    ground_truth = brute_force.find_nearest_neighbours(
        embeddings, lambda vec_id: vec_id % 50 == 0, 5
    )
    assert index_by_key(rows, "query_id", "rank").keys() == {
        (query, rank) for query in ground_truth for rank in range(1, 6)
    }
    ranked_rows = sorted(rows, key=lambda row: (row["query_id"], row["rank"]))
    assert ranked_rows == sorted(
        rows, key=lambda row: (row["query_id"], -row["score"], row["vec_id"])
    )
    for row in rows:
        expected_score = brute_force.cosine_similarity(
            vectors[row["query_id"]], vectors[row["vec_id"]]
        )
        assert row["score"] == pytest.approx(expected_score, abs=1e-14)
    assert sum(
        row["vec_id"] in ground_truth[row["query_id"]] for row in rows
    ) >= 0.9 * len(rows)
