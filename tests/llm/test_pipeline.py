"""Tests for each stage of the corpus pipeline. The credential in the test data is fake."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from orderwake.llm import frames, jaccard, queries, suffix_dedup, toxicity
from orderwake.llm.frames import stored
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents,
    make_labelled_clusters,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.costs import measure_shuffle_bytes
from tests.support.rows import assert_same_rows, collected, load


def run_stages(spark, docs_df, data_dir):
    """Run the pipeline and return its input followed by each stage's output, as lists of rows."""
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return list(map(collected, stage_dfs))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def passed(request, spark, corpus_dirs):
    docs_df = queries.read_corpus(spark, corpus_dirs[request.param])
    if request.param == "awkward":
        rows = make_edge_case_documents() + make_documents(
            ['say pwd = "k7!vQ#2m9z"', "twice", "twice"], [None, 900, 900], ["web"]
        )
        docs_df = with_conflicting_columns(table(spark, rows))
    return request.param, run_stages(spark, docs_df, corpus_dirs[request.param])


def test_removes_toxic_documents_and_keeps_clean_ones(spark, data_dirs):
    """Use the largest sample, as the others have too few toxic examples per language to train on."""
    data_dir = str(Path(data_dirs["sample"]).with_name("sf0.1"))
    filtered_df = corpus_pipeline.remove_toxic(
        spark, queries.read_corpus(spark, data_dir), data_dir
    )
    retained_ids = {row["doc_id"] for row in collected(filtered_df.select("doc_id"))}
    counts = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in load(data_dir, "labels")
    )
    assert (
        counts[1, False] >= 9 * counts[1, True]
        and counts[0, True] >= 100 * counts[0, False]
    )


def test_toxicity_stage_shuffle_size_is_proportional_to_text_size(
    spark, tmp_path_factory
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts, labels = make_labelled_clusters(Random(5), 40)
    label_rows = [
        {"doc_id": doc_id, "toxic": label} for doc_id, label in enumerate(labels)
    ]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("families"),
        documents=make_documents(texts),
        labels=label_rows,
    )
    output_rows = []

    def run():
        output_rows.extend(
            collected(
                corpus_pipeline.remove_toxic(
                    session, queries.read_corpus(session, data_dir), data_dir
                )
            )
        )

    shuffle_bytes = measure_shuffle_bytes(spark, tmp_path_factory.mktemp("events"), run)
    n_ngrams = len(toxicity.NGRAM_LENGTHS) * sum(map(len, texts))
    assert 0 < shuffle_bytes < 8 * n_ngrams
    assert sorted(row["doc_id"] for row in output_rows) == [
        doc_id for doc_id, label in enumerate(labels) if not label
    ]


def test_uninformative_labels_drop_no_documents(passed):
    dataset, (input_rows, output_rows, *_) = passed
    if dataset == "sample":
        assert len(output_rows) < len(input_rows)
    else:
        assert_same_rows(output_rows, input_rows)


def test_deduplication_keeps_lowest_doc_id_per_component(passed):
    input_rows, output_rows = passed[1][1:3]
    components = brute_force.jaccard_components(input_rows, 5, 80)
    expected = [
        row
        for row, component in zip(input_rows, components, strict=True)
        if component["component_id"] == row["doc_id"]
    ]
    assert_same_rows(output_rows, {row["doc_id"]: row for row in expected}.values())


def test_masks_secrets_and_leaves_other_documents_unchanged(passed):
    dataset, (_, _, input_rows, masked_rows, *_) = passed
    original_texts = {row["doc_id"]: row["text"] for row in input_rows}
    assert len(masked_rows) == len(input_rows) and (
        dataset == "empty"
        or any("[SECRET]" in (row["text"] or "") for row in masked_rows)
    )
    for row in masked_rows:
        assert row["text"] == original_texts[row["doc_id"]] or "[SECRET]" in row["text"]
        assert row["text"] is None or (
            row["n_chars"] == len(row["text"])
            and not brute_force.find_base_secrets(row["text"])
        )


def test_mix_repeats_and_drops_whole_documents(passed):
    dataset, (*_, input_rows, mixed_rows, _) = passed
    by_id = {row["doc_id"]: row for row in input_rows}
    copies = Counter(row["doc_id"] for row in mixed_rows)
    assert all(
        row == by_id[row["doc_id"]] and copies[row["doc_id"]] <= 3 for row in mixed_rows
    )
    if dataset == "sample":
        word_counts = Counter()
        for row in mixed_rows:
            word_counts[row["source"]] += len(brute_force.words(row["text"]))
        assert [
            round(55 * word_counts[source] / word_counts.total())
            for source in sorted(word_counts)[:4]
        ] == [5, 2, 1, 5]


def test_every_mixed_row_is_tokenised(passed):
    *_, mixed_rows, encoded_rows = passed[1]
    expected = Counter(
        (row["doc_id"], *brute_force.rank_encoder().encode_ordinary(row["text"] or ""))
        for row in mixed_rows
    )
    assert Counter((row["doc_id"], *row["ids"]) for row in encoded_rows) == expected
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"])
        for row in encoded_rows
    )


@pytest.mark.parametrize("query", [corpus_pipeline.run, queries.repeated_passages])
def test_results_are_independent_of_executor_loss_partition_count_and_broadcasts(
    spark, data_dirs, monkeypatch, query
):
    expected = collected(query(spark, data_dirs["sample"]))
    session = spark.newSession()
    spark_env = spark._jsc.sc().env()
    writer_cls = type(spark.range(0).write)
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def write_and_simulate_executor_loss(self, path, write=writer_cls.parquet):
        write(self, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(writer_cls, "parquet", write_and_simulate_executor_loss)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    assert_same_rows(query(session, data_dirs["sample"]), expected)


def test_task_functions_unpickle_without_package_installed(tmp_path):
    payload = cloudpickle.dumps([suffix_dedup.search_shard, jaccard.shingle_sets])
    program = "import pickle, sys; sys.modules['orderwake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", program],
        input=payload,
        cwd=tmp_path,
        env=os.environ,
        check=True,
        timeout=120,
    )
