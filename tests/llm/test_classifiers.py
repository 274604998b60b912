"""Tests for the toxicity model and the learned quality rules. The insults and low-quality texts are synthetic."""

from __future__ import annotations

import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from orderwake.llm import frames, quality, toxicity
from orderwake.llm.decision_list import first_matching_rule, learn_rules
from orderwake.llm.labels import get_training_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labelled_clusters,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.costs import measure_shuffle_bytes
from tests.support.rows import collected, values

INSULTS = ["gloptwit", "wyxface", "fjordcow"]


def make_training_examples(spark, texts, labels, label_column):
    labels_df = table(
        spark,
        [
            {"doc_id": doc_id, label_column: label}
            for doc_id, label in enumerate(labels)
        ],
        "labels",
    )
    return get_training_examples(
        with_conflicting_columns(table(spark, make_documents(texts))),
        labels_df,
        label_column,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    labels = [int(n % 5 == 0) for n in range(600)]
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(INSULTS) * label} {generate_text(rng, 30)}"
        for label in labels
    ]
    return toxicity.train_toxicity(
        make_training_examples(spark, texts, labels, "toxic"), max_rows=300
    )


def test_training_examples_exclude_held_out_and_invalid_labels(spark):
    labels = [None, 7, *[0, 1] * 20]
    expected = [
        (doc_id, labels[doc_id])
        for doc_id in range(2, 42)
        if zlib.crc32(str(doc_id).encode()) % 5
    ]
    assert (
        values(
            make_training_examples(spark, [None] * 42, labels, "toxic"),
            "doc_id",
            "label",
        )
        == expected
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    clean = generate_text(Random(5), 100_000)
    scored_df = toxicity.score_toxicity(
        table(spark, make_documents([clean, f"{clean}\nGLOPTWIT", "wyx", "face"])),
        model,
    )
    assert values(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1), (2, 0), (3, 0)]


def test_features_are_scaled_by_their_log_count_ratios(spark):
    rows = [
        (
            doc_id,
            ("a " if doc_id < 30 else "b ") + chr(0x4E00 + doc_id),
            int(doc_id < 30),
        )
        for doc_id in range(100)
    ]
    classifier = toxicity.train_toxicity(
        spark.createDataFrame(rows, "doc_id long, text string, label int")
    )
    assert sorted(classifier.ratios) == pytest.approx(
        [np.log(1 / 32 / (71 / 72)), np.log(31 / 32 / (1 / 72))]
    )


def make_toxic_text(rng, insult):
    return f"{generate_text(rng, 30)} {insult} {generate_text(rng, 30)}"


def count_rejected(spark, classifier, texts):
    return (
        len(texts)
        - toxicity.drop_toxic(table(spark, make_documents(texts)), classifier).count()
    )


@pytest.mark.parametrize("label", [0, 1])
def test_heavily_duplicated_training_text_does_not_reduce_recall(spark, label):
    rng = Random(1)
    labels = [int(n % 10 == 0) for n in range(600)]
    texts = [make_toxic_text(rng, rng.choice(INSULTS) * toxic) for toxic in labels]
    duplicate_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=6)) for _ in range(300)
    )
    train_df = make_training_examples(
        spark, texts + [duplicate_text] * 300, labels + [label] * 300, "toxic"
    )
    classifier = toxicity.train_toxicity(train_df)
    assert (
        count_rejected(
            spark, classifier, [make_toxic_text(rng, insult) for insult in INSULTS * 10]
        )
        == 30
    )
    assert (
        count_rejected(spark, classifier, [generate_text(rng, 60) for _ in range(30)])
        == 0
    )
    deduplicated_classifier = toxicity.train_toxicity(train_df.dropDuplicates(["text"]))
    assert classifier.buckets.tolist() == deduplicated_classifier.buckets.tolist()


def test_learns_rare_insults_despite_many_more_frequent_ngrams(spark):
    rng = Random(2)
    insults = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(80)]
    doc_insults = insults[:40] * 30 + insults[40:] * 20 + [""] * 6000
    texts = [make_toxic_text(rng, insult) for insult in doc_insults]
    labels = [int(bool(insult)) for insult in doc_insults]
    classifier = toxicity.train_toxicity(
        make_training_examples(spark, texts, labels, "toxic")
    )
    assert (
        count_rejected(
            spark, classifier, [make_toxic_text(rng, insult) for insult in insults]
        )
        == 80
    )
    assert (
        count_rejected(spark, classifier, [generate_text(rng, 60) for _ in range(30)])
        == 0
    )


def test_training_shuffle_size_is_independent_of_iteration_count(
    spark, tmp_path_factory
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    train_df = make_training_examples(
        session, *make_labelled_clusters(Random(3), 40), "toxic"
    )

    def measure_training_shuffle(penalty):
        event_log_dir = tmp_path_factory.mktemp("events")
        return measure_shuffle_bytes(
            spark,
            event_log_dir,
            lambda: toxicity.train_toxicity(train_df, penalty=penalty),
        )

    assert (
        0
        < measure_training_shuffle(4.0)
        == pytest.approx(measure_training_shuffle(1e9), rel=0.01)
    )


def test_unlabelled_texts_are_not_shuffled_when_labels_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    session, rng = spark.newSession(), Random(4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [generate_text(rng, 200) for _ in range(2000)]
    labels = [1, *[None] * 19] * 100
    expected = values(
        make_training_examples(session, texts, labels, "toxic"),
        "doc_id",
        "text",
        "label",
    )
    actual = []
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    df = make_training_examples(session, texts, labels, "toxic")
    shuffle_bytes = measure_shuffle_bytes(
        session, tmp_path, lambda: actual.extend(values(df, "doc_id", "text", "label"))
    )
    assert actual == expected and 0 < shuffle_bytes < sum(map(len, texts)) / 10


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        table(
            spark,
            make_documents(
                ["wyxface", *EDGE_CASE_TEXTS], [None] * (len(EDGE_CASE_TEXTS) + 1)
            ),
        )
    )
    toxic_row, null_row, empty_row, *_ = collected(
        toxicity.score_toxicity(docs_df, model)
    )
    assert toxic_row["score"] > 0.5 > null_row["score"] == empty_row["score"] > 0
    assert collected(toxicity.drop_toxic(docs_df, model)) == collected(docs_df)[1:]


@pytest.mark.parametrize("labels", [[], [0] * 20, [0, 0, 0, 1] * 5])
def test_rejects_nothing_when_training_data_is_uninformative(spark, labels):
    texts = [generate_text(Random(0), 60)] * len(labels)
    classifier = toxicity.train_toxicity(
        make_training_examples(spark, texts, labels, "toxic")
    )
    assert toxicity.drop_toxic(
        table(spark, make_documents(EDGE_CASE_TEXTS)), classifier
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        quality.learn_quality_rules(
            make_training_examples(
                spark, texts, [1 - label for label in labels], "quality"
            )
        )
        == []
    )


def test_decision_list_recovers_true_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(4000) for name in "abcd"} for _ in range(2)
    )

    def compute_true_labels(features):
        return (features["a"] > 0.8) | ((features["b"] <= 0.3) & (features["c"] > 0.6))

    rules = learn_rules(
        train_features, compute_true_labels(train_features) ^ (rng.random(4000) < 0.03)
    )
    assert [{condition.feature for condition in rule.conditions} for rule in rules] == [
        {"a"},
        {"b", "c"},
    ]

    test_df = spark.createDataFrame(pa.table(test_features))
    matches = [
        row["rule"]
        for row in collected(
            test_df.select(first_matching_rule(rules, test_df).alias("rule"))
        )
    ]
    assert (
        matches
        == np.select(
            [rule.holds(test_features) for rule in rules], list(map(str, rules)), None
        ).tolist()
    )
    assert (
        np.mean(np.not_equal(matches, None) == compute_true_labels(test_features))
        > 0.98
    )


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(0)
    assert (
        learn_rules({name: rng.random(3000) for name in "abcd"}, rng.random(3000) < 0.1)
        == []
    )


def test_learned_rules_reject_unseen_low_quality_text_and_report_matching_rule(spark):
    def make_corpus(rng):
        transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
        return [transforms[n % 5](generate_text(rng, 80)) for n in range(200)]

    labels = [int(n % 5 < 3) for n in range(200)]
    rules = quality.learn_quality_rules(
        make_training_examples(spark, make_corpus(Random(0)), labels, "quality"),
        max_rows=120,
    )
    docs_df = with_conflicting_columns(
        table(spark, make_documents([*make_corpus(Random(1)), *EDGE_CASE_TEXTS]))
    )
    results = collected(quality.judge_quality(docs_df, rules))
    assert [row["kept"] for row in results] == labels + [False] * len(EDGE_CASE_TEXTS)
    assert (
        results[3]["rule"].startswith("capital_share > ")
        and results[3]["label"] == "mine"
    )
