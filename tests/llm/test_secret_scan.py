"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderwake.llm.secret_scan import (
    find_secrets,
    name_sensitivity,
    redact_secrets,
    scan,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support.rows import collected

FRAGMENTS = [
    "PassWord",
    "api_key",
    "ſecret",
    "toKen",
    "AKIA",
    "A1B2C3",
    "0a1b2c3d4e5f",
    "=",
    ":",
    " ",
    '"',
    "é😀",
    "\n",
]


def find_secret_values(text):
    return [text[finding.start : finding.end] for finding in scan(text)]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=500, deadline=None)
def test_base_pattern_findings_match_reference(text):
    base_findings = [
        (finding.kind, finding.start, finding.end)
        for finding in scan(text)
        if finding.kind != "literal"
    ]
    assert base_findings == brute_force.find_base_secrets(text)


@pytest.mark.parametrize(
    "text",
    [
        'db_pwd = "k7!vQ#2m9z"',
        "pwd: str = 'k7!vQ#2m9z'",
        '{"user": "ada", "clientCredential": "k7!vQ#2m9z"}',
        "database:\n  passphrase: k7!vQ#2m9z\n",
        "export AWS_ACCESS_KEY=k7!vQ#2m9z",
        "privateKey := `k7!vQ#2m9z`",
        "'auth' => 'k7!vQ#2m9z',",
        'config["PWD"] = b"k7!vQ#2m9z"',
        "Don't forget: run --db-pass=k7!vQ#2m9z now",
        "<Pwd>k7!vQ#2m9z</Pwd>",
        '<add key="MasterKey" value="k7!vQ#2m9z"/>',
        "- name: DB_PWD\n  value: k7!vQ#2m9z",
        'dsn = "Server=db;Pwd=k7!vQ#2m9z;Timeout=30"',
        'pwd = """k7!vQ#2m9z"""',
        "note:pwd=k7!vQ#2m9z",
        'x = "k7!vQ#2m9z"\ny = x\nlogin(password=y)',
        'x=k7!vQ#2m9z\nPWD="${x}"',
    ],
)
def test_detects_literal_assigned_to_sensitive_name(text):
    assert find_secret_values(text) == ["k7!vQ#2m9z"]


@pytest.mark.parametrize(
    "text",
    [
        'a = "k7!v"\nb = "Q#2m9z"\nsecret = a + b',
        'pwd = "k7!v"\npwd += "Q#2m9z"',
        'a = "k7!v"; pwd = f"{a}Q#2m9z"',
        "$a = 'k7!v'; $pwd = $a . 'Q#2m9z';",
        'pwd = "k7!v" "Q#2m9z"',
    ],
)
def test_detects_secret_concatenated_from_short_literals(text):
    assert find_secret_values(text) == ["k7!v", "Q#2m9z"]


@pytest.mark.parametrize(
    "text",
    [
        'colour = "k7!vQ#2m9z"',
        'x = "k7!vQ#2m9z"\nx = ask()\npwd = x',
        'x = "k7!vQ#2m9z"\nx = ""\npwd = x',
        'pwd = os.getenv("DATABASE_1")',
        'pwd = "${DATABASE_1}"',
        'pwd = "<your password>"',
        'pwd = "************"',
        'pwd_file = "/etc/keys/db1"',
        'if pwd == "k7!vQ#2m9z": pass',
        "The pass: breathtaking.",
        'tokenizer = "byte-bpe-50k"',
    ],
)
def test_benign_text_has_no_false_positives(text):
    assert find_secret_values(text) == []


def test_name_sensitivity_matches_whole_words():
    names = ["dbPassword", "APIKey", "x-auth", "compass", "token_count"]
    assert list(map(name_sensitivity, names)) == [1.0, 1.0, 0.7, 0.0, 0.0]


@pytest.mark.parametrize(
    "line",
    [
        "pwd = pwd + pwd\n",
        'pwd += "ab1"\n',
        "a=",
        "=",
        'a="',
        "a:'''b\n",
        "<a>",
        "a = b + ",
        "a-",
        'a="b" ',
    ],
)
def test_scan_finishes_within_time_limit_on_pathological_input(line):
    start_time = time.process_time()
    scan('pwd = "k7!vQ#2m9z"\n' + line * 30_000 + "=")
    assert time.process_time() - start_time < 10


def test_preserves_input_columns_and_uses_code_point_offsets(spark):
    text = f"😀 é token = \"{'0a1b2c3d' * 5}\" and AKIA{'X7' * 8}"
    docs_df = with_conflicting_columns(
        table(
            spark,
            make_documents(
                [text, text, *EDGE_CASE_TEXTS],
                [None, None, *[1] * len(EDGE_CASE_TEXTS)],
            ),
        )
    )
    first, second, *edge_case_rows = collected(find_secrets(docs_df))
    spans = [
        (secret["kind"], secret["start"], secret["end"], secret["name"])
        for secret in first["secrets"]
    ]
    assert spans == [
        ("assign", 13, 53, "token"),
        ("hex", 13, 53, "token"),
        ("access", 59, 79, None),
    ]
    assert (
        first == second
        and first["spans"] == "mine"
        and all(row["secrets"] == [] for row in edge_case_rows)
    )

    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row["text"] for row in collected(redacted_df)] == [
        '😀 é token = "[SECRET]" and [SECRET]'
    ] * 2 + EDGE_CASE_TEXTS
