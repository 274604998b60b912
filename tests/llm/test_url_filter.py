"""Tests for the glob automaton and the URL filter."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderwake.llm.glob_automaton import GlobAutomaton, escape
from orderwake.llm.url_filter import ALLOW, BLOCK, GlobRule, SiteRule, filter_urls
from tests.llm.corpora import table, with_conflicting_columns
from tests.support.rows import collected

GLOB_TO_REGEX = {
    **{
        "a": "a",
        "/": "/",
        "😀": "😀",
        "?": "[^/]",
        "*b": "[^/]*b",
        "**a": ".*a",
        r"\*": r"\*",
    },
    **{"[a-b]": "[a-b]", "[!a😀]": "[^a😀]", "*?": "[^/]+"},
}
GLOB_ELEMENTS = st.lists(st.sampled_from(sorted(GLOB_TO_REGEX)), max_size=5)


def first_matches(patterns, texts):
    return GlobAutomaton(patterns).first_match(pa.array(texts, pa.string())).to_pylist()


@given(
    st.lists(GLOB_ELEMENTS, max_size=60),
    st.lists(st.text("ab/*😀\n", max_size=7), max_size=20),
)
@settings(max_examples=200, deadline=None)
def test_automaton_matches_sequential_regex_reference(patterns, texts):
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, elements)), re.DOTALL)
        for elements in patterns
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), None)
        for text in texts
    ]
    assert (
        first_matches(["".join(elements) for elements in patterns], texts) == expected
    )


def test_patterns_match_independently_across_machine_words():
    patterns = [f"*.site{n}.example/**" for n in range(2000)] + [
        "x" * 200 + "*y",
        "ab",
        "cd",
    ]
    texts = [f"www.site{n}.example/a/b" for n in range(0, 2000, 13)] + [
        "x" * 205 + "y",
        "x" * 199 + "y",
        "abcd",
    ]
    assert first_matches(patterns, texts) == [*range(0, 2000, 13), 2000, None, None]


def test_escaped_pattern_matches_literally():
    assert first_matches([escape(r"a*[b]?\c")], [r"a*[b]?\c", r"axb!\c"]) == [0, None]


def test_precedence_is_site_rule_then_glob_then_default(spark):
    site_rules = [
        SiteRule(ALLOW, "X.example", ""),
        SiteRule(ALLOW, "x.example", "/a*"),
        SiteRule(BLOCK, "x.example", "/a*"),
    ]
    glob_rules = [GlobRule(BLOCK, "**.pdf"), GlobRule(ALLOW, "*/docs/**")]
    expected = {
        "http://w.x.example": ("X.example", None, ALLOW),
        "http://x.example/ab.pdf": ("X.example", None, ALLOW),
        "http://x.example/a*b": ("x.example/a*", None, BLOCK),
        "http://x.examples/docs/a.pdf?v=1": (None, "**.pdf", BLOCK),
        "http://y.example/docs/": (None, "*/docs/**", ALLOW),
        "http://y.example/old/docs/": (None, None, BLOCK),
        None: (None, None, BLOCK),
    }
    pages_df = with_conflicting_columns(
        table(spark, [{"url": url} for url in [*expected, None]], "pages")
    )
    rows = collected(filter_urls(pages_df, site_rules, glob_rules, default=BLOCK))
    assert {
        row["url"]: (row["rule"], row["glob"], row["verdict"]) for row in rows
    } == expected
    assert len(rows) == len(expected) + 1 and all(
        row["decided"] == row["a.b"] == "mine" for row in rows
    )


def test_spam_filter_matches_only_whole_words_in_host(spark):
    # These hosts are fictitious.
    blocked = [
        "casino.example",
        "m.Casino-royal.example/a",
        "best-pills.example/",
        "24poker7.example/a/b",
    ]
    allowed = [
        "alphabets.example/",
        "spills.example",
        "pokerface.example/",
        "x.example/casino-night",
        "x.poker/a.",
    ]
    pages_df = table(
        spark, [{"url": f"https://{address}"} for address in blocked + allowed], "pages"
    )
    verdicts = {
        row["url"].removeprefix("https://"): row["verdict"]
        for row in collected(filter_urls(pages_df, []))
    }
    assert verdicts == dict.fromkeys(blocked, BLOCK) | dict.fromkeys(allowed, ALLOW)


@pytest.mark.parametrize(
    "rule", [SiteRule("maybe", "x.example"), SiteRule(BLOCK, "x.example", "no-slash")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="not"):
        filter_urls(table(spark, [], "pages"), [rule])
