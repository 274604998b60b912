"""Allow or block URLs by site rules and glob rules, all matched in one pass over each canonical URL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from orderwake.llm.batches import Kernel, map_texts, make_struct_array, sanitize_text
from orderwake.llm.frames import MAX_BROADCAST_BYTES, pack_columns, unpack_columns
from orderwake.llm.glob_automaton import GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks URLs on a host and all its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        host = escape(
            self.host.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        if "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(f"{self.name} is not a host followed by a path")
        paths = [f"{escape(self.path)}**"] if self.path else ["", "/**"]
        return [subdomain + host + path for subdomain in ("", "*.") for path in paths]


@dataclass(frozen=True)
class GlobRule:
    """Allows or blocks URLs whose concatenated host and path match a ``GlobAutomaton`` pattern."""

    verdict: str
    pattern: str


def build_host_word_rules(verdict: str, words: Sequence[str]) -> tuple[GlobRule, ...]:
    """Build rules that match hosts containing any of ``words``.

    A word must be followed by a dot, hyphen or digit, and must either start the host or follow such a character.
    """
    prefixes = ("", "*[0-9.-]")
    return tuple(
        GlobRule(verdict, f"{prefix}{escape(word)}[0-9.-]**")
        for word in words
        for prefix in prefixes
    )


# Hostname keywords that indicate gambling, pharmacy spam or pornography.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "casinos",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
SPAM_HOST_RULES = build_host_word_rules(BLOCK, SPAM_WORDS)

# URLs that rarely serve prose: ad servers, account and shopping pages, and binary downloads.
NON_CONTENT_RULES = tuple(
    GlobRule(BLOCK, pattern)
    for pattern in (
        *("ads.**", "adserver.**", "tracker.**"),
        *(
            "**/cart",
            "**/cart/**",
            "**/cgi-bin/**",
            "**/checkout/**",
            "**/login",
            "**/login[./]**",
            "**/wp-admin/**",
        ),
        *("*/**.apk", "*/**.dmg", "*/**.exe", "*/**.iso", "*/**.msi", "*/**.zip"),
    )
)
DEFAULT_GLOBS = SPAM_HOST_RULES + NON_CONTENT_RULES


def filter_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    glob_rules: Sequence[GlobRule] = DEFAULT_GLOBS,
    default: str = ALLOW,
) -> DataFrame:
    """Apply the rules to each ``url``, adding or replacing ``host``, ``path``, ``rule``, ``glob`` and ``verdict``.

    The longest matching site rule takes precedence and is recorded in ``rule``; block rules win ties. Otherwise, the
    first matching glob rule applies and is recorded in ``glob``. If no rule matches, the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at the query or fragment. Both are
    empty for a null URL or one without ``://``. Rows are evaluated independently, without a shuffle.
    """
    if invalid_verdicts := {
        default,
        *(rule.verdict for rule in (*site_rules, *glob_rules)),
    } - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {invalid_verdicts.pop()}"
        )
    ranked_sites = sorted(
        site_rules, key=lambda site: (-len(site.name), site.verdict != BLOCK)
    )
    entries = [
        (pattern, site.name, None, site.verdict)
        for site in ranked_sites
        for pattern in site.globs()
    ]
    entries += [(glob.pattern, None, glob.pattern, glob.verdict) for glob in glob_rules]
    patterns, rule_names, glob_patterns, verdicts = (
        pa.array([entry[i] for entry in entries], pa.string()) for i in range(4)
    )
    automaton = GlobAutomaton(patterns.to_pylist())
    outcomes = make_struct_array(rule=rule_names, glob=glob_patterns, verdict=verdicts)
    if automaton.n_bytes + outcomes.nbytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            "too many rules for one automaton; join long lists of plain hosts as a table"
        )

    def make_kernel() -> Kernel:
        return lambda urls: outcomes.take(automaton.first_match(urls))

    parsed = pack_columns(
        pages, extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    match_result = map_texts(
        concat("host", "path"), make_kernel, "rule string, glob string, verdict string"
    )
    return unpack_columns(
        parsed.withColumn("decided", match_result),
        host=col("host"),
        path=col("path"),
        rule=col("decided.rule"),
        glob=col("decided.glob"),
        verdict=coalesce("decided.verdict", lit(default)),
    )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and the path, query or fragment."""
    return translate(
        regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding any query or fragment."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)
