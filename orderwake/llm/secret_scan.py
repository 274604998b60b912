"""Detect and redact credentials using three fixed regexes and the names that literals are assigned to."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from orderwake.llm.assignments import OPERATOR_CHARACTERS, Constant, find_assignments
from orderwake.llm.batches import map_texts

MIN_SCORE = 0.5
MIN_LITERAL_LENGTH = 6

_SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# (kind, pattern, minimum secret length). The secret is the pattern's last capture group.
PATTERNS = (
    ("assign", re.compile(_SECRET_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 8),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile(r"([0-9a-f]{32,})"), 32),
)
KINDS = ("assign", "access", "hex", "literal")

# Confidence that a name containing one of these words, or word pairs, holds a credential.
SENSITIVE_WORDS = {
    1.0: {
        "accesskey",
        "apikey",
        "passphrase",
        "passwd",
        "password",
        "privatekey",
        "pwd",
        "secret",
    },
    0.9: {
        "credential",
        "credentials",
        "encryptionkey",
        "masterkey",
        "signingkey",
        "token",
    },
    0.7: {"auth", "authorization", "bearer", "pass"},
}
# A name ending in one of these words holds metadata about a credential, not the credential itself.
DESCRIPTIVE_WORDS = {
    *(
        "count",
        "dir",
        "endpoint",
        "env",
        "expiry",
        "field",
        "file",
        "header",
        "hint",
        "label",
        "length",
        "method",
    ),
    *(
        "mode",
        "name",
        "path",
        "policy",
        "prompt",
        "size",
        "timeout",
        "type",
        "uri",
        "url",
        "user",
        "username",
    ),
}

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\$\{?\w+\}?|\{.*\}|%\(?\w+\)?[s%]|\[\w+\]|change_?me|example|(your|my)[-_ ].*"
)
_WORD_OR_VARIABLE = re.compile(r"(?:[^\W\d]|[.!?:-])+")
_PREFILTER_PATTERN = f"{OPERATOR_CHARACTERS}|AKIA|[0-9a-f]{{32}}"

_FINDINGS_TYPE = "array<struct<start: int, end: int, kind: string, name: string, score: double, match_start: int>>"
_FIELD_TYPES = (
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.float64(),
    pa.int32(),
)


class Finding(NamedTuple):
    """A secret at code point offsets ``[start, end)``, with the sensitive name it is assigned to, if any.

    For regex findings, the full match runs from ``match_start`` to ``end`` and includes any assignment keyword.
    """

    start: int
    end: int
    kind: str
    name: str | None = None
    score: float | None = None
    match_start: int | None = None


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or replace ``secrets``: the findings in each row's full ``text``, sorted by start, then by ``KINDS`` order.

    Matches of ``PATTERNS`` are always reported. A literal is also reported if it is assigned to a sensitive name,
    directly or through other constants, and scores at least ``min_score``. Findings of different kinds may overlap.
    Null or empty text has no findings, and each row is scanned independently.
    """
    return_type = pa.list_(pa.struct(zip(Finding._fields, _FIELD_TYPES, strict=True)))
    kernel = _make_prefiltered_kernel(
        lambda text: scan(text, min_score), [], return_type
    )
    return docs.withColumn("secrets", map_texts("text", lambda: kernel, _FINDINGS_TYPE))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace findings in ``text`` with ``mask``, merging overlaps. Nulls and texts without findings are unchanged."""

    def redact(text: str) -> str | None:
        parts, position = [], 0
        for finding in scan(text, min_score):
            if finding.start >= position:
                parts += [text[position : finding.start], mask]
            position = max(position, finding.end)
        return "".join(parts) + text[position:] if parts else None

    kernel = _make_prefiltered_kernel(redact, None, pa.string())
    return docs.withColumn(
        "text", coalesce(map_texts("text", lambda: kernel, "string"), "text")
    )


def scan(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Scan a single text for secrets and return the sorted findings."""
    literals = {
        span: (name, score)
        for span, name, score in _find_sensitive_literals(text, min_score)
    }
    findings = [
        Finding(*span, kind, *literals.get(span, ()), match_start=match_start)
        for kind, pattern, min_length in PATTERNS
        for match_start, span in (
            (match.start(), match.span(pattern.groups))
            for match in pattern.finditer(text)
        )
        if span[1] - span[0] >= min_length
    ]
    findings += [
        Finding(*span, "literal", *literals[span])
        for span in literals.keys() - {f[:2] for f in findings}
    ]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name such as ``dbPassword`` or ``API_KEY`` is to hold a credential."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    terms = {*words, *map(str.__add__, words, words[1:])}
    return max(
        (weight for weight, keywords in SENSITIVE_WORDS.items() if terms & keywords),
        default=0.0,
    )


def _find_sensitive_literals(
    text: str, min_score: float
) -> Iterator[tuple[tuple[int, int], str, float]]:
    """Yield (span, name, score) for each literal in a sensitive value, using its highest-scoring name."""
    weighted = (
        (name_sensitivity(name), name, value) for name, value in find_assignments(text)
    )
    scored = [
        (weight * _score_credential(text, value), name, value)
        for weight, name, value in weighted
        if weight
    ]
    seen = set()
    for score, name, value in sorted(scored, key=lambda entry: -entry[0]):
        stack = [value] if score >= min_score else []
        while stack:
            if (part := stack.pop()) not in seen:
                seen.add(part)
                stack.extend(part.parts)
                if part.span:
                    yield part.span, name, score


def _score_credential(text: str, value: Constant) -> float:
    """Score from 0 to 1 how much a value resembles a credential rather than a placeholder, a variable or prose."""
    if value.length < MIN_LITERAL_LENGTH or (
        value.span and _PLACEHOLDER.fullmatch(text, *value.span)
    ):
        return 0.0
    char_diversity = min(1.0, len(value.characters) / 8)
    if (
        not value.quoted
        and value.span
        and _WORD_OR_VARIABLE.fullmatch(text, *value.span)
    ):
        return 0.4 * char_diversity
    return 0.75 * char_diversity if " " in value.characters else char_diversity


def _make_prefiltered_kernel(
    func: Callable[[str], object], default: object, return_type: pa.DataType
) -> Callable:
    """Build a kernel that applies ``func`` to texts that could contain a secret and returns ``default`` otherwise."""

    def kernel(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            results[row] = func(texts[row].as_py())
        return pa.array(results, return_type)

    return kernel
