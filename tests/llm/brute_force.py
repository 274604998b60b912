"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import math
import os
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def digest(data):
    return sha256(data).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return text.encode().lower().decode()


def compute_source_targets(sizes, weights, budget=1.0, max_epochs=3):
    """Compute each source's target size by weight, capping one source at a time at ``max_epochs`` epochs."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weights[source] / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped[over_cap[0]] = max_epochs * sizes[over_cap[0]]
    return capped


def find_base_secrets(text, group=2):
    """Return (kind, start, end) per fixed-pattern match. Assignment spans cover just the value unless ``group=0``."""
    names = "|".join(
        "".join(f"[{c}{c.upper()}]" for c in name)
        for name in ("password", "passwd", "secret", "token")
    )
    assignment_pattern = rf"""({names}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(findings, key=lambda finding: finding[1])


def jaccard_components(rows, width, percent):
    """Compute the expected Jaccard join output by comparing all pairs of documents."""
    tokens = [words(lower(row["text"] or "")) for row in rows]
    shingles = [
        {tuple(doc[i : i + width]) for i in range(max(len(doc) - width + 1, bool(doc)))}
        for doc in tokens
    ]
    valid_indices = [
        i for i, row in enumerate(rows) if shingles[i] and row["doc_id"] is not None
    ]
    graph = {i: [] for i in range(len(rows))}
    for i in valid_indices:
        for j in valid_indices:
            overlap = len(shingles[i] & shingles[j])
            if i != j and 100 * overlap >= percent * (
                len(shingles[i]) + len(shingles[j]) - overlap
            ):
                graph[i].append(j)
    labels = [row["doc_id"] for row in rows]
    while (
        new_labels := [
            min(labels[j] for j in [i, *neighbours]) for i, neighbours in graph.items()
        ]
    ) != labels:
        labels = new_labels
    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingles[i]),
            "component_id": labels[i],
            "n_links": len(graph[i]),
        }
        for i, row in enumerate(rows)
    ]


def match_site_rule(url, rules):
    """Return the URL's host and path, and the name and verdict of the longest matching site rule."""
    without_scheme = url.partition("://")[2] if url else ""
    address = re.split("[?#]", without_scheme)[0]
    host = lower(address.partition("/")[0])
    path = address[len(host) :]
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, best and best.host + best.path, best and best.verdict


def compute_base_statistics(text):
    tokens = words(text)
    trigram_counts = Counter(zip(tokens, tokens[1:], tokens[2:], strict=False))
    repeated = {
        i + j
        for i in range(len(tokens) - 2)
        if trigram_counts[tuple(tokens[i : i + 3])] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    }


def vocabulary_path(name="byte_bpe_50k.tiktoken"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def rank_encoder(name="byte_bpe_50k.tiktoken"):
    entries = map(bytes.split, vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def remove_duplicate_spans(rows, length):
    """Yield each row's ID, removed spans and remaining bytes, using an index of all ``length``-byte windows."""
    texts = [(row["text"] or "").encode() for row in rows]
    first_doc_by_window = {}
    docs = [(row["doc_id"], text) for row, text in zip(rows, texts, strict=True)]
    for doc_id, text in sorted(pair for pair in docs if pair[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, flag in zip(text, duplicate_mask, strict=True) if not flag
        )


def cosine_similarity(left, right):
    return (
        math.fsum(a * b for a, b in zip(left, right, strict=True))
        / math.hypot(*left)
        / math.hypot(*right)
    )


def find_nearest_neighbours(rows, is_query, k):
    """Map each query ID to the IDs of its ``k`` nearest neighbours by cosine similarity."""
    valid = {
        row["vec_id"]: vector
        for row in rows
        if (vector := row["embedding"])
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    pairs = sorted(
        (q, -cosine_similarity(valid[q], valid[c]), c)
        for q in filter(is_query, valid)
        for c in valid
        if c != q
    )
    return {
        query: [pair[2] for pair in group][:k]
        for query, group in groupby(pairs, key=lambda pair: pair[0])
    }
