from __future__ import annotations

import math
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "https://example.org",
        "https://ORG/",
        "https://EXAMPLE.org/es/x?a=/b#c",
    ),
    *(
        "http://a.b.example.org/en/17",
        "http://example.org/en/27",
        "http://badexample.org/es/",
        "http://x.com?/de/",
    ),
    *(
        "http://x.net/y.com/de/",
        "http://x.com/DE/",
        "ftp://É.com/de/\n",
        "http://x.com:80/de/",
        "a://b://c.org/",
    ),
    *(
        "http://x.com/fr/setup.exe",
        "http://x.net/setup.exe",
        "http://x.com/de/" + "y" * 20_000,
        "http://.org/",
    ),
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [math.nan] + [1.0] * 15,
    [-math.inf] + [1.0] * 15,
]


@pytest.fixture(scope="session")
def corpus_dirs(data_dirs, tmp_path_factory):
    """Return corpus directories by name: sample tables, small edge-case tables, and empty tables."""
    rng, docs = Random(2), make_edge_case_documents()
    flags = [None, 0, 0, 1]
    labels = [
        {
            "doc_id": doc["doc_id"],
            "quality": rng.choice(flags),
            "toxic": rng.choice(flags),
        }
        for doc in docs
    ]
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "e" * 99,
        generate_text(rng, 40),
        generate_text(rng, 60_000),
    ]
    pages = [
        {"page_id": 500 - 7 * n, "url": url, "html": rng.choice(bodies)}
        for n, url in enumerate(EDGE_CASE_URLS * 4)
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(120)]
    vectors = EDGE_CASE_VECTORS + vectors + vectors[:1] * 60
    embeddings = [
        {"vec_id": 25 * n - 500, "embedding": vector}
        for n, vector in enumerate(vectors)
    ]
    edge_case_tables = {
        "documents": docs,
        "labels": labels,
        "pages": pages,
        "embeddings": embeddings,
    }
    return {
        "sample": data_dirs["larger"],
        "awkward": write_corpus(
            tmp_path_factory.mktemp("awkward-corpus"), **edge_case_tables
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus")),
    }
