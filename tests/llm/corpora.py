"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "Two\n\nWORDS ",
    "É é É é É é",
    "no\u00a0break\u2003space\u0085next\x1cseparator",
    "nul\x00byte \x00",
    "日本語のテキスト 😀😀 👩‍👩‍👧 e\u0301",
    "it's  they'RE   don't \n\n 1234 5678 <|endoftext|>  ",
    "x" * 3000,
    "ab " * 700,
    "same line\nsame line\n \n \nsame line\r\nsame line",
]

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "_salt",
        "bucket",
        "chunk",
        "copies",
        "cut",
        "decided",
        "digest",
        "draw",
        "first",
        "group",
        "kept",
    ),
    *(
        "label",
        "origin",
        "score",
        "seed",
        "size",
        "spans",
        "start",
        "statistics",
        "threshold",
        "variant",
        "a.b",
    ),
)


def generate_text(rng, n_words):
    """Generate random text from a small synthetic vocabulary, with occasional line breaks."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vé",
        "ond",
        "ip",
        "zu",
        "bar",
        "ne",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 15 + "\n") for word in words).strip()


def replace_random_words(rng, text, n_edits):
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_labelled_clusters(rng, n_clusters):
    """Return texts and labels for near-duplicate clusters with distinct words. Every fourth cluster is labelled 1."""
    originals = [
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(60))
        for _ in range(n_clusters)
    ]
    texts = [
        replace_random_words(rng, original, 15)
        for original in originals
        for _ in range(20)
    ]
    return texts, [int(n // 20 % 4 == 0) for n in range(len(texts))]


def make_documents(texts, ids=None, sources=("web", "web", "books", "Éclair", None)):
    """Build rows for the ``documents`` table."""
    id_text_pairs = zip(ids or range(len(texts)), texts, strict=True)
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": sources[n % len(sources)],
            "n_chars": len(text or ""),
        }
        for n, (doc_id, text) in enumerate(id_text_pairs)
    ]


def make_edge_case_documents():
    """Build rows with edge-case texts, a very long text, exact and near duplicates, and a widely shared passage."""
    rng = Random(1)
    passage = generate_text(rng, 60)
    duplicate_text = generate_text(rng, 70)
    long_text = generate_text(rng, 45_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[duplicate_text] * 60,
        long_text,
        replace_random_words(rng, long_text, 40),
    ]
    for size in (20, 80, 200):
        original = generate_text(rng, size)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(15)
        ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 90))} {passage} {generate_text(rng, 5)}"
        for _ in range(25)
    ]
    texts += [generate_text(rng, rng.randint(1, 150)) for _ in range(30)]
    return make_documents(
        texts, [*rng.sample(range(-500, 500), len(texts) - 2), -(2**63), 2**63 - 1]
    )


def table(spark, rows, name="documents"):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[name]))


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(data_dir, **tables):
    """Write the corpus tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)
