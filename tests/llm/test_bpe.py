"""Tests for byte-level BPE."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, lit
from tokenizers import Tokenizer

from orderwake.llm import batches, bpe
from orderwake.llm.bpe import ByteBpe
from tests.llm.brute_force import rank_encoder, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support.rows import collected

TEXT_FRAGMENTS = [
    *"    \n\t\r\x0b\x1c\x1f\x7f\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeffaZ7²!©éя語😀\u0301",
    "'s",
    "'ll",
    "the",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(Random(n).choices(TEXT_FRAGMENTS, k=n % 25)) for n in range(3000)),
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(vocabulary_path())


def column(df, expr):
    return [row["value"] for row in collected(df.select(expr.alias("value")))]


@pytest.mark.parametrize(
    ("file", "ranks"),
    [
        ("byte_bpe_50k.tiktoken", "byte_bpe_50k.tiktoken"),
        ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"),
        ("byte_bpe_multi_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, file, ranks):
    byte_bpe = ByteBpe(vocabulary_path(file))
    encoded_df = with_conflicting_columns(
        table(spark, make_documents(TEXTS))
    ).withColumn("ids", byte_bpe.encode("text"))
    rows = collected(encoded_df.select("ids", byte_bpe.decode("ids").alias("text")))
    assert [row["ids"] for row in rows] == [
        rank_encoder(ranks).encode_ordinary(text or "") for text in TEXTS
    ]
    assert [row["text"] for row in rows] == [text or "" for text in TEXTS]


def test_full_cache_does_not_change_token_ids(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHE_BYTES", 5000)
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    ids = column(table(spark, make_documents(TEXTS)), tokenizer.encode("text"))
    assert ids == [rank_encoder().encode_ordinary(text or "") for text in TEXTS]


def test_offsets_match_whole_text_encoding(spark, tokenizer):
    reference = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    reference.encode_special_tokens = True
    expected = reference.encode_batch(
        [text or "" for text in TEXTS], add_special_tokens=False
    )
    actual = column(
        table(spark, make_documents(TEXTS)), tokenizer.encode_with_offsets("text")
    )
    assert [[(token["start"], token["end"]) for token in row] for row in actual] == [
        row.offsets for row in expected
    ]
    assert [[token["id"] for token in row] for row in actual] == [
        row.ids for row in expected
    ]


def test_decode_joins_multibyte_characters_and_replaces_incomplete_ones(
    spark, tokenizer
):
    ids = rank_encoder().encode_ordinary("a😀b")
    assert len(ids) == 4
    df = spark.createDataFrame(
        [(ids,), (ids[:2],), (ids[2:],), ([],), (None,)], "ids array<int>"
    )
    assert column(df, tokenizer.decode_bytes("ids")) == [
        "a😀b".encode(),
        b"a\xf0\x9f\x98",
        b"\x80b",
        b"",
        b"",
    ]
    assert column(df, tokenizer.decode("ids")) == ["a😀b", "a\ufffd", "\ufffdb", "", ""]
    assert column(df, tokenizer.decode_each("ids")) == [
        ["a", "", "😀", "b"],
        ["a", "\ufffd"],
        ["\ufffd", "b"],
        [],
        [],
    ]


def test_byte_mapping_is_printable_and_reversible():
    chars = bpe.to_characters(bytes(range(256)))
    assert (
        chars.isprintable()
        and " " not in chars
        and bpe.to_bytes(chars) == bytes(range(256))
    )


@pytest.mark.parametrize("id", [None, -1, 60_000])
def test_decode_raises_on_unknown_token_id(spark, tokenizer, id):
    with pytest.raises(PythonException, match="vocabulary|out of bounds"):
        spark.range(1).select(tokenizer.decode(array(lit(id).cast("int")))).collect()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(vocabulary_path("word_bpe_49k.json"))
