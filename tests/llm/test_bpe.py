import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfold.llm.bpe import cuts, decode, encode, fragments, round_trip
from skyfold.llm.tokens import FragmentIds, tokenizer_file

NAME = "byte_bpe_50k.json"
PARTS = ["the", "The", " ", "  ", "\n", "\n\n", "\t", "'s", "'", "don't", "!'s", "é", "É'll", " ", " ", "…", "漢字", "한", "👍🏽", "é", "42", "½",
         "<|endoftext|>", "<|", "|>", ".", ",", "%%%", "\x00", "\x1c", "\x85", "zq", "QX", "'re", "_", "\r\n", "ß", "ſ", "x" * 30, "​", "﻿", "$"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_fragments_give_the_ids_of_the_whole_text(library):
    spec, rng = tokenizer_file(NAME), random.Random(4)
    known, cut = FragmentIds(spec), cuts(spec)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(1, 9)))
        found = b"".join(known[f] for f in fragments(text.encode(), cut))
        assert found == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids), text
    assert len(list(fragments("the end of it, then".encode(), cut))) >= 5


def test_round_trip(spark, library):
    texts = [None, "", "Hello there, it's 12 o'clock!\n\n  Yes.", "<|endoftext|>a", "퟿ é" * 3, "long text " * 30_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(2, texts[2], 7)], "doc_id long, text string, ids int")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for i, text in [*enumerate(texts), (2, texts[2])]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, round_trip(docs, tokenizer_file(NAME)).collect())) == sorted(expected)
    assert round_trip(docs.limit(0), tokenizer_file(NAME)).collect() == []


def test_encode_and_decode_apart(spark, library):
    docs = spark.createDataFrame([(1, "é word"), (2, "漢 字")], "doc_id long, text string")
    ids = {row.doc_id: row.ids for row in encode(docs, tokenizer_file(NAME)).collect()}
    assert ids == {1: library.encode("é word").ids, 2: library.encode("漢 字").ids}
    # A lone first byte of a character, an empty list and none at all.
    rows = spark.createDataFrame([(ids[1], "a"), (ids[2], "b"), ([library.token_to_id("Ã")], "c"), ([], "d"), (None, "e")], "ids array<int>, text string")
    found = decode(rows, tokenizer_file(NAME))
    assert found.columns == ["ids", "text", "decoded"]
    assert {row.text: row.decoded for row in found.collect()} == {"a": "é word", "b": "漢 字", "c": "\ufffd", "d": "", "e": ""}


def test_an_earlier_column_of_decoded_text_is_replaced(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    ids = encode(docs, tokenizer_file(NAME)).withColumn("decoded", F.lit(0))
    assert decode(ids, tokenizer_file(NAME)).select("doc_id", "decoded").first() == (1, "a b")
