"""Byte pair encoding against the tokenizers library, and back to the text."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierline.llm import pair_codec
from tierline.llm.pair_codec import PairVocabulary, decode_ids, encode_texts

# Made up for the test: pieces that merge in several ways, odd spaces, and a special string.
PARTS = [
    "a", "b", "ab", "the", "ing", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "é", "中文", "'s", "'re",
    "1", "2020", "!", "...", "====", "😀", "\x00", "<|endoftext|>", "aaaa", "ß", "हिन्दी",
]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def library_ids(definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def unpacked(rows):
    return [np.frombuffer(row, "<u4").tolist() for row in rows]


def test_ids_equal_the_library(definition):
    random.seed(3)
    texts = ["".join(random.choices(PARTS, k=random.randrange(40))) for _ in range(3000)]
    texts += ["a" * 3000, " " * 2000 + "x", "ab" * 2000, ""]
    assert unpacked(PairVocabulary(definition).encode(texts)) == library_ids(definition, texts)


def test_little_memory_gives_the_same_ids(definition, monkeypatch):
    random.seed(4)
    texts = ["".join(random.choices(PARTS, k=200)) for _ in range(50)]
    monkeypatch.setattr(pair_codec, "CHUNK", 50)
    monkeypatch.setattr(pair_codec, "REMEMBERED_BYTES", 5_000)
    monkeypatch.setattr(pair_codec, "REMEMBERED_PAIRS", 10)
    vocabulary = PairVocabulary(definition)
    assert unpacked(vocabulary.encode(texts)) == library_ids(definition, texts)
    assert vocabulary.held < 50_000


def test_rows_and_columns(spark, definition):
    texts = [None, "", "Hello world", "Hello world", "x<|endoftext|>  y", "é" * 50_000]
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, ids int")
    encoded = encode_texts(docs, definition)
    rows = decode_ids(encoded, definition).collect()
    assert unpacked(r["ids"] for r in rows) == library_ids(definition, [t or "" for t in texts])
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert encode_texts(docs.limit(0), definition).collect() == []


def test_ids_of_part_of_a_character_decode_like_the_library(spark, definition):
    ids = library_ids(definition, ["😀"])[0][:1]
    row = spark.createDataFrame([(bytearray(np.array(ids, "<u4").tobytes()),)], "ids binary")
    assert decode_ids(row, definition).first()["decoded"] == Tokenizer.from_str(definition).decode(ids)
