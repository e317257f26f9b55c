"""Encoding and decoding by a tokenizer file against the public library."""

from __future__ import annotations

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import byte_pairs
from ledgerloom.llm.word_pairs import decode_words, encode_words, read_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equal_to_public_library_and_back(spark):
    """Made-up texts with endings, odd blanks, repeated letters, new scripts and strings of added tokens."""
    rnd = random.Random(2)
    signs = ["'", "s", "ll", "re", " ", "  ", "\n", "\xa0", "é", "中文", "1", "²", "!", "_", "The", "😀", "\r\n", "x" * 300, "aaaa", "\0", "Ᲊ", "<|endoftext|>", "<|end"]
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 30))) for _ in range(400)]
    texts += ["".join(rnd.choice("abcdefgh") for _ in range(5000)), " " * 20001, "no"]
    library, vocabulary = Tokenizer.from_file(PATH), read_vocabulary(PATH)
    table = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)] + [(None, None, 1, "x")] * 2, "doc_id long, text string, ids int, decoded string")
    rows = decode_words(encode_words(table, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = texts[row.doc_id] if row.doc_id is not None else ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids and row.decoded == text


def test_broken_ids_decode_like_the_library(spark):
    vocabulary, library = read_vocabulary(PATH), Tokenizer.from_file(PATH)
    lists = [library.encode("é中😀", add_special_tokens=False).ids[k:] for k in range(4)] + [[], None]
    rows = decode_words(spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>"), vocabulary).collect()
    assert {row.doc_id: row.decoded for row in rows} == {i: library.decode(ids or [], skip_special_tokens=False) for i, ids in enumerate(lists)}


def test_empty_table_and_unsupported_files(spark, tmp_path):
    assert encode_words(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary(PATH)).count() == 0
    with open(PATH, encoding="utf-8") as file:
        settings = json.load(file)
    (tmp_path / "lower.json").write_text(json.dumps(settings | {"normalizer": {"type": "Lowercase"}}))
    with pytest.raises(ValueError):
        read_vocabulary(str(tmp_path / "lower.json"))


def test_words_with_one_hash_keep_their_own_ids(spark):
    """Two different words made up so that polynomial hashes modulo 2**64 agree."""
    first = "a"
    while len(first) < 2048:
        first += first.translate(str.maketrans("ab", "ba"))
    second = first.translate(str.maketrans("ab", "ba"))
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(0, f"{first} {second} word {first}"), (1, second)], "doc_id long, text string").coalesce(1)
    texts = {row.doc_id: bytes(row.decoded).decode() for row in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()}
    assert texts == {0: f"{first} {second} word {first}", 1: second}
