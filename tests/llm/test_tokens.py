"""Encoding, decoding and the token store against the tokenizers library."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np
from tokenizers import Tokenizer

from hitrank.llm import bpe, token_store
from hitrank.llm.pieces import Vocabulary


def test_encode_and_decode_as_the_library_does(docs, no_docs, odd_texts, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for row in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        ids = library.encode(odd_texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).count() == 0
    at_once, in_turn = bpe.encode(docs, vocabulary, decoded=True), bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert sorted(at_once.collect()) == sorted(in_turn.collect())


def test_random_words_encode_as_the_library_does(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = bpe.Encoder(Vocabulary.parse(file.read()))
    library, rng = Tokenizer.from_file(vocabulary), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(["the", "and", "in", "tion", "s", "a", "h", "e", " ", "'", ".", "1", "É", "ß", "漢"], k=rng.randrange(25)))
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_letter_encodes_as_in_the_library(vocabulary):
    """Also letters that are newer than Python's own tables."""
    with open(vocabulary, encoding="utf-8") as file:
        encoder = bpe.Encoder(Vocabulary.parse(file.read()))
    texts = [f"a{letter}b {letter} {letter}{letter}1" for letter in map(chr, range(0x20000)) if not "\ud800" <= letter <= "\udfff"]
    wanted = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    wrong = [text for text, want in zip(texts, wanted, strict=True) if np.frombuffer(encoder.encode(text), np.uint32).tolist() != want.ids]
    assert not wrong


def test_token_store_returns_what_was_written(spark, docs, no_docs, odd_texts, vocabulary, scratch):
    library, start = Tokenizer.from_file(vocabulary), 0
    path = os.path.join(scratch, uuid.uuid4().hex)
    token_store.write_tokens(docs, vocabulary, path, block_ids=5000)
    for row in token_store.read_tokens(spark, path).orderBy("doc_id").collect():
        ids = [*library.encode(odd_texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    token_store.write_tokens(no_docs, vocabulary, path + "-empty")
    assert token_store.read_tokens(spark, path + "-empty").count() == 0


def test_elias_fano_selects_every_value_in_little_space():
    rng = np.random.default_rng(3)
    for values in ([0], [5], [0, 0, 0], [1 << 40], np.cumsum(rng.integers(0, 3000, 5000))):
        packed = token_store.EliasFano.pack(np.array(values))
        assert packed.select(np.arange(len(packed))).tolist() == list(values)
    assert len(packed.low) + len(packed.high) < 5000 * 14 / 8
