"""Backtracking against the sentencepiece library itself."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm import pieces
from panelspark.llm.tokens import tokenizer_path

PATH = tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def both():
    return pieces.MergeEncoder(PATH, remember=3000), sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_odd_texts(both):
    fast, library = both
    for text in ["", " ", "   ", "\n", " \n  \n a", "a  b   c", "▁x▁▁y", "<s> </s> <unk> <0x0A>", "日本語 текст 👍🏽!!",
                 "aaaaaaaaaaaaaaaa" * 9, "\x00\x01\x7f", "é ﬁ", "================", "hellohellohello", "\t\ttab", "ꙮ𐍈a𐍈"]:
        assert fast.encode(text) == library.encode(text), text


def test_corpus_words(both, data_root):
    import pyarrow.parquet as pq
    fast, library = both
    texts = [t or "" for t in pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet")).column("text").to_pylist()]
    assert [fast.encode(t) for t in texts] == library.encode(texts)


def test_random_letters(both):
    fast, library = both
    rng = random.Random(6)
    for _ in range(6000):
        text = "".join(rng.choice("aabeehinorst  sst.'\n") for _ in range(rng.randrange(1, 40)))
        assert fast.encode(text) == library.encode(text), text


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=30))
def test_any_text(both, text):
    assert both[0].encode(text) == both[1].encode(text)


def test_table(spark, both):
    library = both[1]
    rows = [(1, None, "x"), (2, "", "y"), (3, "One  two\n", "z"), (3, "One  two\n", "z"), (None, "three", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    assert sorted(r.decoded for r in pieces.encode_texts(docs, PATH).collect()) == sorted(
        library.decode(library.encode(t or "")) for _, t, _ in rows)
    for r in pieces.encoding_digest(docs, PATH).where("doc_id = 3").collect():
        ids = library.encode("One  two\n")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
    assert pieces.encoding_digest(docs.limit(0), PATH).count() == 0
