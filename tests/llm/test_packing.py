"""Packed pieces put together again against the tokenizers library, and the padding they leave."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelspark.llm import packing
from panelspark.llm.tokens import tokenizer_path

PATH = tokenizer_path("word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, offset string"


def test_first_fit_decreasing_equals_plain_search():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.randrange(1, 101) for _ in range(rng.randrange(1, 80))]
        room, expected = [], []
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            at = next((k for k, free in enumerate(room) if free >= sizes[i]), len(room))
            if at == len(room):
                room.append(100)
                expected.append([])
            room[at] -= sizes[i]
            expected[at].append(i)
        assert packing.first_fit_decreasing(sizes, 100) == expected


@pytest.mark.parametrize("group_chars", [8_000_000, 3000])
def test_every_id_lies_in_one_piece(spark, group_chars):
    rng = random.Random(4)
    texts = [None, "", " \n", "One.", "word " * 9000]
    texts += [" ".join(rng.choice(["alpha", "Beta,", "7", "it's", "é"]) for _ in range(rng.randrange(900))) for _ in range(60)]
    docs = spark.createDataFrame([(i * 7, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    rows = packing.pack(docs, PATH, length=256, group_chars=group_chars).collect()
    library, by_doc, by_sequence = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(by_doc[i * 7], key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == expected
        assert {r.doc_tokens for r in pieces} == {len(expected)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        total = sum(r.length for r in pieces)
        assert total <= 256 and total & (total - 1) == 0  # a power of two: no padding


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same", "", ""), (1, "same", "", ""), (None, "same", "", "")], SCHEMA)
    assert sum(r.length for r in packing.pack(docs, PATH).collect()) == 6
    assert packing.pack(docs.limit(0), PATH).count() == 0
