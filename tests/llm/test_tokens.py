"""Piece-wise encoding against the tokenizers library on whole texts."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelspark.llm.tokens import WordEncoder, tokenizer_path

PATH = tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def both():
    return WordEncoder(PATH, remember=200), Tokenizer.from_file(PATH)


def same(both, texts):
    fast, library = both
    got = [x.tolist() for x in fast.encode(texts)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_odd_texts(both):
    same(both, ["", " ", "Don't stop, they've said 'so'", "a_b-c--d 12ab34", "ΑΣ' ΑΣ ΣΑΣ. x", "état, café",
                "x y z\x1cq\x85r", "a<|endoftext|>b <|startoftext|>", "5 < 6 <| 7", "naïve ÀÉ ß ÿ × ÷ µ ª",
                "日本語 текст 👍🏽!!", "\x00 \x0b\x0c", "İstanbul ŒUVRE", "word%%% the&&& of###", "≠ a,́ b"])


def test_random_mixtures(both):
    rng = random.Random(1)
    parts = ["the", "The", "thanha", ",", "'", "'s", "’s", " ", "\n", "é", "É", "7", "!!", "_", "<", "|", "́", "Σ", "…"]
    same(both, ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)])


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_any_text(both, text):
    same(both, [text])
