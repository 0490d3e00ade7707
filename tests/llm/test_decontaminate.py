"""Benchmark passages in documents against a search of every window, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from panelspark.llm import decontaminate

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window):
    owners = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for s in range(len(words) - length + 1 if words else 0):
            owners.setdefault(tuple(words[s:s + length]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for length in {len(w) for w in owners}:
            for s in range(len(words) - length + 1):
                if own := owners.get(tuple(words[s:s + length])):
                    hit |= set(range(s, s + length))
                    found |= own
        out.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def found_in(spark, docs, items, window=10):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, row int")
    items = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, doc_id int")
    rows = decontaminate.contaminated_words(docs, items, window).collect()
    return sorted((tuple(r[:3]) + (r["items"],) for r in rows), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_search_of_every_window(spark, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abÉ9") for _ in range(rng.randrange(1, 4)))
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 4, 7, 9, 10, 11, 30])))) for i in range(12)]
    items += [(items[5][0], items[5][1]), (99, items[4][1]), (None, "without an id " * 4), (50, None), (51, " -- ")]
    docs = [(0, None), (1, ""), (2, "...")]
    for i in range(3, 60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            part = (rng.choice(items)[1] or "x").split()
            parts += part[rng.randrange(len(part)) // 2:] if part else []
            parts += [word() for _ in range(rng.randrange(0, 9))]
        docs.append((i, rng.choice([" ", "-", ",\n"]).join(p.upper() if rng.random() < 0.2 else p for p in parts)))
    docs += [docs[-1], docs[-2], (None, docs[-1][1])]
    assert found_in(spark, docs, items) == expected(docs, items, 10)


def test_a_very_long_text_and_one_very_common_passage(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    filler = " ".join(f"x{i}" for i in range(150_000))
    docs = [(1, f"{filler} {passage} {filler}"), *((i, f"some {passage}") for i in range(2, 300))]
    found = found_in(spark, docs, [(7, passage), (8, passage)])
    assert found == sorted([(1, 300_012, 12, ["7", "8"]), *((i, 13, 12, ["7", "8"]) for i in range(2, 300))], key=str)


def test_empty_tables(spark):
    assert found_in(spark, [], [(1, "a b c")]) == []
    assert found_in(spark, [(1, "a b c")], []) == [(1, 3, 0, [])]
