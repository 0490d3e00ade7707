"""Removed passages against a window-by-window search, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from panelspark.llm import repeats

SCHEMA = "doc_id long, text string, spans string, n_chars long"


def kept_words(rows, window):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s:s + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s:s + window])] < i:
                gone |= set(range(s, s + window))
        out[i] = [x for k, x in enumerate(w) if k not in gone]
    return words, out


def texts(window, seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijkl") * rng.randrange(1, 9)
    passages = [[word() for _ in range(rng.randrange(window // 2, 3 * window))] for _ in range(6)]
    passages.append(["same"] * 3 * window)
    rows = [(0, None), (1, ""), (2, "x   y\u001cz\x0bw")]
    for i in range(3, 70):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            p = list(rng.choice(passages))
            if rng.random() < 0.4:
                p[rng.randrange(len(p))] = word()
            if rng.random() < 0.4:
                p = p[rng.randrange(len(p)):]
            parts += p + [word() for _ in range(rng.randrange(0, window))]
        rows.append((rng.randrange(10**6) * 100 + i, rng.choice([" ", "\n"]).join(parts)))
    return rows


@pytest.mark.parametrize(("window", "seed_words"), [(50, 12), (8, 3)])
def test_report_equals_search_of_all_windows(spark, window, seed_words):
    rows = texts(window, window)
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in repeats.repeat_report(docs, window, seed_words).collect()}
    words, kept = kept_words(rows, window)
    assert sum(len(words[i]) - len(kept[i]) for i in words) > 1000
    for i in words:
        assert (got[i].n_words, got[i].n_removed) == (len(words[i]), len(words[i]) - len(kept[i]))
        assert got[i].kept_sha256 == hashlib.sha256(b" ".join(kept[i])).hexdigest()
    cleaned = repeats.remove_repeats(docs, window, seed_words)
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        assert (r.text or "").encode().split() == kept[r.doc_id]
        assert r.text == dict(rows)[r.doc_id] or r.n_chars == len(r.text)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(4, text, "", 0), (4, text, "", 0), (7, text, "", 0), (None, text, "", 0)], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.repeat_report(docs).collect())
    assert got == [(0, 0), (4, 0), (4, 0), (7, 60)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeats.repeat_report(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
