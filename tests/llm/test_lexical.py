"""Ranked documents against a plain scoring of every item and document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelspark.llm import lexical

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def expected(docs, items, k):
    docs = [(i, terms_of(t)) for i, t in docs if i is not None]
    texts, words = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    df = Counter(x for _, t in docs for x in set(t))
    asked = {}
    for item_id, text in items:
        if item_id is not None:
            asked.setdefault(item_id, set()).update(terms_of(text))
    out = []
    for item_id, terms in asked.items():
        scored = []
        for doc_id, t in docs:
            uses, m = Counter(t), 10 + 90 * len(t) * texts // max(1, words)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[x] + 1))) * (10**9 * uses[x] // (1000 * uses[x] + 8 * m))
                        for x in terms if uses[x])
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def found_in(spark, docs, items, k=10, **options):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in docs], "doc_id long, text string, score int, item_id string")
    items = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, rank int")
    return sorted(map(tuple, lexical.ranked_documents(docs.repartition(3), items, k, **options).collect()))


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: f"t{min(int(rng.expovariate(0.05)), 200)}"
    text = lambda most: rng.choice([" ", "-", "; "]).join(word() for _ in range(rng.randrange(most)))
    docs = [(i, text(60)) for i in range(150)] + [(200, None), (201, ""), (None, text(50))]
    docs += [(i, docs[i - 300][1].upper()) for i in range(300, 340)]  # equal scores
    docs.append(docs[3])
    items = [(i, text(25)) for i in range(30)] + [(50, None), (51, "..."), (52, "unheard"), (None, "t1 t2")]
    return docs, [*items, items[4], (5, "t7 t8 é"), (60, items[6][1] + " t9")]


@pytest.mark.parametrize("pass_terms", [10**6, 60])
def test_equals_a_plain_scoring(spark, pass_terms):
    docs, items = made_up(1)
    assert found_in(spark, docs, items, pass_terms=pass_terms) == expected(docs, items, 10)


def test_shared_parts_give_the_sums_of_all_terms():
    rng = np.random.default_rng(3)
    base = rng.choice(1000, 20, False).astype(np.uint64)
    items = [np.unique(np.concatenate([base[:rng.integers(20)], rng.choice(1000, 5).astype(np.uint64)])) for _ in range(40)]
    items += [items[0], np.empty(0, np.uint64)]
    queries = lexical.SharedQueries.mine(items)
    matrix = rng.integers(0, 10**9, (len(queries.terms), 7))
    own = [matrix[np.searchsorted(queries.terms, x)].sum(0) for x in items]
    assert (queries.scores(matrix) == np.array(own)).all()
    assert queries.nodes < 1 + sum(map(len, items))


def test_a_very_long_text_among_many_copies(spark):
    long = " ".join(f"x{i}" for i in range(120_000)) + " needle"
    docs = [(1, long), *((i, "needle here") for i in range(2, 500)), (600, "other")]
    assert found_in(spark, docs, [(7, "a needle")], 3) == expected(docs, [(7, "a needle")], 3)


def test_empty_tables(spark):
    assert found_in(spark, [], [(1, "a b")]) == []
    assert found_in(spark, [(1, "a b")], []) == []
