"""Vector codes against a full comparison in every round, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.llm import ball_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string, codes int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, l, "x", 1) for i, v, l in rows], SCHEMA).repartition(3)


def expected(rows, entries):
    """{vec_id: (codes, error)} and the codebooks, by comparing every part with every entry."""
    rows = sorted((i, [int(np.floor(1024 * float(np.float32(x)))) for x in v]) for i, v, _ in rows)
    ids, whole = [i for i, _ in rows], np.array([v for _, v in rows], np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:entries].copy()
        for step in range(5):
            far = ((part[:, None] - book) ** 2).sum(2)
            own = far.argmin(1)
            if step < 4:
                for e in set(own.tolist()):
                    book[e] = part[own == e].sum(0) // (own == e).sum()
        codes.append(own)
        errors = errors + far.min(1)
        books.append(book)
    return {i: (bytes(c), e) for i, c, e in zip(ids, np.array(codes, np.uint8).T.tolist(), errors.tolist())}, books


@pytest.mark.parametrize("seed, entries", [(1, 256), (2, 20), (3, 7)])
def test_equals_a_full_comparison(spark, seed, entries):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (30, 12))
    vectors = centres[rng.integers(0, 30, 400)] + rng.normal(0, rng.choice([0.001, 0.1, 0.5], (400, 1)), (400, 12))
    vectors[50:90] = vectors[50]  # copies, also among the first entries
    vectors[5], vectors[7] = 0, vectors[6]
    vectors[200:] = np.round(vectors[200:], 1)  # ties
    rows = [(3 * i, v.tolist(), i % 5 if i % 7 else None) for i, v in enumerate(vectors)]
    left_out = [(1, None, 1), (4, [1.0] * 11 + [None], 1), (7, [float("nan")] * 12, 1), (10, [float("inf")] * 12, 1), (13, [1.0], 1), (16, [], 1)]
    coded, books = ball_codes.coded_vectors(frame(spark, rows + left_out), entries=entries)
    want, want_books = expected(rows, entries)
    assert {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in coded.collect()} == want
    assert all((a == b).all() for a, b in zip(books, want_books))


def test_rings_leave_the_nearest_entry_unchanged():
    rng = np.random.default_rng(5)
    rows, entries = rng.integers(-30, 30, (3000, 4)).astype(float), rng.integers(-30, 30, (64, 4)).astype(float)
    entries[9] = entries[3]
    own, far = ball_codes.nearest_entries(rows, entries)
    last = np.where(rng.random(3000) < 0.6, own, rng.integers(0, 64, 3000)).astype(np.uint8)
    again = ball_codes.nearest_entries(rows, entries, last)
    assert (again[0] == own).all() and (again[1] == far).all()


def test_query_adds_errors_by_label(spark, scratch):
    rows = [(i, [i % 9 / 7, 0.5, -0.25, i / 900], None if i % 3 else i % 2) for i in range(600)]
    rows += [rows[4], rows[4], (None, [0.1, 0.2, 0.3, 0.4], 1)]  # repeated rows and one without an id
    frame(spark, rows).write.parquet(f"{scratch}/embeddings.parquet")
    found = ball_codes.vector_codes(spark, scratch).collect()
    assert len(found) == 603 and len({r["codebooks_sha256"] for r in found}) == 1
    labels = {i: l for i, _, l in rows}
    totals = {}
    for r in found:
        totals[labels[r["vec_id"]]] = totals.get(labels[r["vec_id"]], 0) + r["error"]
    assert all(r["label_error"] == totals[labels[r["vec_id"]]] and len(r["code"]) == 8 for r in found)


def test_no_vectors(spark):
    coded, books = ball_codes.coded_vectors(frame(spark, [(1, None, 1)]))
    assert coded.collect() == []
    assert ball_codes.coded_vectors(frame(spark, []))[0].collect() == []
