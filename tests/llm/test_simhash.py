"""SimHash groups against all pairs compared one by one, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from panelspark.llm import simhash

SCHEMA = "doc_id long, text string, code string, node long"


def slow_fingerprint(text):
    words = []
    for part in (text or "").translate({c: " " for c in range(9, 14)}).split(" "):
        if part:
            words.append("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in part))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, max_bits):
    """Smallest id reachable over codes within max_bits, by repeated scans."""
    label = {i: i for i, _ in codes}
    changed = True
    while changed:
        changed = False
        for i, a in codes:
            for j, b in codes:
                if (a ^ b).bit_count() <= max_bits and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one", "Two words", "a b c", "É é A b \u001c x"]
    for _ in range(25):
        base = [rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(40))
                for _ in range(rng.choice([5, 30, 200]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("  ".join(copy))
    rows = [(i * 3 % 1009, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "one", "x", 1)], SCHEMA)
    got = simhash.simhash_components(docs).collect()
    assert len(got) == len(rows) + 2
    codes = [(i, slow_fingerprint(t)) for i, t, *_ in rows]
    expected = groups(codes, 3)
    assert {r.doc_id: r.code & (2**64 - 1) for r in got if r.doc_id is not None} == dict(codes)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected


def test_links_connect_all_near_codes(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = set(seeds.tolist())
    for s in seeds.tolist():
        for _ in range(12):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            codes.add(s ^ sum(1 << int(b) for b in flips))
    rows = [(c - 2**64 if c >= 2**63 else c, i) for i, c in enumerate(sorted(codes))]
    expected = groups([(n, c & (2**64 - 1)) for c, n in rows], 3)
    table = spark.createDataFrame(rows, "code long, node long")
    for unit_rows in (50_000, 20):  # the small size cuts upper nodes into parts
        links = simhash.hamming_links(table, 3, unit_rows)
        found = {r.node: r.component for r in simhash.link_components(links).collect()}
        assert {n: found.get(n, n) for _, n in rows} == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([(5, text, "a", 1), (2, text, "b", 2), (9, "quite another text here", "c", 3)], SCHEMA)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9]


def test_rows_without_an_id_and_repeated_rows(spark):
    text, other = " ".join(f"word{i}" for i in range(300)), " ".join(f"term{i}" for i in range(300))
    rows = [(5, text, "a", 1), (5, text, "a", 1), (7, text, "a", 1), (None, text, "b", 2), (None, other, "c", 3),
            (None, other, "c", 3), (None, "alone without an id", "d", 4), (8, "first of two texts", "e", 5),
            (8, "second and quite another one", "e", 5)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[4], *rows[6:]], key=str)


def test_empty_table(spark):
    assert simhash.keep_one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0
    assert simhash.simhash_components(spark.createDataFrame([], SCHEMA)).count() == 0
