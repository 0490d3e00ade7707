"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint is 64 bits, the majority vote of its text's shingle hashes. Two texts are near
copies when their fingerprints differ in at most ``max_bits`` bits. The index finds all such pairs:

* The 64 bits are cut into ``max_bits + 2`` blocks. Fingerprints that differ in ``max_bits`` bits
  still agree on two whole blocks, so every pair meets under at least one mask of two blocks. The
  masked bits are the upper nodes of the index; Spark deals these nodes over the tasks.
* Under an upper node, fingerprints are sorted by Gray rank, where neighbours differ in few bits.
  Runs of them form lower nodes that keep only the bits which all their fingerprints share and
  which no node above has.
* A search walks down from its upper node and adds up the differing bits of each node it passes.
  Once the sum exceeds ``max_bits``, the whole group below is skipped.

Equal fingerprints are one index entry, so a text copied a million times costs one. An upper node
with more entries than a task should hold is cut into parts, and each two parts meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.forest import spanning_labels
from panelspark.operators.components import link_components
from panelspark.session import materialize, ship_package
from panelspark.sources.tables import read_table

SEED = 42
# Fingerprints below one lower node, from the leaves up.
LEAF, BRANCH = 16, 256
# Search steps held at once while walking the index.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text; 0 if it has no words.

    A-Z are lower-cased, words are split at ASCII white space, repeated shingles count each time,
    and a text of fewer words than a shingle is one shingle. A bit is set if more than half of the
    shingles' XXH64 hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = len(words) - shingle_words + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:count].tolist(), ends[shingle_words - 1:].tolist())),
                         np.uint64, count)
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 15):
        part = hashes[at:at + (1 << 15)]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, code) for every row of ``docs``; code is the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "code": codes.view(np.int64)})

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text).alias("text_hash")).mapInPandas(
        run, "doc_id long, text_hash long, code long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of two blocks out of ``max_bits + 2``, one of which any near pair agrees on."""
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(bits, 2)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the Gray-code order of all 64-bit numbers."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _groups(first: np.ndarray, run: np.ndarray, size: int) -> np.ndarray:
    """Where groups of at most ``size`` consecutive entries begin; none crosses a run."""
    within = np.arange(len(run)) - first[run]
    return np.flatnonzero(within % size == 0)


def _shared(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits on which all codes of each group agree, as (mask, value)."""
    both, any_ = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
    return ~(both ^ any_), both


def near_pairs(codes: np.ndarray, upper: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Index pairs of ``codes`` within ``max_bits`` bits under the same upper node, in blocks.

    ``codes`` must be sorted by (upper, Gray rank); ``upper`` numbers the upper nodes from 0.
    """
    n = len(codes)
    first = np.flatnonzero(np.concatenate([[True], upper[1:] != upper[:-1]]))
    levels = []
    above = None
    for size in (BRANCH, LEAF):
        starts = _groups(first, upper, size)
        mask, value = _shared(codes, starts)
        # Bits that the node above has settled are not compared again.
        new = mask if above is None else mask & ~above[0][np.searchsorted(above[1], starts, "right") - 1]
        levels.append((starts, np.append(starts[1:], n), new, value))
        above = (mask, starts)
    branches, leaves = levels
    leaf_mask = above[0]
    run_end = np.append(first[1:], n)[upper]

    def widen(rows, begin, end):
        """Each row with each node number from begin to end."""
        counts = end - begin
        rows = np.repeat(np.arange(len(rows)), counts)
        offset = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        return rows, begin[rows] + offset

    def walk(query):
        """Pairs of the given codes with later codes of their upper node."""
        begin = np.searchsorted(branches[0], query, "right") - 1
        end = np.searchsorted(branches[0], run_end[query])
        pick, node = widen(query, begin, end)
        query = query[pick]
        far = np.bitwise_count((codes[query] ^ branches[3][node]) & branches[2][node])
        keep = far <= max_bits
        query, node, far = query[keep], node[keep], far[keep]
        pick, leaf = widen(query, np.searchsorted(leaves[0], branches[0][node]),
                           np.searchsorted(leaves[0], branches[1][node]))
        query = query[pick]
        far = far[pick] + np.bitwise_count((codes[query] ^ leaves[3][leaf]) & leaves[2][leaf])
        keep = (far <= max_bits) & (leaves[1][leaf] > query + 1)
        query, leaf, far = query[keep], leaf[keep], far[keep]
        pick, other = widen(query, leaves[0][leaf], leaves[1][leaf])
        query, leaf = query[pick], leaf[pick]
        far = far[pick] + np.bitwise_count((codes[query] ^ codes[other]) & ~leaf_mask[leaf])
        keep = (far <= max_bits) & (other > query)
        return query[keep], other[keep]

    # Entries alone under their upper node have no partner; the rest go in blocks of bounded work.
    query = np.flatnonzero(run_end - np.arange(n) > 1)
    work = np.cumsum(run_end[query] - query)
    at = 0
    while at < len(query):
        done = work[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(work, done + FRONTIER, "right")))
        yield walk(query[at:to])
        at = to


def hamming_links(codes: DataFrame, max_bits: int = 3, unit_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that connect every two ``node``s whose ``code``s differ in at most max_bits bits.

    ``codes`` holds distinct codes with one node each. Within a task, links are reduced to those
    that keep its groups connected, so n near copies give about n links, not n * n.
    """
    masks = np.array(block_masks(max_bits), np.uint64).view(np.int64).tolist()
    nodes = (codes.select("code", "node", F.posexplode(F.array(
        *[F.col("code").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "pattern"))
        .withColumn("upper", F.xxhash64("mask", "pattern")))
    # Upper nodes too large for one task: at most (all entries / unit_rows) of them.
    large = (nodes.groupBy("upper").count().where(F.col("count") > unit_rows)
             .select("upper", F.ceil(F.col("count") / unit_rows).cast("int").alias("parts")))
    units = max(1, codes.count() * len(masks) // unit_rows)
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    dealt = (nodes.join(F.broadcast(large), "upper", "left")
             .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1)))
                                            .otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
             .withColumn("unit", F.when(F.col("parts").isNull(), F.pmod("upper", F.lit(units)))
                         .otherwise(F.xxhash64("upper", F.least(part, "other"), F.greatest(part, "other"))))
             .select("unit", "upper", "code", "node"))
    ship_package(codes.sparkSession)

    def run(unit: pd.DataFrame) -> pd.DataFrame:
        code = unit["code"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(code), unit["upper"].to_numpy()))
        code, node, upper = code[order], unit["node"].to_numpy()[order], unit["upper"].to_numpy()[order]
        upper = np.cumsum(np.concatenate([[0], upper[1:] != upper[:-1]]))
        left = right = np.empty(0, np.int64)
        for a, b in near_pairs(code, upper, max_bits):
            left, right = np.concatenate([left, a]), np.concatenate([right, b])
            if len(left) > 4 * len(code) + FRONTIER:
                label = spanning_labels(len(code), left, right)
                left = np.flatnonzero(label != np.arange(len(code)))
                right = label[left]
        label = spanning_labels(len(code), left, right)
        left = np.flatnonzero(label != np.arange(len(code)))
        return pd.DataFrame({"a": node[left], "b": node[label[left]]}).drop_duplicates()

    return dealt.groupBy("unit").applyInPandas(run, "a long, b long").where("a != b").distinct()


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, code, component_id) for every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits, transitively;
    component_id is the smallest doc_id reachable, the row's own included. Texts without words,
    null ones too, have fingerprint 0 and are linked like any others. Rows without a doc_id link
    nothing; they get the component of an equal fingerprint, or null. Repeated rows stay repeated.
    """
    codes = materialize(fingerprints(docs, shingle_words))
    entries = (codes.where("doc_id IS NOT NULL").groupBy("code").agg(F.min("doc_id").alias("node")))
    found = link_components(hamming_links(entries, max_bits))
    named = (entries.join(found, "node", "left")
             .select("code", F.coalesce("component", "node").alias("component_id")))
    return codes.join(named, "code", "left").select("doc_id", "code", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest doc_id among its near copies."""
    found = simhash_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near copies, the one with the smallest doc_id.

    Rows without a doc_id are compared like all others; one of them stays if nothing in its group has a
    doc_id. Of rows that repeat both doc_id and text, one stays.
    """
    codes = materialize(fingerprints(docs, shingle_words))
    links = hamming_links(codes.select("code", F.col("code").alias("node")).distinct(), max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    chosen = (codes.groupBy("code").agg(first.alias("row"))
              .join(link_components(links).withColumnRenamed("node", "code"), "code", "left")
              .groupBy(F.coalesce("component", "code")).agg(F.min("row").alias("row"))
              .select(F.col("row.doc_id").alias("chosen_id"), F.col("row.text_hash").alias("chosen_hash")))
    copies = codes.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    chosen = materialize(chosen.join(copies, F.col("chosen_id").eqNullSafe(F.col("doc_id"))
                                     & (F.col("chosen_hash") == F.col("text_hash")))
                         .select("chosen_id", "chosen_hash", "copies"))
    text_hash = F.xxhash64(F.col("text").cast("string"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("chosen_id")) & (text_hash == F.col("chosen_hash"))
    once = docs.join(chosen.where("copies = 1"), same, "left_semi").select(docs.columns)
    repeated = chosen.where("copies > 1")
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, same, "left_semi").withColumn("_text_hash", text_hash)
                      .dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns))
