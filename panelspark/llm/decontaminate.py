"""Benchmark passages in training documents, found by winnowing.

A window is ``window`` consecutive words of a benchmark item, or the whole of a shorter item. Each
window's fingerprint is the smallest hash of the runs of GRAM words in it. Equal windows have equal
fingerprints, so a document that holds a window of an item is sure to hold one of its fingerprints.

1. The items' fingerprints go into a bitmap of bounded size, which every task gets.
2. Documents are read once. Where a window's fingerprint is in the bitmap, the hit is extended to the
   hash of the whole window. That leaves almost only windows that an item has.
3. These are joined with the items' windows. What matches marks its words in the document.

If there are so many items that the bitmap lets most windows pass, the join has more to do, but the
result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.words import mixed, word_blocks
from panelspark.session import materialize, ship_package
from panelspark.sources.tables import read_table

WINDOW = 10
GRAM = 5
# Up to so many item windows are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
# Bitmap bits for each item window, and the range of the bitmap's size as a power of two.
BITS_PER_WINDOW, LEAST_BITS, MOST_BITS = 64, 15, 28
_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def run_hashes(words: np.ndarray, start: np.ndarray, length: int, base: np.uint64) -> np.ndarray:
    """The hash of ``length`` words from each of the given places on."""
    total = np.zeros(len(start), np.uint64)
    for k in range(length):
        total = total * base + words[start + k]
    return mixed(total)


def fingerprints(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, fingerprint) of each window of ``length`` words that lies within one text."""
    gram = min(GRAM, length)
    least = run_hashes(words, np.arange(max(0, len(words) - gram + 1)), gram, _LEFT)
    span, width = 1, length - gram + 1
    while span < width and len(least):  # smallest of 2, 4, ... neighbours
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    ends = np.repeat(np.cumsum(counts), counts)[:len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= ends)
    return start, least[start]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, length, print, left, right) of every window of the items; two hashes tell a window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, counts in word_blocks(batch):
                owner = np.repeat(np.arange(len(counts)), counts)
                for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
                    start, prints = fingerprints(words, counts, length)
                    whole = (length == window) | (counts[owner[start]] == length)
                    start, prints = start[whole], prints[whole]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("item_id").take(pa.array(owner[start])), pa.array(np.full(len(start), length, np.int32)),
                         _signed(prints), *(_signed(run_hashes(words, start, length, b)) for b in (_LEFT, _RIGHT))],
                        ["item_id", "length", "print", "left", "right"])

    return items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        run, "item_id string, length int, print long, left long, right long")


def _bitmap(prints: DataFrame, bits: int) -> np.ndarray:
    """2 ** ``bits`` bits, of which those of the given fingerprints are set."""
    place = F.shiftrightunsigned("print", 64 - bits) + 1
    parts = prints.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros((1 << (bits - 15), 4096), np.uint8)  # a part has 2 ** 15 bits
    for part, value in parts:
        out[part - 1] = np.frombuffer(value, np.uint8)
    return out.ravel()


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``docs``: the words that benchmark items share.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. ``items`` are the
    distinct item_ids, as sorted texts, of which a window occurs; ``n_hit`` counts the words within any
    such window. Each row is judged by its own text, also if a doc_id repeats. Null texts and texts
    without words have and match nothing. An item without an item_id marks words but is not listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = materialize(item_windows(items, window))
    sizes = known.groupBy("length").count().collect()  # at most ``window`` rows
    lengths, count = sorted(r["length"] for r in sizes), sum(r["count"] for r in sizes)
    bits = int(np.clip((BITS_PER_WINDOW * count).bit_length(), LEAST_BITS, MOST_BITS))
    bitmap = _bitmap(known, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, counts in word_blocks(batch):
                first = np.cumsum(counts) - counts
                owner = np.repeat(np.arange(len(counts)), counts)
                found = []
                for length in lengths:
                    start, prints = fingerprints(words, counts, length)
                    place = prints >> np.uint64(64 - bits)
                    start = start[(bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
                    left, right = (run_hashes(words, start, length, b) for b in (_LEFT, _RIGHT))
                    found.append((owner[start], start - first[owner[start]], np.full(len(start), length), left, right))
                doc, start, length, left, right = map(np.concatenate, zip(*found)) if found else np.empty((5, 0), np.uint64)
                order = np.argsort(doc, kind="stable")
                windows = pa.StructArray.from_arrays(
                    [pa.array(start[order].astype(np.int64)), pa.array(length[order].astype(np.int32)),
                     _signed(left[order]), _signed(right[order])], ["start", "length", "left", "right"])
                ends = np.cumsum(np.bincount(doc.astype(np.int64), minlength=len(counts)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), windows)],
                    ["doc_id", "n_words", "windows"])

    judged = materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(run, "doc_id long, n_words long, windows array<struct<start: long, length: int, left: long, right: long>>")
        .withColumn("row", F.monotonically_increasing_id()))
    owners = known.groupBy("left", "right").agg(F.collect_set("item_id").alias("owners"))
    if count <= BROADCAST_WINDOWS:
        owners = F.broadcast(owners)
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    hits = (judged.where(F.size("windows") > 0).select("row", F.inline("windows")).join(owners, ["left", "right"])
            .groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("spans"),
                                F.sort_array(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("items")))
    # Spans in order: each adds the words beyond the end of those before it.
    beyond = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
        lambda state, x: F.struct(
            F.greatest(state["end"], x["end"]).alias("end"),
            (state["words"] + F.greatest(F.lit(0).cast("long"), x["end"] - F.greatest(state["end"], x["start"]))).alias("words")),
        lambda state: state["words"])
    hits = hits.select("row", beyond.alias("n_hit"), "items")
    return judged.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = contaminated_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
