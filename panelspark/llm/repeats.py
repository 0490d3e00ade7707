"""Removal of long passages that already stand in another document, by seed and extend.

A window is ``window`` consecutive words. A word is removed when a window that covers it also
starts in a document with a smaller doc_id. The search does not compare all windows:

1. Seed. Every run of ``seed_words`` words is hashed, and each window picks its smallest hash as
   its anchor (winnowing). Equal windows pick equal anchors, so two documents that share a window
   share an anchor. Neighbouring windows mostly pick the same one, which leaves about one anchor
   row for twenty words. Documents are joined on these.
2. Extend as a whole. An anchor row also holds a hash of all the words that its windows span. Where
   that is equal in a smaller document, the match goes on to both sides and all windows are covered.
3. Extend word by word. What remains are anchors at the edges of matches, whose surroundings differ
   between documents. Only there are single windows hashed and compared, each with the smallest
   document that holds it, which finds how far the match reaches to the left and right.

Matches that touch or overlap are merged into the longest repeats before words are removed. No step
pairs up the documents that share a passage: each compares itself with the smallest holder only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import materialize, ship_package
from panelspark.sources.tables import read_table

WINDOW = 50
SEED_WORDS = 12
# A key with more than this part of all anchor rows is dealt over several tasks.
HOT_KEYS = 1_000
# Odd multipliers of the two polynomial hashes, and their inverses modulo 2**64.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_INVERSES = tuple(pow(b, -1, 1 << 64) for b in _BASES)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** count modulo 2**64; kept for the next text."""
    known = _powers.get(base)
    if known is None or len(known) <= count:
        steps = np.full(max(4096, 2 * count), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:count + 1]


class WordHashes:
    """Hashes of any run of a text's words, from two running sums."""

    def __init__(self, words: list[bytes]):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _power(b, len(words))[:-1])])
                     for b in _BASES]

    def runs(self, which: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = self.sums[which]
        return (total[end] - total[start]) * _power(_INVERSES[which], len(total))[start]


def anchors(hashes: WordHashes, count: int, window: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """(first window, last window, anchor hash, hash of all spanned words) of each anchor.

    Consecutive windows with one anchor share a row. The last hash also tells where the anchor
    stands in the span.
    """
    at = np.arange(count - seed_words + 1)
    seeds = hashes.runs(0, at, at + seed_words)
    picks = np.lib.stride_tricks.sliding_window_view(seeds, window - seed_words + 1).argmin(1)
    picks += np.arange(len(picks))
    first = np.flatnonzero(np.concatenate([[True], picks[1:] != picks[:-1]]))
    last = np.append(first[1:], len(picks)) - 1
    span = hashes.runs(1, first, last + window)
    place = (picks[first] - first) * window + (last - first)
    return first, last, seeds[picks[first]], span + place.astype(np.uint64) * np.uint64(_BASES[0])


def squeezed(text: Column) -> Column:
    """Each text compressed on its own, to halve what a shuffle of whole texts writes."""
    @F.pandas_udf("binary")
    def squeeze(texts: pd.Series) -> pd.Series:
        encoder = zstandard.ZstdCompressor(level=3)
        return pd.Series([None if t is None else encoder.compress(t.encode("utf-8", "replace")) for t in texts],
                         dtype=object)

    return squeeze(text)


def _open(packed: pd.Series) -> Iterator[bytes | None]:
    """The texts that ``squeezed`` has compressed, as UTF-8."""
    decoder = zstandard.ZstdDecompressor()
    return (None if x is None else decoder.decompress(x) for x in packed)


def _anchor_rows(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text.encode("utf-8", "replace").split()
                if len(words) >= window:
                    first, last, anchor, span = anchors(WordHashes(words), len(words), window, seed_words)
                    parts.append(pd.DataFrame({"doc_id": doc_id, "spot": first << 8 | (last - first),
                                               "anchor": anchor.view(np.int64), "span": span.view(np.int64)}))
            if parts:
                yield pd.concat(parts)

    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInPandas(
        run, "doc_id long, spot long, anchor long, span long")


def _window_rows(docs: DataFrame, edges: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, left, right) of each single window at the given edges; two hashes tell it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text, spots in zip(batch["doc_id"], _open(batch["packed"]), batch["spots"]):
                words = text.split()
                first, count = spots >> 8, (spots & 255) + 1
                if not len(words) >= int((first + count).max()) + window - 1:
                    continue  # another row of this doc_id with a longer text
                start = np.repeat(first, count) + np.concatenate([np.arange(c) for c in count])
                hashes = WordHashes(words)
                left, right = (hashes.runs(k, start, start + window).view(np.int64) for k in (0, 1))
                parts.append(pd.DataFrame({"doc_id": doc_id, "start": start, "left": left, "right": right}))
            if parts:
                yield pd.concat(parts)

    packed = docs.where("text IS NOT NULL").select("doc_id", squeezed(F.col("text")).alias("packed"))
    return packed.join(edges, "doc_id").select("doc_id", "packed", "spots").mapInPandas(
        run, "doc_id long, start long, left long, right long")


def _hot(counts: DataFrame, keys: list[str], part: int) -> DataFrame:
    """``keys`` with more than ``part`` of the counted ``rows``, and over how many ``shares`` to deal these.

    A passage that very many documents share would otherwise put all its rows into one task.
    """
    return counts.where(F.col("rows") > part).select(*keys, F.ceil(F.col("rows") / part).cast("int").alias("shares"))


def _dealt(rows: DataFrame, hot: DataFrame, keys: list[str], *by: str) -> DataFrame:
    """``rows`` with the ``share`` of their key that they belong to; 0 unless it is a hot one."""
    share = F.pmod(F.xxhash64(*by), F.coalesce("shares", F.lit(1))).cast("int")
    return rows.join(F.broadcast(hot), keys, "left").withColumn("share", share).drop("shares")


def _copied(facts: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """``facts``, of which each key has one, once for each share of their key."""
    shares = F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)
    return facts.join(F.broadcast(hot), keys, "left").withColumn("share", F.explode(shares)).drop("shares")


def repeated_spans(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS) -> DataFrame:
    """(doc_id, spans): the word ranges of a document that repeat one with a smaller doc_id.

    ``spans`` holds numbers start * 2**32 + end, both word positions, unordered and possibly
    overlapping; their union is the longest repeats of at least ``window`` words. Documents without
    any have no row.
    """
    if not 0 < seed_words <= window <= 256:
        raise ValueError("seed_words must be at most window, and window at most 256")
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Used twice and hashed twice: storing all anchors would take most of the disk this job needs.
    rows = _anchor_rows(docs, window, seed_words)
    shared = materialize(rows.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                                    F.count(F.lit(1)).alias("rows"))
                         .where("low < high").select("anchor", "rows"))
    # Keys above this part of all rows are hot, so there are under HOT_KEYS of them.
    part = shared.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0] // HOT_KEYS + 1
    hot = _hot(shared, ["anchor"], part)
    facts = shared.select("anchor", (F.col("rows") > part).alias("hot"))
    rows = materialize(_dealt(rows, hot, ["anchor"], "doc_id", "spot")
                       .join(_copied(facts, hot, ["anchor"]), ["anchor", "share"]).drop("share"))
    spans = rows.groupBy("anchor", "span").agg(F.min("doc_id").alias("holder"))
    # Anchors whose surroundings are not the same everywhere.
    mixed = (spans.groupBy("anchor").agg(F.min("span").alias("a"), F.max("span").alias("b"))
             .where("a != b").select("anchor", F.lit(True).alias("mixed")))
    spans = (_dealt(spans, hot, ["anchor"], "span")
             .join(_copied(mixed, hot, ["anchor"]), ["anchor", "share"], "left").drop("share"))
    # Only a hot anchor can have hot surroundings. A key of both has one fact, however many the anchor has.
    both = ["anchor", "span"]
    hot_spans = materialize(_hot(rows.where("hot").groupBy(both).agg(F.count(F.lit(1)).alias("rows")), both, part))
    found = materialize(
        _dealt(rows, hot_spans, both, "doc_id", "spot").join(_copied(spans, hot_spans, both), [*both, "share"])
        .where("holder < doc_id OR mixed").groupBy("doc_id")
        .agg(F.collect_list(F.expr("IF(holder < doc_id, spot, NULL)")).alias("whole"),
             F.collect_list(F.expr("IF(holder = doc_id, spot, NULL)")).alias("edges")))
    span = lambda start, end: F.shiftleft(start, 32) + end
    whole = found.select("doc_id", F.transform("whole", lambda spot: span(
        F.shiftright(spot, 8), F.shiftright(spot, 8) + spot.bitwiseAND(255) + window)).alias("spans"))
    edges = found.where(F.size("edges") > 0).select("doc_id", F.col("edges").alias("spots"))
    single = materialize(_window_rows(docs, edges, window))
    holders = single.groupBy("left", "right").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("high"))
    parts = (single.join(holders.where("holder < high"), ["left", "right"]).where("holder < doc_id")
             .groupBy("doc_id").agg(F.collect_list(span(F.col("start"), F.col("start") + window)).alias("spans")))
    return (whole.where(F.size("spans") > 0).union(parts).groupBy("doc_id")
            .agg(F.flatten(F.collect_list("spans")).alias("spans")))


def covered(count: int, spans) -> np.ndarray:
    """Which of ``count`` words lie in a span; spans may be None."""
    if spans is None:
        return np.zeros(count, bool)
    start, end = np.minimum(spans >> 32, count), np.minimum(spans & 0xFFFFFFFF, count)
    steps = np.bincount(start, minlength=count + 1) - np.bincount(end, minlength=count + 1)
    return np.cumsum(steps)[:count] > 0


def _word_starts(text: bytes) -> np.ndarray:
    """Byte positions at which the words of a text begin."""
    raw = np.frombuffer(text, np.uint8)
    word = (raw != 32) & ((raw < 9) | (raw > 13))
    return np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))


def cut(raw: bytes, spans) -> bytes:
    """A UTF-8 text without the words in ``spans`` and the white space after each of them."""
    if spans is None:
        return raw
    begin = _word_starts(raw)
    gone = covered(len(begin), spans)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
    begin = np.append(begin, len(raw))
    pieces, at = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        pieces.append(raw[at:begin[a]])
        at = begin[b]
    return b"".join([*pieces, raw[at:]])


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``; other texts stay as they are.

    Null and short texts stay. A document of which nothing is left stays with an empty text.
    ``n_chars``, where there is such a column, is counted anew for changed texts. Rows without a
    doc_id neither lose words nor count as holders; rows that share a doc_id count as one document.
    """
    spans = repeated_spans(docs, window, seed_words).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))

    @F.pandas_udf("string")
    def cut_text(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut(t, s).decode("utf-8") for t, s in zip(_open(texts), spans)],
                         dtype=object)

    joined = (docs.withColumn("text", squeezed(F.col("text")))
              .join(spans, F.col("doc_id") == F.col("_doc"), "left").withColumn("text", cut_text("text", "_spans")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_doc").isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def repeat_report(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row of ``docs``.

    The hash is over the kept words joined by one space. A null text has no words.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(_open(batch["packed"]), batch["spans"]):
                words = (text or b"").split()
                total = len(words)
                if spans is not None:
                    gone = covered(total, spans)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                rows.append((total, total - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])], axis=1)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spans = repeated_spans(docs, window, seed_words)
    packed = docs.select("doc_id", squeezed(F.col("text")).alias("packed"))
    return packed.join(spans, "doc_id", "left").select("doc_id", "packed", "spans").mapInPandas(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 words from documents before it."""
    return repeat_report(read_table(spark, data_dir, "documents"))
