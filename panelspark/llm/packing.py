"""Packing of tokenised documents into training sequences of a fixed length.

Documents are dealt into random groups by a hash, and each group is packed by itself: pieces in
order of falling length, each into the first sequence with room for it (first-fit decreasing). A
tournament tree over the sequences' free room finds that sequence in logarithmic time. The gaps left
at the end are then filled by cutting up the emptiest sequences, and what remains of the last one is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tokens import tokenizer_path, word_encoder
from panelspark.session import ship_package
from panelspark.sources.tables import read_table

GROUP_CHARS = 8_000_000


class FreeRoom:
    """A tournament tree over the free room of sequences; each node holds the most room below it."""

    def __init__(self, count: int, room: int):
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """The first sequence with room for ``size``, whose room it then fills."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return found


def first_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Positions of ``sizes`` by sequence; no sequence holds more than ``length``."""
    room = FreeRoom(len(sizes), length)
    sequences: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = room.take(sizes[i])
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
    return sequences


def fill_gaps(sequences: list[list[tuple[int, int, int]]], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, from, to) without padding, made by cutting up the emptiest ones."""
    used = lambda s: sum(b - a for _, a, b in s)
    full = [s for s in sequences if used(s) == length]
    open_ = sorted((s for s in sequences if used(s) < length), key=used, reverse=True)
    while len(open_) > 1:
        target, gap = open_[0], length - used(open_[0])
        while gap and len(open_) > 1:
            piece, a, b = open_[-1].pop()
            cut = max(a, b - gap)
            target.append((piece, cut, b))
            gap -= b - cut
            if cut > a:
                open_[-1].append((piece, a, cut))
            elif not open_[-1]:
                open_.pop()
        if not gap:
            full.append(open_.pop(0))
    for rest in open_:
        left = used(rest)
        while left:
            size = 1 << (left.bit_length() - 1)
            part, need = [], size
            while need:
                piece, a, b = rest.pop()
                cut = max(a, b - need)
                part.append((piece, cut, b))
                need -= b - cut
                if cut > a:
                    rest.append((piece, a, cut))
            full.append(part)
            left -= size
    return full


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """(doc_id, start, doc_tokens, ids): every document's ids in pieces of at most ``length``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part, rows = batch.iloc[first:first + 1000], []
                for doc_id, ids in zip(part["doc_id"], encoder.encode([t or "" for t in part["text"]])):
                    raw = np.append(ids, end_id).astype("<u4").tobytes()
                    rows += [(doc_id, at // 4, len(raw) // 4, raw[at:at + 4 * length])
                             for at in range(0, len(raw), 4 * length)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "doc_tokens", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, start long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048,
         group_chars: int = GROUP_CHARS) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids), one row per packed piece.

    Every id of every document, ``end_id`` after its last one included, lies in exactly one piece.
    ``start`` counts the document's ids before the piece, ``offset`` those before it in its sequence;
    ``ids`` are little-endian unsigned 32-bit numbers. A null text is an empty one and packs as its
    end id. ``group_chars`` is the mean amount of text that one task packs at a time. Repeated rows
    are packed as often as they come.
    """
    total = docs.select(F.sum(F.length("text").cast("long") + 1)).first()[0] or 0
    groups = total // group_chars + 1

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable", ignore_index=True)
        ids = group["ids"].tolist()
        sizes = [len(x) // 4 for x in ids]
        sequences = [[(i, 0, sizes[i]) for i in s] for s in first_fit_decreasing(sizes, length)]
        rows = []
        for number, sequence in enumerate(fill_gaps(sequences, length)):
            offset = 0
            for i, a, b in sequence:
                rows.append((i, a, b - a, number, offset, ids[i][4 * a:4 * b]))
                offset += b - a
        out = pd.DataFrame(rows, columns=["piece", "from", "length", "sequence_id", "offset", "ids"])
        source = group.loc[out["piece"]].reset_index(drop=True)
        return pd.DataFrame({
            "doc_id": source["doc_id"], "start": source["start"] + out["from"], "length": out["length"],
            "doc_tokens": source["doc_tokens"], "sequence_id": out["sequence_id"] + (int(group["group"][0]) << 32),
            "offset": out["offset"], "ids": out["ids"]})

    return (tokenised_pieces(docs, tokenizer, end_id, length)
            .withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
            .groupBy("group").applyInPandas(
                run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))


def packing_plan(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids instead of the ids."""
    return pack(docs, tokenizer).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                        "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
