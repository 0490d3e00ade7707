"""Token ids in binary files of compressed planes.

A file holds the ids of consecutive documents. They are cut into chunks of a fixed number of ids. A
chunk is transposed: first the lowest byte (or bit) of every id, then the next, and so on. Each such
plane is compressed with zstandard by itself, since high bytes hardly vary while low ones do. An
index at the end tells where each plane of each chunk lies, so any range of ids can be read alone.

Layout: planes of all chunks; a compressed table of doc_ids and id counts; the index as JSON; its
length as 8 little-endian bytes; the mark ``PLANES01``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.tokens import tokenizer_path, word_encoder
from panelspark.session import materialize, ship_package, work_dir
from panelspark.sinks.storage import open_input, open_output
from panelspark.sources.tables import read_table

MARK = b"PLANES01"
CHUNK_IDS = 1 << 16
NO_DOC_ID = -(1 << 63)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The byte planes (or 32 bit planes) of unsigned 32-bit ids, lowest first."""
    table = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [x.tobytes() for x in table.T]
    return [np.packbits(x).tobytes() for x in np.unpackbits(table, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of ``to_planes``."""
    table = np.stack([np.frombuffer(x, np.uint8) for x in planes])
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=1, count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(table.T).view("<u4").ravel()


class IdWriter:
    """Writes documents' ids one after another; only a chunk of them is in memory."""

    def __init__(self, stream, chunk_ids: int = CHUNK_IDS, bits: bool = False):
        self.stream, self.chunk_ids, self.bits = stream, chunk_ids, bits
        self.encoder = zstandard.ZstdCompressor(level=3)
        self.waiting: list[np.ndarray] = []
        self.held = self.at = self.total = 0
        self.documents: list[tuple[int, int]] = []
        self.chunks: list[list[int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= self.chunk_ids:
            self._flush(self.held // self.chunk_ids * self.chunk_ids)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, count, self.chunk_ids):
            planes = [self.encoder.compress(x) for x in to_planes(ids[at:min(count, at + self.chunk_ids)], self.bits)]
            self.chunks.append([self._put(x) for x in planes])
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def _put(self, data: bytes) -> int:
        self.stream.write(data)
        self.at += len(data)
        return self.at

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        chunks_end = self.at
        table = self._put(self.encoder.compress(np.array(self.documents, "<i8").reshape(-1, 2).tobytes()))
        index = json.dumps({"chunk_ids": self.chunk_ids, "ids": self.total, "ends": self.chunks,
                            "documents": [chunks_end, table]}).encode()
        self.stream.write(index + len(index).to_bytes(8, "little") + MARK)


class IdReader:
    """Reads a file of ``IdWriter``: single chunks, or all documents in order."""

    def __init__(self, source):
        self.source, size = source, source.size()
        tail = self._range(size - 16, size)
        if tail[8:] != MARK:
            raise ValueError("not a file of token-id planes")
        self.index = json.loads(self._range(size - 16 - int.from_bytes(tail[:8], "little"), size - 16))
        self.decoder = zstandard.ZstdDecompressor()

    def _range(self, start: int, end: int) -> bytes:
        self.source.seek(start)
        return self.source.read(end - start)

    def chunk(self, number: int) -> np.ndarray:
        """The ids of one chunk."""
        ends, size = self.index["ends"], self.index["chunk_ids"]
        start = ends[number - 1][-1] if number else 0
        raw = self._range(start, ends[number][-1])
        cuts = [0, *(e - start for e in ends[number])]
        planes = [self.decoder.decompress(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
        return from_planes(planes, min(size, self.index["ids"] - number * size))

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, ids of the documents before it, its ids)."""
        table = np.frombuffer(self.decoder.decompress(self._range(*self.index["documents"])), "<i8").reshape(-1, 2)
        held, number, start = np.empty(0, "<u4"), 0, 0
        for doc_id, count in table.tolist():
            parts, need = [held], count - len(held)
            while need > 0:
                parts.append(self.chunk(number))
                number, need = number + 1, need - len(parts[-1])
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield doc_id, start, held[:count]
            held, start = held[count:], start + count


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2,
              chunk_ids: int = CHUNK_IDS, bits: bool = False) -> DataFrame:
    """Tokenise ``docs`` and write their ids to ``folder`` in ascending doc_id order.

    Returns one row per file: (part, file, documents, ids), in the order of ``part``. Each document's
    ids end with ``end_id``; a null text is an empty one. Rows without a doc_id come first. A task
    that runs twice writes two files, of which only the returned one counts.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer = word_encoder(tokenizer), None
        part = TaskContext.get().partitionId()
        file = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            if not len(batch):
                continue
            if writer is None:
                stream = open_output(file)
                writer = IdWriter(stream, chunk_ids, bits)
            for first in range(0, len(batch), 1000):
                some = batch.iloc[first:first + 1000]
                ids = encoder.encode([t or "" for t in some["text"]])
                for doc_id, own in zip(some["doc_id"].fillna(NO_DOC_ID).astype("int64").tolist(), ids):
                    writer.add(doc_id, np.append(own, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            stream.close()
            yield pd.DataFrame([(part, file, len(writer.documents), writer.total)],
                               columns=["part", "file", "documents", "ids"])

    # Texts are dealt out before they are tokenised: finding the ranges reads the rows twice.
    placed = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return materialize(placed.mapInPandas(run, "part int, file string, documents long, ids long"))


def read_ids(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the ``files`` that ``write_ids`` returned.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    numbers.
    """
    ship_package(files.sparkSession)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = lambda rows: pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})
        for batch in batches:
            for file, base in zip(batch["file"], batch["base"]):
                with open_input(file) as source:
                    rows, size = [], 0
                    for doc_id, start, ids in IdReader(source).documents():
                        rows.append((None if doc_id == NO_DOC_ID else doc_id, base + start, ids.tobytes()))
                        size += len(ids)
                        if size > 1_000_000:
                            yield table(rows)
                            rows, size = [], 0
                    yield table(rows)

    spread = placed.repartition(max(1, files.count()), "file")
    return spread.mapInPandas(run, "doc_id long, start long, ids binary")


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the written files, with a checksum of what was read back."""
    files = write_ids(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                      work_dir(spark, "token-ids"))
    return read_ids(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                  F.crc32("ids").alias("ids_crc32"))
