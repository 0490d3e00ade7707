"""Ranked lexical search for many queries at once, with shared parts of the queries evaluated once.

All items are scored against every document. To save work, the term sets that items share are mined
first: terms that occur in just the same items form one group, and items whose most shared groups are
equal share the beginning of a path in a tree of groups. For a batch of documents, each group's scores
are added up once, then each node's scores are those of the node above it plus its group's. An item's
scores are found at its node. Only the best documents of each item leave a task.

Statistics (document counts, lengths and term frequencies) are taken over all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.words import word_blocks
from panelspark.session import materialize, ship_package
from panelspark.sources.tables import read_table

# Terms of all items that are searched in one pass over the documents; more items take more passes.
PASS_TERMS = 200_000
# Numbers that a task holds at a time for the scores of groups and nodes.
CELLS = 2_000_000


@dataclass(frozen=True)
class SharedQueries:
    """Items as paths in a tree of term groups. Terms are numbered by their place in ``terms``."""
    terms: np.ndarray  # hashes, ascending
    grouped: np.ndarray  # term numbers, group by group
    starts: np.ndarray  # where each group begins in ``grouped``
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # (node, node above it, group) of each depth
    ends: np.ndarray  # each item's node; node 0 has no terms

    @classmethod
    def mine(cls, items: list[np.ndarray]) -> SharedQueries:
        """The shared parts of the items' term sets."""
        terms, place = np.unique(np.concatenate([*items, np.empty(0, np.uint64)]), return_inverse=True)
        owners = np.repeat(np.arange(len(items)), [len(x) for x in items])
        order = np.lexsort((owners, place))
        cuts = np.flatnonzero(np.diff(place[order])) + 1
        groups = defaultdict(list)
        for term, own in enumerate(np.split(owners[order], cuts) if len(terms) else []):
            groups[own.tobytes()].append(term)
        groups = sorted(groups.items(), key=lambda x: (-len(x[0]), x[1]))  # those that most items share first
        paths: list[list[int]] = [[] for _ in items]
        for number, (own, _) in enumerate(groups):
            for item in np.frombuffer(own, owners.dtype).tolist():
                paths[item].append(number)
        nodes, levels, ends = {}, defaultdict(list), []
        for path in paths:
            at = 0
            for depth, group in enumerate(path):
                if (at, group) not in nodes:
                    nodes[at, group] = len(nodes) + 1
                    levels[depth].append((nodes[at, group], at, group))
                at = nodes[at, group]
            ends.append(at)
        sizes = np.array([len(x[1]) for x in groups], np.int64)
        return cls(terms, np.array([t for _, x in groups for t in x], np.int64), np.cumsum(sizes) - sizes,
                   [tuple(np.array(x).T) for x in levels.values()], np.array(ends, np.int64))

    @property
    def nodes(self) -> int:
        return 1 + sum(len(x[0]) for x in self.levels)

    def scores(self, matrix: np.ndarray) -> np.ndarray:
        """Item by document, from a matrix of each term's share in each document's score."""
        total = np.zeros((self.nodes, matrix.shape[1]), np.int64)
        if len(self.starts):
            groups = np.add.reduceat(matrix[self.grouped], self.starts, axis=0)
            for node, above, group in self.levels:
                total[node] = total[above] + groups[group]
        return total[self.ends]


class BestRows:
    """The ``k`` rows with the highest scores for each item, equal scores by ascending id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.score, self.row = np.empty((3, 0), np.int64)

    def add(self, scores: np.ndarray, rows: np.ndarray) -> None:
        item, place = np.nonzero(scores >= self.least[:, None])
        item, score, row = (np.concatenate(x) for x in (
            (self.item, item), (self.score, scores[item, place]), (self.row, rows[place])))
        order = np.lexsort((row, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        keep = rank < self.k
        self.item, self.score, self.row = item[keep], score[order][keep], row[order][keep]
        full = rank[keep] == self.k - 1
        self.least[self.item[full]] = self.score[full]


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct term hashes of each item. Rows of one item_id are one item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, counts in word_blocks(batch):
                terms = [np.unique(x).view(np.int64) for x in np.split(words, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([rows.column("item_id"), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.where("item_id IS NOT NULL").select("item_id", F.col("text").cast("string")).mapInArrow(
        run, f"item_id {kind}, terms array<long>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))


def _postings(docs: DataFrame, queries: SharedQueries) -> DataFrame:
    """(doc_id, n, terms, counts): each document's length and its uses of the queries' terms."""
    wanted = queries.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, counts in word_blocks(batch):
                owner = np.repeat(np.arange(len(counts)), counts)
                place = np.minimum(np.searchsorted(wanted, words), max(0, len(wanted) - 1))
                known = wanted[place] == words if len(wanted) else np.zeros(len(words), bool)
                pairs, uses = np.unique(owner[known] * len(wanted) + place[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(counts) + 1) * len(wanted)).astype(np.int32)
                listed = lambda x: pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts), listed(pairs % max(1, len(wanted))), listed(uses)],
                    ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def _document_counts(postings: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "df"])

    out = np.zeros(terms, np.int64)
    for term, df in postings.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        out[term] = df
    return out


def _search(docs: DataFrame, items: list, queries: SharedQueries, k: int) -> DataFrame:
    """The best documents of each task for each item, given by its number."""
    postings = materialize(_postings(docs, queries))
    texts, words = postings.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = _document_counts(postings, len(queries.terms)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in frequencies], np.int64)
    step = max(1, CELLS // (len(queries.terms) + queries.nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(len(items), k)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
                term = terms.flatten().to_numpy()
                length = 10 + 90 * batch.column("n").to_numpy() * texts // max(1, words)
                matrix = np.zeros((len(weights), batch.num_rows), np.int64)
                matrix[term, doc] = weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * length[doc]))
                best.add(queries.scores(matrix), batch.column("doc_id").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.row), pa.array(best.score)], ["item", "doc_id", "score"])

    return postings.where(F.size("terms") > 0).mapInArrow(run, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, pass_terms: int = PASS_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. A score adds up
    over an item's distinct terms: the rarer a term among the documents and the more often a document
    uses it for its length, the higher. Only scores above 0 count; equal ones rank by doc_id. Null texts
    have no terms, and rows without an id take no part. Each row of ``docs`` is a document of its own;
    rows of one item_id are one item with the terms of all.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = materialize(item_terms(items).where(F.size("terms") > 0))
    kind = items.schema["item_id"].dataType.simpleString()
    passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // pass_terms)
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id").collect()
        if not part:
            continue
        queries = SharedQueries.mine([np.array(x["terms"], np.int64).view(np.uint64) for x in part])
        names = spark.createDataFrame([(i, x["item_id"]) for i, x in enumerate(part)], f"item long, item_id {kind}")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")  # k rows from each task
        found = _search(docs, part, queries, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        out = out.union(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by its terms."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
