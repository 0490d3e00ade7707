"""A document quality score learnt from preferences between pairs (the Bradley-Terry model).

A labelled good document is preferred to a labelled bad one. The chance of that preference is
modelled as the logistic function of the difference of their scores, each a weighted sum of features
of the whole text. The weights minimise the logistic loss over all pairs of a good and a bad document.
A last count over all labelled documents finds the score that separates keeping from rejecting.

The pairs are never formed. How a document fares against all of the other kind depends only on its
score, so each step adds up the documents by kind and narrow range of scores, and compares the ranges.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import materialize, ship_package
from panelspark.sources.tables import read_table

# The score at which a document is kept; the separating weighted sum is moved there.
KEEP_SCORE = 0.3
# Weighted sums are counted in equal ranges from -LIMIT to LIMIT; those beyond count in the outer ones.
LIMIT = 16
PAIR_RANGES, CUT_RANGES = 64, 4096

_CLASS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"\x20\t\r\x0b\x0c", b"\n", bytes(range(65, 91)), bytes(range(48, 58)),
                                b".,;:'\"-?()", b"!", b"#$%&*+/<=>@[\\]^_`{|}~"), 1):
    _CLASS[list(_bytes)] = _kind


def features(text: str | None) -> np.ndarray:
    """Shares between 0 and 1 (and a few scaled lengths) that describe how a text is written.

    They use neither its language nor its topic: kinds of characters, how often words and lines
    repeat, how long words are, and how well the text compresses.
    """
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n, m = len(words), len(raw)
    kinds = np.bincount(_CLASS, weights=np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=8)
    solid = max(1.0, m - kinds[1] - kinds[2])
    same = sum(a == b for a, b in zip(words, words[1:]))
    return np.array([
        *np.sqrt(kinds[3:] / solid),
        np.sqrt(same / max(1, n - 1)),
        len(set(words)) / max(1, n) ** 0.9,
        np.sqrt(1 - len(set(lines)) / max(1, len(lines))),
        np.sqrt(sum(not w.isalnum() and len(w) < 3 for w in words) / max(1, n)),
        min(4.0, solid / max(1, n) / 8),
        len(zlib.compress(raw, 1)) / (m + 20),
        np.log1p(n) / 10,
        np.log1p(n / max(1, len(lines))) / 5,
        float(n == 0),
    ])


@dataclass(frozen=True)
class PairwiseModel:
    """Weights of standardised features, and the weighted sum from which documents are kept."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; at least KEEP_SCORE where the weighted sum reaches the threshold."""
        logit = ((rows - self.mean) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + (1 / KEEP_SCORE - 1) * np.exp(-np.clip(logit, -30, 30)))


def _moments(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Number, sum and sum of squares of the bad and of the good rows."""
    parts = [np.hstack([np.ones((len(x), 1)), x, x * x]) for x in (rows[~good], rows[good])]
    return np.array([x.sum(0) for x in parts])


def _ranges(sums: np.ndarray, good: np.ndarray, count: int) -> np.ndarray:
    """The range that each weighted sum falls in; those of good rows follow those of bad ones."""
    at = np.floor((np.clip(sums, -LIMIT, LIMIT) + LIMIT) * (count / (2 * LIMIT))).astype(np.int64)
    return np.minimum(at, count - 1) + count * good


def _range_moments(rows: np.ndarray, good: np.ndarray, model: PairwiseModel) -> np.ndarray:
    """Number, sum and sum of products of two features of the rows in each range."""
    z = (rows - model.mean) / model.scale
    a, b = np.triu_indices(z.shape[1])
    parts = np.hstack([np.ones((len(z), 1)), z, z[:, a] * z[:, b]])
    total = np.zeros((2 * PAIR_RANGES, parts.shape[1]))
    np.add.at(total, _ranges(z @ model.weights, good, PAIR_RANGES), parts)
    return total


def _range_counts(rows: np.ndarray, good: np.ndarray, model: PairwiseModel) -> np.ndarray:
    sums = ((rows - model.mean) / model.scale) @ model.weights
    return np.bincount(_ranges(sums, good, CUT_RANGES), minlength=2 * CUT_RANGES)


def _newton_step(total: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A step on the mean logistic loss of all pairs, with a small penalty on the weights."""
    width = len(weights)
    a, b = np.triu_indices(width)
    counts, sums = total[:, 0], total[:, 1:width + 1]
    products = np.zeros((len(total), width, width))
    products[:, a, b] = products[:, b, a] = total[:, width + 1:]
    score = sums @ weights / np.maximum(counts, 1)
    bad, good = slice(0, PAIR_RANGES), slice(PAIR_RANGES, None)
    p = 1 / (1 + np.exp(-np.clip(score[good][:, None] - score[bad], -30, 30)))
    q, pairs = p * (1 - p), counts[good].sum() * counts[bad].sum()
    slope = ((1 - p) @ counts[bad]) @ sums[good] - (counts[good] @ (1 - p)) @ sums[bad]
    crossed = sums[good].T @ q @ sums[bad]
    curve = (np.tensordot(q @ counts[bad], products[good], 1) + np.tensordot(counts[good] @ q, products[bad], 1)
             - crossed - crossed.T)
    return np.linalg.solve(curve / pairs + 1e-3 * np.eye(width), slope / pairs - 1e-3 * weights)


def _fit(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]) -> PairwiseModel:
    """Learn from labelled rows of which ``total`` adds up any function of (features, good).

    Without rows of both kinds there is no preference to learn, and every text scores above the
    threshold.
    """
    width = len(features(""))
    moments = total(_moments)
    if not moments[:, 0].all():
        return PairwiseModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    count, sums, squares = np.split(moments.sum(0), [1, width + 1])
    mean = sums / count
    scale = np.sqrt(np.maximum(squares / count - mean ** 2, 0)) + 1e-3
    model = PairwiseModel(mean, scale, np.zeros(width), 0.0)
    for _ in range(25):
        step = _newton_step(total(partial(_range_moments, model=model)), model.weights)
        model = replace(model, weights=model.weights + step)
        if np.abs(step).max() < 1e-3:
            break
    bad, good = total(partial(_range_counts, model=model)).reshape(2, -1)
    # The border below which most bad and fewest good documents lie; the middle one of equals.
    gain = np.cumsum(bad - good)
    ties = np.flatnonzero(gain == gain.max())
    return replace(model, threshold=float((ties[len(ties) // 2] + 1) * (2 * LIMIT / CUT_RANGES) - LIMIT))


def fit(rows: np.ndarray, good: np.ndarray) -> PairwiseModel:
    """Learn from feature ``rows`` in memory and whether each is ``good``."""
    return _fit(lambda part: part(rows, good))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame) -> PairwiseModel:
    """A model from every labelled document that is not held out."""
    ship_package(docs.sparkSession)
    labels = (labels.select(F.col("doc_id").cast("long"), (F.col("quality").cast("int") == 1).alias("good")).dropna()
              .dropDuplicates(["doc_id"]))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row": [features(t).tobytes() for t in batch["text"]]})

    # Texts are described before the join, so that a large table of labels never makes it shuffle them.
    described = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(~held_out(F.col("doc_id")))
                 .mapInPandas(describe, "doc_id long, row binary"))
    stored = materialize(described.join(labels, "doc_id").select("row", "good"))
    width = len(features(""))

    def total(part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        result = part(np.empty((0, width)), np.empty(0, bool)).astype(float)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            values = result.ravel()
            for batch in batches:
                rows = np.frombuffer(b"".join(batch["row"])).reshape(-1, width)
                values = values + part(rows, batch["good"].to_numpy(bool)).ravel()
            place = np.flatnonzero(values)
            yield pd.DataFrame({"place": place, "value": values[place]})

        sums = stored.mapInPandas(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        result.ravel()[sums["place"].to_numpy(int)] = sums["value"]
        return result

    return _fit(total)


def quality_score(text: Column, model: PairwiseModel) -> Column:
    """The model's score of each text, empty and null ones included."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(len(texts), -1)))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``; predicted is 1 to keep, else 0.

    Labels that are null or have no document are ignored. A null doc_id is not held out.
    """
    model = learn(docs, labels)
    scored = docs.select("doc_id", quality_score(F.col("text").cast("string"), model).alias("score"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model keeps, with all their columns.

    Null and empty texts are scored like others. Repeated rows have one score, so all or none of them stay.
    """
    return docs.where(quality_score(F.col("text").cast("string"), learn(docs, labels)) >= KEEP_SCORE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones that are not held out."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
