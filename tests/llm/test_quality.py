"""Quality scores: accuracy on held-out labels, and cases without anything to learn."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from panelspark.llm import quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.document_quality(spark, folder).join(labels, "doc_id").toPandas()
    assert (scored["held_out"] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in scored["doc_id"]]).all()
    assert ((scored["score"] >= 0.3) == (scored["predicted"] == 1)).all() and scored["score"].between(0, 1).all()
    test = scored[scored["held_out"]]
    right = (test["predicted"] == test["quality"])
    print("accuracy", right.mean(), right[test["quality"] == 0].mean(), right[test["quality"] == 1].mean())
    assert right[test["quality"] == 0].mean() > 0.95 and right[test["quality"] == 1].mean() > 0.97


def test_pairs_recover_an_order():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(2000, len(quality.features(""))))
    good = rows[:, 2] - 0.5 * rows[:, 4] > -0.8
    model = quality.fit(rows, good)
    assert ((model.score(rows) >= quality.KEEP_SCORE) == good).mean() > 0.97


def test_nothing_to_learn_keeps_all(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "Some text.", "z")],
                                 "doc_id long, text string, score string")
    for rows in ([], [(1, 1)], [(1, None), (None, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        got = quality.score_quality(docs, labels).collect()
        assert len(got) == 3 and all(r.predicted == 1 and 0.3 <= r.score <= 1 for r in got)
        assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.score_quality(docs.limit(0), labels).agg(F.count("*")).first()[0] == 0


def test_every_labelled_document_counts(spark):
    """Made-up texts: of 30,000 labelled documents, the good ones are all those with an even id."""
    texts = F.when(F.col("id") % 2 == 0, "Plain words of a calm text.").otherwise("$$$ ### $$$ ###")
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), texts.alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality"))
    learnt = labels.where(~quality.held_out(F.col("doc_id")))
    share = learnt.agg(F.avg("quality")).first()[0]
    model = quality.learn(docs, labels)
    good, bad = quality.features("Plain words of a calm text."), quality.features("$$$ ### $$$ ###")
    np.testing.assert_allclose(model.mean, share * good + (1 - share) * bad, rtol=1e-9, atol=1e-12)
    assert model.score(good) >= quality.KEEP_SCORE > model.score(bad)
