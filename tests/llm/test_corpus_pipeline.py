"""The whole pipeline on a small table: what each stage drops stays dropped."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_their_promises(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert before / 2 < len(kept) < before
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept


def test_odd_rows_pass_through_all_stages(spark, scratch):
    good = " ".join(f"Some plain sentence about subject {i} and its many sides." for i in range(40))
    rows = [(1, good, "en", "a"), (1, good, "en", "a"), (2, None, "en", "b"), (3, "", None, None), (4, good + " End.", "en", "c"),
            (None, "A text without an id.", "en", "d"), (5, "word " * 50_000, "en", "e")]
    schema = "doc_id long, text string, lang string, anchor string"  # the last is also a name within a stage
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for part, count in ((rows, None), ([], 0)):
        folder = f"{scratch}/{len(part)}"
        os.makedirs(folder)
        os.symlink(f"{scratch}/labels.parquet", f"{folder}/labels.parquet")
        spark.createDataFrame(part, schema).write.parquet(f"{folder}/documents.parquet")
        packed = corpus_pipeline.run(spark, folder).collect()
        assert count is None or len(packed) == count
    packed = corpus_pipeline.run(spark, f"{scratch}/{len(rows)}").collect()
    assert {1, 5} <= {r.doc_id for r in packed} and 4 not in {r.doc_id for r in packed}
    assert sum(r.start == 0 and r.doc_id == 1 for r in packed) == 1
