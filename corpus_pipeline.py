"""Turns the documents of a data folder into packed training sequences, stage by stage.

Rejected texts go first, then near copies, then passages repeated in what is left; the rest is
tokenised and packed. Every stage sees only what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.packing import packing_plan
from panelspark.llm.quality import keep_good
from panelspark.llm.repeats import remove_repeats
from panelspark.llm.simhash import keep_one_per_group
from panelspark.llm.tokens import tokenizer_path
from panelspark.session import work_dir
from panelspark.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the folder's labels, keeps."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_copies_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def repeats_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that stand in a document before them."""
    return remove_repeats(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing_plan(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", quality_stage),
    ("near copies", near_copies_stage),
    ("repeated passages", repeats_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result but the last is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
