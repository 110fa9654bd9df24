"""From raw documents to packed training sequences.

Each stage takes what the one before kept: documents that the learned quality rules reject go,
one document of each group of near copies stays, passages that repeat elsewhere are cut out, sources
are mixed to their target weights, and the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from innkeep.llm.packing import packed_documents
from innkeep.llm.quality_rules import keep_good_documents
from innkeep.llm.repeated_passages import remove_repeated_passages
from innkeep.llm.scratch import materialise
from innkeep.llm.shingle_join import keep_one_of_each_group
from innkeep.llm.source_mix import mixed_documents


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_repeated_passages(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sequences made from the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
