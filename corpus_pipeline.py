"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept, as stored Parquet, so a lost executor
costs a re-read and not a rerun of the stages before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tomesim.llm.decontamination import drop_contaminated
from tomesim.llm.line_dedup import drop_boilerplate_lines
from tomesim.llm.near_duplicates import keep_one_of_each_group
from tomesim.llm.packing import pack_documents
from tomesim.llm.quality_rules import keep_good_documents, learn_quality
from tomesim.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from the labelled ones."""
    return keep_good_documents(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on a large share of its documents."""
    return drop_boilerplate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with related documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
