"""Prepare a corpus for training: documents in, files of token ids out.

Each stage takes (spark, docs, tables_dir) and works on everything that the one before kept.
Its result is written to the shared folder and read again, so a later failure doesn't repeat
it. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mailflow.llm.decontaminate import without_contaminated
from mailflow.llm.mixing import mixed_documents
from mailflow.llm.quality import good_documents
from mailflow.llm.similar_sets import one_of_each
from mailflow.llm.storage import written
from mailflow.llm.token_files import token_report


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    return token_report(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
