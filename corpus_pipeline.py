"""Prepare a corpus for training: drop toxic documents, copies and benchmark text, then pack what is left.

``run(spark, folder)`` applies all stages to the folder's documents. Every stage is written to the shared folder named
by ``spark.checkpoint.dir`` and read again, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martlet.llm.contamination import without_benchmark_text
from martlet.llm.exact_copies import without_exact_copies
from martlet.llm.near_copies import without_near_copies
from martlet.llm.packing import pack
from martlet.llm.storage import new_folder
from martlet.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the folder's labels doesn't take for toxic."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the largest doc_id of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of similar texts."""
    return without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark."""
    return without_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences that the documents fill, with their token ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the rows of the last one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(path := new_folder(spark, name.replace(" ", "-")))
        docs = spark.read.parquet(path)
    return docs
