"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as reread from Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import table, tokenizer_file
from crashlens.llm.line_dedup import drop_repeated_lines
from crashlens.llm.packing import pack_documents
from crashlens.llm.quality import keep_good_documents
from crashlens.llm.simhash import drop_near_copies
from crashlens.session import work_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs learned from the labels."""
    return keep_good_documents(docs, table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occurred before, with their new lengths; those with no text left go."""
    return drop_repeated_lines(docs).where("text <> ''").withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near copies", near_copies), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, keeping each result in the shared work folder."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{work_root(spark)}/crashlens/pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
