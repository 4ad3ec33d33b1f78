"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, base_dir) and returns the documents that it
keeps, with the columns of ``documents``; the last one lays the rest out in
sequences. Between stages the result is written and read again, so that a
failure costs one stage and no plan grows over the whole pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, exact_dedup, near_dedup, packing, quality
from ledgerline.llm.tables import materialize, read
from ledgerline.session import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.keep_good(docs, read(spark, base_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, run_dir(spark, "pipeline-digests")))


def dissimilar_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_leaks(docs, read(spark, base_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact_copies", distinct_texts),
    ("near_copies", dissimilar_texts),
    ("benchmark_leaks", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
