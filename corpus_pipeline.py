"""From raw documents to packed training sequences.

Each stage gets what the one before kept, and is written to the shared scratch folder
before the next one starts, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wearline.llm import decontaminate, exact_dedup, language_id, near_dedup, packing
from wearline.llm.tables import read, without, written


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts that resemble none of the languages in the corpus."""
    return language_id.in_known_language(docs, language_id.learn(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return without(docs, exact_dedup.duplicates(docs).where("not kept"))


def distinct_content(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one of each group of near copies."""
    return without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def clear_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that contain benchmark passages."""
    return without(docs, decontaminate.contamination(docs, read(spark, root, "benchmark")).where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts the texts into tokens and packs them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_content),
    ("benchmarks", clear_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
