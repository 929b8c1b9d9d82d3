"""From raw documents to encoded training text: each stage reads what the one before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.llm import graded_quality, jobs, mixing, near_duplicates, quality_rules, subwords
from fieldwork.llm.stored import stored
from fieldwork.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules or their classifier reject."""
    return quality_rules.keep_good(docs, quality_rules.learn_quality(docs, read_table(spark, folder, "labels")))


def grade_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably not of the highest grade."""
    return graded_quality.keep_high_grades(docs, graded_quality.learn_grades(docs, read_table(spark, folder, "labels")))


def copies_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_sources(docs).select(docs.columns)


def encoding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document."""
    return subwords.encode_texts(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_stage),
    ("quality classifier", grade_stage),
    ("near-duplicate removal", copies_stage),
    ("mixing sources to target weights", mixing_stage),
    ("BPE encoding", encoding_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
