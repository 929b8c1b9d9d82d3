"""Jobs that apply the operators to the stored tables of a folder.

Each takes a session and a folder and returns a DataFrame.  Vocabulary files
are looked up in the folder that the environment variable ``TOKENIZER_DIR``
names, which every machine must have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import (exact_copies, graded_quality, language_model, lexical_search, licenses, mixing, near_duplicates, quality_rules, sharding,
                           subwords, token_sections, vectors, whitening)
from fieldwork.sources.tables import read_table

SHARDS = 16


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder of tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_sections.line_tokens(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with the places of the short phrases."""
    found = licenses.license_spans(read_table(spark, folder, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 equal shards, and where each would go with a 17th."""
    docs = read_table(spark, folder, "documents")
    return sharding.shard_documents(docs, [1.0] * SHARDS).withColumn("law", F.lit("key"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as often as the mixture repeats them, sources weighted by the root of their size."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the stored embeddings at a cosine of 0.9 or more."""
    return vectors.similar_vectors(read_table(spark, folder, "embeddings"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, from a model of the graded ones."""
    docs = read_table(spark, folder, "documents")
    return graded_quality.grade_table(docs, graded_quality.learn_grades(docs, read_table(spark, folder, "labels")))


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of every document's tokens and of the text decoded from them."""
    file = vocabulary("word_bpe_49k.json")
    encoded = subwords.encode_texts(read_table(spark, folder, "documents"), file)
    return subwords.decode_ids(encoded, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document; about a seventh of them are held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(docs, vocabulary("word_bpe_49k.json"), held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rules and classifier verdict for every document."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.quality_table(docs, quality_rules.learn_quality(docs, read_table(spark, folder, "labels")))


def document_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with the same text, the newest, for every document."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"), largest=True)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened coordinates of every stored embedding, one a row."""
    points = whitening.fixed_point(read_table(spark, folder, "embeddings"), scale=64, offset=1_000_000)
    rows = whitening.whiten_vectors(points)
    return rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")
