"""Queries that run each operator with its production parameters on the tables in a folder."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    split,
)

from tallylake.llm.decontamination import find_contamination
from tallylake.llm.html_extraction import extract_main_text
from tallylake.llm.jaccard_join import near_duplicate_components
from tallylake.llm.language_id import fit_languages, identify_languages
from tallylake.llm.line_dedup import remove_repeated_lines
from tallylake.llm.mixing import with_mixing_rates
from tallylake.llm.quality import fit_quality, preferences_from_labels, rank_quality
from tallylake.llm.substring_dedup import remove_repeated_passages
from tallylake.llm.top_k import quantise_vector, top_k_inner_products

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}

MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate and copy count for a mix that targets LANGUAGE_WEIGHTS."""
    docs_with_rates = compute_language_sampling_rates(
        read_table(spark, folder, "documents")
    )
    return docs_with_rates.select(
        "doc_id", "source", "n_tokens", "membership", "rate", "copies"
    )


def compute_language_sampling_rates(docs: DataFrame) -> DataFrame:
    """Apply ``with_mixing_rates`` with languages as the domains, training on documents that have a language label.

    Rates have no upper bound, so a rare language is upsampled as much as its weight requires.
    """
    labelled = docs.select("text", col("lang").alias("domain"))
    return with_mixing_rates(docs, labelled, LANGUAGE_WEIGHTS, max_rate=math.inf)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing one word edit if both have at least five words."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(4) == 2
    predicted = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def repeated_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word passages duplicated from an earlier document, and hash the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    remaining_words = concat_ws(" ", array_remove(split("text", r"\s"), ""))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, training on 80% of the labels. ``kept`` is false for the bottom 10%."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    preferences = preferences_from_labels(
        read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return rank_quality(docs, fit_quality(docs, preferences)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "strength",
        "kept",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with the minimum id in its near-duplicate cluster."""
    return near_duplicate_components(read_table(spark, folder, "documents")).drop(
        "version"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding, ranked by inner product of the quantised vectors."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise_vector(col("embedding")).alias("vector")
    )
    return top_k_inner_products(vectors.where("vec_id % 20 = 0"), vectors)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and hash of the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
