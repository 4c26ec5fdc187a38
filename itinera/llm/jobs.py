"""Whole jobs over a folder of Parquet tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itinera.llm import (decontaminate, languages, licenses, lines, packing, personal_data, quality,
                         simhash, token_files, top_products)
from itinera.sources.tables import read_table


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in as few 1024-token sequences as possible."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"))


def top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten highest inner products of every hundredth vector with all others."""
    return top_products.nearest_report(read_table(spark, sf_dir, "embeddings"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality by trees over its statistics."""
    return quality.quality_report(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tell which documents hold text of benchmark items, and how much."""
    return decontaminate.contamination_report(read_table(spark, sf_dir, "documents"),
                                              read_table(spark, sf_dir, "benchmark"))


def token_files_written(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and list what they hold."""
    return token_files.token_file_report(read_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Give every document its fingerprint and near-duplicate group."""
    return simhash.fingerprint_report(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return languages.language_report(read_table(spark, sf_dir, "documents"))


def personal_data_replaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace personal data in every document by surrogates."""
    return personal_data.personal_data_report(read_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find licence notices in every document."""
    return licenses.license_report(read_table(spark, sf_dir, "documents"))


def lines_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut lines that repeat over a source's documents."""
    return lines.line_report(read_table(spark, sf_dir, "documents"))
