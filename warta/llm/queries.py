"""Corpus preparation jobs over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads the whole table that it is
for, applies one operator with its usual settings and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.llm import exact_dedup, fertility, language, lexical, mixing, packing, pii, simhash, token_files, url_filter
from warta.sources.tables import table_path
from warta.workspace import new_run_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents does a public vocabulary fit, and which fail the plain rules?"""
    return fertility.measure_quality(_documents(spark, tables_dir))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays?"""
    return exact_dedup.find_copies(_documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near-duplicates of each other?"""
    return simhash.near_copies(_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each piece of each document lie in the training sequences?"""
    pieces = packing.pack(_documents(spark, tables_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words does a weighted mix of the sources take from each document?"""
    return mixing.mix(_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages do the URL rules, followed through aliases, allow?"""
    return url_filter.judge_pages(spark.read.parquet(table_path(tables_dir, "pages")))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which language is each document in?"""
    return language.predict_languages(_documents(spark, tables_dir))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document hold personal data?"""
    found = pii.find_personal_data(_documents(spark, tables_dir))
    counts = [pii.count_kind(F.col("exact"), kind).alias(f"n_{kind}") for kind in pii.EXACT]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(pii.written(F.col("exact")), 256).alias("base_sha256"),
        pii.written(F.concat("exact", "added")).alias("spans"),
    )


def token_files_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do each document's token ids lie in the written files, and do they read back whole?"""
    folder = new_run_dir(spark, "tokens")
    token_files.write_tokens(_documents(spark, tables_dir), folder)
    size = F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens")
    return token_files.read_tokens(spark, folder).select("doc_id", "start", size, F.crc32("ids").alias("ids_crc32"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share the most telling words with each benchmark item?"""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return lexical.rank_documents(_documents(spark, tables_dir), items)
