"""Cleaning of landed raw article records into warehouse rows.

The steps run in a fixed order: keep one record per URL, derive the publish
date, drop records with a low-quality title, project the warehouse columns.
Deduplication runs before the title filter, so a URL whose surviving copy has
a bad title disappears even when another copy was good.

Deduplication is an aggregation, not a window: ``min`` over a struct that
encodes the survivor order is combined map-side, so a URL (or the NULL or the
empty URL) that holds a large share of all rows costs one row per map task in
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.functions.dates import parse_published_date
from warta.functions.text import code_points
from warta.schemas import ARTICLE_FIELDS, RAW_FIELDS

# Columns that decide which copy of a URL survives, in order, ascending with
# NULLs last.
SURVIVOR_ORDER = ["published_at", "title", "source", "summary", "language"]
MIN_TITLE_CODE_POINTS = 11


def survivor_key(extra: list[str] = ()) -> Column:
    """Struct whose minimum is the survivor: NULL flags put NULLs last."""
    parts: list[Column] = []
    for c in SURVIVOR_ORDER:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c)]
    rest = [c for c in ["url", *extra] if c not in SURVIVOR_ORDER]
    return F.struct(*parts, *[F.col(c) for c in rest])


def good_title(title: Column) -> Column:
    """Title present and longer than ten code points, untrimmed."""
    return F.coalesce(code_points(title) >= MIN_TITLE_CODE_POINTS, F.lit(False))


def _survivors(raw: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One row per exact URL value with the survivor's columns and the copy count."""
    cols = [*RAW_FIELDS, *[c for c in extra if c not in RAW_FIELDS]]
    return (
        raw.groupBy("url")
        .agg(F.min(survivor_key(extra)).alias("s"), F.count(F.lit(1)).alias("copies"))
        .select(*[F.col(f"s.{c}").alias(c) for c in cols], "copies")
    )


def dedup_by_url(raw: DataFrame) -> DataFrame:
    """One raw record per exact URL string (NULLs one group, ``""`` another)."""
    return _survivors(raw).select(*RAW_FIELDS)


def normalize_published_date(raw: DataFrame) -> DataFrame:
    """Add ``published_date`` parsed from ``published_at``; unparsed text gives NULL."""
    return raw.withColumn("published_date", parse_published_date(F.col("published_at")))


def filter_title_quality(raw: DataFrame) -> DataFrame:
    """Keep records whose title is present and longer than ten code points."""
    return raw.filter(good_title(F.col("title")))


def clean_articles(raw: DataFrame) -> DataFrame:
    """Dedup, date, title filter and projection, in that order."""
    deduped = _survivors(raw)
    return (
        normalize_published_date(deduped)
        .filter(good_title(F.col("title")))
        .select(*ARTICLE_FIELDS)
    )


def surrogate_id(url: Column) -> Column:
    """Stable id: the first 15 hex digits of the URL's MD5, NULL for a NULL URL."""
    return F.conv(F.substring(F.md5(url), 1, 15), 16, 10).cast("long")


def to_fact_articles(articles: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Warehouse rows: a stable surrogate id, the article columns and the load time."""
    return articles.select(
        surrogate_id(F.col("url")).alias("id"),
        *ARTICLE_FIELDS,
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
    )


def ingestion_stats(raw: DataFrame) -> DataFrame:
    """Counts of one batch: raw rows, kept rows, URL duplicates and low-quality survivors."""
    per_url = _survivors(raw)
    return (
        per_url.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("initial_count"),
            F.count(F.lit(1)).alias("urls"),
            F.count_if(~good_title(F.col("title"))).alias("low_quality"),
        )
        .select(
            "initial_count",
            (F.col("initial_count") - F.col("urls")).alias("url_duplicates"),
            "low_quality",
        )
        .select(
            "initial_count",
            (F.col("initial_count") - F.col("url_duplicates") - F.col("low_quality")).alias(
                "final_count"
            ),
            (F.col("url_duplicates") + F.col("low_quality")).alias("duplicates_removed"),
            "url_duplicates",
            "low_quality",
        )
    )


def ingest_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that ingestion drops, each with ``reason``.

    ``duplicate_url`` marks every copy of a URL but its survivor and
    ``low_quality`` a survivor with a bad title. Each row gets a row number
    from its place in the scan, so the survivor is picked by aggregation and
    found again with a join on that unique number; no group of copies is ever
    gathered into one task. The input must be a deterministic scan (a file
    read), as it is read twice.
    """
    numbered = raw.withColumn("row_number", F.monotonically_increasing_id())
    winners = _survivors(numbered, extra=["row_number"]).select(
        "row_number", F.lit(True).alias("survived")
    )
    return (
        numbered.join(winners, "row_number", "left")
        .select(
            *raw.columns,
            F.when(F.col("survived").isNull(), F.lit("duplicate_url"))
            .when(~good_title(F.col("title")), F.lit("low_quality"))
            .alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
