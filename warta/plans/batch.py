"""The scheduled batch jobs: ingest a landed batch, refresh analytics, embed new articles.

Every step is idempotent: appends skip stored URLs, the daily trends are
recomputed from the warehouse, and embedding takes the warehouse articles
that still lack a vector (so a crash between the warehouse write and the
vector write heals on the next run). That makes a retry of a failed step,
or a rerun of the whole day, safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.operators import embed, ingest, trends
from warta.schemas import ARTICLE_FIELDS
from warta.sources import feeds
from warta.sources.collection import VectorCollection
from warta.sources.warehouse import Warehouse, batch_key


@dataclass
class RunReport:
    """What one run did, for logs and monitoring."""

    appended: int = 0
    vectors_added: int = 0
    stats: dict = field(default_factory=dict)
    analytics: dict = field(default_factory=dict)


def with_retry(step: Callable[[], object], attempts: int = 2):
    """Run an idempotent step, retrying it once after a failure."""
    for attempt in range(attempts):
        try:
            return step()
        except Exception:
            if attempt == attempts - 1:
                raise
    return None


def ingest_batch(
    raw: DataFrame,
    warehouse: Warehouse,
    created_at: dt.datetime | None = None,
    report: RunReport | None = None,
    keep_rejects: bool = True,
    kept: list | None = None,
) -> DataFrame:
    """Clean one landed batch, append its new URLs, quarantine the rejects.

    Returns the appended article rows. When ``kept`` is a list, the cleaned
    batch (every kept URL, stored before or not) is checkpointed and added to it.
    """
    cleaned = ingest.clean_articles(raw).select(*ARTICLE_FIELDS)
    if kept is not None:
        cleaned = cleaned.checkpoint(eager=True)
        kept.append(cleaned)
    appended = warehouse.append_articles(cleaned, created_at)
    if report is not None:
        report.stats = ingest.ingestion_stats(raw).first().asDict()
        report.appended = appended.count()
    if keep_rejects:
        warehouse.write_rejects(ingest.ingest_rejects(raw), batch_key(raw))
    return appended


def daily_analytics(warehouse: Warehouse, report: RunReport | None = None) -> DataFrame:
    """Replace the daily trends with a fresh aggregate of the whole warehouse; returns it."""
    daily = warehouse.overwrite_daily_trends()
    if report is not None:
        summary = trends.analytics_summary(daily).first()
        totals = {r["column_name"]: r["total"] for r in trends.entity_totals_from_daily(daily).collect()}
        report.analytics = {
            "total_articles": summary["total_articles"],
            "days_analyzed": summary["days_analyzed"],
            "top_entity": summary["top_entity"],
            "entity_totals": totals,
        }
    return daily


def embed_new_articles(
    warehouse: Warehouse,
    collection: VectorCollection,
    encoder_factory: embed.EncoderFactory = embed.HashingEncoder,
    report: RunReport | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Encode and append warehouse articles without a vector; returns the new rows.

    With ``among`` (a frame with a ``url`` column) only those URLs are
    considered, which keeps a micro-batch from scanning the whole warehouse;
    without it every stored article is, which heals any earlier crash.
    """
    fact, urls = warehouse.fact(), collection.urls()
    if among is not None:
        wanted = among.select(F.col("url").alias("wanted_url")).distinct()
        fact = fact.join(wanted, fact["url"] == wanted["wanted_url"], "left_semi")
        urls = urls.join(wanted, urls["url"] == wanted["wanted_url"], "left_semi")
    new = collection.append(embed.vectors_for(fact, urls, encoder_factory))
    if report is not None:
        report.vectors_added = new.count()
    return new


def daily_batch_refresh(
    raw: DataFrame,
    warehouse: Warehouse,
    collection: VectorCollection,
    encoder_factory: embed.EncoderFactory = embed.HashingEncoder,
    created_at: dt.datetime | None = None,
) -> RunReport:
    """Ingest, then analytics, then embedding; each step after the previous succeeds, each retried once."""
    report = RunReport()
    with_retry(lambda: ingest_batch(raw, warehouse, created_at, report))
    with_retry(lambda: daily_analytics(warehouse, report))
    with_retry(lambda: embed_new_articles(warehouse, collection, encoder_factory, report))
    return report


def compact_tables(warehouse: Warehouse, collection: VectorCollection) -> DataFrame:
    """Rewrite the warehouse, the daily trends and the collection into few files.

    Returns per table its rows and the number of files that a full read opened before and opens now. Replaced files
    that this run wrote are removed at the end; those of earlier runs may still be in use and stay.
    """
    tables = {
        "fact_articles": (warehouse.fact, [warehouse.articles, warehouse.urls]),
        "dim_daily_trends": (warehouse.daily_trends, [warehouse.trends]),
        collection.name: (collection.read, [collection.table]),
    }
    files = {name: len(read().inputFiles()) for name, (read, _) in tables.items()}
    warehouse.compact()
    collection.table.compact()
    rows = []
    for name, (read, stored) in tables.items():
        for table in stored:
            table.remove_replaced()
        rows.append((name, read().count(), files[name], len(read().inputFiles())))
    names = "table_name string, row_count long, files_before long, files_after long"
    return collection.spark.createDataFrame(rows, names)


def feed_batch(rss_payloads: DataFrame, gdelt_payloads: DataFrame, fallback: DataFrame) -> DataFrame:
    """Raw batch from landed payloads: parsed RSS and news-search rows, else the fallback batch."""
    return feeds.union_feeds(
        feeds.parse_rss_feeds(rss_payloads), feeds.parse_gdelt_responses(gdelt_payloads), fallback
    )


def ingest_feed_payloads(
    rss_payloads: DataFrame,
    gdelt_payloads: DataFrame,
    fallback: DataFrame,
    warehouse: Warehouse,
    report: RunReport | None = None,
) -> DataFrame:
    """Parse, union and ingest feed payloads; appends new URLs and returns the cleaned batch."""
    batch = feed_batch(rss_payloads, gdelt_payloads, fallback)
    cleaned = ingest.clean_articles(batch).checkpoint(eager=True)
    stats = ingest.ingestion_stats(batch).first()
    if report is not None:
        report.stats = stats.asDict()
    warehouse.append_articles(cleaned)
    return cleaned
