"""Incremental refresh: the daily run as a Structured Streaming job over landed files.

Raw records land in daily files (one file per calendar date of ``landed_at``).
The stream reads them in arrival order with a checkpoint, so after a stop it
resumes without losing or repeating a file, and hands each micro-batch to
``foreachBatch``:

1. ingest each file's rows on their own (dedup per file, date, title filter);
   a URL is taken from the earliest file whose survivor passes the filter,
   and only if the warehouse does not hold it yet, so later copies never
   replace it;
2. append those rows to the warehouse;
3. recount the daily trends of the dates the batch's rows touch (all of
   them, not only the appended ones, so a replay heals the trends too);
4. encode and append the batch's stored articles that have no vector yet;
   a batch interrupted between the warehouse write and the vector write is
   replayed on restart with the same files, so this heals the gap without
   scanning the whole warehouse every batch (gaps older than the run are
   swept once when the job starts).

A micro-batch may carry several files; step 1 keeps the per-file semantics,
so the result equals processing the files one at a time, and the state is
consistent at every batch commit. Every step is idempotent, so a replayed
batch changes nothing. Nothing is dropped for lateness: a late file updates
the dates it touches, however old; the URL state lives in the warehouse, not
in a watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warta.operators import embed, ingest
from warta.plans import batch as batch_jobs
from warta.schemas import ARTICLE_FIELDS, LANDED_RAW_ARTICLE
from warta.sources.collection import VectorCollection
from warta.sources.warehouse import Warehouse

DEFAULT_FILES_PER_TRIGGER = 64


def clean_per_file(raw: DataFrame) -> DataFrame:
    """Cleaned rows of each landed file on its own, then the earliest file's row per URL.

    The file of a record is the calendar date of its ``landed_at``.
    """
    with_file = raw.withColumn("landed_file", F.to_date("landed_at"))
    survivors = (
        with_file.groupBy("landed_file", "url")
        .agg(F.min(ingest.survivor_key()).alias("s"))
        .select("landed_file", *[F.col(f"s.{c}").alias(c) for c in ["source", "title", "url", "summary", "published_at", "language"]])
    )
    good = ingest.normalize_published_date(survivors).filter(ingest.good_title(F.col("title")))
    earliest = Window.partitionBy("url").orderBy("landed_file")
    return (
        good.withColumn("file_rank", F.row_number().over(earliest))
        .filter(F.col("file_rank") == 1)
        .select(*ARTICLE_FIELDS)
    )


def refresh_batch(
    raw: DataFrame,
    warehouse: Warehouse,
    collection: VectorCollection | None,
    encoder_factory: embed.EncoderFactory = embed.HashingEncoder,
) -> DataFrame:
    """One micro-batch of the incremental refresh; returns the appended rows."""
    created_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cleaned = clean_per_file(raw).persist()
    try:
        appended = warehouse.append_articles(cleaned, created_at)
        warehouse.merge_daily_trends(cleaned)
        if collection is not None:
            batch_jobs.embed_new_articles(warehouse, collection, encoder_factory, among=cleaned)
        return appended
    finally:
        cleaned.unpersist()


def incremental_refresh(
    spark: SparkSession,
    landed_dir: str,
    warehouse: Warehouse,
    collection: VectorCollection | None,
    checkpoint_dir: str,
    encoder_factory: embed.EncoderFactory = embed.HashingEncoder,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> None:
    """Process every landed file not yet processed, then stop (``availableNow``).

    The daily trends table is built in full first when it does not exist yet,
    so each batch only has to recount the dates it touches, and every stored
    article still lacking a vector is embedded once before the first batch,
    so each batch only has to look at its own URLs.
    """
    if warehouse.daily_trends().isEmpty():
        warehouse.overwrite_daily_trends()
    if collection is not None:
        batch_jobs.embed_new_articles(warehouse, collection, encoder_factory)
    stream = (
        spark.readStream.schema(LANDED_RAW_ARTICLE)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landed_dir)
    )

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh_batch(batch_df, warehouse, collection, encoder_factory)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
