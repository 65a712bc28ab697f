"""Streaming parse of landed feed payloads into raw article files.

RSS documents and news-search responses are read as two file streams, each
with its own checkpoint. Every micro-batch is parsed with the batch parsers
and its rows are written under ``<out>/kind=<kind>/batch=<id>/attempt=<a>``;
a batch replayed after a failure writes a newer attempt, and readers take the
latest attempt of each batch, so every item lands exactly once and nothing is
ever deleted. Malformed payloads
parse to no rows and never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warta.sources import feeds
from warta.sources.warehouse import latest_versions, new_version, read_or_empty

PARSED_FIELDS = ["payload_id", "position", "source", "title", "url", "summary", "published_at", "language"]
PARSED_ROW = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in PARSED_FIELDS[2:]],
    ]
)
RSS_PAYLOAD = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)
NEWS_SEARCH_PAYLOAD = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("days_back", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def _parse(kind: str, payloads: DataFrame) -> DataFrame:
    if kind == "rss":
        rows = feeds.parse_rss_feeds(payloads)
    else:
        rows = feeds.parse_gdelt_responses(payloads).withColumnRenamed("response_id", "payload_id")
    return rows.select(F.lit(kind).alias("kind"), *PARSED_FIELDS)


def _run(spark: SparkSession, kind: str, landed_dir: str, schema, out_dir: str, checkpoint_dir: str, files_per_trigger: int):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landed_dir)

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/kind={kind}/batch={batch_id}/attempt={new_version()}"
        _parse(kind, batch_df).drop("kind").write.mode("append").parquet(target)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/{kind}")
        .trigger(availableNow=True)
        .start()
    )
    return query


def streaming_feed_parse(
    spark: SparkSession,
    rss_dir: str,
    news_search_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 64,
) -> DataFrame:
    """Parse every landed payload not yet parsed; returns all parsed rows landed so far."""
    queries = [
        _run(spark, "rss", rss_dir, RSS_PAYLOAD, out_dir, checkpoint_dir, files_per_trigger),
        _run(spark, "gdelt", news_search_dir, NEWS_SEARCH_PAYLOAD, out_dir, checkpoint_dir, files_per_trigger),
    ]
    for q in queries:
        q.awaitTermination()
    return parsed_rows(spark, out_dir)


def parsed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(
        [
            *PARSED_ROW.fields[1:],
            T.StructField("kind", T.StringType()),
            T.StructField("batch", T.LongType()),
            T.StructField("attempt", T.StringType()),
        ]
    )
    landed = read_or_empty(spark, out_dir, schema).withColumn("batch_key", F.concat_ws("/", "kind", "batch"))
    return latest_versions(landed, "batch_key", "attempt").select("kind", *PARSED_FIELDS)
