"""Explicit schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

from warta.lexicon import MENTION_COLUMNS

RAW_FIELDS = ["source", "title", "url", "summary", "published_at", "language"]
ARTICLE_FIELDS = ["source", "title", "url", "summary", "published_date", "language"]
FACT_FIELDS = ["id", *ARTICLE_FIELDS, "created_at"]
VECTOR_FIELDS = ["url", "embedding", "document", "source", "published_date", "title"]

RAW_ARTICLE = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

LANDED_RAW_ARTICLE = T.StructType(
    [*RAW_ARTICLE.fields, T.StructField("landed_at", T.TimestampNTZType())]
)

FACT_ARTICLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("published_date", T.DateType()),
        T.StructField("language", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

DAILY_TRENDS = T.StructType(
    [T.StructField("published_date", T.DateType()), T.StructField("total_articles", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in MENTION_COLUMNS]
)

ARTICLE_VECTOR = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("document", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("published_date", T.DateType()),
        T.StructField("title", T.StringType()),
    ]
)

PAYLOAD_ROW = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        *RAW_ARTICLE.fields,
    ]
)

ANSWER = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("intent", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("context_length", T.IntegerType()),
    ]
)
