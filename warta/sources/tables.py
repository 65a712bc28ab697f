"""Reading the news tables from a folder of Parquet tables.

A tables folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
Raw records are read with their declared schema rather than an inferred one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.schemas import LANDED_RAW_ARTICLE

TABLES = [
    "raw_articles",
    "rss_payloads",
    "gdelt_payloads",
    "fact_articles",
    "article_vectors",
    "questions",
    "question_vectors",
    "intent_model_scores",
    "trend_requests",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    if name == "raw_articles":
        return spark.read.schema(LANDED_RAW_ARTICLE).parquet(table_path(tables_dir, name))
    return spark.read.parquet(table_path(tables_dir, name))


class NewsTables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def trend_requests_as_of(self) -> DataFrame:
        """Trend requests with ``as_of``, the date the request was made."""
        return self.trend_requests.withColumn("as_of", F.to_date("requested_at"))
