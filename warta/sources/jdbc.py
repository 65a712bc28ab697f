"""JDBC access to a relational warehouse holding the article and trend tables.

Reads are split across tasks on a numeric column (``id`` for the article
table) between known bounds, so a large table is not pulled through one
connection. The daily trends table is replaced with ``truncate`` so the
target keeps its keys and defaults; appends skip stored URLs the same way
the Parquet warehouse does, by an anti-join against the stored keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = "id",
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole table; with a partition column, in ``num_partitions`` parallel ranges."""
    if not partition_column:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds",
        properties=properties,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )


def append_new_articles(fact_rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Append warehouse rows whose URL the table does not hold yet; returns them."""
    spark = fact_rows.sparkSession
    stored = read_table(spark, url, table, properties).select(F.col("url").alias("stored_url"))
    fresh = fact_rows.join(stored, fact_rows["url"].eqNullSafe(stored["stored_url"]), "left_anti").checkpoint(eager=True)
    fresh.write.mode("append").jdbc(url, table, properties=properties)
    return fresh


def replace_daily_trends(daily: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace every row of the trends table, keeping the table itself (``truncate``)."""
    daily.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties)
