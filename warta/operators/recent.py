"""Keyword look-ups of recent warehouse articles, one ranked list per request.

A request is ``(response_id, keyword, days_back, as_of)``; its candidates are
articles in Indonesian whose lower-cased title contains the lower-cased
keyword and whose publish date is on or after ``as_of - days_back``, newest
first, at most 250.

Ranking does not depend on the request's bound: the articles on or after a
date form a prefix of the newest-first list. So each distinct keyword is
ranked once (a group-limited window keeps 250 rows per keyword before the
shuffle) and requests take the prefix with an equi-join on the keyword.
To match keywords with titles, both are joined on a short piece of text: the
first ``PIECE`` characters of a keyword, or all of a shorter one, against every
piece of a title. Pairs that share it are confirmed with ``contains``, so the
warehouse is read once however many keywords there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PER_REQUEST = 250
PIECE = 3


def _pieces(text: Column, size: int) -> Column:
    """All pieces of ``size`` characters; a shorter text gives itself."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - (size - 1), F.lit(1)))
    return F.transform(starts, lambda at: F.substring(text, at, F.lit(size)))


def keyword_matches(keywords: DataFrame, articles: DataFrame) -> DataFrame:
    """Each keyword (keyword_key, in lower case) with each article whose lower-cased title contains it."""
    wanted = keywords.select("keyword_key", F.substring("keyword_key", 1, PIECE).alias("piece")).where("piece is not null")
    sizes = wanted.agg(F.collect_set(F.char_length("piece"))).scalar()
    title = F.lower("title")
    parts = [F.when(F.array_contains(sizes, n), _pieces(title, n) if n else F.array(F.lit(""))) for n in range(PIECE + 1)]
    pieces = F.array_distinct(F.concat(*(F.coalesce(part, F.array().cast("array<string>")) for part in parts)))
    rows = articles.select("*", F.explode(pieces).alias("piece"))
    return rows.join(wanted.distinct(), "piece").where(title.contains(F.col("keyword_key"))).drop("piece")


def select_recent_by_keyword(requests: DataFrame, fact: DataFrame, limit: int = MAX_PER_REQUEST) -> DataFrame:
    """Per request: ranked ``(rank, id, url, title, published_date)``, newest first."""
    reqs = requests.select(
        "response_id",
        F.lower(F.col("keyword")).alias("keyword_key"),
        F.date_sub(F.col("as_of"), F.col("days_back")).alias("bound"),
    )
    eligible = fact.filter(
        (F.lower(F.col("language")) == "id") & F.col("published_date").isNotNull()
    ).select("id", "url", "title", "published_date")
    matched = keyword_matches(reqs, eligible)
    order = Window.partitionBy("keyword_key").orderBy(
        F.desc("published_date"), F.asc_nulls_last("url"), F.asc("id")
    )
    ranked = matched.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return (
        reqs.join(ranked, "keyword_key")
        .filter(F.col("published_date") >= F.col("bound"))
        .select("response_id", F.col("rank").cast("int").alias("rank"), "id", "url", "title", "published_date")
    )
