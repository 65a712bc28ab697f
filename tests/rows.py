"""Small frames built by the tests; every title, URL and question in them is made up."""

import datetime as dt

from warta.schemas import FACT_ARTICLE, LANDED_RAW_ARTICLE

T0 = dt.datetime(2026, 10, 1, 8, 0, 0)


def raw(spark, rows):
    """Raw records from (source, title, url, summary, published_at, language) tuples."""
    return spark.createDataFrame([(*r, T0) for r in rows], LANDED_RAW_ARTICLE)


def fact(spark, rows):
    """Warehouse rows from (id, source, title, url, published_date) tuples."""
    full = [(i, s, t, u, "", d, "id", T0) for i, s, t, u, d in rows]
    return spark.createDataFrame(full, FACT_ARTICLE)


def questions(spark, texts, asked=T0):
    return spark.createDataFrame(
        [(i + 1, q, asked) for i, q in enumerate(texts)], "question_id bigint, query string, asked_at timestamp_ntz"
    )
