import datetime as dt

from pyspark.sql import functions as F

from tests.rows import raw
from warta.functions.dates import parse_published_date
from warta.operators import ingest


def test_title_filter_counts_code_points_untrimmed(spark):
    df = raw(spark, [
        ("s", "a" * 10, "u1", "", "2026-10-01", "id"),
        ("s", "a" * 11, "u2", "", "2026-10-01", "id"),
        ("s", None, "u3", "", "2026-10-01", "id"),
        ("s", "   short  ", "u4", "", "2026-10-01", "id"),
        ("s", "é" * 11, "u5", "", "2026-10-01", "id"),
    ])
    kept = {r.url for r in ingest.filter_title_quality(df).collect()}
    assert kept == {"u2", "u5"}


def test_null_and_empty_urls_each_collapse_to_one_row(spark):
    df = raw(spark, [
        ("a", "title number one", "", "", "2026-10-01", "id"),
        ("b", "title number two", "", "", "2026-10-01", "id"),
        ("a", "title number three", None, "", "2026-10-01", "id"),
        ("b", "title number four", None, "", "2026-10-01", "id"),
    ])
    out = ingest.dedup_by_url(df).collect()
    assert sorted((r.url is None, r.url) for r in out) == [(False, ""), (True, None)]


def test_survivor_order_and_bad_copy_displacing_good_one(spark):
    df = raw(spark, [
        ("s", "short", "u", "", "2026-10-01T01:00:00", "id"),
        ("s", "a perfectly long title", "u", "", "2026-10-02T01:00:00", "id"),
    ])
    assert ingest.clean_articles(df).count() == 0
    stats = ingest.ingestion_stats(df).first().asDict()
    assert stats == {"initial_count": 2, "final_count": 0, "duplicates_removed": 2,
                     "url_duplicates": 1, "low_quality": 1}
    reasons = sorted(r.reason for r in ingest.ingest_rejects(df).collect())
    assert reasons == ["duplicate_url", "low_quality"]


def test_survivor_puts_nulls_last(spark):
    df = raw(spark, [
        ("s", "a perfectly long title", "u", "", None, "id"),
        ("s", "another long title here", "u", "", "2026-10-05", "id"),
    ])
    (row,) = ingest.dedup_by_url(df).collect()
    assert row.published_at == "2026-10-05"


def test_rejects_and_kept_rows_add_up(spark):
    df = raw(spark, [
        ("s", "a perfectly long title", "u", "", "2026-10-01", "id"),
        ("s", "a perfectly long title", "u", "", "2026-10-01", "id"),
        ("s", "a perfectly long title", "u", "", "2026-10-01", "id"),
        ("s", "tiny", "v", "", "2026-10-01", "id"),
        ("s", "a perfectly long title", None, "", "2026-10-01", "id"),
    ])
    kept = ingest.clean_articles(df).count()
    rejects = ingest.ingest_rejects(df).groupBy("reason").count().collect()
    counts = {r.reason: r["count"] for r in rejects}
    assert kept == 2 and counts == {"duplicate_url": 2, "low_quality": 1}


def test_date_shapes(spark):
    texts = [
        ("2024-01-15T03:30:00.123456", dt.date(2024, 1, 15)),
        ("Mon, 15 Jan 2024 03:30:00 +0700", dt.date(2024, 1, 15)),
        ("20240115T033000Z", dt.date(2024, 1, 15)),
        ("  2026-10-05 01:27:00 ", dt.date(2026, 10, 5)),
        ("2026-10-05T01:27:00+07:00", dt.date(2026, 10, 5)),
        ("20261004T182700Z", dt.date(2026, 10, 4)),
        ("5 Oct 2026 01:27:00 +0700", dt.date(2026, 10, 5)),
        ("", None), ("2024-02-30", None), ("15 Agu 2024", None), ("31/10/2026", None),
        ("N/A", None), ("0000-00-00", None), ("1 jam lalu", None), ("kemarin", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r.d for r in df.select(parse_published_date(F.col("t")).alias("d")).collect()]
    assert got == [d for _, d in texts]


def test_surrogate_id_is_md5_prefix(spark):
    import hashlib

    url = "https://www.example.org/a"
    expected = int(hashlib.md5(url.encode()).hexdigest()[:15], 16)
    df = spark.createDataFrame([(url,), (None,)], "url string")
    got = [r.id for r in df.select(ingest.surrogate_id(F.col("url")).alias("id")).collect()]
    assert got == [expected, None]


def test_result_does_not_depend_on_partitioning(spark):
    rows = [("s%d" % (i % 3), "title of article %d" % (i % 7), "u%d" % (i % 11), "", "2026-10-0%d" % (1 + i % 9), "id")
            for i in range(200)]
    df = raw(spark, rows)
    one = sorted(map(tuple, ingest.clean_articles(df.coalesce(1)).collect()))
    many = sorted(map(tuple, ingest.clean_articles(df.repartition(7)).collect()))
    assert one == many
