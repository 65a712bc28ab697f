import datetime as dt
import os
import re
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tests.rows import fact, raw
from warta.operators import ingest, trends
from warta.plans import batch
from warta.sources.collection import VectorCollection
from warta.sources.tables import NewsTables
from warta.sources.warehouse import Warehouse, latest_versions


def _run_dir():
    # Each test writes its made-up tables to a fresh folder of its own.
    return tempfile.mkdtemp(prefix="warta-sink-")


def _trend_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_append_skips_stored_urls_and_is_idempotent(spark):
    root = _run_dir()
    stored = fact(spark, [(1, "s", "stored title here", "u1", dt.date(2026, 10, 1)),
                          (2, "s", "stored without url", None, dt.date(2026, 10, 1))])
    snap = os.path.join(root, "snapshot")
    stored.write.parquet(snap)
    wh = Warehouse(spark, os.path.join(root, "store"), snapshot=snap)
    batch_rows = raw(spark, [
        ("s", "a new version title", "u1", "", "2026-10-02", "id"),
        ("s", "a brand new article", "u2", "", "2026-10-03", "id"),
        ("s", "null url new article", None, "", "2026-10-03", "id"),
    ])
    appended = wh.append_articles(ingest.clean_articles(batch_rows))
    assert [r.url for r in appended.collect()] == ["u2"]
    again = wh.append_articles(ingest.clean_articles(batch_rows))
    assert again.count() == 0
    urls = [r.url for r in wh.fact().collect() if r.url is not None]
    assert sorted(urls) == ["u1", "u2"]
    assert wh.fact().filter(F.col("url") == "u1").first().title == "stored title here"


def test_overwrite_then_merge_equals_full_recount(spark):
    root = _run_dir()
    wh = Warehouse(spark, root)
    first = raw(spark, [("s", "IHSG naik tajam hari ini", "a", "", "2026-10-01", "id"),
                        ("s", "judul tanpa tanggal jelas", "b", "", "kemarin", "id")])
    wh.append_articles(ingest.clean_articles(first))
    wh.overwrite_daily_trends()
    second = raw(spark, [("s", "rupiah melemah lagi hari ini", "c", "", "2026-10-01", "id"),
                         ("s", "OJK rilis aturan baru pekan ini", "d", "", "2026-11-05", "id"),
                         ("s", "artikel lain tanpa tanggal", "e", "", "", "id")])
    appended = wh.append_articles(ingest.clean_articles(second))
    merged = _trend_rows(wh.merge_daily_trends(appended))
    assert merged == _trend_rows(trends.daily_entity_trends(wh.fact()))
    assert _trend_rows(wh.merge_daily_trends(appended)) == merged


def test_collection_created_on_first_append_and_never_changed(spark):
    root = _run_dir()
    wh = Warehouse(spark, root)
    wh.append_articles(ingest.clean_articles(raw(spark, [
        ("s", "judul artikel pertama", "a", None, "2026-10-01", "id"),
        ("s", "judul artikel kedua", "b", "isi", "2026-10-02", "id"),
    ])))
    col = VectorCollection(spark, root)
    assert col.read().count() == 0
    report = batch.RunReport()
    new = batch.embed_new_articles(wh, col, report=report)
    assert report.vectors_added == 2 and new.count() == 2
    docs = {r.url: r.document for r in col.read().collect()}
    assert docs["a"] == "passage: judul artikel pertama. "
    before = {r.url: list(r.embedding) for r in col.read().collect()}
    report2 = batch.RunReport()
    batch.embed_new_articles(wh, col, report=report2)
    assert report2.vectors_added == 0
    assert {r.url: list(r.embedding) for r in col.read().collect()} == before


def test_replacing_trends_drops_months_without_articles(spark, tmp_path):
    for name, days in (("before", ["2026-08-03", "2026-09-01"]), ("after", ["2026-09-01"])):
        rows = [(i, f"rupiah {d}", d) for i, d in enumerate(days)]
        table = spark.createDataFrame(rows, "id long, title string, day string").selectExpr(
            "id", "'s' source", "title", "title url", "'' summary", "to_date(day) published_date", "'id' language",
            "timestamp_ntz '2026-10-01 00:00:00' created_at",
        )
        table.write.parquet(str(tmp_path / name))
        found = Warehouse(spark, str(tmp_path / "store"), snapshot=str(tmp_path / name)).overwrite_daily_trends()
        assert sorted(str(r.published_date) for r in found.collect()) == days


def test_merge_writes_only_touched_dates(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = [("s", f"rupiah pada hari ke-{d}", f"u{d}", "", f"2026-10-0{d}", "id") for d in (1, 2, 3)]
    wh.append_articles(ingest.clean_articles(raw(spark, rows)))
    before = _trend_rows(wh.overwrite_daily_trends())
    more = ingest.clean_articles(raw(spark, [("s", "rupiah menguat lagi", "u9", "", "2026-10-02", "id")]))
    merged = _trend_rows(wh.merge_daily_trends(wh.append_articles(more)))
    assert merged == _trend_rows(trends.daily_entity_trends(wh.fact())) != before
    written = wh.trends.read().groupBy("published_date").count().collect()
    assert {r.published_date.day: r["count"] for r in written} == {1: 1, 2: 2, 3: 1}


def test_rerun_of_a_daily_refresh_changes_no_table(spark, sf0001, tmp_path):
    wh, vectors = Warehouse(spark, str(tmp_path)), VectorCollection(spark, str(tmp_path))
    landed = NewsTables(spark, sf0001).raw_articles

    def tables():
        batch.daily_batch_refresh(landed, wh, vectors)
        return [_trend_rows(t) for t in (wh.fact(), wh.rejects(), wh.daily_trends(), vectors.read().select("url"))]

    first = tables()
    assert all(first) and tables() == first


def test_an_append_reads_only_the_buckets_of_its_urls(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = [("s", f"judul artikel nomor {i}", f"u{i}", "", "2026-10-01", "id") for i in range(200)]
    wh.append_articles(ingest.clean_articles(raw(spark, rows)))
    one = ingest.clean_articles(raw(spark, rows[:1]))
    plan = wh.stored_urls(one)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ (=|IN)", plan)


def test_urls_of_a_run_that_died_are_found_again(spark, tmp_path, monkeypatch):
    """The table of URLs is behind the articles; the next append catches up."""
    wh = Warehouse(spark, str(tmp_path))
    batch_rows = ingest.clean_articles(raw(spark, [("s", "judul artikel baru", "u1", "", "2026-10-01", "id")]))
    wh.append_articles(batch_rows)
    assert wh.urls.read().count() == 0
    assert wh.append_articles(batch_rows).count() == 0 and wh.fact().count() == 1


def test_compaction_changes_files_and_no_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite_daily_trends()
    for day in range(1, 6):
        rows = [("s", f"rupiah pada hari {day} ke-{i}", f"u{day}-{i}", "", f"2026-10-0{day % 3 + 1}", "id") for i in range(4)]
        wh.merge_daily_trends(wh.append_articles(ingest.clean_articles(raw(spark, rows))))
    before, reading, files = _trend_rows(wh.fact()), wh.fact(), wh.articles.files()
    daily = _trend_rows(wh.daily_trends())
    wh.compact()
    state = wh.articles.state(), wh.trends.state(), wh.urls.state()
    assert wh.articles.files() == wh.trends.files() == 1 < files
    assert _trend_rows(wh.fact()) == before == _trend_rows(reading)
    assert _trend_rows(wh.daily_trends()) == daily
    wh.compact()
    assert (wh.articles.state(), wh.trends.state(), wh.urls.state()) == state
    assert wh.articles.remove_replaced() == 5 and _trend_rows(wh.fact()) == before
    again = wh.append_articles(ingest.clean_articles(raw(spark, [*rows, ("s", "artikel yang lain lagi", "new", "", "", "id")])))
    assert [r.url for r in again.collect()] == ["new"]


def test_rows_of_one_large_batch_stay_spread(spark):
    """Picking a batch's newest attempt doesn't gather its rows in one task, however large they are."""
    rows = spark.range(100).select("id", F.lit("b").alias("batch"), (F.col("id") % 2).cast("string").alias("attempt"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        newest = latest_versions(rows, "batch", "attempt")
        assert {r.id % 2 for r in newest.collect()} == {1}
        assert "SortMergeJoin" not in newest._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
