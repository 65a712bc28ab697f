import datetime as dt

from tests.rows import fact
from warta.operators import recent

DAY = dt.date(2026, 10, 1)


def test_keywords_of_any_length(spark):
    titles = ["IHSG naik", "Rupiah & BI rate", "BI", "b", "İHSG turun", "harga naik, naik lagi", "", None]
    articles = fact(spark, [(i, "s", t, f"u{i}", DAY) for i, t in enumerate(titles)])
    keywords = ["", "b", "bi", "BI rate", "naik", "IHSG", "ihsg naik lagi", "upiah &", None]
    asked = spark.createDataFrame([(i, k, 7, DAY) for i, k in enumerate(keywords)], "response_id long, keyword string, days_back int, as_of date")
    found = {}
    for r in recent.select_recent_by_keyword(asked, articles).collect():
        found.setdefault(r.response_id, []).append((r["rank"], r.id))
    expected = {}
    for i, k in enumerate(keywords):
        ids = [j for j, t in enumerate(titles) if k is not None and t is not None and k.lower() in t.lower()]
        if ids:
            expected[i] = list(enumerate(ids, 1))
    assert {i: sorted(rows) for i, rows in found.items()} == expected


def test_the_warehouse_is_read_once(spark, tmp_path):
    fact(spark, [(1, "s", "IHSG naik", "u", DAY)]).write.parquet(str(tmp_path / "fact"))
    asked = spark.createDataFrame([(i, f"kata{i}", 7, DAY) for i in range(3000)], "response_id long, keyword string, days_back int, as_of date")
    plan = recent.select_recent_by_keyword(asked, spark.read.parquet(str(tmp_path / "fact")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
