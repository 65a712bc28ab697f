import datetime as dt

from tests.rows import fact
from warta.operators import trends
from warta.schemas import FACT_ARTICLE


def test_substring_mentions(spark):
    df = fact(spark, [
        (1, "s", "Rupiah dan rupiah saat disinflasi", "u1", dt.date(2026, 10, 1)),
        (2, "s", "BI-rate dan Bank  Indonesia", "u2", dt.date(2026, 10, 1)),
        (3, "s", "İHSG naik", "u3", dt.date(2026, 10, 1)),
        (4, "s", None, "u4", dt.date(2026, 10, 1)),
    ])
    flags = {r.id: r.asDict() for r in trends.flag_entity_mentions(df).collect()}
    assert flags[1]["mentions_rupiah"] == 1 and flags[1]["mentions_inflasi"] == 1
    assert sum(v for k, v in flags[2].items() if k != "id") == 0
    assert flags[3]["mentions_ihsg"] == 0
    assert sum(v for k, v in flags[4].items() if k != "id") == 0


def test_empty_warehouse_totals_and_top_entity(spark):
    empty = spark.createDataFrame([], FACT_ARTICLE)
    totals = trends.entity_totals(empty)
    assert [r.total for r in totals.orderBy("position").collect()] == [0] * 6
    top = trends.top_entity(totals).first()
    assert (top.top_entity, top.total) == ("mentions_bank_indonesia", 0)
    summary = trends.analytics_summary(trends.daily_entity_trends(empty)).first()
    assert tuple(summary) == (0, 0, "mentions_bank_indonesia")


def test_rolling_rows_and_days(spark):
    df = fact(spark, [
        (1, "s", "t", "a", dt.date(2024, 1, 1)),
        (2, "s", "t", "b", dt.date(2024, 1, 1)),
        (3, "s", "t", "c", dt.date(2024, 1, 20)),
    ])
    rows = {r.id: r.rolling_7d_count for r in trends.rolling_source_rows(df).collect()}
    assert rows == {1: 1, 2: 2, 3: 3}
    days = {r.published_date.day: r.rolling_7d_count for r in trends.rolling_source_days(df).collect()}
    assert days == {1: 2, 20: 1}


def test_rolling_rows_caps_at_seven(spark):
    df = fact(spark, [(i, "s", "t", "u%02d" % i, dt.date(2024, 1, 1 + i)) for i in range(10)])
    got = [r.rolling_7d_count for r in trends.rolling_source_rows(df).orderBy("id").collect()]
    assert got == [1, 2, 3, 4, 5, 6, 7, 7, 7, 7]


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, entity string, days int, as_of date")


def test_trend_bounds_and_directions(spark):
    as_of = dt.date(2026, 10, 20)
    df = fact(spark, [
        (1, "s", "IHSG a", "u1", as_of - dt.timedelta(days=8)),
        (2, "s", "IHSG b", "u2", as_of - dt.timedelta(days=7)),
        (3, "s", "IHSG c", "u3", as_of + dt.timedelta(days=1)),
        (4, "s", "rupiah x", "u4", as_of),
        (5, "s", "rupiah y", "u5", as_of),
        (6, "s", "rupiah z", "u6", as_of),
        (7, "s", "inflasi", "u7", None),
    ])
    daily = trends.daily_entity_trends(df)
    # Made-up requests for the test; the quoted one imitates an injection attempt.
    reqs = _requests(spark, [
        (1, "IHSG", 7, as_of), (2, "rupiah", None, as_of), (3, "OJK", 7, as_of),
        (4, "saham?", 7, as_of), (5, "Bank Indonesia", 7, as_of), (6, "'; drop table x; --", 7, as_of),
        (7, "inflasi", 90, as_of), (8, None, 7, as_of),
    ])
    got = {r.request_id: (r.total, r.direction, r.known) for r in trends.entity_trend(reqs, daily).collect()}
    assert got[1] == (2, -1, True)
    assert got[2] == (3, 1, True)
    assert got[3] == (0, -1, True)
    assert got[4] == (0, 0, False)
    assert got[5] == (0, -1, True)
    assert got[6] == (0, 0, False)
    assert got[7] == (0, -1, True)
    assert got[8] == (0, 0, False)


def test_leaderboard_ties_keep_list_order(spark):
    df = fact(spark, [(1, "s", "ojk dan ihsg", "u1", dt.date(2026, 1, 1))])
    board = trends.entity_leaderboard(trends.entity_totals(df)).orderBy("rank").collect()
    assert [r.label for r in board] == ["Ihsg", "Ojk", "Bank Indonesia", "Bi Rate", "Rupiah", "Inflasi"]
