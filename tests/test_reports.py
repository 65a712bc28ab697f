import datetime as dt

import numpy as np

from tests.rows import fact
from warta.lexicon import TRACKED_ENTITIES, mention_column
from warta.operators import reports, trends
from warta.plans import jobs
from warta.sources.tables import NewsTables


def test_questions_without_vector_or_collection_have_no_hits(spark):
    day = dt.datetime(2026, 10, 1, 8)
    # Questions made up for the test.
    asked = spark.createDataFrame(
        [(1, "kabar bank sentral", day), (2, "kabar bursa", day), (2, "kabar bursa", day), (3, None, day), (4, " ", None)],
        "question_id long, query string, asked_at timestamp_ntz",
    )
    vectors = spark.createDataFrame([(2, [1.0]), (2, [1.0]), (3, [1.0])], "question_id long, embedding array<float>")
    stored = spark.createDataFrame([("u", [1.0])], "url string, embedding array<float>")
    rows = {tuple(r) for r in reports.questions_by_intent_daily(asked, vectors, stored).collect()}
    assert rows == {(day.date(), "entity_news", 3, 1), (day.date(), "factual_query", 1, 0), (None, "factual_query", 1, 1)}
    none = reports.questions_by_intent_daily(asked, vectors, stored.limit(0)).collect()
    assert all(r.questions == r.without_hits for r in none) and sum(r.questions for r in none) == 5


def test_tone_changes_only_from_the_week_just_before(spark):
    monday = dt.date(2026, 10, 5)
    titles = [(0, "IHSG naik"), (6, "ihsg TURUN lalu naik"), (7, "IHSG melemah"), (21, "IHSG menguat"), (21, "cuaca naik")]
    rows = [(k, "s", t, f"u{k}", monday + dt.timedelta(days=d)) for k, (d, t) in enumerate(titles)]
    got = {r.week_start: (r.articles, r.rising, r.falling, r.tone, r.change) for r in reports.weekly_entity_tone(fact(spark, rows)).collect()}
    weeks = [monday + dt.timedelta(days=d) for d in (0, 7, 21)]
    assert got == {weeks[0]: (2, 2, 1, 0.5, None), weeks[1]: (1, 0, 1, -1.0, -1.5), weeks[2]: (1, 1, 0, 1.0, None)}


def test_share_bounds_are_inclusive_and_have_no_end(spark):
    day = dt.date(2026, 10, 10)
    rows = [(k, None, "OJK", f"u{k}", day + dt.timedelta(days=d)) for k, d in enumerate((-8, -7, 3))]
    got = {r.entity: (r.articles, r.mentions, r.share) for r in reports.source_entity_share(fact(spark, rows), as_of=day).collect()}
    assert len(got) == 6 and got["OJK"] == (2, 2, 1.0) and got["IHSG"] == (2, 0, 0.0)


def test_brief_equals_a_plain_computation(spark, sf0001):
    t = NewsTables(spark, sf0001)
    daily = trends.daily_entity_trends(t.fact_articles)
    counts = {r.published_date: r for r in daily.collect()}
    stored, expected = t.article_vectors.collect(), {}
    for day, row in counts.items():
        for entity in TRACKED_ENTITIES if day else []:
            mentions = row[mention_column(entity)]
            if not mentions:
                continue
            before = [counts.get(day - dt.timedelta(days=d)) for d in range(1, 8)]
            usual = sum(b[mention_column(entity)] for b in before if b) / 7
            mine = [a for a in stored if a.published_date == day and entity.lower() in (a.title or "").lower()]
            lines, seen = [], set()
            if mine:
                m = np.array([a.embedding for a in mine], dtype=float)
                mean = m.mean(axis=0)
                close = np.round(m @ mean / np.linalg.norm(m, axis=1) / np.linalg.norm(mean), 6)
                for _, _, a in sorted(((-c, a.url, a) for c, a in zip(close, mine)), key=lambda x: x[:2]):
                    if a.title not in seen:
                        seen.add(a.title)
                        lines.append(f"- {a.title} ({a.source or ''}, {day})")
            expected[day, entity] = (mentions, usual, "\n".join(lines[:3]))
    found = {(r.published_date, r.entity): (r.mentions, r.usual, r.headlines) for r in jobs.daily_market_brief(spark, sf0001).collect()}
    assert found == expected and any(x[2].count("\n") for x in expected.values())
