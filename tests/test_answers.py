import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.rows import fact, questions
from warta.operators import context, trends
from warta.plans import jobs, service
from warta.schemas import ARTICLE_VECTOR
from warta.sources.tables import NewsTables


def _store(spark):
    # Made-up collection and warehouse rows for the test.
    arts = spark.createDataFrame(
        [("https://x/1", [1.0, 0.0], "passage: IHSG naik. ringkas", "src", dt.date(2026, 9, 30), "IHSG naik lagi")],
        ARTICLE_VECTOR,
    )
    warehouse = fact(spark, [(i, "s", "IHSG menguat %d" % i, "u%d" % i, dt.date(2026, 9, 28)) for i in range(3)])
    return arts, warehouse


def test_every_route_and_fallback(spark):
    arts, warehouse = _store(spark)
    qs = questions(spark, ["tren IHSG", "berita terbaru", "bandingkan dolar", "apa itu saham", None])
    qv = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(1, 6)], "question_id bigint, embedding array<float>")
    out = {r.question_id: r for r in service.answer_questions(qs, qv, arts, trends.daily_entity_trends(warehouse)).collect()}
    assert out[1].intent == "trend_analysis"
    assert out[1].context == "Dalam 7 hari terakhir, 'IHSG' disebut 3 kali. Tren: meningkat."
    assert out[2].context.startswith("[src | 2026-09-30 | score: 1.0]\nJudul: IHSG naik lagi")
    assert out[3].context == out[2].context + "\n\n" + "Artikel terkait 'bandingkan dolar':\n- IHSG naik lagi (src, 2026-09-30)"
    assert out[4].context.startswith("Artikel terkait 'apa itu saham':")
    assert out[5].query is None and out[5].context.startswith("Artikel terkait '':")
    for r in out.values():
        assert r.answer == "Berdasarkan data terkini:\n" + r.context[:300] + "..."
        assert r.context_length == len(r.context)


def test_prompts_hold_slots_once_in_order(spark):
    q, c = "apa itu BI rate?", "KONTEKS-UNIK"
    df = spark.createDataFrame([(q, c)], "query string, context string")
    agent = df.select(context.fill_template(context.AGENT_TEMPLATE, query=F.col("query"), context=F.col("context"))).first()[0]
    rag = df.select(context.fill_template(context.RAG_TEMPLATE, context=F.col("context"), query=F.col("query"))).first()[0]
    assert agent.count(q) == 1 and agent.count(c) == 1 and agent.index(q) < agent.index(c)
    assert rag.count(q) == 1 and rag.count(c) == 1 and rag.index(c) < rag.index(q)


def _counting(folder):
    """A stand-in model that leaves a file for every call and can't answer questions about gold."""

    def generate(prompt, max_tokens):
        (folder / uuid.uuid4().hex).write_text(prompt)
        return None if "emas" in prompt else f"jawaban {len(prompt)}"

    return generate


def test_report_counts_every_question(spark, sf0001):
    questions = NewsTables(spark, sf0001).questions
    report = jobs.answer_ledger(spark, sf0001).collect()
    assert sum(r.questions for r in report) == questions.count()
    assert len({(r.query, r.context) for r in report}) == len(report)
    assert min(r.first_asked for r in report) == questions.agg(F.min("asked_at")).first()[0]
