"""Questions answered from their text; questions and articles are invented for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import fact, questions
from warta.plans import jobs, service
from warta.sources.collection import VectorCollection
from warta.sources.tables import NewsTables
from warta.sources.warehouse import Warehouse

DAY = dt.date(2026, 9, 28)


@pytest.fixture
def warehouse(spark, tmp_path):
    rows = [(i, "s", f"{word} hari ini", f"u{i}", DAY) for i, word in enumerate(["emas menguat", "IHSG turun", "minyak mahal"])]
    fact(spark, [*rows, (9, "s", "tanpa alamat", None, DAY)]).write.parquet(str(tmp_path / "fact"))
    return Warehouse(spark, str(tmp_path / "store"), snapshot=str(tmp_path / "fact"))


def test_answers_and_best_article(spark, warehouse, tmp_path):
    asked = questions(spark, ["emas menguat hari ini. ", "tren IHSG", None, " ", "minyak mahal hari ini. "])
    got = {r.question_id: r for r in service.ask_by_text(asked, warehouse, str(tmp_path)).collect()}
    assert [got[i].top_url for i in (1, 5)] == ["u0", "u2"]
    assert got[2].context == "Dalam 7 hari terakhir, 'IHSG' disebut 1 kali. Tren: menurun."
    assert got[3].top_url is None and got[4].top_url is None
    assert got[3].context == "Tidak ada artikel yang relevan untuk diringkas."
    assert all(r.context_length == len(r.context) for r in got.values())


def test_a_collection_refuses_vectors_of_another_encoder(spark, warehouse, tmp_path):
    ours = VectorCollection(spark, str(tmp_path), "own", encoder="a")
    ours.append(spark.createDataFrame([], ours.table.schema))
    VectorCollection(spark, str(tmp_path), "own", encoder="a")
    with pytest.raises(ValueError, match="weren't made by b"):
        VectorCollection(spark, str(tmp_path), "own", encoder="b")
    with pytest.raises(ValueError):
        VectorCollection(spark, str(tmp_path), "other", snapshot="somewhere", encoder="a")


def test_retrieval_runs_once_with_generators(spark, warehouse, tmp_path):
    asked = questions(spark, ["emas menguat hari ini", "tren IHSG"])
    answered = service.ask_by_text(asked, warehouse, str(tmp_path), generators=[lambda prompt, most: "jawaban"])
    assert {r.answer for r in answered.collect()} == {"jawaban"}
    assert "MapInArrow" not in answered._jdf.queryExecution().executedPlan().toString()


def test_given_tables(spark, sf0001):
    t = NewsTables(spark, sf0001)
    out = jobs.ask_by_text(spark, sf0001).checkpoint()
    assert out.count() == t.questions.count()
    best = out.where("top_url is not null").select("query", "top_url").distinct()
    assert best.count() == best.select("query").distinct().count() > 0
    assert best.join(t.fact_articles.select("url"), F.col("top_url") == F.col("url"), "left_anti").isEmpty()
