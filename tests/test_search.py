import datetime as dt
import tracemalloc

import numpy as np

from tests.rows import questions
from warta.operators import context, scoring, search
from warta.plans import jobs
from warta.schemas import ARTICLE_VECTOR

QV = "question_id bigint, embedding array<float>"


def _articles(spark, rows):
    return spark.createDataFrame(
        [(u, [float(x) for x in v], "passage: t. s", "src", d, "title " + u) for u, v, d in rows], ARTICLE_VECTOR
    )


def _brute_force(q, arts, k):
    out = {}
    for qid, qv in q:
        scored = []
        for url, av, _ in arts:
            qn, an = np.linalg.norm(qv), np.linalg.norm(av)
            cos = float(np.dot(qv, av) / (qn * an)) if qn * an > 0 else 0.0
            scored.append((-round(cos, 9), url, cos))
        out[qid] = [(u, c) for _, u, c in sorted(scored)[:k]]
    return out


def test_matches_brute_force_with_ties_and_small_collection(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(6, 8))
    arts = [(f"u{i:02d}", base[i % 6] * (1 + i % 2), dt.date(2026, 10, 1 + i)) for i in range(14)]
    arts.append(("zero", np.zeros(8), dt.date(2026, 10, 1)))
    qs = [(1, base[0]), (2, -base[3]), (3, np.zeros(8))]
    qv = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in qs], QV)
    av = _articles(spark, arts)
    for k in (5, 40):
        got = {}
        for r in search.semantic_search(qv, av, k).orderBy("question_id", "rank").collect():
            got.setdefault(r.question_id, []).append((r.url, r.cosine))
        want = _brute_force(qs, arts, k)
        assert got.keys() == want.keys()
        for qid in want:
            assert [u for u, _ in got[qid]] == [u for u, _ in want[qid]]
            assert np.allclose([c for _, c in got[qid]], [c for _, c in want[qid]])


def test_partial_top_k_keeps_url_order_among_equal_scores():
    score = np.array([[0.5, 0.9, 0.9, 0.9, 0.1, 0.9]])
    assert search._top_k_rows(score, 3).tolist() == [[1, 2, 3]]
    assert search._top_k_rows(score, 1).tolist() == [[1]]


def test_scoring_makes_no_matrix_of_all_pairs_in_double_precision(monkeypatch):
    """Only pairs that may be among the best are scored in double precision, and the hits are the true ones."""
    rng = np.random.default_rng(5)
    q, a = rng.normal(size=(40, 16)).astype("f4"), rng.normal(size=(6000, 16)).astype("f4")
    a[3000:3500], day = a[7], rng.integers(0, 9, 6000)
    first, last = rng.integers(0, 9, 40), np.full(40, 8)
    exact, scored = scoring.cosines, []
    monkeypatch.setattr(scoring, "cosines", lambda q, a, rows, columns: scored.append(len(rows)) or exact(q, a, rows, columns))
    rows, columns, _, _ = scoring.best_pairs(scoring.Vectors(q), scoring.Vectors(a), 5, first, last, day)
    assert sum(scored) < 40 * 100
    x, y = q.astype(float), a.astype(float)
    score = np.round(x @ y.T / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(y, axis=1), 9)
    for row in range(40):
        open_to = np.flatnonzero(day >= first[row])
        assert columns[rows == row].tolist() == open_to[np.lexsort((open_to, -score[row, open_to]))[:5]].tolist()


def test_questions_skip_articles_on_other_topics(monkeypatch):
    """Most pairs are never scored when articles lie in topics, and the hits are the true ones."""
    rng = np.random.default_rng(9)
    topics = rng.normal(size=(20, 64))
    q, a = ((topics[rng.integers(0, 20, n)] + 0.4 * rng.normal(size=(n, 64))).astype("f4") for n in (3000, 20_000))
    multiply, scored = np.matmul, []
    monkeypatch.setattr(np, "matmul", lambda x, y, **to: scored.append(len(x) * y.shape[-1]) or multiply(x, y, **to))
    day = np.zeros(len(a), np.int64)
    rows, columns, _, _ = scoring.best_pairs(scoring.Vectors(q), scoring.Vectors(a), 5, day[: len(q)], day[: len(q)], day)
    assert sum(scored) < len(q) * len(a) / 4
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (q.astype(float), a.astype(float)))
    for row in range(0, len(q), 50):
        assert columns[rows == row].tolist() == np.argsort(-np.round(y @ x[row], 9), kind="stable")[:5].tolist()


def test_small_blocks_give_the_same_hits(spark, monkeypatch):
    rng = np.random.default_rng(3)
    arts = [(f"a{i}", rng.normal(size=4), dt.date(2026, 10, 1)) for i in range(30)]
    qv = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=4)]) for i in range(25)], QV)
    av = _articles(spark, arts)
    one = sorted(map(tuple, search.semantic_search(qv, av).collect()))
    monkeypatch.setattr(search, "ARTICLE_BLOCK", 7)
    monkeypatch.setattr(search, "QUESTION_BLOCK", 4)
    assert sorted(map(tuple, search.semantic_search(qv, av).collect())) == one


def test_the_earliest_bound_reaches_the_scan(spark, sf0001):
    plan = jobs.semantic_search_since(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(published_date," in plan


def test_since_filters_before_ranking(spark):
    v = [1.0, 0.0]
    arts = [("old", v, dt.date(2026, 9, 1)), ("new", [0.5, 0.5], dt.date(2026, 9, 28)), ("undated", v, None)]
    qv = spark.createDataFrame([(1, v)], QV)
    qs = questions(spark, ["x"], asked=dt.datetime(2026, 10, 1, 9))
    got = [r.url for r in search.semantic_search_since(qv, _articles(spark, arts), qs).collect()]
    assert got == ["new"]


def test_empty_collection_gives_no_result_texts(spark):
    qs = questions(spark, ["berita terbaru", None])
    qv = spark.createDataFrame([(1, [1.0, 0.0])], QV)
    empty = spark.createDataFrame([], ARTICLE_VECTOR)
    hits = search.format_search_hits(search.semantic_search(qv, empty), empty)
    assert hits.count() == 0
    ctx = {r.question_id: r.context for r in context.search_context(qs, hits).collect()}
    assert ctx == {1: context.NO_SEARCH_RESULT, 2: context.NO_SEARCH_RESULT}
    dig = {r.question_id: r.context for r in context.topic_digest(qs, hits).collect()}
    assert dig == {1: context.NO_DIGEST_RESULT, 2: context.NO_DIGEST_RESULT}
    assert {r.context for r in context.rag_context(qs, hits).collect()} == {""}


def test_rendered_blocks(spark):
    qs = questions(spark, ["kabar rupiah"])
    arts = _articles(spark, [("https://x/1", [1.0, 0.0], dt.date(2026, 10, 2)), ("https://x/2", [0.6, -0.8], None)])
    qv = spark.createDataFrame([(1, [1.0, 0.0])], QV)
    hits = search.format_search_hits(search.semantic_search(qv, arts), arts)
    text = context.search_context(qs, hits).first().context
    assert text == (
        "[src | 2026-10-02 | score: 1.0]\nJudul: title https://x/1\nURL: https://x/1\n\n"
        "[src |  | score: 0.6]\nJudul: title https://x/2\nURL: https://x/2"
    )
    digest = context.topic_digest(qs, hits).first().context
    assert digest == "Artikel terkait 'kabar rupiah':\n- title https://x/1 (src, 2026-10-02)\n- title https://x/2 (src, )"


def test_few_candidates_of_a_large_collection_are_left_to_rank(spark, monkeypatch):
    """Hits in a part of the articles bound those of the rest; ties with the bound still count."""
    monkeypatch.setattr(search, "ARTICLE_BLOCK", 40)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 8)).astype("f4").astype(float)
    arts = [(f"u{i:04d}", base[i % 1500], None if i % 3 else dt.date(2026, 10, 1)) for i in range(1600)]
    qs = [(i, v) for i, v in enumerate(rng.normal(size=(30, 8)).astype("f4").astype(float))] + [(30, base[20]), (31, np.zeros(8))]
    qv = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in qs], QV)
    av = _articles(spark, arts).localCheckpoint()
    candidates = search.top_k_candidates(qv, av).localCheckpoint()
    assert candidates.count() < len(qs) * 5 * (1600 / 40) / 2
    got = {}
    for r in search.rank_candidates(candidates).orderBy("question_id", "rank").collect():
        got.setdefault(r.question_id, []).append(r.url)
    assert got == {i: [u for u, _ in hits] for i, hits in _brute_force(qs, arts, 5).items()}


def test_metadata_of_hits_stays_out_of_the_search(spark, monkeypatch):
    """Texts would be copied for every candidate; a url that repeats keeps the metadata of each of its rows."""
    carried = []
    score = search.score_blocks
    monkeypatch.setattr(search, "score_blocks", lambda a, h, keys, k, carry=(): carried.extend(h.schema[c] for c in carry) or score(a, h, keys, k, carry))
    rows = [("u", [1.0, 0.0], "one"), ("u", [1.0, 0.1], "two"), ("u", [1.0, 0.1], "two"), ("v", [0.0, 1.0], None)]
    av = spark.createDataFrame([(u, v, "text", None, None, t) for u, v, t in rows], ARTICLE_VECTOR)
    hits = search.search_with_metadata(spark.createDataFrame([(1, [1.0, 0.0])], QV), av)
    assert [(r.url, r.title) for r in hits.orderBy("rank").collect()] == [("u", "one"), ("u", "two"), ("u", "two"), ("v", None)]
    assert carried and all(c.dataType.typeName() == "long" for c in carried)


def test_many_pairs_are_scored_in_little_memory():
    vectors = scoring.Vectors(np.random.default_rng(3).normal(size=(500, 128)).astype(np.float32))
    rows, columns = (x.ravel() for x in np.indices((400, 500)))
    tracemalloc.start()
    cosine = scoring.cosines(vectors, vectors, rows, columns)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 32 << 20
    assert np.allclose(cosine.reshape(400, 500), vectors.units[:400] @ vectors.units.T, atol=1e-5)
