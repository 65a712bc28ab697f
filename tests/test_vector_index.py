import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from warta.operators import search
from warta.plans import jobs
from warta.schemas import ARTICLE_VECTOR

QUESTION = "question_id long, embedding array<float>, asked_on date"


def articles(spark, count=160, seed=11, start=0):
    """Vectors around five directions; every seventh article has no date."""
    rng = np.random.default_rng(seed)
    middle = np.random.default_rng(1).normal(size=(5, 16))
    rows = []
    for i in range(start, start + count):
        v = middle[i % 5] + 0.3 * rng.normal(size=16)
        date = None if i % 7 == 0 else dt.date(2026, 10, 1) + dt.timedelta(days=i % 20)
        rows.append((f"u{i:04d}", (v / np.linalg.norm(v)).tolist(), "passage: d", "s", date, "t"))
    return spark.createDataFrame(rows, ARTICLE_VECTOR)


def questions(spark, count=20):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=16).tolist(), dt.date(2026, 9, 29) + dt.timedelta(days=i)) for i in range(count)]
    return spark.createDataFrame(rows, QUESTION)


def rounded(hits):
    return sorted((r.question_id, r.rank, r.url, round(r.cosine, 12)) for r in hits.collect())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_nine_in_ten_true_hits_at_two_sizes(spark, sf001, size):
    folder = sf001.replace("sf0.01", size)
    report = jobs.search_recall_by_probes(spark, folder).collect()
    assert max(report, key=lambda r: r.n_probe).mean_recall >= 0.9
