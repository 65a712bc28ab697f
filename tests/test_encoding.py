"""The default encoder and collections that don't exist yet."""

import numpy as np

from tests.rows import fact
from warta.plans import jobs
from warta.sources.collection import VectorCollection


def test_registered_questions_have_unit_vectors(spark, sf001):
    rows = jobs.embed_queries(spark, sf001).collect()
    assert rows and np.allclose([np.linalg.norm(r["embedding"]) for r in rows], 1, atol=1e-5)


def test_missing_collection_reads_as_empty(spark, tmp_path):
    assert VectorCollection(spark, str(tmp_path), snapshot=str(tmp_path / "none.parquet")).read().count() == 0
