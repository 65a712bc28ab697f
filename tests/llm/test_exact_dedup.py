"""Exact duplicates against grouping by the text itself."""

import hashlib
from collections import defaultdict

import numpy as np

from tests.llm.texts import DOCS, awkward
from warta.llm import exact_dedup


def test_groups_are_those_of_equal_texts(spark):
    rows = awkward()
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    found = exact_dedup.find_copies(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_fingerprint_is_that_of_the_whole_text_however_it_is_cut():
    printer = exact_dedup.Fingerprinter()
    data = np.random.default_rng(1).integers(0, 256, 5 * exact_dedup.CHUNK + 77).astype(np.uint8)
    base = int(printer.powers[-2][0])
    whole = 0
    for x in data.tolist():
        whole = (whole * base + x + 1) % exact_dedup.PRIME
    assert printer.of(data)[0] >> 31 == whole


def test_texts_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    """With every fingerprint equal, only the comparison of texts can separate them."""
    rows = [(1, "abc", None, None, 0), (2, "abd", None, None, 0), (3, "abc", None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    real = exact_dedup.fingerprints
    monkeypatch.setattr(exact_dedup, "fingerprints", lambda d: real(d).selectExpr("doc_id", "1L print_a", "1L print_b", "n_bytes", "text_sha256"))
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.find_copies(docs).collect()}
    assert found == {1: (3, 2), 2: (2, 1), 3: (3, 2)}


def test_rows_without_ids_are_compared_only_with_their_own_text(spark):
    rows = [(None, f"text {k // 2}", None, None, k) for k in range(20_000)]
    found = exact_dedup.find_copies(spark.createDataFrame(rows, DOCS))
    assert found.groupBy("group_size").count().collect() == [(2, 20_000)]


def test_one_row_of_each_text_stays_with_its_columns(spark):
    rows = [*awkward(), *awkward()[:5]]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 group_size", "2 digest", "3 id")
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["text"] or "" for r in left.collect()) == sorted({r[1] or "" for r in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.find_copies(docs).count() == exact_dedup.drop_copies(docs).count() == 0
