"""Mixing against targets filled up step by step."""

import re
from collections import defaultdict

import pytest

from tests.llm.texts import DOCS, awkward, prose
from warta.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return {**fixed, **target}
        fixed |= {s: most * sizes[s] for s in over}


def test_sources_reach_their_targets(spark):
    rows = [(i, prose(i, 20 + i % 50), None, f"s{min(i % 17, 6)}" if i % 11 else None, None) for i in range(900)] + awkward()
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes, longest = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[3]] += size[r[0]]
        longest[r[3]] = max(longest[r[3]], size[r[0]])
    target = plain_targets(sizes)
    found = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    source, taken = {r[0]: r[3] for r in rows}, defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], sizes[s])
        assert r["target"] == pytest.approx(target[s])
        assert r["taken"] == r["times"] * r["size"] <= 2 * r["size"]
        taken[s] += r["taken"]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= longest[s]


def test_rows_come_as_often_as_the_mix_takes_them(spark):
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(awkward())], DOCS).selectExpr("*", "1 copies", "2 cut", "3 place")
    times = {r["doc_id"]: r["times"] for r in mixing.mix(docs).collect()}
    taken = mixing.take_mix(docs.repartition(3))
    assert taken.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in times.items() if v}


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix(docs).count() == mixing.take_mix(docs).count() == 0
