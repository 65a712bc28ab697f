"""Ranks against a plain computation in whole numbers."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.texts import DOCS, awkward, prose
from warta.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs: list[tuple], items: list[tuple], k: int) -> dict:
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, c) for doc_id, c in held if c]
    n, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked, out = defaultdict(set), {}
    for item_id, text in items:
        asked[item_id] |= set(terms(text))
    for item_id, mine in asked.items():
        scored = []
        for doc_id, c in held:
            m = 100 - 90 + 90 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in mine & set(c)
            )
            scored += [(-score, doc_id is None, doc_id or 0)] if score else []
        out[item_id] = [(rank, None if null else d, -s) for rank, (s, null, d) in enumerate(sorted(scored)[:k], 1)]
    return {item_id: rows for item_id, rows in out.items() if rows}


def ranks(spark, docs: list[tuple], items: list[tuple], k: int = 10) -> dict:
    rows = [(doc_id, text, "en", None, 0) for doc_id, text in docs]
    docs = spark.createDataFrame(rows, DOCS).repartition(3).withColumnRenamed("source", "terms")
    found = defaultdict(list)
    for r in lexical.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k).collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    return {item_id: sorted(rows) for item_id, rows in found.items()}


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Awkward texts and many that tie, with ids in no order."""
    rows = [(r[0], r[1]) for r in awkward()]
    rows += [(1000 - i, "ba lo mi " + "ten " * (i % 3)) for i in range(60)]
    return rows + [(None, "ba lo mi"), (None, "ba lo mi"), (5, "ba lo mi"), (5, "ba lo mi")]


ASKED = [(1, "ba, LO; mi"), (2, prose(5, 95)), (3, None), (4, "!!"), (5, "nowhere to be found"), (None, "ten é İstanbul"), (1, "sur ba"), (7, "12")]


def test_equals_a_plain_computation(spark, texts):
    expected = plain_ranks(texts, ASKED, 10)
    assert {1, 2, None, 7} <= set(expected)
    assert ranks(spark, texts, ASKED) == expected


def test_small_tiles_and_groups_change_nothing(spark, texts, monkeypatch):
    """More groups of items than one; tasks in this process's workers cut their tiles by the sizes that the driver sends."""
    monkeypatch.setattr(lexical, "GROUP", 30)
    monkeypatch.setattr(lexical, "ITEMS", 2)
    assert ranks(spark, texts, ASKED, 3) == plain_ranks(texts, ASKED, 3)


def test_sums_stay_exact(monkeypatch):
    """Tiles of terms are cut so that float64 holds their sums; the whole score may be larger."""
    monkeypatch.setattr(lexical, "EXACT", 1 << 20)
    r = np.random.default_rng(3)
    weights = r.integers(1, 500, 40)
    tile = lexical.Tile(0, np.repeat(np.arange(5), 20), r.integers(0, 40, 100), weights)
    pairs = np.unique(r.integers(0, 40 * 30, 600))
    doc, term = np.divmod(pairs, 40)
    impact = r.integers(1, 2000, len(pairs))
    plain = np.zeros((5, 30), np.int64)
    for i in range(5):
        uses = set(tile.terms[tile.column[tile.row == i]])
        for d, t, x in zip(doc, term, impact):
            plain[i, d] += x * weights[t] if t in uses else 0
    assert (tile.scores(doc, term, impact, 30) == plain).all()


def test_empty_tables(spark):
    assert ranks(spark, [], ASKED) == {}
    assert ranks(spark, [(1, "ba")], []) == {}
