"""Language models on held-out texts in four invented languages."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import DOCS
from warta.llm import language

SYLLABLES = {"aa": "the ing ou on er sh wh", "bb": "sch ung keit ein ü ß der", "cc": "eau que ment é è le oi", "dd": "при ост ени я ж ов"}


def text_in(lang, seed, words=30):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang].split(), k=r.randint(1, 4))) for _ in range(words)).capitalize() + "."


def fold(i):
    return zlib.crc32(str(i).encode()) % 3


def test_held_out_texts_are_recognised(spark):
    langs = list(SYLLABLES)
    rows = [(i, text_in(langs[i % 4], i, 3 + i % 40), langs[i % 4], None, None) for i in range(900)]
    rows = [(*r[:2], "wrong" if fold(r[0]) == 1 else r[2], *r[3:]) for r in rows]  # held-out labels must not matter
    odd = [None, "", " 12 -- 3!", "é", "the " * 40_000, "漢字"]
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(odd)] + [(None, text_in("aa", 1), "aa", None, None)]
    found = {r["doc_id"]: r for r in language.predict_languages(spark.createDataFrame(rows, DOCS).selectExpr("*", "1 best", "2 lead").repartition(3)).collect()}
    assert len(found) == len(rows)
    held = [i for i in range(900) if fold(i) == 1]
    assert all(found[i]["held_out"] == (fold(i) == 1) for i in found if i is not None)
    assert sum(found[i]["lang_pred"] == langs[i % 4] for i in held) / len(held) > 0.97
    assert [found[1000 + i]["lang_pred"] == "und" for i in range(6)] == [True, True, True, False, False, False]
    assert found[1004]["lang_pred"] == "aa"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in found.values()} <= {*langs, "und"}


def test_probabilities_of_all_symbols_add_up():
    keys, _ = language.letter_keys(pa.array(["banana", "bandana", "Ananas", "nab"]))
    model = language.KneserNey(*np.unique(keys, return_counts=True))
    for context in ([0, 0, 0], [2, 1, 14], [1, 14, 1], [9, 9, 9]):
        start = sum(s << 6 * (3 - k) for k, s in enumerate(context))
        assert np.sum(2.0 ** -model.bits(start + np.arange(64))) == pytest.approx(1)


def test_nothing_labelled(spark):
    assert language.predict_languages(spark.createDataFrame([], DOCS)).count() == 0
    rows = language.predict_languages(spark.createDataFrame([(1, "text", None, None, None)], DOCS)).collect()
    assert [(r["lang_pred"], r["score"]) for r in rows] == [("und", 0.0)]
