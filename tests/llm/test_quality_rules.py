"""Quality rules against counts made word by word."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.texts import DOCS, awkward, prose
from warta.llm import fertility

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    inside = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(inside),
        len(words) < 20 or 100 * len(inside) > 30 * len(words),
    )


def test_measures_equal_plain_counts(spark):
    line = "the same eight words stand in this line again\n"
    rows = [*awkward(), (100, prose(3, 50) + line * 3 + "# $5 | <b>", None, None, None), (101, line * 40, None, None, None)]
    found = fertility.measure_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    expected = Counter((r[0], *plain(r[1])) for r in rows)
    assert Counter(tuple(r)[:7] for r in found) == expected
    assert not any(r["kept"] for r in found if r["base_failed"])


def test_prose_stays_and_noise_goes(spark):
    noise = " ".join(f"{k * 7919 % 100003:x}กሴ{k}" for k in range(400))
    rows = [(1, prose(1, 400), "xx", "extra", 1), (2, noise, "xx", "extra", 1), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 kept", "'x' script")
    kept = fertility.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_random_letters_go_and_long_words_stay(spark):
    """The plain rules keep all of these texts; only the vocabulary tells them apart."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    noise = [" ".join("".join(rng.choices(letters, k=rng.randint(2, 10))) for _ in range(rng.randint(40, 400))) for _ in range(100)]
    finnish = (
        "Suomen Pankin pääjohtajan mukaan korkotason laskeminen edellyttää inflaation hidastumista entisestään, mikä "
        "vaikuttaisi myös asuntolainojen lyhennyksiin ja kotitalouksien ostovoimaan koko maassa jo ensi vuoden aikana."
    )
    rows = [(k, text, None, None, None) for k, text in enumerate([finnish, *noise])]
    found = {r["doc_id"]: r for r in fertility.measure_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert [k for k, r in found.items() if r["kept"]] == [0]


def test_token_measures_equal_those_of_the_tokenizer(spark):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=fertility.vocabulary(None))
    rows = [r for r in awkward() if len(r[1] or "") < 10_000]
    found = {r["doc_id"]: r for r in fertility.measure_quality(spark.createDataFrame(rows, DOCS)).collect()}
    alone = Counter(r[0] for r in rows)
    for doc_id, text, *_ in (r for r in rows if alone[r[0]] == 1):
        words = WORD.findall(text or "")
        ids = [i for w in words for i in pieces.encode(w)]
        n = max(1, len(ids))
        entropy = -sum(c / n * math.log2(c / n) for c in Counter(ids).values())
        r = found[doc_id]
        assert r["n_tokens"] == len(ids)
        measures = (r["chars_per_token"], r["byte_share"], r["token_entropy"])
        assert measures == pytest.approx((sum(map(len, words)) / n, sum(map(pieces.is_byte, ids)) / n, entropy))


@pytest.mark.parametrize("job", [fertility.measure_quality, fertility.keep_good])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], DOCS)).count() == 0
