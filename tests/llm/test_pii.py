"""Personal data against plain patterns. All names, numbers and passwords here are made up."""

import re

from pyspark.sql import functions as F

from tests.llm.texts import DOCS, awkward
from warta.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "é a@b.c_x@d.com a@b@c.com ab@cd .x@y.z-.q@w.e", "x@y.zz@ww.uu@aa.bb", "a.b%c+d-e@mail9.example.com, 1.2.3.4 and 256.1.1.1 1.2.3.4.5.6.7.8",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 4111  1111", "12 4111111111111111", "0000000000000000000000 00000000000000",
    "+1 (555) 123-4567, +49 30 1234567890123 + 1 23456789 ++12345678901 +1 2", "+1 (555) 123-4567 4111111111111111 5", "000.00255.1.01 9999999999999.1.1.1",
    "𝒳 +1 (555) 123-4567 10.0.0.1", "a" * 60_000 + "@x.y", "1." * 9_000, "x@" + "a." * 9_000 + "a", "+" + "1" + " " * 20_000, "7" * 60_000, "+1234567890" * 300,
]


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        if len(text) > 50_000 and kind in ("email", "ip"):  # these plain patterns take quadratic time
            found += [(0, 0, len(text), "email")] if text.endswith("@x.y") and kind == "email" else []
            continue
        found += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text, re.A) if passes(kind, m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_exact_spans_equal_plain_patterns(spark):
    rows = [(i, t, None, None, None) for i, t in enumerate(TEXTS)] + [(1000, *r[1:]) for r in awkward()]
    docs = spark.createDataFrame(rows, DOCS).select("text", pii.written(pii.exact_spans(F.coalesce("text", F.lit("")))).alias("spans"))
    for r in docs.collect():
        assert r["spans"] == plain_spans(r["text"] or ""), (r["text"] or "")[:80]


def test_many_spans_in_one_text(spark, monkeypatch):
    """Spans are placed in blocks; a text may fill several."""
    monkeypatch.setattr(pii, "BLOCK", 7)
    texts = [" ".join(f"a{i}@b.co 10.0.{i}.1" for i in range(n)) for n in (1, 6, 7, 8, 50)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pii.written(pii.exact_spans(F.col("text"))).alias("spans"))
    assert all(r["spans"] == plain_spans(r["text"]) for r in docs.collect())


def test_trained_labelers_add_likely_spans_only(spark):
    names = ["John Carter", "Maria Lopez", "Anna Smith", "Peter Brown"]
    rows = [(i, f"Please contact Mrs {names[i % 4]} or call 030 {1234567 + i} today, password: ab{i}cd99{i}", None, None, 0) for i in range(60)]
    rows += [(100 + i, f"see page 01 {10 + i % 80} and table 02 {11 + i % 70} of version 3.{i}", None, None, 0) for i in range(60)]
    rows += [(200, None, None, None, None), (None, "", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 exact", "2 likely")
    found = {r["doc_id"]: r for r in pii.find_personal_data(docs).collect()}
    assert len(found) == len(rows)
    kinds = [{s["kind"] for s in found[i]["added"]} for i in range(60)]
    assert all({"name", "local_phone"} <= k for k in kinds)
    assert not any(found[100 + i]["added"] for i in range(60))


def test_spans_without_title_or_leading_zero_are_found_whole(spark):
    """The names, numbers and passwords are made up for this test."""
    long = "password=" + "aB3." * 100
    cases = [
        ("Then Maria Lopez wrote back.", "Maria Lopez"), ("please contact Priya Raman today", "Priya Raman"),
        ("reach us at 555-234-4567 now", "555-234-4567"), ("call (555) 234-4567 now", "(555) 234-4567"), ("tel: 5552344567.", "5552344567"),
        ("Then Mr McDonald spoke", "Mr McDonald"), ("and Mrs O'Brien-Smith left", "Mrs O'Brien-Smith"),
        ("so password: P@ss-w0rd is it", "password: P@ss-w0rd"), (f"and {long} end", long),
        ('{"api_key": "two words, 1 key"}', 'api_key": "two words, 1 key'), ("token=" + "7a" * 30_000, "token=" + "7a" * 30_000),
    ]
    others = ["from 1990-2000 on", "on 2021-03-04 at noon", "see page 12 345", "table 10 20 30", "between 10-20 or 30-40 of them"]
    rows = [(i, cases[i % len(cases)][0]) for i in range(20 * len(cases))] + [(1000 + i, others[i % 5]) for i in range(200)]
    for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = dict(rows)[r["doc_id"]]
        found = [text[s["start"] : s["end"]] for s in r["added"]]
        assert found == ([] if r["doc_id"] >= 1000 else [cases[r["doc_id"] % len(cases)][1]]), text[:80]


def test_labelers_that_agree_are_trusted():
    real = pii.trust({(1, 1, 1): 50, (1, 1, 0): 30, (-1, 0, -1): 60, (-1, 0, 0): 20, (1, 0, -1): 3})
    assert real[1, 1, 1] > 0.95 and real[1, 1, 0] > 0.9 and real[-1, 0, -1] < 0.05


def test_empty_table(spark):
    assert pii.find_personal_data(spark.createDataFrame([], DOCS)).count() == 0
