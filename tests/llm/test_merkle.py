"""The manifest against a plain computation, and proofs against changed rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCS, awkward
from warta.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    values = ["-" if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    nulls = [v is None for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if null else f"{len(v.encode())}:{v}" for v, null in zip(values, nulls)))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top over some leaves, and for each leaf the digests before and after it on every level."""
    proofs, level, under = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for k, held in enumerate(under):
            for i in held:
                proofs[i].append((level[k - 1], "") if k % 2 else ("", level[k + 1] if k + 1 < len(level) else ""))
        level = [digest(*level[k : k + 2]) for k in range(0, len(level), 2)]
        under = [sum(under[k : k + 2], []) for k in range(0, len(under), 2)]
    return level[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    held = {}
    for lang in languages:
        mine = sorted((r[0] is not None, r[0] or 0, leaf(*r)) for r in rows if r[2] == lang)
        held[lang] = ([(m[1] if m[0] else None, m[2]) for m in mine], *tree([m[2] for m in mine]))
    root, above = tree([held[lang][1] for lang in languages])
    out = []
    for lang, over in zip(languages, above):
        for (doc_id, own), proof in zip(held[lang][0], held[lang][2]):
            out.append((doc_id, own, held[lang][1], root, [*proof, *over]))
    return out


def test_equals_a_plain_computation(spark):
    """Also for lone nodes, repeated rows, null ids and columns with names that the sweeps use."""
    rows = awkward()
    rows = [*rows, rows[3], rows[3], (77, "alone", "xx", None, 5), (78, "null language", None, "s", None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3).withColumns({"digest": F.lit(1), "tree": F.lit("extra")})
    found = [(r[0], r[1], r[2], r[3], [tuple(s) for s in r[4]]) for r in merkle.build_manifest(docs).collect()]
    assert sorted(found, key=str) == sorted(plain_manifest(rows), key=str)


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_blocks_of_any_height_give_the_same_top(monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    for count in range(1, 40):
        leaves = [digest(str(i)) for i in range(count)]
        level, size, step = leaves, count, 1 << levels
        while size > 1:
            level = [merkle.sweep_up(level[k : k + step], size)[0][-1] for k in range(0, len(level), step)]
            size = -(-size >> levels)
        assert level == [tree(leaves)[0]]


def test_trees_of_several_blocks(spark):
    """More leaves than one block holds: digests and proofs cross blocks."""
    rows = [(i, f"text {i}", "en" if i < 9000 else "id", None, i) for i in range(9100)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    got = {r["doc_id"]: r for r in merkle.build_manifest(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, own, subroot, root, steps in plain_manifest(rows):
        row = got[doc_id]
        assert (row["leaf"], row["subroot"], row["root"]) == (own, subroot, root)
        assert [tuple(s) for s in row["steps"]] == steps


def test_changed_copies_do_not_verify(spark):
    rows = [(i, f"text {i}", "en", "s", i if i % 4 else None) for i in range(50)]
    docs = spark.createDataFrame(rows, DOCS)
    changed = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    for r in merkle.audit(docs, n_chars=changed).collect():
        assert r["verified"] == (r["doc_id"] % 2 == 1 or r["doc_id"] % 4 == 0)
        assert r["verified"] == (r["folded_root"] == r["root"])


def test_empty_table(spark):
    assert merkle.audit(spark.createDataFrame([], DOCS)).collect() == []
