"""The whole pipeline: what each stage keeps, and that the last one packs all of it."""

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tests.llm.texts import DOCS, prose
from warta.llm import mixing, simhash


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """The result of every stage, each made from the one before."""
    texts = [prose(i, 1500 if 10 <= i < 15 else 120 + i) for i in range(40)]
    rows = [(i, text, "en", f"s{i % 3}", None) for i, text in enumerate(texts)]
    rows += [(100 + i, texts[i], "en", "s1", None) for i in range(10)]  # exact copies
    rows += [(200 + i, texts[i] + "extra", "en", "s2", None) for i in range(10, 15)]  # near copies
    rows += [(300, "too short", "en", "s0", None), (301, None, None, None, None), (302, "same words again " * 80, "en", "s0", None)]
    docs, out = spark.createDataFrame(rows, DOCS), {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp("stage") / "out")
        stage(spark, docs, "").write.parquet(path)
        docs = out[name] = spark.read.parquet(path)
    return out


def test_rules_drop_only_poor_documents(kept):
    ids = {r.doc_id for r in kept["quality rules"].collect()}
    assert ids == {*range(40), *range(100, 110), *range(210, 215)}


def test_no_copies_are_left_before_the_mix(kept):
    texts = Counter(r.text for r in kept["exact dedup"].collect())
    assert len(texts) == 45 and set(texts.values()) == {1}
    groups = simhash.near_copies(kept["near dedup"]).groupBy("component_id").count()
    assert groups.where("count > 1").isEmpty() and kept["near dedup"].count() == 40
    assert kept["near dedup"].columns == kept["quality rules"].columns


def test_the_mix_comes_near_its_targets(kept):
    docs = kept["near dedup"]
    before = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").select("source", "target").distinct().collect()
    words, longest = defaultdict(int), 0
    for r in kept["source mix"].collect():
        words[r.source] += len(r.text.split())
        longest = max(longest, len(r.text.split()))
    assert {r.source for r in before} == set(words)
    assert all(abs(words[r.source] - r.target) <= longest for r in before)


def test_every_token_is_packed_once(kept):
    pieces = defaultdict(list)
    for p in kept["packing"].collect():
        pieces[p.doc_id].append(p)
    copies = Counter(r.doc_id for r in kept["source mix"].collect())
    assert set(pieces) == set(copies)
    for doc_id, mine in pieces.items():
        places = Counter(k for p in mine for k in range(p.start, p.start + p.length))
        assert places == dict.fromkeys(range(mine[0].doc_tokens), copies[doc_id])
