"""Token totals against a recount of what the changes leave."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import awkward, prose
from warta.llm.token_rollup import TokenRollup, bucket, load_tokenizer

CHANGES = "change string, doc_id long, source string, lang string, text string"


@pytest.fixture
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_totals_equal_a_recount(spark, tmp_path, vocabulary):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"), {"a": vocabulary, "b": vocabulary})
    tokenizer, held, unnamed = load_tokenizer(vocabulary), {}, []

    def expected():
        sums = defaultdict(lambda: [0, 0])
        for source, lang, text in [*held.values(), *unnamed]:
            for name in "ab":
                sums[source, lang, name][0] += 1
                sums[source, lang, name][1] += len(tokenizer.encode_ordinary(text or ""))
        return {k: tuple(v) for k, v in sums.items()}

    def totals():
        return {tuple(r)[:3]: tuple(r)[3:] for r in rollup.totals().collect()}

    assert totals() == {}
    first = [("insert", r[0], r[3], r[2], r[1]) for r in awkward()]
    assert rollup.commit("1", spark.createDataFrame(first + first[:3], CHANGES))
    held |= {r[1]: r[2:] for r in first if r[1] is not None}
    unnamed += [r[2:] for r in first if r[1] is None]
    assert totals() == expected()
    assert not rollup.commit("1", spark.createDataFrame(first[:5], CHANGES))  # sent again
    assert totals() == expected()
    second = [("revise", 9, "new", None, prose(77, 50)), ("delete", 10, None, None, None), ("delete", 12345, None, None, None)]
    second += [("insert", 11, "s1", "en", "again"), ("revise", 777, "s1", "en", "unknown before")]
    rollup.commit("2", spark.createDataFrame(second, CHANGES))
    held |= {r[1]: r[2:] for r in second if r[0] != "delete"}
    held.pop(10)
    assert totals() == expected()
    rollup.commit("3", spark.createDataFrame([("delete", k, None, None, None) for k in [*held, None]], CHANGES))
    held.clear()
    assert unnamed and totals() == expected()


def test_unfinished_batch_leaves_no_trace(spark, tmp_path, vocabulary):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"), {"a": vocabulary})
    rollup.commit("1", spark.createDataFrame([("insert", 1, "s", "en", "one two")], CHANGES))
    before = rollup.totals().collect()
    lost = spark.sql("select 's' source, 'en' lang, 'a' tokenizer, 5L n_docs, 500L n_tokens, '2' batch, 'lost' attempt")
    lost.write.mode("append").parquet(f"{rollup.folder}/sums")
    assert rollup.totals().collect() == before
    assert rollup.commit("2", spark.createDataFrame([], CHANGES))
    assert rollup.totals().collect() == before


def test_a_commit_reads_the_buckets_that_it_touches(spark, tmp_path, vocabulary):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"), {"a": vocabulary})
    rollup.commit("1", spark.createDataFrame([("insert", i, "s", "en", "one two") for i in range(200)], CHANGES))
    hidden = [p for p in (tmp_path / "rollup" / "ledger").glob("attempt=*/bucket=*")]
    mine = spark.range(1).select(F.lit(7).cast("long").alias("doc_id")).select(bucket()).first()[0]
    for path in hidden:
        if path.name != f"bucket={mine}":
            for file in path.glob("*.parquet"):
                file.write_bytes(b"damaged for this test")
    rollup.commit("2", spark.createDataFrame([("revise", 7, "s", "en", "one")], CHANGES))
    assert [(r.n_docs, r.n_tokens) for r in rollup.totals().collect()] == [(200, 399)]
