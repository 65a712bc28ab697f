"""Token totals kept current by signed changes.

A batch of changes inserts, revises or deletes documents. Each change becomes
signed entries: an insert adds a document's tokens, a delete takes back what the
ledger holds for it, and a revision does both. Entries are summed by source,
language and tokenizer before they are stored, and totals add up those sums, so
no text is ever counted twice and totals never need a full recount.

Everything is only ever appended. A batch writes its entries and sums under a new
attempt and then names that attempt in the list of commits; readers follow only
committed attempts. So a batch that failed half-way leaves no trace, and one that
is sent again after its commit changes nothing. One writer at a time.

A null text has no tokens. Null sources and languages are groups of their own.
An insert of a known document revises it, and a change to an unknown one takes
back nothing. If a batch changes a document more than once, a delete decides, or
else one of the texts, the same on every run. Texts without a doc_id are all counted, but nothing can revise or delete
them later.

The ledger lies in ``BUCKETS`` buckets by a hash of the doc_id, and a commit reads the buckets of the documents that it
changes.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.llm.words import slices, texts_of
from warta.shipping import ensure_on_workers

#: The tokenizers' split pattern.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
LEDGER = "bucket int, doc_id long, source string, lang string, tokenizer string, n_docs long, n_tokens long"
COMMITS = "batch string, attempt string"
BUCKETS = 32


def bucket() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def load_tokenizer(path: str):
    """A byte-level tokenizer from a file of ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """``docs`` with ``text`` replaced by a row of ``tokenizer`` and ``n_tokens`` for each tokenizer."""
    ensure_on_workers(docs.sparkSession)
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = {name: load_tokenizer(path) for name, path in tokenizers.items()}
        for part in slices(batches):
            texts = texts_of(part).to_pylist()
            for name, tokenizer in loaded.items():
                counts = np.array([len(tokenizer.encode_to_numpy(t, disallowed_special=())) for t in texts], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), pa.array([name] * len(texts)), pa.array(counts)],
                    [*rest, "tokenizer", "n_tokens"],
                )

    schema = docs.drop("text").schema.add("tokenizer", "string").add("n_tokens", "long")
    return docs.select(*rest, "text").mapInArrow(run, schema)


class TokenRollup:
    """Token totals in a folder that all executors share.

    ``tokenizers`` maps the name of each tokenizer version to its file of ranks.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizers: dict[str, str]):
        self.spark, self.folder, self.tokenizers = spark, folder.rstrip("/"), tokenizers
        for table, schema in (("commits", COMMITS), ("ledger", f"{LEDGER}, {COMMITS}"), ("sums", f"{TOTALS}, {COMMITS}")):
            parts = ["attempt", "bucket"] if table == "ledger" else []
            spark.createDataFrame([], schema).write.mode("append").partitionBy(*parts).parquet(f"{self.folder}/{table}")

    def _committed(self, table: str, schema: str) -> DataFrame:
        commits = self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits")
        rows = self.spark.read.schema(f"{schema}, {COMMITS}").parquet(f"{self.folder}/{table}")
        return rows.join(commits, ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply ``changes`` (change, doc_id, source, lang, text) once; false if ``batch`` was applied before.

        ``change`` is insert, revise or delete. A delete needs no more than the doc_id.
        """
        done = self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits").where(F.col("batch") == batch)
        if not done.isEmpty():
            return False
        stamp = {"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)}
        ids = changes.select(F.col("doc_id").cast("long"), "change", "source", "lang", "text")
        unnamed = F.when(F.isnull("doc_id"), F.monotonically_increasing_id())  # keeps texts without an id apart
        ids = ids.withColumns({"order": F.xxhash64("text", "source", "lang"), "unnamed": unnamed})
        new = count_tokens(ids.where("change <> 'delete'").drop("change"), self.tokenizers)
        last = F.max_by(F.struct("source", "lang", "n_tokens"), F.struct("order", "source", "lang")).alias("last")
        new = new.groupBy("doc_id", "unnamed", "tokenizer").agg(last)
        new = new.select("doc_id", "last.source", "last.lang", "tokenizer", F.lit(1).alias("n_docs"), "last.n_tokens")
        ids = ids.where("doc_id is not null")
        removed = ids.groupBy("doc_id").agg(F.max_by("change", F.expr("struct(change = 'delete', order)")).alias("change"))
        new = new.join(removed.where("change = 'delete'"), "doc_id", "left_anti")
        touched = [r[0] for r in ids.select(bucket()).distinct().collect()]  # BUCKETS at most
        old = self._committed("ledger", LEDGER).where(F.col("bucket").isin(touched)).join(removed, "doc_id", "left_semi")
        old = old.groupBy("doc_id", *GROUP).agg(*(F.sum(-F.col(c)).alias(c) for c in ("n_docs", "n_tokens"))).where("n_docs <> 0")
        entries = new.unionByName(old).select(bucket(), "*").withColumns(stamp).hint("rebalance", F.col("bucket"))
        entries.write.mode("append").partitionBy("attempt", "bucket").parquet(f"{self.folder}/ledger")
        entries = self.spark.read.schema(f"{LEDGER}, {COMMITS}").parquet(f"{self.folder}/ledger")
        entries = entries.where((F.col("batch") == batch) & (F.col("attempt") == stamp["attempt"]))
        sums = entries.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        sums.withColumns(stamp).write.mode("append").parquet(f"{self.folder}/sums")
        self.spark.range(1).select(*(v.alias(k) for k, v in stamp.items())).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer."""
        sums = self._committed("sums", TOTALS).groupBy(*GROUP)
        return sums.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0")
