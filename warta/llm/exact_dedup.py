"""Exact duplicates among documents of any length.

Every text gets a polynomial fingerprint: its bytes are the digits of a number
in a large base, taken modulo a prime, in four independent bases. Chunks of a
text are hashed side by side, and a chunk's hash counts as shifted by the length
of all that follows it, so the fingerprint doesn't depend on how a text is cut.

Equal fingerprints only nominate duplicates. Their texts are then compared
chunk by chunk: all members of a group agree on a chunk exactly if its smallest
and its largest version are equal, and both are kept while streaming, combined
before the shuffle. So a group of any size never meets in one task. A group that
disagrees anywhere is split by SHA-256.

Null texts count as empty, and all empty texts are copies of each other. Of equal
texts the row with the largest doc_id stays; a null doc_id is smaller than any
other. Rows that repeat a doc_id with the same text count in the group size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.llm.words import slices, texts_of
from warta.shipping import ensure_on_workers
from warta.workspace import new_run_dir

PRIME = (1 << 31) - 1
#: Digits up to 256 times powers below 2^31, summed over a chunk, stay exact in a double.
CHUNK = 1 << 13
COMPARED = 1 << 16
PRINT = ["print_a", "print_b", "n_bytes"]


class Fingerprinter:
    """Polynomial fingerprints of byte strings."""

    def __init__(self) -> None:
        bases = np.random.default_rng(61).integers(1 << 20, PRIME, 4, np.int64)
        powers = np.ones((CHUNK, 4), np.int64)
        for k in range(1, CHUNK):
            powers[k] = powers[k - 1] * bases % PRIME
        self.shift = powers[-1] * bases % PRIME
        self.powers = powers[::-1].astype(np.float64)

    def chunk_hashes(self, data: np.ndarray) -> np.ndarray:
        """One hash a lane for each chunk; only the first chunk may be short."""
        digits = data.astype(np.float64) + 1
        short = len(digits) % CHUNK
        first = digits[:short] @ self.powers[CHUNK - short :]
        rest = digits[short:].reshape(-1, CHUNK) @ self.powers
        return np.concatenate([first[None, :], rest]).astype(np.int64) % PRIME

    def combine(self, hashes: np.ndarray) -> np.ndarray:
        """The hash of chunks in a row, halving their number at each step."""
        shift = self.shift
        while len(hashes) > 1:
            if len(hashes) % 2:
                hashes = np.concatenate([np.zeros((1, 4), np.int64), hashes])
            hashes = (hashes[::2] * shift + hashes[1::2]) % PRIME
            shift = shift * shift % PRIME
        return hashes[0]

    def of(self, data: np.ndarray) -> tuple[int, int]:
        a, b, c, d = self.combine(self.chunk_hashes(data)).tolist()
        return a << 31 | b, c << 31 | d


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint, length in bytes and SHA-256 of every row's text."""
    ensure_on_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        printer = Fingerprinter()
        for part in slices(batches):
            texts = texts_of(part).cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1].tolist()
            raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
            prints = [printer.of(raw[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([x[0] for x in prints], pa.int64()),
                    pa.array([x[1] for x in prints], pa.int64()),
                    pa.array(np.diff(at), pa.int64()),
                    part.column("text_sha256"),
                ],
                ["doc_id", *PRINT, "text_sha256"],
            )

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    return rows.mapInArrow(run, "doc_id long, print_a long, print_b long, n_bytes long, text_sha256 string")


def disagreeing(docs: DataFrame, nominated: DataFrame) -> DataFrame:
    """Fingerprints (with length) that stand for more than one text.

    Texts are found by id and SHA-256 together, as ids may be null or repeated.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").alias("id"), F.sha2(data, 256).alias("digest"), data.alias("data"))
    named = nominated.select("doc_id", "text_sha256", *PRINT).distinct()
    members = texts.join(named, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256")))
    last = F.greatest(F.lit(0), F.expr(f"cast(ceil(octet_length(data) / {COMPARED}) as int) - 1"))
    chunks = members.select(*PRINT, "data", F.explode(F.sequence(F.lit(0), last)).alias("k")).select(
        *PRINT, "k", F.expr(f"substring(data, k * {COMPARED} + 1, {COMPARED})").alias("chunk")
    )
    agreed = chunks.groupBy(*PRINT, "k").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return agreed.where("low <> high").select(*PRINT).distinct()


def find_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact-dedup")
    fingerprints(docs).write.parquet(folder)
    rows = spark.read.parquet(folder)
    shared = rows.groupBy(*PRINT).count().where("count > 1 and n_bytes > 0").drop("count")
    clashes = disagreeing(docs, rows.join(shared, PRINT))
    split = clashes.withColumn("split", F.lit(True))
    rows = rows.join(split, PRINT, "left").withColumn("part", F.expr("if(split, text_sha256, '')")).drop("split")
    key = [*PRINT, "part"]
    groups = rows.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, all columns kept."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "copies")
    find_copies(docs).write.parquet(folder)
    found = spark.read.parquet(folder)
    dropped = found.where("not kept")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (digest == dropped["text_sha256"])
    left = docs.join(dropped, same, "left_anti")
    if found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return left
    return left.dropDuplicates(["doc_id", "text"])
