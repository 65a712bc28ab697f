"""Near-duplicates by SimHash fingerprints in a Gray-ordered index.

A document's 64-bit fingerprint is the majority vote, bit by bit, of the hashes
of its word shingles; documents whose fingerprints differ in few bits are linked,
and links join documents into groups.

Two fingerprints that differ in at most three bits agree on one whole quarter.
Each distinct fingerprint is therefore filed four times, turned so that another
quarter leads, and only fingerprints with an equal leading quarter can meet. A
task sorts its fingerprints by Gray rank, in which neighbours share long runs of
bits, and factors the bits that whole runs share into upper nodes of a tree. The
differences between two nodes' shared bits add up on the way down, and a pair of
nodes is dropped with everything below it once they exceed the limit.

A quarter shared by very many fingerprints is dealt out in shards, every pair of
shards to a task of its own. Tasks return the links of a spanning forest, never
all pairs. Copies share a fingerprint and enter the index once.

Null, empty and blank texts have fingerprint zero and link like any others.
Repeated rows and null ids keep their rows; a null id is never a group's id
unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from warta.llm.components import connected_components
from warta.llm.words import slices, texts_of
from warta.shipping import ensure_on_workers
from warta.workspace import new_run_dir

SHINGLE, SEED, DISTANCE = 3, 42, 3
#: Fingerprints of one leading quarter that a task may hold before they are dealt out in shards.
SHARD = 8192
#: Children of a tree node, pairs of nodes opened at once, and fingerprints searched at once.
FANOUT, OPENED, HELD = 8, 1 << 14, 1 << 18
LEAD = np.uint64(0xFFFF << 48)


def simhash(text: bytes, shingle: int) -> bytes:
    """The fingerprint of a UTF-8 text, most significant byte first."""
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return bytes(8)
    line, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    width = min(shingle, len(words))
    count = len(words) - width + 1
    ends = (starts + sizes - 1)[width - 1 :]
    votes = np.zeros(64, np.int64)
    for k in range(0, count, 1 << 16):
        spans = zip(starts[k : min(count, k + (1 << 16))].tolist(), ends[k : k + (1 << 16)].tolist())
        hashes = b"".join([xxh64_digest(line[a:b], SEED) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return np.packbits(votes * 2 > count).tobytes()


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Every row of ``docs`` with its fingerprint ``bits``, a signed long, in place of its text."""
    ensure_on_workers(docs.sparkSession)
    kept = docs.drop("text")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = b"".join(simhash(x, shingle) for x in texts_of(part).cast(pa.binary()).to_pylist())
            bits = np.frombuffer(prints, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(bits)], [*names, "bits"])

    return docs.mapInArrow(run, StructType([*kept.schema, StructField("bits", LongType())]))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the order in which neighbours differ by one bit."""
    for k in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(k))
    return codes


def close_pairs(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``codes``, which is in Gray order, with equal leading quarters and few differing bits."""
    ones, any_of = [codes], [codes]  # by level, from the codes up: bits that all and that some codes below have
    while len(ones[-1]) > FANOUT:
        runs = np.arange(0, len(ones[-1]), FANOUT)
        ones.append(np.bitwise_and.reduceat(ones[-1], runs))
        any_of.append(np.bitwise_or.reduceat(any_of[-1], runs))
    top = np.arange(len(ones[-1]))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    todo = [(len(ones) - 1, a[a <= b], b[a <= b])]
    inner = np.arange(FANOUT)
    while todo:
        level, a, b = todo.pop()
        shared = ~((ones[level][a] ^ any_of[level][a]) | (ones[level][b] ^ any_of[level][b]))
        differ = (ones[level][a] ^ ones[level][b]) & shared
        near = ((differ & LEAD) == 0) & (np.bitwise_count(differ) <= distance)
        a, b = a[near], b[near]
        if not level:
            yield a[a < b], b[a < b]
            continue
        for k in range(0, len(a), OPENED):
            left = (a[k : k + OPENED, None, None] * FANOUT + inner[:, None]) + 0 * inner
            right = (b[k : k + OPENED, None, None] * FANOUT + inner) + 0 * inner[:, None]
            valid = (left <= right) & (right < len(ones[level - 1]))
            todo.append((level - 1, left[valid], right[valid]))


def forest(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between codes that hold together exactly what all close pairs would."""
    codes = np.unique(codes)
    codes = codes[np.argsort(gray_rank(codes))]
    root = np.arange(len(codes))
    for a, b in close_pairs(codes, distance):
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    tied = np.flatnonzero(root != np.arange(len(codes)))
    return codes[tied], codes[root[tied]]


def turn(codes: np.ndarray, quarter: int) -> np.ndarray:
    """The codes with the given quarter in front."""
    k = 16 * quarter
    return (codes << np.uint64(k)) | (codes >> np.uint64(64 - k)) if k else codes


def link(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that hold together all fingerprints in ``bits`` within ``distance`` of each other."""
    if not 0 <= distance <= 3:
        raise ValueError("the index is complete for distances from 0 to 3")
    ensure_on_workers(prints.sparkSession)
    lead = F.expr("shiftrightunsigned(bits, 48 - 16 * quarter) & 65535")
    filed = prints.select("bits", F.explode(F.expr("sequence(0, 3)")).alias("quarter")).withColumn("lead", lead)
    crowded = filed.groupBy("quarter", "lead").count().where(f"count > {SHARD}")
    crowded = crowded.select("quarter", "lead", F.expr(f"cast(ceil(count / {SHARD}) as int)").alias("shards"))
    dealt = filed.join(crowded, ["quarter", "lead"], "left").fillna(1, ["shards"])
    dealt = dealt.withColumn("own", F.expr("cast(pmod(xxhash64(bits), shards) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, shards - 1)")))
    cell = ["quarter", "lead", "low", "high"]
    cells = dealt.select("bits", "quarter", "lead", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def search(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(held, axis=1)
        for quarter in np.unique(rows[1]).tolist():
            codes = turn(rows[0][rows[1] == quarter].view(np.uint64), quarter)
            ends = [turn(x, (4 - quarter) % 4).view(np.int64) for x in forest(codes, distance)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if size >= HELD:  # search all cells that are complete
                last = held[-1][1:, -1:]
                changed = np.flatnonzero((rows[1:] != last).any(0))
                if len(changed):
                    yield from search([*held, rows[:, : changed[0]]])
                    held, size, rows = [], 0, rows[:, changed[0] :]
            held.append(rows)
            size += rows.shape[1]
        if size:
            yield from search(held)

    return cells.repartition(*cell).sortWithinPartitions(*cell).select("bits", *cell).mapInArrow(run, "a long, b long")


def first_of_groups(rows: DataFrame, order: Column, distance: int = DISTANCE) -> DataFrame:
    """For each fingerprint in ``rows``: bits, and as ``first`` the smallest ``order`` in its group that isn't null."""
    prints = rows.groupBy("bits").agg(F.min(order).alias("first"))
    roots = connected_components(link(prints.select("bits"), distance))
    groups = prints.join(roots, prints["bits"] == roots["node"], "left")
    groups = groups.select("bits", "first", F.coalesce("root", "bits").alias("root"))
    firsts = groups.groupBy("root").agg(F.min("first").alias("first"))
    return groups.drop("first").join(firsts, "root").select("bits", "first")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, fingerprint in hex, and component_id.

    ``component_id`` is the smallest doc_id that links lead to, its own included.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    fingerprints(docs.selectExpr("cast(doc_id as long) doc_id", "text"), shingle).write.parquet(folder)
    rows = spark.read.parquet(folder)
    return rows.join(first_of_groups(rows, F.col("doc_id"), distance), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates, the one with the smallest doc_id.

    Ids may be null or repeated: a row is known by its id and its text together. A
    null id comes after all others, and of equal ids the smallest SHA-256 stays.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-copies")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2("text", 256).alias("text_sha256"), "text")
    fingerprints(keyed, shingle).write.parquet(f"{folder}/prints")
    rows = spark.read.parquet(f"{folder}/prints")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_sha256")
    found = rows.join(first_of_groups(rows, place, distance), "bits")
    found.select("doc_id", "text_sha256", (place == F.col("first")).alias("stays")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    extra = found.where("not stays")
    same = docs["doc_id"].eqNullSafe(extra["doc_id"]) & F.sha2(docs["text"], 256).eqNullSafe(extra["text_sha256"])
    left = docs.join(extra, same, "left_anti")
    if found.where("stays").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return left
    return left.dropDuplicates(["doc_id", "text"])
