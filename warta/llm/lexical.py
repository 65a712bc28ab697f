"""Ranking all documents for each of many short texts by the words that they share.

Rare terms weigh more, repeats count less and less, and long documents are
discounted. All numbers are whole, so the same tables give the same scores and
ranks anywhere.

Documents are read once: each keeps its length and how often it holds each term
of the items, and this table is written and reused for the statistics and the
scores. Scores come from matrix products of tiles: the terms that some items
use, times the impact of each of these terms on some documents. They run in
float64, whose products are exact while sums stay under 2**53; a tile takes as
many terms as keep that bound, and tiles add up in 64-bit integers. Each task
keeps the best documents for each item and all that tie with the last of them
until ids decide.

The items' terms go to all tasks. They are handled in groups of about ``GROUP``
terms, one after another, so what is sent is bounded however many items there
are.

A term is a run of letters, digits and characters beyond ASCII; only A to Z are
lower-cased. Null and empty texts have no terms and never rank. Rows that share
an item id form one item. Documents that share an id rank on their own, and of
equal scores a document without an id comes last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warta.llm.words import Words, slices, split_words, texts_of
from warta.shipping import ensure_on_workers
from warta.workspace import new_run_dir

#: Terms of items (an item's repeats aside) that are sent to the tasks at once.
GROUP = 1_000_000
#: Sizes of tiles: items, terms and documents at once.
ITEMS, TERMS, DOCUMENTS = 256, 8192, 1024
EXACT = 1 << 53

#: What each byte becomes before words are split: A to Z lower-cased, other ASCII signs and blanks a space.
LETTERS = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)], np.uint8)

COUNTED = "doc_id long, length long, terms array<int>, times array<long>"
RANKED = "item long, score long, doc_id long"


def split_terms(texts: pa.Array) -> Words:
    """The terms of several texts."""
    texts = pa.concat_arrays([texts])  # starts at offset 0
    _, places, content = texts.buffers()
    content = pa.py_buffer(LETTERS[np.frombuffer(content or b"", np.uint8)])
    return split_words(pa.Array.from_buffers(texts.type, len(texts), [None, places, content]))


def terms_of_items(items: DataFrame) -> DataFrame:
    """One row for each item and different term of its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_terms(texts_of(part))
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(words.doc)), words.distinct.take(pa.array(words.codes))], ["item_id", "term"]
            )

    rows = items.select(F.col("item_id").cast("long"), "text")
    return rows.mapInArrow(run, "item_id long, term string").distinct()


def count_terms(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """The length in terms of each document that has any, and how often it holds each of the given terms, by place."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        for part in slices(batches):
            words = split_terms(texts_of(part))
            lengths = np.bincount(words.doc, minlength=words.rows)
            places = pc.fill_null(pc.index_in(words.distinct, value_set=terms), -1).to_numpy(zero_copy_only=False)[words.codes]
            held = places >= 0
            pairs, times = np.unique(words.doc[held] * len(terms) + places[held], return_counts=True)
            doc, place = np.divmod(pairs, max(len(terms), 1))
            ends = pa.array(np.cumsum([0, *np.bincount(doc, minlength=words.rows)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in ((place, pa.int32()), (times, pa.int64()))]
            batch = pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "times"]
            )
            yield batch.filter(pa.array(lengths > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COUNTED)


class Tile:
    """Some items and the terms that they use."""

    def __init__(self, first: int, item: np.ndarray, term: np.ndarray, weights: np.ndarray):
        self.first, self.count = first, int(item.max()) + 1 - first
        self.terms, column = np.unique(term, return_inverse=True)
        self.weights = weights[self.terms]
        self.row, self.column = item - first, column

    def scores(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int) -> np.ndarray:
        """Whole scores of all items of the tile for some documents; ``impact`` is without the terms' weights."""
        at = np.searchsorted(self.terms, term)
        at[at == len(self.terms)] = 0
        held = self.terms[at] == term
        doc, at, impact = doc[held], at[held], impact[held] * self.weights[at[held]]
        total = np.zeros((self.count, documents), np.int64)
        width = min(TERMS, len(self.terms), EXACT // int(impact.max(initial=1)))
        for start in range(0, len(self.terms), width):
            uses = np.zeros((self.count, width))
            mine = (self.column >= start) & (self.column < start + width)
            uses[self.row[mine], self.column[mine] - start] = 1
            effect = np.zeros((width, documents))
            mine = (at >= start) & (at < start + width)
            effect[at[mine] - start, doc[mine]] = impact[mine]
            total += (uses @ effect).astype(np.int64)
        return total


class Best:
    """The best ``k`` documents so far for each item of a tile."""

    def __init__(self, tile: Tile, k: int):
        self.tile, self.k = tile, k
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(tile.count, np.int64)  # what a score must reach

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take in a tile of scores; scores equal to the last that counts stay in until ids decide."""
        item, doc = np.nonzero(scores >= self.least[:, None])
        item, score = np.concatenate([self.item, item]), np.concatenate([self.score, scores[item, doc]])
        doc = np.concatenate([self.doc, doc_ids[doc]])
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[rank == self.k - 1]] = score[rank == self.k - 1]
        self.item, self.score, self.doc = (x[rank < self.k] for x in (item, score, doc))


def score_documents(counted: DataFrame, tiles: list[Tile], k: int) -> DataFrame:
    """Of the documents of each task, the best ``k`` for each item (item, score, doc_id).

    ``counted`` has the columns of ``count_terms`` and ``discount``, the share by which a document's length tells.
    """
    sent = counted.sparkSession.sparkContext.broadcast(tiles)
    missing = np.iinfo(np.int64).max  # stands for a null id, which comes last among equals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(tile, k) for tile in sent.value]
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                doc = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("terms")).to_numpy())
                term = part.column("terms").flatten().to_numpy()
                times = part.column("times").flatten().to_numpy()
                impact = 1_000_000_000 * times // (1000 * times + 8 * part.column("discount").to_numpy()[doc])
                doc_ids = pc.fill_null(part.column("doc_id"), missing).to_numpy(zero_copy_only=False)
                for held in best:
                    held.add(held.tile.scores(doc, term, impact, part.num_rows), doc_ids)
        for held in best:
            doc_ids = pa.array(held.doc, mask=held.doc == missing)
            yield pa.RecordBatch.from_arrays([pa.array(held.item + held.tile.first), pa.array(held.score), doc_ids], ["item", "score", "doc_id"])

    return counted.mapInArrow(run, RANKED)


def _best(rows: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy("item", *group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rank_group(docs: DataFrame, terms: pa.Table, k: int, folder: str) -> DataFrame:
    """The ranks for the items of one group, whose terms are in the driver's memory."""
    spark = docs.sparkSession
    vocabulary = terms["term"].combine_chunks().dictionary_encode()
    count_terms(docs, vocabulary.dictionary).write.parquet(f"{folder}/counts")
    counted = spark.read.schema(COUNTED).parquet(f"{folder}/counts")

    total = counted.agg(F.count("*"), F.sum("length")).first()
    documents, length = total[0], total[1] or 1
    weights = np.full(len(vocabulary.dictionary), math.floor(1000 * math.log(2 * documents + 2)))
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_pydict()
    for term, held in zip(holders["term"], holders["count"]):
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))

    ids = terms["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    item, term = ids.indices.to_numpy(), vocabulary.indices.to_numpy().astype(np.int64)
    order = np.argsort(item, kind="stable")
    item, term = item[order].astype(np.int64), term[order]
    cuts = np.searchsorted(item, np.arange(0, len(ids.dictionary) + ITEMS, ITEMS))
    tiles = [Tile(k * ITEMS, item[a:b], term[a:b], weights) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]

    share = f"cast((cast(90 as decimal(2)) * length * {documents}) div {length} as long)"
    parts = score_documents(counted.withColumn("discount", F.expr(f"100 - 90 + {share}")), tiles, k)
    parts = _best(parts.withColumn("part", F.spark_partition_id() % 256), k, "part")
    numbers = pa.table({"item": pa.array(np.arange(len(ids.dictionary))), "item_id": ids.dictionary})
    names = spark.createDataFrame(numbers)
    return _best(parts.drop("part", "rank"), k).join(F.broadcast(names), "item").select(
        "item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"
    )


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores above 0 for each item (item_id, text).

    Returns (item_id, rank, doc_id, score). Equal scores are ranked by ascending doc_id.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    folder = new_run_dir(spark, "ranks")
    terms_of_items(items).write.parquet(f"{folder}/items")
    terms = spark.read.schema("item_id long, term string").parquet(f"{folder}/items")
    groups = max(1, -(-terms.count() // GROUP))
    for g in range(groups):
        some = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == g).toArrow()
        _rank_group(docs, some, k, f"{folder}/group-{g}").write.mode("append").parquet(f"{folder}/ranked")
    return spark.read.schema("item_id long, rank int, doc_id long, score long").parquet(f"{folder}/ranked")
