"""Language identification with character language models.

One interpolated Kneser-Ney model per language predicts each letter of a word
from the three before it. A text belongs to the language whose model gives it
the lowest cross-entropy per letter. Counts for the models come from all labelled
texts meant for learning; a further part of the labelled texts calibrates what a
lead over the second-best language is worth, and how high a cross-entropy is
still normal for each language.

Letters are folded to 63 symbols (a to z, and all others by their code point), so
a language's model has at most 64^4 entries however much text it has seen; they
lie in sorted arrays. Each distinct four-letter key of a slice of texts is looked
up once, and its value is shared by all words that contain it.

Texts that are null or have no letter get ``und`` and score 0, as do all texts if
nothing is labelled. Ties go to the first language by name. Only the text decides:
a row's language and id say whether it may teach, never what is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.llm.words import slices, split_words, texts_of
from warta.shipping import ensure_on_workers
from warta.workspace import new_run_dir

ORDER, SYMBOL_BITS = 4, 6
UNKNOWN = "und"
#: Leads are calibrated in steps of this much cross-entropy, up to ``STEPS`` of them.
STEP, STEPS = 0.02, 50
#: The share of a language's own texts whose cross-entropy counts as normal.
NORMAL = 0.999


@lru_cache
def symbols() -> np.ndarray:
    """The symbol of each code point; 0 for all that are no letters."""
    table = np.array([chr(i).isalpha() for i in range(0x110000)]).astype(np.uint8)
    points = np.flatnonzero(table)
    table[points] = 27 + points * 40503 % 37
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def letter_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every letter and word end: its key (three symbols before it and its own) and the word it is in."""
    gap = " " * (ORDER - 1)
    line = gap + gap.join(pc.utf8_lower(words).to_pylist()) + gap
    points = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32)
    lengths = pc.utf8_length(pc.utf8_lower(words)).to_numpy(zero_copy_only=False).astype(np.int64)
    word = np.repeat(np.arange(len(words)), lengths + ORDER - 1)
    s = symbols()[points].astype(np.int64)
    key = sum(s[k : len(s) - ORDER + 1 + k] << SYMBOL_BITS * (ORDER - 1 - k) for k in range(ORDER))
    here, before = s[ORDER - 1 :], s[ORDER - 2 : -1]
    used = (here > 0) | (before > 0)
    return key[used], word[: len(used)][used]


def count_letters(labelled: DataFrame) -> DataFrame:
    """How often each key occurs in the texts of each language: columns lang, key, count."""
    ensure_on_workers(labelled.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            langs = part.column("lang").dictionary_encode()
            of_doc = langs.indices.to_numpy(zero_copy_only=False)
            words = split_words(texts_of(part))
            if not len(words.codes):
                continue
            key, word = letter_keys(words.distinct)
            keys, place = np.unique(key, return_inverse=True)
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                times = np.bincount(words.codes[of_doc[words.doc] == k], minlength=len(words.distinct))
                counts = np.bincount(place, weights=times[word], minlength=len(keys)).astype(np.int64)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(keys[seen]), pa.array(counts[seen])],
                    ["lang", "key", "count"],
                )

    parts = labelled.select("lang", "text").mapInArrow(run, "lang string, key long, count long")
    return parts.groupBy("lang", "key").agg(F.sum("count").alias("count"))


class KneserNey:
    """One language's model: by order, sorted keys with probabilities and sorted contexts with what they leave over."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = []
        levels = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # shorter keys count the different symbols seen before them
            keys, counts = np.unique(levels[-1][0] & ((1 << SYMBOL_BITS * order) - 1), return_counts=True)
            levels.append((keys, counts))
        lower = np.full(len(levels[-1][0]), 1 / (1 << SYMBOL_BITS))
        for order, (keys, counts) in enumerate(reversed(levels), 1):
            once, twice = np.sum(counts == 1), np.sum(counts == 2)
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            contexts, at, kinds = np.unique(keys >> SYMBOL_BITS, return_inverse=True, return_counts=True)
            total = np.bincount(at, weights=counts)
            left = discount * kinds / total
            if order > 1:
                lower = self._probability(keys & ((1 << SYMBOL_BITS * (order - 1)) - 1))
            self.levels.append((keys, (counts - discount) / total[at] + left[at] * lower, contexts, left))

    def _probability(self, keys: np.ndarray) -> np.ndarray:
        p = np.full(len(keys), 1 / (1 << SYMBOL_BITS))
        for order, (known, value, contexts, left) in enumerate(self.levels, 1):
            key = keys & ((1 << SYMBOL_BITS * order) - 1)
            at = np.minimum(np.searchsorted(contexts, key >> SYMBOL_BITS), len(contexts) - 1)
            p = np.where(contexts[at] == key >> SYMBOL_BITS, left[at] * p, p)
            at = np.minimum(np.searchsorted(known, key), len(known) - 1)
            p = np.where(known[at] == key, value[at], p)
        return p

    def bits(self, keys: np.ndarray) -> np.ndarray:
        return -np.log2(self._probability(keys))


def train(labelled: DataFrame) -> dict[str, KneserNey]:
    """A model of each language in ``labelled`` (lang, text), in the order of their names."""
    table = count_letters(labelled).toArrow()  # at most 64^4 rows a language
    langs, keys, counts = (table.column(c).combine_chunks() for c in ("lang", "key", "count"))
    models = {}
    for lang in sorted(pc.unique(langs).to_pylist()):
        mine = pc.equal(langs, lang)
        k, c = (x.filter(mine).to_numpy(zero_copy_only=False) for x in (keys, counts))
        order = np.argsort(k)
        models[lang] = KneserNey(k[order], c[order])
    return models


def cross_entropies(texts: pa.Array, models: dict[str, KneserNey]) -> tuple[np.ndarray, np.ndarray]:
    """Letters in each text, and bits per letter by text and language."""
    words = split_words(texts)
    if not len(words.codes):
        return np.zeros(len(texts), np.int64), np.zeros((len(texts), len(models)))
    key, word = letter_keys(words.distinct)
    keys, place = np.unique(key, return_inverse=True)
    per_word = lambda value: np.bincount(word, weights=value, minlength=len(words.distinct))[words.codes]
    per_text = lambda value: np.bincount(words.doc, weights=value, minlength=len(texts))
    letters = per_text(per_word(np.ones(len(word))))
    bits = [per_text(per_word(m.bits(keys)[place])) / np.maximum(letters, 1) for m in models.values()]
    return letters.astype(np.int64), np.stack(bits, axis=1)


def score_texts(docs: DataFrame, models: dict[str, KneserNey]) -> DataFrame:
    """Each row's best language, its bits per letter, and its lead over the second best; other columns but text stay."""
    names = list(models)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            letters, bits = cross_entropies(texts_of(part), shared.value)
            first = bits.argmin(1)
            ranked = np.sort(bits, axis=1)
            lead = ranked[:, 1] - ranked[:, 0] if len(names) > 1 else np.full(len(first), STEP * STEPS)
            best = np.where(letters > 0, np.array(names, object)[first], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in rest), pa.array(best, pa.string()), pa.array(ranked[:, 0]), pa.array(lead)],
                [*rest, "best", "bits", "lead"],
            )

    schema = docs.drop("text").schema.add("best", "string").add("bits", "double").add("lead", "double")
    return docs.select(*rest, "text").mapInArrow(run, schema)


def predict_languages(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, lang): doc_id, held_out, lang_pred, score, accepted.

    The CRC-32 of the id, modulo 3, says what a labelled row is for: 0 teaches the
    models, 2 calibrates, and 1 is held out from both. ``score`` is the share of
    calibration texts with a like lead that were right. ``accepted`` is false for
    texts that even the best language's model finds strange.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    rows = docs.selectExpr("doc_id", "text", "lang", "crc32(cast(cast(doc_id as string) as binary)) % 3 fold")
    models = train(rows.where("fold = 0 and lang is not null"))
    held_out = F.coalesce(F.col("fold") == 1, F.lit(False)).alias("held_out")
    if not models:
        return rows.select("doc_id", held_out, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    folder = new_run_dir(spark, "language")
    score_texts(rows, models).write.parquet(folder)
    scored = spark.read.parquet(folder).withColumn("step", F.least(F.floor(F.col("lead") / STEP), F.lit(STEPS)).cast("int"))
    known = scored.where(f"fold = 2 and lang is not null and best <> '{UNKNOWN}'")
    steps = {r["step"]: r for r in known.groupBy("step").agg(F.count("*").alias("n"), F.count_if(F.col("best") == F.col("lang")).alias("right")).collect()}
    shares = [(steps[k]["right"] + 1) / (steps[k]["n"] + 2) if k in steps else 0.0 for k in range(STEPS + 1)]
    worth = np.maximum.accumulate(shares).tolist()  # a longer lead is never worth less
    usual = known.where("best = lang").groupBy("best").agg(F.percentile_approx("bits", F.lit(NORMAL), F.lit(10_000)))
    limits = {UNKNOWN: 0.0} | {lang: bits for lang, bits in usual.collect()}  # one row a language, like the models
    normal = F.try_element_at(F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)), F.col("best"))
    found = F.col("best") != UNKNOWN
    return scored.select(
        "doc_id",
        held_out,
        F.col("best").alias("lang_pred"),
        F.when(found, F.element_at(F.array(*map(F.lit, worth)), F.col("step") + 1)).otherwise(0.0).alias("score"),
        (found & F.coalesce(F.col("bits") <= normal, F.lit(True))).alias("accepted"),
    )
