"""Quality rules: how well a public tokenizer's vocabulary fits a text.

Text that a vocabulary was not made for (random strings, damaged encodings,
markup, one phrase repeated) falls into unusually short or long tokens, into many
tokens a word, into single bytes, or into very few different tokens. Each document
is measured by characters per token, by tokens per word, by the share of tokens
that are single bytes, and by the entropy of its tokens, and held against a band
for its dominant script. Two
plain rules apply besides: at least ``MIN_WORDS`` words, and at most
``MAX_REPEATED`` percent of words inside repeated 8-word windows.

A null or empty text has no words and is rejected. Rows are judged one by one
in a single pass without a shuffle, so repeated rows, ties and null keys need no
rule of their own; all given columns pass through ``keep_good`` untouched.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from warta.llm.words import WordIds, Words, per_doc, slices, split_words, texts_of
from warta.shipping import ensure_on_workers

MIN_WORDS, MAX_REPEATED, WINDOW = 20, 30, 8
SYMBOLS = "[#*$%&|<>]"


class Band(NamedTuple):
    """What is accepted: characters per token from and to, most single-byte tokens, and least token entropy in bits.

    More than ``fertility`` tokens a word are accepted only where tokens have at least ``fluent`` characters.
    """

    shortest: float
    longest: float
    bytes_share: float
    entropy: float
    fertility: float = float("inf")
    fluent: float = 0.0


#: By script. Prose in Latin script has 1.8 to 5 characters per token and up to 3 tokens a word; random letters have 1.65
#: and 3.3 or worse. Languages with long words take over 4 tokens a word, but these are longer than those of noise. Common Han characters are tokens of their own and rare ones three bytes; scripts that the vocabulary
#: lacks come as bytes but for the spaces. Words of scripts written without spaces have no bound on their tokens.
BANDS = {
    "latin": Band(1.65, 9.0, 0.15, 3.0, 3.25, 2.1),
    "cyrillic": Band(0.9, 7.0, 0.3, 3.0),
    "greek": Band(0.6, 6.0, 0.6, 3.0),
    "han": Band(0.4, 3.0, 0.85, 3.0),
    "other": Band(0.2, 9.0, 0.97, 3.0),
}
SCRIPTS = list(BANDS)
#: First letters of each script, as a character class.
LETTERS = {"latin": r"\p{Latin}", "cyrillic": r"\p{Cyrillic}", "greek": r"\p{Greek}", "han": r"[\p{Han}\p{Hiragana}\p{Katakana}]"}

MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, script string, n_tokens long, chars_per_token double, byte_share double, "
    "token_entropy double"
)


def vocabulary(path: str | None) -> str:
    """The sentencepiece model to measure with: a path, or by default the one in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in an 8-word window found at least twice in that text.

    Windows are compared by two independent 64-bit hashes of their words.
    """
    n = len(words.codes) - WINDOW + 1
    if n < 2:
        return np.zeros(words.rows, np.int64)
    rng = np.random.default_rng(8)
    sums = []
    for _ in range(2):
        values = rng.integers(0, 2**64, len(words.distinct), np.uint64)[words.codes]
        odd = rng.integers(0, 2**63, WINDOW + 1, np.uint64) * np.uint64(2) + np.uint64(1)
        total = words.doc[:n].astype(np.uint64) * odd[WINDOW]
        for k in range(WINDOW):
            total += (values[k : k + n] ^ (values[k : k + n] >> np.uint64(29))) * odd[k]
        sums.append(total)
    inside = np.flatnonzero(words.doc[:n] == words.doc[WINDOW - 1 :])
    order = inside[np.argsort(sums[0][inside], kind="stable")]
    same = (sums[0][order[1:]] == sums[0][order[:-1]]) & (sums[1][order[1:]] == sums[1][order[:-1]])
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    edges = np.zeros(len(words.codes) + 1, np.int64)
    edges[order[again]] += 1
    edges[order[again] + WINDOW] -= 1
    return np.bincount(words.doc[np.cumsum(edges[:-1]) > 0], minlength=words.rows)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    lines = lists.flatten().dictionary_encode()
    codes = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[codes]
    doc, codes = doc[filled], codes[filled]
    first = np.unique(doc * max(1, len(lines.dictionary)) + codes) // max(1, len(lines.dictionary))
    return np.bincount(doc, minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def scripts_of(words: Words) -> np.ndarray:
    """Per text, the script in which most of its words start, as an index into ``SCRIPTS``."""
    kind = np.full(len(words.distinct), SCRIPTS.index("other"))
    for name, letters in LETTERS.items():
        kind[pc.match_substring_regex(words.distinct, rf"^\PL*{letters}").to_numpy(zero_copy_only=False)] = SCRIPTS.index(name)
    counts = np.bincount(words.doc * len(SCRIPTS) + kind[words.codes], minlength=words.rows * len(SCRIPTS))
    return counts.reshape(words.rows, len(SCRIPTS)).argmax(1)


def token_entropy(doc: np.ndarray, ids: np.ndarray, rows: int, vocabulary_size: int) -> np.ndarray:
    """Per text, the entropy in bits of its token ids."""
    keys, counts = np.unique(doc * vocabulary_size + ids, return_counts=True)
    owner = keys // vocabulary_size
    total = np.bincount(owner, weights=counts, minlength=rows)
    weighted = np.bincount(owner, weights=counts * np.log2(counts), minlength=rows)
    return np.where(total > 0, np.log2(np.maximum(total, 1)) - weighted / np.maximum(total, 1), 0.0)


class Judge:
    """Measures and judges slices of texts with one vocabulary."""

    def __init__(self, model: str, bands: dict[str, Band]):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.words = WordIds(self._encode)
        self.bands = np.array([bands[s] for s in SCRIPTS])

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self.pieces.encode(words.to_pylist(), num_threads=1)
        return np.array([i for x in ids for i in x], np.int32), np.array([len(x) for x in ids], np.int64)

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(texts)
        ids, sizes = self.words.spread(self.words.slots(words.distinct)[words.codes])
        doc = np.repeat(words.doc, sizes)
        n_words, n_tokens = np.bincount(words.doc, minlength=words.rows), np.bincount(doc, minlength=words.rows)
        length = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
        symbols = pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy(zero_copy_only=False)
        chars, repeats, script = per_doc(words, length), repeated_words(words), scripts_of(words)
        some = np.maximum(n_tokens, 1)
        fit, byte_share = chars / some, np.bincount(doc[self.is_byte[ids]], minlength=words.rows) / some
        entropy = token_entropy(doc, ids, words.rows, len(self.is_byte))
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED * n_words)
        shortest, longest, bytes_most, entropy_least, fertility, fluent = self.bands[script].T
        fits = (fit >= shortest) & (fit <= longest) & (byte_share <= bytes_most) & (entropy >= entropy_least)
        fits &= (n_tokens <= fertility * n_words) | (fit >= fluent)
        return {
            "n_words": n_words,
            "word_chars": chars,
            "n_symbols": per_doc(words, symbols),
            "n_dup_lines": repeated_lines(texts),
            "n_repeat_words": repeats,
            "base_failed": failed,
            "kept": ~failed & fits,
            "script": np.array(SCRIPTS, object)[script],
            "n_tokens": n_tokens,
            "chars_per_token": fit,
            "byte_share": byte_share,
            "token_entropy": entropy,
        }


def measure_quality(docs: DataFrame, model: str | None = None, bands: dict[str, Band] = BANDS) -> DataFrame:
    """One row of measures and the verdict ``kept`` for each row of ``docs`` (doc_id, text)."""
    ensure_on_workers(docs.sparkSession)
    path = vocabulary(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(path, bands)
        for part in slices(batches):
            columns = judge.measure(texts_of(part))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, columns.values())], ["doc_id", *columns]
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, MEASURES)


def keep_good(docs: DataFrame, model: str | None = None, bands: dict[str, Band] = BANDS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    ensure_on_workers(docs.sparkSession)
    path = vocabulary(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(path, bands)
        for part in slices(batches):
            yield part.filter(pa.array(judge.measure(texts_of(part))["kept"]))

    return docs.mapInArrow(run, docs.schema)
