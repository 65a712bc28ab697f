"""Packing documents into fixed-length training sequences, in order.

Documents are tokenized and laid end to end, each closed by an end-of-text id.
Where to cut that stream into sequences is a shortest-path problem: a cut may
fall at the end of a document, at the end of a sentence, or, inside a passage
without either, at evenly spaced ids. Every sequence pays for its padding and
for what its last cut breaks. Because padding falls linearly with length, the
best previous cut within reach is the head of a monotone queue, and the whole
search is linear in the number of possible cuts.

Each Spark task packs the rows it reads, in their order, block by block, so
memory is bounded by the block and the longest document. The rest that a task
has left over, shorter than one sequence, is cut into power-of-two lengths,
which need no padding. A null text counts as empty and gives just its
end-of-text id; repeated rows and null ids are packed like any other rows.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from warta.llm.words import WordIds, slices, split_words, texts_of
from warta.shipping import ensure_on_workers

SEQUENCE_LENGTH, END_OF_TEXT = 4096, 2
#: What a cut costs, in ids of padding: after a document, after a sentence, anywhere else.
AFTER_DOCUMENT, AFTER_SENTENCE, ELSEWHERE = 0, 8, 64
#: In a passage without a sentence end, cuts are possible at every so many ids.
SPACING = 256
#: Ids that are searched for cuts at once.
BLOCK = 1 << 19
#: Words given to the tokenizer at once.
ENCODED = 20_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
#: One letter run with at most one full stop or comma: such a word needs no Unicode normalisation.
PLAIN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its size says."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())


def take_runs(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``values`` end to end, and their sizes."""
    return values[runs((np.cumsum(sizes) - sizes)[which], sizes[which])], sizes[which]


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins words across blanks.

    Most words are plain letters; they go to the tokenizer's merges directly,
    many in one call. All others take its full path. Both give the ids that
    encoding the whole text would.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full, self.merges = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.full.encode_special_tokens = self.merges.encode_special_tokens = True
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        size = self.full.get_vocab_size()
        self.ends_word = np.array([(self.full.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.ends_sentence = np.zeros(size, bool)
        self.ends_sentence[[x for x in map(self.full.token_to_id, (".</w>", "!</w>", "?</w>")) if x is not None]] = True
        self.words = WordIds(self._encode)

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(words, PLAIN)
        cores = pc.utf8_lower(pc.utf8_rtrim(words.filter(plain), ".,")).dictionary_encode()
        ids, sizes = self._encode_parts(self.merges, cores.dictionary.to_pylist())
        ids, sizes = take_runs(ids, sizes, cores.indices.to_numpy(zero_copy_only=False))
        other, other_sizes = self._encode_parts(self.full, words.filter(pc.invert(plain)).to_pylist())
        marked = [pc.ends_with(words, mark).to_numpy(zero_copy_only=False) for mark in ".,"]
        plain = plain.to_numpy(zero_copy_only=False)
        total = np.zeros(len(words), np.int64)
        total[plain], total[~plain] = sizes, other_sizes
        total += plain & (marked[0] | marked[1])
        starts = np.cumsum(total) - total
        out = np.empty(total.sum(), np.int32)
        out[runs(starts[plain], sizes)], out[runs(starts[~plain], other_sizes)] = ids, other
        for mark, has in zip(".,", marked):
            out[(starts + total - 1)[plain & has]] = self.full.token_to_id(f"{mark}</w>")
        return out, total

    def _encode_parts(self, tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of words, a limited number at a time; plain words share a call, as their ends show in the ids."""
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for k in range(0, len(words), ENCODED):
            some = words[k : k + ENCODED]
            if tokenizer is self.merges:
                some = [" ".join(some[i : i + 100]) for i in range(0, len(some), 100)]
            found = [np.array(x.ids, np.int32) for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ids += found
            if tokenizer is self.merges:
                sizes.append(np.diff(np.flatnonzero(self.ends_word[np.concatenate(found)]) + 1, prepend=0))
            else:
                sizes.append(np.array([len(x) for x in found]))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, each text closed by ``end``, and the number of ids of each text."""
        words = split_words(texts)
        ids, sizes = self.words.spread(self.words.slots(words.distinct)[words.codes])
        doc = np.repeat(words.doc, sizes)
        out = np.full(len(ids) + words.rows, end, np.uint32)
        out[np.arange(len(ids)) + doc] = ids
        return out, np.bincount(doc, minlength=words.rows) + 1


@lru_cache
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which goes on remembering words from task to task."""
    return WordTokenizer(path)


def choose_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """The cheapest chain of cuts from 0 to near the end of a block.

    ``places`` are the possible cuts in ascending order, at most ``length``
    apart, and ``costs`` what each breaks. The chain ends at the cheapest place
    within one sequence of the last one; what follows belongs to the next block.
    """
    total, before = [0], [0]
    at = [0, *places]
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + place, index), ascending
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        best, i = queue[0]
        cost = best + length - here + costs[j - 1]
        total.append(cost)
        before.append(i)
        key = cost + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    near = [j for j in range(1, len(at)) if at[j] > at[-1] - length]
    j = min(near, key=lambda j: (total[j], -j))
    chain = []
    while j:
        chain.append(at[j])
        j = before[j]
    return chain[::-1]


class Packer:
    """Packs one task's stream of documents."""

    def __init__(self, tokenizer: WordTokenizer, length: int, end: int, task: int):
        self.tokenizer, self.length, self.end = tokenizer, length, end
        self.sequence = task << 33
        self.ids = np.zeros(0, np.uint32)
        self.docs: list[tuple] = []  # (doc_id, place of its first id, ids in all); places count from the held ids on

    def add(self, doc_ids: list, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        ids, sizes = self.tokenizer.encode(texts, self.end)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.docs += zip(doc_ids, starts.tolist(), sizes.tolist())
        self.ids = np.concatenate([self.ids, ids])
        if len(self.ids) >= BLOCK:
            yield self._cut(choose_cuts(*self._places(), self.length))

    def rest(self) -> Iterator[pa.RecordBatch]:
        """What is left at the end of the task, full sequences first and then powers of two."""
        if len(self.ids) > self.length:
            yield self._cut(choose_cuts(*self._places(), self.length))
        if left := len(self.ids):
            yield self._cut(np.cumsum([1 << k for k in range(left.bit_length(), -1, -1) if left >> k & 1]).tolist())

    def _places(self) -> tuple[list[int], list[int]]:
        cost = np.full(len(self.ids) + 1, ELSEWHERE)
        good = np.flatnonzero(self.tokenizer.ends_sentence[self.ids]) + 1
        cost[good] = AFTER_SENTENCE
        ends = np.array([start + size for _, start, size in self.docs])
        cost[ends] = AFTER_DOCUMENT
        places = np.union1d(good, ends)
        gaps = np.diff(places, prepend=0)
        wide = np.flatnonzero(gaps > SPACING)
        between = [np.arange(places[i] - gaps[i] + SPACING, places[i], SPACING) for i in wide]
        places = np.union1d(places, np.concatenate(between)) if between else places
        return places.tolist(), cost[places].tolist()

    def _cut(self, cuts: list[int]) -> pa.RecordBatch:
        """Give out the ids before the last cut as pieces and keep what follows."""
        done = cuts[-1]
        starts = np.array([d[1] for d in self.docs])
        edges = np.union1d(np.array([0, *cuts]), starts[(starts > 0) & (starts < done)])
        first, sizes = edges[:-1], np.diff(edges)
        doc = np.searchsorted(starts, first, side="right") - 1
        window = np.searchsorted(cuts, first, side="right")
        opens = np.array([0, *cuts])[window]
        places = pa.py_buffer((4 * edges).astype(np.int32))  # the pieces lie end to end, so their ids need no copying
        ids = pa.Array.from_buffers(pa.binary(), len(first), [None, places, pa.py_buffer(self.ids)])
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array([self.docs[d][0] for d in doc], pa.int64()),
                pa.array(first - starts[doc]),
                pa.array(sizes),
                ids,
                pa.array([self.docs[d][2] for d in doc], pa.int64()),
                pa.array(window + self.sequence),
                pa.array(first - opens),
            ],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(cuts)
        self.docs = [(i, start - done, size) for i, start, size in self.docs if start + size > done]
        self.ids = self.ids[done:].copy()
        return batch


def pack(
    docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH, end: int = END_OF_TEXT
) -> DataFrame:
    """Pieces of the documents (doc_id, text), each with its place in a sequence.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` the ids of its document before it, ``offset`` its place in the
    sequence. Sequence ids are unique and the same on every run over the same
    files.
    """
    ensure_on_workers(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = Packer(load_tokenizer(path), length, end, TaskContext.get().partitionId())
        for part in slices(batches):
            yield from packer.add(part.column("doc_id").to_pylist(), texts_of(part))
        yield from packer.rest()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECES)
