"""Column-wise work on the words of a batch of texts.

A word is a run of characters other than the six ASCII blanks. Functions here
run inside Python tasks on one slice of an Arrow batch at a time, so memory
depends on the slice size and on the longest single text, not on the table.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """The words of several texts: one code per word, in order."""

    codes: np.ndarray  # index into ``distinct``
    doc: np.ndarray  # row of the text that each word comes from
    distinct: pa.Array
    rows: int


def return_memory() -> None:
    """Give freed memory back to the system; a Python worker outlives its tasks and would hold on to their peak."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            return_memory()
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch, null as empty."""
    return pc.fill_null(batch.column(column), "")


def split_words(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    blank = pc.index(flat.dictionary, "").as_py()
    if blank >= 0:  # blanks at either end of a text leave an empty string there
        full = codes != blank
        codes, doc = codes[full], doc[full]
    return Words(codes, doc, flat.dictionary, len(texts))


def per_doc(words: Words, value: np.ndarray) -> np.ndarray:
    """Sum over each text of a value given per distinct word."""
    return np.bincount(words.doc, weights=value[words.codes], minlength=words.rows).astype(np.int64)


class WordIds:
    """Token ids of words, each encoded once and remembered by the Python worker.

    ``encode`` takes distinct words and returns their ids end to end and the
    number of ids of each. Beyond ``limit`` remembered words the memory starts
    anew, which costs time and changes no result.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)

    def slots(self, distinct: pa.Array) -> np.ndarray:
        """Where ``starts``, ``sizes`` and ``ids`` hold the ids of each given word."""
        if len(self.known) > self.limit:
            self._forget()
        found = pc.index_in(distinct, value_set=self.known)
        unseen = distinct.filter(pc.is_null(found))
        if len(unseen):
            ids, sizes = self.encode(unseen)
            self.known = pa.concat_arrays([self.known, unseen])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
            self.starts = np.cumsum(self.sizes) - self.sizes
        at = found.to_numpy(zero_copy_only=False)
        if found.null_count:
            at = np.where(np.isnan(at), -1, at).astype(np.int64)
            at[at < 0] = len(self.known) - len(unseen) + np.arange(len(unseen))
        return at.astype(np.int64)

    def spread(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of words end to end, and the number of ids of each word."""
        sizes = self.sizes[slots]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[slots] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes
