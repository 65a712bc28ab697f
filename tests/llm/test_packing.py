"""Packing: an exact round trip, little padding, and the cheapest cuts."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.texts import DOCS, awkward
from warta.llm import packing


def test_pieces_give_back_every_document(spark):
    rows = [(i, r[1], r[2], r[3], r[4]) for i, r in enumerate(awkward())]
    pieces = packing.pack(spark.createDataFrame(rows, DOCS).repartition(2)).collect()
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    full.encode_special_tokens = True
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
        assert len(p["ids"]) == 4 * p["length"] > 0
    for doc_id, text, *_ in rows:
        mine = sorted(parts[doc_id], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in mine), "<u4").tolist()
        assert ids == [*full.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p["start"] == sum(x["length"] for x in mine[:i]) and p["doc_tokens"] == len(ids) for i, p in enumerate(mine))
    padding = 0
    for held in sequences.values():
        held.sort(key=lambda p: p["offset"])
        length = sum(p["length"] for p in held)
        assert [p["offset"] for p in held] == np.cumsum([0, *(p["length"] for p in held)]).tolist()[:-1]
        assert length <= 4096
        padding += 0 if length & (length - 1) == 0 else 4096 - length
    assert padding < 0.02 * sum(p["length"] for p in pieces)


def test_cuts_are_the_cheapest():
    r = random.Random(2)
    for _ in range(50):
        places = sorted(r.sample(range(1, 120), 40)) + [125]
        places = [p for i, p in enumerate(places) if i == 0 or p - places[i - 1] <= 20]
        costs = [r.choice([0, 3, 9]) for _ in places]
        at, best = [0, *places], [0]
        for j in range(1, len(at)):
            best.append(min(best[i] + 30 - (at[j] - at[i]) + costs[j - 1] for i in range(j) if at[j] - at[i] <= 30))
        cuts = packing.choose_cuts(places, costs, 30)
        paid = sum(30 - (b - a) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts))
        assert paid == min(best[j] for j in range(1, len(at)) if at[j] > at[-1] - 30)


def test_blocks_carry_documents_over(spark, monkeypatch):
    """With small blocks, documents and sequences run across them."""
    monkeypatch.setattr(packing, "BLOCK", 5000)
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packer = packing.Packer(tokenizer, 256, 2, 3)
    import pyarrow as pa

    texts = [r[1] or "" for r in awkward()]
    out = [b for i, t in enumerate(texts) for b in packer.add([i], pa.array([t]))] + list(packer.rest())
    rows = [r for b in out for r in b.to_pylist()]
    stream = b"".join(r["ids"] for r in rows)
    expected, _ = tokenizer.encode(pa.array(texts), 2)
    assert stream == expected.tobytes()
    assert [r["doc_id"] for r in rows] == sorted(r["doc_id"] for r in rows)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], DOCS)).count() == 0
