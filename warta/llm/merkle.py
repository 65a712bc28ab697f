"""A signed-off list of documents: one digest that vouches for every row, and a proof for each.

Every document is a leaf of the tree of its language, and the tops of these
trees are the leaves of one more tree, whose top is the root. Whoever knows the
root can check a single document with its proof, the digests that stand beside
it on its way up.

Trees are worked off by time-forward processing: nodes are labelled so that
children come before their parents, and a priority queue ordered by label hands
each node its children's digests when its turn comes. A second sweep in reverse
order hands the proof of each node down to its children. Trees are cut into
blocks of ``LEVELS`` levels. Between blocks, the queue is Spark's shuffle, which
sorts messages by the block that they are for and spills to disk; inside a
block, at most ``2 ** LEVELS`` messages wait in memory. The tables between the
sweeps are written to the run folder, so a lost executor costs no sweep.

Any column may be null. Documents without a language form a tree of their own,
which comes first. Documents that share an id keep apart: they are ordered by
their digests. An empty table gives no rows. Columns besides the five that are
hashed don't matter, whatever their names.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warta.shipping import ensure_on_workers
from warta.workspace import new_run_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree that one task works off at once.
LEVELS = 12

STEPS = "array<struct<before: string, after: string>>"
NODE = "tree string, place long, size long, digest string"
#: What a leaf carries through the sweeps: its document and the digest of a copy, or the tree that it is the top of.
KEPT = "struct<doc_id: long, copy: string, tree: string>"
#: What a node hears from above: its proof, and the tops of the trees that it is in.
NEWS = f"steps {STEPS}, tops array<string>"


def leaf_digest(**fields: Column) -> Column:
    """SHA-256 of a document's fields, each written with its length so that no two rows read alike; null is ``-``."""
    texts = [fields.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def refold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def widths(count: int, size: int) -> list[int]:
    """Nodes on each level of a block with ``count`` nodes at its foot, in a tree with ``size`` nodes on that level."""
    levels = min(LEVELS, (size - 1).bit_length())
    return [-(-count >> level) if level else count for level in range(levels + 1)]


def sweep_up(digests: list[str], size: int) -> tuple[list[str], list[int]]:
    """The digest of every node of a block by label, its top last, and the label of each node's parent."""
    wide = widths(len(digests), size)
    first = np.cumsum([0, *wide]).tolist()
    parent = [first[level + 1] + i // 2 for level in range(len(wide) - 1) for i in range(wide[level])]
    done = list(digests)
    queue = [(parent[label], label, digest) for label, digest in enumerate(digests)] if parent else []
    heapify(queue)
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        done.append(sha256("".join(children).encode()).hexdigest())
        if label < len(parent):
            heappush(queue, (parent[label], label, done[label]))
    return done, parent


def sweep_down(done: list[str], parent: list[int], leaves: int, above: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The proof of each node at a block's foot, as labels of the nodes whose siblings it takes; ``above`` ends all proofs."""
    children: dict[int, list[int]] = {}
    for label, over in enumerate(parent):
        children.setdefault(over, []).append(label)
    queue, proofs = [(1 - len(done), above)], [above] * leaves
    while queue:
        label, proof = heappop(queue)
        if -label < leaves:
            proofs[-label] = proof
        for child in children.get(-label, ()):
            heappush(queue, (-child, (child, *proof)))
    return proofs


def siblings(done: list[str], parent: list[int]) -> tuple[list[str], list[str]]:
    """For each node but the top, the digests before and after it under the same parent."""
    before, after = [""] * len(parent), [""] * len(parent)
    for label in range(len(parent) - 1):
        if parent[label] == parent[label + 1]:
            after[label], before[label + 1] = done[label + 1], done[label]
    return before, after


def _top_of_block(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    size = nodes["size"][0].as_py()
    done, _ = sweep_up(nodes["digest"].to_pylist(), size)
    above = [[nodes["tree"][0].as_py()], [nodes["place"][0].as_py() >> LEVELS], [-(-size >> LEVELS)], [done[-1]]]
    return pa.table(dict(zip(["tree", "place", "size", "digest"], above)))


def _tell_block(rows: pa.Table) -> pa.Table:
    """Hand what a block's top hears, which is in the row without a digest, to the nodes at its foot."""
    rows = rows.sort_by("place")
    news, nodes = rows.slice(0, 1), rows.slice(1)
    done, parent = sweep_up(nodes["digest"].to_pylist(), nodes["size"][0].as_py())
    known = news["steps"].combine_chunks().flatten()
    proofs = sweep_down(done, parent, len(nodes), tuple(range(len(parent), len(parent) + len(known))))
    before, after = siblings(done, parent)
    pool = [pa.concat_arrays([pa.array(own, pa.string()), known.field(k)]) for k, own in enumerate((before, after))]
    which = pa.array(np.fromiter((label for proof in proofs for label in proof), np.int64))
    steps = pa.StructArray.from_arrays([side.take(which) for side in pool], ["before", "after"])
    ends = np.cumsum([0, *map(len, proofs)])
    tops = news["tops"].combine_chunks().take(pa.array(np.zeros(len(nodes), np.int64)))
    told = nodes.select(["tree", "place", "digest", "kept"])
    return told.append_column("steps", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)).append_column("tops", tops)


class Forest:
    """Trees over leaves (tree, digest, kept), which stand in the order of the columns ``order``."""

    def __init__(self, leaves: DataFrame, order: list[str], folder: str):
        self.folder = folder
        nodes, size = self._placed(leaves, order)
        self.levels = [nodes]
        while True:
            parents = self._kept(self._blocks(nodes).applyInArrow(_top_of_block, NODE), f"level-{len(self.levels)}")
            if size <= 1 << LEVELS:
                break
            size = -(-size >> LEVELS)
            nodes = parents.withColumn("kept", F.lit(None).cast(KEPT))
            self.levels.append(nodes)
        #: One row for each tree, its top.
        self.tops = parents

    def _kept(self, table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}")
        return table.sparkSession.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def _placed(self, leaves: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
        """Leaves with their places in their trees, counted from 0, and the size of the largest tree.

        Sorted ranges are written with a row number that also names the range; the places follow from the number of
        rows of each tree in each range.
        """
        keys = ["tree", *order, "row"]
        row = F.monotonically_increasing_id()
        ranges = leaves.withColumn("row", row).repartitionByRange(*keys).sortWithinPartitions(*keys)
        ranges = self._kept(ranges.select("tree", "digest", "kept", row.alias("row")), "leaves")
        ranges = ranges.withColumn("range", F.shiftright("row", 33))
        tree = Window.partitionBy("tree")
        earlier = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
        runs = ranges.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
        runs = runs.select(
            "tree", "range", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
        )
        runs = self._kept(runs, "runs")
        placed = ranges.join(runs, ["tree", "range"])
        largest = runs.agg(F.max("size")).first()[0] or 0
        return placed.select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", "digest", "kept"), largest

    @staticmethod
    def _blocks(nodes: DataFrame):
        return nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("block"))

    def tell(self, news: DataFrame) -> DataFrame:
        """Hand what the trees' tops hear (tree, place, steps, tops) down to the leaves."""
        told = news
        for nodes in reversed(self.levels):
            rows = nodes.withColumn("block", F.shiftright("place", LEVELS)).unionByName(
                told.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "steps", "tops"),
                allowMissingColumns=True,
            )
            told = rows.groupBy("tree", "block").applyInArrow(
                _tell_block, f"tree string, place long, digest string, kept {KEPT}, {NEWS}"
            )
        return told


def build_manifest(docs: DataFrame, copy: Column | None = None) -> DataFrame:
    """Each document's leaf digest, the top of its language's tree, the root and its proof.

    ``steps`` is the proof from the leaf to the root: on each level the digests
    before and after the node, both empty for a node that has no sibling.
    ``copy`` can be the leaf digest of a second copy of each document, which is
    handed through to be checked.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    folder = new_run_dir(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    copy = F.lit(None) if copy is None else copy
    leaves = docs.select(
        tree.alias("tree"),
        leaf_digest().alias("digest"),
        F.struct(
            F.col("doc_id").cast("long").alias("doc_id"), copy.cast("string").alias("copy"), F.lit(None).cast("string").alias("tree")
        ).alias("kept"),
    )
    leaves.write.parquet(f"{folder}/hashed")  # sorting reads its input twice; texts are read once
    leaves = spark.read.schema(leaves.schema).parquet(f"{folder}/hashed").withColumn("doc_id", F.col("kept.doc_id"))
    by_language = Forest(leaves, ["doc_id", "digest"], f"{folder}/languages")

    nothing = F.lit(None)
    kept = F.struct(nothing.cast("long").alias("doc_id"), nothing.cast("string").alias("copy"), F.col("tree"))
    subroots = by_language.tops.select(F.lit("").alias("tree"), "digest", kept.alias("kept"), F.col("tree").alias("language"))
    whole = Forest(subroots, ["language"], f"{folder}/whole")
    told = whole.tell(
        whole.tops.select("tree", "place", F.array().cast(STEPS).alias("steps"), F.array("digest").alias("tops"))
    )
    told = by_language.tell(
        told.select(
            "kept.tree", F.lit(0).cast("long").alias("place"), "steps", F.concat(F.array("digest"), "tops").alias("tops")
        )
    )
    return told.select(
        "kept.doc_id",
        F.col("digest").alias("leaf"),
        F.col("tops")[0].alias("subroot"),
        F.col("tops")[1].alias("root"),
        "steps",
        "kept.copy",
    )


def audit(docs: DataFrame, **found: Column) -> DataFrame:
    """The manifest of ``docs``, and whether a copy of each document proves to be the same.

    ``found`` names the fields that may differ in the copy and gives their
    values there. The copy's digest and the document's own proof lead to
    ``folded_root``; ``verified`` says whether that is the root.
    """
    rows = build_manifest(docs, leaf_digest(**found))
    beside = F.transform("steps", lambda step: F.concat(step["before"], step["after"]))
    rows = rows.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        refold(F.col("copy"), F.col("steps")).alias("folded_root"),
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
