"""Mixing sources to target weights, without sorting documents.

Every source has a target number of words. A source takes all its documents as
often as the target allows in full, and for the rest those whose hash lies below
a threshold. The threshold comes from a histogram: words are summed by source and
leading hash bits, the bucket in which the running sum passes the rest is the
boundary, and only its documents are counted again by the next bits. After three
such steps a bucket holds a document or so, and is taken if that comes nearer.

The same rows always give the same mix. A null text has no words; null sources
form one source, sorted last. Rows alike in doc_id and text share a hash and are
taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warta.workspace import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in their order, repeating.
WEIGHTS = (3, 1, 2)
#: The mix's words as a share of all words, and how often a source's words may be taken.
SHARE, MOST = 1.5, 2.0
BITS, STEPS = 12, 3


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(docs: DataFrame) -> Column:
    """Where a document lies between 0 and 2^36, by its hash."""
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 64 - BITS * STEPS)


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The target of each source in ``sizes`` (source, source_size).

    A common level times each source's weight, cut at ``most`` times its size;
    the level is such that all targets add up to ``share`` of all words.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * F.lit(most))
    by_level = Window.orderBy(F.expr("limit / weight"), F.col("source").asc_nulls_last())
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at_limit = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * share - at_limit) / open_weight)
    level = F.first(F.expr("if(level * weight <= limit, level, null)"), ignorenulls=True).over(everything)
    return rows.select("source", "source_size", F.least("limit", F.coalesce(level * F.col("weight"), "limit")).alias("target"))


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> tuple[DataFrame, DataFrame]:
    """The measured documents (doc_id, source, size, place) and what to take of each source.

    Of each source, every document is taken ``copies`` times, and once more if its place lies below ``cut``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mix")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = kept(docs.select("doc_id", "source", n_words(docs["text"]).alias("size"), place(docs).alias("place")), "rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = targets(sizes, weights, share, most).withColumn(
        "copies", F.expr("if(source_size = 0, 0, cast(floor(target / source_size) as int))")
    )
    plan = kept(plan, "targets")
    cuts = plan.select("source", F.lit(0).cast("long").alias("cut"), F.expr("target - copies * source_size").alias("rest"))
    for step in range(1, STEPS + 1):
        bucket = F.shiftright("place", BITS * (STEPS - step))
        sums = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")) if step == 1 else None
        if sums is None:
            own = cuts.withColumnRenamed("source", "of")
            inside = rows.join(own, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright(bucket, BITS) == F.col("cut")))
            sums = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        sums = sums.withColumn("upto", running)
        own = cuts.select(F.col("source").alias("of"), "rest")
        passed = sums.join(own, F.col("source").eqNullSafe(F.col("of"))).where("upto > rest and upto - words <= rest")
        cuts = kept(passed.select("source", F.col("bucket").alias("cut"), F.expr("rest - (upto - words)").alias("rest"), "words"), f"cuts{step}")
    nearest = cuts.select(F.col("source").alias("of"), F.expr("cut + if(2 * rest >= words, 1, 0)").alias("cut"))
    plan = plan.join(nearest, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0, ["cut"])
    return rows, kept(plan, "plan")


TIMES = "copies + if(place < cut, 1, 0)"


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, source): its size, its source's size and target, and the words taken."""
    rows, plan = plan_mix(docs, weights, share, most)
    plan = plan.withColumnRenamed("source", "of")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", F.expr(f"size * ({TIMES})").alias("taken"), F.expr(TIMES).alias("times")
    )


def take_mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as it is taken."""
    _, plan = plan_mix(docs, weights, share, most)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), place(docs).alias("place"))
    taken = rows.join(plan, F.col("row.source").eqNullSafe(plan["source"])).where(f"{TIMES} > 0")
    return taken.select("row", F.explode(F.expr(f"sequence(1, {TIMES})"))).select("row.*")
