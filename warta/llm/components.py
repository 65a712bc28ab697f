"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warta.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``root``.

    ``links`` has two columns of one sortable type; direction, repeats, loops and
    nulls in it don't matter. ``root`` is the smallest node that can be reached.

    Alternating star contraction: each round ties the larger neighbours of every
    node to its smallest neighbour, then does the same for the smaller ones, so
    chains shorten by half and a finished component is a star around its root.
    Minima are combined before the shuffle, so a node with very many links costs
    no more than others. Every round is written to the shared checkpoint folder;
    a lost executor never sends the job back further than that.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    a, b = links.columns
    stars = links.where(f"`{a}` <> `{b}`").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    state = None
    for step in range(1000):
        stars.write.parquet(f"{folder}/{step}")
        stars = spark.read.parquet(f"{folder}/{step}")
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))"), F.expr("bit_xor(xxhash64(root, node))")).first()
        if now == state or not now[0]:
            return stars
        state = now
        stars = _small_star(_large_star(stars))
    raise RuntimeError("components did not settle")


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    larger = stars.select(F.col("root").alias("node"), F.col("node").alias("larger"))
    return larger.join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    tied = stars.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root")
    return tied.unionByName(least.withColumnRenamed("least", "root")).distinct()
