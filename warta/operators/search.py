"""Exact cosine top-k search of question vectors against the article collection.

Questions and articles are dealt into blocks, and each task scores one block of
questions against one block of articles with matrix products (see
:mod:`warta.operators.scoring`). It keeps k candidates a question, so no pair is
ever a row, and holds no more than two blocks however large the tables are; the
driver sees no vector. A
``row_number`` window, which Spark limits per group before the shuffle, merges
the candidates into the final ranks. A large collection is searched in two
steps: the hits in a part of it show how close an article of the rest must be to
count, so few candidates are left of it. Articles on other topics than a question's
are skipped, but the work still grows with questions times articles: :mod:`warta.operators.vector_index` is the route for large tables.

Ranking follows the service: cosine in double precision from the float
elements (0 when either vector has zero length), ranked on the cosine rounded
to 9 decimals, descending, then url ascending.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from warta.operators.scoring import Vectors, best_pairs
from warta.shipping import ensure_on_workers
from warta.workspace import checkpoint_root

DEFAULT_K = 5
#: Most rows of either side that a task holds, about.
ARTICLE_BLOCK, QUESTION_BLOCK = 65_536, 131_072
#: Fewer articles than this aren't worth a task of their own.
LEAST_BLOCK = 512
#: Blocks of articles from which on a part of them is searched first.
MANY_BLOCKS = 4
#: Days that all dates lie between.
FIRST_DAY, LAST_DAY = -(1 << 31), (1 << 31) - 1

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("cosine", T.DoubleType()),
        T.StructField("rank_score", T.DoubleType()),
    ]
)


def vector_rows(values: pa.Array) -> np.ndarray:
    """Rows of an Arrow column of lists as a matrix of their own type."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    n = len(values)
    if n == 0:
        return np.zeros((0, 0))
    flat = values.flatten().to_numpy(zero_copy_only=False)
    width = len(flat) // n
    if np.any(np.diff(values.offsets.to_numpy()) != width):
        raise ValueError("vectors of different widths in one collection")
    return flat.reshape(n, width)


def _matrix(values: pa.Array) -> np.ndarray:
    """Rows of a list<float> Arrow column as a float64 matrix."""
    return vector_rows(values).astype(np.float64)


def cosine_matrix(q: np.ndarray, qn: np.ndarray, a: np.ndarray, an: np.ndarray) -> np.ndarray:
    """Cosine of every pair of rows; 0 when either vector has zero length."""
    dots = q @ a.T
    denom = qn[:, None] * an[None, :]
    ok = denom > 0
    return np.where(ok, dots / np.where(ok, denom, 1.0), 0.0)


def _top_k_rows(r: np.ndarray, k: int) -> np.ndarray:
    """Column indices of the k best per row: score descending, then index ascending."""
    n = r.shape[1]
    kk = min(k, n)
    if kk == 0:
        return np.zeros((r.shape[0], 0), dtype=np.int64)
    if kk < n:
        part = np.argpartition(-r, kk - 1, axis=1)[:, :kk]
    else:
        part = np.tile(np.arange(n), (r.shape[0], 1))
    vals = np.take_along_axis(r, part, axis=1)
    order = np.lexsort((part, -vals), axis=1)
    best = np.take_along_axis(part, order, axis=1)
    if kk < n:
        kth = np.take_along_axis(r, best[:, -1:], axis=1)
        tied = np.flatnonzero((r >= kth).sum(axis=1) > kk)
        for row in tied:
            cols = np.flatnonzero(r[row] >= kth[row, 0])
            pick = np.lexsort((cols, -r[row, cols]))[:kk]
            best[row] = cols[pick]
    return best


def _score_blocks(k: int, schema: T.StructType):
    """The k best candidates of a block of articles for each question of a block, with the columns of ``schema``."""
    out_schema = to_arrow_schema(schema)

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return out_schema.empty_table()
        held = held.sort_by("url")
        days = [t[c].to_numpy().astype(np.int64) for t, c in ((asked, "first_day"), (asked, "last_day"), (held, "day"))]
        least = asked["least"].to_numpy() if "least" in asked.column_names else None
        row, column, cosine, score = best_pairs(
            Vectors(vector_rows(asked["embedding"])), Vectors(vector_rows(held["embedding"])), k, *days, least
        )
        hits = held.drop_columns("embedding").take(pa.array(column))
        made = {"question_id": asked["question_id"].take(pa.array(row)), "cosine": pa.array(cosine), "rank_score": pa.array(score)}
        return pa.table([made[n] if n in made else hits[n] for n in out_schema.names], out_schema)

    return run


def score_blocks(asked: DataFrame, held: DataFrame, keys: list[str], k: int, carry: list[str] = ()) -> DataFrame:
    """Candidates from each pair of blocks that share the columns ``keys``.

    ``asked`` has question_id, embedding, first_day and last_day; ``held`` has
    url, embedding, day and the columns ``carry``, which go with the candidates.
    Only articles whose day lies between a question's two days take part and, if
    ``asked`` has a column ``least``, only those with a rounded cosine that high.
    """
    ensure_on_workers(asked.sparkSession)
    schema = T.StructType([*CANDIDATE_SCHEMA.fields, *(held.schema[c] for c in carry)])
    pairs = asked.groupBy(*keys).cogroup(held.groupBy(*keys))
    return pairs.applyInArrow(_score_blocks(k, schema), schema)


def _blocks(rows: int, size: int, least: int = 1) -> int:
    return max(1, least, -(-rows // size))


def _block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _score_all(asked: DataFrame, held: DataFrame, blocks: tuple[int, int], k: int, carry: list[str]) -> DataFrame:
    """Candidates from every pair of a block of articles and a block of questions."""
    article_blocks, question_blocks = blocks
    asked = asked.select(
        "*",
        _block_of("question_id", question_blocks).alias("question_block"),
        F.explode(F.sequence(F.lit(0), F.lit(article_blocks - 1))).alias("article_block"),
    )
    held = held.select(
        "*",
        _block_of("url", article_blocks).alias("article_block"),
        F.explode(F.sequence(F.lit(0), F.lit(question_blocks - 1))).alias("question_block"),
    )
    return score_blocks(asked, held, ["article_block", "question_block"], k, carry)


def top_k_candidates(
    questions: DataFrame,
    articles: DataFrame,
    k: int = DEFAULT_K,
    carry: list[str] = (),
    first_day: Column | int = FIRST_DAY,
    day: Column | int = 0,
) -> DataFrame:
    """Per question, candidates that hold its k best articles (unranked).

    ``carry`` names article columns to pass through with each candidate; there
    are many candidates, so these should be small. ``first_day`` of a question
    bounds the ``day`` of its articles.
    """
    many, many_asked = articles.count(), questions.count()
    tasks = 2 * articles.sparkSession.sparkContext.defaultParallelism
    days = F.lit(first_day).alias("first_day"), F.lit(LAST_DAY).alias("last_day")
    asked = questions.select("question_id", "embedding", *days)
    held = articles.select("url", "embedding", *carry, F.lit(day).alias("day"))
    question_blocks = _blocks(many_asked, QUESTION_BLOCK)
    if _blocks(many, ARTICLE_BLOCK) < MANY_BLOCKS:
        article_blocks = _blocks(many, ARTICLE_BLOCK, min(tasks, many // LEAST_BLOCK))
        return _score_all(asked, held, (article_blocks, question_blocks), k, carry)

    def blocks(rows: int) -> tuple[int, int]:
        article_blocks = _blocks(rows, ARTICLE_BLOCK)
        return article_blocks, max(question_blocks, min(-(-2 * tasks // article_blocks), many_asked // LEAST_BLOCK))

    parts = math.isqrt(_blocks(many, ARTICLE_BLOCK))
    part = F.pmod(F.xxhash64("url", F.lit("part")), F.lit(parts))
    checkpoint_root(articles.sparkSession)
    first = _best(_score_all(asked, held.where(part == 0), blocks(many // parts), k, carry), k).checkpoint()
    least = first.where(F.col("rank") == k).select("question_id", F.col("rank_score").alias("least"))
    asked = asked.join(least, "question_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    rest = _score_all(asked, held.where(part != 0), blocks(many - many // parts), k, carry)
    return first.drop("rank").unionByName(rest)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each question with their ranks."""
    order = Window.partitionBy("question_id").orderBy(F.desc("rank_score"), F.asc("url"))
    return candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def rank_candidates(candidates: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Final ranks 1..k per question from the partitions' candidates (carried columns kept)."""
    extra = [c for c in candidates.columns if c not in ("question_id", "url", "cosine", "rank_score")]
    return _best(candidates, k).select("question_id", F.col("rank").cast("int").alias("rank"), "url", "cosine", *extra)


def semantic_search(question_vectors: DataFrame, article_vectors: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k articles per question vector by exact cosine similarity."""
    cands = top_k_candidates(question_vectors, article_vectors, k)
    return rank_candidates(cands, k)


def semantic_search_since(
    question_vectors: DataFrame,
    article_vectors: DataFrame,
    questions: DataFrame,
    since_days: int = 7,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Top-k among articles published on or after the question's date minus ``since_days``.

    The date filter applies before ranking; NULL publish dates never take part.
    The earliest of all bounds filters the scan of the articles.
    """
    since = F.date_sub(F.to_date("asked_at"), since_days)
    earliest = questions.agg(F.min(since)).first()[0]
    bounded = question_vectors.join(questions.select("question_id", since.alias("since")), "question_id")
    eligible = article_vectors.filter(F.col("published_date") >= F.lit(earliest).cast("date"))
    days = {"first_day": F.unix_date("since"), "day": F.unix_date("published_date")}
    return rank_candidates(top_k_candidates(bounded, eligible, k, **days), k)


SNIPPET_CHARS = 200
HIT_METADATA = ["title", "source", "published_date", "snippet"]


def with_hit_metadata(article_vectors: DataFrame) -> DataFrame:
    """The collection with the metadata a rendered hit needs (snippet cut before scoring)."""
    return article_vectors.withColumn("snippet", F.substring("document", 1, SNIPPET_CHARS))


def search_with_metadata(question_vectors: DataFrame, article_vectors: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top-k hits with their stored metadata.

    Only a digest of the metadata goes through the search, where an article is a
    candidate for many questions; it finds the right row again if a url repeats.
    """
    nulls = [F.col(c).isNull() for c in HIT_METADATA]
    articles = with_hit_metadata(article_vectors).withColumn("digest", F.xxhash64(*HIT_METADATA, *nulls))
    hits = rank_candidates(top_k_candidates(question_vectors, articles, k, carry=["digest"]), k)
    stored = articles.select(F.col("url").alias("stored_url"), "digest", *HIT_METADATA).dropDuplicates(["stored_url", "digest"])
    found = hits.withColumnRenamed("digest", "hit_digest").join(
        stored, F.col("url").eqNullSafe(F.col("stored_url")) & (F.col("hit_digest") == F.col("digest"))
    )
    return found.select("question_id", "rank", "url", "cosine", *HIT_METADATA)


def shape_hits(hits: DataFrame) -> DataFrame:
    """Hits with metadata shaped for display: text date, 3-place score."""
    return hits.select(
        "question_id",
        "rank",
        "title",
        "source",
        F.coalesce(F.date_format("published_date", "yyyy-MM-dd"), F.lit("")).alias("date"),
        "url",
        F.round("cosine", 3).alias("relevance_score"),
        "snippet",
    )


def format_search_hits(hits: DataFrame, article_vectors: DataFrame) -> DataFrame:
    """Hits joined to stored metadata, a 3-place score and a 200-code-point snippet.

    :func:`search_with_metadata` followed by :func:`shape_hits` gives the same
    rows without the join.
    """
    meta = article_vectors.select("url", "title", "source", "published_date", "document")
    return hits.join(meta, "url", "left").select(
        "question_id",
        "rank",
        "title",
        "source",
        F.coalesce(F.date_format("published_date", "yyyy-MM-dd"), F.lit("")).alias("date"),
        "url",
        F.round("cosine", 3).alias("relevance_score"),
        F.substring("document", 1, 200).alias("snippet"),
    )


def mean_search_relevance(question_vectors: DataFrame, formatted_hits: DataFrame) -> DataFrame:
    """Question count, hit count and mean relevance over a whole question table.

    Both counts come from one aggregate over the union of the two inputs, so
    no one-row frames need joining.
    """
    tagged = question_vectors.select(
        F.lit(1).alias("is_question"), F.lit(None).cast("double").alias("relevance_score")
    ).unionByName(
        formatted_hits.select(F.lit(0).alias("is_question"), F.col("relevance_score"))
    )
    return tagged.agg(
        F.coalesce(F.sum("is_question"), F.lit(0)).cast("long").alias("questions"),
        F.count("relevance_score").alias("hits"),
        F.avg("relevance_score").alias("mean_relevance"),
    )
