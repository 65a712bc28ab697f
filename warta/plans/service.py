"""The question service over whole tables: search, trends, routed answers.

One question becomes one row, so each endpoint is a single lazy plan over the
question table, the daily trends and the vector collection. The collection
and the encoder are loaded once per job, never per question.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.functions.text import code_points
from warta.lexicon import COLLECTION_NAME, DEFAULT_TREND_DAYS
from warta.operators import context as ctx
from warta.operators import search, trends
from warta.operators.answer import AnswerLedger, Generator, generate_answers
from warta.operators.embed import EncoderFactory, HashingEncoder, embed_queries, encoder_name
from warta.plans.batch import embed_new_articles
from warta.sources.collection import VectorCollection
from warta.sources.warehouse import Warehouse

ANSWER_HITS = 5


def formatted_hits(question_vectors: DataFrame, article_vectors: DataFrame, k: int = ANSWER_HITS) -> DataFrame:
    """Top-k hits shaped for display, metadata carried through the scoring pass."""
    return search.shape_hits(search.search_with_metadata(question_vectors, article_vectors, k))


def routed_context(
    questions: DataFrame, question_vectors: DataFrame, article_vectors: DataFrame, daily: DataFrame
) -> DataFrame:
    """``(question_id, query, intent, context)`` for every question; ``daily`` has the daily trends."""
    return ctx.route_questions(questions, formatted_hits(question_vectors, article_vectors), daily)


def prompts(
    questions: DataFrame, question_vectors: DataFrame, article_vectors: DataFrame, daily: DataFrame
) -> DataFrame:
    """Agent and retrieval prompts per question."""
    hits = formatted_hits(question_vectors, article_vectors)
    routed = ctx.route_questions(questions, hits, daily)
    rag = ctx.rag_context(questions, hits)
    return routed.join(rag.withColumnRenamed("context", "rag_context"), "question_id").select(
        "question_id",
        agent_prompt().alias("agent_prompt"),
        ctx.fill_template(ctx.RAG_TEMPLATE, context=F.col("rag_context"), query=F.col("query")).alias("rag_prompt"),
    )


def answer_questions(
    questions: DataFrame,
    question_vectors: DataFrame,
    article_vectors: DataFrame,
    daily: DataFrame,
    generators: Sequence[Generator | None] = (),
    ledger: AnswerLedger | None = None,
) -> DataFrame:
    """Classify, route, prompt and answer every question."""
    return answer_routed(routed_context(questions, question_vectors, article_vectors, daily), generators, ledger)


def answer_routed(
    routed: DataFrame, generators: Sequence[Generator | None] = (), ledger: AnswerLedger | None = None
) -> DataFrame:
    """Answers to questions whose contexts are known.

    Without configured generators the answer is the fallback column of the
    same plan. With generators the contexts are written first, so the search
    behind them runs once. A ledger gives the answers that it has and keeps the new ones.
    """
    if ledger:
        answered = ledger.answer(routed, generators)
    elif any(g is not None for g in generators):
        routed = routed.checkpoint()
        with_prompt = routed.select("*", agent_prompt().alias("prompt"))
        answered = routed.join(generate_answers(with_prompt, generators), "question_id")
    else:
        answered = routed.select("*", ctx.fallback_answer_text(F.col("context")).alias("answer"))
    return answered.select(
        "question_id",
        "query",
        "intent",
        "context",
        "answer",
        code_points(F.col("context")).cast("int").alias("context_length"),
    )


def agent_prompt() -> Column:
    return ctx.fill_template(ctx.AGENT_TEMPLATE, query=F.col("query"), context=F.col("context"))


def ask_by_text(
    questions: DataFrame,
    warehouse: Warehouse,
    root: str,
    encoder_factory: EncoderFactory = HashingEncoder,
    generators: Sequence[Generator | None] = (),
) -> DataFrame:
    """Answer questions from their text alone, and name the article that fits each best (``top_url``).

    One encoder makes the vectors of questions and articles. Those of the
    articles are kept under ``root`` in a collection of that encoder's own, so
    later runs encode new articles only. Trends come from the stored daily
    table, which is made if there is none.
    """
    encoder = encoder_name(encoder_factory)
    collection = VectorCollection(questions.sparkSession, root, f"articles-{encoder}", encoder=encoder)
    embed_new_articles(warehouse, collection, encoder_factory)
    daily = warehouse.daily_trends()
    if daily.isEmpty():
        daily = warehouse.overwrite_daily_trends()
    hits = formatted_hits(embed_queries(questions, encoder_factory), collection.read()).checkpoint()
    answered = answer_routed(ctx.route_questions(questions, hits, daily), generators)
    best = hits.where("rank = 1").select("question_id", F.col("url").alias("top_url"))
    return answered.join(best, "question_id", "left")


def rag_answers(
    questions: DataFrame,
    question_vectors: DataFrame,
    article_vectors: DataFrame,
    generators: Sequence[Generator | None] = (),
) -> DataFrame:
    """Retrieval answers: snippet context of the top 5 hits, the retrieval prompt, the generators."""
    hits = formatted_hits(question_vectors, article_vectors)
    rag = ctx.rag_context(questions, hits).join(questions.select("question_id", "query"), "question_id")
    with_prompt = rag.select(
        "question_id",
        "context",
        ctx.fill_template(ctx.RAG_TEMPLATE, context=F.col("context"), query=F.col("query")).alias("prompt"),
    )
    if not any(g is not None for g in generators):
        return with_prompt.select("question_id", "context", ctx.fallback_answer_text(F.col("context")).alias("answer"))
    answers = generate_answers(with_prompt, generators)
    return with_prompt.join(answers, "question_id").select("question_id", "context", "answer")


def search_endpoint(
    questions: DataFrame, question_vectors: DataFrame, article_vectors: DataFrame, n: int = ANSWER_HITS
) -> DataFrame:
    """Per question: the query and its top-n hits rendered as one text."""
    hits = formatted_hits(question_vectors, article_vectors, n)
    rendered = ctx.search_context(questions, hits, n)
    return questions.select("question_id", "query").join(rendered, "question_id").select(
        "question_id", "query", F.col("context").alias("results")
    )


def trend_endpoint(requests: DataFrame, fact: DataFrame, default_days: int = DEFAULT_TREND_DAYS) -> DataFrame:
    """Per request: entity as asked, days used, total, direction and the sentence."""
    t = trends.entity_trend(requests, trends.daily_entity_trends(fact), default_days=default_days)
    return t.select(
        "request_id",
        "entity",
        "days",
        "total",
        "direction",
        ctx.trend_sentence_text(F.col("days"), F.col("entity"), F.col("total"), F.col("direction")).alias("summary"),
    )


def health_endpoint(article_vectors: DataFrame) -> DataFrame:
    """Service status and the number of stored documents (0 when the collection is missing)."""
    return _count_documents(article_vectors).select(F.lit("ok").alias("status"), "total_documents")


def vector_store_stats(article_vectors: DataFrame, name: str = COLLECTION_NAME) -> DataFrame:
    """Collection name and document count."""
    return _count_documents(article_vectors).select(F.lit(name).alias("collection_name"), "total_documents")


def _count_documents(article_vectors: DataFrame) -> DataFrame:
    return article_vectors.agg(F.count(F.lit(1)).alias("total_documents"))
