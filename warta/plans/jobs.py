"""Read-only jobs over a folder of news tables, one per published query.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
the folder and returns a DataFrame. Read-only jobs are lazy; the jobs that
write (sinks and refresh runs, see :mod:`warta.plans.batch`) do their writes
under a fresh folder of the session's checkpoint directory and return what
they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warta.operators import (
    answer,
    cells,
    context,
    embed,
    ingest,
    intent,
    intent_model,
    recent,
    reports,
    search,
    stories,
    topics,
    trends,
    vector_index,
)
from warta.operators.vector_index import VectorIndex
from warta.plans import batch, service
from warta.schemas import ARTICLE_FIELDS, ARTICLE_VECTOR
from warta.sources import feeds
from warta.sources.collection import VectorCollection
from warta.sources.tables import NewsTables, table_path
from warta.sources.warehouse import Warehouse, batch_key, read_or_empty
from warta.workspace import new_run_dir

log = logging.getLogger(__name__)


# Ingestion -----------------------------------------------------------------


def dedup_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record per exact URL string, survivor chosen by a fixed column order."""
    return ingest.dedup_by_url(NewsTables(spark, tables_dir).raw_articles)


def normalize_published_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record's publish text and the calendar date it writes, or NULL."""
    raw = NewsTables(spark, tables_dir).raw_articles
    return ingest.normalize_published_date(raw).select("published_at", "published_date")


def filter_title_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose title is present and longer than ten code points."""
    return ingest.filter_title_quality(NewsTables(spark, tables_dir).raw_articles)


def ingest_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed batch cleaned into warehouse rows (dedup, date, title filter, project).

    The job also appends the new URLs to the warehouse and reports the batch
    counts; it returns every kept row. Rejects are quarantined by
    :func:`ingest_rejects` and by the scheduled refresh.
    """
    warehouse, _ = _stores(spark, tables_dir, "ingest")
    kept: list = []
    raw = NewsTables(spark, tables_dir).raw_articles
    batch.ingest_batch(raw, warehouse, report=batch.RunReport(), keep_rejects=False, kept=kept)
    return kept[0]


def clean_landed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning steps of ingestion alone, with nothing written."""
    return ingest.clean_articles(NewsTables(spark, tables_dir).raw_articles)


def ingestion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, kept, URL-duplicate and low-quality counts of the landed batch."""
    return ingest.ingestion_stats(NewsTables(spark, tables_dir).raw_articles)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that ingestion drops, with the reason, written beside the warehouse and read back."""
    warehouse, _ = _stores(spark, tables_dir, "rejects")
    raw = NewsTables(spark, tables_dir).raw_articles
    warehouse.write_rejects(ingest.ingest_rejects(raw), batch_key(raw))
    return warehouse.rejects()


def to_fact_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned batch as warehouse rows with a stable id and one load time."""
    import datetime as dt

    created_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    cleaned = ingest.clean_articles(NewsTables(spark, tables_dir).raw_articles)
    return ingest.to_fact_articles(cleaned, created_at)


def scan_warehouse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every warehouse row, all eight columns, unchanged."""
    return NewsTables(spark, tables_dir).fact_articles


# Analytics -----------------------------------------------------------------


def flag_entity_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse article, a 0/1 flag per tracked entity mentioned in its title."""
    return trends.flag_entity_mentions(NewsTables(spark, tables_dir).fact_articles)


def daily_entity_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish date: article count and titles mentioning each tracked entity."""
    return trends.daily_entity_trends(NewsTables(spark, tables_dir).fact_articles)


def daily_entity_mentions_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trends in long form: one row per date and entity."""
    daily = trends.daily_entity_trends(NewsTables(spark, tables_dir).fact_articles)
    return trends.daily_entity_mentions_long(daily)


def entity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time title mentions per tracked entity."""
    return trends.entity_totals(NewsTables(spark, tables_dir).fact_articles)


def entity_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked entities ranked by all-time mentions, with display labels."""
    return trends.entity_leaderboard(entity_totals(spark, tables_dir))


def top_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most-mentioned tracked entity as its trend column name, with its total."""
    return trends.top_entity(entity_totals(spark, tables_dir))


def analytics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles counted, date groups and top entity of an analytics run."""
    return trends.analytics_summary(daily_entity_trends(spark, tables_dir))


def entity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend request: the entity's mentions over its look-back and a direction."""
    t = NewsTables(spark, tables_dir)
    return trends.entity_trend(t.trend_requests_as_of(), trends.daily_entity_trends(t.fact_articles))


def daily_entity_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish date and pair of tracked entities, the titles mentioning both."""
    return trends.daily_entity_cooccurrence(NewsTables(spark, tables_dir).fact_articles)


def rolling_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: current row and up to six before it within its source, in date order."""
    return trends.rolling_source_rows(NewsTables(spark, tables_dir).fact_articles)


def rolling_source_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and date: the day's articles and the seven-calendar-day volume."""
    return trends.rolling_source_days(NewsTables(spark, tables_dir).fact_articles)


# Questions -----------------------------------------------------------------


def classify_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: keyword scores per intent and the winning intent."""
    return intent.classify_intent(NewsTables(spark, tables_dir).questions)


def intent_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: each intent's share of keyword hits, the intent and the method."""
    return intent.intent_confidence(NewsTables(spark, tables_dir).questions)


def extract_query_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: the tracked entity it names first by priority, else its last word."""
    return intent.extract_query_entity(NewsTables(spark, tables_dir).questions)


def classify_intent_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: the intent model's label at score 0.7 or more, else the rules' intent."""
    t = NewsTables(spark, tables_dir)
    return intent.classify_intent_with_model(t.questions, t.intent_model_scores)


def train_intent_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-blank question: the trained and saved model's intent, its probability, and whether the text was held out.

    The agreement with the rules on held-out questions is logged.
    """
    questions = NewsTables(spark, tables_dir).questions
    path = new_run_dir(spark, "intent-model")
    log.info("intent model: %s", intent_model.train_intent_model(questions, path))
    held_out = intent_model.held_out_texts(questions).select("question_id", "held_out")
    return intent_model.intent_scores(spark, path, questions).join(held_out, "question_id")


# Search --------------------------------------------------------------------


def semantic_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-5 stored articles per question vector by exact cosine similarity."""
    t = NewsTables(spark, tables_dir)
    return search.semantic_search(t.question_vectors, t.article_vectors)


def semantic_search_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-5 among articles published within a week before the question, or later."""
    t = NewsTables(spark, tables_dir)
    return search.semantic_search_since(t.question_vectors, t.article_vectors, t.questions)


def format_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-5 hits with stored metadata, a 3-place score and a 200-character snippet."""
    t = NewsTables(spark, tables_dir)
    return service.formatted_hits(t.question_vectors, t.article_vectors)


def mean_search_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean relevance of top-5 hits over the whole question table."""
    t = NewsTables(spark, tables_dir)
    return search.mean_search_relevance(t.question_vectors, format_search_hits(spark, tables_dir))


# Context, prompts and answers ----------------------------------------------


def _hits(t: NewsTables, k: int = 5) -> DataFrame:
    return service.formatted_hits(t.question_vectors, t.article_vectors, k)


def search_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: its top-5 hits rendered as one block of text, or the no-result message."""
    t = NewsTables(spark, tables_dir)
    return context.search_context(t.questions, _hits(t))


def topic_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: its top-3 hits as bullets under a header, or the no-result message."""
    t = NewsTables(spark, tables_dir)
    return context.topic_digest(t.questions, _hits(t))


def rag_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: snippet blocks of its top-5 hits, headed by source and date."""
    t = NewsTables(spark, tables_dir)
    return context.rag_context(t.questions, _hits(t))


def trend_sentence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend request: the service's sentence about the entity's trend."""
    return context.trend_sentences(entity_trend(spark, tables_dir))


def route_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: the context its intent routes to."""
    t = NewsTables(spark, tables_dir)
    routed = service.routed_context(t.questions, t.question_vectors, t.article_vectors, trends.daily_entity_trends(t.fact_articles))
    return routed.select("question_id", "intent", "context")


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: the agent prompt and the retrieval prompt."""
    t = NewsTables(spark, tables_dir)
    return service.prompts(t.questions, t.question_vectors, t.article_vectors, trends.daily_entity_trends(t.fact_articles))


def fallback_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: the answer given without any model."""
    routed = route_questions(spark, tables_dir)
    return routed.select("question_id", context.fallback_answer_text(F.col("context")).alias("answer"))


def generate_answers(spark: SparkSession, tables_dir: str, generators=()) -> DataFrame:
    """Per question: the first configured generator's answer to the agent prompt, else the fallback."""
    t = NewsTables(spark, tables_dir)
    routed = service.routed_context(t.questions, t.question_vectors, t.article_vectors, trends.daily_entity_trends(t.fact_articles))
    prompts = routed.select(
        "question_id",
        "context",
        service.agent_prompt().alias("prompt"),
    )
    return answer.generate_answers(prompts, generators)


def answer_questions(spark: SparkSession, tables_dir: str, generators=()) -> DataFrame:
    """Every question answered end to end, with its intent, context and context length."""
    t = NewsTables(spark, tables_dir)
    daily = _stores(spark, tables_dir, "answers")[0].overwrite_daily_trends()
    return service.answer_questions(t.questions, t.question_vectors, t.article_vectors, daily, generators)


def answer_ledger(spark: SparkSession, tables_dir: str, generators=()) -> DataFrame:
    """Per different query and context: the answer kept in the ledger, and how often and since when it was asked."""
    t = NewsTables(spark, tables_dir)
    routed = service.routed_context(t.questions, t.question_vectors, t.article_vectors, trends.daily_entity_trends(t.fact_articles))
    asked = routed.join(t.questions.select("question_id", "asked_at"), "question_id")
    ledger = answer.AnswerLedger(spark, new_run_dir(spark, "answers"))
    return answer.ledger_report(ledger.answer(asked, generators))


def ask_by_text(spark: SparkSession, tables_dir: str, generators=()) -> DataFrame:
    """Every question answered from its text alone, with vectors of one encoder for questions and articles."""
    warehouse, _ = _stores(spark, tables_dir, "ask-by-text")
    questions = NewsTables(spark, tables_dir).questions
    return service.ask_by_text(questions, warehouse, warehouse.root, generators=generators)


def rag_answers(spark: SparkSession, tables_dir: str, generators=()) -> DataFrame:
    """Per question: retrieval context of the top-5 hits and the answer to the retrieval prompt."""
    t = NewsTables(spark, tables_dir)
    return service.rag_answers(t.questions, t.question_vectors, t.article_vectors, generators)


def search_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: the query and its top-5 hits as one result text."""
    t = NewsTables(spark, tables_dir)
    return service.search_endpoint(t.questions, t.question_vectors, t.article_vectors)


def trend_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend request: total, direction and the rendered sentence."""
    t = NewsTables(spark, tables_dir)
    return service.trend_endpoint(t.trend_requests_as_of(), t.fact_articles)


def _collection_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_or_empty(spark, table_path(tables_dir, "article_vectors"), ARTICLE_VECTOR)


def health_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service status and the number of stored documents (0 when the collection is missing)."""
    return service.health_endpoint(_collection_or_empty(spark, tables_dir))


def vector_store_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and size of the vector collection (0 documents when it is missing)."""
    return service.vector_store_stats(_collection_or_empty(spark, tables_dir))


# Feeds, embedding and look-ups -----------------------------------------------


def parse_rss_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw article records from landed RSS documents, at most 50 items each."""
    return feeds.parse_rss_feeds(NewsTables(spark, tables_dir).rss_payloads)


def parse_gdelt_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw article records from landed news-search responses, titled entries only."""
    return feeds.parse_gdelt_responses(NewsTables(spark, tables_dir).gdelt_payloads)


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed feed record, duplicates kept; the landed batch when no feed gives rows."""
    t = NewsTables(spark, tables_dir)
    return batch.feed_batch(t.rss_payloads, t.gdelt_payloads, t.raw_articles)


def select_recent_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per news-search request: up to 250 newest matching warehouse articles in its look-back."""
    t = NewsTables(spark, tables_dir)
    requests = t.gdelt_payloads.select(
        "response_id", "keyword", "days_back", F.to_date("fetched_at").alias("as_of")
    )
    return recent.select_recent_by_keyword(requests, t.fact_articles)


def prepare_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passage text and metadata the collection stores for each warehouse article."""
    return embed.prepare_passages(NewsTables(spark, tables_dir).fact_articles)


def new_articles_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned batch rows whose URL is not yet in the vector collection."""
    t = NewsTables(spark, tables_dir)
    return embed.new_articles_only(ingest.clean_articles(t.raw_articles), t.article_vectors.select("url"))


def pending_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse articles that have no vector yet."""
    t = NewsTables(spark, tables_dir)
    return embed.pending_embeddings(t.fact_articles, t.article_vectors.select("url"))


def embed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length vectors of every warehouse passage, by distributed batch inference."""
    return embed.embed_passages(NewsTables(spark, tables_dir).fact_articles)


def embed_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length vectors of every non-blank question, with the query prefix."""
    return embed.embed_queries(NewsTables(spark, tables_dir).questions)


# Jobs that write -------------------------------------------------------------
#
# These open the folder's warehouse and collection as read-only snapshots
# and write their appends and tables under a fresh run folder beneath the
# session's checkpoint directory.


def _stores(spark: SparkSession, tables_dir: str, label: str):
    root = new_run_dir(spark, label)
    warehouse = Warehouse(spark, root, snapshot=table_path(tables_dir, "fact_articles"))
    collection = VectorCollection(spark, root, snapshot=table_path(tables_dir, "article_vectors"))
    return warehouse, collection


def append_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned batch to the warehouse; returns the rows appended (new URLs only)."""
    warehouse, _ = _stores(spark, tables_dir, "append-articles")
    raw = NewsTables(spark, tables_dir).raw_articles
    return batch.ingest_batch(raw, warehouse, keep_rejects=False)


def overwrite_daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the daily trends table with a fresh aggregate and read it back."""
    warehouse, _ = _stores(spark, tables_dir, "daily-trends")
    return warehouse.overwrite_daily_trends()


def daily_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily analytics run: rebuild the daily trends table; returns the table."""
    warehouse, _ = _stores(spark, tables_dir, "daily-analytics")
    return batch.daily_analytics(warehouse, batch.RunReport())


def merge_daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trends after appending the landed batch, recounting only the touched dates."""
    warehouse, _ = _stores(spark, tables_dir, "merge-trends")
    warehouse.overwrite_daily_trends()
    appended = batch.ingest_batch(NewsTables(spark, tables_dir).raw_articles, warehouse, keep_rejects=False)
    return warehouse.merge_daily_trends(appended)


def embed_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and append warehouse articles missing from the collection; returns the new rows."""
    warehouse, collection = _stores(spark, tables_dir, "embed-new")
    new = batch.embed_new_articles(warehouse, collection)
    return new.select("url", "document", "source", "published_date", "title", "embedding")


def append_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection read back after appending vectors for articles not yet in it."""
    warehouse, collection = _stores(spark, tables_dir, "append-vectors")
    batch.embed_new_articles(warehouse, collection)
    return collection.read().select("url", "document", "source", "published_date", "title", "embedding")


def daily_batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run over the landed batch; returns the warehouse afterwards."""
    warehouse, collection = _stores(spark, tables_dir, "daily-batch")
    batch.daily_batch_refresh(NewsTables(spark, tables_dir).raw_articles, warehouse, collection)
    return warehouse.fact().select(*ARTICLE_FIELDS)


def ingest_feed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed payloads parsed, unioned and cleaned into warehouse rows (and appended)."""
    warehouse, _ = _stores(spark, tables_dir, "feed-ingest")
    t = NewsTables(spark, tables_dir)
    return batch.ingest_feed_payloads(t.rss_payloads, t.gdelt_payloads, t.raw_articles, warehouse)


# Vector cells and approximate search -------------------------------------------


def build_vector_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored vector with its spherical k-means cell and cosine to that cell's centroid."""
    vectors = NewsTables(spark, tables_dir).article_vectors
    return cells.build_vector_cells(vectors).assign(vectors)


def semantic_search_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-5 per question vector found by probing the nearest vector cells only."""
    t = NewsTables(spark, tables_dir)
    index = VectorIndex(spark, new_run_dir(spark, "index"))
    index.add(t.article_vectors)
    return index.search(t.question_vectors)


def search_growing_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-5 per question vector among the articles that the index held on the day it was asked.

    The index starts with the undated articles and grows by one publish month at a time.
    """
    t = NewsTables(spark, tables_dir)
    index = VectorIndex(spark, new_run_dir(spark, "growing-index"))
    index.add(t.article_vectors.where("published_date is null"))
    months = t.article_vectors.select(F.trunc("published_date", "month").alias("m")).distinct().orderBy("m")
    for (month,) in months.where("m is not null").collect():
        index.add(t.article_vectors.where(F.trunc("published_date", "month") == month))
    asked = t.questions.select("question_id", F.to_date("asked_at").alias("asked_on"))
    return index.search(t.question_vectors.join(asked, "question_id"), as_of="asked_on")


# Reports -----------------------------------------------------------------------


def ingest_rejects_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and reason: how many landed rows ingestion drops."""
    rejects = ingest.ingest_rejects(NewsTables(spark, tables_dir).raw_articles)
    return rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def source_entity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and tracked entity: the share of the last week's titles that mention it."""
    return reports.source_entity_share(NewsTables(spark, tables_dir).fact_articles)


def weekly_entity_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and tracked entity: the balance of rising and falling headlines and its change."""
    return reports.weekly_entity_tone(NewsTables(spark, tables_dir).fact_articles)


def article_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: how its headline and summary changed while it kept landing."""
    return reports.article_edit_history(NewsTables(spark, tables_dir).raw_articles)


def questions_by_intent_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and intent: how many questions arrived and how many had no search hit."""
    t = NewsTables(spark, tables_dir)
    return reports.questions_by_intent_daily(t.questions, t.question_vectors, t.article_vectors)


def daily_market_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and tracked entity: mentions against the week before, and the most typical headlines."""
    warehouse, _ = _stores(spark, tables_dir, "market-brief")
    warehouse.overwrite_daily_trends()
    return reports.daily_market_brief(warehouse.daily_trends(), NewsTables(spark, tables_dir).article_vectors)


def feed_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day: what fetching delivered, what was lost and which URLs were new."""
    t = NewsTables(spark, tables_dir)
    return feeds.feed_health_daily(t.rss_payloads, t.gdelt_payloads)


def emerging_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: the words and word pairs that rise most in the headlines."""
    return topics.emerging_topics(NewsTables(spark, tables_dir).fact_articles)


def point_in_time_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily trends as they were known on any past day."""
    return topics.point_in_time_trends(NewsTables(spark, tables_dir).fact_articles)


def trend_or_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked entity and day: do its mentions stand out, and does the new level last?"""
    return topics.trend_or_anomaly(daily_entity_trends(spark, tables_dir))


def group_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which articles tell the same story, and how widely is it covered?"""
    return stories.group_stories(NewsTables(spark, tables_dir).article_vectors)


def search_recall_by_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recall of the approximate search against exact search, per number of probed cells."""
    t = NewsTables(spark, tables_dir)
    index = VectorIndex(spark, new_run_dir(spark, "index"))
    index.add(t.article_vectors)
    many = len(index.centroids())
    exact = search.semantic_search(t.question_vectors, t.article_vectors).checkpoint()
    probes = sorted({min(p, many) for p in (1, 2, 4, 8, vector_index.probe_count(many))})
    return vector_index.recall_by_probes(exact, {p: index.search(t.question_vectors, probes=p) for p in probes}, many)
