"""Context assembly for a table of questions: hit lists, digests, trend sentences.

Search hits arrive as rows ``(question_id, rank, ...)``. Each question's
texts are built with one ``groupBy(question_id)`` over its at most k hits:
the blocks are collected with their rank, sorted inside the array (so the
order never depends on the shuffle) and joined. Questions without hits are
given the fixed no-result texts by a left join from the question table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.functions.text import score_text
from warta.lexicon import DEFAULT_TREND_DAYS
from warta.operators.intent import query_entity, with_intent
from warta.operators.trends import entity_trend

NO_SEARCH_RESULT = "Tidak ada artikel yang relevan ditemukan."
NO_DIGEST_RESULT = "Tidak ada artikel yang relevan untuk diringkas."
FALLBACK_LEAD = "Berdasarkan data terkini:\n"
FALLBACK_CHARS = 300
DIGEST_HITS = 3
COMPARE_HITS = 3
NEWS_HITS = 5


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def search_block(source: Column, date: Column, score: Column, title: Column, url: Column) -> Column:
    """One hit as ``[source | date | score: s]`` then its title and URL."""
    return F.concat(
        F.lit("["), source, F.lit(" | "), date, F.lit(" | score: "), score_text(score), F.lit("]\n"),
        F.lit("Judul: "), title, F.lit("\nURL: "), url,
    )


def hit_texts(formatted_hits: DataFrame) -> DataFrame:
    """Per question with hits: the rendered pieces every context is built from.

    Returns ``question_id`` and three arrays in rank order: ``search_blocks``,
    ``digest_lines`` and ``rag_blocks``.
    """
    pieces = formatted_hits.select(
        "question_id",
        "rank",
        search_block(_text("source"), _text("date"), F.col("relevance_score"), _text("title"), _text("url"))
        .alias("search_block"),
        F.concat(F.lit("- "), _text("title"), F.lit(" ("), _text("source"), F.lit(", "), _text("date"), F.lit(")"))
        .alias("digest_line"),
        F.concat(
            F.lit("["), _text("source"), F.lit(" | "), _text("date"), F.lit("]\n"),
            F.coalesce(F.col("snippet"), F.col("title"), F.lit("")),
        ).alias("rag_block"),
    )
    grouped = pieces.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "search_block", "digest_line", "rag_block"))).alias("hits")
    )
    return grouped.select(
        "question_id",
        F.transform("hits", lambda h: h["search_block"]).alias("search_blocks"),
        F.transform("hits", lambda h: h["digest_line"]).alias("digest_lines"),
        F.transform("hits", lambda h: h["rag_block"]).alias("rag_blocks"),
    )


def _first(arr: Column, n: int) -> Column:
    return F.slice(arr, 1, n)


def search_text(blocks: Column, k: int) -> Column:
    """Top-k blocks joined by a blank line, or the no-result message."""
    return F.when(F.size(F.coalesce(blocks, F.array())) > 0, F.array_join(_first(blocks, k), "\n\n")).otherwise(
        F.lit(NO_SEARCH_RESULT)
    )


def digest_text(topic: Column, lines: Column, n: int = DIGEST_HITS) -> Column:
    """Header naming the topic, then one bullet per top hit; or the no-result message."""
    return F.when(
        F.size(F.coalesce(lines, F.array())) > 0,
        F.concat(
            F.lit("Artikel terkait '"), F.coalesce(topic, F.lit("")), F.lit("':\n"),
            F.array_join(_first(lines, n), "\n"),
        ),
    ).otherwise(F.lit(NO_DIGEST_RESULT))


def rag_text(blocks: Column, k: int) -> Column:
    """Snippet blocks joined by a blank line; ``""`` without hits."""
    return F.coalesce(F.array_join(_first(blocks, k), "\n\n"), F.lit(""))


def with_hit_texts(questions: DataFrame, formatted_hits: DataFrame) -> DataFrame:
    """Questions left-joined to their rendered hits (NULL arrays without hits)."""
    return questions.join(hit_texts(formatted_hits), "question_id", "left")


def search_context(questions: DataFrame, formatted_hits: DataFrame, k: int = NEWS_HITS) -> DataFrame:
    joined = with_hit_texts(questions.select("question_id"), formatted_hits)
    return joined.select("question_id", search_text(F.col("search_blocks"), k).alias("context"))


def topic_digest(questions: DataFrame, formatted_hits: DataFrame) -> DataFrame:
    joined = with_hit_texts(questions.select("question_id", "query"), formatted_hits)
    return joined.select("question_id", digest_text(F.col("query"), F.col("digest_lines")).alias("context"))


def rag_context(questions: DataFrame, formatted_hits: DataFrame, k: int = NEWS_HITS) -> DataFrame:
    joined = with_hit_texts(questions.select("question_id"), formatted_hits)
    return joined.select("question_id", rag_text(F.col("rag_blocks"), k).alias("context"))


def trend_sentence_text(days: Column, entity: Column, total: Column, direction: Column) -> Column:
    """``Dalam {days} hari terakhir, '{entity}' disebut {total} kali. Tren: {word}.``"""
    word = F.when(direction == 1, F.lit("meningkat")).otherwise(F.lit("menurun"))
    return F.concat(
        F.lit("Dalam "), days.cast("string"), F.lit(" hari terakhir, '"), F.coalesce(entity, F.lit("")),
        F.lit("' disebut "), total.cast("string"), F.lit(" kali. Tren: "), word, F.lit("."),
    )


def trend_sentences(trends: DataFrame) -> DataFrame:
    """Render ``entity_trend`` rows as the service's sentence."""
    return trends.select(
        "request_id",
        trend_sentence_text(F.col("days"), F.col("entity"), F.col("total"), F.col("direction")).alias("sentence"),
    )


def route_questions(
    questions: DataFrame,
    formatted_hits: DataFrame,
    daily: DataFrame,
    trend_days: int = DEFAULT_TREND_DAYS,
) -> DataFrame:
    """Pick each question's context by intent.

    ``trend_analysis``: the trend sentence of the question's entity over
    ``trend_days`` up to the date it was asked. ``entity_news``: the top-5
    hit list. ``comparative``: the top-3 hit list, a blank line, then the
    topic digest (the same three hits twice, as the service renders them).
    Anything else: the topic digest. One search serves every route.
    """
    q = with_intent(
        questions.select(
            "question_id",
            "query",
            query_entity(F.col("query")).alias("entity"),
            F.to_date("asked_at").alias("as_of"),
        )
    )
    trend_requests = q.filter(F.col("intent") == "trend_analysis").select(
        F.col("question_id").alias("request_id"),
        "entity",
        F.lit(trend_days).alias("days"),
        "as_of",
    )
    sentences = trend_sentences(entity_trend(trend_requests, daily)).withColumnRenamed(
        "request_id", "question_id"
    )
    joined = with_hit_texts(q, formatted_hits).join(sentences, "question_id", "left")
    search5 = search_text(F.col("search_blocks"), NEWS_HITS)
    search3 = search_text(F.col("search_blocks"), COMPARE_HITS)
    digest = digest_text(F.col("query"), F.col("digest_lines"))
    context = (
        F.when(F.col("intent") == "trend_analysis", F.col("sentence"))
        .when(F.col("intent") == "entity_news", search5)
        .when(F.col("intent") == "comparative", F.concat(search3, F.lit("\n\n"), digest))
        .otherwise(digest)
    )
    return joined.select("question_id", "query", "intent", context.alias("context"))


# Prompts and the model-free answer -------------------------------------------

AGENT_TEMPLATE = (
    "Anda adalah analis keuangan yang memahami pasar modal dan ekonomi Indonesia.\n\n"
    "Pertanyaan pengguna:\n{query}\n\n"
    "Data dan berita yang tersedia:\n{context}\n\n"
    "Cara menjawab:\n"
    "1. Jawab dalam dua atau tiga kalimat saja.\n"
    "2. Mulai dengan wawasan terpenting.\n"
    "3. Sertakan pendapat Anda bila relevan.\n"
    "4. Gunakan bahasa Indonesia yang wajar dan alami.\n\n"
    "Jawaban:"
)

RAG_TEMPLATE = (
    "Anda adalah analis keuangan untuk pasar Indonesia. Gunakan hanya potongan berita berikut.\n\n"
    "{context}\n\n"
    "Pertanyaan: {query}\n\n"
    "Jawab secara ringkas berdasarkan berita di atas."
)


def fill_template(template: str, **slots: Column) -> Column:
    """Concatenate a template's literal text with the slot columns, in template order."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        parts += [F.lit(head), F.coalesce(slots[name], F.lit(""))]
    parts.append(F.lit(rest))
    return F.concat(*parts)


def fallback_answer_text(context: Column) -> Column:
    """Fixed lead-in, the first 300 code points of the context, and ``...`` always."""
    return F.concat(F.lit(FALLBACK_LEAD), F.substring(F.coalesce(context, F.lit("")), 1, FALLBACK_CHARS), F.lit("..."))
