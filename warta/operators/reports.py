"""Reports for editors and operators: coverage by source, tone, headline edits, question demand.

Every report aggregates before it orders or unpivots, so a source, day or entity
that holds a large share of the rows is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warta.functions.text import contains_count_sql
from warta.lexicon import DEFAULT_TREND_DAYS, TRACKED_ENTITIES, mention_column
from warta.operators.intent import with_intent
from warta.operators.trends import daily_entity_mentions_long, title_flags

RISING_WORDS = ["naik", "meningkat", "menguat", "membaik"]
FALLING_WORDS = ["turun", "menurun", "melemah", "memburuk"]


def source_entity_share(fact: DataFrame, days: int = DEFAULT_TREND_DAYS, as_of: dt.date | None = None) -> DataFrame:
    """Per source and tracked entity, the share of the source's recent titles that mention it.

    Recent means published at most ``days`` days before ``as_of``, by default the latest
    date in the table; later articles count, undated ones don't.
    """
    latest = F.lit(as_of) if as_of else fact.agg(F.max("published_date")).scalar()
    recent = fact.filter(F.col("published_date") >= F.date_sub(latest, days))
    counts = recent.select("source", *title_flags(TRACKED_ENTITIES)).groupBy("source").agg(
        F.count("*").alias("articles"), *[F.sum(mention_column(e)).cast("long").alias(mention_column(e)) for e in TRACKED_ENTITIES]
    )
    entities = [F.struct(F.lit(e).alias("entity"), F.col(mention_column(e)).alias("mentions")) for e in TRACKED_ENTITIES]
    return counts.select("source", "articles", F.inline(F.array(*entities))).select(
        "source", "entity", "articles", "mentions", (F.col("mentions") / F.col("articles")).alias("share")
    )


def weekly_entity_tone(fact: DataFrame) -> DataFrame:
    """Per week and tracked entity, rising minus falling headlines over all its headlines, and the change in a week."""
    week = F.date_sub("published_date", F.weekday("published_date")).alias("week_start")
    titles = fact.filter("published_date is not null").select(
        week,
        *title_flags(TRACKED_ENTITIES),
        F.expr(f"{contains_count_sql('title', RISING_WORDS)} > 0").alias("rises"),
        F.expr(f"{contains_count_sql('title', FALLING_WORDS)} > 0").alias("falls"),
    )
    sums = []
    for e in TRACKED_ENTITIES:
        named = F.col(mention_column(e)) == 1
        counts = F.struct(
            F.lit(e).alias("entity"),
            F.count_if(named).alias("articles"),
            F.count_if(named & F.col("rises")).alias("rising"),
            F.count_if(named & F.col("falls")).alias("falling"),
        )
        sums.append(counts)
    weekly = titles.groupBy("week_start").agg(F.array(*sums).alias("entities"))
    toned = weekly.select("week_start", F.inline("entities")).filter("articles > 0").withColumn(
        "tone", (F.col("rising") - F.col("falling")) / F.col("articles")
    )
    before = Window.partitionBy("entity").orderBy("week_start")
    follows = F.lag("week_start").over(before) == F.date_sub("week_start", 7)
    return toned.withColumn("change", F.when(follows, F.col("tone") - F.lag("tone").over(before)))


def article_edit_history(raw: DataFrame) -> DataFrame:
    """Per URL, the versions of title and summary in the order they landed, with their times and copies.

    Rows without a URL are left out. Repeats are counted before a URL's rows are put in order.
    """
    text = ["title", "summary"]
    rows = raw.filter("url <> ''").groupBy("url", "landed_at", *text, "source").agg(F.count("*").alias("copies"))
    landed = Window.partitionBy("url").orderBy(*[F.asc_nulls_last(c) for c in ["landed_at", *text, "source"]])
    same = F.lit(True)
    for c in text:
        same &= F.col(c).eqNullSafe(F.lag(c).over(landed))
    changed = rows.withColumn("starts", F.when(same & (F.row_number().over(landed) > 1), 0).otherwise(1))
    numbered = changed.withColumn("version", F.sum("starts").over(landed).cast("int"))
    versions = numbered.groupBy("url", "version", *text).agg(
        F.min("landed_at").alias("valid_from"),
        F.sum("copies").alias("copies"),
        F.count_distinct("source").alias("sources"),
    )
    until = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", "version", *text, "valid_from", until.alias("valid_to"), "copies", "sources")


def questions_by_intent_daily(questions: DataFrame, question_vectors: DataFrame, article_vectors: DataFrame) -> DataFrame:
    """Per day and intent, the questions asked and those that a search finds nothing for.

    A search finds nothing when the question has no vector or the collection is empty.
    """
    searched = question_vectors.filter(article_vectors.select("url").limit(1).exists())
    searched = searched.select("question_id", F.lit(True).alias("searched")).distinct()
    asked = with_intent(questions).join(searched, "question_id", "left")
    return asked.groupBy(F.to_date("asked_at").alias("asked_date"), "intent").agg(
        F.count("*").alias("questions"), F.count_if(F.col("searched").isNull()).alias("without_hits")
    )


def daily_market_brief(daily: DataFrame, article_vectors: DataFrame, headlines: int = 3) -> DataFrame:
    """Per day and tracked entity: its mentions, the usual number in the week before, and the most typical headlines.

    ``daily`` is the stored daily trends table. The most typical headlines are
    those whose vectors are nearest to the mean of all headlines of the day
    that mention the entity.
    """
    long = daily_entity_mentions_long(daily.where("published_date is not null")).select("published_date", "entity", "mentions")
    week = Window.partitionBy("entity").orderBy(F.unix_date("published_date")).rangeBetween(-7, -1)
    counts = long.withColumn("usual", F.coalesce(F.sum("mentions").over(week), F.lit(0)) / 7).where("mentions > 0")

    group = ["published_date", "entity"]
    named = F.array_compact(F.array(*(F.when(F.col(mention_column(e)) == 1, F.lit(e)) for e in TRACKED_ENTITIES)))
    stored = article_vectors.where("published_date is not null").select("*", *title_flags(TRACKED_ENTITIES))
    stored = stored.select("published_date", F.explode(named).alias("entity"), "title", "source", "url", "embedding")
    mean = vector_to_array(Summarizer.mean(array_to_vector("embedding"))).alias("mean")
    closeness = F.round(cosine(F.col("embedding"), F.col("mean")), 6)
    ranked = stored.join(stored.groupBy(*group).agg(mean), group).groupBy(*group, "title").agg(
        F.min(F.struct((-closeness).alias("rank"), "url", "source")).alias("best")
    )
    place = F.row_number().over(Window.partitionBy(*group).orderBy("best.rank", "best.url"))
    line = F.format_string("- %s (%s, %s)", "title", F.coalesce("best.source", F.lit("")), F.col("published_date").cast("string"))
    top = ranked.withColumn("place", place).where(F.col("place") <= headlines).groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines")
    )
    text = F.coalesce(F.array_join(F.col("lines")["line"], "\n"), F.lit("")).alias("headlines")
    return counts.join(top, group, "left").select(*group, "mentions", "usual", text)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double precision; 0 when either has no length."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)
    lengths = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    return F.when(lengths > 0, dot(a, b) / lengths).otherwise(0.0)
