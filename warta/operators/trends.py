"""Entity mention analytics over the article warehouse.

A mention is a case-insensitive substring of the title: at most one per
article and entity, no word boundaries, the summary never searched. Daily
trends are one row per publish date (all NULL dates form one row) and are the
only wide table; lookups use the long form, which is tiny (dates x entities),
so every per-request join against it is broadcast by adaptive execution once
its real size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warta.functions.text import mention_flag_sql, slug_of
from warta.lexicon import (
    DEFAULT_TREND_DAYS,
    RISING_ABOVE,
    TRACKED_ENTITIES,
    mention_column,
    slug,
)

ROLLING_ROWS = 7
ROLLING_DAYS = 7


def title_flags(entities: list[str]) -> list:
    """One 0/1 ``mentions_<slug>`` column per entity, tested on the title."""
    return [F.expr(mention_flag_sql("title", e)).alias(mention_column(e)) for e in entities]


def flag_entity_mentions(fact: DataFrame, entities: list[str] = TRACKED_ENTITIES) -> DataFrame:
    """Per article: one 0/1 ``mentions_<slug>`` column per tracked entity."""
    return fact.select("id", *title_flags(entities))


def daily_entity_trends(
    fact: DataFrame, entities: list[str] = TRACKED_ENTITIES, by: Sequence[str] = ("published_date",)
) -> DataFrame:
    """Per publish date, or other columns ``by``: article count and the number of titles mentioning each entity."""
    flags = fact.select(*by, *title_flags(entities))
    return flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_articles"),
        *[F.sum(mention_column(e)).cast("long").alias(mention_column(e)) for e in entities],
    )


def daily_entity_mentions_long(
    daily: DataFrame, entities: list[str] = TRACKED_ENTITIES
) -> DataFrame:
    """Long form of daily trends: one row per date and entity."""
    return daily.select(
        "published_date",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(e).alias("entity"),
                        F.lit(slug(e)).alias("slug"),
                        F.col(mention_column(e)).cast("long").alias("mentions"),
                    )
                    for i, e in enumerate(entities)
                ]
            )
        ),
    )


def entity_totals(fact: DataFrame, entities: list[str] = TRACKED_ENTITIES) -> DataFrame:
    """All-time mentions per entity: (position, column_name, total); 0 on empty input."""
    sums = fact.select(*title_flags(entities)).agg(
        *[F.coalesce(F.sum(mention_column(e)), F.lit(0)).cast("long").alias(mention_column(e))
          for e in entities]
    )
    return _unpivot_totals(sums, entities)


def entity_totals_from_daily(daily: DataFrame, entities: list[str] = TRACKED_ENTITIES) -> DataFrame:
    """The same totals summed from the daily trends instead of the warehouse."""
    sums = daily.agg(
        *[F.coalesce(F.sum(mention_column(e)), F.lit(0)).cast("long").alias(mention_column(e))
          for e in entities]
    )
    return _unpivot_totals(sums, entities)


def _unpivot_totals(sums: DataFrame, entities: list[str]) -> DataFrame:
    return sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(mention_column(e)).alias("column_name"),
                        F.col(mention_column(e)).alias("total"),
                    )
                    for i, e in enumerate(entities)
                ]
            )
        )
    )


def _top_of(totals: list[tuple[int, str, Column]]) -> Column:
    """Struct (total, column_name) of the highest total; the first listed wins ties."""
    best = F.array_max(
        F.array(*[F.struct(t.alias("total"), F.lit(-p).alias("neg_position"), F.lit(n).alias("name"))
                  for p, n, t in totals])
    )
    return best


def top_entity(totals: DataFrame) -> DataFrame:
    """The most-mentioned entity's column name and total, from ``entity_totals``."""
    return totals.agg(
        F.max_by(F.struct("column_name", "total"), F.struct("total", (-F.col("position")).alias("p")))
        .alias("top")
    ).select(F.col("top.column_name").alias("top_entity"), F.col("top.total").alias("total"))


def entity_leaderboard(totals: DataFrame) -> DataFrame:
    """Entities by total, descending, ties in list order, with display labels."""
    order = Window.orderBy(F.desc("total"), F.asc("position"))
    return totals.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.initcap(F.replace(F.regexp_replace("column_name", "^mentions_", ""), F.lit("_"), F.lit(" "))).alias("label"),
        "column_name",
        "total",
    )


def analytics_summary(daily: DataFrame, entities: list[str] = TRACKED_ENTITIES) -> DataFrame:
    """Articles counted, date groups and the top entity, from the daily trends."""
    sums = daily.agg(
        F.coalesce(F.sum("total_articles"), F.lit(0)).cast("long").alias("total_articles"),
        F.count(F.lit(1)).alias("days_analyzed"),
        *[F.coalesce(F.sum(mention_column(e)), F.lit(0)).cast("long").alias(mention_column(e))
          for e in entities],
    )
    best = _top_of([(i + 1, mention_column(e), F.col(mention_column(e))) for i, e in enumerate(entities)])
    return sums.select("total_articles", "days_analyzed", best["name"].alias("top_entity"))


def entity_trend(
    requests: DataFrame,
    daily: DataFrame,
    entities: list[str] = TRACKED_ENTITIES,
    default_days: int = DEFAULT_TREND_DAYS,
) -> DataFrame:
    """Mention total of the requested entity over a look-back, and a direction.

    ``requests`` has ``request_id, entity, days, as_of``. The slug of the
    entity is matched as data against the tracked slugs. The look-back is
    inclusive and open-ended: dates on or after ``as_of - days`` count, later
    ones too. Direction is 1 above two mentions, -1 otherwise, 0 for an
    unknown entity (whose total is 0).

    Distinct (slug, bound) pairs are summed once against the long daily
    table; requests then pick their total with an equi-join, so the work does
    not multiply with the number of requests.
    """
    known_slugs = [slug(e) for e in entities]
    req = requests.select(
        "request_id",
        "entity",
        F.coalesce(F.col("days"), F.lit(default_days)).cast("int").alias("days"),
        slug_of(F.col("entity")).alias("slug"),
        "as_of",
    ).select(
        "*",
        F.coalesce(F.col("slug").isin(known_slugs), F.lit(False)).alias("known"),
        F.date_sub(F.col("as_of"), F.col("days")).alias("bound"),
    )
    long = daily_entity_mentions_long(daily, entities).filter(F.col("published_date").isNotNull())
    bounds = req.filter("known").select("slug", "bound").distinct()
    sums = (
        bounds.join(
            long.select("slug", "published_date", "mentions"),
            (bounds["slug"] == long["slug"]) & (long["published_date"] >= bounds["bound"]),
            "left",
        )
        .groupBy(bounds["slug"], bounds["bound"])
        .agg(F.coalesce(F.sum("mentions"), F.lit(0)).cast("long").alias("window_total"))
    )
    joined = req.join(sums, ["slug", "bound"], "left")
    total = F.when(F.col("known"), F.coalesce(F.col("window_total"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return joined.select(
        "request_id",
        "entity",
        "days",
        "known",
        total.alias("total"),
        F.when(~F.col("known"), F.lit(0))
        .when(total > RISING_ABOVE, F.lit(1))
        .otherwise(F.lit(-1))
        .cast("int")
        .alias("direction"),
    )


def daily_entity_cooccurrence(fact: DataFrame, entities: list[str] = TRACKED_ENTITIES) -> DataFrame:
    """Per publish date and pair of tracked entities (list order), titles mentioning both.

    Every pair appears for every date (0 included); NULL dates form one group.
    The pair flags are products of the per-title flags, summed in one
    map-side-combined aggregation, then unpivoted.
    """
    pairs = [(a, b) for i, a in enumerate(entities) for b in entities[i + 1 :]]
    flags = fact.select("published_date", *title_flags(entities))
    sums = flags.groupBy("published_date").agg(
        *[
            F.sum(F.col(mention_column(a)) * F.col(mention_column(b))).cast("long").alias(f"{slug(a)}__{slug(b)}")
            for a, b in pairs
        ]
    )
    return sums.select(
        "published_date",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("entity_a"),
                        F.lit(b).alias("entity_b"),
                        F.col(f"{slug(a)}__{slug(b)}").alias("articles"),
                    )
                    for a, b in pairs
                ]
            )
        ),
    )


def rolling_source_rows(fact: DataFrame) -> DataFrame:
    """Per article: the current row and up to six before it, per source in date order.

    The count equals ``least(position, 7)``, so only the first six rows of each
    source need their position. Those are found with a ``row_number`` filter
    that Spark turns into a group limit applied before the shuffle, which keeps
    a source that holds a large share of the rows from being sorted in one
    task; every other row gets 7.
    """
    order = Window.partitionBy("source").orderBy(
        F.asc_nulls_first("published_date"), F.asc_nulls_first("url"), F.asc("id")
    )
    head = (
        fact.select("id", "source", "published_date", "url")
        .withColumn("position", F.row_number().over(order))
        .filter(F.col("position") < ROLLING_ROWS)
        .select("id", "position")
    )
    return fact.select("id", "source", "published_date", "url").join(head, "id", "left").select(
        "id",
        "source",
        "published_date",
        "url",
        F.coalesce(F.col("position"), F.lit(ROLLING_ROWS)).cast("long").alias("rolling_7d_count"),
    )


def rolling_source_days(fact: DataFrame) -> DataFrame:
    """Per source and publish date: that day's count and the seven-calendar-day sum."""
    daily = (
        fact.filter(F.col("published_date").isNotNull())
        .groupBy("source", "published_date")
        .agg(F.count(F.lit(1)).alias("day_count"))
    )
    frame = (
        Window.partitionBy("source")
        .orderBy(F.unix_date("published_date"))
        .rangeBetween(-(ROLLING_DAYS - 1), 0)
    )
    return daily.select(
        "source",
        "published_date",
        "day_count",
        F.sum("day_count").over(frame).cast("long").alias("rolling_7d_count"),
    )
