"""What the news turns to, what stands out, and what was known when.

All three reports reduce the articles to counts by day or week first; windows
then run over a calendar, whose length doesn't depend on the number of articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warta.lexicon import MENTION_COLUMNS, TRACKED_ENTITIES
from warta.operators.trends import daily_entity_mentions_long, daily_entity_trends

WORD = r"[\p{L}\p{M}\p{Nd}]+"
TOPICS_A_WEEK, WEEKS_BEFORE = 20, 4
DAYS_BEFORE, DAYS_AFTER, SPREADS = 28, 7, 3


def terms_of(title: Column) -> Column:
    """The different words and pairs of neighbouring words in a title, without those that name a tracked entity."""
    words = F.regexp_extract_all(F.lower(title), F.lit(WORD), F.lit(0))

    def terms(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(F.concat(words, F.array_compact(pairs)))

    tracked = "|".join(e.lower() for e in TRACKED_ENTITIES)
    found = F.flatten(F.transform(F.array(words), terms))
    return F.filter(found, lambda term: ~F.regexp_like(term, F.lit(tracked)))


def emerging_topics(fact: DataFrame, topics: int = TOPICS_A_WEEK) -> DataFrame:
    """Per week, the words and word pairs in titles that rise most against the four weeks before.

    ``usual`` is how many of the week's articles would have the term if its share were
    that of the weeks before; ``surge`` is the excess over it in about standard deviations.
    Weeks without any article in the four before have nothing to compare with and are left out.
    """
    dated = fact.where("published_date is not null")
    dated = dated.select(F.date_sub("published_date", F.weekday("published_date")).alias("week_start"), "title")
    before = Window.orderBy(F.unix_date("week_start")).rangeBetween(-7 * WEEKS_BEFORE, -1)
    weeks = dated.groupBy("week_start").agg(F.count("*").alias("in_week"))
    weeks = weeks.withColumn("in_weeks_before", F.sum("in_week").over(before.partitionBy(F.lit(0))))

    counts = dated.select("week_start", F.explode(terms_of(F.col("title"))).alias("term"))
    counts = counts.groupBy("week_start", "term").agg(F.count("*").alias("articles"))
    earlier = F.coalesce(F.sum("articles").over(before.partitionBy("term")), F.lit(0))
    rising = counts.withColumn("earlier", earlier).join(weeks.where("in_weeks_before > 0"), "week_start")
    rising = rising.withColumn("usual", F.expr("earlier / in_weeks_before * in_week"))
    rising = rising.withColumn("surge", F.expr("round((articles - usual) / sqrt(usual + 1), 9)"))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("surge"), "term"))
    return rising.withColumn("rank", place).where(F.col("rank") <= topics).select("week_start", "rank", "term", "articles", "usual", "surge")


def point_in_time_trends(fact: DataFrame) -> DataFrame:
    """The daily trends as they were known at the end of each day on which they changed.

    An article is known from the day it was loaded. Articles without a load time count
    only in a last row without ``known_date``.
    """
    loaded = fact.withColumn("known_date", F.to_date("created_at"))
    daily = daily_entity_trends(loaded, by=["published_date", "known_date"])
    so_far = Window.partitionBy("published_date").orderBy(F.asc_nulls_last("known_date"))
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ["total_articles", *MENTION_COLUMNS]
    return daily.select("published_date", "known_date", *[F.sum(c).over(so_far).alias(c) for c in counts])


def trend_or_anomaly(daily: DataFrame) -> DataFrame:
    """Per tracked entity and day, whether its mentions stand out from the four weeks before, and whether that lasts.

    ``daily`` is the daily trends table; days without articles count as days without
    mentions. A day stands out when its mentions differ from the mean by more than three
    standard deviations. It starts a trend if the mean of the week after keeps at least half
    of the difference; else it is an anomaly, or open while that week isn't over. These
    decisions compare whole numbers: every mean is multiplied by its number of days.
    """
    long = daily_entity_mentions_long(daily.where("published_date is not null")).select("published_date", "entity", "mentions")
    spans = long.groupBy("entity").agg(F.min("published_date").alias("first"), F.max("published_date").alias("last"))
    calendar = spans.select("entity", F.explode(F.sequence("first", "last")).alias("published_date"))
    days = calendar.join(long, ["entity", "published_date"], "left").fillna(0, ["mentions"])

    order = Window.partitionBy("entity").orderBy("published_date")
    before, after = order.rowsBetween(-DAYS_BEFORE, -1), order.rowsBetween(1, DAYS_AFTER)
    exact = F.col("mentions").cast("decimal(18)")
    days = days.select(
        "*",
        F.count("*").over(before).alias("days_before"),
        F.sum("mentions").over(before).cast("decimal(18)").alias("sum"),
        F.sum(exact * exact).over(before).cast("decimal(36)").alias("squares"),
        F.when(F.count("*").over(after) == DAYS_AFTER, F.sum("mentions").over(after)).alias("next"),
    ).where(F.col("days_before") == DAYS_BEFORE)

    difference = exact * DAYS_BEFORE - F.col("sum")
    variance = F.col("squares") * DAYS_BEFORE - F.col("sum") * F.col("sum")
    kept = F.col("next").cast("decimal(18)") * (2 * DAYS_BEFORE // DAYS_AFTER) - F.col("sum") - exact * DAYS_BEFORE
    kind = (
        F.when(difference * difference <= variance * SPREADS**2, "normal")
        .when(F.isnull("next"), "open")
        .when(F.when(difference > 0, kept >= 0).otherwise(kept <= 0), "trend")
        .otherwise("anomaly")
    )
    return days.select(
        "entity",
        "published_date",
        "mentions",
        (F.col("sum").cast("double") / DAYS_BEFORE).alias("usual"),
        (F.sqrt(variance.cast("double")) / DAYS_BEFORE).alias("spread"),
        (F.col("next") / DAYS_AFTER).alias("after"),
        kind.alias("kind"),
    )
