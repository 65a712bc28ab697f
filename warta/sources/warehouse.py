"""The article warehouse and its daily trends table.

A warehouse is a stored snapshot of ``fact_articles`` (any Parquet table,
read-only) plus an append layer under the warehouse folder; readers see the
union of both. URL is the real key: an append skips every URL already stored
(NULL matching NULL), so the first stored copy of a URL wins and re-appending a
batch adds nothing.

Which URLs are stored is kept in a table of its own, in ``URL_BUCKETS`` buckets
by a hash, so an append reads the buckets of its own URLs and not the warehouse.
The table names the parts of the warehouse that it covers; an append first adds
those that it lacks, such as the snapshot or what a run wrote before it died.

The daily trends lie in the same folder. A full refresh replaces them; a merge
recounts only the dates that an append touched and adds new versions of those,
and readers take each date's latest version. Rejects are kept by batch, so
ingesting a batch again replaces its rejects.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warta.operators import ingest, trends
from warta.schemas import ARTICLE_FIELDS, DAILY_TRENDS, FACT_ARTICLE, FACT_FIELDS, LANDED_RAW_ARTICLE
from warta.sources.stored import StoredTable

TREND_FIELDS = [f.name for f in DAILY_TRENDS.fields]
MONTH = "published_month"
URL_BUCKETS = 16
SNAPSHOT = "snapshot"


def publish_month(date_col: str = "published_date") -> F.Column:
    """Partition value of a publish date: ``yyyy-MM``, NULL for a NULL date."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def url_bucket() -> F.Column:
    return F.pmod(F.xxhash64("url"), F.lit(URL_BUCKETS)).cast("int").alias("bucket")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the cluster's file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_versions(df: DataFrame, key: str, version: str = "version") -> DataFrame:
    """Rows of the newest ``version`` within each ``key`` (NULL keys form one group).

    The keys are few, and one may have nearly all rows: these stay where they are.
    """
    newest = F.broadcast(df.groupBy(key).agg(F.max(version).alias("newest")))
    return df.join(
        newest, df[key].eqNullSafe(newest[key]) & (df[version] == newest["newest"]), "left_semi"
    )


def batch_key(raw: DataFrame) -> str:
    """A name for a batch that depends on its rows alone, not on their order."""
    total = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    return "-".join(str(v) for v in raw.agg(F.count("*"), F.coalesce(total, F.lit(0))).first())


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, or an empty frame of the schema when the path does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _in_months(months: list[str | None]) -> F.Column:
    """Publish dates inside the given ``yyyy-MM`` months (NULL for the NULL date), as
    date ranges that Parquet scans can push down."""
    cond = F.lit(False)
    for m in months:
        if m is None:
            cond = cond | F.col("published_date").isNull()
            continue
        start = F.to_date(F.lit(m + "-01"))
        cond = cond | ((F.col("published_date") >= start) & (F.col("published_date") < F.add_months(start, 1)))
    return cond


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = snapshot
        fields = [*FACT_ARTICLE.fields, T.StructField(MONTH, T.StringType())]
        self.articles = StoredTable(spark, f"{self.root}/fact_articles", T.StructType(fields), [MONTH])
        self.urls = StoredTable(spark, f"{self.root}/stored_urls", "url string, bucket int", ["bucket"])
        fields = [*DAILY_TRENDS.fields, T.StructField("version", T.StringType())]
        self.trends = StoredTable(spark, f"{self.root}/daily_trends", T.StructType(fields))

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/ingest_rejects"

    def appended(self) -> DataFrame:
        return self.articles.read().select(*FACT_FIELDS)

    def fact(self) -> DataFrame:
        """Every stored article: the snapshot rows and the appended rows."""
        layers = [self.appended()]
        if self.snapshot:
            layers.insert(0, self.spark.read.parquet(self.snapshot).select(*FACT_FIELDS))
        out = layers[0]
        for layer in layers[1:]:
            out = out.unionByName(layer)
        return out

    def _cover_urls(self) -> None:
        """Add the URLs of all parts of the warehouse that the table of URLs doesn't cover yet."""
        parts = [*([SNAPSHOT] if self.snapshot else []), *self.articles.state().parts]
        covered = set(self.urls.state().about.get("covers", []))
        missing = [part for part in parts if part not in covered]
        if missing:
            rows = self.articles.read([part for part in missing if part != SNAPSHOT]).select("url")
            if SNAPSHOT in missing:
                rows = rows.unionByName(self.spark.read.parquet(self.snapshot).select("url"))
            self.urls.append(rows.distinct().withColumn("bucket", url_bucket()).repartition("bucket"), covers=parts)

    def stored_urls(self, cleaned: DataFrame) -> DataFrame:
        """The stored URLs of the buckets that the URLs of some rows fall in."""
        self._cover_urls()
        buckets = [r[0] for r in cleaned.select(url_bucket()).distinct().collect()]  # URL_BUCKETS at most
        return self.urls.read().where(F.col("bucket").isin(buckets)).select("url")

    def new_rows(self, cleaned: DataFrame) -> DataFrame:
        """Cleaned rows whose URL is not stored yet; a NULL URL counts as stored once any is."""
        stored = self.stored_urls(cleaned).withColumnRenamed("url", "stored_url")
        return cleaned.join(stored, F.col("url").eqNullSafe(F.col("stored_url")), "left_anti")

    def append_articles(self, cleaned: DataFrame, created_at: dt.datetime | None = None) -> DataFrame:
        """Append the cleaned rows whose URL is new; returns the appended article rows as written.

        The batch is persisted while it is compared and written, since the plan reads it twice.
        """
        created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        batch = cleaned.select(*ARTICLE_FIELDS).persist()
        try:
            rows = ingest.to_fact_articles(self.new_rows(batch), created_at).withColumn(MONTH, publish_month())
            # A batch is nearly all one month: rebalancing gathers small months and splits large ones.
            return self.articles.append(rows.hint("rebalance", F.col(MONTH))).select(*ARTICLE_FIELDS)
        finally:
            batch.unpersist()

    def write_rejects(self, rejects: DataFrame, batch: str) -> None:
        """Keep the rejects of a batch, in place of those that an earlier run of it left."""
        rejects.write.parquet(f"{self.rejects_path}/batch={batch}/attempt={new_version()}")

    def rejects(self) -> DataFrame:
        fields = [*LANDED_RAW_ARTICLE.fields, T.StructField("reason", T.StringType())]
        runs = [T.StructField(n, T.StringType()) for n in ("batch", "attempt")]
        stored = read_or_empty(self.spark, self.rejects_path, T.StructType([*fields, *runs]))
        return latest_versions(stored, "batch", "attempt").select(*[f.name for f in fields])

    def daily_trends(self) -> DataFrame:
        return latest_versions(self.trends.read(), "published_date").select(*TREND_FIELDS)

    @staticmethod
    def _versioned(daily: DataFrame) -> DataFrame:
        return daily.withColumn("version", F.lit(new_version())).coalesce(1)  # a row for each date

    def overwrite_daily_trends(self) -> DataFrame:
        """Replace the daily trends with a fresh aggregate of the whole warehouse; returns it read back."""
        return self.trends.replace(self._versioned(trends.daily_entity_trends(self.fact()))).select(*TREND_FIELDS)

    def merge_daily_trends(self, appended: DataFrame) -> DataFrame:
        """Recount only the dates the given rows touch (NULL included); keep all other days.

        Pass the appended rows, or every row a batch tried to append: dates of
        rows that turned out to be stored already are recounted too, which
        heals a table left stale by a crash between the two writes.
        """
        months = [r[0] for r in appended.select(publish_month().alias("m")).distinct().collect()]
        dates = appended.select(F.col("published_date").alias("touched")).distinct()
        in_months = self.fact().filter(_in_months(months))  # lets the scan skip the other months
        in_touched = in_months.join(dates, F.col("published_date").eqNullSafe(F.col("touched")), "left_semi")
        self.trends.append(self._versioned(trends.daily_entity_trends(in_touched)))
        return self.daily_trends()

    def compact(self) -> None:
        """Rewrite the append layer, the URLs and the trends into few files; later appends go on from there.

        Readers that started before keep what they read. The snapshot stays as it is.
        """
        self._cover_urls()
        if self.articles.compact():
            self.urls.replace(self.urls.read().distinct().repartition("bucket"), covers=[SNAPSHOT, *self.articles.state().parts])
        latest = latest_versions(self.trends.read(), "published_date")
        self.trends.compact(latest)
