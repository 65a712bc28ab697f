"""URL filters that follow redirects and canonical links.

A rule names a host and the start of a path; it fits that host and all its
subdomains, and of several rules that fit the longest decides, allowing before
blocking. Pages without a rule share the fate of their aliases: addresses that
differ only in scheme, ``www.``, fragment, trailing slash or tracking parameters,
and pages tied by a canonical link or a redirect. Connected components over those
links carry decisions to every alias. One allowed address allows all aliases that
have no rule of their own; else one blocked address blocks them; else they pass. The
target of a link counts as an address whether or not it is a page of the table.

A null url or one without ``://`` has an empty host and path, no rule and no alias.
Repeated rows and null page ids keep a row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warta.llm.components import connected_components
from warta.workspace import new_run_dir

#: host, start of the path, decision
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
SITE = r"(?s)^(.*?://[^/?#]*)"
#: Steps of a path that stay in a folder or leave it.
DOTS = r"/\.\.?(?:/|$)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only say where a visitor came from.
TRACKING = r"(?:^|&)(?:utm_[^=&]*|ref|fbclid|gclid)(?:=[^&]*)?(?=&|$)"
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

#: Punctuation of addresses and its names in HTML. The ampersand starts every name, so it comes last.
NAMED = {
    '"': "quot", "'": "apos", "<": "lt", ">": "gt", "/": "sol", ":": "colon",
    "?": "quest", "=": "equals", "#": "num", "%": "percnt", "+": "plus", "&": "amp",
}


def part(url: Column, k: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, k), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(part(url, 1), UPPER, LOWER)


def address(url: Column) -> Column:
    """What all plain spellings of one address have in common; null for none."""
    query = F.regexp_replace(F.regexp_replace(part(url, 3), TRACKING, ""), "^&", "")
    path = F.regexp_replace(part(url, 2), "/+$", "")
    whole = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host_of(url) != "", whole)


def unescape(link: Column) -> Column:
    """A link as HTML means it: punctuation in it may be written by name or number."""
    for c, name in NAMED.items():
        link = F.regexp_replace(link, f"&(?:{name}|#0*{ord(c)}|#[xX]0*(?i:{ord(c):x}));", c)
    return link


def resolve(page: Column, link: Column) -> Column:
    """The full address that a link on a page leads to."""
    site, path = F.regexp_extract(page, SITE, 1), part(page, 2)
    folder = F.concat(F.lit("/"), F.regexp_replace(path, "^/|[^/]*$", ""))
    full = (
        F.when(F.regexp_like(link, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(page, "(?s)^(.*?:)//", 1), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path, link))
        .when(link.startswith("#"), F.concat(F.regexp_replace(page, "(?s)#.*", ""), link))
        .otherwise(F.concat(site, folder, link))
    )
    return F.when(F.regexp_like(part(full, 2), F.lit(DOTS)), without_dots(full)).otherwise(full)


def without_dots(url: Column) -> Column:
    """A full address whose path has no ``.`` and ``..`` steps."""
    site, path = F.regexp_extract(url, SITE, 1), part(url, 2)
    rest = F.substr(url, F.length(site) + F.length(path) + 1)
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")

    def walk(done: Column, step: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(step == "..", up).when(step == ".", done).otherwise(F.array_append(done, step))

    walked = F.aggregate(F.slice(steps, F.lit(2), F.size(steps)), F.array().cast("array<string>"), walk)
    return F.concat(site, F.lit("/"), F.array_join(walked, "/"), rest)


def links(pages: DataFrame) -> DataFrame:
    """Addresses ``a`` and ``b`` tied by a canonical link or a redirect in ``pages`` (url, html), and the full ``target``."""
    found = pages.select("url", F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))).alias("to"))
    found = found.where("to <> ''").select("url", unescape(F.col("to")).alias("to"))
    found = found.select("url", resolve(F.col("url"), F.col("to")).alias("target"))
    found = found.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"), "target")
    return found.where("a is not null and b is not null")


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that may fit pages of each host in ``hosts``."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rule = F.struct(
        F.length(F.concat("of", "start")).alias("length"),
        (F.col("decision") == "allow").alias("allow"),
        F.concat("of", "start").alias("rule"),
        "start",
    )
    rules = rules.toDF("of", "start", "decision")
    fitting = hosts.select("host", F.explode(ends).alias("end")).join(rules, F.col("end") == F.col("of"))
    return fitting.groupBy("host").agg(F.collect_list(rule).alias("rules"))


def judge_pages(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """For each row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict."""
    if rules is None:
        rules = pages.sparkSession.createDataFrame(RULES, "host string, path string, decision string")
    folder = new_run_dir(pages.sparkSession, "page-links")
    links(pages).write.parquet(folder)
    tied = pages.sparkSession.read.parquet(folder)
    targets = tied.select(F.col("target").alias("url")).distinct().withColumn("is_page", F.lit(False))
    rows = pages.select("page_id", "url", F.lit(True).alias("is_page")).unionByName(targets, allowMissingColumns=True)
    url = F.col("url")
    rows = rows.select("page_id", "is_page", host_of(url).alias("host"), part(url, 2).alias("path"), address(url).alias("address"))
    known = host_rules(rows.select("host").where("host <> ''").distinct(), rules)
    rows = rows.join(known, "host", "left")
    best = F.expr("array_max(filter(rules, r -> startswith(path, r.start)))")
    rows = rows.select("page_id", "is_page", "host", "path", "address", best.alias("best"))
    said = rows.where("address is not null").groupBy("address").agg(
        F.coalesce(F.bool_or("best.allow"), F.lit(False)).alias("allowed"),
        F.coalesce(F.bool_or(~F.col("best.allow")), F.lit(False)).alias("blocked"),
    )
    roots = connected_components(tied.select("a", "b"))
    members = said.join(roots, said["address"] == roots["node"], "left")
    members = members.select("address", "allowed", "blocked", F.coalesce("root", "address").alias("root"))
    groups = members.groupBy("root").agg(F.bool_or("allowed").alias("any_allowed"), F.bool_or("blocked").alias("any_blocked"))
    refused = members.join(groups, "root").where("any_blocked and not any_allowed").select("address", F.lit(True).alias("refused"))
    allow = F.coalesce("best.allow", F.isnull("refused"))
    return rows.where("is_page").join(refused, "address", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict")
    )
