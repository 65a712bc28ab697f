"""URL verdicts: the rules alone, then what aliases change."""

import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from warta.llm import url_filter

PAGES = "page_id long, url string, html string"
LINK = '<link href="{}" rel="canonical">'


def plain_rule(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [h + p for h, p, _ in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "https://COM/", "https://com", "http://EXAMPLE.com/en/a?b#c", "http://notexample.com/en/x",
        "https://www.example.com/en/", "https://a.www.example.com/en/q", "http://x.net/fr/", "http://x.net/en/?u=a://b/fr/",
        "http://x.org/a://net/fr/", "x://y.net?/es/", "http://İ.net/es/\nq", "http://x.net/es/" + "y" * 50_000,
    ]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls * 2)], PAGES).selectExpr("*", "1 host", "2 rule")
    found = url_filter.judge_pages(pages.repartition(3)).collect()
    decision = {h + p: d for h, p, d in url_filter.RULES}
    assert len(found) == 2 * len(urls)
    for r in found:
        host, path, rule = plain_rule((urls * 2)[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == decision.get(rule, "allow")


def test_aliases_share_decisions(spark):
    rows = [
        (1, "http://bad.net/fr/1", ""),
        (2, "http://a.org/1", LINK.format("http://b.org/1")),
        (3, "http://b.org/1/?utm_source=x", '<meta http-equiv="refresh" content="0;url=https://bad.net/fr/1#top">'),
        (4, "https://www.a.org/1#part", None),  # another spelling of page 2
        (5, "http://c.org/1", LINK.format("http://bad.net/fr/1")),
        (6, "http://good.com/x", LINK.format("http://d.org/1")),
        (7, "http://d.org/1", LINK.format("http://e.net/es/2")),
        (8, "http://e.net/es/2", ""),  # blocked by its own rule, though aliases are allowed
        (9, "http://a.org/2", LINK.format("/1")),
        (10, "http://f.org/1", ""),
    ]
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert {k for k, v in found.items() if v == "block"} == {1, 2, 3, 4, 5, 8, 9}


def test_targets_outside_the_table_carry_rules(spark):
    rows = [
        (1, "http://a.org/1", LINK.format("http://bad.net/fr/1")),
        (2, "http://a.org/2", LINK.format("http://good.com/1")),
        (3, "http://a.org/3", LINK.format("http://a.org/2") + '<meta http-equiv="refresh" content="0;url=//bad.net/es/2">'),
        (4, "http://example.com/x", LINK.format("/en/1")),  # blocked there, though the page has an allowing rule
        (5, "http://a.org/5", LINK.format("http://example.com/en/1")),  # shares its target with an allowed page
        (6, "http://a.org/6", LINK.format("http://bad.net/x/../fr/.")),
        (7, "http://a.org/7", LINK.format("mailto:someone")),
    ]
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "allow"}


def test_links_are_read_as_html_means_them(spark):
    written = ["?a=1&amp;b=2", "&#x2F;x&#47;y", "?a=&amp;lt;", "?q=&quot;&#39;&apos;", "?a&b;=&ampx"]
    found = spark.createDataFrame([(w,) for w in written], "link string").select(url_filter.unescape(F.col("link"))).collect()
    assert [r[0] for r in found] == ["?a=1&b=2", "/x/y", "?a=&lt;", "?q=\"''", "?a&b;=&ampx"]
    rows = [(1, "http://a.org/?a=1&b=2", LINK.format("http://bad.net/fr/1")), (2, "http://a.org/3", LINK.format("/?a=1&amp;b=2"))]
    assert {r["verdict"] for r in url_filter.judge_pages(spark.createDataFrame(rows, PAGES)).collect()} == {"block"}


def test_relative_targets(spark):
    base = "http://A.org/d/e/page.html?q=1#top"
    links = ["next.html", "./n", "../n?x=../y", "../../../n", "..", "?p=2", "#part", "/r", "//b.org/x", "https://c.org", "sub/"]
    found = spark.createDataFrame([(base, k) for k in links] + [("http://a.org", "n")], "page string, link string")
    found = [r[0] for r in found.select(url_filter.resolve(F.col("page"), F.col("link"))).collect()]
    assert found == [*(urljoin(base, k) for k in links), "http://a.org/n"]


def test_empty_table(spark):
    assert url_filter.judge_pages(spark.createDataFrame([], PAGES)).count() == 0
