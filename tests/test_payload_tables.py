"""Feed parsers and rejects over the given payload tables, against brute-force Python versions."""

import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from warta.plans import jobs


def _rss_brute_force(tables):
    out = []
    for r in pq.read_table(os.path.join(tables, "rss_payloads.parquet")).to_pylist():
        try:
            root = ET.fromstring(r["body"] or "")
        except ET.ParseError:
            continue
        if root.tag != "rss":
            continue
        for pos, item in enumerate(root.findall("./channel/item")[:50], start=1):
            def text(tag):
                e = item.find(tag)
                return "" if e is None or e.text is None else e.text
            out.append((r["payload_id"], pos, r["source"], text("title"), text("link"), text("description"),
                        text("pubDate"), "id"))
    return sorted(out, key=repr)


def _news_brute_force(tables):
    out = []
    for r in pq.read_table(os.path.join(tables, "gdelt_payloads.parquet")).to_pylist():
        try:
            doc = json.loads(r["body"] or "")
        except ValueError:
            continue
        entries = doc.get("articles") if isinstance(doc, dict) else None
        if not isinstance(entries, list):
            continue
        for pos, a in enumerate(entries, start=1):
            if not a.get("title"):
                continue
            out.append((r["response_id"], pos, a.get("domain", "gdelt"),
                        a["title"], a.get("url") or "", "", a.get("seendate") or "", "id"))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rss_parse_matches_python_xml(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in jobs.parse_rss_feeds(spark, tables).collect()), key=repr)
    assert got == _rss_brute_force(tables)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_news_search_parse_matches_python_json(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in jobs.parse_gdelt_responses(spark, tables).collect()), key=repr)
    assert got == _news_brute_force(tables)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejects_and_kept_rows_partition_the_batch(spark, request, folder):
    tables = request.getfixturevalue(folder)
    stats = jobs.ingestion_stats(spark, tables).first()
    rejects = {r.reason: r["count"] for r in jobs.ingest_rejects(spark, tables).groupBy("reason").count().collect()}
    kept = jobs.ingest_articles(spark, tables).count()
    assert rejects.get("duplicate_url", 0) == stats.url_duplicates
    assert rejects.get("low_quality", 0) == stats.low_quality
    assert kept + sum(rejects.values()) == stats.initial_count
    assert kept == stats.final_count
