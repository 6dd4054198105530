"""URL verdicts against a plain reading of the rules, and the filters behind them."""

from __future__ import annotations

import re

from conftest import rows_of
from pyspark.sql import functions as F

from storefront.llm import url_filter

URLS = [
    None, "", "no scheme", "://", "http://", "http://com", "http://com/", "http://EXAMPLE.com/en/x?q#f", "https://www.example.com/en/",
    "https://a.www.example.com/en/1", "http://notexample.com/en/", "http://example.com/EN/", "http://example.com?/en/", "http://x.net/es/",
    "http://x.net/fr", "ftp://net/fr/#a", "http://x.org/y://z.net/es/", "http://.com./", "http://a\nb.com/\n", "x" * 20_000 + "://a.com/" + "y" * 20_000,
]


def plain(url):
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
    host = host.lower()
    fits = []
    for rule in url_filter.RULES:
        rule_host, rule_path = rule.key.split("/", 1)
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fits.append(rule)
    best = max(fits, key=lambda rule: len(rule.key), default=None)
    return host, path, best and best.key, best.verdict if best else "allow"


def test_verdicts(spark):
    rows = [*enumerate(URLS), (1, "http://com/"), (None, "http://com/")]
    pages = spark.createDataFrame([(k, url, 1, 2) for k, url in rows], "page_id long, url string, host long, keys long")
    assert rows_of(url_filter.judge_urls(pages)) == sorted(((k, *plain(url)) for k, url in rows), key=repr)
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_a_long_list_takes_several_cascades(spark):
    urls = [f"http://h{k}.net/a/{k}" for k in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = tuple(url_filter.Rule("block" if k % 3 else "allow", f"h{k}.net/" + "a/" * (k % 2)) for k in range(0, 600, 2)) + url_filter.RULES
    found = url_filter.judge_urls(pages, rules, most_keys=40).collect()
    assert {row.page_id: (row.rule, row.verdict) for row in found} == {
        k: (f"h{k}.net/", "block" if k % 3 else "allow") if k % 2 == 0 else (None, "allow") for k in range(300)}


def test_a_full_cascade(spark):
    listed = [f"k{k}" for k in range(url_filter.MOST_KEYS)]
    universe = spark.range(0, 2 * len(listed), 1).select(F.concat(F.lit("k"), "id").alias("key"))
    filters = url_filter.cascade(listed, universe, 2 * len(listed))
    assert universe.where(url_filter.is_listed(F.col("key"), filters)).count() == len(listed)


def test_cascade_is_exact_over_its_keys(spark):
    universe = spark.range(4000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = [f"k{k}" for k in range(0, 4000, 4)]
    filters = url_filter.cascade(listed, universe, 4000)
    assert len(filters) > 1
    assert {row.key for row in universe.where(url_filter.is_listed(F.col("key"), filters)).collect()} == set(listed)
