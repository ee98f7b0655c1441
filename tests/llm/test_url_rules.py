import re

import pytest

from tessera.llm import url_rules

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "", "/private"),
         ("block", "example.com", "/en/new"), ("allow", "example.com", "/en/news/"), ("allow", "net", "/a/b"), ("block", "net", "/a/b"),
         ("block", "net", ""), (None, "org", "/"), ("block", "org", None), ("allow", None, "/open/")]
URLS = ["http://example.com/en/1", "https://WWW.Example.COM/en/1?x=/en/", "http://a.www.example.com/en/", "http://notexample.com/en/1", "http://example.com",
        "http://example.com/EN/1", "http://example.com/en/newer", "http://example.com/en/news/1", "http://example.com/en/news", "http://x.net/a/bc", "http://x.net/a/c",
        "http://x.net", "http://de.org/open/1", "http://de/open/1", "http://de/private.html", "http://de/x", "http:///private", "http://example.com:80/en/1", "http://com./",
        "http://..com/", "mailto:someone", "", None, "http://example.com/en/1", "ftp://x://example.com/en/", "http://é.com/\n/en/#top", "http://com/" + "a/" * 5000]


def brute_force(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [(len(h or ""), len(p or ""), a, (h or "") + (p or "")) for a, h, p in RULES
               if a and (not h or host == h or host.endswith("." + h)) and path.startswith(p or "")]
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


@pytest.mark.parametrize("largest", [100, 0])
def test_longest_rule_decides(spark, largest):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "'x' host", "'y' verdict")
    rules = spark.createDataFrame(RULES, url_rules.RULES)
    got = url_rules.with_verdicts(pages, rules, largest=largest).select("page.page_id", "host", "path", "rule", "verdict").orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [brute_force(u) for u in URLS]


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], url_rules.RULES)
    assert url_rules.with_verdicts(pages, none, otherwise="block").first()["verdict"] == "block"
    assert url_rules.with_verdicts(pages.where("page_id > 1"), none).count() == 0


def test_crawl_rules(spark, tmp_path):
    urls = ["http://a.com/en/1", "http://m.example.com/en/1", "http://www.example.com/en/1", "http://a.net/es/1", "http://a.net/de/1", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {0: ("com/", "allow"), 1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: ("net/es/", "block"), 4: (None, "allow"), 5: (None, "allow")}
