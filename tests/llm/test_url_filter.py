"""URL verdicts on made-up addresses."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from fleetflow.llm.url_filter import judge_urls, merge_branches

SCHEMA = "page_id long, url string, host string, verdict int, segments string"
BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def judged(spark, urls, **options):
    rows = [(i, url, "clash", 0, "clash") for i, url in enumerate(urls)]
    found = judge_urls(spark.createDataFrame(rows, SCHEMA).repartition(3), BLOCK, ALLOW, **options).collect()
    assert sorted(r.page_id for r in found) == list(range(len(urls)))
    return [row for row in sorted(found, key=lambda r: r.page_id)]


def by_hand(url: str | None) -> tuple[str, str, str | None]:
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    host, slash, path = rest[:end].partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [r for r in BLOCK + ALLOW if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules_equal_plain_python(spark):
    pick = Random(3)
    hosts = ["EXAMPLE.net", "a.example.net", "badexample.net", "net", "x.org", "ORG", "example.com", "m.example.com:80", "É.example.com", ""]
    tails = ["", "/", "/en/1", "/en", "/fr/x?q=/de/", "/de/2#a", "?u=http://b.net/en/", "/de/\n/x", "#/fr/"]
    urls = [pick.choice(["http", "https", ""]) + "://" + h + t for h in hosts for t in tails] + [None, "", "no scheme/net/", "http:/one.net/"]
    for url, row in zip(urls, judged(spark, urls)):
        assert (row.host, row.path, row.rule) == by_hand(url), url
        if row.rule:
            assert row.verdict == ("block" if row.rule in BLOCK else "allow")
    assert judged(spark, []) == []


def test_templates_are_judged_by_their_labels(spark):
    shop = [f"http://shop.test/{part}/{name}-{i}" for i in range(60) for part, name in (("news", "fire"), ("blog", "cat"), ("offers", "deal"))]
    seen = judged(spark, shop, good=F.when(F.col("page_id") % 2 == 0, ~F.col("url").contains("offers")))
    assert {r.template for r in seen} == {"/blog|news/cat-0|fire-0", "/offers/deal-0"}
    assert all(r.verdict == ("block" if "/offers/" in r.url else "allow") for r in seen)  # unlabelled pages too


def test_bad_words_reject_a_host_but_not_one_page_among_many(spark):
    urls = [f"http://free-casino.test/en/{i}" for i in range(5)]
    urls += [f"http://daily.test/{'abcdefghij'[i % 10] * (i // 10 + 1)}-story" for i in range(200)] + ["http://daily.test/casino-burns"]
    seen = judged(spark, urls)
    assert [r.verdict for r in seen] == ["block"] * 5 + ["allow"] * 201
    assert {r.template for r in seen[5:]} == {"/*"}


def test_branches_merge_unless_they_differ(spark):
    branch = lambda segment, good: {"segment": segment, "pages": 100, "labelled": 100, "good": good, "ends": 0, "numbers": 100}
    assert merge_branches([branch("b", 90), branch("x", 5), branch("a", 95)]) == [("x", "x"), ("b", "a|b"), ("a", "a|b")]
