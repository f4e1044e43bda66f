"""URL verdicts against SQL and a direct reading of the rules."""

from __future__ import annotations

import random

from millrace.llm import url_filter
from millrace.llm.url_filter import judge_urls
from tests.compare import assert_same_rows
from tests.conftest import duck_views

RULES = "host string, path string, verdict string"


def test_given_pages_and_odd_pages_equal_the_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(url_filter.judged_pages(spark, folder), duck_views(folder), url_filter.JUDGED_PAGES_SQL)


def _direct(host: str, path: str, rules: list[tuple]) -> tuple:
    fitting = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (max(fitting)[3], max(fitting)[2]) if fitting else (None, "allow")


def test_random_urls_equal_a_direct_search(spark):
    chance = random.Random(3)
    hosts = ["a", "b.a", "c.b.a", "ba", "", "a.", ".a", "b..a"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy/", "x", "//", "/x//y/z"]
    rules = list({(chance.choice(hosts), chance.choice(paths), chance.choice(["allow", "block"])) for _ in range(25)})
    pages = [(n, f"http://{host}{path}{tail}") for n, (host, path, tail) in enumerate(
        (h, p, t) for h in hosts for p in paths if not p or p[0] == "/" for t in ("", "?q=/x/", "#/x"))]
    judged = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(rules, RULES)).collect()
    assert len(judged) == len(pages)
    for row in judged:
        assert (row.rule, row.verdict) == _direct(row.host, row.path, rules), row


def test_odd_rows(spark):
    rows = [
        (1, None, "mine", "old"), (2, "no scheme /a", "mine", "old"), (3, "HTTP://WWW.A.org:80/Ä\n/b?x", None, None),
        (3, "HTTP://WWW.A.org:80/Ä\n/b?x", None, None), (None, "x://org", None, None), (5, "x://a.org/" + "y/" * 50_000, None, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, site string, verdict string")
    rules = spark.createDataFrame([("ORG", "/", "block"), ("org:80", "/Ä\n", "block"), (None, "/", "block"), ("org", None, "block")], RULES)
    judged = sorted(((row.page_id or 0, row.site, row.host, row.rule, row.verdict) for row in judge_urls(pages, rules).collect()), key=str)
    assert judged == sorted([
        (1, "mine", "", None, "allow"), (2, "mine", "", None, "allow"), (3, None, "www.a.org:80", "org:80/Ä\n", "block"),
        (3, None, "www.a.org:80", "org:80/Ä\n", "block"), (0, None, "org", None, "allow"), (5, None, "a.org", "org/", "block"),
    ], key=str)
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert judge_urls(pages, rules.where("false"), unlisted="block").where("verdict = 'block' AND rule IS NULL").count() == len(rows)
