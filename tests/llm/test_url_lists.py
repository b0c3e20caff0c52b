from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.llm.url_lists import judge_captures, url_patterns
from tests.llm.helpers import documents

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_patterns_of_a_url(spark):
    df = documents(spark, [("HTTP://me@A.b.Com:80/x//y?z=/q#f",), ("b.com",)], "url string")
    assert [r[0] for r in df.select(url_patterns(F.col("url"))).collect()] == [
        ["a.b.com", "b.com", "com", "a.b.com/x", "a.b.com/x/y"], ["b.com", "com"]
    ]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    # Made-up lists.
    entries = documents(
        spark,
        [
            ("hosts", "bad.example", DAY(10), "add"),
            ("hosts", "bad.example", DAY(100), "remove"),
            ("hosts", "bad.example", DAY(300), "add"),
            ("hosts", "bad.example", DAY(10), "add"),
            ("paths", "www.bad.example/ads", DAY(50), "add"),
            ("hosts", "odd.example", DAY(5), "add"),
            ("hosts", "odd.example", DAY(5), "remove"),
            (None, None, None, None),
        ],
        "list_name string, pattern string, listed_at timestamp, action string",
    )
    page = "http://www.bad.example/ads/1"
    asked = [(page, DAY(n)) for n in (9, 10, 99, 100, 299, 300, 700)] + [("http://odd.example", DAY(9)), (None, DAY(9)), (page, None), (page, DAY(9))]
    captures = documents(spark, [(*a, "mine") for a in asked], "url string, fetched_at timestamp, pattern string")
    got = sorted(((r.url or "", r.fetched_at), r.blocked, r.pattern, r.listed_at) for r in judge_captures(captures, entries).collect() if r.fetched_at)
    path, host = "www.bad.example/ads", "bad.example"
    assert [g[1:] for g in got if g[0][0] == page] == [
        (False, None, None), (False, None, None), (True, host, DAY(10)), (True, path, DAY(50)), (True, path, DAY(50)),
        (True, path, DAY(50)), (True, path, DAY(50)), (True, path, DAY(50)),
    ]
    assert len(got) == 10 and not any(g[1] for g in got if g[0][0] != page)
    assert judge_captures(captures.limit(0), entries).collect() == []
    assert judge_captures(captures, entries.limit(0)).filter("blocked").count() == 0


def test_the_case_of_a_path_counts_and_that_of_a_host_does_not(spark):
    # Made-up list.
    entries = documents(spark, [("paths", "X.example/Ads", DAY(1), "add"), ("hosts", "Y.Example", DAY(1), "add")], "list_name string, pattern string, listed_at timestamp, action string")
    urls = ["https://x.example/Ads/1", "https://X.EXAMPLE/Ads", "https://x.example/ads/1", "https://y.example/A"]
    judged = judge_captures(documents(spark, [(u, DAY(2)) for u in urls], "url string, fetched_at timestamp"), entries)
    assert {r.url: r.pattern for r in judged.collect()} == dict(zip(urls, ["x.example/Ads", "x.example/Ads", None, "y.example"]))


def test_lists_write_their_patterns_in_several_ways(spark):
    # Made-up list; the captures have a column that the join uses too.
    written = ["a.example/ads/", "b.example.", "https://c.example", "*.d.example", " e.example", ".f.example", "g.example:443/x", "||h.example"]
    entries = documents(spark, [("l", w, DAY(1), "add") for w in written], "list_name string, pattern string, listed_at timestamp, action string")
    urls = ["http://a.example/ads/1", "http://b.example/", "http://c.example/x", "http://www.d.example", "http://e.example", "http://f.example", "http://g.example/x/y", "http://h.example"]
    captures = documents(spark, [(u, DAY(2), "mine") for u in urls], "url string, fetched_at timestamp, entry string")
    got = judge_captures(captures, entries).collect()
    assert {r.url for r in got if not r.blocked} == {urls[-1]} and {r.entry for r in got} == {"mine"}
