"""Searches and phrases compared with a plain count over small made-up posts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cohortkit.plans.post_search import PostIndex, phrases

# Made-up bodies: tags part words, and a lone < is no tag.
BODIES = ["<p>Chain rule</p>", "chain<b>rule</b>  rule", "The CHAIN-rule, the rule.", "a < b", "Été 2x été", "", "chain", "chain", None]


def _words(body: str) -> list[str]:
    return re.findall(r"[^\W_]+", re.sub("<[^>]*>", "\n", body).lower())


def test_posts_are_ranked_by_relevance(spark, scratch):
    random.seed(2)
    bodies = BODIES + [" ".join(random.choices(["chain", "rule", "x", "y", "z"], [1, 1, 9, 9, 9], k=random.randrange(40))) for _ in range(60)]
    index = PostIndex.at(spark, scratch)
    index.build(spark.createDataFrame(list(enumerate(bodies)), "post_id long, body string"))
    posts = {i: _words(b) for i, b in enumerate(bodies) if b is not None}
    mean = sum(map(len, posts.values())) / len(posts)

    def search(*words: str, most: int) -> list[tuple]:
        scores: Counter = Counter()
        for word in words:
            having = [i for i, w in posts.items() if word in w]
            for i in having:
                f = posts[i].count(word)
                scores[i] += math.log(1 + (len(posts) - len(having) + 0.5) / (len(having) + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(posts[i]) / mean))
        best = sorted(((-round(s, 6), i) for i, s in scores.items()))[:most]
        return [(rank, i, -s) for rank, (s, i) in enumerate(best, 1)]

    for words, most in ((("chain", "rule"), 100), (("chain",), 5), (("2x", "été"), 9), (("nowhere",), 9)):
        assert sorted(map(tuple, PostIndex.at(spark, scratch).search(words, most).collect())) == search(*words, most=most)


def test_phrases_meet_more_often_than_by_chance(spark):
    posts = spark.createDataFrame([(i, b) for i, b in enumerate([*BODIES, "rule  rule rule", "chain rule\trule"])], "post_id long, body string")
    got = {(r.first_word, r.second_word): (r.n, r.times_expected) for r in phrases(posts, 2).collect()}
    # Eight pairs in all: two each begin with "chain" and with "rule", and five end in "rule".
    every = {(r.first_word, r.second_word): r.n for r in phrases(posts, 1).collect()}
    assert every == {("chain", "rule"): 2, ("rule", "rule"): 2, ("the", "chain"): 1, ("the", "rule"): 1, ("été", "2x"): 1, ("2x", "été"): 1}
    assert got == {("chain", "rule"): (2, pytest.approx(2 * 8 / (2 * 5))), ("rule", "rule"): (2, pytest.approx(2 * 8 / (2 * 5)))}
