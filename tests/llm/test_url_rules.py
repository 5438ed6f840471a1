"""Mined url rules: equal to trying every token set on small made-up urls, and bounded for urls that share many tokens."""

from __future__ import annotations

import random
from itertools import combinations

from acctflow.llm import url_rules


def test_rules_equal_trying_every_token_set(spark):
    rng = random.Random(8)
    # "y" and "z" occur in the same urls only; those with "sure" are all unwanted.
    urls = []
    for _ in range(300):
        has = {t for t in "abcd" if rng.random() < 0.5} | ({"y", "z"} if rng.random() < 0.3 else set())
        unwanted = rng.random() < (0.95 if {"a", "b"} <= has else 0.8 if "y" in has else 0.1)
        urls.append((sorted(has | ({"sure"} if unwanted and rng.random() < 0.3 else set())), unwanted))
    share = sum(u for _, u in urls) / len(urls)
    good = {}
    for size in range(1, 7):
        for rule in combinations(["a", "b", "c", "d", "sure", "y"], size):
            fits = [u for has, u in urls if set(rule) <= set(has)]
            if sum(fits) >= 20 and sum(fits) / len(fits) >= max(0.7, 1.5 * share):
                good[rule] = sum(fits) / len(fits)
    expected = {tuple(sorted(r + (("z",) if "y" in r else ()))): c for r, c in good.items()
                if not any(set(o) < set(r) and good[o] >= c for o in good)}
    rules = url_rules.mine(spark.createDataFrame(urls + [(["a"], None)], "tokens array<string>, unwanted boolean"))
    got = {tuple(r.rule_tokens): r.confidence for r in rules.collect()}
    assert got.keys() == expected.keys() and len(got) > 2
    assert all(abs(got[r] - expected[r]) < 1e-9 for r in got)

    asked = [(k, sorted({t for t in ["a", "b", "c", "d", "sure", "y", "z"] if rng.random() < 0.5})) for k in range(100)]
    found = url_rules.match(spark.createDataFrame(asked, "k int, words array<string>"), rules, "words")
    best = {tuple(w): max((c for r, c in got.items() if set(r) <= set(w)), default=None) for _, w in asked}
    assert {tuple(r.words): r.confidence for r in found.collect()} == {w: c for w, c in best.items() if c is not None}


def test_many_shared_tokens_stay_one_rule(spark):
    shared = [f"t{k:02}" for k in range(40)]
    urls = [(shared, k < 27) for k in range(30)] + [(["other"], False)] * 70
    rules = url_rules.mine(spark.createDataFrame(urls, "tokens array<string>, unwanted boolean")).collect()
    assert [(r.rule_tokens, r.confidence) for r in rules] == [(shared, 0.9)]


def test_listed_verdicts_carry_over_to_similar_urls(spark):
    """A column named like one of the operator's own keeps its values."""
    urls = [f"http://h{k}.net/win/{k}" for k in range(30)] + [f"http://h{k}.org/news/{k}" for k in range(30)] + ["http://x.com/win/1", "http://x.com/news/1", None]
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)], "page_id long, url string, confidence string, _labelled_id string")
    rows = url_rules.judge_urls(pages, {"net/": "block", "org/": "allow"}).orderBy("page_id").collect()
    assert [r.judged.verdict for r in rows] == ["block"] * 30 + ["allow"] * 30 + ["block", "allow", "allow"]
    assert {(r.confidence, r._labelled_id) for r in rows} == {("x", "y")}
