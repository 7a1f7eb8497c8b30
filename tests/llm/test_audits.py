"""Source divergence, hard negatives and address rules against plain loops over small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorium.llm import hard_negatives, source_divergence, url_filters
from tests.llm.conftest import CLASHING, prose

OTHERS = [f"'x' AS {c}" for c in CLASHING]


def same(found, expected) -> None:
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, expected), key=str)


# Source divergence


def expected_divergence(rows, min_docs, top) -> list[tuple]:
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        own = {s: c for (g, s), c in groups.items() if g == lang}
        whole = sum(own.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        for source, counts in own.items():
            p, q = shares(counts), shares(whole)
            pairs = [(-sum(abs(p[t] - r[t]) for t in kept), o.encode(), o) for o, r in ((o, shares(c)) for o, c in own.items() if o != source)]
            terms = [(q[t] - p[t], t.encode(), t) for t in kept if counts[t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(items, 1)]
    return found


@pytest.mark.parametrize("most_terms", [4, 4096])
def test_divergence_of_each_pair_and_term(spark, monkeypatch, most_terms):
    monkeypatch.setattr(source_divergence, "MOST_TERMS", most_terms)  # several blocks a language
    rng = random.Random(1)
    rows = []
    for i in range(300):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "É", None])
        words = prose(i, rng.randint(0, 30)) + rng.choice(["", " ÉTÉ été It's", " x1y_Z", " only" * 9])
        rows.append((lang, source, words))
    rows += [("en", "a", None), ("en", "no terms", "1 2 3"), ("fr", "few", "un deux"), ("fr", "other", None), ("it", "alone", ""), ("en", "a", prose(7, 200_000))]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", *OTHERS)
    found = source_divergence.source_divergence(docs, min_docs=8, top_terms=12).collect()
    same(found, expected_divergence(rows, 8, 12))
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    for count, total in [(5, 5), (10**15, 9 * 10**15 - 1), (7, 9 * 10**15), (12345678901234, 98765432109876)]:
        assert source_divergence.shares(np.array([count]), total)[0] == 1 + 10**9 * count // total


# Hard negatives


@pytest.mark.parametrize("low, high, size", [(-150, 150, 64), (0, 0, 4), (-5, 0, 7), (3, 3, 2), (-(10**8), 10**8, 9), (-(2**40), 2**10, 3)])
def test_packed_products_are_exact(low, high, size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(low, high + 1, (n, size)) for n in (7, 11))
    assert (hard_negatives.inner_products(a, b) == a.astype(object) @ b.astype(object).T).all()


def expected_negatives(rows, count=5) -> list[tuple]:
    known = {i: (label, v) for i, label, v in rows if None not in (i, label, v) and None not in v}
    found = []
    for anchor, (label, vector) in known.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in known.items())
        for positive, p in [(i, -s) for s, i in scores if known[i][0] == label and i != anchor][:count]:
            fits = [(i, -s) for s, i in scores if known[i][0] != label and 80 * p <= -100 * s <= 100 * p][:count]
            found += [(anchor, positive, nth, i, p, s) for nth, (i, s) in enumerate(fits, 1)]
    return found


@pytest.mark.parametrize("block", [16, 8192])
def test_negatives_of_each_anchor_and_positive(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 3), [rng.randint(-3, 9) for _ in range(6)]) for i in range(200)]
    rows += [(200 + i, i % 4, [2, 2, 2, 2, 2, 2]) for i in range(60)]  # equal vectors, so ties
    rows += [(300, None, [1] * 6), (310, 1, None), (320, 1, [1, None, 1, 1, 1, 1]), (330, 1, []), (340, 2, [9, 9]), (None, 1, [9] * 6), (350, 77, [5] * 6)]
    table = spark.createDataFrame([*rows, rows[0], rows[10]], "id long, label long, vector array<long>").selectExpr("*", "'x' AS score", "'x' AS block", "'x' AS anchor")
    found = hard_negatives.hard_negatives(table, F.col("id") % 10 == 0).collect()
    same(found, expected_negatives(rows))
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


# Address rules; all addresses are made up for the test.

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("example.org", "/fr", "block")]


def test_rules_fit_hosts_paths_and_aliases(spark):
    canonical = '<html><LINK href="{}" rel=canonical>'
    pages = [
        (1, "http://a.net/x", None, "a.net", "/x", "net/", "block"),
        (2, "http://www.Example.NET/en/1?x=/de/", "", "www.example.net", "/en/1", "example.net/en/", "allow"),
        (3, "http://a.net", None, "a.net", "", None, "allow"),  # the path must start with a slash
        (4, None, None, "", "", None, "allow"),
        (5, "no address", canonical.format("http://a.net/x"), "", "", None, "allow"),
        (6, "http://subnet/a", None, "subnet", "/a", None, "allow"),
        (7, "https://x.example.org/fr/1#top", None, "x.example.org", "/fr/1", "example.org/fr", "block"),
        # Aliases of blocked pages, through one another, a relative link and a refresh tag.
        (10, "http://one.com/a#part", canonical.format("http://two.com/b?c"), "one.com", "/a", None, "block"),
        (11, "http://TWO.com/b?c#d", canonical.format("//a.net/x"), "two.com", "/b", None, "block"),
        (12, "http://three.com/a/b", "<meta content='0; URL=../c' http-equiv=Refresh>", "three.com", "/a/b", None, "block"),
        (13, "http://three.com/c", None, "three.com", "/c", None, "block"),
        # One allowed alias is enough, but a page's own rule comes first.
        (14, "http://four.com/a", None, "four.com", "/a", None, "allow"),
        (15, "http://z.net/b", canonical.format("http://four.com/a"), "z.net", "/b", "net/", "block"),
        (15, "http://four.com/a", "<link rel=stylesheet href='http://a.net/x'>", "four.com", "/a", None, "allow"),
        (16, "http://five.com/", canonical.format("http://[odd/"), "five.com", "/", None, "allow"),
        (17, "http://six.com/a", "x" * 300_000 + canonical.format("/b"), "six.com", "/a", None, "block"),
    ]
    redirects = [("http://three.com/c", "http://a.net/x"), ("http://four.com/a", "http://m.org/fr/"), (None, "http://a.net/x"), ("http://five.com/", None), ("http://six.com/b", "http://example.com/de/")]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    moved = spark.createDataFrame(redirects, "url string, target string")
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string").selectExpr("*", *OTHERS, "'x' AS path", "'x' AS rule")
    same(url_filters.judge_pages(table, rules, moved).collect(), [(p[0], *p[3:]) for p in pages])
    assert url_filters.judge_pages(table.limit(0), rules, moved).count() == 0
    alone = url_filters.judge_pages(table, rules.limit(0), moved.limit(0))
    assert {r["verdict"] for r in alone.collect()} == {"allow"}
