"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

from labflow.llm import lexical
from labflow.llm.lexical import search, terms_of

DOCS, ITEMS = "doc_id bigint, text string", "item_id bigint, text string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(docs, items, k=10):
    counts = [(i, Counter(words(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + (75 * c.total() * n) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in words(text) if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(
            sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)]
    return sorted(found, key=str)


def found(spark, docs, items, **options):
    hits = search(spark.createDataFrame(docs, DOCS).selectExpr("*", "1 as row", "2 as score"),
                  spark.createDataFrame(items, ITEMS).selectExpr("*", "3 as number"), **options)
    assert hits.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, hits.collect()), key=str)


def corpus(n, seed):
    draw = random.Random(seed)
    pool = [f"Wort{int(draw.expovariate(0.05))}é" for _ in range(400)]
    docs = [(i, " ".join(draw.choices(pool, k=draw.randrange(1, 60)))) for i in range(n)]
    docs += [(n + i, docs[3][1]) for i in range(40)]  # copies tie
    docs += [(5, docs[5][1]), (None, docs[6][1]), (9001, None), (9002, ""), (9003, "?! ."),
             (9004, "wort1é " * 30_000 + "once"), (9005, "x" * 300_000)]
    items = [(i, " ".join(draw.choices(pool, k=12))) for i in range(15)]
    items += [(1, docs[3][1]), (None, docs[5][1]), (20, None), (21, ""), (22, "unknown"),
              (23, "once once WORT1é")]
    return docs, items


def test_same_as_scoring_all(spark):
    docs, items = corpus(500, 1)
    assert found(spark, docs, items) == plain(docs, items)
    assert found(spark, docs[:40], items, k=3) == plain(docs[:40], items, 3)


def test_blocks_of_queries(spark, monkeypatch):
    docs, items = corpus(150, 2)
    monkeypatch.setattr(lexical, "_BLOCK_QUERIES", 6)
    monkeypatch.setattr(lexical, "_PAIRS", 64)
    assert found(spark, docs, items) == plain(docs, items)


def test_empty_tables(spark):
    docs, items = corpus(20, 3)
    assert found(spark, [], items) == found(spark, docs, []) == []
    assert found(spark, [(1, None)], items) == found(spark, docs, [(1, "?"), (2, None)]) == []


def test_terms():
    for text in ["", None, "A-b c9’Z\x00é \xa0x", "İSTANBUL ÀB"]:
        assert [t.decode() for t in terms_of(text)] == words(text)
