"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

from orderlens.llm import ranked_search
from orderlens.llm.ranked_search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_search(docs, items, top=20):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in _terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def _found(spark, docs, items):
    return sorted(tuple(r) for r in search(spark.createDataFrame(docs, "doc_id long, text string"),
                                           spark.createDataFrame(items, "item_id long, text string")).collect())


def test_same_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 3)
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x-y", "Über7"]
    text = lambda n: " ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(pick.choice([0, 1, 5, 40, 400]))) for i in range(400)] + [(1000 + i, "w3 w9, W9!") for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, "long " * 20_000 + "w50")]
    items = [(i, text(12)) for i in range(10)] + [(20, None), (21, "nowhere"), (22, "w9 w9 w50")]
    assert _found(spark, docs, items) == brute_search(docs, items)


def test_rows_without_ids_and_empty_tables(spark):
    docs, items = [(None, "a b"), (1, "a a"), (2, "b")], [(None, "a"), (5, "a"), (5, "b")]
    assert _found(spark, docs, items) == brute_search(docs[1:], [(5, "a b")])
    assert _found(spark, [], items) == [] and _found(spark, docs, []) == []
