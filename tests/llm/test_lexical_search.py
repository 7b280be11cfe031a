"""Ranked search against a plain version, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kirana.llm.lexical_search import Items, best_documents, item_tiles


def plain_search(docs, items, k):
    terms = lambda text: Counter(re.findall("[a-z0-9é]+", (text or "").lower()))
    held = [(d, terms(t)) for d, t in docs if d is not None and terms(t)]
    total, holding = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        found = []
        for d, c in held:
            m = 75 + 25 * c.total() * len(held) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in terms(text).items() if c[t])
            found.append((-score, d))
        rows += [(item, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(f for f in found if f[0])[:k])]
    return sorted(rows)


@pytest.mark.parametrize("block", [200, 4 << 20])
def test_best_documents(spark, block):
    rnd = random.Random(5)
    words = ["Ka", "lé", "t9", "mo", "RU", "si", "99"]
    text = lambda n: " ".join(rnd.choices(words, k=n)) + "!"
    docs = [(k, text(rnd.choice((1, 3, 9, 40)))) for k in range(300)] + [(k + 1000, "same text") for k in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "_-_"), (2003, text(30_000)), (None, "same"), (3, "twice"), (3, "twice")]
    items = [(k, text(5)) for k in range(70)] + [(80, "same same ka"), (81, None), (82, ""), (83, "unseen"), (84, "twice")]
    found = best_documents(
        spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, n int, score int").repartition(5),
        spark.createDataFrame([(*i, 1) for i in items + items[:3]], "item_id long, text string, rank int"), 20, block)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(docs, items, 20)


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0


def test_sums_are_cut_where_they_would_lose_digits():
    items = Items.of(["a a a a a b", "b c"])
    (first, terms, parts), = item_tiles(items, np.array([1, 1, 1]), exact=3_000_000)
    assert first == 0 and len(terms) == 3 and len(parts) == 3
    assert all(part.sum(axis=1).max() <= 2 for part in parts)
    assert sorted(sum(parts)[0]) == [0, 1, 5]
