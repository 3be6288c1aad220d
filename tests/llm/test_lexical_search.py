from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from candela.llm.lexical_search import search, sharing_plan


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, queries, top):
    counts = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 50 + (50 * sum(c.values()) * n_docs) // length
            score = 0
            for t in set(terms(text)):
                df = sum(t in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("plan_terms", [50_000, 30])
def test_ranks_equal_those_of_a_plain_search(spark, make_docs, plan_terms):
    rng = random.Random(3)
    text = lambda n: " ".join(f"W{min(rng.randrange(1, 60), rng.randrange(1, 60))}{rng.choice(['', '.', '-é'])}" for _ in range(n))
    docs = [(i, text(rng.randrange(0, 60))) for i in range(300)] + [(300 + i, "w1 w2 w3") for i in range(20)] + [(400, None), (401, "...")]
    queries = [(i, text(12)) for i in range(25)] + [(25, "w1 w2"), (26, None), (27, "unheard"), (28, "")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = search(make_docs([(i, t, "en", "a") for i, t in docs]).repartition(5), items, 10, plan_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(docs, queries, 10)


def test_shared_terms_are_summed_once():
    rng = np.random.default_rng(4)
    common = rng.integers(0, 2**63, 12, dtype=np.uint64)
    queries = [np.concatenate([common, rng.integers(0, 2**63, 3, dtype=np.uint64)]) for _ in range(40)]
    plan = sharing_plan(queries)
    values = dict(zip(plan.terms.tolist(), range(1, len(plan.terms) + 1)))
    sums = list(values.values())
    for left, right in plan.levels:
        sums += [sums[a] + sums[b] for a, b in zip(left, right)]
    assert [sum(sums[i] for i in query) for query in plan.sums] == [sum(values[t] for t in query.tolist()) for query in queries]
    additions = sum(level.shape[1] for level in plan.levels) + sum(len(query) - 1 for query in plan.sums)
    assert additions < 40 * 14 / 3


def test_odd_rows(spark, odd_docs, make_docs):
    items = spark.createDataFrame([(1, "one DÉJÀ two"), (1, "one"), (None, "vu"), (2, None)], "item_id long, text string")
    rows = search(odd_docs, items).collect()
    assert [(r.doc_id, r.rank) for r in rows if r.item_id is None] == [(5, 1)]
    assert sorted(r.rank for r in rows if r.item_id == 1) == [1, 1, 2, 2, 3, 3]  # each row's ranks are its own; É and À stay as they are
    assert search(make_docs([]), items).collect() == []
    assert search(odd_docs, items.limit(0)).collect() == []
