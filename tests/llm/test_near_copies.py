from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from candela.llm.components import connected_components
from candela.llm.near_copies import _pairs_left_apart, drop_near_copies, near_copy_groups
from candela.llm.sketches import similarity_sketches


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows, size, similarity):
    sets = {i: shingles(text, size) for i, text, *_ in rows}
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        union = sets[a] | sets[b]
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(union):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("size, similarity", [(3, Fraction(85, 100)), (5, Fraction(4, 5))])
def test_groups_equal_those_of_all_pairs(make_docs, size, similarity):
    rng = random.Random(5)
    rows = []
    for family in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([2, 12, 80, 200]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy), "en", "a"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(make_docs(rows), size, similarity).collect()}
    assert got == brute_force(rows, size, similarity)


def test_large_bucket_of_copies(make_docs):
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(base[: i % 250] + [f"edit{i}"] + base[i % 250 + 1 :]), "en", "a") for i in range(200)]
    got = near_copy_groups(make_docs(rows), 3, Fraction(85, 100)).collect()
    assert {r.component_id for r in got} == {0}
    assert [r.doc_id for r in got if r.kept] == [0]


def test_links_in_a_large_family_of_less_similar_pages(make_docs):
    """Pages of one template agree in 105 of 125 words (0.84), and each of 40 pairs in 106 of 124 (0.855)."""
    template = " ".join(f"t{i}" for i in range(105))
    own = lambda page: [f"pair{page // 2}" if page < 80 else f"single{page}", *(f"own{page}x{i}" for i in range(9))]
    rows = [(page, " ".join([template, *own(page)]), "en", "a") for page in range(400)]
    got = {r.doc_id: r.component_id for r in near_copy_groups(make_docs(rows), 1, Fraction(85, 100)).collect()}
    assert got == {page: page - page % 2 if page < 80 else page for page in range(400)}


def test_pages_of_one_template_are_not_all_compared(spark):
    """100 families of 4 sets that share 360 of 400 shingles (0.82); two sets of the first family share 375 (0.88)."""
    numbers = iter(np.random.default_rng(3).integers(0, 2**62, 10**6).tolist())
    take = lambda n: [next(numbers) for _ in range(n)]
    sets = []
    for family in range(100):
        template, both = take(360), take(15)
        for page in range(4):
            own = both + take(25) if family == 0 and page < 2 else take(40)
            sets.append((4 * family + page, template + own))
    members = spark.createDataFrame([(0, i // 4, i) for i, _ in sets], "band int, key long, id long")
    groups = spark.createDataFrame([], "node long, component long")
    sets = spark.createDataFrame(sets, "id long, shingles array<long>")
    assert [tuple(pair) for pair in _pairs_left_apart(members, groups, sets, Fraction(85, 100)).collect()] == [(0, 1)]


def test_odd_rows(odd_docs):
    rows = near_copy_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.component_id == r.doc_id and r.kept for r in rows if r.n_shingles == 0)
    kept = drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == list(range(9))


def test_different_texts_with_one_id_stay(make_docs):
    texts = [(7, "a b c d e f g"), (7, "h i j k l m n"), (9, "a b c d e f g"), (3, "h i j k l m n"), (7, "o p q r s t u")]
    kept = drop_near_copies(make_docs([(i, text, "en", "a") for i, text in texts])).collect()
    assert sorted((r.doc_id, r.text[0]) for r in kept) == [(3, "h"), (7, "a"), (7, "o")]


def test_no_documents(make_docs):
    assert near_copy_groups(make_docs([])).collect() == []


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 5, 40, 3000):
        elements = rng.integers(1, 2**63, 2 * size, dtype=np.uint64)
        a, b = elements[: size + size // 2], elements[size // 2 :]
        sketch = similarity_sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 256)
        assert (sketch != np.uint64(2**64 - 1)).all()
        expected = len(set(a.tolist()) & set(b.tolist())) / len(set(elements.tolist()))
        assert abs((sketch[0] == sketch[1]).mean() - expected) < 0.15


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}
