"""License scans, benchmark overlap and repeated lines against plain searches."""

from __future__ import annotations

import random
import re

from candela.llm.contamination import benchmark_overlap, drop_contaminated
from candela.llm.licenses import PHRASES, license_labels
from candela.llm.line_dedup import drop_repeated_lines, without_repeated_lines


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items):
    found, hit, own = set(), set(), words(text)
    for item, item_text in items:
        window = words(item_text)
        size = min(10, len(window))
        known = {tuple(window[i : i + size]) for i in range(len(window) - size + 1)} if window else set()
        for i in range(len(own) - size + 1 if known else 0):
            if tuple(own[i : i + size]) in known:
                found.add(str(item))
                hit |= set(range(i, i + size))
    return len(own), len(hit), sorted(found)


def test_overlap_equals_a_plain_search(spark, make_docs):
    rng = random.Random(2)
    some = lambda n: [rng.choice("abcde") + rng.choice("xyzé") for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([0, 1, 2, 5, 9, 10, 11, 12, 30, 60])] + [(10, None), (8, "Ax, ay!")]
    rows = []
    for i in range(60):
        text = some(rng.choice([0, 3, 9, 50]))
        for _ in range(rng.choice([0, 1, 2])):
            _, item = rng.choice(items[4:10])
            start = rng.randrange(20)
            text += item.split()[start : start + rng.choice([8, 9, 10, 11, 25])] + some(rng.choice([0, 4]))
        rows.append((i, " ".join(text), "en", "a"))
    for chosen in (items, items[5:10]):
        table = spark.createDataFrame(chosen, "item_id long, text string")
        got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in benchmark_overlap(make_docs(rows), table).collect()}
        assert got == {i: overlap(text, chosen) for i, text, *_ in rows}


def test_overlap_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "four five six seven eight nine ten eleven twelve thirteen")], "item_id long, text string")
    rows = benchmark_overlap(odd_docs, items).collect()
    assert len(rows) == odd_docs.count() and {r.n_words for r in rows if r.doc_id == 1} == {13}
    got = {r.doc_id: r for r in rows}
    assert got[1].contaminated and got[None].contaminated and got[2].n_words == 0
    assert sorted(r.doc_id for r in drop_contaminated(odd_docs, items).collect()) == [2, 3, 4, 5, 6, 7, 8]
    assert drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_clean_rows_stay_whatever_their_id(spark, make_docs):
    item = "one two three four five six seven eight nine ten"
    docs = make_docs([(None, item, "en", "a"), (None, "clean", "en", "a"), (1, item + " more", "en", "a"), (1, "clean too", "en", "a")])
    left = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns and sorted(r.text for r in left.collect()) == ["clean", "clean too"]


def test_license_phrases_and_notices(make_docs, odd_docs):
    notice = "Permission is hereby granted, free of charge, to any kind person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software"
    texts = [
        "MIT License, mit-license and the Apache License", "the gnu general public license", "GNU public license", "CC BY-NC 4.0",
        notice, "permission is granted to any person", None, "mit mit license license",
    ]
    got = {r.doc_id: r for r in license_labels(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        own = words(text)
        places = {label: [p for p in range(len(own)) if own[p : p + len(phrase.split())] == phrase.split()] for phrase, label in PHRASES}
        starts = sorted(p for found in places.values() for p in found)
        r = got[i]
        assert (r.n_words, r.n_base) == (len(own), len(starts))
        assert (r.first_word, r.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r.base_labels == ",".join(sorted(label for label, found in places.items() if found))
    assert got[3].labels == "cc-by,cc-by-nc" and got[4].labels == "mit" and got[5].labels == ""
    assert 0.75 <= got[4].score < 1 and got[5].score == 0
    odd = license_labels(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.n_base == 0 for r in odd)


def test_lines_on_many_sites_stay_once(make_docs):
    rows = [(i, f"own text of page {i} that no other page has\nSubscribe now \n\nonly {i % 9}", "en", f"site{i}") for i in range(30)]
    rows += [(40, "Subscribe now", "en", "z"), (41, "on one site\n" * 3 + "its own longer text", "en", "z")]
    rows += [(42 + i, f"here nine sites\nwith text {i}", "en", f"site{i}") for i in range(9)]
    got = {r.document.doc_id: r for r in without_repeated_lines(make_docs(rows), 10).collect()}
    assert got[0].document.text == rows[0][1] and got[0].n_removed == 0
    assert got[5].document.text == "own text of page 5 that no other page has\n\nonly 5" and got[5].n_removed == 1
    assert got[40].document.text == "Subscribe now"  # nothing but a repeated line: a copy, not a page with boilerplate
    assert all(got[i].n_removed == 0 for i in range(41, 51))


def test_a_notice_longer_than_the_page_goes(make_docs):
    notice = " ".join(f"notice{i}" for i in range(60))
    own = lambda page, n: " ".join(f"page{page:02}w{i:02}" for i in range(n))
    rows = [(i, f"{own(i, 40)}\n{notice}", "en", f"site{i}") for i in range(12)]
    rows += [(20, f"   \n{notice}\n{own(20, 2)}" + "\n" * 500, "en", "z")]
    got = {r.document.doc_id: (r.document.text, r.n_removed) for r in without_repeated_lines(make_docs(rows), 10).collect()}
    assert got[0] == (rows[0][1], 0) and got[20] == (rows[12][1], 0)
    assert all(got[i] == (own(i, 40), 1) for i in range(1, 12))


def test_lines_of_odd_rows(odd_docs, make_docs):
    cleaned = drop_repeated_lines(odd_docs, 2)
    assert cleaned.columns == odd_docs.columns
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, odd_docs.collect()))
    assert drop_repeated_lines(make_docs([])).collect() == []
