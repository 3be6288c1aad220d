"""The corpus pipeline from documents to tokens, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from candela.plans.tables import run_folder


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def _tables(spark, make_docs, rows, item):
    folder = run_folder(spark, "test_corpus")
    make_docs(rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_decisions_take_effect(spark, make_docs):
    rng = random.Random(9)
    item = _prose(rng, 40)
    clean = [(i, _prose(rng, 60) + "\nAll rights reserved by us\n" + _prose(rng, 60), "en", f"site{i}") for i in range(20)]
    words = clean[3][1].split(" ")
    words[5] = "changed"
    others = [
        (50, clean[3][1], "en", "a"), (51, " ".join(words), "en", "a"),  # an exact and a near copy
        (60, _prose(rng, 30) + " " + item + " " + _prose(rng, 30), "en", "a"),
        (70, "spam " * 200, "en", "a"), (71, "too short", "en", "a"), (72, None, None, None),
    ]
    folder = _tables(spark, make_docs, clean + others, item)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    kept = {i for i, *_ in clean}
    assert left == [kept | {50, 51, 60}, kept | {50, 51, 60}, kept | {60}, kept]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert sum("All rights reserved by us" in t for t in texts.values()) == 1
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i: r.text for i, r in encoded.items()} == texts and all(len(r.ids) % 4 == 0 for r in encoded.values())


def test_no_documents(spark, make_docs):
    assert corpus_pipeline.run(spark, _tables(spark, make_docs, [], "x")).collect() == []
