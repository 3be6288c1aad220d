"""License scans: find license phrases and notices by letting matching word sequences vote for an offset.

Every rolling k-word sequence of a document is joined with the places where a template has the same
one. Place in the document minus place in the template gives the diagonal on which both run
in parallel, so the sequences of one occurrence vote for the same diagonal. A word that was added or left
out shifts the rest by one, so neighbouring diagonals are merged, up to a tenth of the template's
length. A span is verified if at least MIN_SHARE of the template's words occur in it.

A phrase of at most GRAM words is one sequence itself, has no neighbours to merge with and must occur in full.
Null and empty texts have no words and no labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm import words
from candela.llm.tables import read_table, row_id, sized

GRAM = 4
MIN_SHARE = 0.75

#: Phrases that name a license: (words, label).
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

#: Further labels, from public notices that often stand without the license's name: (text, label).
NOTICES = [
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "mit",
    ),
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "bsd",
    ),
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        "isc",
    ),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        "gpl",
    ),
    ("CC BY-NC", "cc-by-nc"),
    ("CC BY-ND", "cc-by-nd"),
    ("CC BY-SA", "cc-by-sa"),
]


def _gram_rows(sizes: list[int]):
    """(id, text) to one row per text (size 0, place = its number of words) and one per sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                hashes, firsts = words.hash_words(part.column("text"), words.ALNUM)
                owner, counts = words.owners(firsts), np.diff(firsts)
                place = np.arange(len(hashes)) - firsts[owner]
                yield _batch(part.column("id"), counts, 0, np.zeros(len(counts), np.uint64))
                for size in sizes:
                    grams = words.hash_grams(hashes, firsts, size)
                    kept = np.flatnonzero(grams)
                    yield _batch(part.column("id").take(pa.array(owner[kept])), place[kept], size, grams[kept])

    return run


def _batch(ids: pa.Array, place: np.ndarray, size: int, grams: np.ndarray) -> pa.RecordBatch:
    columns = [ids, pa.array(place, pa.int64()), pa.array(np.full(len(grams), size, np.int32)), pa.array(grams.view(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["id", "place", "size", "gram"])


def template_places(spark: SparkSession, templates: list[tuple[str, str, bool]]) -> DataFrame:
    """Where each template (text, label, is_phrase) has which word sequence."""
    rows = []
    for number, (text, label, phrase) in enumerate(templates):
        hashes, firsts = words.hash_words(pa.array([text]), words.ALNUM)
        size = min(GRAM, len(hashes))
        for place, gram in enumerate(words.hash_grams(hashes, firsts, size).view(np.int64)):
            if gram:
                rows.append((number, label, phrase, len(hashes), size, place, gram))
    names = ["template", "label", "phrase", "length", "size", "template_place", "gram"]
    schema = "template int, label string, phrase boolean, length int, size int, template_place int, gram long"
    return spark.createDataFrame(pd.DataFrame(rows, columns=names), schema)


def license_spans(docs: DataFrame, templates: list[tuple[str, str, bool]]) -> DataFrame:
    """Verified spans: id (row, doc_id), label, phrase, first_word, share of the template's words.

    One more row per row of ``docs`` has a null label and the document's number of words in ``n_words``.
    """
    places = template_places(docs.sparkSession, templates)
    sizes = [r["size"] for r in places.select("size").distinct().collect()]  # GRAM at most
    texts = docs.select(row_id().alias("id"), "text")
    id_type = texts.schema["id"].dataType.simpleString()
    grams = texts.mapInArrow(_gram_rows(sorted(sizes)), f"id {id_type}, place long, size int, gram long")
    hits = grams.join(sized(places), ["size", "gram"], "left").where("size = 0 or template is not null")

    template = ["id", "template", "label", "phrase", "length", "size"]
    votes = hits.groupBy(*template, (F.col("place") - F.coalesce("template_place", F.lit(0))).alias("diagonal")).agg(
        F.collect_set("template_place").alias("seen")
    )
    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.floor(F.col("length") / 10)
    votes = votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(along))
    spans = votes.groupBy(*template, "span").agg(
        F.min("diagonal").alias("first_word"), F.sum(F.when(F.col("size") == 0, F.col("diagonal"))).alias("n_words"),
        F.flatten(F.collect_list("seen")).alias("seen"),
    )
    covered = F.array_distinct(F.flatten(F.transform("seen", lambda p: F.sequence(p, p + F.col("size") - 1))))
    return (
        spans.withColumn("share", F.when(F.col("size") > 0, F.size(covered) / F.col("length")))
        .where(f"size = 0 or share >= {MIN_SHARE}")
        .select("id", "label", "phrase", "first_word", "share", "n_words")
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: where license phrases stand, and the labels of phrases and notices."""
    templates = [(*p, True) for p in PHRASES] + [(*n, False) for n in NOTICES]
    place = F.when(F.col("phrase"), F.col("first_word"))
    joined = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    return license_spans(docs, templates).groupBy("id").agg(
        F.sum("n_words").alias("n_words"),
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).select("id.doc_id", "*").drop("id")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents name or quote a license, where, and which."""
    return license_labels(read_table(spark, data_dir, "documents"))
