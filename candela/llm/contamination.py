"""Benchmark decontamination: winnowed fingerprints find every long passage shared with a test item.

Of each stretch of WINNOW neighbouring GRAM-word sequences, the one with the smallest hash is kept, in
documents and items alike. A passage of WINDOW = GRAM + WINNOW - 1 words holds one such stretch, so both
sides keep the same fingerprint from it, and none is missed. A fingerprint that both sides
have is a hit, and is extended to the WINDOW-word windows around it: those that also occur in an
item count, and mark their words in the document.

An item of fewer words than WINDOW counts as one window, and occurs where all its words stand
consecutively. Texts that are null or have no words have no windows. Only fingerprints that hit are
shuffled; the texts are read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import words
from candela.llm.tables import read_table, row_id, saved, sized

GRAM = 6
WINNOW = 5
WINDOW = GRAM + WINNOW - 1


def winnowed(grams: np.ndarray) -> np.ndarray:
    """Positions of the sequences that are the smallest of WINNOW neighbours; 0 marks where none fits."""
    n = len(grams) - WINNOW + 1
    if n < 1:
        return np.zeros(0, np.int64)
    stretches = np.lib.stride_tricks.sliding_window_view(grams, WINNOW)
    least = np.zeros(len(grams) + WINNOW - 1, np.uint64)
    least[WINNOW - 1 : WINNOW - 1 + n] = stretches.min(axis=1)  # 0 if a stretch leaves its text
    best = np.lib.stride_tricks.sliding_window_view(least, WINNOW).max(axis=1)
    return np.flatnonzero((best == grams) & (grams > 0))


def _fingerprints(short: list[int], only_whole: bool = False):
    """(id, text) to one row per text (size 0, place = its number of words) and one per fingerprint.

    ``windows`` holds the window from each of the WINNOW places that a window around the fingerprint
    can begin at, 0 where the text has none. ``short`` lists shorter windows to give in full, or with
    ``only_whole`` only from texts of that length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                hashes, firsts = words.hash_words(part.column("text"), words.ALNUM)
                owner, ids = words.owners(firsts), part.column("id")
                place = np.arange(len(hashes)) - firsts[owner]
                counts = np.diff(firsts)
                yield _rows(ids, counts, 0, np.zeros(len(counts), np.uint64), np.zeros((len(counts), 1), np.uint64))
                kept = winnowed(words.hash_grams(hashes, firsts, GRAM))
                grams = words.hash_grams(hashes, firsts, GRAM)[kept]
                windows = np.concatenate([np.zeros(WINNOW - 1, np.uint64), words.hash_grams(hashes, firsts, WINDOW)])
                around = np.stack([windows[kept + i] for i in range(WINNOW)], axis=1)
                around[place[kept][:, None] < np.arange(WINNOW - 1, -1, -1)] = 0  # begins in the text before
                yield _rows(ids.take(pa.array(owner[kept])), place[kept], WINDOW, grams, around)
                for size in short:
                    whole = words.hash_grams(hashes, firsts, size)
                    kept = np.flatnonzero((whole > 0) & (not only_whole or counts[owner] == size))
                    yield _rows(ids.take(pa.array(owner[kept])), place[kept], size, whole[kept], whole[kept][:, None])

    return run


def _rows(ids: pa.Array, place: np.ndarray, size: int, grams: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    ends = pa.array(np.arange(len(grams) + 1) * windows.shape[1], pa.int32())
    lists = pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(windows).reshape(-1).view(np.int64)))
    columns = [ids, pa.array(place, pa.int64()), pa.array(np.full(len(grams), size, np.int32)), pa.array(grams.view(np.int64)), lists]
    return pa.RecordBatch.from_arrays(columns, ["id", "place", "size", "gram", "windows"])


SCHEMA = "place long, size int, gram long, windows array<long>"


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, the words inside windows of ``items``, and the items these belong to.

    Columns: doc_id, n_words, n_hit, n_items, items (their ids as sorted strings), contaminated; one row
    per row of ``docs``, also where rows share a doc_id or have none.
    """
    item_texts = items.select(F.col("item_id").cast("string").alias("id"), "text")
    fingerprints = _fingerprints(list(range(1, WINDOW)), only_whole=True)
    item_rows = saved(item_texts.mapInArrow(fingerprints, f"id string, {SCHEMA}").where("size > 0"))
    short = [r["size"] for r in item_rows.where(F.col("size") < WINDOW).select("size").distinct().collect()]  # 9 at most
    grams = sized(saved(item_rows.select("size", "gram").distinct()).withColumn("known", F.lit(True)))
    windows = item_rows.select("size", F.explode("windows").alias("window"), F.col("id").alias("item_id"))
    windows = sized(saved(windows.where("window <> 0").distinct()))

    doc_texts = docs.select(row_id().alias("id"), "text")
    id_type = doc_texts.schema["id"].dataType.simpleString()
    doc_rows = doc_texts.mapInArrow(_fingerprints(short), f"id {id_type}, {SCHEMA}")
    hits = doc_rows.join(grams, ["size", "gram"], "left").where("size = 0 or known")
    around = hits.select("id", "size", "place", F.posexplode("windows").alias("shift", "window"))
    start = F.col("place") - F.when(F.col("size") == WINDOW, WINNOW - 1 - F.col("shift")).otherwise(0)
    found = around.join(windows, ["size", "window"], "left").where("size = 0 or item_id is not null")
    inside = F.when(F.col("item_id").isNotNull(), F.sequence(start, start + F.col("size") - 1))
    per_doc = found.groupBy("id").agg(
        F.sum(F.when(F.col("size") == 0, F.col("place"))).alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set(inside)))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    return per_doc.select(
        "id.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with an item; all columns stay.

    Documents are told apart by a hash of their text, as ids may be missing or repeated.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = sized(saved(benchmark_overlap(texts, items).where("contaminated").select("doc_id").distinct()))
    return docs.join(found, F.xxhash64(docs["text"]) == found["doc_id"], "left_anti")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item, and of which."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")
