"""Ranked lexical search of many queries at once, sharing the work on terms that queries have in common.

A document's score for a query is the sum of its scores for the query's distinct terms. Each of these grows with the
term's rarity and with how often the document has it, and falls with the document's length.

1. One pass over the documents counts them, their terms, and the documents that hold each term of a query.
2. ``sharing_plan`` mines the term sets that queries share. Each becomes a node of a graph, as the sum of two terms or
   smaller nodes. A document's sum at a node is worked out once and used by all queries above it.
3. A second pass scores the documents along the graph. Each task keeps the best documents of every query, and their
   union is ranked.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z count as a-z. They are
compared by 64-bit fingerprints. Null texts and texts without terms count in no statistic and match nothing, and a query
without terms has no result. Equal scores rank by doc_id, rows without one last. Queries are taken in blocks of about
PLAN_TERMS terms, each with its own two passes, so that neither the driver nor a task ever holds more of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm import words
from candela.llm.tables import read_table, saved

TOP = 50
PLAN_TERMS = 50_000
#: Values of the accumulators that a task works on together (8 bytes each).
_ACCUMULATORS = 1 << 22
_NO_ID = np.iinfo(np.int64).max
#: Tasks whose best documents are ranked together first.
_SALTS = 64


@dataclass
class SharingPlan:
    """How the scores of a block of queries follow from those of their terms.

    Places 0 to len(terms) - 1 stand for the terms, sorted by fingerprint. Each level adds places, as the sums of the places in
    its two rows. A query's score is the sum of the places listed for it.
    """

    terms: np.ndarray
    levels: list[np.ndarray]
    sums: list[list[int]]

    @property
    def places(self) -> int:
        return len(self.terms) + sum(level.shape[1] for level in self.levels)


def sharing_plan(queries: list[np.ndarray]) -> SharingPlan:
    """Mine the term sets that several of ``queries`` (arrays of distinct fingerprints) have in common.

    Each query lists its terms from the most shared to the rarest, so that queries with common terms begin alike. Neighbours
    that stand together in several queries become one node, and so on with the nodes until no pair is left in two queries.
    """
    terms, inverse, counts = np.unique(np.concatenate(queries), return_inverse=True, return_counts=True)
    ends = np.cumsum([len(q) for q in queries])
    sums = [sorted(part.tolist(), key=lambda t: (-counts[t], t)) for part in np.split(inverse, ends[:-1])]
    levels, places = [], len(terms)
    while True:
        together = Counter(pair for query in sums for pair in zip(query, query[1:]))
        nodes: dict[tuple[int, int], int] = {}
        shorter = []
        for query in sums:
            out, i = [], 0
            while i < len(query):
                pair = tuple(query[i : i + 2])
                if together[pair] > 1:
                    out.append(nodes.setdefault(pair, places + len(nodes)))
                else:
                    out.append(query[i])
                i += 2 if together[pair] > 1 else 1
            shorter.append(out)
        if not nodes:
            return SharingPlan(terms, levels, sums)
        levels.append(np.array(list(nodes)).T)
        places += len(nodes)
        sums = shorter


def _found(terms: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place of the term, row of the text and number of occurrences of each term in each text; and the texts' lengths."""
    hashes, firsts = words.hash_words(texts, words.ALNUM)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[place] == hashes
    pairs, times = np.unique(place[hit] * len(texts) + words.owners(firsts)[hit], return_counts=True)
    return pairs // len(texts), pairs % len(texts), times, np.diff(firsts)


def _statistics(terms: np.ndarray):
    """Texts to (place, total): documents with each term; then the number of documents with any, and of all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for part in words.slices(batch):
                place, _, _, lengths = _found(terms, part.column("text"))
                totals[:-2] += np.bincount(place, minlength=len(terms))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], ["place", "total"])

    return run


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` best documents of each query, best first."""
    order = np.lexsort((doc, -score, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < top]


def _ranking(plan: SharingPlan, totals: np.ndarray, top: int):
    """(doc_id, text) to (query, doc_id, score): the ``top`` best documents of each query in a task."""
    *holders, n_docs, n_terms = totals.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders], np.int64)
    asked = np.flatnonzero([len(query) > 0 for query in plan.sums])
    flat = np.concatenate([plan.sums[i] for i in asked])
    starts = np.cumsum([0, *(len(plan.sums[i]) for i in asked[:-1])])

    def scores(texts: pa.Array) -> np.ndarray:
        place, row, times, lengths = _found(plan.terms, texts)
        size = 50 + (50 * lengths * n_docs) // n_terms
        sums = np.zeros((plan.places, len(texts)), np.int64)
        sums[place, row] = weights[place] * ((1_000_000_000 * times) // (1000 * times + 20 * size[row]))
        done = len(plan.terms)
        for left, right in plan.levels:
            sums[done : done + len(left)] = sums[left] + sums[right]
            done += len(left)
        return np.add.reduceat(sums[flat], starts, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)
        least = np.ones(len(asked), np.int64)
        rows = max(1, _ACCUMULATORS // plan.places)
        for batch in batches:
            for part in words.slices(batch):
                for start in range(0, part.num_rows, rows):
                    piece = part.slice(start, rows)
                    found = scores(piece.column("text"))
                    query, row = np.nonzero(found >= least[:, None])
                    ids = piece.column("doc_id").fill_null(_NO_ID).to_numpy()
                    kept = np.concatenate([kept, [query, ids[row], found[query, row]]], axis=1)
                    if kept.shape[1] > 4 * top * len(asked):
                        kept = kept[:, _best(*kept, top)]
                        full = np.bincount(kept[0], minlength=len(asked)) == top
                        lowest = np.full(len(asked), _NO_ID)
                        np.minimum.at(lowest, kept[0], kept[2])
                        least[full] = lowest[full]
        query, doc, score = kept[:, _best(*kept, top)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked[query]), pa.array(doc, mask=doc == _NO_ID), pa.array(score)], ["query", "doc_id", "score"]
        )

    return run


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, firsts = words.hash_words(batch.column("text"), words.ALNUM)
        terms = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(firsts[:-1], firsts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(terms, pa.list_(pa.int64()))], ["item", "terms"])


def _blocks(queries: DataFrame, size: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The queries' numbers and terms, in blocks of about ``size`` terms."""
    items, terms, total = [], [], 0
    for row in queries.where(F.size("terms") > 0).toLocalIterator():
        items.append(row["item"])
        terms.append(np.array(row["terms"], np.int64).view(np.uint64))
        total += len(row["terms"])
        if total >= size:
            yield items, terms
            items, terms, total = [], [], 0
    if items:
        yield items, terms


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, plan_terms: int = PLAN_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents of each row of ``queries`` (item_id, text).

    Queries with the same item_id are ranked each for itself.
    """
    numbered = saved(queries.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item long, doc_id long, score long, salt int")
    for items, terms in _blocks(numbered.mapInArrow(_query_terms, "item long, terms array<long>"), plan_terms):
        plan = sharing_plan(terms)
        totals = np.zeros(len(plan.terms) + 2, np.int64)
        counted = texts.select("text").mapInArrow(_statistics(plan.terms), "place long, total long")
        for place, total in counted.groupBy("place").agg(F.sum("total")).collect():
            totals[place] = total
        if not totals[-1]:
            break
        best = texts.mapInArrow(_ranking(plan, totals, top), "query long, doc_id long, score long")
        numbers = spark.createDataFrame(list(enumerate(items)), "query long, item long")
        salt = F.pmod(F.spark_partition_id(), F.lit(_SALTS)).alias("salt")
        found = found.union(best.select("*", salt).join(F.broadcast(numbers), "query").select("item", "doc_id", "score", "salt"))

    best_first = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for group in (["item", "salt"], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).where(F.col("rank") <= top)
    return found.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
