"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language by rank. A document's own most frequent n-grams are
compared with each profile: every n-gram adds the distance between its two ranks, or the greatest
distance if the profile lacks it. The language with the smallest sum wins.

N-grams of 1 to 3 letters are taken from lower-cased words with one space on either side. A text that is
null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm import words
from candela.llm.tables import read_table

#: N-grams in a profile, and the greatest distance of one n-gram.
PROFILE_SIZE = 300
#: The test part of the documents: those whose crc32 of the id leaves this remainder by 4.
HELD_OUT = 2

_CODE_BITS = np.uint64(21)


def _letters() -> np.ndarray:
    """Per code point: the code of its lower-case letter, or that of a space if it is no letter."""
    codes = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            codes[point] = ord(char.lower()[0])
    return codes


class _Ngrams:
    """Counts n-grams; the letter table is built once in each worker."""

    table: np.ndarray | None = None

    @classmethod
    def counts(cls, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, n-gram, count) of every text, ordered by text and then from the most frequent on."""
        if cls.table is None:
            cls.table = _letters()
        joined = " \n ".join(t or "" for t in texts.to_pylist()) + " "
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(t or "") for t in texts.to_pylist()])
        owner = np.repeat(np.arange(len(lengths)), lengths + 3)[: len(points)]
        letters = cls.table[points].astype(np.uint64)
        doubled = np.concatenate([[False], (letters[1:] == 32) & (letters[:-1] == 32)])
        letters, owner = letters[~doubled], owner[~doubled]
        grams, owners = [letters[letters != 32]], [owner[letters != 32]]
        code = letters
        for n in (2, 3):
            code = (code[:-1] << _CODE_BITS) | letters[n - 1 :]
            inside = (owner[: len(code)] == owner[n - 1 :]) & (letters[n // 2 : n // 2 + len(code)] != 32)
            grams.append(code[inside])
            owners.append(owner[: len(code)][inside])
        grams, owner = np.concatenate(grams), np.concatenate(owners).astype(np.uint64)
        # The n-gram's own code is kept in 44 hashed bits, below 20 bits for the text in this slice.
        keys = np.sort((owner << np.uint64(44)) | (words.mix(grams) >> np.uint64(20)))
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0])) if len(keys) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(keys)))
        keys = keys[first]
        owner, gram = (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1)
        order = np.argsort((owner << 40) - count, kind="stable")  # ties stay in order of the n-gram
        return owner[order], gram[order].astype(np.int64), count[order]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, gram, n), summed over each slice."""
    for batch in batches:
        for part in words.slices(batch):
            owner, gram, count = _Ngrams.counts(part.column("text"))
            lang = pd.Series(part.column("lang").to_pylist(), dtype=object).to_numpy()[owner]
            sums = pd.DataFrame({"lang": lang, "gram": gram, "n": count}).groupby(["lang", "gram"], as_index=False)["n"].sum()
            yield pa.RecordBatch.from_pandas(sums, pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())]))


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """For each value of ``lang``, its PROFILE_SIZE most frequent n-grams over all given documents, by rank."""
    counts = docs.where("lang is not null").select("lang", "text").mapInArrow(_count_by_language, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    rows = top.where(F.col("rank") <= PROFILE_SIZE).select("lang", "gram", "rank").toPandas()
    return {lang: part.sort_values("rank")["gram"].to_numpy() for lang, part in rows.groupby("lang")}


def _closest(profiles: dict[str, np.ndarray]):
    """(document, text) to (document, lang_pred, score)."""
    names = sorted(profiles)
    known = [(np.sort(profiles[n]), np.argsort(profiles[n])) for n in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                owner, gram, _ = _Ngrams.counts(part.column("text"))
                rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
                owner, gram, rank = (x[rank < PROFILE_SIZE] for x in (owner, gram, rank))
                size = np.bincount(owner, minlength=part.num_rows)
                sums = np.zeros((max(len(names), 1), part.num_rows))
                for i, (grams, ranks) in enumerate(known):
                    at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
                    distance = np.where(grams[at] == gram, np.abs(ranks[at] - rank), PROFILE_SIZE)
                    sums[i] = np.bincount(owner, np.minimum(distance, PROFILE_SIZE), part.num_rows)
                best = sums.argmin(axis=0)
                found = (size > 0) & bool(names)
                score = np.where(found, 1 - sums.min(axis=0) / np.maximum(size * PROFILE_SIZE, 1), 0.0)
                langs = pa.array([names[b] if f else "und" for b, f in zip(best, found)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("document"), langs, pa.array(score)], ["document", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) of each document; the score is 1 for the same ranks as in the profile."""
    texts = docs.select(F.col("doc_id").alias("document"), "text")
    id_type = texts.schema["document"].dataType.simpleString()
    found = texts.mapInArrow(_closest(profiles), f"document {id_type}, lang_pred string, score double")
    return found.withColumnRenamed("document", "doc_id")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the test part, which nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == HELD_OUT, F.lit(False))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from the documents outside the test part."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
