"""Quality rules: reject short texts and texts that repeat themselves.

A suffix array over the words of each text puts equal passages next to each other. The longest common
prefix of two neighbours is a repeated passage that can't be extended. The rules limit the share of
words that such passages cover and the longest one's share of the text, besides symbols and repeated lines.

Null and empty texts have no words and are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm import words
from candela.llm.tables import read_table

#: Shortest repeated passage that counts, in words.
MIN_REPEAT = 5
MIN_WORDS = 10
MAX_COVERED_PERCENT = 20
#: A single passage that stands twice may make up this share of a text at most.
MAX_LONGEST_SHARE = 0.15
MAX_SYMBOLS_PER_WORD = 0.3
MAX_DUPLICATE_LINES_PER_LINE = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "longest_repeat"]

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_LINE = words.byte_classes(lambda b: b != 10, lower=False)


def repeat_lengths(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from it on that the same text has elsewhere.

    Lengths under MIN_REPEAT are given as 0. Suffixes are sorted by their first 1, 2, 4, ... words.
    Only those that still equal another one are sorted again.
    """
    n = len(hashes)
    found = np.zeros(n, np.int64)
    if not n:
        return found
    owner = words.owners(firsts)
    room = firsts[1:][owner] - np.arange(n)
    keys = words.mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    suffixes = np.argsort(keys)
    new = np.concatenate([[True], np.diff(keys[suffixes]) != 0])
    rank = np.empty(n, np.int64)
    rank[suffixes] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, length = [(1, rank)], 1
    while True:
        alone = new & np.concatenate([new[1:], [True]])
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        at = suffixes[tied]
        after = np.where(room[at] > length, rank[np.minimum(at + length, n - 1)] + 1, 0)
        pairs = rank[at] * (n + 1) + after
        order = np.argsort(pairs)
        suffixes[tied] = at = at[order]
        changed = np.concatenate([[True], np.diff(pairs[order]) != 0])
        new[tied] = changed
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(changed, tied, 0))
        length *= 2
        levels.append((length, rank))

    start = next((r for size, r in reversed(levels) if size < MIN_REPEAT), levels[0][1])
    pair = np.flatnonzero(start[suffixes[1:]] == start[suffixes[:-1]])
    one, other = suffixes[pair], suffixes[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for size, rank in reversed(levels):
        inside = (room[one] > common) & (room[other] > common)
        same = inside & (rank[np.minimum(one + common, n - 1)] == rank[np.minimum(other + common, n - 1)])
        common[same] += size
    common[common < MIN_REPEAT] = 0
    np.maximum.at(found, one, common)
    np.maximum.at(found, other, common)
    return found


def _duplicate_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word, and those among them that equal an earlier one."""
    member, values = _LINE
    starts, ends, firsts = words.word_spans(data, offsets, member)
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    owner = words.owners(firsts)[filled]
    keys = words.hash_spans(data, starts, ends, values)[filled] + words.mix(owner.astype(np.uint64))
    _, first_seen = np.unique(keys, return_index=True)
    texts = len(offsets) - 1
    lines = np.bincount(owner, minlength=texts)
    return lines, lines - np.bincount(owner[first_seen], minlength=texts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    member, values = words.SPACED_CASED
    for batch in batches:
        for part in words.slices(batch):
            data, offsets = words.text_buffer(words.texts_of(part))
            starts, ends, firsts = words.word_spans(data, offsets, member)
            counts = np.diff(firsts)
            per_text = lambda per_byte: np.diff(np.concatenate([[0], np.cumsum(per_byte)])[offsets])
            lengths = repeat_lengths(words.hash_spans(data, starts, ends, values), firsts)
            place = np.arange(len(lengths))
            covered = np.maximum.accumulate(place + lengths) > place if len(place) else np.zeros(0, bool)
            owner = words.owners(firsts)
            longest = np.zeros(len(counts), np.int64)
            np.maximum.at(longest, owner, lengths)
            lines, duplicates = _duplicate_lines(data, offsets, starts)
            letters = per_text(member[data] & ((data & 0xC0) != 0x80))
            repeated = np.bincount(owner[covered], minlength=len(counts))
            measures = [counts, letters, per_text(_SYMBOLS[data]), lines, duplicates, repeated, longest]
            columns = [part.column("document"), *(pa.array(m.astype(np.int64)) for m in measures)]
            yield pa.RecordBatch.from_arrays(columns, ["document", *MEASURES])


def quality_measures(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Per document: its columns ``carry`` in a struct ``document``, its measures and the verdict ``kept``."""
    texts = docs.select(F.struct(*carry).alias("document"), *(["text"] if "text" not in carry else []))
    schema = T.StructType([texts.schema["document"], *(T.StructField(name, T.LongType()) for name in MEASURES)])
    measured = texts.mapInArrow(_measure, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_COVERED_PERCENT * F.col("n_words"))
    passes = (
        (F.col("longest_repeat") <= MAX_LONGEST_SHARE * F.col("n_words"))
        & (F.col("n_symbols") <= MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        & (F.col("n_dup_lines") <= MAX_DUPLICATE_LINES_PER_LINE * F.col("n_lines"))
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & passes)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules; all columns stay."""
    return quality_measures(docs, docs.columns).where("kept").select("document.*")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbols and repetition of every document, and whether the rules keep it."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"]
    return quality_measures(read_table(spark, data_dir, "documents"), ["doc_id"]).select("document.doc_id", *columns)
