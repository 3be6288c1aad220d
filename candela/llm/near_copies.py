"""Near-duplicate documents: similarity sketches, banding and exact verification.

A document is the set of its distinct word shingles. Documents whose sets are as similar as
``similarity`` (Jaccard) are linked, and every group of directly or indirectly linked documents
keeps the one with the smallest id.

1. Documents with equal sets form one class, found by an aggregation on the set's fingerprint.
   Only one document of each class goes on, so any number of exact copies costs one row.
2. Each class gets a similarity sketch, cut into bands. Classes that share a band meet in a bucket.
   At a similarity of 0.85 two classes share none of 32 bands of 5 once in 10^8 pairs, at 0.8 three
   times in a million.
3. In each bucket every class is compared with the bucket's most central class, the one with the
   most neighbours over all bands. The full sets decide. This takes one pair per member,
   not one per pair of members, and joins almost everything that belongs together.
4. Classes that share a bucket and are still in different groups go through an exact filter. Each set is put in a
   common order, from rare to frequent shingles. The first shingle that two similar sets share then stands
   early in both, so only the beginnings of the sets are joined. How early depends on the sizes of
   both, which are part of the join's key. Pages of one template have their own shingles first and
   meet only if they share more than the template. This takes exact frequencies: with rough ones, shingles of the
   template come too early, and all pairs of its pages meet. Within a joined list, only classes outside its largest
   group look for partners.

Texts that are null or have no words have an empty set and are linked with nothing. With fewer words
than a shingle has, the whole sequence of words is the only shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import words
from candela.llm.components import connected_components
from candela.llm.sketches import band_keys, similarity_sketches
from candela.llm.tables import read_table, saved, sized

SKETCH_SIZE = 160
BAND_ROWS = 5
#: Sizes of sets that are treated alike are at most 5 % apart.
_SIZE_STEPS = np.unique(np.floor(1.05 ** np.arange(440)).astype(np.int64))
#: A set is sent to one more task for each so many pairs that need it.
_PAIRS_PER_TASK = 1000


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 64-bit fingerprints, and where each text's begin."""
    hashes, firsts = words.hash_words(texts, words.SPACED)
    grams = words.hash_grams(hashes, firsts, size)
    sets = []
    for start, end in zip(firsts[:-1], firsts[1:]):
        n = end - start
        if 0 < n < size:
            sets.append(words.hash_grams(hashes[start:end], np.array([0, n]), int(n))[:1])
        else:
            sets.append(np.unique(grams[start : max(start, end - size + 1)]))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _signatures(size: int):
    """(doc_id, text) to each document's set size, set fingerprint and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                shingles, firsts = _shingle_sets(part.column("text"), size)
                sums = np.zeros((2, len(shingles) + 1), np.uint64)
                np.cumsum(words.mix(shingles + np.uint64(1)), out=sums[0, 1:])
                np.cumsum(words.mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=sums[1, 1:])
                prints = (sums[:, firsts[1:]] - sums[:, firsts[:-1]]).view(np.int64)
                keys = band_keys(similarity_sketches(shingles, firsts, SKETCH_SIZE), BAND_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(firsts)),
                        pa.array(prints[0]),
                        pa.array(prints[1]),
                        _list_column(keys.reshape(-1), np.arange(len(keys) + 1) * keys.shape[1]),
                    ],
                    ["doc_id", "n_shingles", "print_1", "print_2", "bands"],
                )

    return run


def _full_sets(size: int):
    """(doc_id, text) to each document's whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                shingles, firsts = _shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _list_column(shingles, firsts)], ["id", "shingles"])

    return run


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. Very many pairs may have the same b."""
    often = pairs.groupBy("b").agg(F.floor(F.count("*") / _PAIRS_PER_TASK).alias("more")).where("more > 0")
    often = sized(saved(often))
    more = F.coalesce("more", F.lit(0))
    needed = lambda side: sets.join(sized(saved(pairs.select(F.col(side).alias("id")).distinct())), "id", "left_semi")
    left = needed("a").select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = needed("b").select(F.col("id").alias("b"), F.col("shingles").alias("right")).join(often, "b", "left")
    right = right.select("b", "right", F.explode(F.sequence(F.lit(0).cast("long"), more)).alias("part"))
    dealt = pairs.join(often, "b", "left").select("a", "b", F.pmod(F.xxhash64("a"), more + 1).alias("part"))
    both = dealt.join(left, "a").join(right, ["b", "part"])
    common = F.size(F.array_intersect("left", "right")).cast("long")
    union = F.size("left") + F.size("right") - common
    return both.where(common * similarity.denominator >= union * similarity.numerator).select("a", "b")


def _by_frequency(sets: DataFrame) -> DataFrame:
    """(id, component, n, tokens) to each set's size and its shingles that other sets have too, from rare to frequent."""
    tokens = sets.select("id", F.explode("shingles").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").cast("int").alias("often")).where("often > 1")
    ordered = F.sort_array(F.collect_list(F.struct("often", "token"))).getField("token").alias("tokens")
    ordered = tokens.join(common, "token").groupBy("id").agg(ordered)
    return sets.select("id", "component", F.size("shingles").cast("long").alias("n")).join(ordered, "id")


def _beginnings(similarity: Fraction):
    """(id, component, n, tokens) to one row per early shingle of the set, and per range of sizes that a similar set can have.

    Shingles that no other set has come first and are left out. If the first shingle that two sets share has `reach`
    shingles from itself on in one of them, they share no more than that. Sets of n and m shingles are similar if
    they share p / (p + q) * (n + m), for a similarity of p / q. The smaller set of a pair has the role 0, the
    larger the role 1.
    """
    p, q = similarity.numerator, similarity.denominator

    def rows(tokens: np.ndarray, n: int) -> np.ndarray:
        reach = np.arange(len(tokens), 0, -1)
        early = reach >= -(-p * n // q)
        token, reach = tokens[early], reach[early]
        size = lambda m: np.searchsorted(_SIZE_STEPS, m, "right")
        short = reach * (p + q) >= 2 * p * n
        largest = np.minimum(n, reach * (p + q) // p - n)
        first, last = size(-(-p * n // q)), size(largest)
        times = np.where(largest * q >= p * n, last - first + 1, 0)
        places = np.repeat(np.arange(len(token)), times)
        steps = first + np.arange(len(places)) - np.repeat(np.cumsum(times) - times, times)
        none = np.zeros(short.sum(), np.int64)
        return np.concatenate([
            [token[short], none + size(n), none, reach[short]],
            [token[places], steps, np.ones(len(places), np.int64), reach[places]],
        ], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                sizes = part.column("n").to_numpy()
                found = [rows(tokens.values.to_numpy(), n) for tokens, n in zip(part.column("tokens"), sizes)]
                owner = np.repeat(np.arange(len(found)), [f.shape[1] for f in found])
                columns = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner)), part.column("component").take(pa.array(owner)),
                     pa.array(sizes[owner]), *map(pa.array, columns)],
                    ["id", "component", "n", "token", "size", "role", "reach"],
                )

    return run


def _pairs_left_apart(members: DataFrame, groups: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs of classes in different groups so far; all similar ones that share a bucket are among them."""
    bucket, key = ["band", "key"], ["token", "size"]
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = saved(placed.select(*bucket, "id", F.coalesce("component", "id").alias("component")))
    mixed = placed.groupBy(*bucket).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = sized(saved(placed.join(mixed, bucket, "left_semi").select("id", "component").distinct()))
    apart_sets = sets.join(apart, "id").select("id", "component", "shingles")

    schema = "id long, component long, n long, token long, size long, role long, reach long"
    early = saved(_by_frequency(apart_sets).mapInArrow(_beginnings(similarity), schema))
    parts = early.groupBy(*key, "component").agg(F.count("*").alias("n"))
    lists = parts.groupBy(*key).agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    early = saved(early.join(lists.where("parts > 1").drop("parts"), key))
    seekers = early.where("component <> largest").withColumn("role", 1 - F.col("role")).drop("largest")
    others = early.select(*key, "role", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "reach")))
    p, q = similarity.numerator, similarity.denominator
    enough = F.least("reach", "other_reach") * (p + q) >= (F.col("n") + F.col("other_n")) * p
    pairs = seekers.join(others, [*key, "role"]).where(enough & (F.col("component") != F.col("other_component")))
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    ``component_id`` is the smallest doc_id of the document's group. A document is kept if it is
    that one. A document without a doc_id is linked with nothing and kept.
    """
    schema = "doc_id long, n_shingles long, print_1 long, print_2 long, bands array<long>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(texts.mapInArrow(_signatures(shingle_words), schema))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["print_1", "print_2", "n_shingles"]
    one = [F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.count("*").alias("copies")]
    classes = saved(filled.groupBy(*same).agg(*one))

    keys = classes.select("id", "n_shingles", F.posexplode("bands").alias("band", "key")).repartition("band", "key")
    shared = keys.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(keys.join(shared, ["band", "key"]))
    central = members.groupBy("id").agg(F.sum("n").alias("weight"))
    centre = F.max_by(F.struct("id", "n_shingles"), F.struct("weight", "id")).alias("centre")
    centres = members.join(central, "id").groupBy("band", "key").agg(centre)
    sizes = [F.col("n_shingles"), F.col("centre.n_shingles")]
    alike = F.least(*sizes) * similarity.denominator >= F.greatest(*sizes) * similarity.numerator
    stars = members.join(centres, ["band", "key"]).where(alike & (F.col("id") != F.col("centre.id")))
    stars = saved(stars.select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct())

    involved = sized(members.select(F.col("id").alias("doc_id")).distinct())
    sets = saved(texts.join(involved, "doc_id").mapInArrow(_full_sets(shingle_words), "id long, shingles array<long>"))
    if not sets.groupBy("id").count().where("count > 1").isEmpty():
        sets = saved(sets.dropDuplicates(["id"]))  # rows with the same doc_id; without any, the sets need no shuffle
    links = saved(_verified(stars, sets, similarity))
    groups = connected_components(links)

    rest = _verified(saved(_pairs_left_apart(members, groups, sets, similarity)), sets, similarity)
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest)
    groups = connected_components(links).withColumnRenamed("node", "id")
    labels = classes.join(groups, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    labels = sized(saved(labels.where("copies > 1 or component_id <> id").select(*same, "component_id")))
    return (
        signed.drop("bands")
        .join(labels, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """The documents without those that nearly repeat a kept one; all columns stay.

    Each row is judged by its text, also where rows share a doc_id. Of a group the row with the smallest doc_id
    stays. Rows without a doc_id all stay. The rows are saved with their numbers, which would else change if a
    lost executor's part were read again.
    """
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    rows = saved(docs.select(number.alias("row"), F.struct("*").alias("document")))
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    groups = near_copy_groups(texts, shingle_words, similarity).select(F.col("doc_id").alias("row"), "component_id")
    groups = saved(groups.join(rows.select("row", "document.doc_id"), "row"))
    first = groups.groupBy("component_id").agg(F.count("*").alias("n"), F.min_by("row", F.struct("doc_id", "row")).alias("first"))
    first = sized(saved(first.where("n > 1").drop("n")))
    dropped = sized(saved(groups.join(first, "component_id").where("row <> first").select("row")))
    return rows.join(dropped, "row", "left_anti").select("document.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), 3, Fraction(85, 100))
