"""Removal of boilerplate: lines that stand on many sites.

1. For every distinct line, a HyperLogLog sketch counts the sites (``source``) that have it. Sketches merge while
   they are aggregated, so a line that stands on every page costs each task one sketch.
2. The estimate is off by a few percent at most. Only for lines whose estimate is within MARGIN of the threshold
   the sites are counted exactly.
3. A line on at least ``min_sites`` sites is removed everywhere but in one place, its first.

A document of which no more than a tenth would be left is a copy of other documents rather than a page with
boilerplate. It stays whole; near-duplicate removal is there for it, as two texts that differ in so little
are similar enough. White space does not count here.

Lines are compared without the white space around them, and those without text are neither counted nor
removed. Null texts have no lines, and a null source is no site. Rows with the same doc_id and text count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import read_table, saved, sized

MIN_SITES = 10
MARGIN = 0.2
#: A document stays whole if no more than this share of it is its own.
COPY_SHARE = 0.1
#: Sketches have 2^12 registers; the standard error is 1.6 %.
_REGISTERS = 12


def _print(line: Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for a line."""
    return [F.xxhash64(line).alias("line_1"), F.xxhash64(F.lit("line"), line).alias("line_2")]


def repeated_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Of ``lines`` (line_1, line_2, site, place), those on at least ``min_sites`` sites, with the first place."""
    key = ["line_1", "line_2"]
    spread = saved(
        lines.groupBy(*key)
        .agg(F.hll_sketch_agg("site", F.lit(_REGISTERS)).alias("sites"), F.min("place").alias("first"))
        .select(*key, F.hll_sketch_estimate("sites").alias("sites"), "first")
        .where(F.col("sites") >= min_sites * (1 - MARGIN))
    )
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN))
    exact = lines.join(sized(near.select(*key)), key, "left_semi").select(*key, "site").distinct()
    exact = exact.groupBy(*key).agg(F.count("site").alias("exact"))
    sure = spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select(*key, "first")
    return sure.union(near.join(exact.where(F.col("exact") >= min_sites), key).select(*key, "first"))


def without_repeated_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Per row of ``docs``: a struct ``document`` of its columns, with the text cleaned, n_lines and n_removed."""
    identity = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    split = docs.select(*identity, F.col("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("number", "line"))
    trimmed = F.regexp_replace("line", r"\A\s+|\s+\z", "")
    split = split.withColumn("line", trimmed).where("line <> ''")
    place = F.struct("doc_id", "text_hash", "number").alias("place")
    lines = split.select(*_print(F.col("line")), "site", place)

    repeated = sized(saved(repeated_lines(lines, min_sites)))
    again = lines.join(repeated, ["line_1", "line_2"]).where("place <> first").select("place.*")
    again = saved(again.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "number"))
    removed = sized(again.groupBy("id", "hash").agg(F.collect_set("number").alias("removed")), again)
    whole = docs.select(F.struct("*").alias("document"), F.split("text", "\n").alias("lines"), F.xxhash64("text").alias("text_hash"))
    same = F.col("document.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    printed = lambda column: F.length(F.regexp_replace(column, r"\s+", ""))
    joined = whole.join(removed, same, "left").withColumn("cleaned", text)
    page = printed("cleaned") > COPY_SHARE * printed("document.text")
    joined = joined.withColumn("cleaned", F.when(page, F.col("cleaned")))
    return joined.select(
        F.col("document").withField("text", F.coalesce("cleaned", "document.text")).alias("document"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("cleaned").isNotNull(), F.size("removed")).otherwise(0).cast("long").alias("n_removed"),
    )


def drop_repeated_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The documents without repeated lines, with ``n_chars`` brought up to date if they have it."""
    cleaned = without_repeated_lines(docs, min_sites).select("document.*")
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else cleaned


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sites, and how many it lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return without_repeated_lines(docs).select("document.doc_id", "document.text", "n_lines", "n_removed")
