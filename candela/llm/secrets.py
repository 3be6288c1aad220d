"""Secret scans: strings that look like credentials, by their form or by their entropy.

Three patterns find assignments to telling names, access keys and hexadecimal keys. Beside them, any long string
of the characters that keys are made of is a candidate. A window slides over it, and the Shannon entropy
of the window is kept up to date from the counts of the character that enters and the one that leaves. The string
is reported if some window reaches the limit of its character class, unless the allow-list knows its form.

Spans are in characters of the text, from 0 on, without the end. Null and empty texts have none. All steps are SQL
functions; a match is a row of its own, so a text with very many matches needs no large arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tables import read_table

#: Kind, pattern, its group that must have a least length, and that length.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("entropy", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 0, 20),
]
KINDS = [kind for kind, *_ in PATTERNS]

WINDOW = 20
#: Character class, and the least entropy in bits per character that some window must reach.
#: Twenty random characters have about 3.3 bits if they are hexadecimal and 4.1 if they are of 64 kinds.
CLASSES = [(r"\A[0-9a-fA-F-]+\z", 3.0), (r"\A[A-Z0-9]+\z", 3.5), (r"", 3.8)]
#: Characters that join words, and forms of a word: in capitals, in small letters, or capitalised with a vowel.
_JOINTS, _CAPITALS = "[-_/+=]", r"\A[A-Z]{1,15}\z"
_WORD = r"\A(?:[a-z]{0,15}|(?=[AEIOUY]|[A-Z][a-z]*[aeiouy])[A-Z][a-z]{1,14})\z"
#: Forms of harmless strings: UUIDs, numbers and separators, content digests, keys from public manuals.
ALLOWED = [
    r"\A[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z",
    r"\A[0-9_/+=-]+\z",
    r"\Asha(?:1|256|384|512)[-=]",
    r"EXAMPLE",
]
#: Characters that are taken apart at a time.
_BLOCK = 4096


def harmless(match: Column) -> Column:
    """Does the allow-list know the string, or is it made of words, joined by separators or in camel case?"""
    camel = lambda part: F.forall(F.split(part, "(?<=[a-z])(?=[A-Z])"), lambda word: word.rlike(_WORD))
    joined = F.forall(F.split(match, _JOINTS), lambda part: part.rlike(_CAPITALS) | camel(part))
    return F.when(match.rlike("|".join(ALLOWED)), True).otherwise(joined)


def _n_log_n(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def greatest_entropy(text: Column) -> Column:
    """The greatest Shannon entropy, in bits per character, of any WINDOW characters in a row.

    It is log2(WINDOW) minus the sum of n log2(n) over the window's characters, divided by WINDOW. One
    step changes two of the counts. Null for shorter texts. Long texts are taken in blocks, each with the
    beginning of the next, so that every window lies in one.
    """

    def step(state: Column, enters: Column) -> Column:
        window = state["window"]
        leaves, full = F.substr(window, F.lit(1), F.lit(1)), F.length(window) == WINDOW
        count = lambda char: F.length(window) - F.length(F.replace(window, char, F.lit("")))
        left = F.when(full, _n_log_n(count(leaves)) - _n_log_n(count(leaves) - 1)).otherwise(0.0)
        before = count(enters) - F.when(full & (enters == leaves), 1).otherwise(0)
        total = state["total"] - left + _n_log_n(before + 1) - _n_log_n(before)
        filled = F.length(window) >= WINDOW - 1
        return F.struct(
            F.concat(F.when(full, F.substr(window, F.lit(2))).otherwise(window), enters).alias("window"),
            total.alias("total"),
            F.when(filled, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    first = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("least"))
    least = lambda block: F.aggregate(F.split(block, ""), first, step, lambda s: s["least"])
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), 0)
    following = lambda i: F.coalesce(F.substr(F.get(blocks, i + 1), F.lit(1), F.lit(WINDOW - 1)), F.lit(""))
    lowest = F.array_min(F.transform(blocks, lambda block, i: least(F.concat(block, following(i)))))
    return F.log2(F.lit(float(WINDOW))) - lowest / WINDOW


def _matches(number: int, pattern: str) -> Column:
    """For each match in order: its kind, the length from the end of the last match to its own end, and the match."""
    parts = F.regexp_extract_all("text", F.lit(rf"(?s)\G.*?(?:{pattern})"), 0)
    return F.transform(parts, lambda p: F.struct(
        F.lit(number).alias("kind"), F.length(p).alias("reach"), F.regexp_extract(p, rf"(?:{pattern})\z", 0).alias("match")
    ))


def secret_spans(docs: DataFrame) -> DataFrame:
    """(row, doc_id, kind, start, end, match): the spans of each row of ``docs``, and one with null kind for the row."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = [F.when(F.col("text").rlike(pattern), _matches(i, pattern)) for i, (_, pattern, _, _) in enumerate(PATTERNS)]
    row = F.array(F.struct(F.lit(None).cast("int").alias("kind"), F.lit(0).alias("reach"), F.lit("").alias("match")))
    matches = texts.select("row", "doc_id", F.posexplode(F.concat(row, *(F.coalesce(f, F.slice(row, 1, 0)) for f in found))).alias("number", "m"))
    along = Window.partitionBy("row", "m.kind").orderBy("number")
    spans = matches.select("row", "doc_id", "m.kind", "m.match", F.sum("m.reach").over(along).alias("end"))
    long_enough = F.lit(False)
    for i, (_, pattern, group, least) in enumerate(PATTERNS):
        long_enough = F.when(F.col("kind") == i, F.length(F.regexp_extract("match", pattern, group)) >= least).otherwise(long_enough)
    limit = F.lit(CLASSES[-1][1])
    for form, bits in reversed(CLASSES[:-1]):
        limit = F.when(F.col("match").rlike(form), bits).otherwise(limit)
    random = F.when(F.col("kind") != KINDS.index("entropy"), True).when(harmless(F.col("match")), False).otherwise(greatest_entropy(F.col("match")) >= limit)
    return spans.where(F.col("kind").isNull() | (long_enough & random)).select(
        "row", "doc_id", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match"
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of matches of each pattern, and all spans as kind:start:end in order."""
    base = F.col("kind") < KINDS.index("entropy")
    name = F.get(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("span")))
    listed = lambda spans: F.array_join(F.transform(F.sort_array(F.collect_list(spans)), lambda s: s["span"]), ",")
    return secret_spans(docs).groupBy("row", "doc_id").agg(
        *(F.count(F.when(F.col("kind") == i, 1)).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:-1])),
        listed(F.when(base, span)).alias("base_spans"),
        listed(span).alias("spans"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds what may be a password, token or key."""
    report = secret_report(read_table(spark, data_dir, "documents"))
    return report.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
