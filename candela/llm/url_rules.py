"""URL filters: only the rules whose rarest literal token occurs in a URL are tried on it.

Each rule is a regular expression with the literal tokens that any URL it fits must contain. The tokens are
counted over all URLs, and each rule is filed under its rarest one. A URL's own tokens then fetch the
few rules that may fit, and only those run their expressions. A rule without tokens is tried on every URL.

Of the site rules that fit, the longest decides. Without one, a URL is blocked if a page pattern fits, else
allowed. A null URL, or one without ``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import read_table, saved, sized

#: Host (with its subdomains), beginning of the path, verdict.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Path segments of pages that hold forms or lists, not texts.
PAGE_SEGMENTS = ["login", "signin", "signup", "register", "cart", "checkout", "search", "tag", "feed", "wp-admin"]

_TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def site_rule(host: str, path: str, verdict: str) -> dict:
    """A rule for a host, its subdomains and the paths that begin with ``path``.

    The last token of a path that doesn't end in a separator may go on in the URL, so it isn't looked up.
    """
    host = host.translate(str.maketrans(_UPPER, _LOWER))
    tokens = re.findall(_TOKEN, host.lower()) + re.findall(_TOKEN, re.sub(_TOKEN + r"\Z", "", path.lower()))
    pattern = rf"\A(?:[^/]*\.)?{re.escape(host)}(?=/|\z){re.escape(path)}"
    return {"rule": host + path, "pattern": pattern, "tokens": tokens, "verdict": verdict}


def page_rule(segment: str) -> dict:
    """A pattern that blocks paths with the given segment."""
    return {"rule": None, "pattern": rf"/{re.escape(segment)}(?:/|\z)", "tokens": re.findall(_TOKEN, segment.lower()), "verdict": "block"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[dict]) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``."""
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path"))
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(_TOKEN), 0))
    found = urls.select("*", F.explode(F.array_append(tokens, "")).alias("token"))  # "" fetches rules without tokens

    table = spark.createDataFrame(
        pd.DataFrame([(i, r["rule"], r["pattern"], r["tokens"] or [""], r["verdict"]) for i, r in enumerate(rules)],
                     columns=["number", "rule", "pattern", "tokens", "verdict"]),
        "number int, rule string, pattern string, tokens array<string>, verdict string",
    )
    looked_up = table.select("number", F.explode("tokens").alias("token"))
    counts = found.join(sized(looked_up.select("token").distinct()), "token").groupBy("token").count()
    rarest = looked_up.join(counts, "token", "left").groupBy("number").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    )
    index = sized(saved(table.drop("tokens").join(rarest, "number")))

    fits = F.coalesce(F.regexp_like(F.concat("host", "path"), F.col("pattern")), F.lit(False))
    tried = found.join(index, "token", "left").where((F.col("token") == "") | fits)
    site = F.when(fits & F.col("rule").isNotNull(), F.struct(F.length("rule").alias("length"), "rule", F.col("verdict").alias("verdict")))
    blocked = F.max(F.coalesce(fits & F.col("rule").isNull() & (F.col("verdict") == "block"), F.lit(False)))
    best = tried.groupBy("row", "page_id", "host", "path").agg(F.max(site).alias("site"), blocked.alias("blocked"))
    verdict = F.coalesce("site.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return best.select("page_id", "host", "path", "site.rule", verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow, and the site rule that decided."""
    rules = [site_rule(*r) for r in SITE_RULES] + [page_rule(s) for s in PAGE_SEGMENTS]
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)
