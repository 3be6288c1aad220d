"""Column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sql_literal(text: str) -> str:
    """``text`` as a quoted SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def json_object(text: Column, schema: str) -> Column:
    """``text`` parsed as one JSON object of the DDL type ``schema``; NULL if it is anything else.

    The parser stops at the end of the first value and would accept what follows it. Inside further
    brackets the whole text must be valid, and it must be the only value between them.
    """
    wrapped = F.concat(F.lit('[{"values":['), text, F.lit("]}]"))
    parsed = F.from_json(wrapped, f"array<struct<values:array<{schema}>>>", {"allowSingleQuotes": "false"})
    only = F.transform(parsed, lambda p: F.when(F.size(p["values"]) == 1, F.get(p["values"], 0)))
    return F.get(only, 0)


def json_string(value: Column) -> Column:
    """The text of a variant that JSON has as a string; NULL for a number or anything else."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def evaluate_once(df: DataFrame, column: Column, name: str) -> DataFrame:
    """``df`` with ``column`` added as ``name``, computed exactly once per row.

    Catalyst moves filters below projections by substituting the projected expression into the
    filter, so an expensive expression (a JSON parse) that several predicates read would run
    once per predicate and once more in the projection. The output of a generator cannot be
    substituted, so the value is produced by exploding a one-element array: one row in, one
    row out, even when the value is NULL.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))
