"""Provider payloads: decide whether each response is usable, and unnest the good ones.

A good body is a JSON object whose ``Time Series (Daily)`` object maps each ``yyyy-MM-dd`` date to
an object of exactly five string values: open, high, low, close and volume, **by position**
(their key names are not trusted). A payload fails as a whole; other payloads carry on.

The body is read as a map of key to raw JSON text, and the series in it as a map of date to raw text,
which keeps the provider's field order. Each day is parsed again into a map of typed values that
come out in that order; only those that JSON has as strings count. A day that is not an object then
fails as ``bad_fields`` rather than spoiling the whole parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import evaluate_once, json_object, json_string
from candela.functions.rounding import nan_to_null
from candela.operators.bars import keep_tracked
from candela.schemas import BAR_COLUMNS, PRICE_COLUMNS

SERIES_KEY = "Time Series (Daily)"
FIELDS_PER_DAY = len(PRICE_COLUMNS)
HTTP_ERROR_FROM = 400

# A calendar date written as yyyy-MM-dd.
DATE_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A plain decimal or scientific number, or nan / inf / infinity, as a provider writes values.
NUMBER_PATTERN = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"

# Failure kinds, in the order they are tested.
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
NO_SERIES = "no_series"
EMPTY_SERIES = "empty_series"
BAD_DATE = "bad_date"
BAD_FIELDS = "bad_fields"
BAD_NUMBER = "bad_number"


def _valid_date(key: Column) -> Column:
    return key.rlike(DATE_KEY_PATTERN) & F.try_to_date(key, "yyyy-MM-dd").isNotNull()


def _valid_number(value: Column) -> Column:
    return F.coalesce(value.rlike(NUMBER_PATTERN) & value.try_cast("double").isNotNull(), F.lit(False))


def _unique_days(entries: Column) -> Column:
    # A date repeated inside one series keeps its last value, as a JSON object reader does.
    keys = F.transform(entries, lambda e: e["key"])
    newest_first = F.reverse(entries)
    reversed_keys = F.reverse(keys)
    last_only = F.filter(
        newest_first, lambda e, i: F.array_position(reversed_keys, e["key"]) == i + 1
    )
    has_repeats = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_repeats, F.reverse(last_only)).otherwise(entries)


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``reason_kind`` and ``reason`` (NULL when accepted) and ``_days``.

    ``_days`` is the series as an array of (day, values) in provider order, values as text.
    """
    body = F.col("body")
    parsed = evaluate_once(payloads, json_object(body, "map<string,string>"), "_j")
    parsed = evaluate_once(parsed, F.from_json(F.col("_j")[SERIES_KEY], "map<string,string>"), "_series")

    series = F.col("_series")
    days = F.transform(
        _unique_days(F.map_entries(series)),
        lambda e: F.struct(
            e["key"].alias("day"),
            F.transform(F.map_values(F.from_json(e["value"], "map<string,variant>")), json_string).alias("vals"),
        ),
    )
    with_days = evaluate_once(parsed, days, "_days")

    is_object = F.col("_j").isNotNull()
    d = F.col("_days")
    bad_dates = F.filter(d, lambda x: ~_valid_date(x["day"]))
    bad_fields = F.filter(d, lambda x: F.coalesce(F.size(x["vals"]), F.lit(-1)) != FIELDS_PER_DAY)
    bad_numbers = F.filter(d, lambda x: F.exists(x["vals"], lambda v: ~_valid_number(v)))

    def first_day(arr: Column) -> Column:
        return F.element_at(arr, 1)["day"]

    kind = (
        F.when(F.col("status") >= HTTP_ERROR_FROM, F.lit(HTTP_ERROR))
        .when(~is_object, F.lit(NOT_JSON))
        .when(series.isNull(), F.lit(NO_SERIES))
        .when(F.size(series) == 0, F.lit(EMPTY_SERIES))
        .when(F.size(bad_dates) > 0, F.lit(BAD_DATE))
        .when(F.size(bad_fields) > 0, F.lit(BAD_FIELDS))
        .when(F.size(bad_numbers) > 0, F.lit(BAD_NUMBER))
    )
    kinds = with_days.select("*", kind.alias("reason_kind"))

    k = F.col("reason_kind")
    note = F.nullif(F.col("_j")["Note"], F.lit(""))
    reason = (
        F.when(k == HTTP_ERROR, F.format_string("HTTP status %d", F.col("status")))
        .when((k == NOT_JSON) & body.isNull(), F.lit("no response body"))
        .when(k == NOT_JSON, F.lit("response body is not a JSON object"))
        .when(k == NO_SERIES, F.coalesce(note, body))
        .when(k == EMPTY_SERIES, F.lit("the daily series holds no days"))
        .when(k == BAD_DATE, F.concat(F.lit("not a yyyy-MM-dd date: "), first_day(bad_dates)))
        .when(
            k == BAD_FIELDS,
            F.concat(F.lit(f"a day without exactly {FIELDS_PER_DAY} fields: "), first_day(bad_fields)),
        )
        .when(k == BAD_NUMBER, F.concat(F.lit("a value that is not a number on "), first_day(bad_numbers)))
    )
    return kinds.select("*", reason.alias("reason")).drop("_j", "_series")


def classified_bars(classified: DataFrame, *keep: str) -> DataFrame:
    """The bars of the accepted payloads among classified ones; ``keep`` names extra columns."""
    accepted = classified.filter(F.col("reason_kind").isNull())
    day = accepted.select(*keep, "symbol", F.explode("_days").alias("_d"))
    values = [
        nan_to_null(F.col("_d.vals").getItem(i).try_cast("double")).alias(name)
        for i, name in enumerate(PRICE_COLUMNS)
    ]
    return day.select(*keep, F.try_to_date(F.col("_d.day"), "yyyy-MM-dd").alias("date"), *values, "symbol")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One bar per date of every accepted payload, with its ``fetch_id``.

    The symbol is the one that was requested, never the one the body claims.
    """
    return classified_bars(classify_payloads(payloads), "fetch_id")


def reject_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload that fails, with the first failure kind that applies and a reason."""
    return (
        classify_payloads(payloads)
        .filter(F.col("reason_kind").isNotNull())
        .select("fetch_id", "symbol", "status", "reason_kind", "reason")
    )


def latest_payloads(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Each tracked symbol's latest request (ties: the higher ``fetch_id``); older attempts and
    untracked symbols are left out.

    ``row_number() == 1`` plans as a group limit that Spark also applies before the shuffle, so
    a symbol with many attempts sends only its best row per task across the network.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("requested_at").desc(), F.col("fetch_id").desc())
    return (
        keep_tracked(payloads, tracked)
        .withColumn("_attempt", F.row_number().over(newest))
        .filter(F.col("_attempt") == 1)
        .drop("_attempt")
    )


def ingest_bars(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """The bars an ingest run lands: each tracked symbol's latest payload, when it is accepted."""
    return classified_bars(classify_payloads(latest_payloads(payloads, tracked))).select(*BAR_COLUMNS)


def refresh_rejections(payloads: DataFrame, tracked: DataFrame) -> DataFrame:
    """Tracked symbols whose latest payload failed, with the kind of failure."""
    return (
        classify_payloads(latest_payloads(payloads, tracked))
        .filter(F.col("reason_kind").isNotNull())
        .select("symbol", "fetch_id", "status", "reason_kind", "reason")
    )
