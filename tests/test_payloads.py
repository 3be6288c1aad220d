"""Payload classifying and unnesting, against a plain-Python reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest

from candela.plans import ingest_queries as q
from candela.schemas import PAYLOAD_SCHEMA
from candela.sources import payloads as pl
from tests.conftest import assert_rows_match, data_dir, duck

NUMBER = re.compile(r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$")


def _date_ok(k: str) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", k):
        return False
    try:
        dt.date.fromisoformat(k)
        return True
    except ValueError:
        return False


def brute_classify(status, body):
    """(kind, rows) for one payload, written directly from the acceptance rules."""
    if status >= 400:
        return "http_error", []
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "not_json", []
    series = doc.get("Time Series (Daily)")
    if series is None:
        return "no_series", []
    if len(series) == 0:
        return "empty_series", []
    if any(not _date_ok(k) for k in series):
        return "bad_date", []
    if any(not isinstance(v, dict) or len(v) != 5 for v in series.values()):
        return "bad_fields", []
    rows = []
    for k, v in series.items():
        vals = list(v.values())
        if any(not isinstance(x, str) or not NUMBER.match(x) for x in vals):
            return "bad_number", []
        nums = [float(x) for x in vals]
        rows.append((dt.date.fromisoformat(k), *[None if math.isnan(x) else x for x in nums]))
    return None, rows


def _payload_rows(folder):
    return duck(folder).execute("SELECT fetch_id, symbol, status, body FROM payloads").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_parse_and_reject_match_brute_force(spark, folder):
    d = data_dir(folder)
    want_bars, want_rejects = [], []
    for fetch_id, symbol, status, body in _payload_rows(d):
        kind, rows = brute_classify(status, body)
        if kind is None:
            want_bars += [(fetch_id, r[0], *r[1:], symbol) for r in rows]
        else:
            want_rejects.append((fetch_id, symbol, status, kind))
    got_bars = [tuple(r) for r in q.parse_payloads(spark, d).collect()]
    assert_rows_match(got_bars, want_bars)
    got = [tuple(r)[:4] for r in q.reject_payloads(spark, d).collect()]
    assert_rows_match(got, want_rejects)
    assert want_rejects, "the tables hold failing payloads"


# Made-up provider responses for the test, one per failure kind.
GOOD = json.dumps(
    {
        "meta": {"symbol": "aaa"},
        "Time Series (Daily)": {
            "2024-01-03": {"1. open": "10.0", "2. high": "12.5", "3. low": "10.0", "4. close": "12.0", "5. volume": "100"},
            "2024-01-02": {"1. open": "10.0", "2. high": "10.5", "3. low": "9.5", "4. close": "10.0", "5. volume": "100"},
        },
    }
)


def _series(days):
    return json.dumps({"Time Series (Daily)": days})


DAY = {"o": "1", "h": "2", "l": "0.5", "c": "1.5", "v": "10"}
HAND = [
    (1, "AAA", 200, GOOD, None),
    (2, "BBB", 500, GOOD, "http_error"),
    (3, "CCC", 200, "not json", "not_json"),
    (4, "DDD", 200, None, "not_json"),
    (5, "EEE", 200, '{"Note": "rate limited"}', "no_series"),
    (6, "FFF", 200, '{"error": "unknown symbol"}', "no_series"),
    (7, "GGG", 200, _series({"junk": DAY}), "bad_date"),
    (8, "HHH", 200, _series({}), "empty_series"),
    (9, "III", 200, _series({"2024-01-02": {"o": "1", "h": "2", "l": "0.5", "c": "1.5"}}), "bad_fields"),
    (10, "JJJ", 200, _series({"2024-01-02": {**DAY, "c": "abc"}}), "bad_number"),
    (11, "KKK", 200, '{"Note": ""}', "no_series"),
    (12, "LLL", 200, _series({"2024-02-30": DAY}), "bad_date"),
    (13, "MMM", 200, _series({"2024-01-02": "abc"}), "bad_fields"),
    (14, "NNN", 200, '{"Time Series (Daily)": {"2024-01-02": {"o": "1"', "not_json"),
    (15, "OOO", 200, "[1, 2]", "not_json"),
    (16, "PPP", 200, _series({"2024-01-02": {**DAY, "c": "1.5d"}}), "bad_number"),
    (18, "RRR", 200, _series({"2024-01-02": {f"field {i}": "1" for i in range(5000)}}), "bad_fields"),
    (19, "SSS", 200, _series({"2024-01-02": {**DAY, "c": "\\\n" * 10_000}}), "bad_number"),
    (20, "TTT", 200, _series({"2024-01-02": {**DAY, "c": 1.5}}), "bad_number"),
    (21, "UUU", 200, _series({"2024-01-02": {**DAY, "c": None}}), "bad_number"),
    (17, "QQQ", 399, _series({"2024-01-02": {**DAY, "c": " 12.3400 "}}), None),
]


def _hand_df(spark):
    rows = [(f, s, dt.datetime(2024, 1, 4, 17, 0, f), st, b) for f, s, st, b, _ in HAND]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_hand_payloads(spark):
    df = _hand_df(spark)
    rejected = {r.fetch_id: (r.reason_kind, r.reason) for r in pl.reject_payloads(df).collect()}
    for fetch_id, _, _, _, kind in HAND:
        assert rejected.get(fetch_id, (None,))[0] == kind, fetch_id
    assert rejected[5][1] == "rate limited"
    assert rejected[6][1] == '{"error": "unknown symbol"}'
    assert rejected[11][1] == '{"Note": ""}'
    bars = sorted(tuple(r) for r in pl.parse_payloads(df).collect())
    assert bars == [
        (1, dt.date(2024, 1, 2), 10.0, 10.5, 9.5, 10.0, 100.0, "AAA"),
        (1, dt.date(2024, 1, 3), 10.0, 12.5, 10.0, 12.0, 100.0, "AAA"),
        (17, dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 12.34, 10.0, "QQQ"),
    ]


def test_latest_attempt_of_tracked_symbols_only(spark):
    rows = [
        (1, "AAA", dt.datetime(2024, 1, 4, 17, 0, 0), 200, '{"Note": "rate limited"}'),
        (2, "AAA", dt.datetime(2024, 1, 4, 17, 1, 0), 200, GOOD),
        (3, "BBB", dt.datetime(2024, 1, 4, 17, 0, 0), 200, GOOD),
        (4, "BBB", dt.datetime(2024, 1, 4, 17, 1, 0), 503, None),
        (5, "ccc", dt.datetime(2024, 1, 4, 17, 0, 0), 200, GOOD),
        (6, "DDD", dt.datetime(2024, 1, 4, 17, 0, 0), 200, '{"Note": "x"}'),
        (7, "DDD", dt.datetime(2024, 1, 4, 17, 0, 0), 200, GOOD),
    ]
    payloads = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    tracked = spark.createDataFrame([("AAA",), ("BBB",), ("BBB",), ("CCC",), ("DDD",), ("EEE",)], "symbol string")
    bars = pl.ingest_bars(payloads, tracked)
    assert sorted(r.symbol for r in bars.collect()) == ["AAA", "AAA", "DDD", "DDD"]
    rej = [tuple(r) for r in pl.refresh_rejections(payloads, tracked).collect()]
    assert [(r[0], r[1], r[3]) for r in rej] == [("BBB", 4, "http_error")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keep_tracked_matches_expected_sql(spark, folder):
    from tests.conftest import assert_matches_sql

    d = data_dir(folder)
    assert_matches_sql(q.keep_tracked(spark, d), d, q.KEEP_TRACKED_SQL, rel=0, absolute=0)


@pytest.mark.parametrize(
    "body, kind",
    [
        (GOOD + "\n", None),
        ("\n" + GOOD, None),
        (GOOD + GOOD, "not_json"),
        (GOOD + " and more", "not_json"),
        ("{'Note': 'x'}", "not_json"),
        ('{"Time Series (Daily)": "soon"}', "no_series"),
        (_series({"2024-01-02": {**DAY, "c": 1.5}}), "bad_number"),
        (_series({"2024-01-02": {**DAY, "c": None}}), "bad_number"),
    ],
)
def test_bodies_must_be_one_strict_json_object(spark, body, kind):
    # Made-up provider responses for the test.
    rows = spark.createDataFrame([(1, "AAA", dt.datetime(2024, 1, 5), 200, body)], PAYLOAD_SCHEMA)
    assert [r.reason_kind for r in pl.classify_payloads(rows).collect()] == [kind]
