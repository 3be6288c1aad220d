"""Decoding the bar topic, against a plain-Python decoder of the same records."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

import pytest

from candela.plans import topic_queries as q
from candela.plans.feature_queries import spikes, stored_bars
from candela.streaming import topic
from tests.conftest import assert_rows_match, data_dir, duck

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?")
PRICES = ("open", "high", "low", "close", "volume")


def brute_decode(value):
    """(date text, date, symbol, five numbers) or None, straight from the record rules."""
    if value is None:
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    sym, day = doc.get("symbol"), doc.get("date")
    if not isinstance(sym, str) or not isinstance(day, str) or not DATE.fullmatch(day):
        return None
    try:
        date = dt.date.fromisoformat(day[:10])
    except ValueError:
        return None

    def num(v):
        if isinstance(v, bool) or not isinstance(v, (int, float)) or math.isnan(v):
            return None
        return float(v)

    return day, date, sym, [num(doc.get(c)) for c in PRICES]


def _records(folder):
    return duck(folder).execute("SELECT msg_id, published_at, value FROM messages").fetchall()


def _plain(x: float) -> str:
    text = repr(x)
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
        if "." not in text:
            text += ".0"
    return text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_quarantine_latest_and_tape(spark, folder):
    d = data_dir(folder)
    good, bad, lines = {}, {}, []
    newest = {}
    for msg_id, published, value in _records(d):
        dec = brute_decode(value)
        if dec is None:
            bad[msg_id] = (msg_id, published, value)
            continue
        day, date, sym, nums = dec
        good[msg_id] = (msg_id, published, date, sym, *nums)
        close, vol = nums[3], nums[4]
        lines.append(
            (msg_id, f"[{sym}] {day} | close={'nan' if close is None else _plain(close)} "
                     f"vol={'nan' if vol is None else format(vol, '.0f')}")
        )
        key = (sym, date)
        rank = (published, msg_id)
        if key not in newest or rank > newest[key][0]:
            newest[key] = (rank, (sym, date, *nums, published, msg_id))

    assert_rows_match([tuple(r) for r in q.subscribe_bars(spark, d).collect()], list(good.values()))
    assert_rows_match([tuple(r) for r in q.quarantined_messages(spark, d).collect()], list(bad.values()))
    assert set(good).isdisjoint(bad)
    assert_rows_match(
        [tuple(r) for r in q.latest_bars_from_messages(spark, d).collect()],
        [v for _, v in newest.values()],
    )
    assert_rows_match([tuple(r) for r in q.ticker_tape(spark, d).collect()], lines)


def test_publish_round_trip(spark):
    d = data_dir("odd")
    published = q.publish_bars(spark, d)
    got = []
    for key, value in published.collect():
        doc = json.loads(value)
        assert list(doc) == ["date", "symbol", *PRICES]
        assert key == doc["symbol"]
        got.append((dt.date.fromisoformat(doc["date"]), *[doc[c] for c in PRICES], doc["symbol"]))
    want = [tuple(r) for r in stored_bars(spark, d).collect()]
    assert_rows_match(got, want, rel=0, absolute=0)


def test_json_records_round_trip(spark):
    d = data_dir("sf0.01")
    rows = [tuple(r) for r in spikes(spark, d).collect()]
    values = [json.loads(r.value) for r in q.json_records(spark, d).collect()]
    assert all(list(v) == ["symbol", "date", "volume", "avg_volume_20", "gap_pct"] for v in values)
    assert_rows_match([tuple(v.values()) for v in values], rows, rel=0, absolute=0)


def test_ticker_formats(spark):
    from candela.streaming.topic import ticker_tape

    # Made-up topic records for the test, including bad ones.
    values = [
        '{"date": "2024-01-02", "symbol": "AAA", "open": 10.0, "high": 10.5, "low": 9.5, "close": 10.0, "volume": 100.0}',
        '{"date": "2024-01-02 00:00:00", "symbol": "aaa", "close": 0.0005, "volume": 2.5}',
        '{"date": "2024-01-03", "symbol": "BBB", "close": NaN, "volume": 3.5}',
        '{"date": "2024-01-03", "symbol": "CCC", "close": 12345678.9}',
        '{"date": "2024-01-03", "symbol": 417, "close": 1.0}',
        '{"date": "2024-13-03", "symbol": "DDD", "close": 1.0}',
        '{"date": "2024-01-03", "symbol": "EEE"} trailing',
        "heartbeat",
        "",
        None,
    ]
    rows = [(i, "bars-raw", 0, dt.datetime(2024, 1, 4), None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(
        rows, "msg_id long, topic string, topic_partition int, published_at timestamp, msg_key string, value string"
    )
    got = sorted(tuple(r) for r in ticker_tape(df).collect())
    assert got == [
        (0, "[AAA] 2024-01-02 | close=10.0 vol=100"),
        (1, "[aaa] 2024-01-02 00:00:00 | close=0.0005 vol=2"),
        (2, "[BBB] 2024-01-03 | close=nan vol=4"),
        (3, "[CCC] 2024-01-03 | close=12345678.9 vol=nan"),
    ]


def test_kafka_rows_map_to_landed_records(spark):
    from candela.streaming.topic import decode_bars, records_from_kafka

    # Made-up rows shaped like the Kafka source's output.
    value = b'{"date": "2024-01-02", "symbol": "AAA", "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 10.0}'
    rows = [
        (b"AAA", value, "bars-raw", 0, 7, dt.datetime(2024, 1, 2, 21)),
        (None, value, "bars-raw", 3, 7, dt.datetime(2024, 1, 2, 22)),
    ]
    raw = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    records = records_from_kafka(raw)
    assert records.columns == ["msg_id", "topic", "topic_partition", "published_at", "msg_key", "value"]
    got = sorted(tuple(r) for r in records.select("msg_id", "topic_partition", "msg_key").collect())
    assert got == [(7, 0, "AAA"), ((3 << 48) + 7, 3, None)]
    assert decode_bars(records).count() == 2


def test_publish_as_text_lines(spark):
    from candela.plans.tables import run_folder
    from candela.streaming.topic import publish_bars

    d = data_dir("odd")
    sink = run_folder(spark, "test_text_topic")
    bars = stored_bars(spark, d)
    publish_bars(bars, sink, fmt="text")
    lines = [json.loads(r.value) for r in spark.read.text(sink).collect()]
    assert len(lines) == bars.count()
    assert all(list(v) == ["date", "symbol", *PRICES] for v in lines)


def test_values_must_be_one_strict_json_object(spark):
    from candela.schemas import MESSAGE_SCHEMA
    from candela.streaming.topic import subscribe_bars

    # Made-up topic records for the test.
    good = '{"date": "2024-01-02", "symbol": "AAA", "close": 1.5}'
    values = {good: True, good + "\n": True, "\n " + good: True, good + good: False, good + " x": False, good + "}": False,
              good.replace('"symbol"', "'symbol'"): False, good[:-1]: False, f"{good},{good}": False, f"{good}],[{good}": False,
              f'{good}, "more": 1': False}
    at = dt.datetime(2024, 1, 5)
    rows = [(i, "bars-raw", 0, at, None, value) for i, value in enumerate(values)]
    got = {r.msg_id for r in subscribe_bars(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert got == {i for i, ok in enumerate(values.values()) if ok}


def test_only_a_top_level_string_counts_as_symbol(spark):
    from candela.schemas import MESSAGE_SCHEMA

    body = {"date": "2024-01-02", "open": 1.0, "high": 2.0, "low": 1.0, "close": 1.5, "volume": 10.0}
    values = [{"symbol": 5, "meta": {"symbol": "A"}}, {"symbol": None, "note": '"symbol": "A"'}, {"meta": {"symbol": "A"}}, {"symbol": "5", "meta": {"symbol": 7}}]
    rows = [(i, "t", 0, dt.datetime(2024, 1, 3), None, json.dumps({**v, **body})) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert [(r.msg_id, r.symbol) for r in topic.decode_bars(records).collect()] == [(3, "5")]
    assert sorted(r.msg_id for r in topic.quarantined_messages(records).collect()) == [0, 1, 2]
