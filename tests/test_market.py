"""Market studies, refresh variants and the topic's history against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics
import time
from collections import defaultdict

import numpy as np
import pytest

from candela.operators import direction, market
from candela.operators.indicators import compute_features
from candela.plans import feature_sql, jobs
from candela.plans import market_queries as q
from candela.plans.feature_queries import features, stored_bars
from candela.plans.store_queries import open_store
from candela.plans.tables import read_payloads, read_tracked
from candela.schemas import BAR_COLUMNS, BAR_SCHEMA, FEATURE_COLUMNS, PRICE_COLUMNS
from candela.streaming.jobs import read_topic, run_to_end
from candela.streaming.topic import decode_bars
from tests.conftest import assert_matches_sql, assert_rows_match, data_dir, duck
from tests.test_topic import brute_decode


@pytest.mark.parametrize("query, sql", [(q.market_breadth, feature_sql.MARKET_BREADTH_SQL), (q.period_features, feature_sql.PERIOD_FEATURES_SQL)])
def test_against_sql(spark, query, sql):
    assert_matches_sql(query(spark, data_dir("odd")), data_dir("odd"), sql, rel=1e-9, absolute=1e-7)


def by_symbol(df):
    series = defaultdict(list)
    for r in df.orderBy("symbol", "date").collect():
        series[r.symbol].append(r)
    return series


def test_trades(spark):
    expected = []
    for symbol, rows in by_symbol(features(spark, data_dir("odd"))).items():
        for strategy, column in (("rsi", "rsi_signal"), ("band", "bb_signal")):
            held = None
            for r, following in zip(rows, rows[1:]):
                if not following.open or following.open <= 0:
                    continue
                if r[column] == "oversold" and held is None:
                    held = [strategy, symbol, following.date, following.open]
                elif r[column] == "overbought" and held:
                    expected.append((*held, following.date, following.open, (following.open / held[3] - 1) * 100))
                    held = None
            if held:
                expected.append((*held, None, None, None))
    assert_rows_match([tuple(r) for r in q.backtest_signals(spark, data_dir("odd")).collect()], expected)


def test_risk(spark):
    series = {s: [r for r in rows if r.close and r.close > 0] for s, rows in by_symbol(stored_bars(spark, data_dir("odd"))).items()}
    changes = {s: {b.date: (b.close - a.close) / a.close * 100 for a, b in zip(rows, rows[1:])} for s, rows in series.items()}
    market_change = defaultdict(list)
    for own in changes.values():
        for day, change in own.items():
            market_change[day].append(change)
    expected = []
    for symbol, rows in series.items():
        own = list(changes[symbol].values())
        others = [statistics.fmean(market_change[day]) for day in changes[symbol]]
        volatility = statistics.stdev(own) if len(own) > 1 else None
        beta = statistics.covariance(own, others) / statistics.variance(others) if len(own) > 1 else None
        peak, worst = None, (0.0, None, None, None)
        for r in rows:
            peak = r if peak is None or r.close > peak.close else peak
            fall = (peak.close - r.close) / peak.close * 100
            worst = (fall, peak.date, r.date, peak.close) if fall > worst[0] else worst
        back = next((r.date for r in rows if worst[2] and r.date > worst[2] and r.close >= worst[3]), None)
        expected += [(symbol, volatility, beta, *worst[:3], back)] if rows else []
    assert_rows_match([tuple(r) for r in q.risk_report(spark, data_dir("odd")).collect()], expected, rel=1e-7)


def test_macd(spark):
    expected = []
    for symbol, rows in by_symbol(stored_bars(spark, data_dir("odd"))).items():
        fast = slow = signal = side = None
        for r in rows:
            cross = "none"
            if r.close is not None:
                step = lambda old, new, span: new if old is None else old + (new - old) * 2 / (span + 1)
                fast, slow = step(fast, r.close, 12), step(slow, r.close, 26)
                signal, before = step(signal, fast - slow, 9), side
                side = fast - slow - signal
                if before is not None:
                    cross = "up" if side > 0 >= before else "down" if side < 0 <= before else "none"
            expected.append((symbol, r.date, fast, slow, None if fast is None else fast - slow, signal, cross))
    assert_rows_match([tuple(r) for r in q.macd(spark, data_dir("odd")).collect()], expected, absolute=1e-7)


def test_direction_is_learned(spark):
    """Made-up closes that rise after an RSI below 50 and fall after one above."""
    rng, rows = random.Random(2), []
    for symbol in range(12):
        closes = [100.0]
        for day in range(900):
            moves = [b - a for a, b in zip(closes[-15:], closes[-14:])]
            low = sum(m for m in moves if m > 0) < sum(-m for m in moves if m < 0)
            closes.append(closes[-1] * (1 + (1 if low else -1) * rng.uniform(0.001, 0.03)))
        rows += [(dt.date(2020, 1, 1) + dt.timedelta(day), c, c, c, c, 10.0, f"S{symbol}") for day, c in enumerate(closes)]
    feat = compute_features(spark.createDataFrame(rows, BAR_SCHEMA)).cache()
    start = dt.date(2020, 1, 1) + dt.timedelta(841)
    model = direction.learn_direction(feat, start)
    found = direction.predict_direction(feat, model).join(feat, ["symbol", "date"]).where(feat.date >= start).collect()
    assert sum((r.p_up > 0.5) == (r.rsi_14 < 50) for r in found) > 0.9 * len(found) and len(found) == 720
    assert direction.learn_direction(feat, dt.date(2020, 1, 1)) is None
    assert {r.p_up for r in direction.predict_direction(feat, None).collect()} == {0.5}


def decoded_records(*tables):
    """(symbol, date, published_at, msg_id, numbers, partition) of every distinct record, or None for a bad one."""
    con, seen = duck(data_dir("odd")), {}
    for table in tables:
        rows = con.execute(f"SELECT msg_id, published_at, topic_partition, value FROM '{data_dir('odd')}/{table}.parquet'").fetchall()
        for msg_id, published, partition, value in rows:
            bar = brute_decode(value)
            seen.setdefault(msg_id, (published, msg_id, partition, (bar[2], bar[1], tuple(bar[3])) if bar else None))
    return sorted(seen.values(), key=lambda r: r[:2])


def test_health(spark):
    counts, last = defaultdict(lambda: [0] * 6), {}
    for published, _, partition, bar in decoded_records("messages"):
        row = counts[published.date(), partition]
        row[0] += 1
        if bar is None:
            row[1] += 1
            continue
        before, last[bar[:2]] = last.get(bar[:2]), bar[2]
        row[2 if before is None else 4 if before == bar[2] else 5] += 1
        row[3] += before is None and published.date() > bar[1]
    assert_rows_match([tuple(r) for r in q.topic_health(spark, data_dir("odd")).collect()], [(*k, *v) for k, v in counts.items()])


def test_versions_over_two_landings(spark):
    bars = defaultdict(dict)
    for published, _, _, bar in decoded_records("messages", "later_messages"):
        if bar:
            bars[bar[:2]][published] = bar[2]  # of equal times the highest id comes last
    expected = []
    for key, published in bars.items():
        runs = []
        for moment, numbers in sorted(published.items()):
            if runs and runs[-1][0] == numbers:
                runs[-1][2] += 1
            else:
                runs.append([numbers, moment, 1])
        ends = [run[1] for run in runs[1:]] + [None]
        expected += [(*key, n + 1, *numbers, start, end, count) for n, ((numbers, start, count), end) in enumerate(zip(runs, ends))]
    assert_rows_match([tuple(r) for r in q.bar_versions(spark, data_dir("odd")).collect()], expected)


def made_up_records():
    """Late, corrected and repeated bars of two symbols."""
    rng, records = random.Random(5), []
    for msg_id in range(220):
        day = max(1, min(60, msg_id // 4 + rng.randrange(-25, 3)))
        body = {"date": str(dt.date(2024, 1, 1) + dt.timedelta(day)), "symbol": rng.choice("AB"), "open": 5.0, "high": 9.0, "low": 1.0,
                "close": rng.choice([None, 2.0, 3.0, 4.5] * 6 + [40.0]), "volume": rng.choice([10.0, 90.0])}
        records.append((msg_id, "t", 0, dt.datetime(2024, 5, 1) + dt.timedelta(minutes=msg_id // 2), None, json.dumps(body)))
    rng.shuffle(records)
    return records


def features_when_new(spark, decoded):
    """The ordinary features of each bar over what was known when the first of the ``decoded`` rows had it."""
    known, snapshots, moments = {}, [], {}
    for r in decoded:
        is_new = (r.symbol, r.date) not in known
        known[r.symbol, r.date] = tuple(r[c] for c in PRICE_COLUMNS)
        if is_new:
            moments[f"{r.symbol} {r.date}"] = r.published_at
            snapshots += [(day, *numbers, f"{r.symbol} {r.date}") for (s, day), numbers in known.items() if s == r.symbol and day <= r.date]
    ordinary = compute_features(spark.createDataFrame(snapshots, BAR_SCHEMA)).collect()
    return [(moments[r.symbol], *(r.symbol[0] if c == "symbol" else r[c] for c in FEATURE_COLUMNS)) for r in ordinary if r.symbol[2:] == str(r.date)]


def in_order(decoded):
    return sorted(decoded.distinct().collect(), key=lambda r: (r.published_at, r.msg_id))


def test_history_grows_and_is_restated(spark):
    d = data_dir("odd")
    store = open_store(spark, d, "extend_test")
    payloads, tracked = read_payloads(spark, d), read_tracked(spark, d)
    old = {(r.symbol, r.date): r for r in store.bars().collect()}
    kept = {r.symbol for r in tracked.collect()}
    fresh = {(r.symbol, r.date): r for r in jobs.pl.ingest_bars(payloads, tracked).collect()}
    factor, first = {}, {}
    for symbol, day in sorted(fresh):
        first.setdefault(symbol, day)
        a, b = fresh[symbol, day].close, old[symbol, day].close if (symbol, day) in old else None
        if a and b and a > 0 and b > 0:
            factor.setdefault(symbol, a / b)
    expected = [(*(r[c] for c in BAR_COLUMNS), "payload", 1.0) for r in fresh.values()]
    for (symbol, day), r in old.items():
        if symbol in kept and (symbol not in first or day < first[symbol]):
            f = factor.get(symbol, 1.0)
            scaled = [None if r[c] is None else r[c] / f if c == "volume" else r[c] * f for c in PRICE_COLUMNS]
            expected.append((day, *scaled, symbol, "stored", f))
    assert_rows_match([tuple(r) for r in jobs.extend_history(store, payloads, tracked).collect()], expected)
    before = [tuple(r) for r in store.bars().collect()]
    assert len(before) == len(expected)
    jobs.extend_history(store, payloads, tracked)
    assert_rows_match([tuple(r) for r in store.bars().collect()], before)


def test_changes_turn_the_old_table_into_the_new(spark):
    d = data_dir("odd")
    store = open_store(spark, d, "changes_test")
    jobs.process(store)
    jobs.load(store)
    rows = lambda df: {(r.symbol, r.date): r for r in df.collect()}
    before = rows(store.published())
    changes = rows(jobs.publish_changes(store, read_payloads(spark, d), read_tracked(spark, d)))
    after, want = rows(store.published()), rows(store.features())
    assert_rows_match([tuple(r[c] for c in FEATURE_COLUMNS) for r in after.values()], [tuple(r) for r in want.values()])
    assert {key for key, r in changes.items() if r.change == "removed"} == set(before) - set(want)
    assert {key for key, r in changes.items() if r.change == "added"} == set(want) - set(before)
    assert all(after[key] == before[key] for key in set(after) - set(changes))
    assert jobs.publish_changes(store, read_payloads(spark, d), read_tracked(spark, d)).count() == 0
    assert market.market_breadth(store.published()).count() > 0
