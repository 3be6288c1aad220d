"""Indicator values on hand-checkable series, edge cases, properties and plan shape."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candela.operators import reports
from candela.operators.bars import current_bars, missing_days
from candela.operators.indicators import compute_features
from candela.schemas import BAR_SCHEMA, FEATURE_COLUMNS, LANDED_BAR_SCHEMA

FIVE_BARS = [
    ("2024-01-02", 10.0, 10.5, 9.5, 10.0, 100.0),
    ("2024-01-03", 10.0, 12.5, 10.0, 12.0, 100.0),
    ("2024-01-04", 12.1, 12.2, 10.8, 11.0, 400.0),
    ("2024-01-05", 11.0, 11.5, 10.5, 11.0, 1000.0),
    ("2024-01-08", 10.0, 10.2, 7.9, 8.0, 100.0),
]

# sma_20, avg_volume_20, bb_upper, bb_lower, bb_width, bb_signal, rsi_14, rsi_signal,
# volume_spike, price_gap_pct, gap_flag
FIVE_EXPECTED = [
    (10, 100, None, None, None, "neutral", 100, "overbought", False, None, None),
    (11, 100, 13.828427, 8.171573, 0.514259, "neutral", 100, "overbought", False, 0, False),
    (11, 200, 13, 9, 0.363636, "neutral", 66.666667, "neutral", False, 0.833333, False),
    (11, 400, 12.632993, 9.367007, 0.296908, "neutral", 66.666667, "neutral", True, 0, False),
    (10.4, 340, 13.43315, 7.36685, 0.583298, "neutral", 33.333333, "neutral", False, -9.090909, True),
]


def _bars(spark, rows, symbol="AAA"):
    data = [(dt.date.fromisoformat(d), o, h, lo, c, v, symbol) for d, o, h, lo, c, v in rows]
    return spark.createDataFrame(data, BAR_SCHEMA)


def _close(a, b, places=6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (bool, str)):
        return a == b
    return abs(a - b) < 10 ** -places


def test_five_bars(spark):
    feat = compute_features(_bars(spark, FIVE_BARS)).orderBy("date").collect()
    for row, want in zip(feat, FIVE_EXPECTED):
        got = tuple(row)[7:]
        assert all(_close(g, w) for g, w in zip(got, want)), (row.date, got, want)
    f = compute_features(_bars(spark, FIVE_BARS))
    assert [tuple(r) for r in reports.summary(f).collect()] == [("AAA", "2024-01-08", 8.0, 10.4, -23.08)]
    assert [tuple(r) for r in reports.spikes(f).collect()] == [("AAA", "2024-01-05", 1000.0, 400.0, 0.0)]
    assert [r.date for r in reports.signals(f).collect()] == ["2024-01-03", "2024-01-02"]


def _series(closes, opens=None, volumes=None):
    start = dt.date(2024, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        v = volumes[i] if volumes else 100.0
        rows.append(((start + dt.timedelta(days=i)).isoformat(), o, c, c, c, v))
    return rows


EDGES = [
    ("flat", _series([50.0] * 25), {"bb_upper": 50, "bb_lower": 50, "bb_width": 0, "bb_signal": "neutral",
                                     "rsi_14": 100, "rsi_signal": "overbought"}),
    ("too early for a band signal", _series([10.0] * 4 + [20.0]), {"bb_upper": 20.944272, "bb_signal": "neutral"}),
    ("first upper break", _series([10.0] * 5 + [20.0]), {"bb_upper": 19.831632, "bb_signal": "overbought"}),
    ("first lower break", _series([10.0] * 5 + [5.0]), {"bb_lower": 5.084184, "bb_signal": "oversold", "rsi_14": 0}),
    ("frame full", _series([float(i) for i in range(1, 21)]), {"sma_20": 10.5, "bb_lower": -1.33216}),
    ("frame slides", _series([float(i) for i in range(1, 22)]), {"sma_20": 11.5}),
    ("loss in frame", _series([20.0] + [10.0] * 14), {"rsi_14": 0}),
    ("loss left frame", _series([20.0] + [10.0] * 15), {"rsi_14": 100}),
    ("rsi upper limit", _series([100.0, 107.0, 104.0]), {"rsi_14": 70, "rsi_signal": "overbought"}),
    ("rsi lower limit", _series([100.0, 103.0, 96.0]), {"rsi_14": 30, "rsi_signal": "oversold"}),
    ("spike on the limit", _series([1.0] * 20, volumes=[90.0] * 19 + [190.0]),
     {"avg_volume_20": 95, "volume_spike": False}),
    ("spike above the limit", _series([1.0] * 20, volumes=[90.0] * 19 + [191.0]), {"volume_spike": True}),
    ("gap on the limit", _series([100.0, 100.0], opens=[100.0, 101.5]), {"price_gap_pct": 1.5, "gap_flag": False}),
    ("gap above the limit", _series([100.0, 100.0], opens=[100.0, 101.51]), {"gap_flag": True}),
    ("zero prices", _series([0.0, 0.0]), {"bb_width": None, "price_gap_pct": None, "gap_flag": None}),
    ("null close", _series([10.0, None, 12.0]), {"sma_20": 11, "price_gap_pct": None, "rsi_14": 100}),
]


@pytest.mark.parametrize("rows,expected", [(r, e) for _, r, e in EDGES], ids=[n for n, _, _ in EDGES])
def test_edges_on_the_last_bar(spark, rows, expected):
    last = compute_features(_bars(spark, rows)).orderBy("date").collect()[-1].asDict()
    for col, want in expected.items():
        assert _close(last[col], want), (col, last[col], want)


def test_symbols_filters_and_ties(spark):
    a = _bars(spark, FIVE_BARS, "AAA").collect()
    b = _bars(spark, FIVE_BARS, "0700").collect()
    rows = a + b
    random.Random(7).shuffle(rows)
    mixed = spark.createDataFrame(rows, BAR_SCHEMA).repartition(3)
    feat = compute_features(mixed)
    per_symbol = {s: [tuple(r)[7:] for r in feat.filter(feat.symbol == s).orderBy("date").collect()] for s in ("AAA", "0700")}
    alone = [tuple(r)[7:] for r in compute_features(_bars(spark, FIVE_BARS)).orderBy("date").collect()]
    assert per_symbol["AAA"] == alone == per_symbol["0700"]
    # The argument is a plain value: query text never matches.
    assert reports.ohlcv(feat, "' OR 1=1 --").count() == 0
    assert [r.date for r in reports.ohlcv(feat, "aaa").collect()] == [d for d, *_ in FIVE_BARS]
    assert compute_features(spark.createDataFrame([], BAR_SCHEMA)).count() == 0


def test_fifty_one_signals_on_one_date_break_ties_by_symbol(spark):
    rows = []
    for i in range(51):
        rows += [(dt.date(2024, 1, 2), 10.0, 10.0, 10.0, 10.0, 100.0, f"S{i:03d}")]
    feat = compute_features(spark.createDataFrame(rows, BAR_SCHEMA))
    symbols = [r.symbol for r in reports.signals(feat).collect()]
    assert symbols == [f"S{i:03d}" for i in range(50)]
    assert reports.overview(feat).collect()[0].n_signals == 50


def test_current_bars_keep_own_file_once(spark):
    day = dt.date(2024, 1, 2)
    landed = spark.createDataFrame(
        [
            (day, 1.0, 1.0, 1.0, 1.0, 10.0, "AAA", "AAA_daily.csv"),
            (day, 1.0, 1.0, 1.0, 1.0, 10.0, "AAA", "AAA_daily.csv"),
            (day, 9.0, 9.0, 9.0, 9.0, 90.0, "AAA", "AAA_daily (1).csv"),
            (day, 2.0, 2.0, 2.0, 2.0, 20.0, "aaa", "aaa_daily.csv"),
        ],
        LANDED_BAR_SCHEMA,
    )
    got = sorted(tuple(r) for r in current_bars(landed).collect())
    assert got == [(day, 1.0, 1.0, 1.0, 1.0, 10.0, "AAA"), (day, 2.0, 2.0, 2.0, 2.0, 20.0, "aaa")]


# --- properties ----------------------------------------------------------------------------

prices = st.one_of(st.none(), st.floats(min_value=0.01, max_value=1000, allow_nan=False).map(lambda x: round(x, 2)))


@st.composite
def bar_sets(draw):
    symbols = draw(st.lists(st.sampled_from(["AAA", "bbb", "0700"]), min_size=1, max_size=3, unique=True))
    rows = []
    for s in symbols:
        days = draw(st.lists(st.integers(0, 60), min_size=1, max_size=30, unique=True))
        for d in days:
            rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=d), draw(prices), draw(prices), draw(prices),
                         draw(prices), draw(st.one_of(st.none(), st.floats(0, 1e7, allow_nan=False))), s))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=bar_sets())
def test_properties(spark, rows):
    feat = compute_features(spark.createDataFrame(rows, BAR_SCHEMA)).collect()
    assert len(feat) == len(rows)
    for r in feat:
        assert 0 <= r.rsi_14 <= 100
        if r.bb_upper is not None and r.sma_20 is not None:
            assert r.bb_lower <= r.sma_20 + 1e-9 and r.sma_20 <= r.bb_upper + 1e-9
    # A later bar never changes an earlier row.
    cut = sorted({r[0] for r in rows})[len({r[0] for r in rows}) // 2]
    early = compute_features(spark.createDataFrame([r for r in rows if r[0] <= cut], BAR_SCHEMA)).collect()
    full = {(r.symbol, r.date): tuple(r) for r in feat}
    for r in early:
        assert tuple(r) == full[(r.symbol, r.date)]


# --- plan shape ----------------------------------------------------------------------------


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_one_shuffle_for_all_indicators(spark):
    bars = _bars(spark, FIVE_BARS)
    plan = _plan(compute_features(bars))
    assert sum(1 for line in plan.splitlines() if line.lstrip("+- :").startswith("Exchange")) == 1
    assert sum(1 for line in plan.splitlines() if line.lstrip("+- :").startswith("Sort ")) == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert list(compute_features(bars).columns) == FEATURE_COLUMNS


def test_symbol_filter_reaches_the_published_scan(spark, tmp_path):
    from candela.sources.feature_files import publish_table

    feat = compute_features(_bars(spark, FIVE_BARS))
    table = publish_table(spark, feat, "plan_test_features", str(tmp_path / "v1"))
    plan = _plan(reports.ohlcv(table, "aaa"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,AAA)]" in plan
    assert "TakeOrderedAndProject" in _plan(reports.signals(feat))


def test_parameters_given_last_hold(spark):
    from candela.operators.indicators import bollinger_width, rsi

    bars = _bars(spark, FIVE_BARS)
    last = lambda df, column: df.orderBy("date").collect()[-1][column]
    assert last(rsi(rsi(bars), 2), "rsi_2") == last(rsi(bars, 2), "rsi_2") != last(rsi(bars), "rsi_14")
    wide = bollinger_width(bollinger_width(bars), k=3.0)
    assert last(wide, "bb_width") == last(bollinger_width(bars, k=3.0), "bb_width")


def test_missing_days_lie_between_closes(spark):
    price = lambda day, symbol, close=1.0: (dt.date(2024, 1, day), 1.0, 1.0, 1.0, close, 1.0, symbol)
    others = [price(day, "BBB") for day in (2, 3, 4, 5, 6, 8, 9, 10)]  # the 6th is a Saturday
    own = [price(3, "AAA"), price(4, "AAA", None), price(9, "AAA"), price(10, "AAA", float("nan"))]
    bars = spark.createDataFrame(others + own + [price(2, "CCC"), price(10, "CCC")], BAR_SCHEMA)
    tracked = spark.createDataFrame([("AAA",), ("BBB",), ("AAA",)], "symbol string")
    assert sorted((r.symbol, r.date.day) for r in missing_days(bars, tracked).collect()) == [("AAA", 4), ("AAA", 5), ("AAA", 8)]
