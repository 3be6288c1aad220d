"""Expected-result SQL for the feature queries, written for DuckDB over views named after the tables.

Each constant states what the Spark query of the same name in ``feature_queries`` returns. The
tests run both and compare. All share the current-bars CTE and the features CTE below. ``r2`` is
spelled out as ``round(round(x * 1e6) / 1e4) / 100``; ``+ 0.0`` turns -0.0 into 0.0, and
``x / nullif(y, 0)`` gives NULL where Spark's ``try_divide`` does.
"""

from __future__ import annotations

CURRENT_BARS_CTE = """
b AS (
  SELECT DISTINCT date, open, high, low, close, volume, symbol
  FROM bars WHERE file_name = symbol || '_daily.csv'
)"""

FEATURES_CTE = CURRENT_BARS_CTE + """,
l AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM b
),
g AS (
  SELECT *,
    CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END AS gain,
    CASE WHEN close - prev_close < 0 THEN -(close - prev_close) ELSE 0.0 END AS loss
  FROM l
),
w AS (
  SELECT *,
    avg(close) OVER w20 AS sma_20,
    avg(volume) OVER w20 AS avg_volume_20,
    stddev_samp(close) OVER w20 AS std_20,
    avg(gain) OVER w14 AS avg_gain,
    avg(loss) OVER w14 AS avg_loss
  FROM g
  WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
x AS (
  SELECT *,
    sma_20 + std_20 * 2.0 AS bb_upper,
    sma_20 - std_20 * 2.0 AS bb_lower,
    CASE WHEN avg_loss = 0 THEN 100.0
         ELSE 100.0 - 100.0 / (1.0 + avg_gain / avg_loss) END AS rsi_14,
    (open - prev_close) / nullif(prev_close, 0) * 100.0 AS price_gap_pct
  FROM w
),
f AS (
  SELECT date, open, high, low, close, volume, symbol, sma_20, avg_volume_20, bb_upper, bb_lower,
    (bb_upper - bb_lower) / nullif(sma_20, 0) AS bb_width,
    CASE WHEN close > bb_upper THEN 'overbought' WHEN close < bb_lower THEN 'oversold'
         ELSE 'neutral' END AS bb_signal,
    rsi_14,
    CASE WHEN rsi_14 >= 70 THEN 'overbought' WHEN rsi_14 <= 30 THEN 'oversold'
         ELSE 'neutral' END AS rsi_signal,
    volume > avg_volume_20 * 2.0 AS volume_spike,
    price_gap_pct,
    abs(price_gap_pct) > 1.5 AS gap_flag,
    prev_close, close - prev_close AS price_change, gain, loss, avg_gain, avg_loss, std_20
  FROM x
)"""


def _r2(x: str) -> str:
    return f"(round(round(({x}) * 1e6) / 1e4) / 100 + 0.0)"


def _with(body: str) -> str:
    return f"WITH {FEATURES_CTE}\n{body}"


FEATURE_COLUMNS_SQL = (
    "date, open, high, low, close, volume, symbol, sma_20, avg_volume_20, bb_upper, bb_lower, "
    "bb_width, bb_signal, rsi_14, rsi_signal, volume_spike, price_gap_pct, gap_flag"
)

CURRENT_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT date, open, high, low, close, volume, symbol FROM b"""

FEATURES_SQL = _with(f"SELECT {FEATURE_COLUMNS_SQL} FROM f")

SMA_SQL = _with("SELECT symbol, date, sma_20 FROM f")
AVG_VOLUME_SQL = _with("SELECT symbol, date, avg_volume_20 FROM f")
ROLLING_STD_SQL = _with("SELECT symbol, date, std_20 FROM f")
PREV_CLOSE_SQL = _with("SELECT symbol, date, prev_close FROM f")
PRICE_CHANGE_SQL = _with("SELECT symbol, date, price_change FROM f")
GAIN_LOSS_SQL = _with("SELECT symbol, date, gain, loss FROM f")
AVG_GAIN_LOSS_SQL = _with("SELECT symbol, date, avg_gain, avg_loss FROM f")
RSI_SQL = _with("SELECT symbol, date, rsi_14 FROM f")
RSI_SIGNAL_SQL = _with("SELECT symbol, date, rsi_14, rsi_signal FROM f")
BOLLINGER_BANDS_SQL = _with("SELECT symbol, date, bb_upper, bb_lower FROM f")
BOLLINGER_WIDTH_SQL = _with("SELECT symbol, date, bb_width FROM f")
BOLLINGER_SIGNAL_SQL = _with("SELECT symbol, date, bb_signal FROM f")
VOLUME_SPIKE_SQL = _with("SELECT symbol, date, avg_volume_20, volume_spike FROM f")
PRICE_GAP_SQL = _with("SELECT symbol, date, price_gap_pct FROM f")
GAP_FLAG_SQL = _with("SELECT symbol, date, price_gap_pct, gap_flag FROM f")

RECENT_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT date, open, high, low, close, volume, symbol FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM b
) WHERE rn <= 100"""

ROWS_PER_SYMBOL_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, count(*) AS n_rows FROM b GROUP BY symbol"""

ROW_COUNT_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT count(*) AS n_rows FROM b"""

SPIKE_REPORT_SQL = _with("""SELECT symbol, date, volume, avg_volume_20, price_gap_pct
FROM f WHERE volume_spike ORDER BY date DESC, symbol""")

SPIKES_SQL = _with(f"""SELECT symbol, strftime(date, '%Y-%m-%d') AS date, volume, avg_volume_20,
  {_r2('price_gap_pct')} AS gap_pct
FROM f WHERE volume_spike ORDER BY f.date DESC, symbol""")

OHLCV_SQL = _with(f"""SELECT strftime(date, '%Y-%m-%d') AS date, open, high, low, close, volume,
  {_r2('sma_20')} AS sma_20
FROM f WHERE symbol = upper('zqxt') ORDER BY f.date""")

INDICATORS_SQL = _with(f"""SELECT strftime(date, '%Y-%m-%d') AS date, {_r2('close')} AS close,
  {_r2('sma_20')} AS sma_20, {_r2('bb_upper')} AS bb_upper, {_r2('bb_lower')} AS bb_lower,
  {_r2('rsi_14')} AS rsi_14, rsi_signal, bb_signal, open, high, low, volume
FROM f WHERE symbol = upper('zqxt') ORDER BY f.date""")

SIGNALS_SQL = _with(f"""SELECT symbol, strftime(date, '%Y-%m-%d') AS date, {_r2('close')} AS close,
  {_r2('rsi_14')} AS rsi_14, rsi_signal, bb_signal, {_r2('bb_upper')} AS bb_upper,
  {_r2('bb_lower')} AS bb_lower
FROM f WHERE rsi_signal <> 'neutral' OR bb_signal <> 'neutral'
ORDER BY f.date DESC, symbol LIMIT 50""")

SIGNAL_DIGEST_SQL = _with("""SELECT symbol, strftime(date, '%m-%d') AS date,
  upper(rsi_signal) AS rsi_signal, upper(bb_signal) AS bb_signal
FROM f WHERE rsi_signal <> 'neutral' OR bb_signal <> 'neutral'
ORDER BY f.date DESC, symbol LIMIT 10""")

CANDLES_SQL = _with("""SELECT symbol, date,
  CASE WHEN close >= open THEN 'bull' WHEN close < open THEN 'bear' END AS direction,
  CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) END AS body_low,
  CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN greatest(open, close) END AS body_high,
  abs(close - open) AS body_size, low, high
FROM f""")

DEFINED_POINTS_SQL = _with(f"""SELECT {FEATURE_COLUMNS_SQL} FROM f
WHERE sma_20 IS NOT NULL AND NOT isnan(sma_20) AND bb_upper IS NOT NULL AND NOT isnan(bb_upper)
  AND bb_lower IS NOT NULL AND NOT isnan(bb_lower)""")

_LATEST = """SELECT symbol, max(date) AS d,
  last(close ORDER BY date) AS c, last(sma_20 ORDER BY date) AS s,
  last(rsi_14 ORDER BY date) AS r, last(rsi_signal ORDER BY date) AS rs,
  last(bb_signal ORDER BY date) AS bs
FROM f GROUP BY symbol"""

LATEST_SNAPSHOT_SQL = _with(f"""SELECT symbol, d AS latest_date, {_r2('c')} AS last_close,
  {_r2('s')} AS sma_20
FROM ({_LATEST}) ORDER BY symbol""")

SUMMARY_SQL = _with(f"""SELECT symbol, strftime(d, '%Y-%m-%d') AS latest_date,
  {_r2('c')} AS last_close, {_r2('s')} AS sma_20,
  {_r2('(c - s) / nullif(s, 0) * 100.0')} AS pct_above_sma
FROM ({_LATEST}) ORDER BY symbol""")

TREND_DIRECTION_SQL = _with(f"""SELECT symbol, last_close,
  CASE WHEN p >= 0 THEN 'up' WHEN p < 0 THEN 'down' END AS direction, abs(p) AS abs_pct
FROM (SELECT symbol, {_r2('c')} AS last_close, {_r2('(c - s) / nullif(s, 0) * 100.0')} AS p
      FROM ({_LATEST}))""")

LATEST_SIGNAL_SQL = _with(f"""SELECT symbol, d AS date, round({_r2('r')}, 1) AS rsi_14,
  rs AS rsi_signal, bs AS bb_signal, bs <> 'neutral' AS bb_active
FROM ({_LATEST})""")

BAND_RANGE_SQL = _with("""SELECT symbol,
  min(least(high, low, bb_upper, bb_lower)) * 0.998 AS range_low,
  max(greatest(high, low, bb_upper, bb_lower)) * 1.002 AS range_high
FROM f GROUP BY symbol""")

CLOSE_RANGE_SQL = _with("""SELECT symbol,
  min(least(close, sma_20)) * 0.998 AS range_low,
  max(greatest(close, sma_20)) * 1.002 AS range_high
FROM f GROUP BY symbol""")

OVERVIEW_SQL = _with("""SELECT count(DISTINCT symbol) AS n_symbols,
  count(*) FILTER (WHERE volume_spike) AS n_spikes,
  least(count(*) FILTER (WHERE rsi_signal <> 'neutral' OR bb_signal <> 'neutral'), 50) AS n_signals,
  min(symbol) AS first_symbol
FROM f""")

SPIKE_STRENGTH_SQL = _with(f"""SELECT symbol, strftime(date, '%Y-%m-%d') AS date, volume,
  avg_volume_20, gap_pct,
  round(round(volume / nullif(avg_volume_20, 0) * 1e6) / 1e5) / 10 + 0.0 AS ratio,
  CAST(round(volume / (SELECT greatest(max(volume), 1.0) FROM f WHERE volume_spike) * 100.0)
       AS BIGINT) AS pct_of_max,
  round(round(volume / 1e6 * 1e6) / 1e5) / 10 + 0.0 AS volume_m,
  CASE WHEN gap_pct >= 0 THEN 'up' WHEN gap_pct < 0 THEN 'down' END AS gap_direction
FROM (SELECT *, {_r2('price_gap_pct')} AS gap_pct FROM f WHERE volume_spike)
ORDER BY date DESC, symbol""")

SIGNAL_OUTCOMES_SQL = _with("""
SELECT rsi_signal, bb_signal, count(*) AS n_bars, avg(change) AS mean_change_pct,
       avg(CASE WHEN change > 0 THEN 1.0 ELSE 0.0 END) AS share_up
FROM (SELECT rsi_signal, bb_signal,
             (lead(close) OVER (PARTITION BY symbol ORDER BY date) - close) / nullif(close, 0) * 100 AS change
      FROM f)
WHERE change IS NOT NULL
GROUP BY ALL""")

AUDIT_BARS_SQL = """
WITH d AS (SELECT DISTINCT file_name, symbol, date, open, high, low, close, volume FROM bars)
SELECT file_name, symbol, date, 'missing_value' AS problem FROM d
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
UNION ALL
SELECT file_name, symbol, date, 'not_positive' FROM d WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0
UNION ALL
SELECT file_name, symbol, date, 'out_of_range' FROM d
WHERE high < low OR open < low OR open > high OR close < low OR close > high
UNION ALL
SELECT file_name, symbol, date, 'conflict' FROM d
WHERE EXISTS (SELECT 1 FROM d AS o WHERE o.symbol = d.symbol AND o.date = d.date AND o.file_name <> d.file_name
              AND (o.open, o.high, o.low, o.close, o.volume) IS DISTINCT FROM (d.open, d.high, d.low, d.close, d.volume))"""

MISSING_TRADING_DAYS_SQL = """
WITH b AS (SELECT DISTINCT symbol, date FROM bars
           WHERE file_name = symbol || '_daily.csv' AND date IS NOT NULL AND NOT isnan(close)),
     days AS (SELECT DISTINCT date FROM b WHERE isodow(date) < 6),
     span AS (SELECT symbol, min(date) AS first, max(date) AS last FROM b WHERE symbol IN (SELECT symbol FROM tracked) GROUP BY symbol)
SELECT symbol, days.date FROM span JOIN days ON days.date BETWEEN first AND last
WHERE (symbol, days.date) NOT IN (SELECT (symbol, date) FROM b)"""

MARKET_BREADTH_SQL = _with("""
SELECT *, CAST(sum(n_up - n_down) OVER (ORDER BY date) AS BIGINT) AS advance_decline
FROM (SELECT date, count(*) AS n_symbols, count(*) FILTER (WHERE close > prev_close) AS n_up,
             count(*) FILTER (WHERE close < prev_close) AS n_down, count(*) FILTER (WHERE close > sma_20) AS n_above_sma,
             count(*) FILTER (WHERE rsi_signal = 'overbought') AS n_overbought,
             count(*) FILTER (WHERE rsi_signal = 'oversold') AS n_oversold, count(*) FILTER (WHERE volume_spike) AS n_spikes
      FROM f GROUP BY date)""")

# Weekly and monthly bars take the place of the daily ones; their symbol carries the period.
PERIOD_FEATURES_SQL = f"""WITH {CURRENT_BARS_CTE.replace("b AS", "days AS", 1)},
b AS (
  SELECT date_trunc(period, date)::DATE AS date, arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high,
         min(low) AS low, arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume, period || ' ' || symbol AS symbol
  FROM days, (VALUES ('week'), ('month')) AS p(period) GROUP BY period, symbol, date_trunc(period, date)
){FEATURES_CTE.removeprefix(CURRENT_BARS_CTE)}
SELECT split_part(symbol, ' ', 1) AS period, {FEATURE_COLUMNS_SQL.replace("symbol,", "split_part(symbol, ' ', 2) AS symbol,")} FROM f"""
