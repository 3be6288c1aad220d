"""Each indicator and report query equals its expected SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from candela.plans import feature_queries as q
from candela.plans import feature_sql as sql
from tests.conftest import assert_matches_sql, data_dir

# (query, expected SQL, whether the row order is part of the result)
CASES = [
    (q.sma, sql.SMA_SQL, False),
    (q.avg_volume, sql.AVG_VOLUME_SQL, False),
    (q.rolling_std, sql.ROLLING_STD_SQL, False),
    (q.prev_close, sql.PREV_CLOSE_SQL, False),
    (q.price_change, sql.PRICE_CHANGE_SQL, False),
    (q.gain_loss, sql.GAIN_LOSS_SQL, False),
    (q.avg_gain_loss, sql.AVG_GAIN_LOSS_SQL, False),
    (q.rsi, sql.RSI_SQL, False),
    (q.rsi_signal, sql.RSI_SIGNAL_SQL, False),
    (q.bollinger_bands, sql.BOLLINGER_BANDS_SQL, False),
    (q.bollinger_width, sql.BOLLINGER_WIDTH_SQL, False),
    (q.bollinger_signal, sql.BOLLINGER_SIGNAL_SQL, False),
    (q.volume_spike, sql.VOLUME_SPIKE_SQL, False),
    (q.price_gap, sql.PRICE_GAP_SQL, False),
    (q.gap_flag, sql.GAP_FLAG_SQL, False),
    (q.recent_bars, sql.RECENT_BARS_SQL, False),
    (q.rows_per_symbol, sql.ROWS_PER_SYMBOL_SQL, False),
    (q.row_count, sql.ROW_COUNT_SQL, False),
    (q.features, sql.FEATURES_SQL, False),
    (q.spike_report, sql.SPIKE_REPORT_SQL, True),
    (q.spikes, sql.SPIKES_SQL, True),
    (q.ohlcv, sql.OHLCV_SQL, True),
    (q.indicators, sql.INDICATORS_SQL, True),
    (q.signals, sql.SIGNALS_SQL, True),
    (q.signal_digest, sql.SIGNAL_DIGEST_SQL, True),
    (q.candles, sql.CANDLES_SQL, False),
    (q.signal_outcomes, sql.SIGNAL_OUTCOMES_SQL, False),
    (q.audit_bars, sql.AUDIT_BARS_SQL, False),
    (q.missing_trading_days, sql.MISSING_TRADING_DAYS_SQL, False),
    (q.defined_points, sql.DEFINED_POINTS_SQL, False),
    (q.latest_snapshot, sql.LATEST_SNAPSHOT_SQL, True),
    (q.summary, sql.SUMMARY_SQL, True),
    (q.trend_direction, sql.TREND_DIRECTION_SQL, False),
    (q.latest_signal, sql.LATEST_SIGNAL_SQL, False),
    (q.band_range, sql.BAND_RANGE_SQL, False),
    (q.close_range, sql.CLOSE_RANGE_SQL, False),
    (q.overview, sql.OVERVIEW_SQL, False),
    (q.spike_strength, sql.SPIKE_STRENGTH_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,expected_sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_expected_sql(spark, folder, query, expected_sql, ordered):
    d = data_dir(folder)
    assert_matches_sql(query(spark, d), d, expected_sql, ordered=ordered, rel=1e-9, absolute=1e-7)
