"""Indicator and report queries over the landed bar table of a data folder.

Each function takes a session and a data folder and returns a lazy DataFrame. They all start
from the current bars (each symbol's own file, one row per date) and the feature formulas;
Catalyst prunes the window expressions a query does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import indicators as ind
from candela.operators import reports as rep
from candela.operators.bars import audit_bars as audit, current_bars, missing_days
from candela.operators.bars import recent_bars as keep_recent, rows_per_symbol as count_rows
from candela.plans.tables import read_landed_bars, read_tracked, shared_folder
from candela.schemas import BAR_COLUMNS

# The symbol the endpoint queries use when none is given (upper-cased before matching).
DEFAULT_SYMBOL = "zqxt"


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars of every stored symbol."""
    return current_bars(read_landed_bars(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-column feature table over the current bars."""
    return ind.compute_features(stored_bars(spark, data_dir))


def _key(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("symbol", "date", *cols)


# --- single indicators ---------------------------------------------------------------------


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-row mean close per symbol."""
    return _key(ind.sma(stored_bars(spark, data_dir)), "sma_20")


def avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-row mean volume per symbol."""
    return _key(ind.avg_volume(stored_bars(spark, data_dir)), "avg_volume_20")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-row sample standard deviation of the close per symbol."""
    return _key(ind.rolling_std(stored_bars(spark, data_dir)), "std_20")


def prev_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous bar's close for each bar of a symbol."""
    return _key(ind.prev_close(stored_bars(spark, data_dir)), "prev_close")


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close change from the previous bar."""
    return _key(ind.price_change(stored_bars(spark, data_dir)), "price_change")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change split into a non-negative gain and loss (0.0 when undefined)."""
    return _key(ind.gain_loss(stored_bars(spark, data_dir)), "gain", "loss")


def avg_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain 14-row trailing means of gains and losses."""
    return _key(ind.avg_gain_loss(stored_bars(spark, data_dir)), "avg_gain", "avg_loss")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative strength index from plain 14-row means."""
    return _key(ind.rsi(stored_bars(spark, data_dir)), "rsi_14")


def rsi_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar labelled overbought, oversold or neutral by its RSI."""
    return _key(ind.rsi_signal(stored_bars(spark, data_dir)), "rsi_14", "rsi_signal")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper and lower bands: the 20-row mean plus and minus two sample deviations."""
    return _key(ind.bollinger_bands(stored_bars(spark, data_dir)), "bb_upper", "bb_lower")


def bollinger_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band width as a ratio of the 20-row mean."""
    return _key(ind.bollinger_width(stored_bars(spark, data_dir)), "bb_width")


def bollinger_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar labelled by whether its close breaks out of its bands."""
    return _key(ind.bollinger_signal(stored_bars(spark, data_dir)), "bb_signal")


def volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose volume exceeds twice the 20-row average that includes them."""
    return _key(ind.volume_spike(stored_bars(spark, data_dir)), "avg_volume_20", "volume_spike")


def price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed opening gap against the previous close, in percent."""
    return _key(ind.price_gap(stored_bars(spark, data_dir)), "price_gap_pct")


def gap_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose opening gap exceeds 1.5 percent either way."""
    return _key(ind.gap_flag(stored_bars(spark, data_dir)), "price_gap_pct", "gap_flag")


# --- bar-layer reports ---------------------------------------------------------------------


def recent_bars(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The latest ``n`` bars of each symbol, as a compact provider history keeps them."""
    return keep_recent(stored_bars(spark, data_dir), n).select(*BAR_COLUMNS)


def rows_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars per symbol."""
    return count_rows(stored_bars(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the feature table built from the current bars."""
    return rep.row_count(features(spark, data_dir))


# --- feature reports -----------------------------------------------------------------------


def spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-spike bars of all symbols, newest first, unrounded."""
    return rep.spike_report(features(spark, data_dir))


def spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spikes endpoint: every spike bar newest first, the gap rounded."""
    return rep.spikes(features(spark, data_dir))


def ohlcv(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The price-history endpoint: one symbol's bars, oldest first, with its average."""
    return rep.ohlcv(features(spark, data_dir), symbol)


def indicators(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The indicators endpoint: one symbol's rounded prices, bands, RSI and signals."""
    return rep.indicators(features(spark, data_dir), symbol)


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest bars across all symbols with an active RSI or band signal."""
    return rep.signals(features(spark, data_dir))


def signal_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten signal rows with a short date and upper-cased labels."""
    return rep.signal_digest(features(spark, data_dir))


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candlestick geometry in prices for every bar."""
    return rep.candles(features(spark, data_dir))


def defined_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose average and both bands are defined, for plotting."""
    return rep.defined_points(features(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: latest date, and close and average on it, rounded."""
    return rep.latest_snapshot(features(spark, data_dir))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: latest close, its average and the distance between them in percent."""
    return rep.summary(features(spark, data_dir))


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol ticker card: latest close, up or down, and the distance size."""
    return rep.trend_direction(rep.summary(features(spark, data_dir)))


def latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: the last bar's RSI for display and both signals."""
    return rep.latest_signal(features(spark, data_dir))


def band_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol padded range over highs, lows and both bands, for a chart axis."""
    return rep.band_range(features(spark, data_dir))


def close_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol padded range over closes and the average, for a chart axis."""
    return rep.close_range(features(spark, data_dir))


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard header counts and the alphabetically first symbol."""
    return rep.overview(features(spark, data_dir))


def spike_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike rows with ratio, share of the largest spike, volume in millions and gap direction."""
    shared_folder(spark)
    return rep.spike_strength(features(spark, data_dir))


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What followed each pair of RSI and band signal."""
    return rep.signal_outcomes(features(spark, data_dir))


def audit_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars with missing, impossible or contradictory values."""
    return audit(read_landed_bars(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which others have a close, but a tracked symbol has none between two of its own."""
    return missing_days(stored_bars(spark, data_dir), read_tracked(spark, data_dir))
