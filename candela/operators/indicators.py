"""Per-symbol technical indicators over daily bars.

Every window partitions by ``symbol`` and orders by ``date``. Frames count rows, not days, end at
the current row and are short at the start: the first bar already has an average. Calendar gaps
are ignored.

Each operator takes a DataFrame of bars and returns it with its columns appended, together with the
columns it depends on. Columns whose name doesn't tell their parameters (bands, mean gains) are
always computed anew, so the parameters given last hold. ``compute_features`` lays the whole set out in three
layers (previous close, then every frame, then the arithmetic), so the plan has one shuffle on
``symbol`` and one sort, however many indicators are asked for.

A series is short (a century is about 25,000 trading days), so one task per symbol is safe and
parallelism comes from the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.schemas import BAR_COLUMNS, FEATURE_COLUMNS

# Indicator parameters.
SMA_ROWS = 20
BAND_WIDTHS = 2.0
RSI_ROWS = 14
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0
SPIKE_FACTOR = 2.0
GAP_LIMIT_PCT = 1.5

OVERBOUGHT, OVERSOLD, NEUTRAL = "overbought", "oversold", "neutral"


def by_symbol() -> Window:
    """Rows of one symbol, oldest first."""
    return Window.partitionBy("symbol").orderBy("date")


def trailing(n: int) -> Window:
    """The current row and up to ``n - 1`` rows before it."""
    return by_symbol().rowsBetween(-(n - 1), Window.currentRow)


def _missing(df: DataFrame, *names: str) -> bool:
    return any(n not in df.columns for n in names)


# --- windows -------------------------------------------------------------------------------


def prev_close(bars: DataFrame) -> DataFrame:
    """``prev_close``: the previous row's close (even if NULL or days apart); NULL on the first."""
    return bars.withColumn("prev_close", F.lag("close").over(by_symbol()))


def price_change(bars: DataFrame) -> DataFrame:
    """``price_change``: close minus the previous row's close; NULL when either is NULL."""
    df = prev_close(bars) if _missing(bars, "prev_close") else bars
    return df.withColumn("price_change", F.col("close") - F.col("prev_close"))


def sma(bars: DataFrame, n: int = SMA_ROWS) -> DataFrame:
    """``sma_<n>``: trailing mean of the non-NULL closes; equals the close on the first row."""
    return bars.withColumn(f"sma_{n}", F.avg("close").over(trailing(n)))


def avg_volume(bars: DataFrame, n: int = SMA_ROWS) -> DataFrame:
    """``avg_volume_<n>``: trailing mean of the non-NULL volumes, the current bar included."""
    return bars.withColumn(f"avg_volume_{n}", F.avg("volume").over(trailing(n)))


def rolling_std(bars: DataFrame, n: int = SMA_ROWS) -> DataFrame:
    """``std_<n>``: trailing sample standard deviation of the close; NULL under two values."""
    return bars.withColumn(f"std_{n}", F.stddev_samp("close").over(trailing(n)))


def avg_gain_loss(bars: DataFrame, n: int = RSI_ROWS) -> DataFrame:
    """``avg_gain``, ``avg_loss``: plain trailing means of gains and losses, zeros included."""
    df = gain_loss(bars)
    frame = trailing(n)
    return df.withColumn("avg_gain", F.avg("gain").over(frame)).withColumn(
        "avg_loss", F.avg("loss").over(frame)
    )


# --- row arithmetic ------------------------------------------------------------------------


def _gain(change: Column) -> Column:
    return F.when(change > 0, change).otherwise(F.lit(0.0))


def _loss(change: Column) -> Column:
    return F.when(change < 0, -change).otherwise(F.lit(0.0))


def gain_loss(bars: DataFrame) -> DataFrame:
    """``gain`` and ``loss``: the positive and negative parts of the change, 0.0 when undefined."""
    df = price_change(bars) if _missing(bars, "price_change") else bars
    change = F.col("price_change")
    return df.withColumn("gain", _gain(change)).withColumn("loss", _loss(change))


def _rsi(avg_gain: Column, avg_loss: Column) -> Column:
    # 100 whenever there is no loss, even with no gain either: a first bar or a flat series.
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + F.try_divide(avg_gain, avg_loss))
    )


def rsi(bars: DataFrame, n: int = RSI_ROWS) -> DataFrame:
    """``rsi_<n>`` from plain means (not Wilder smoothing); always within 0..100."""
    df = avg_gain_loss(bars, n)
    return df.withColumn(f"rsi_{n}", _rsi(F.col("avg_gain"), F.col("avg_loss")))


def _rsi_label(value: Column, high: float, low: float) -> Column:
    return (
        F.when(value >= high, F.lit(OVERBOUGHT))
        .when(value <= low, F.lit(OVERSOLD))
        .otherwise(F.lit(NEUTRAL))
    )


def rsi_signal(
    bars: DataFrame, n: int = RSI_ROWS, high: float = RSI_OVERBOUGHT, low: float = RSI_OVERSOLD
) -> DataFrame:
    """``rsi_signal``: overbought at or above ``high``, oversold at or below ``low`` (inclusive)."""
    df = rsi(bars, n) if _missing(bars, f"rsi_{n}") else bars
    return df.withColumn("rsi_signal", _rsi_label(F.col(f"rsi_{n}"), high, low))


def bollinger_bands(bars: DataFrame, n: int = SMA_ROWS, k: float = BAND_WIDTHS) -> DataFrame:
    """``bb_upper``, ``bb_lower``: the mean plus and minus ``k`` sample deviations; NULL on row 1."""
    df = bars
    if _missing(df, f"sma_{n}"):
        df = sma(df, n)
    if _missing(df, f"std_{n}"):
        df = rolling_std(df, n)
    mean, std = F.col(f"sma_{n}"), F.col(f"std_{n}")
    return df.withColumn("bb_upper", mean + std * k).withColumn("bb_lower", mean - std * k)


def _width(upper: Column, lower: Column, mean: Column) -> Column:
    return F.try_divide(upper - lower, mean)


def bollinger_width(bars: DataFrame, n: int = SMA_ROWS, k: float = BAND_WIDTHS) -> DataFrame:
    """``bb_width``: band width as a ratio of the mean; NULL for a NULL band or a zero mean."""
    df = bollinger_bands(bars, n, k)
    return df.withColumn("bb_width", _width(F.col("bb_upper"), F.col("bb_lower"), F.col(f"sma_{n}")))


def _band_label(close: Column, upper: Column, lower: Column) -> Column:
    # Strict comparisons; a NULL band or close is neutral.
    return (
        F.when(close > upper, F.lit(OVERBOUGHT))
        .when(close < lower, F.lit(OVERSOLD))
        .otherwise(F.lit(NEUTRAL))
    )


def bollinger_signal(bars: DataFrame, n: int = SMA_ROWS, k: float = BAND_WIDTHS) -> DataFrame:
    """``bb_signal``: overbought above the upper band, oversold below the lower, else neutral."""
    df = bollinger_bands(bars, n, k)
    return df.withColumn(
        "bb_signal", _band_label(F.col("close"), F.col("bb_upper"), F.col("bb_lower"))
    )


def volume_spike(bars: DataFrame, n: int = SMA_ROWS, factor: float = SPIKE_FACTOR) -> DataFrame:
    """``volume_spike``: volume strictly above ``factor`` times the average that includes it."""
    df = avg_volume(bars, n) if _missing(bars, f"avg_volume_{n}") else bars
    return df.withColumn("volume_spike", F.col("volume") > F.col(f"avg_volume_{n}") * factor)


def _gap_pct(open_: Column, previous: Column) -> Column:
    return F.try_divide(open_ - previous, previous) * F.lit(100.0)


def price_gap(bars: DataFrame) -> DataFrame:
    """``price_gap_pct``: signed opening gap against the previous close, in percent."""
    df = prev_close(bars) if _missing(bars, "prev_close") else bars
    return df.withColumn("price_gap_pct", _gap_pct(F.col("open"), F.col("prev_close")))


def gap_flag(bars: DataFrame, pct: float = GAP_LIMIT_PCT) -> DataFrame:
    """``gap_flag``: the absolute gap strictly above ``pct``; NULL, not false, on the first bar."""
    df = price_gap(bars) if _missing(bars, "price_gap_pct") else bars
    return df.withColumn("gap_flag", F.abs(F.col("price_gap_pct")) > pct)


# --- all together --------------------------------------------------------------------------


def compute_features(bars: DataFrame) -> DataFrame:
    """Bars with the eleven indicator columns, one row out per row in.

    ``bars`` must hold one row per (symbol, date). The layers are: the previous close (a lag),
    then every trailing frame in one pass, then row arithmetic. Intermediates are dropped.
    """
    w = by_symbol()
    prices = bars.select(*BAR_COLUMNS, F.lag("close").over(w).alias("prev_close"))

    change = F.col("close") - F.col("prev_close")
    framed = prices.select(
        *BAR_COLUMNS,
        "prev_close",
        F.avg("close").over(trailing(SMA_ROWS)).alias("sma_20"),
        F.avg("volume").over(trailing(SMA_ROWS)).alias("avg_volume_20"),
        F.stddev_samp("close").over(trailing(SMA_ROWS)).alias("std_20"),
        F.avg(_gain(change)).over(trailing(RSI_ROWS)).alias("avg_gain"),
        F.avg(_loss(change)).over(trailing(RSI_ROWS)).alias("avg_loss"),
    )
    return features_of_frames(framed)


def features_of_frames(framed: DataFrame, *keep: str) -> DataFrame:
    """The feature columns of bars that have their previous close, means, deviation, and mean gain and loss.

    ``keep`` names further columns, which come first.
    """
    mean, std, close = F.col("sma_20"), F.col("std_20"), F.col("close")
    upper = mean + std * BAND_WIDTHS
    lower = mean - std * BAND_WIDTHS
    banded = framed.select(
        "*",
        upper.alias("bb_upper"),
        lower.alias("bb_lower"),
        _rsi(F.col("avg_gain"), F.col("avg_loss")).alias("rsi_14"),
        _gap_pct(F.col("open"), F.col("prev_close")).alias("price_gap_pct"),
    )
    return banded.select(
        *keep,
        *BAR_COLUMNS,
        "sma_20",
        "avg_volume_20",
        "bb_upper",
        "bb_lower",
        _width(F.col("bb_upper"), F.col("bb_lower"), mean).alias("bb_width"),
        _band_label(close, F.col("bb_upper"), F.col("bb_lower")).alias("bb_signal"),
        "rsi_14",
        _rsi_label(F.col("rsi_14"), RSI_OVERBOUGHT, RSI_OVERSOLD).alias("rsi_signal"),
        (F.col("volume") > F.col("avg_volume_20") * SPIKE_FACTOR).alias("volume_spike"),
        "price_gap_pct",
        (F.abs(F.col("price_gap_pct")) > GAP_LIMIT_PCT).alias("gap_flag"),
    ).select(*keep, *FEATURE_COLUMNS)
