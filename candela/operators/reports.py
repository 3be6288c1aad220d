"""Reports over the feature table: the query endpoints and the dashboard's calculations.

All of them take a feature DataFrame (the 18 columns of ``compute_features``). Rounding happens
here, at display time, with ``r2``; features keep full precision. Orderings are total: newest
date first, then symbol, since (symbol, date) is unique.

Per-symbol reports aggregate with ``groupBy('symbol')``; after the feature windows the data is
already hash-partitioned by symbol, so these aggregations add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.rounding import defined, nan_to_null, r1, r2
from candela.operators.indicators import NEUTRAL, by_symbol

SIGNAL_LIMIT = 50
DIGEST_LIMIT = 10
RANGE_PAD = 0.002


def _date_text(c: str = "date") -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd")


def _newest_first() -> list[Column]:
    return [F.col("date").desc(), F.col("symbol").asc()]


def _is_signal() -> Column:
    return (F.col("rsi_signal") != NEUTRAL) | (F.col("bb_signal") != NEUTRAL)


# --- row reports ---------------------------------------------------------------------------


def spike_report(feat: DataFrame) -> DataFrame:
    """Volume-spike bars, newest first, unrounded, with the date as a DATE."""
    return (
        feat.filter(F.col("volume_spike"))
        .select("symbol", "date", "volume", "avg_volume_20", "price_gap_pct")
        .orderBy(*_newest_first())
    )


def spikes(feat: DataFrame, date_as_text: bool = True) -> DataFrame:
    """The spikes endpoint: every spike bar newest first, the gap rounded to 2 places.

    ``date_as_text=False`` keeps the date a DATE, as the load report prints it.
    """
    date = _date_text().alias("date") if date_as_text else F.col("date")
    return (
        feat.filter(F.col("volume_spike"))
        .select(
            "symbol",
            date,
            "volume",
            "avg_volume_20",
            r2("price_gap_pct").alias("gap_pct"),
            F.col("date").alias("_day"),
        )
        .orderBy(F.col("_day").desc(), F.col("symbol").asc())
        .drop("_day")
    )


def _one_symbol(feat: DataFrame, symbol: str) -> DataFrame:
    # The argument is upper-cased, the column is not; a literal, never query text.
    return feat.filter(F.col("symbol") == F.upper(F.lit(symbol)))


def ohlcv(feat: DataFrame, symbol: str) -> DataFrame:
    """The price-history endpoint: one symbol's bars, oldest first, with the rounded average."""
    return (
        _one_symbol(feat, symbol)
        .select(
            _date_text().alias("date"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            r2("sma_20").alias("sma_20"),
            F.col("date").alias("_day"),
        )
        .orderBy("_day")
        .drop("_day")
    )


def indicators(feat: DataFrame, symbol: str) -> DataFrame:
    """The indicators endpoint: one symbol's rounded prices, bands, RSI and signals, oldest first."""
    return (
        _one_symbol(feat, symbol)
        .select(
            _date_text().alias("date"),
            r2("close").alias("close"),
            r2("sma_20").alias("sma_20"),
            r2("bb_upper").alias("bb_upper"),
            r2("bb_lower").alias("bb_lower"),
            r2("rsi_14").alias("rsi_14"),
            "rsi_signal",
            "bb_signal",
            "open",
            "high",
            "low",
            "volume",
            F.col("date").alias("_day"),
        )
        .orderBy("_day")
        .drop("_day")
    )


def signals(feat: DataFrame, limit: int = SIGNAL_LIMIT) -> DataFrame:
    """The signals endpoint: the ``limit`` newest bars across all symbols with an active signal.

    Sort plus limit plans as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``limit`` best rows, so no full sort happens.
    """
    return (
        feat.filter(_is_signal())
        .orderBy(*_newest_first())
        .limit(limit)
        .select(
            "symbol",
            _date_text().alias("date"),
            r2("close").alias("close"),
            r2("rsi_14").alias("rsi_14"),
            "rsi_signal",
            "bb_signal",
            r2("bb_upper").alias("bb_upper"),
            r2("bb_lower").alias("bb_lower"),
        )
    )


def signal_digest(feat: DataFrame, limit: int = DIGEST_LIMIT) -> DataFrame:
    """The dashboard's signal table: the first rows of ``signals`` with a short date."""
    return (
        feat.filter(_is_signal())
        .orderBy(*_newest_first())
        .limit(limit)
        .select(
            "symbol",
            F.date_format("date", "MM-dd").alias("date"),
            F.upper("rsi_signal").alias("rsi_signal"),
            F.upper("bb_signal").alias("bb_signal"),
        )
    )


def candles(feat: DataFrame) -> DataFrame:
    """Candlestick geometry in prices: direction, body span and wick span of every bar."""
    o, c = F.col("open"), F.col("close")
    both = o.isNotNull() & c.isNotNull()
    return feat.select(
        "symbol",
        "date",
        F.when(c >= o, F.lit("bull")).when(c < o, F.lit("bear")).alias("direction"),
        F.when(both, F.least(o, c)).alias("body_low"),
        F.when(both, F.greatest(o, c)).alias("body_high"),
        F.abs(c - o).alias("body_size"),
        "low",
        "high",
    )


def defined_points(feat: DataFrame, cols=("sma_20", "bb_upper", "bb_lower")) -> DataFrame:
    """Feature rows whose chart indicators are all neither NULL nor NaN."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & defined(c)
    return feat.filter(keep)


# --- per-symbol reports --------------------------------------------------------------------


def _latest(value: str) -> Column:
    # The value on the latest date, NULL kept: an earlier date is never used instead.
    return F.max_by(F.col(value), F.col("date"))


def latest_snapshot(feat: DataFrame) -> DataFrame:
    """Per symbol: the latest date, and the close and average on that date, to 2 places."""
    return (
        feat.groupBy("symbol")
        .agg(
            F.max("date").alias("latest_date"),
            _latest("close").alias("_close"),
            _latest("sma_20").alias("_sma"),
        )
        .select(
            "symbol",
            "latest_date",
            r2("_close").alias("last_close"),
            r2("_sma").alias("sma_20"),
        )
        .orderBy("symbol")
    )


def summary(feat: DataFrame) -> DataFrame:
    """Per symbol: latest close, its average, and how far above the average it sits, in percent.

    The percentage comes from the unrounded values and is rounded last.
    """
    latest = feat.groupBy("symbol").agg(
        F.max("date").alias("_day"),
        _latest("close").alias("_close"),
        _latest("sma_20").alias("_sma"),
    )
    pct = F.try_divide(F.col("_close") - F.col("_sma"), F.col("_sma")) * F.lit(100.0)
    return latest.select(
        "symbol",
        _date_text("_day").alias("latest_date"),
        r2("_close").alias("last_close"),
        r2("_sma").alias("sma_20"),
        r2(pct).alias("pct_above_sma"),
    ).orderBy("symbol")


def trend_direction(summary_rows: DataFrame) -> DataFrame:
    """Ticker cards: up when the rounded distance from the average is at least 0, else down.

    An unknown distance gives an unknown direction, not "up".
    """
    pct = F.col("pct_above_sma")
    return summary_rows.select(
        "symbol",
        "last_close",
        F.when(pct >= 0, F.lit("up")).when(pct < 0, F.lit("down")).alias("direction"),
        F.abs(pct).alias("abs_pct"),
    )


def latest_signal(feat: DataFrame) -> DataFrame:
    """Per symbol: the last bar's RSI for display and both signals; the band signal is active
    when it is not neutral."""
    last = feat.groupBy("symbol").agg(
        F.max("date").alias("date"),
        F.max_by(F.struct("rsi_14", "rsi_signal", "bb_signal"), F.col("date")).alias("_last"),
    )
    return last.select(
        "symbol",
        "date",
        F.round(r2("_last.rsi_14"), 1).alias("rsi_14"),
        F.col("_last.rsi_signal").alias("rsi_signal"),
        F.col("_last.bb_signal").alias("bb_signal"),
        (F.col("_last.bb_signal") != NEUTRAL).alias("bb_active"),
    )


def _padded_range(feat: DataFrame, cols: list[str], pad: float) -> DataFrame:
    values = [nan_to_null(c) for c in cols]
    return feat.groupBy("symbol").agg(
        (F.min(F.least(*values)) * (1.0 - pad)).alias("range_low"),
        (F.max(F.greatest(*values)) * (1.0 + pad)).alias("range_high"),
    )


def band_range(feat: DataFrame, pad: float = RANGE_PAD) -> DataFrame:
    """Per symbol padded range over highs, lows and both bands, for a chart axis."""
    return _padded_range(feat, ["high", "low", "bb_upper", "bb_lower"], pad)


def close_range(feat: DataFrame, pad: float = RANGE_PAD) -> DataFrame:
    """Per symbol padded range over closes and the 20-row average, for a price chart axis."""
    return _padded_range(feat, ["close", "sma_20"], pad)


# --- table-wide reports --------------------------------------------------------------------


def row_count(feat: DataFrame) -> DataFrame:
    """Total number of rows."""
    return feat.agg(F.count(F.lit(1)).alias("n_rows"))


def overview(feat: DataFrame, signal_cap: int = SIGNAL_LIMIT) -> DataFrame:
    """Dashboard header: symbols, spikes, signals (capped as the signals endpoint is) and the
    alphabetically first symbol.

    Counted per symbol first, on the partitioning the feature windows left behind; the final
    step then merges one small row per symbol.
    """
    per_symbol = feat.groupBy("symbol").agg(
        F.count_if(F.col("volume_spike")).alias("_spikes"),
        F.count_if(_is_signal()).alias("_signals"),
    )
    return per_symbol.agg(
        F.count("symbol").alias("n_symbols"),
        F.coalesce(F.sum("_spikes"), F.lit(0)).cast("bigint").alias("n_spikes"),
        F.least(F.coalesce(F.sum("_signals"), F.lit(0)), F.lit(signal_cap))
        .cast("bigint")
        .alias("n_signals"),
        F.min("symbol").alias("first_symbol"),
    )


def spike_strength(feat: DataFrame) -> DataFrame:
    """Spike table rows with the spike ratio, share of the largest spike volume across all
    symbols, volume in millions and gap direction.

    The spike rows (a small share of all bars) are checkpointed to the session's checkpoint
    folder, so the features are computed once: the largest spike volume is a scalar subquery
    over the checkpoint, which Spark evaluates once and hands every task as a single value; no
    cross join and no unpartitioned window is needed.
    """
    rows = (
        feat.filter(F.col("volume_spike"))
        .select("symbol", "date", "volume", "avg_volume_20", r2("price_gap_pct").alias("gap_pct"))
        .checkpoint()
    )
    largest = rows.select(F.greatest(F.max("volume"), F.lit(1.0))).scalar()
    gap = F.col("gap_pct")
    return rows.select(
        "symbol",
        _date_text().alias("date"),
        "volume",
        "avg_volume_20",
        "gap_pct",
        r1(F.try_divide(F.col("volume"), F.col("avg_volume_20"))).alias("ratio"),
        F.round(F.col("volume") / largest * F.lit(100.0)).cast("bigint").alias("pct_of_max"),
        r1(F.col("volume") / F.lit(1e6)).alias("volume_m"),
        F.when(gap >= 0, F.lit("up")).when(gap < 0, F.lit("down")).alias("gap_direction"),
        F.col("date").alias("_day"),
    ).orderBy(F.col("_day").desc(), F.col("symbol").asc()).drop("_day")


def signal_outcomes(feat: DataFrame) -> DataFrame:
    """Per pair of RSI and band signal: the bars, the mean change to the next close in percent, and how often it rose.

    Bars without a next close, or whose own close is missing or 0, don't count.
    """
    following = F.lead("close").over(by_symbol())
    change = F.try_divide(F.col("next_close") - F.col("close"), F.col("close")) * 100
    changes = feat.select("rsi_signal", "bb_signal", "symbol", "date", "close", following.alias("next_close"))
    return (
        changes.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .groupBy("rsi_signal", "bb_signal")
        .agg(
            F.count("*").alias("n_bars"),
            F.avg("change").alias("mean_change_pct"),
            F.avg((F.col("change") > 0).cast("double")).alias("share_up"),
        )
    )
