"""Studies over stored bars and their features: the market as a whole, longer periods, trades, risk and crossings.

``bars`` holds one row per (symbol, date), ``feat`` the features computed from it. A missing number is NULL or NaN.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.rounding import nan_to_null
from candela.operators.indicators import OVERBOUGHT, OVERSOLD, by_symbol, compute_features
from candela.schemas import BAR_COLUMNS, FEATURE_COLUMNS

#: Spans of the exponential averages: the fast and slow ones over closes, and that of their difference.
FAST, SLOW, SIGNAL = 12, 26, 9


def market_breadth(feat: DataFrame) -> DataFrame:
    """Per date: symbols that rose, fell, ran above their average or gave a signal, and the advance-decline line.

    The line is a running total over dates, of which there are few, whatever the number of symbols.
    """
    previous = F.lag("close").over(by_symbol())
    counts = {
        "n_up": F.col("close") > F.col("previous"),
        "n_down": F.col("close") < F.col("previous"),
        "n_above_sma": F.col("close") > F.col("sma_20"),
        "n_overbought": F.col("rsi_signal") == OVERBOUGHT,
        "n_oversold": F.col("rsi_signal") == OVERSOLD,
        "n_spikes": F.col("volume_spike"),
    }
    days = feat.withColumn("previous", previous).groupBy("date").agg(
        F.count("*").alias("n_symbols"), *(F.count_if(test).alias(name) for name, test in counts.items())
    )
    return days.withColumn("advance_decline", F.sum(F.col("n_up") - F.col("n_down")).over(Window.orderBy("date")))


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars, dated by the first day of their period.

    The first open, the last close, the extremes and the total volume; missing numbers are skipped.
    """
    value = {c: nan_to_null(c) for c in ("open", "high", "low", "close", "volume")}
    dated = lambda c: F.when(value[c].isNotNull(), F.col("date"))
    periods = F.explode(F.array(F.lit("week"), F.lit("month"))).alias("period")
    start = F.when(F.col("period") == "week", F.trunc("date", "week")).otherwise(F.trunc("date", "month"))
    return bars.select("*", periods).groupBy("period", "symbol", start.alias("start")).agg(
        F.min_by(value["open"], dated("open")).alias("open"), F.max(value["high"]).alias("high"), F.min(value["low"]).alias("low"),
        F.max_by(value["close"], dated("close")).alias("close"), F.sum(value["volume"]).alias("volume"),
    ).withColumnRenamed("start", "date")


def period_features(bars: DataFrame) -> DataFrame:
    """The indicators over weekly and monthly bars, so that frames count weeks or months."""
    series = period_bars(bars).withColumn("symbol", F.struct("period", "symbol"))
    feat = compute_features(series.select(*BAR_COLUMNS))
    return feat.select("symbol.period", *("symbol.symbol" if c == "symbol" else c for c in FEATURE_COLUMNS))


def backtest_signals(feat: DataFrame) -> DataFrame:
    """Every trade of two strategies that buy a symbol when oversold and sell it when overbought.

    A label is acted on at the next bar's open; without a usable one it is passed over. Of labels in a row that say the
    same, only the first changes anything, so purchases and sales are where the label changes.
    """
    following = [F.lead(c).over(by_symbol()) for c in ("date", "open")]
    labels = F.explode(F.create_map(F.lit("rsi"), "rsi_signal", F.lit("band"), "bb_signal")).alias("strategy", "label")
    orders = feat.select("symbol", "date", "rsi_signal", "bb_signal", following[0].alias("day"), nan_to_null(following[1]).alias("price"))
    orders = orders.where("price > 0").select("symbol", "date", "day", "price", labels).where(F.col("label").isin(OVERBOUGHT, OVERSOLD))
    along = Window.partitionBy("symbol", "strategy").orderBy("date")
    changes = orders.withColumn("before", F.lag("label").over(along)).where("before is null or before <> label")
    trades = changes.select("*", F.lead("day").over(along).alias("sell_date"), F.lead("price").over(along).alias("sell_price"))
    gain = (F.col("sell_price") - F.col("price")) / F.col("price") * 100
    return trades.where(F.col("label") == OVERSOLD).select(
        "strategy", "symbol", F.col("day").alias("buy_date"), F.col("price").alias("buy_price"), "sell_date", "sell_price", gain.alias("return_pct")
    )


def risk_report(bars: DataFrame) -> DataFrame:
    """Per symbol: volatility, beta against the mean change of all symbols, and the deepest fall with its recovery.

    Only closes above 0 count. Changes are in percent of the previous close.
    """
    closes = bars.select("symbol", "date", nan_to_null("close").alias("close")).where("close > 0")
    previous = F.lag("close").over(by_symbol())
    high = F.max(F.struct("close", (-F.unix_date("date")).alias("age"))).over(by_symbol())  # the earliest of equal closes
    moves = closes.select("*", ((F.col("close") - previous) / previous * 100).alias("change"), high.alias("high"))
    market = moves.groupBy("date").agg(F.avg("change").alias("market"))
    spread = F.when(F.var_samp("market") > 0, F.covar_samp("change", "market") / F.var_samp("market"))
    against = moves.where("change is not null").join(market, "date").groupBy("symbol").agg(F.stddev_samp("change").alias("volatility"), spread.alias("beta"))

    fall = (F.col("high.close") - F.col("close")) / F.col("high.close") * 100
    deepest = F.max(F.struct(fall.alias("fall"), (-F.unix_date("date")).alias("age"), F.col("high").alias("high")))
    falls = moves.groupBy("symbol").agg(deepest.alias("worst"))
    day = lambda age: F.when(F.col("worst.fall") > 0, F.date_from_unix_date(-F.col(age)))
    falls = falls.select("symbol", F.col("worst.fall").alias("max_fall_pct"), F.col("worst.high.close").alias("peak"),
                         day("worst.high.age").alias("peak_date"), day("worst.age").alias("trough_date"))
    later = closes.join(falls, "symbol").where("date > trough_date and close >= peak").groupBy("symbol").agg(F.min("date").alias("recovered_on"))
    return falls.join(against, "symbol", "left").join(later, "symbol", "left").select(
        "symbol", "volatility", "beta", "max_fall_pct", "peak_date", "trough_date", "recovered_on"
    )


def _macd_of_symbol(bars: pd.DataFrame) -> pd.DataFrame:
    """The averages are recursive, so each symbol's series, which is short, goes through one task in order."""
    bars = bars.sort_values("date", ignore_index=True)
    closed = bars["close"].notna()
    average = lambda values, span: values.ewm(span=span, adjust=False, ignore_na=True).mean()
    fast, slow = average(bars["close"], FAST), average(bars["close"], SLOW)
    macd = fast - slow
    signal = average(macd.where(closed), SIGNAL)
    side = (macd - signal)[closed]
    before = side.shift(fill_value=float("nan"))
    cross = pd.Series("none", index=bars.index)
    cross[side.index[(side > 0) & (before <= 0)]] = "up"
    cross[side.index[(side < 0) & (before >= 0)]] = "down"
    return pd.DataFrame({"symbol": bars["symbol"], "date": bars["date"], f"ema_{FAST}": fast, f"ema_{SLOW}": slow, "macd": macd, "macd_signal": signal, "cross": cross})


def macd(bars: DataFrame) -> DataFrame:
    """Two exponential averages of the close, their difference, its own average, and where the difference crosses that.

    A bar without a close moves nothing and repeats the values before it.
    """
    schema = f"symbol string, date date, ema_{FAST} double, ema_{SLOW} double, macd double, macd_signal double, cross string"
    return bars.select("symbol", "date", nan_to_null("close").alias("close")).groupBy("symbol").applyInPandas(_macd_of_symbol, schema)
