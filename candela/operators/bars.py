"""Operators on the stored bar layer: which rows are current, which symbols are kept.

A landed bar file is named ``<symbol>_daily.csv``. A symbol may also carry a stale older copy
(``<symbol>_daily (1).csv``) and some rows land twice. The current bars of a symbol are the rows
of its own file, one per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.rounding import nan_to_null
from candela.schemas import BAR_COLUMNS, PRICE_COLUMNS

BAR_FILE_SUFFIX = "_daily.csv"


def current_bars(landed: DataFrame) -> DataFrame:
    """One row per (symbol, date) from each symbol's own bar file.

    Rows from other files (stale copies) are dropped and identical repeats collapse into one.
    The collapse is an aggregation on (symbol, date): Spark combines copies map-side before the
    shuffle, so a symbol whose copies pile up cannot land whole in one task, and after it every
    symbol holds at most one row per trading day.
    """
    own_file = F.col("file_name") == F.concat(F.col("symbol"), F.lit(BAR_FILE_SUFFIX))
    return landed.filter(own_file).select(*BAR_COLUMNS).dropDuplicates(["symbol", "date"])


def keep_tracked(df: DataFrame, tracked: DataFrame) -> DataFrame:
    """Rows of ``df`` whose symbol is on the watch list, matched exactly and case-sensitively.

    A semi join never duplicates rows, so a symbol listed twice is harmless. The watch list grows
    with the number of symbols, so no broadcast is forced: Spark broadcasts it when its measured
    size is under the broadcast threshold and falls back to a shuffled join beyond it.
    """
    return df.join(tracked.select("symbol"), on="symbol", how="left_semi").select(*df.columns)


def recent_bars(bars: DataFrame, n: int = 100) -> DataFrame:
    """The latest ``n`` bars of each symbol, as a compact provider history keeps them.

    Applied before any indicator, so frames restart at the oldest kept bar. ``row_number`` with a
    limit plans as a group limit that Spark also applies map-side before the shuffle.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return (
        bars.withColumn("_rank", F.row_number().over(newest_first))
        .filter(F.col("_rank") <= n)
        .drop("_rank")
    )


def rows_per_symbol(df: DataFrame) -> DataFrame:
    """Number of rows per symbol, as the ingest and write reports print them."""
    return df.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))


def stale_symbols(stored: DataFrame, tracked: DataFrame, layers=("bars", "features")) -> DataFrame:
    """(layer, symbol) for every stored symbol that is no longer on the watch list.

    ``stored`` holds the symbols of the bar layer; the feature layer is computed from it and so
    holds the same symbols. A tracked symbol without stored rows gives nothing.
    """
    symbols = stored.select("symbol").distinct()
    stale = symbols.join(tracked.select("symbol"), on="symbol", how="left_anti")
    layer_list = F.array(*[F.lit(name) for name in layers])
    return stale.select(F.explode(layer_list).alias("layer"), "symbol")


def audit_bars(landed: DataFrame) -> DataFrame:
    """One row per bar and problem: file_name, symbol, date, problem. Identical repeats are one bar.

    ``missing_value``: a number is missing. ``not_positive``: a price of 0 or less, or a volume below 0.
    ``out_of_range``: high below low, or open or close outside them. ``conflict``: another file has the
    bar with a different number. Comparisons with missing numbers find nothing.
    """
    bars = landed.select("file_name", "symbol", "date", *(nan_to_null(c).alias(c) for c in PRICE_COLUMNS)).distinct()
    same_bar = Window.partitionBy("symbol", "date")
    numbers = F.struct(*PRICE_COLUMNS)
    some = lambda *tests: F.coalesce(F.greatest(*(F.coalesce(t, F.lit(False)) for t in tests)), F.lit(False))
    column = {name: F.col(name) for name in PRICE_COLUMNS}
    prices = [column[name] for name in ("open", "high", "low", "close")]
    problems = {
        "missing_value": some(*(c.isNull() for c in column.values())),
        "not_positive": some(*(p <= 0 for p in prices), column["volume"] < 0),
        "out_of_range": some(
            column["high"] < column["low"],
            *(column[c] < column["low"] for c in ("open", "close")),
            *(column[c] > column["high"] for c in ("open", "close")),
        ),
        "conflict": F.min(numbers).over(same_bar) != F.max(numbers).over(same_bar),
    }
    found = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in problems.items())))
    return bars.select("file_name", "symbol", "date", found.alias("found")).select(
        "file_name", "symbol", "date", F.explode("found").alias("problem")
    )


def missing_days(bars: DataFrame, tracked: DataFrame) -> DataFrame:
    """(symbol, date) of the weekdays on which others have a close, but a tracked symbol has none between two of its own.

    The bar may be missing, or only its close. Only the days between neighbouring closes are listed and looked up, so the work grows with the gaps.
    """
    bars = bars.where(nan_to_null("close").isNotNull()).select("symbol", "date")
    days = bars.where(F.weekday("date") < 5).select("date").distinct()
    following = F.lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    gaps = keep_tracked(bars, tracked).withColumn("next", following).where(F.date_diff("next", "date") > 1)
    between = F.sequence(F.date_add("date", 1), F.date_sub("next", 1))
    return gaps.select("symbol", F.explode(between).alias("date")).join(days, "date", "left_semi").select("symbol", "date")


def compare_bars(files: DataFrame, topic: DataFrame) -> DataFrame:
    """Both sides' bars matched on (symbol, date), with ``outcome``: equal, differ, files_only or topic_only."""
    numbers = F.struct(*(nan_to_null(c).alias(c) for c in PRICE_COLUMNS))
    left = files.select("symbol", "date", numbers.alias("files"))
    right = topic.select("symbol", "date", numbers.alias("topic"))
    outcome = (
        F.when(F.col("topic").isNull(), "files_only")
        .when(F.col("files").isNull(), "topic_only")
        .when(F.col("files").eqNullSafe(F.col("topic")), "equal")
        .otherwise("differ")
    )
    return left.join(right, ["symbol", "date"], "full").withColumn("outcome", outcome)
