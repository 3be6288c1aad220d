"""Will a symbol's next close be higher? A logistic model over its features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.rounding import nan_to_null
from candela.operators.indicators import by_symbol

TEST_DATES = 60
_REACH = 5.0


def _signs() -> dict[str, Column]:
    """What the model sees of a bar, free of the symbol's price level; 0 is neutral, and stands for what is missing."""
    col = F.col
    signs = {
        "rsi": (col("rsi_14") - 50) / 50,
        "rsi_side": F.signum(col("rsi_14") - 50),
        "band": F.try_divide(col("close") - col("sma_20"), col("bb_upper") - col("sma_20")),
        "trend": F.try_divide(col("close"), col("sma_20")) * 10 - 10,
        "volume": F.try_divide(col("volume"), col("avg_volume_20")) - 1,
        "gap": col("price_gap_pct") / 5,
        "body": F.try_divide(col("close") - col("open"), col("open")) * 20,
    }
    bounded = lambda value: F.greatest(F.least(F.coalesce(nan_to_null(value), F.lit(0.0)), F.lit(_REACH)), F.lit(-_REACH))
    return {name: bounded(value) for name, value in signs.items()}


def _examples(feat: DataFrame) -> DataFrame:
    following = {c: F.lead(c).over(by_symbol()) for c in ("date", "close")}
    rises = (nan_to_null(following["close"]) > nan_to_null("close")).cast("double")
    rows = feat.select("symbol", "date", following["date"].alias("next_date"), rises.alias("label"), *(v.alias(n) for n, v in _signs().items()))
    return VectorAssembler(inputCols=list(_signs()), outputCol="features").transform(rows)


def learn_direction(feat: DataFrame, before: Column) -> LogisticRegressionModel | None:
    """The model fitted on every bar whose next bar is dated before ``before``; None if these don't hold both outcomes."""
    rows = _examples(feat).where(F.col("label").isNotNull() & (F.col("next_date") < before))
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    return None if low == high else LogisticRegression(regParam=1e-4, maxIter=50).fit(rows.select("features", "label"))


def predict_direction(feat: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """(symbol, date, p_up): how likely each bar's next close is higher; 0.5 without a model."""
    if model is None:
        return feat.select("symbol", "date", F.lit(0.5).alias("p_up"))
    return model.transform(_examples(feat)).select("symbol", "date", vector_to_array("probability")[1].alias("p_up"))
