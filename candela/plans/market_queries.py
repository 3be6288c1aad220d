"""Studies over the stored bars and the topic's history, and refreshes that keep or report more than the daily one.

Each function takes a session and a data folder. Those that write work in a new folder under the shared folder.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import direction, market
from candela.plans import jobs
from candela.plans.feature_queries import features, stored_bars
from candela.plans.store_queries import open_store
from candela.plans.stream_queries import topic_source
from candela.plans.tables import read_messages, read_payloads, read_tracked, run_folder
from candela.sources.store import SHARED_BUCKETS
from candela.streaming import history
from candela.streaming.jobs import read_topic, run_to_end
from candela.streaming.topic import decode_bars


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole market day by day, with the advance-decline line."""
    return market.market_breadth(features(spark, data_dir))


def period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicators on weekly and monthly bars."""
    return market.period_features(stored_bars(spark, data_dir))


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of the strategies that follow the RSI or the band signal."""
    return market.backtest_signals(features(spark, data_dir))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, beta and the deepest fall of each symbol."""
    return market.risk_report(stored_bars(spark, data_dir))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving average convergence/divergence of each symbol."""
    return market.macd(stored_bars(spark, data_dir))


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each next close is higher, for the newest 60 dates; learned from the time before, and stored."""
    feat = features(spark, data_dir)
    dates = feat.select("date").distinct().orderBy(F.desc("date")).limit(direction.TEST_DATES).agg(F.min("date")).first()[0]
    model = direction.learn_direction(feat, F.lit(dates))
    if model is not None:
        path = f"{run_folder(spark, 'direction')}/model"
        model.write().save(path)
        model = LogisticRegressionModel.load(path)
    return direction.predict_direction(feat, model).where(F.col("date") >= F.lit(dates))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's features as they stood when it was first published."""
    return history.point_in_time_features(decode_bars(read_messages(spark, data_dir)))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, late, repeated, corrected and bad records per day and topic partition."""
    return history.topic_health(read_messages(spark, data_dir))


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every bar: stored from the topic, then carried on with the records that landed later."""
    folder = run_folder(spark, "bar_versions")
    both = f"{data_dir.rstrip('/')}/{{messages,later_messages}}.parquet"
    for records in (topic_source(spark, data_dir), read_topic(spark, both)):
        run_to_end(history.stream_versions(records, folder, f"{folder}/_checkpoint"))
    return history.read_versions(spark, folder)


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh that keeps older stored bars in front of each new payload, restated after a split."""
    store = open_store(spark, data_dir, "extend", SHARED_BUCKETS)
    return jobs.extend_history(store, read_payloads(spark, data_dir), read_tracked(spark, data_dir))


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh changes in the published table, which is brought up to date by these rows alone."""
    store = open_store(spark, data_dir, "changes", SHARED_BUCKETS)
    jobs.process(store)
    jobs.load(store)
    return jobs.publish_changes(store, read_payloads(spark, data_dir), read_tracked(spark, data_dir))
