"""Queries over the landed records of the bar topic, and the producer run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.plans.feature_queries import features, stored_bars
from candela.plans.tables import read_messages, run_folder
from candela.operators import reports
from candela.sources.records import json_records as as_json
from candela.streaming import topic


def subscribe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars decoded from the topic, one per distinct record id."""
    return topic.subscribe_bars(read_messages(spark, data_dir))


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the topic that cannot be decoded, one per distinct record id."""
    return topic.quarantined_messages(read_messages(spark, data_dir))


def latest_bars_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bar per symbol and date, the newest publication winning."""
    return topic.latest_bars(topic.decode_bars(read_messages(spark, data_dir)))


def ticker_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ticker line per decodable record of the topic."""
    return topic.ticker_tape(read_messages(spark, data_dir))


def publish_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer run: every current stored bar sent as one message to a topic folder; the
    messages are read back from it."""
    sink = run_folder(spark, "publish_bars")
    topic.publish_bars(stored_bars(spark, data_dir), sink)
    return spark.read.schema("key STRING, value STRING").parquet(sink)


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spikes endpoint's rows serialized as JSON objects."""
    return as_json(reports.spikes(features(spark, data_dir)))
