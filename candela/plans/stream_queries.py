"""Queries that read the landed bar topic as a stream, drain it, and return the result.

Each call runs its streaming job with an ``availableNow`` trigger in a new folder under the
session's shared folder, with its checkpoint beside its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import reports
from candela.plans.tables import read_tracked, run_folder, table_path
from candela.streaming import alerts, jobs
from candela.streaming.topic import DECODED_COLUMNS


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic of ``data_dir`` as a stream from its earliest record.

    A file stream source watches a folder or a glob; a single landed file is named by a glob
    that matches only itself.
    """
    path = table_path(data_dir, "messages")
    return jobs.read_topic(spark, f"{path[:-1]}[{path[-1]}]")


def _drained_features(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_features")
    jobs.run_to_end(jobs.stream_features(topic_source(spark, data_dir), folder, f"{folder}/_checkpoint"))
    return jobs.read_stream_features(spark, folder)


def _drained_landing(spark: SparkSession, data_dir: str) -> str:
    folder = run_folder(spark, "land_topic")
    jobs.run_to_end(jobs.land_topic(topic_source(spark, data_dir), folder, f"{folder}/_checkpoint"))
    return folder


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table kept current from the topic, once the topic is drained."""
    return _drained_features(spark, data_dir)


def stream_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-bar table the streaming job keeps once the topic is drained: one bar per
    symbol and date, the newest publication winning."""
    folder = run_folder(spark, "stream_features")
    jobs.run_to_end(jobs.stream_features(topic_source(spark, data_dir), folder, f"{folder}/_checkpoint"))
    return jobs.read_current(spark, folder)


def stream_spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume spikes over the stream-kept feature table, newest first."""
    return reports.spike_report(_drained_features(spark, data_dir))


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest active signals over the stream-kept feature table."""
    return reports.signals(_drained_features(spark, data_dir))


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest close versus its average per symbol over the stream-kept feature table."""
    return reports.summary(_drained_features(spark, data_dir))


def subscribe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic decoded as a stream into typed bars, one per distinct record id."""
    folder = _drained_landing(spark, data_dir)
    return jobs.read_landed(spark, folder).select(*DECODED_COLUMNS).distinct()


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table the streaming decoder writes, one row per distinct record id."""
    folder = _drained_landing(spark, data_dir)
    return jobs.read_quarantine(spark, folder).distinct()


def ticker_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker lines a streaming consumer appends to its sink."""
    folder = run_folder(spark, "ticker_tape")
    sink = f"{folder}/lines"
    jobs.run_to_end(jobs.ticker_stream(topic_source(spark, data_dir), sink, f"{folder}/_checkpoint"))
    return jobs.read_ticker_lines(spark, sink)


def stream_ticker_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker lines of a consumer that was stopped and went on from its checkpoint once more had landed."""
    folder = run_folder(spark, "ticker_restart")
    lines, checkpoint = f"{folder}/lines", f"{folder}/_checkpoint"
    both = f"{data_dir.rstrip('/')}/{{messages,later_messages}}.parquet"
    for records in (topic_source(spark, data_dir), jobs.read_topic(spark, both)):
        jobs.run_to_end(jobs.ticker_stream(records, lines, checkpoint))
    return jobs.read_ticker_lines(spark, lines)


def stream_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table after its batches were merged and the stream went on with the records that landed later."""
    folder = run_folder(spark, "stream_features")
    both = f"{data_dir.rstrip('/')}/{{messages,later_messages}}.parquet"
    jobs.run_to_end(jobs.stream_features(topic_source(spark, data_dir), folder, f"{folder}/_checkpoint"))
    jobs.compact(spark, folder)
    jobs.run_to_end(jobs.stream_features(jobs.read_topic(spark, both), folder, f"{folder}/_checkpoint"))
    return jobs.read_stream_features(spark, folder)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts that a job raises while bars land, after it was stopped and went on from its checkpoint."""
    folder = run_folder(spark, "stream_alerts")
    both = f"{data_dir.rstrip('/')}/{{messages,later_messages}}.parquet"
    for records in (topic_source(spark, data_dir), jobs.read_topic(spark, both)):
        jobs.run_to_end(alerts.stream_alerts(records, folder, f"{folder}/_checkpoint"))
    return alerts.read_alerts(spark, folder)


def purge_stale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untracked symbols removed from the feature table that the topic feeds, with their number of rows."""
    folder = run_folder(spark, "stream_features")
    jobs.run_to_end(jobs.stream_features(topic_source(spark, data_dir), folder, f"{folder}/_checkpoint"))
    return jobs.purge_features(spark, folder, read_tracked(spark, data_dir))
