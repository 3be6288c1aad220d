"""Queries that write: bar and feature files, the published table, and the scheduled runs.

Each call works in a new folder under the session's shared folder (and a new store database),
so runs never see each other's files. The store starts from the landed bar table of the data
folder, as the bar layer stood before the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import indicators
from candela.operators.bars import compare_bars
from candela.plans import jobs
from candela.plans.feature_queries import features, stored_bars
from candela.plans.tables import read_landed_bars, read_messages, read_payload_runs, read_payloads, read_tracked, run_folder
from candela.schemas import BAR_COLUMNS
from candela.sources import bar_files
from candela.sources.feature_files import read_features as read_feature_files
from candela.sources.feature_files import write_features as write_feature_files
from candela.sources.store import SHARED_BUCKETS, BarStore
from candela.streaming.topic import decode_bars, latest_bars


def new_store(spark: SparkSession, job: str, buckets: int = 0) -> BarStore:
    """An empty store in a new database and folder."""
    return BarStore(spark, f"candela_{job}_{uuid.uuid4().hex[:12]}", run_folder(spark, job), buckets)


def open_store(spark: SparkSession, data_dir: str, job: str, buckets: int = 0) -> BarStore:
    """A new store whose bar layer holds the landed bars of ``data_dir``.

    Refreshes write both layers several times, so theirs share files between symbols (``buckets``).
    """
    store = new_store(spark, job, buckets)
    jobs.land_bars(store, read_landed_bars(spark, data_dir))
    return store


def write_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars written as headed CSV per symbol, read back with the bar schema."""
    folder = run_folder(spark, "bar_files")
    bar_files.write_bars_csv(stored_bars(spark, data_dir), folder)
    return bar_files.read_bars_csv(spark, folder).select(*BAR_COLUMNS)


def read_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed bar file scanned as one table, repeats and older copies included."""
    folder = run_folder(spark, "landed_bar_files")
    bar_files.write_bar_files(read_landed_bars(spark, data_dir), folder)
    return bar_files.read_bars_csv(spark, folder)


def write_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features written as Parquet partitioned by symbol, read back."""
    folder = run_folder(spark, "feature_files")
    write_feature_files(features(spark, data_dir), folder)
    return read_feature_files(spark, folder)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature folder read back after a write: the features exactly."""
    return write_features(spark, data_dir)


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table published under its catalog name in a new store, read back by name."""
    bars = stored_bars(spark, data_dir).repartitionByRange("symbol")
    return new_store(spark, "publish").publish(indicators.compute_features(bars), ranged=True)


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest run: the stored bars of every symbol whose latest payload was accepted."""
    store = open_store(spark, data_dir, "ingest")
    jobs.ingest(store, read_payloads(spark, data_dir), read_tracked(spark, data_dir))
    return jobs.ingested_bars(store)


def compute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing run: features of every stored bar file, as written per symbol."""
    store = open_store(spark, data_dir, "processing")
    jobs.process(store)
    return store.features()


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage run: every feature file published as one table; the table as published."""
    store = open_store(spark, data_dir, "load")
    jobs.process(store)
    return jobs.load(store).table


def load_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage run's spike report: spike rows of the published table newest first, the gap
    rounded to 2 places and the date kept as a DATE."""
    store = open_store(spark, data_dir, "load")
    jobs.process(store)
    return jobs.load(store).spikes


def cleanup_stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored symbols no longer tracked, per layer, as removed from the bar and feature layers."""
    store = open_store(spark, data_dir, "cleanup")
    jobs.process(store)
    return jobs.cleanup(store, read_tracked(spark, data_dir), stored=read_landed_bars(spark, data_dir))


def _refreshed(spark: SparkSession, data_dir: str) -> tuple[BarStore, jobs.RefreshResult]:
    store = open_store(spark, data_dir, "refresh", SHARED_BUCKETS)
    jobs.process(store)
    result = jobs.daily_refresh(store, read_payloads(spark, data_dir), read_tracked(spark, data_dir))
    return store, result


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled refresh: the published feature table after the run."""
    _, result = _refreshed(spark, data_dir)
    return result.load.table


def refreshed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bar layer after a refresh."""
    store, _ = _refreshed(spark, data_dir)
    return store.bars()


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table after the refresh runs of several days, one after the other, over one store."""
    store = open_store(spark, data_dir, "history", SHARED_BUCKETS)
    jobs.process(store)
    payloads, tracked = read_payload_runs(spark, data_dir), read_tracked(spark, data_dir)
    days = [r["run_date"] for r in payloads.select("run_date").distinct().orderBy("run_date").collect()]  # one per run
    for day in days:
        jobs.daily_refresh(store, payloads.where(F.col("run_date") == day).drop("run_date"), tracked)
    return store.published() if days else jobs.daily_refresh(store, payloads.drop("run_date"), tracked).load.table


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run on an empty store: payloads to bar files, features from these files, and the published table."""
    store = new_store(spark, "bootstrap")
    jobs.ingest(store, read_payloads(spark, data_dir), read_tracked(spark, data_dir))
    jobs.process(store)
    return jobs.load(store).table


def reconcile_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: stored bars that equal those of the topic, differ, or are missing on one side.

    The differing bars are written to the store's table ``bar_differences`` with both sides' numbers.
    """
    store = new_store(spark, "reconcile")
    compared = compare_bars(stored_bars(spark, data_dir), latest_bars(decode_bars(read_messages(spark, data_dir))))
    store.write_table(compared.where("outcome = 'differ'").drop("outcome"), "bar_differences")
    counts = [F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in ("equal", "differ", "files_only", "topic_only")]
    return compared.groupBy("symbol").agg(*counts)
