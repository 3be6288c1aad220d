"""Queries over the provider payloads and the watch list of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators.bars import keep_tracked as only_tracked
from candela.operators.bars import rows_per_symbol
from candela.plans.tables import read_landed_bars, read_payloads, read_tracked
from candela.sources import payloads as pl

# Expected result of ``keep_tracked``, for DuckDB over the table views: every landed bar row of a
# tracked symbol (exact match), repeats and all files kept.
KEEP_TRACKED_SQL = """
SELECT date, open, high, low, close, volume, symbol, file_name
FROM bars WHERE symbol IN (SELECT symbol FROM tracked)"""


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of every accepted payload, all attempts and symbols."""
    return pl.parse_payloads(read_payloads(spark, data_dir))


def reject_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload that fails as a whole, with the kind of failure and a reason."""
    return pl.reject_payloads(read_payloads(spark, data_dir))


def refresh_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked symbols whose latest payload failed."""
    return pl.refresh_rejections(read_payloads(spark, data_dir), read_tracked(spark, data_dir))


def ingest_rows_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered per accepted tracked symbol in this run."""
    bars = pl.ingest_bars(read_payloads(spark, data_dir), read_tracked(spark, data_dir))
    return rows_per_symbol(bars)


def keep_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bar rows (every file, repeats kept) of symbols on the watch list."""
    return only_tracked(read_landed_bars(spark, data_dir), read_tracked(spark, data_dir))
