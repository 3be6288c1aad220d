"""The bar store: one database of managed catalog tables holding a deployment's state.

Tables, partitioned by ``symbol`` where they hold per-symbol data:

* ``bars`` - headed CSV, the stored bar layer (one file set per symbol, dates ascending);
* ``features`` - Parquet, the indicator layer computed from ``bars``;
* ``rejections`` - the latest ingest run's failed payloads;
* ``ingest_report`` - rows delivered per accepted symbol in the latest ingest run;
* ``cleanup_report`` - (layer, symbol) removed by the latest cleanup;
* ``bar_features`` - the published table every query endpoint reads.

Per-symbol replacement is a dynamic partition overwrite: a write replaces exactly the symbols it
holds. Removing symbols drops their partitions; the catalog owns the files of a managed table.

With very many symbols, creating a file set for each takes longer than computing its rows. A store with
``buckets`` keeps both layers as Parquet in that many partitions by a hash of the symbol. Replacing or removing
symbols then rewrites their buckets, with the rows of the other symbols in them as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.columns import sql_literal
from candela.schemas import BAR_COLUMNS, FEATURE_COLUMNS
from candela.sources.feature_files import publish_table

BARS, FEATURES = "bars", "features"
REJECTIONS, INGEST_REPORT, CLEANUP_REPORT = "rejections", "ingest_report", "cleanup_report"
PUBLISHED = "bar_features"
#: Partitions dropped in one statement.
DROP_BATCH = 500
#: A number of buckets that suits stores of up to about 100 million bars.
SHARED_BUCKETS = 64
_BUCKETS_PROPERTY = "candela.buckets"

_BARS_DDL = "date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, symbol STRING"
_FEATURES_DDL = (
    "date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "sma_20 DOUBLE, avg_volume_20 DOUBLE, bb_upper DOUBLE, bb_lower DOUBLE, bb_width DOUBLE, "
    "bb_signal STRING, rsi_14 DOUBLE, rsi_signal STRING, volume_spike BOOLEAN, "
    "price_gap_pct DOUBLE, gap_flag BOOLEAN, symbol STRING"
)


class BarStore:
    """A database named ``database`` whose managed tables live under ``location``.

    ``buckets`` says in how many file sets the symbols share their layers; 0 gives each symbol its own. A store that
    exists keeps the number that it was created with.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, buckets: int = 0):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(self.location)}")
        for name, ddl, by_symbol in ((BARS, _BARS_DDL, "csv OPTIONS (header 'true')"), (FEATURES, _FEATURES_DDL, "parquet")):
            layout = f"({ddl}, bucket INT) USING parquet PARTITIONED BY (bucket)" if buckets else f"({ddl}) USING {by_symbol} PARTITIONED BY (symbol)"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(name)} {layout} TBLPROPERTIES ('{_BUCKETS_PROPERTY}' = '{buckets}')")
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.table(BARS)}").collect()}
        self.buckets = int(properties.get(_BUCKETS_PROPERTY, 0))

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    # --- reading ---------------------------------------------------------------------------

    def bars(self) -> DataFrame:
        """The stored bar layer, in bar column order."""
        return self.spark.table(self.table(BARS)).select(*BAR_COLUMNS)

    def features(self) -> DataFrame:
        """The stored feature layer, in feature column order."""
        return self.spark.table(self.table(FEATURES)).select(*FEATURE_COLUMNS)

    def published(self) -> DataFrame:
        return self.spark.table(self.table(PUBLISHED))

    # --- writing ---------------------------------------------------------------------------

    @contextmanager
    def _dynamic_overwrite(self):
        # A table insert takes its overwrite mode from the session; scope it to this write.
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            yield
        finally:
            self.spark.conf.set(key, previous)

    def _replace_partitions(self, df: DataFrame, name: str) -> None:
        # Only the partitions present in ``df`` are replaced.
        target = self.table(name)
        ordered = df.select(*self.spark.table(target).columns)
        partition = "bucket" if self.buckets else "symbol"
        with self._dynamic_overwrite():
            (
                ordered.repartition(partition)
                .sortWithinPartitions(*dict.fromkeys([partition, "symbol", "date"]))
                .write.insertInto(target, overwrite=True)
            )

    def _drop_partitions(self, name: str, column: str, values: Iterable[str]) -> None:
        values = iter(values)
        while batch := list(islice(values, DROP_BATCH)):
            partitions = ", ".join(f"PARTITION ({column}={sql_literal(value)})" for value in batch)
            self.spark.sql(f"ALTER TABLE {self.table(name)} DROP IF EXISTS {partitions}")

    def _in_buckets_of(self, symbols: DataFrame, name: str) -> tuple[DataFrame, list[int]]:
        """The stored rows that share a bucket with one of ``symbols``, and the numbers of these buckets."""
        touched = [r["bucket"] for r in symbols.select(self._bucket()).distinct().collect()]  # one number per bucket at most
        return self.spark.table(self.table(name)).where(F.col("bucket").isin(touched)), touched

    def _bucket(self) -> Column:
        return F.pmod(F.hash("symbol"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _replace_symbols(self, df: DataFrame, name: str) -> None:
        # Only the symbols present in ``df`` are replaced.
        if self.buckets:
            symbols = symbols_of(df)
            stored, _ = self._in_buckets_of(symbols, name)
            others = symbols_of(stored).join(symbols, "symbol", "left_anti")
            df = df.select("*", self._bucket())
            # A run that replaces every symbol needn't read the stored rows.
            if not others.isEmpty():
                df = df.unionByName(stored.join(others, "symbol", "left_semi"))
        self._replace_partitions(df, name)

    def replace_bars(self, bars: DataFrame) -> None:
        """Replace the stored bars of every symbol in ``bars``; other symbols keep theirs."""
        self._replace_symbols(bars.select(*BAR_COLUMNS), BARS)

    def replace_features(self, feat: DataFrame) -> None:
        """Replace the stored features of every symbol in ``feat``."""
        self._replace_symbols(feat.select(*FEATURE_COLUMNS), FEATURES)

    def write_table(self, df: DataFrame, name: str) -> DataFrame:
        """Create or replace a small report table of the store; returns it."""
        df.write.mode("overwrite").format("parquet").saveAsTable(self.table(name))
        return self.spark.table(self.table(name))

    def drop_symbols(self, stale: DataFrame) -> None:
        """Remove the rows of ``stale`` (layer, symbol). Only files that hold rows of these symbols are touched.

        The names of partitions pass through the driver in batches of DROP_BATCH. Removing is idempotent, so a run
        that stopped halfway is finished by the next one.
        """
        for layer in (FEATURES, BARS):
            symbols = stale.where(F.col("layer") == layer).select("symbol")
            if self.buckets:
                stored, touched = self._in_buckets_of(symbols, layer)
                kept = stored.join(symbols, "symbol", "left_anti")
                filled = {r["bucket"] for r in kept.select("bucket").distinct().collect()}
                self._replace_partitions(kept, layer)
                self._drop_partitions(layer, "bucket", (str(bucket) for bucket in touched if bucket not in filled))
            else:
                self._drop_partitions(layer, "symbol", (r["symbol"] for r in symbols.toLocalIterator()))

    def publish(self, feat: DataFrame | None = None, ranged: bool = False) -> DataFrame:
        """Create or fully replace the published feature table from a new folder."""
        source = self.features() if feat is None else feat
        folder = f"{self.location}/{PUBLISHED}_versions/{uuid.uuid4().hex}"
        return publish_table(self.spark, source, self.table(PUBLISHED), folder, ranged)


def symbols_of(df: DataFrame) -> DataFrame:
    return df.select("symbol").distinct()


def only_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    return df.join(symbols, on="symbol", how="left_semi").select(*df.columns)

