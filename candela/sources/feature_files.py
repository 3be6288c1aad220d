"""Feature files and the published feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.functions.columns import sql_literal
from candela.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA


def write_features(feat: DataFrame, path: str) -> None:
    """Write features as Parquet under ``path``, partitioned by symbol.

    Each written symbol's earlier files are replaced; other symbols are left alone. Executors
    write their own rows: nothing is collected to the driver. The caller must not pass a path
    the same plan reads.
    """
    (
        feat.select(*FEATURE_COLUMNS)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol")
        .parquet(path)
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """All feature files under ``path`` as one table, in feature column order."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(path).select(*FEATURE_COLUMNS)


def publish_table(spark: SparkSession, feat: DataFrame, name: str, folder: str, ranged: bool = False) -> DataFrame:
    """Create or fully replace the catalog table ``name`` with ``feat``; returns the table.

    The rows are written to ``folder`` first, a folder no earlier version uses, range-partitioned
    and sorted by (symbol, date) so each file covers a narrow span of symbols and a symbol filter
    skips most row groups. Only then does the catalog entry switch to it, in one metadata step:
    readers see the old version or the new one, never a half-written table. Earlier versions
    stay on disk for readers still using them.

    ``ranged`` tells that ``feat`` is range-partitioned by symbol already, as features computed from
    bars partitioned so are. It spares a shuffle, and the sampling run before it.
    """
    if spark.catalog.tableExists(name):
        existing = [(f.name, f.dataType) for f in spark.table(name).schema.fields]
        if existing != [(f.name, f.dataType) for f in FEATURE_SCHEMA.fields]:
            raise ValueError(f"table {name} exists with another schema; publish under a new name")
    rows = feat.select(*FEATURE_COLUMNS)
    (
        (rows if ranged else rows.repartitionByRange("symbol", "date"))
        .sortWithinPartitions("symbol", "date")
        .write.mode("errorifexists")
        .parquet(folder)
    )
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(folder)}")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=FEATURE_SCHEMA)
    return spark.table(name)
