"""Reading the corpus tables, cutting lineage, and joining with small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.plans.tables import shared_folder, table_path

#: A table of at most this many narrow rows (a few numbers each) is sent to every executor.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def row_id() -> Column:
    """The document's id beside a number of its row, so that rows with the same id, or none, stay apart."""
    return F.struct(F.monotonically_increasing_id().alias("row"), "doc_id")


def saved(df: DataFrame) -> DataFrame:
    """The rows checkpointed in the cluster's shared folder, so a lost executor costs no rerun."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def sized(df: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """A saved table of narrow rows, marked for broadcast if it has at most BROADCAST_ROWS rows.

    If its rows are lists, ``rows`` are the saved rows that they were made of, and are counted instead. Beyond
    the limit the planner joins the table by a shuffle; the result is the same.
    """
    return F.broadcast(df) if (rows or df).limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
