"""Bar files: headed CSV with all bar columns, dates ascending, named ``<symbol>_daily.csv``.

A provider client lands flat files of that name. Spark writes folders ``file_name=<symbol>_daily.csv``
that hold one or more part files; both read back alike, so a written folder can be landed again.
Files are always read with an explicit schema: inference would turn the symbol ``0700`` into the
number 700.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.bars import BAR_FILE_SUFFIX
from candela.schemas import BAR_COLUMNS, BAR_SCHEMA


def write_bar_files(bars: DataFrame, path: str) -> None:
    """Write bars with their ``file_name`` as headed CSV under ``path``, one folder per file name.

    Only the files named in ``bars`` are replaced; others stay (dynamic partition overwrite). Each
    file's rows go to one task and are written oldest first.
    """
    (
        bars.select(*BAR_COLUMNS, "file_name")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("file_name")
        .csv(path)
    )


def write_bars_csv(bars: DataFrame, path: str) -> None:
    """Write each symbol's bars as its own bar file; a symbol absent from ``bars`` keeps its file."""
    write_bar_files(bars.withColumn("file_name", F.concat("symbol", F.lit(BAR_FILE_SUFFIX))), path)


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every bar file under ``path`` as one table, with the name of the file each row came from.

    The scan is a union of files: repeats and older copies are kept.
    """
    files = (
        spark.read.schema(BAR_SCHEMA)
        .option("header", True)
        .option("pathGlobFilter", "*.csv")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    name = F.col("file_name") if "file_name" in files.columns else F.col("_metadata.file_name")
    return files.select(*BAR_COLUMNS, name.alias("file_name"))
