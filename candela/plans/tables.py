"""Reading the input tables of a data folder, and finding shared scratch space.

A data folder holds one Parquet dataset per table: ``tracked``, ``payloads``, ``bars`` and
``messages``. Each is read with its own schema, so types never depend on inference.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from candela.schemas import LANDED_BAR_SCHEMA, MESSAGE_SCHEMA, PAYLOAD_SCHEMA

TRACKED_DDL = "symbol STRING, added_on DATE"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watch list: symbols the refresh fetches and keeps (a symbol may be listed twice)."""
    return spark.read.schema(TRACKED_DDL).parquet(table_path(data_dir, "tracked"))


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed provider responses, one row per request."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(data_dir, "payloads"))


def read_payload_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider responses of several refresh runs, with the day of each run."""
    schema = StructType([*PAYLOAD_SCHEMA.fields]).add("run_date", DateType())
    return spark.read.schema(schema).parquet(table_path(data_dir, "payload_runs"))


def read_landed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bar rows, with the name of the file each came from."""
    return spark.read.schema(LANDED_BAR_SCHEMA).parquet(table_path(data_dir, "bars"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the bar topic."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "messages"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, checkpoints and job outputs.

    This is ``spark.checkpoint.dir`` when the session names one. Otherwise the folder goes under
    the SQL warehouse, which a cluster keeps on shared storage, and becomes the session's
    checkpoint folder too.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_candela_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
        logging.getLogger(__name__).warning("spark.checkpoint.dir is not set; using %s, which every executor must reach", folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder; runs never collide."""
    return f"{shared_folder(spark)}/candela/{job}/{uuid.uuid4().hex}"
