"""Structured Streaming jobs over the bar topic.

* ``land_topic`` decodes each micro-batch into bars and quarantined records.
* ``ticker_stream`` appends one ticker line per decodable record to a sink.
* ``stream_features`` keeps a current-bar table and the feature table up to date.

Sources are read from the earliest record. Each job checkpoints its progress in
``checkpoint``; stopping and restarting with the same checkpoint resumes where it left off. Use one
checkpoint for a folder. Every write inside ``foreachBatch`` goes to a folder keyed by the batch id, so a
retried batch overwrites its own output and nothing else. Readers take the newest version of
each row, so the tables do not depend on batch boundaries, arrival order or restarts.

No watermark is used: a producer replays whole histories, and a watermark would discard the
replayed (old) bars instead of merging them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from candela.operators.bars import keep_tracked
from candela.operators.indicators import compute_features
from candela.plans.tables import shared_folder
from candela.schemas import BAR_COLUMNS, DECODED_BAR_SCHEMA, FEATURE_COLUMNS, FEATURE_SCHEMA, MESSAGE_SCHEMA
from candela.streaming.topic import DECODED_COLUMNS, latest_bars, records_from_kafka, sorted_records, ticker_tape

CURRENT, FEATURES, QUARANTINE, LANDED = "current", "features", "quarantine", "landed"
# Compacted versions of the current and feature tables, each in a folder of its own, and the list of complete ones.
COMPACTED, COMPLETE = "compacted", "complete"
# The number of symbol buckets that the current table was created with.
BUCKETS = "buckets"
DEFAULT_BUCKETS = 32

_CURRENT_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume", "published_at", "msg_id"]
# Default micro-batch bounds when replaying a topic: landed files, or Kafka records.
FILES_PER_BATCH = 1000
KAFKA_RECORDS_PER_BATCH = 50_000_000

_CURRENT_DDL = (
    "date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "published_at TIMESTAMP, msg_id BIGINT, symbol STRING"
)
_QUARANTINE_DDL = "msg_id BIGINT, published_at TIMESTAMP, value STRING"
_LINES_DDL = "msg_id BIGINT, line STRING"
_COMPLETE_DDL = "number BIGINT, last_batch BIGINT, version STRING"


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The bar topic as a stream of landed records, from its earliest record.

    ``fmt="kafka"`` subscribes to a broker (``options`` carry ``kafka.bootstrap.servers`` and
    ``subscribe``; ``path`` is ignored); a file format watches the folder or glob ``path``
    of landed records. Micro-batches are bounded by default, so replaying a long backlog runs
    as many moderate batches rather than one that holds the whole topic; pass
    ``maxFilesPerTrigger`` or ``maxOffsetsPerTrigger`` to size them.
    """
    if fmt == "kafka":
        limits = {"maxOffsetsPerTrigger": str(KAFKA_RECORDS_PER_BATCH)}
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        return records_from_kafka(reader.options(**{**limits, **options}).load())
    limits = {"maxFilesPerTrigger": str(FILES_PER_BATCH)}
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**{**limits, **options}).format(fmt).load(path)


def write_batch(df: DataFrame, folder: str, batch_id: int, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{folder}/batch={batch_id}")


def create_empty(spark: SparkSession, schema, path: str) -> None:
    # An empty topic runs no batch; the folder then still reads back as an empty table. The
    # write is partitioned like the batches, so no file sits beside the batch folders.
    empty = spark.createDataFrame([], schema).withColumn("batch", F.lit(0))
    empty.write.mode("append").partitionBy("batch").parquet(path)


def _bars_of(rows: DataFrame) -> DataFrame:
    return rows.where("is_bar").select(*DECODED_COLUMNS)


def _bad_records_of(rows: DataFrame) -> DataFrame:
    return rows.where("not is_bar").select("msg_id", "published_at", "value")


def land_topic(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the stream into ``folder/landed`` (bars) and ``folder/quarantine`` (bad records),
    one sub-folder per micro-batch, copies included."""
    create_empty(records.sparkSession, DECODED_BAR_SCHEMA, f"{folder}/{LANDED}")
    create_empty(records.sparkSession, _QUARANTINE_DDL, f"{folder}/{QUARANTINE}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = sorted_records(batch).persist()
        write_batch(_bars_of(rows), f"{folder}/{LANDED}", batch_id)
        write_batch(_bad_records_of(rows), f"{folder}/{QUARANTINE}", batch_id)
        rows.unpersist()

    return start(records.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Bars landed by ``land_topic``, copies included."""
    return spark.read.schema(DECODED_BAR_SCHEMA).parquet(f"{folder}/{LANDED}").drop("batch")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records set aside by ``land_topic`` or ``stream_features``, copies included."""
    return spark.read.schema(_QUARANTINE_DDL).parquet(f"{folder}/{QUARANTINE}").drop("batch")


def ticker_stream(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append one ticker line per decodable record to ``sink``, one folder per micro-batch.

    A retried batch overwrites its own folder, so a restart neither loses nor repeats lines.
    Malformed records give no line and never stop the stream.
    """
    create_empty(records.sparkSession, _LINES_DDL, sink)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(ticker_tape(batch), sink, batch_id)

    return start(records.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def read_ticker_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The lines ``ticker_stream`` appended."""
    return spark.read.schema(_LINES_DDL).parquet(sink).drop("batch")


def stream_features(
    records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, buckets: int = DEFAULT_BUCKETS
) -> StreamingQuery:
    """Keep the current bars (the newest publication of each symbol and date) and their features.

    Row frames and ``lag`` are not allowed on a streaming DataFrame, so each micro-batch is handled as
    a batch job that writes only what the batch changes:

    1. bad records go to ``folder/quarantine``;
    2. the batch's newest bar per (symbol, date) goes to ``folder/current``;
    3. for each symbol in the batch, features from its earliest changed date on go to ``folder/features``.
       A late or corrected bar changes its own row and the 19 after it; a new bar only its own.

    The current bars are kept in ``buckets`` folders by symbol, a number that stays as it was in the first run.
    A batch reads only the buckets of its own symbols. ``compact`` merges the batches from time to time.
    """
    spark = records.sparkSession
    create_empty(spark, _QUARANTINE_DDL, f"{folder}/{QUARANTINE}")
    create_empty(spark, _COMPLETE_DDL, f"{folder}/{COMPLETE}")
    create_empty(spark, _CURRENT_DDL, f"{folder}/{CURRENT}")
    create_empty(spark, FEATURE_SCHEMA, f"{folder}/{FEATURES}")
    buckets = fixed_buckets(spark, folder, buckets)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = sorted_records(batch).persist()
        write_batch(_bad_records_of(rows), f"{folder}/{QUARANTINE}", batch_id)
        _write_current(latest_bars(_bars_of(rows)), f"{folder}/{CURRENT}", batch_id, buckets)
        rows.unpersist()

        fresh = session.read.schema(f"{_CURRENT_DDL}, bucket INT").parquet(f"{folder}/{CURRENT}/batch={batch_id}")
        changed = fresh.groupBy("symbol").agg(F.min("date").alias("first_changed"))
        touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]  # one number per bucket at most
        bars = read_current(session, folder, touched).join(changed, "symbol", "left_semi")
        feat = compute_features(bars.select(*BAR_COLUMNS)).join(changed, "symbol").where("date >= first_changed")
        write_batch(feat.select(*FEATURE_COLUMNS), f"{folder}/{FEATURES}", batch_id)

    return start(records.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def fixed_buckets(spark: SparkSession, folder: str, buckets: int) -> int:
    """The number of symbol buckets that ``folder`` began with, which is ``buckets`` if it is new."""
    spark.range(buckets, buckets + 1).toDF("n").write.mode("ignore").parquet(f"{folder}/{BUCKETS}")
    return _n_buckets(spark, folder)


def _n_buckets(spark: SparkSession, folder: str) -> int:
    return spark.read.schema("n BIGINT").parquet(f"{folder}/{BUCKETS}").first()["n"]


def _write_current(bars: DataFrame, folder: str, batch_id: int, buckets: int) -> None:
    write_buckets(bars.select(*_CURRENT_COLUMNS), folder, batch_id, buckets)


def write_buckets(bars: DataFrame, folder: str, batch_id: int, buckets: int) -> None:
    """Write a batch's bars in one folder per bucket of symbols."""
    rows = bars.withColumn("bucket", F.pmod(F.hash("symbol"), F.lit(buckets)).cast("int"))
    write_batch(rows.repartition("bucket").sortWithinPartitions("bucket", "symbol", "date"), folder, batch_id, "bucket")


def read_same_buckets(spark: SparkSession, path: str, ddl: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The rows that a batch wrote with ``write_buckets``, and those of earlier batches in the same buckets."""
    stored = spark.read.schema(f"{ddl}, batch BIGINT, bucket INT").parquet(path)
    fresh = stored.where(F.col("batch") == batch_id)
    touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]  # one number per bucket at most
    return fresh, stored.where((F.col("batch") < batch_id) & F.col("bucket").isin(touched))


def _newest_version(spark: SparkSession, folder: str) -> Row | None:
    """Number, last merged batch and folder name of the newest complete compaction."""
    return spark.read.schema(_COMPLETE_DDL).parquet(f"{folder}/{COMPLETE}").orderBy(F.desc("number")).first()


def _versions(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    """Rows of the newest compacted version of a table and of all batches after it, with their ``batch``."""
    schema = StructType([*schema.fields]).add("batch", LongType())
    newest = _newest_version(spark, folder)
    batches = spark.read.schema(schema).parquet(f"{folder}/{table}")
    if newest is None:
        return batches
    compacted = spark.read.schema(schema).parquet(f"{folder}/{COMPACTED}/{newest['version']}/{table}")
    return batches.where(F.col("batch") > newest["last_batch"]).unionByName(compacted)


def read_stream_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table kept by ``stream_features``: the newest version of each row."""
    rows = _versions(spark, folder, FEATURES, FEATURE_SCHEMA)
    newest = rows.groupBy("symbol", "date").agg(F.max_by(F.struct(*FEATURE_COLUMNS), "batch").alias("row"))
    return newest.select("row.*")


def read_current(spark: SparkSession, folder: str, buckets: list[int] | None = None) -> DataFrame:
    """The current-bar table kept by ``stream_features``, or only the given ``buckets`` of it."""
    rows = _versions(spark, folder, CURRENT, StructType.fromDDL(f"{_CURRENT_DDL}, bucket INT"))
    rows = rows if buckets is None else rows.where(F.col("bucket").isin(buckets))
    return latest_bars(rows).select(*_CURRENT_COLUMNS)


def compact(spark: SparkSession, folder: str, keep: DataFrame | None = None) -> None:
    """Merge all batches into one version of each table, which readers then start from.

    With ``keep``, a table of symbols, the features of all other symbols are left out. Every compaction writes to a
    new folder and is listed as complete last, so one that stops halfway changes nothing. Merged batches and
    earlier versions stay on disk for readers that have begun with them.
    """
    last = spark.read.schema("batch BIGINT").parquet(f"{folder}/{FEATURES}").agg(F.max("batch")).first()[0]
    if last is None:
        return
    feat = read_stream_features(spark, folder)
    feat = feat if keep is None else keep_tracked(feat, keep)
    newest, version = _newest_version(spark, folder), uuid.uuid4().hex
    _write_current(read_current(spark, folder), f"{folder}/{COMPACTED}/{version}/{CURRENT}", last, _n_buckets(spark, folder))
    ordered = feat.repartitionByRange("symbol", "date").sortWithinPartitions("symbol", "date")
    write_batch(ordered, f"{folder}/{COMPACTED}/{version}/{FEATURES}", last)
    number = newest["number"] + 1 if newest else 1
    write_batch(spark.createDataFrame([(number, last, version)], _COMPLETE_DDL), f"{folder}/{COMPLETE}", number)


def purge_features(spark: SparkSession, folder: str, tracked: DataFrame) -> DataFrame:
    """Remove the features of symbols that aren't tracked; returns the number of rows of each."""
    shared_folder(spark)
    stale = read_stream_features(spark, folder).join(tracked.select("symbol"), "symbol", "left_anti")
    removed = stale.groupBy("symbol").agg(F.count("*").alias("n_rows")).checkpoint()
    compact(spark, folder, keep=tracked)
    return removed


def start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, and surface any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

