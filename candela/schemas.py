"""Schemas of the bar, feature and message tables.

Every reader in the package passes one of these schemas explicitly: inference would turn a
symbol such as ``0700`` into the number 700 and a volume of ``100.0`` into a NULL integer.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]

# A bar, in the column order of a stored bar file: symbol comes last.
BAR_COLUMNS = ["date", *PRICE_COLUMNS, "symbol"]

BAR_SCHEMA = StructType(
    [StructField("date", DateType())]
    + [StructField(c, DoubleType()) for c in PRICE_COLUMNS]
    + [StructField("symbol", StringType())]
)

# A landed bar row also names the file it came from.
LANDED_BAR_SCHEMA = StructType(BAR_SCHEMA.fields + [StructField("file_name", StringType())])

# The eleven indicator columns appended to a bar, in stored order.
INDICATOR_FIELDS = [
    StructField("sma_20", DoubleType()),
    StructField("avg_volume_20", DoubleType()),
    StructField("bb_upper", DoubleType()),
    StructField("bb_lower", DoubleType()),
    StructField("bb_width", DoubleType()),
    StructField("bb_signal", StringType()),
    StructField("rsi_14", DoubleType()),
    StructField("rsi_signal", StringType()),
    StructField("volume_spike", BooleanType()),
    StructField("price_gap_pct", DoubleType()),
    StructField("gap_flag", BooleanType()),
]

FEATURE_SCHEMA = StructType(BAR_SCHEMA.fields + INDICATOR_FIELDS)
FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]

# One landed record of the bar topic.
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("published_at", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
    ]
)

# A decoded bar message: where it sits in the topic, then the bar.
DECODED_BAR_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("published_at", TimestampType()),
        StructField("date", DateType()),
        StructField("symbol", StringType()),
    ]
    + [StructField(c, DoubleType()) for c in PRICE_COLUMNS]
)

# One row per provider request of a refresh run.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("symbol", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

REJECTION_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("symbol", StringType()),
        StructField("status", IntegerType()),
        StructField("reason_kind", StringType()),
        StructField("reason", StringType()),
    ]
)
