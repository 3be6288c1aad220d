"""The bar topic: encoding bars as messages, and decoding landed records back into bars.

A message value is a JSON object ``{"date": "yyyy-MM-dd", "symbol": .., "open": .., "high": ..,
"low": .., "close": .., "volume": ..}``. Every function here works on batch and streaming
DataFrames alike, so the same decoding serves a replay of landed records and a live stream.

Records arrive dirty: redelivered copies (same ``msg_id``), whole-history resends, corrected
re-sends, dates written as ``yyyy-MM-dd 00:00:00``, ``NaN`` numbers, tombstones, heartbeat
lines and truncated JSON. Bad records are set aside, never fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.columns import evaluate_once, json_object, json_string
from candela.functions.rounding import nan_to_null
from candela.schemas import PRICE_COLUMNS

DEFAULT_TOPIC = "bars-raw"

# A message date: yyyy-MM-dd, optionally followed by a midnight time.
MESSAGE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"

# Columns of a decoded bar record.
DECODED_COLUMNS = ["msg_id", "published_at", "date", "symbol", *PRICE_COLUMNS]

# Numbers are read as text and cast afterwards: a value that is not a number then yields a
# NULL field instead of spoiling the whole record. The symbol keeps its JSON type, as it must be a string.
_VALUE_TYPE = f"struct<{', '.join(f'{c}:string' for c in ['date', *PRICE_COLUMNS])}, symbol:variant>"


def parse_records(records: DataFrame) -> DataFrame:
    """The records with their parsed value ``_m`` and whether it is a bar, ``_good``."""
    value = F.col("value")
    typed = F.transform(F.array(json_object(value, _VALUE_TYPE)), lambda m: m.withField("symbol", json_string(m["symbol"])))
    parsed = evaluate_once(records, F.get(typed, 0), "_m")
    m = F.col("_m")
    day_text = m["date"]
    good = (
        m["symbol"].isNotNull()
        & F.coalesce(day_text.rlike(MESSAGE_DATE_PATTERN), F.lit(False))
        & F.try_to_date(F.substring(day_text, 1, 10), "yyyy-MM-dd").isNotNull()
    )
    return parsed.select("*", F.coalesce(good, F.lit(False)).alias("_good"))


def _bar_columns() -> list[Column]:
    m = F.col("_m")
    return [
        F.try_to_date(F.substring(m["date"], 1, 10), "yyyy-MM-dd").alias("date"),
        m["symbol"].alias("symbol"),
        *[nan_to_null(m[c].try_cast("double")).alias(c) for c in PRICE_COLUMNS],
    ]


def decode_bars(records: DataFrame) -> DataFrame:
    """Every landed record that decodes into a bar, copies included.

    Columns: ``msg_id, published_at, date, symbol, open, high, low, close, volume``. The symbol
    keeps its case; a missing, null or NaN number gives NULL.
    """
    return parsed_bars(parse_records(records))


def parsed_bars(parsed: DataFrame, *keep: str) -> DataFrame:
    return parsed.filter("_good").select(*keep, "msg_id", "published_at", *_bar_columns())


def bad_records(records: DataFrame) -> DataFrame:
    """Every landed record that cannot be decoded into a bar, copies included, as landed."""
    return parsed_failures(parse_records(records))


def parsed_failures(parsed: DataFrame, *keep: str) -> DataFrame:
    return parsed.filter(~F.col("_good")).select(*keep, "msg_id", "published_at", "value")


def sorted_records(records: DataFrame) -> DataFrame:
    """Every landed record with ``is_bar``: bars as typed columns, bad records with their ``value`` as landed.

    A bar's JSON text is left out, so the rows are small enough to be kept while bars and bad records are written.
    """
    text = F.when(~F.col("_good"), F.col("value")).alias("value")
    return parse_records(records).select(F.col("_good").alias("is_bar"), "msg_id", "published_at", *_bar_columns(), text)


def subscribe_bars(records: DataFrame) -> DataFrame:
    """Typed bars, one per distinct ``msg_id`` (a redelivered copy is identical)."""
    return decode_bars(records).distinct()


def quarantined_messages(records: DataFrame) -> DataFrame:
    """The bad-record table: one row per distinct ``msg_id`` that does not decode."""
    return bad_records(records).distinct()


def latest_bars(decoded: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the newest publication wins, ties to the higher ``msg_id``.

    Newest-wins is associative and commutative, so the result does not depend on the order or
    the batches in which records are read. The aggregation combines map-side before its shuffle
    on (symbol, date): a symbol whose history is resent many times is collapsed early and
    spread over many tasks, never gathered into one.
    """
    order = F.struct("published_at", "msg_id")
    bar = F.struct(*PRICE_COLUMNS, "published_at", "msg_id")
    kept = [*PRICE_COLUMNS, "published_at", "msg_id"]
    return (
        decoded.groupBy("symbol", "date")
        .agg(F.max_by(bar, order).alias("_bar"))
        .select("symbol", "date", *[F.col(f"_bar.{c}").alias(c) for c in kept])
    )


# Java's scientific form of a double: sign, one digit, fraction digits, exponent.
_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _plain_number(x: Column) -> Column:
    """Shortest round-trip digits of a double, in plain notation with a fraction digit.

    Spark prints doubles below 1e-3 or from 1e7 on in scientific form (``5.0E-4``); those are
    rewritten exactly by moving the decimal point, never through a decimal cast that would cap
    the digits.
    """
    text = x.cast("string")
    sign = F.regexp_extract(text, _SCIENTIFIC, 1)
    mantissa = F.concat(F.regexp_extract(text, _SCIENTIFIC, 2), F.regexp_extract(text, _SCIENTIFIC, 3))
    digits = F.regexp_replace(mantissa, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exponent = F.regexp_extract(text, _SCIENTIFIC, 4).try_cast("int")
    # Below 1: zeros after the point, then the digits.
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    # From 1 on: the first exponent + 1 digits are the whole part, padded with zeros if short.
    whole = exponent + 1
    fraction = F.substr(digits, whole + 1, F.length(digits))
    large = F.concat(
        F.rpad(F.substr(digits, F.lit(1), whole), whole, "0"),
        F.lit("."),
        F.when(fraction == "", F.lit("0")).otherwise(fraction),
    )
    plain = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    # Most numbers have no exponent, and then none of the patterns run.
    return F.when(F.contains(text, F.lit("E")), plain).otherwise(text)


def ticker_line(decoded: DataFrame) -> DataFrame:
    """``[SYM] <date as written> | close=<close> vol=<volume>`` per decoded record.

    The volume is rounded half to even and printed without decimals; a missing close or volume
    prints ``nan``. Stateless: one line per landed record, copies included.
    """
    close = F.col("close")
    volume = F.col("volume")
    vol = F.bround(volume, 0).cast("decimal(38,0)").cast("string")
    line = F.concat(
        F.lit("["),
        F.col("symbol"),
        F.lit("] "),
        F.col("_date_text"),
        F.lit(" | close="),
        F.coalesce(_plain_number(close), F.lit("nan")),
        F.lit(" vol="),
        F.coalesce(vol, F.lit("nan")),
    )
    return decoded.select("msg_id", line.alias("line"))


def ticker_tape(records: DataFrame) -> DataFrame:
    """One ticker line per landed record that decodes; malformed records give no line."""
    decoded = (
        parse_records(records)
        .filter("_good")
        .select("msg_id", F.col("_m.date").alias("_date_text"), *_bar_columns())
    )
    return ticker_line(decoded)


def bar_messages(bars: DataFrame) -> DataFrame:
    """One message per bar: key is the symbol, value the JSON bar with every field present.

    Fields are in the order date, symbol, open, high, low, close, volume; a NULL or NaN number
    is written as ``null``, never left out.
    """
    body = F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("symbol"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
    )
    return bars.select(
        F.col("symbol").alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value")
    )


def publish_bars(bars: DataFrame, sink: str, fmt: str = "parquet", topic: str = DEFAULT_TOPIC, **options) -> None:
    """Send every bar as one message to the bar topic, keyed by symbol.

    ``fmt="kafka"`` writes to a broker (``options`` carry ``kafka.bootstrap.servers``); ``text``
    writes one JSON value per line; any other file format writes the (key, value) records to
    the folder ``sink``. Messages of one symbol share
    a key, so they keep their date order within one topic partition.
    """
    messages = bar_messages(bars.repartition("symbol").sortWithinPartitions("symbol", "date"))
    if fmt == "text":
        # A plain-text topic dump holds one JSON value per line and no key.
        messages = messages.select("value")
    writer = messages.write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.option("topic", topic).save()
    else:
        writer.mode("append").save(sink)


def records_from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows in the landed-record layout.

    ``msg_id`` packs the partition above the offset (offsets below 2^48), so it is unique
    across partitions and a redelivered record keeps its id.
    """
    msg_id = F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")
    return raw.select(
        msg_id.alias("msg_id"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("published_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
