"""Chat formatting: conversations as training windows of a limited number of tokens.

A conversation becomes one or more windows of whole turns. Each holds the turns that are new in it, after the leading
system turn and as many of the latest earlier turns as the history limit allows. The loss mask covers the texts of
new assistant turns only, so every target is learned once, however often it is repeated as history.

A turn is written as ``<|start|>role<|message|>text<|end|>``. Control strings inside a role or text get a backslash after
their first character, and one more if they have some there already. So no text can end its own turn, and taking one
backslash away restores it.

Prefix sums over the tokens of a conversation's turns choose the windows: each ends with the last turn that fits. A
turn that exceeds the budget stands in a window with the system turn only. Long conversations are first dealt out
in segments, by prefix sums over the sizes of their turns, so many tasks format one that holds a large part of all turns.
Each segment takes along the system turn and the history before it.

Turns are ordered by number, a missing one first, and equal numbers by role and a hash of the text. A null role or text
reads as empty. Repeated turns stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm import tokens
from candela.llm.tables import saved, sized

#: Tokens in a window, and how many of them may be history.
BUDGET = 2048
HISTORY = 512
#: Bytes of text after which a conversation is continued by another task.
SEGMENT_BYTES = 1 << 24
#: Turns that begin at most so many bytes before a segment may be its history, for each token of history.
_BYTES_PER_TOKEN = 8

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Control strings of this template and of other common ones, after their first character.
_CONTROL = r"(?:\||/?s>|</?SYS>>|/?INST\])"
_UNSAFE = regex.compile(rf"(?<=[<\[])(?=\\*+{_CONTROL})")
_ESCAPED = regex.compile(rf"(?<=[<\[])\\(?=\\*+{_CONTROL})")
_TURN = regex.compile(r"<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>", regex.DOTALL)

_ORDER = ["place", "role", "text_hash"]
_WINDOWS = {
    "conv_id": pa.int64(), "segment": pa.int64(), "continued": pa.bool_(), "number": pa.int32(), "repeated": pa.int32(), "text": pa.string(),
    "loss": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
}
_WINDOWS_DDL = "conv_id long, segment long, continued boolean, number int, repeated int, text string, loss array<struct<start:int,end:int>>"
_DIGESTS = {
    "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
}
_DIGESTS_DDL = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """The text with a backslash in each of its control strings."""
    return _UNSAFE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


@dataclass
class Turn:
    role: str
    text: str
    is_new: bool
    n_tokens: int

    @classmethod
    def of(cls, row: dict, count: Callable[[str], int]) -> Turn:
        role, text = escape(row["role"]), escape(row["text"])
        return cls(role, text, row["is_new"], 3 + count(role) + count(text))


def spans(sizes: list[int], first: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """(begin, new, end) for each window over turns of these sizes, from the turn ``first`` on.

    The turns from ``new`` to ``end`` are new, those from ``begin`` to ``new`` are history.
    """
    sums = np.cumsum([0, *sizes])
    new = first
    while new < len(sizes):
        least = max(sums[new] - history, sums[new + 1] - budget)
        begin = min(int(np.searchsorted(sums, least)), new)
        end = max(int(np.searchsorted(sums, sums[begin] + budget, "right")) - 1, new + 1)
        yield begin, new, end
        new = end


def windows(turns: list[Turn], budget: int, history: int) -> Iterator[dict]:
    """The windows of a conversation, or of a segment of it that begins with turns of earlier ones."""
    system = turns[:1] if turns[0].role == "system" else []
    rest = turns[len(system) :]
    room = budget - sum(turn.n_tokens for turn in system)
    first = sum(not turn.is_new for turn in rest)
    chosen = list(spans([turn.n_tokens for turn in rest], first, room, history))
    if not chosen and system and system[0].is_new:
        chosen = [(0, 0, 0)]
    for number, (begin, new, end) in enumerate(chosen):
        seen = len(system) if number or system and not system[0].is_new else 0
        repeated = seen + new - begin
        text, loss = "", []
        for i, turn in enumerate([*system, *rest[begin:end]]):
            text += START + turn.role + MESSAGE
            if turn.role == "assistant" and i >= repeated:
                loss.append({"start": len(text), "end": len(text) + len(turn.text)})
            text += turn.text + END
        yield {"number": number, "repeated": repeated, "text": text, "loss": loss}


def read_turns(window: dict) -> list[tuple[str, str]]:
    """(role, text) of the turns that are new in a window."""
    found = _TURN.findall(window["text"])[window["repeated"] :]
    return [(unescape(role), unescape(text)) for role, text in found]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            yield from batch.slice(start, 100).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about 1 MB of text or 10,000 rows."""
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += len(row.get("text", ""))
        if size > 1 << 20 or len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out, schema)
            out, size = [], 0
    yield pa.RecordBatch.from_pylist(out, schema)


def _formatter(count: Callable[[str], int], budget: int, history: int):
    """Turns in order to the windows of each segment."""
    place = ["conv_id", "segment", "continued"]

    def formatted(rows: Iterator[dict]) -> Iterator[dict]:
        for key, turns in groupby(rows, lambda row: [row[c] for c in place]):
            for window in windows([Turn.of(row, count) for row in turns], budget, history):
                yield dict(zip(place, key)) | window

    return lambda batches: _batches(formatted(_rows(batches)), pa.schema(_WINDOWS))


def token_counter(vocabulary: bytes) -> Callable[[str], int]:
    """Counts the tokens of a text with the vocabulary of a rank file; long texts in pieces."""

    def count(text: str) -> int:
        codec = tokens.Codec.of(vocabulary)
        pieces = tokens.cut(text, tokens.PIECE_CHARS)
        return sum(len(codec.encode(piece) if word < 0 else codec.encode_part(piece)) for piece, word in pieces)

    return count


def _segments(turns: DataFrame, size: int, history: int) -> DataFrame:
    """The segments that each turn of a conversation over ``size`` bytes goes to, and the one where it is new.

    Turns are spread by ranges of their order. The prefix sum of a turn is that of the ranges before, plus its own within its range.
    """
    long = sized(saved(turns.groupBy("conv_id").agg(F.sum("size").alias("total")).where(F.col("total") > size)))
    keys = turns.join(long, "conv_id").groupBy("conv_id", "total", *_ORDER).agg(F.sum("size").alias("size"))
    keys = saved(keys.repartitionByRange("conv_id", *_ORDER).withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = keys.groupBy("conv_id", "range").agg(F.sum("size").alias("sum"))
    ranges = ranges.select("conv_id", "range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("conv_id", "range").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = keys.join(ranges, ["conv_id", "range"]).withColumn("start", start)
    own = F.floor(F.col("start") / size)
    last = F.floor((F.col("total") - 1) / size)
    follows = F.floor((F.col("start") + history * _BYTES_PER_TOKEN) / size)
    until = F.when((F.col("start") == 0) & (F.col("role") == "system"), last).otherwise(F.least(follows, own + 1, last))
    return placed.select("conv_id", *_ORDER, own.alias("own"), F.sequence(own, F.greatest(own, until)).alias("segments"))


def format_conversations(
    turns: DataFrame, count: Callable[[str], int], budget: int = BUDGET, history: int = HISTORY, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """(conv_id, segment, continued, number, repeated, text, loss): the windows of all conversations in ``turns``.

    ``turns`` has the columns conv_id, turn, role and text. ``count`` gives the number of tokens in a text. A window's
    first ``repeated`` turns stand in earlier windows too. ``loss`` lists the character spans to learn. Segments and the
    window numbers within them are in the order of the conversation. ``continued`` marks conversations of several segments.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), place.alias("place"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text")).withColumn("size", F.octet_length("text") + 1)
    segments = sized(saved(_segments(rows.drop("text"), segment_bytes, history)))
    dealt = (
        rows.drop("size")
        .join(segments, ["conv_id", *_ORDER], "left")
        .select("*", F.explode(F.coalesce("segments", F.array(F.lit(0).cast("long")))).alias("segment"))
        .withColumn("is_new", F.coalesce("own", F.lit(0)) == F.col("segment"))
        .select("conv_id", "segment", F.col("own").isNotNull().alias("continued"), *_ORDER, "text", "is_new")
    )
    ordered = dealt.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", *_ORDER)
    return ordered.drop("place", "text_hash").mapInArrow(_formatter(count, budget, history), _WINDOWS_DDL)


def _digest(found: Iterator[dict]) -> dict:
    """What the windows of one conversation say, read one after the other."""
    said, learned = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for window in found:
        for role, text in read_turns(window):
            said.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            learned.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
    return dict(zip(_DIGESTS, (n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars)))


def _digest_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the conversations that one task has formatted alone; the windows of others as they are."""

    def read(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, continued), found in groupby(rows, lambda row: (row["conv_id"], row["continued"])):
            if continued:
                yield from found
            else:
                yield {"conv_id": conv_id} | _digest(found)

    return _batches(read(_rows(batches)), pa.schema(_WINDOWS | _DIGESTS))


def _digest_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, done), found in groupby(rows, lambda row: (row["conv_id"], row.get("n_turns") is not None)):
            yield {"conv_id": conv_id} | ({c: v for c, v in next(found).items() if c in _DIGESTS} if done else _digest(found))

    return _batches(read(_rows(batches)), pa.schema({"conv_id": pa.int64()} | _DIGESTS))


def read_back(formatted: DataFrame, in_place: bool = False) -> DataFrame:
    """Per conversation, what its windows say: its turns and the text to learn as digests, and their lengths.

    Windows are read one after the other, so a long conversation needs no more memory than a short one. ``in_place`` is for
    windows just as ``format_conversations`` returns them, neither stored nor shuffled since: all but continued
    conversations are then read where they were formatted, and their texts aren't shuffled again.
    """
    if in_place:
        formatted = formatted.mapInArrow(_digest_whole, f"{_WINDOWS_DDL}, {_DIGESTS_DDL}")
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "number")
    return ordered.mapInArrow(_digest_rest, f"conv_id long, {_DIGESTS_DDL}")
