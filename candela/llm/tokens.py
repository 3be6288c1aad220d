"""Byte-pair encoding of whole texts, with long texts encoded in parts on different machines.

A text of more than PIECE_CHARS characters is cut into pieces that are encoded as rows of their own. Cuts
fall where the tokenizer's pattern ends a word anyway, so most pieces are simply put together again.
A word that is longer than a piece (encoded data, a script without spaces) has no such place. It is cut
into equal parts, and each join is mended: a growing window of tokens on both sides is encoded anew until
its first and last token are those that the two sides have there. Pairs of parts join into halves and halves
into the whole, as a tree.

Token ids are kept as binary columns of little-endian unsigned 32-bit integers. Null reads as empty text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import read_table

PIECE_CHARS = 32_768
SPECIAL = {"<|endoftext|>": 50256}
#: How the vocabulary's tokenizer splits text into words before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD_END = regex.compile(r"[^\s](?=[ \n])")
_WORDS = regex.compile(PATTERN)
_SPECIAL = regex.compile("(" + "|".join(map(regex.escape, SPECIAL)) + ")")


class Codec:
    """The vocabulary of a rank file; built once in each worker that gets it."""

    _built: dict[int, Codec] = {}

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}
        self.text = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.word = tiktoken.Encoding("word", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def of(cls, lines: bytes) -> Codec:
        return cls._built.get(hash(lines)) or cls._built.setdefault(hash(lines), cls(lines))

    def encode(self, text: str) -> np.ndarray:
        return self.text.encode_to_numpy(text, allowed_special="all")

    def encode_part(self, part: str) -> np.ndarray:
        """Tokens of a part of one word, which the pattern must not split."""
        return np.array(self.word.encode_ordinary(part), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.text.decode(ids.tolist(), errors="replace")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of two neighbouring parts of one word taken together."""
        window = 4
        while True:
            a, b = left[-window:], right[:window]
            text = self.word.decode_bytes([*a.tolist(), *b.tolist()])
            whole = len(a) == len(left) and len(b) == len(right)
            try:
                middle = self.encode_part(text.decode())
            except UnicodeDecodeError:  # the window begins or ends inside a character
                middle = None
            if middle is not None and (whole or middle[0] == a[0] and middle[-1] == b[-1]):
                return np.concatenate([left[: len(left) - len(a)], middle, right[len(b) :]])
            window *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


def cut(text: str, size: int) -> Iterator[tuple[str, int]]:
    """Pieces of the text in order, with the number of the long word that a piece is part of, else -1."""
    start, long_words = 0, 0
    while len(text) - start > size:
        found = _WORD_END.search(text, start + size - 1)
        end = found.end() if found else len(text)
        if end - start <= 2 * size:
            yield text[start:end], -1
            start = end
            continue
        before = max(text.rfind(" ", start + 1, start + size), text.rfind("\n", start + 1, start + size))
        while before > start and text[before - 1].isspace():
            before -= 1
        if before > start:
            yield text[start:before], -1
            start = before
        for stretch in _SPECIAL.split(text[start:end]):
            if stretch in SPECIAL:
                yield stretch, -1
                continue
            gathered = ""
            for word in (m[0] for m in _WORDS.finditer(stretch)):
                # After white space the pattern looks ahead, so there it is cut off as a word of its own.
                if gathered and (len(gathered) + len(word) > size or word.isspace() or gathered[-1].isspace()):
                    yield gathered, -1
                    gathered = ""
                if len(word) > size:
                    for i in range(0, len(word), size):
                        yield word[i : i + size], long_words
                    long_words += 1
                else:
                    gathered += word
            if gathered:
                yield gathered, -1
        start = end
    if start < len(text) or not text:
        yield text[start:], -1


def _per_batch(function: Callable[[pa.RecordBatch], dict], names: list[str]):
    """Apply a function that returns the new columns of a batch, after its columns ``names``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                columns = {name: part.column(name) for name in names} | function(part)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _cut_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pieces = list(cut(batch.column("text")[i].as_py(), size))
                row = pa.array(np.full(len(pieces), i))
                texts, long_words = zip(*pieces)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(row), batch.column("doc_id").take(row), pa.array(range(len(pieces)), pa.int32()),
                     pa.array(long_words, pa.int32()), pa.array(texts, pa.string())],
                    ["row", "doc_id", "piece", "long_word", "text"],
                )

    return run


def _packed(tokens: list[np.ndarray]) -> pa.Array:
    return pa.array([t.astype("<u4").tobytes() for t in tokens], pa.binary())


def _columns(codec: Codec, tokens: list[np.ndarray], decoded: bool) -> dict:
    return {"ids": _packed(tokens)} | ({"text": pa.array(map(codec.decode, tokens), pa.string())} if decoded else {})


def _put_together(codec: Codec, pieces: list[dict]) -> np.ndarray:
    """The tokens of a text from those of its pieces."""
    out: list[np.ndarray] = []
    parts: list[np.ndarray] = []
    for i, piece in enumerate(pieces):
        parts.append(np.frombuffer(piece["ids"], "<u4"))
        if piece["long_word"] < 0 or i + 1 == len(pieces) or pieces[i + 1]["long_word"] != piece["long_word"]:
            out.append(codec.join_all(parts))
            parts = []
    return np.concatenate(out)


def encode(docs: DataFrame, vocabulary: bytes, decoded: bool = False, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(doc_id, ids) of every row of ``docs``; ``vocabulary`` is the content of a rank file.

    With ``decoded``, a column ``text`` holds what the same worker decodes from the ids again.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {id_type}, ids binary" + ", text string" * decoded
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(part: pa.RecordBatch) -> dict:
        codec = Codec.of(vocabulary)
        return _columns(codec, [codec.encode(t) for t in part.column("text").to_pylist()], decoded)

    short = texts.where(F.length("text") <= piece_chars).mapInArrow(_per_batch(whole, ["doc_id"]), result)

    def piece(part: pa.RecordBatch) -> dict:
        codec = Codec.of(vocabulary)
        rows = zip(part.column("text").to_pylist(), part.column("long_word").to_pylist())
        return {"ids": _packed([codec.encode(t) if n < 0 else codec.encode_part(t) for t, n in rows])}

    def together(part: pa.RecordBatch) -> dict:
        codec = Codec.of(vocabulary)
        return _columns(codec, [_put_together(codec, p) for p in part.column("pieces").to_pylist()], decoded)

    row = f"row long, doc_id {id_type}"
    long = (
        texts.where(F.length("text") > piece_chars)
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(_cut_rows(piece_chars), f"{row}, piece int, long_word int, text string")
        .repartition("row", "piece")
        .mapInArrow(_per_batch(piece, ["row", "doc_id", "piece", "long_word"]), f"{row}, piece int, long_word int, ids binary")
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "long_word", "ids"))).alias("pieces"))
        .mapInArrow(_per_batch(together, ["doc_id"]), result)
    )
    return short.unionByName(long)


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, ids, text) of every row of ``encoded``; bytes that are no valid text become U+FFFD."""
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    text = lambda part: {
        "text": pa.array([Codec.of(vocabulary).decode(np.frombuffer(b or b"", "<u4")) for b in part.column("ids").to_pylist()], pa.string())
    }
    return encoded.select("doc_id", "ids").mapInArrow(_per_batch(text, ["doc_id", "ids"]), f"doc_id {id_type}, ids binary, text string")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def round_trip(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document: its number of tokens and digests of the token ids and of the text decoded from them."""
    return encode(docs, vocabulary, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return round_trip(read_table(spark, data_dir, "documents"), read_vocabulary())
