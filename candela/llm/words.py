"""Words and word n-grams of Arrow text columns as 64-bit fingerprints, computed with numpy.

All word definitions here separate words by ASCII characters only. In UTF-8 no byte of a longer
character is an ASCII byte, so words can be found byte by byte over the column's own buffer,
without making a Python object for each text or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled together; numpy needs about 30 times as much memory beside them.
SLICE_BYTES = 1 << 19

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U64(pow(int(_BASE), -1, 1 << 64))


def byte_classes(is_word, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: does it belong to a word, and a random 64-bit value that stands for it."""
    member = np.fromiter((is_word(b) for b in range(256)), bool, 256)
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return member, values


#: Runs of ASCII letters and digits and of every non-ASCII character; A-Z count as a-z.
ALNUM = byte_classes(lambda b: 48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128, lower=True)
#: Runs between ASCII white space; A-Z count as a-z.
SPACED = byte_classes(lambda b: b != 32 and not 9 <= b <= 13, lower=True)
#: Runs between ASCII white space, as written.
SPACED_CASED = byte_classes(lambda b: b != 32 and not 9 <= b <= 13, lower=False)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset where each text begins; null reads as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The batch's texts: its column ``text``, or the field of that name in its column ``document``."""
    return batch.column("text") if "text" in batch.schema.names else batch.column("document").field("text")


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about SLICE_BYTES of text each, a longer text alone."""
    _, offsets = text_buffer(texts_of(batch))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # else a worker keeps the memory of its largest batch


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    make = lambda base: np.cumprod(np.concatenate([np.ones(1, _U64), np.full(size, base)]))
    return make(_BASE), make(_BASE_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end byte of every word, and for each text the index of its first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word never runs on into the next text
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array, kind: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit fingerprints of the words of all texts in order, and the index of each text's first."""
    member, values = kind
    data, offsets = text_buffer(texts)
    starts, ends, firsts = word_spans(data, offsets, member)
    return hash_spans(data, starts, ends, values), firsts


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte span; the spans are disjoint and in order."""
    out = np.empty(len(starts), _U64)
    i = 0
    while i < len(starts):  # in blocks that stay in the processor's cache
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + (1 << 17), "right")))
        low, high = starts[i], ends[j - 1]
        size = 1 << int(high - low).bit_length()
        power, inverse = _powers(max(size, 1 << 18))
        sums = np.zeros(high - low + 1, _U64)
        np.cumsum(values[data[low:high]] * power[: high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(_U64))
        i = j
    return out


def hash_grams(words: np.ndarray, firsts: np.ndarray, k: int) -> np.ndarray:
    """Fingerprints of the k words from each word on; 0 where the text ends before."""
    grams = np.zeros(len(words), _U64)
    n = len(words) - k + 1
    if n > 0:
        total = words[:n].copy()
        for j in range(1, k):
            total = total * _BASE + words[j : j + n]
        grams[:n] = np.maximum(mix(total), _U64(1))
    room = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(words))
    grams[room < k] = 0
    return grams


def owners(firsts: np.ndarray) -> np.ndarray:
    """For every word, the row of the text it belongs to."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
