"""A quality classifier that learns from document labels which passages matter.

A document is a bag of passages. Every passage is encoded, gated attention gives it a weight, and the
weighted sum of the encodings is scored. Only whole documents are labelled; the attention weights are
learned from those labels together with the encoder.

The features describe how a passage is written, not what it says: which classes of characters follow each
other, how long its words are and how often they repeat. Text in a language that the labels lack
is judged by the same features. A null or empty text is one passage without characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import words
from candela.llm.language import held_out
from candela.llm.tables import read_table

#: The model is fitted on at most this many labelled documents. Of a longer text it sees so many passages, evenly
#: spread. Together they take 50 MB at most.
TRAINING_DOCUMENTS = 6000
TRAINING_PASSAGES = 16
PASSAGE_BYTES = 512
#: A document with at least this score counts as good.
GOOD = 0.7

_HIDDEN, _ATTENTION = 24, 12
_CLASSES = ["a-z", "A-Z", "0-9", "white space", "line feed", "not ASCII", ".", ",", "'\"", "!?", "#*$%&", "|<>", "-_/", "()[]{}", ":;=", "other"]


def _character_classes() -> np.ndarray:
    table = np.full(256, len(_CLASSES) - 1)
    for number, members in enumerate(_CLASSES[6:-1], 6):
        table[[ord(c) for c in members]] = number
    table[97:123], table[65:91], table[48:58] = 0, 1, 2
    table[[32, *range(9, 14)]], table[10], table[128:] = 3, 4, 5
    return table


_CLASS_OF = _character_classes()
FEATURES = len(_CLASSES) ** 2 + 4


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of the passages of all texts in order, and the index of each text's first passage."""
    data, offsets = words.text_buffer(texts)
    lengths = np.diff(offsets)
    firsts = np.concatenate([[0], np.cumsum(np.maximum(1, -(-lengths // PASSAGE_BYTES)))])
    text_of = np.repeat(np.arange(len(lengths)), lengths)
    passage = firsts[text_of] + (np.arange(len(data)) - offsets[text_of]) // PASSAGE_BYTES
    n, k = int(firsts[-1]), len(_CLASSES)
    kind = _CLASS_OF[data]
    same = passage[1:] == passage[:-1]
    cells = (passage[:-1] * k + kind[:-1]) * k + kind[1:]
    pairs = np.bincount(cells[same], minlength=n * k * k).reshape(n, k * k)
    features = np.zeros((n, FEATURES), np.float32)
    features[:, : k * k] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))

    member, values = words.SPACED
    starts, ends, _ = words.word_spans(data, offsets, member)
    if len(starts):
        hashes, at = words.hash_spans(data, starts, ends, values), passage[starts]
        count = np.maximum(np.bincount(at, minlength=n), 1)
        again = (hashes[1:] == hashes[:-1]) & (at[1:] == at[:-1])
        distinct = np.unique(hashes + words.mix(at.astype(np.uint64)), return_index=True)[1]
        features[:, -4] = np.bincount(at[1:][again], minlength=n) / count
        features[:, -3] = 1 - np.bincount(at[distinct], minlength=n) / count
        features[:, -2] = np.minimum(np.bincount(at, ends - starts, n) / count / 20, 3)
        features[:, -1] = np.minimum(count, 100) / 100
    return features, firsts


def _initial_weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    shapes = {"encode": (FEATURES, _HIDDEN), "tanh": (_HIDDEN, _ATTENTION), "gate": (_HIDDEN, _ATTENTION), "attend": (_ATTENTION,), "score": (_HIDDEN,)}
    weights = {name: rng.normal(0, 1 / np.sqrt(shape[0]), shape) for name, shape in shapes.items()}
    return weights | {"encode_bias": np.zeros(_HIDDEN), "score_bias": np.zeros(1)}


def _forward(w: dict[str, np.ndarray], x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
    bag = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    logits = (t * g) @ w["attend"]
    power = np.exp(logits - np.maximum.reduceat(logits, firsts[:-1])[bag])
    attention = power / np.add.reduceat(power, firsts[:-1])[bag]
    z = np.add.reduceat(attention[:, None] * h, firsts[:-1], axis=0)
    score = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score_bias"], -30, 30)))
    return {"bag": bag, "h": h, "t": t, "g": g, "attention": attention, "z": z, "score": score}


def scores(weights: dict[str, np.ndarray], x: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The score of each bag of passages, from 0 to 1."""
    return _forward(weights, x, firsts)["score"] if len(firsts) > 1 else np.zeros(0)


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, firsts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss."""
    f = _forward(w, x, firsts)
    bag, h, t, g, a = (f[k] for k in ("bag", "h", "t", "g", "attention"))
    error = (f["score"] - label) / len(label)
    dz = error[:, None] * w["score"]
    da = (dz[bag] * h).sum(axis=1)
    dlogit = a * (da - np.add.reduceat(a * da, firsts[:-1])[bag])
    dtg = dlogit[:, None] * w["attend"]
    dt, dg = dtg * g * (1 - t**2), dtg * t * g * (1 - g)
    dh = (a[:, None] * dz[bag] + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h**2)
    return {
        "encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "tanh": h.T @ dt, "gate": h.T @ dg,
        "attend": (t * g).T @ dlogit, "score": f["z"].T @ error, "score_bias": error.sum(keepdims=True),
    }


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64) -> dict[str, np.ndarray]:
    """Weights that fit the labels of the bags, by stochastic gradient descent with adaptive steps."""
    weights = _initial_weights()
    if not len(bags):
        return weights
    rng, step = np.random.default_rng(11), 0
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            firsts = np.cumsum([0, *(len(bags[i]) for i in chosen)])
            gradient = _gradients(weights, np.concatenate([bags[i] for i in chosen]), firsts, labels[chosen])
            step += 1
            for k, v in gradient.items():
                v = v + 1e-4 * weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.999 * square[k] + 0.001 * v**2
                rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[k] = weights[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return weights


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, quality) to each document's passage features, in half precision, and its label."""
    for batch in batches:
        for part in words.slices(batch):
            x, firsts = passage_features(part.column("text"))
            chosen = [np.unique(np.linspace(a, b - 1, TRAINING_PASSAGES).astype(int)) for a, b in zip(firsts[:-1], firsts[1:])]
            bags = pa.array([x[passages].astype(np.float16).tobytes() for passages in chosen], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), bags, part.column("quality")], ["doc_id", "bag", "quality"])


def learn(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Fit the model on a sample of the labelled documents, drawn by the hash of their id."""
    sample = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(_encode, f"doc_id {id_type}, bag binary, quality int").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["bag"]))
    bags = [np.frombuffer(r["bag"], np.float16).astype(np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([r["quality"] for r in rows], float))


def score_quality(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, score): how likely each document's quality is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                score = scores(weights, *passage_features(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside the test part."""
    docs = read_table(spark, data_dir, "documents")
    weights = learn(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = score_quality(docs, weights)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
