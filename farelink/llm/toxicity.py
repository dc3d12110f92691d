"""Toxicity scores from a sparse linear model over hashed words.

The model is a logistic regression trained by FTRL-proximal: every
coordinate has its own learning rate, and an L1 penalty keeps the weights
of uninformative features at exactly zero. What remains is a short list of
slots and weights, at most 2**bits of them, small enough to broadcast.

Features are word unigrams, bigrams and skip-grams (two words with one
between them), A-Z lower-cased and hashed. A feature counts once for each
text, however often it stands there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from farelink.llm.text_arrays import add_columns, find_words, hash_words, mix, text_blocks


@dataclass(frozen=True)
class Settings:
    """How the model is fitted.

    ``train_rows`` bounds the labelled texts used, and ``train_features``
    their features together; a hash of the id picks them.
    """

    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    epochs: int = 4
    refit_epochs: int = 10
    train_rows: int = 12_000
    train_features: int = 100_000_000


@dataclass(frozen=True)
class Model:
    """Non-zero weights by slot, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int


def features(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Slots of the features of one text, each once, from the hashes of its words."""
    low = np.uint64(64 - bits)
    pairs = [mix(hashes[:-gap] + np.uint64(gap) * mix(hashes[gap:])) for gap in (1, 2) if len(hashes) > gap]
    return np.unique((np.concatenate([hashes, *pairs]) >> low).astype(np.int32))


def _ftrl(texts: list[np.ndarray], labels: np.ndarray, size: int, s: Settings, l1: float, epochs: int) -> np.ndarray:
    """Weights of ``size`` slots by FTRL-proximal. The last slot is the bias, which every text has and L1 spares."""
    z, n = np.zeros(size), np.zeros(size)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        shrunk[-1] = z[-1]
        return -shrunk / ((s.beta + np.sqrt(n)) / s.alpha + s.l2)

    for _ in range(epochs):
        for slots, label in zip(texts, labels):
            at = np.append(slots, size - 1)
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            root = np.sqrt(ni + g * g)
            z[at] = zi + g - (root - np.sqrt(ni)) / s.alpha * w
            n[at] = ni + g * g
    return weights(z, n)


def fit(texts: list[np.ndarray], labels: np.ndarray, s: Settings) -> Model:
    """Fit on texts given by their slots: choose slots under the L1 penalty, then fit those again without it."""
    chosen = np.flatnonzero(_ftrl(texts, labels, (1 << s.bits) + 1, s, s.l1, s.epochs)[:-1])
    place = np.full(1 << s.bits, -1)
    place[chosen] = np.arange(len(chosen))
    found = [place[slots] for slots in texts]
    w = _ftrl([at[at >= 0] for at in found], labels, len(chosen) + 1, s, 0.0, s.refit_epochs)
    return Model(chosen, w[:-1], float(w[-1]), s.bits)


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit the model on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) marks.

    At most ``train_rows`` labels are used, those of lowest id hash, so
    reruns agree. A document that any label calls toxic counts as toxic. Rows with a null id or label are left out. Without any
    labelled text the model scores every text near 0.
    """
    s = settings
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
              .groupBy("doc_id").agg(F.max("label").alias("label")).withColumn("_order", F.xxhash64("doc_id")).orderBy("_order", "doc_id").limit(s.train_rows))

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words = find_words(data, offsets)
            hashes = hash_words(data, words)
            found = [features(hashes[a:b], s.bits).tobytes() for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(found, pa.binary())], ["_order", "label", "slots"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, room = [], s.train_features
        for rows in batches:
            for label, x in zip(rows.column(1), rows.column(2)):
                own = np.frombuffer(x.as_py(), np.int32)
                room -= len(own)
                if room >= 0:
                    table.append((label.as_py(), own))
        if table:
            model = fit([x for _, x in table], np.array([label for label, _ in table], float), s)
            yield pa.RecordBatch.from_arrays([pa.array([model.slots]), pa.array([model.weights]), pa.array([model.bias])], ["slots", "weights", "bias"])

    # The bound on labels keeps both the broadcast and the fitting task small.
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("_order", F.col("label").cast("int").alias("label"), "text")
    found = (marked.mapInArrow(slots, "_order bigint, label int, slots binary").repartition(1).sortWithinPartitions("_order", "slots")
             .mapInArrow(run, "slots array<bigint>, weights array<double>, bias double").first())
    if found is None:
        return Model(np.zeros(0, np.int64), np.zeros(0), -35.0, s.bits)
    return Model(np.array(found.slots, np.int64), np.array(found.weights), found.bias, s.bits)


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add ``column``: the chance between 0 and 1 that ``text`` is toxic. Null and empty texts get the chance of no evidence."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        weights = np.zeros(1 << model.bits)
        weights[model.slots] = model.weights
        high = np.uint64(64 - model.bits)
        for rows, data, offsets in text_blocks(batches):
            words = find_words(data, offsets)
            hashes = hash_words(data, words)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
            seen = []
            for gap in (0, 1, 2):
                slots = hashes if not gap else mix(hashes[:-gap] + np.uint64(gap) * mix(hashes[gap:]))
                slots = (slots >> high).astype(np.int64)
                inside = owner[:len(slots)] == owner[gap:]
                hits = np.flatnonzero(inside & (weights[slots] != 0))
                seen.append(owner[hits] << model.bits | slots[hits])
            seen = np.unique(np.concatenate(seen))
            total = np.bincount(seen >> model.bits, weights[seen & ((1 << model.bits) - 1)], rows.num_rows) + model.bias
            yield rows, [pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))]

    return add_columns(docs, {column: DoubleType()}, compute)
