"""Quality of texts from their lines: content or boilerplate, by a linear-chain conditional random field.

Every line is described by yes-or-no features of its shape: how much of it is
symbols, capitals or digits, how long it is, whether it repeats what the text
said before. The field weighs these features and how often a line of one kind
follows one of the other, and the Viterbi path gives the likeliest kinds of
all lines of a text together. A text is kept when enough of its words stand in
content lines and it passes two plain rules on its length and repetition.

The field learns from documents rated good or poor, whose lines count as
content and as boilerplate. They are read as one long run of lines, so it
also sees where one kind gives way to the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType

from farelink.llm.text_arrays import Words, add_columns, find_words, hash_words, mix, text_blocks

# Kinds of bytes. Those from LETTER on each begin a character of a word.
SPACE, INNER, LETTER, CAPITAL, DIGIT, SYMBOL, CALL, OTHER = range(8)
_KINDS = np.full(256, OTHER)
_KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
_KINDS[128:192] = INNER
_KINDS[97:123] = _KINDS[192:] = LETTER
_KINDS[65:91] = CAPITAL
_KINDS[48:58] = DIGIT
_KINDS[list(b"#*$%&|<>")] = SYMBOL
_KINDS[list(b"!?")] = CALL

WINDOW_WORDS = 5
# A text of fewer words, or of more words in repeated windows than this percentage, fails.
LEAST_WORDS, MOST_REPEATED = 10, 20


@dataclass(frozen=True)
class Settings:
    """How the field is fitted. ``train_rows`` bounds the rated texts used, ``train_lines`` their lines; a hash of the id picks them."""

    train_rows: int = 6000
    train_lines: int = 300_000
    run_lines: int = 50
    steps: int = 300
    rate: float = 0.1
    l2: float = 1e-4


@dataclass(frozen=True)
class Model:
    """Scores for content by feature, and of each step from one kind to the next (0 boilerplate, 1 content)."""

    weights: np.ndarray
    steps: np.ndarray


@dataclass
class Lines:
    """Lines of a block: features, number of words, row, and counts for the rows."""

    features: np.ndarray
    words: np.ndarray
    first: np.ndarray
    counts: dict[str, np.ndarray]


def _repeated_words(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words stand in a window of ``WINDOW_WORDS`` words that their text holds more than once."""
    covered = np.zeros(len(hashes), bool)
    n = len(hashes) - WINDOW_WORDS + 1
    if n <= 0:
        return covered
    inside = np.flatnonzero(owner[:n] == owner[WINDOW_WORDS - 1:])
    key = mix(owner[inside].astype(np.uint64))
    for i in range(WINDOW_WORDS):
        key = mix(key + hashes[inside + i])
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    again = inside[count[place] > 1]
    for i in range(WINDOW_WORDS):
        covered[again + i] = True
    return covered


def describe(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """The lines of a block of texts; lines end at ``\\n``, and every text has at least one."""
    rows = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    n_lines = 1 + np.diff(np.searchsorted(breaks, offsets))
    row = np.repeat(np.arange(rows), n_lines)
    line = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(data)))
    kinds = np.bincount(line * 8 + _KINDS[data], minlength=len(starts) * 8).reshape(-1, 8)
    chars = kinds[:, LETTER:].sum(1)

    found = find_words(data, offsets)
    owner = np.repeat(np.arange(rows), np.diff(found.first))
    repeated = _repeated_words(hash_words(data, found, lower=False), owner)
    line = np.searchsorted(starts, found.starts, side="right") - 1
    words = np.bincount(line, minlength=len(starts))
    again = np.bincount(line[repeated], minlength=len(starts))

    text = mix(hash_words(data, Words(starts, ends, offsets), lower=False) + mix(row.astype(np.uint64)))
    _, earliest, place = np.unique(text, return_index=True, return_inverse=True)
    copy = (earliest[place] != np.arange(len(starts))) & (words > 0)

    def share(part: np.ndarray, whole: np.ndarray, *bounds: float) -> list[np.ndarray]:
        return [(part > bound * whole) & (whole > 0) for bound in bounds]

    letters = kinds[:, LETTER] + kinds[:, CAPITAL]
    features = np.stack([
        np.ones(len(starts), bool), words == 0, copy, *[words > n for n in (2, 5, 10, 30)],
        *share(kinds[:, SYMBOL], words, 0, 0.1, 0.5, 1), *share(kinds[:, CALL], words, 0, 0.2, 1),
        *share(kinds[:, CAPITAL], letters, 0.1, 0.3, 0.6), *share(kinds[:, DIGIT], chars, 0, 0.1, 0.3),
        *share(letters, chars, 0.5, 0.7, 0.9), *share(again, words, 0, 0.2, 0.5), *share(chars, words, 3, 8, 12),
    ], 1)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, values, rows).astype(np.int64)

    counts = {"n_words": np.diff(found.first), "word_chars": total(chars), "n_symbols": total(kinds[:, SYMBOL]),
              "n_dup_lines": total(copy), "n_repeat_words": total(again)}
    return Lines(features, words, np.concatenate([[0], np.cumsum(n_lines)]), counts)


def fit(features: np.ndarray, content: np.ndarray, s: Settings) -> Model:
    """Fit on one run of lines, given by their features and whether they are content, by gradient steps on its likelihood."""
    runs = -(-len(content) // s.run_lines)
    # The last run is filled up from the beginning.
    order = np.resize(np.arange(len(content)), runs * s.run_lines)
    x, y = features[order].astype(np.float32), content[order].reshape(runs, s.run_lines).astype(int)
    kind = np.stack([1 - y, y], 2).astype(float)
    seen_steps = np.einsum("rta,rtb->ab", kind[:, :-1], kind[:, 1:])
    seen = x.T @ y.reshape(-1)
    theta = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros(len(theta)), np.zeros(len(theta))
    for k in range(1, s.steps + 1):
        score = np.zeros((runs, s.run_lines, 2))
        score[:, :, 1] = (x @ theta[:-4].astype(np.float32)).reshape(runs, -1)
        step = theta[-4:].reshape(2, 2)
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, s.run_lines):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, 1)
            back[:, -t - 1] = np.logaddexp.reduce(step + (score[:, -t] + back[:, -t])[:, None, :], 2)
        whole = np.logaddexp.reduce(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + back - whole)[:, :, 1]
        pairs = np.exp(ahead[:, :-1, :, None] + step + (score + back)[:, 1:, None, :] - whole[..., None]).sum((0, 1))
        slope = np.concatenate([x.T @ chance.reshape(-1) - seen, (pairs - seen_steps).reshape(-1)]) / y.size + s.l2 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= s.rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return Model(theta[:-4], theta[-4:].reshape(2, 2))


def viterbi(score: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The likeliest kind of every line; of equal paths one with more content.

    ``score`` speaks for content, and the lines of text i are those from ``first[i]`` to before ``first[i + 1]``.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, longest = first[:-1][order], int(lengths.max(initial=0))
    # Texts that have a line number t come first.
    reach = len(order) - np.searchsorted(lengths[order][::-1], np.arange(longest), side="right")
    came = np.zeros((len(score), 2), bool)
    best = np.zeros((len(order), 2))
    for t in range(longest):
        n = reach[t]
        at = begin[:n] + t
        if t:
            path = best[:n, :, None] + steps
            came[at] = path[:, 1] >= path[:, 0]
            best[:n] = path.max(1)
        best[:n, 1] += score[at]
    kind, state = np.zeros(len(score), bool), best[:, 1] >= best[:, 0]
    for t in range(longest - 1, -1, -1):
        n = reach[t]
        at = begin[:n] + t
        kind[at] = state[:n]
        state[:n] = came[at, state[:n].astype(int)]
    return kind


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit the field on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label: 1 good, 0 poor) rates.

    Those of lowest id hash are used, within the bounds of ``settings``, so
    reruns agree. A document rated more than once counts as poor if any
    rating says so. Rows with a null id or label are left out. Without any
    rated text every line is content.
    """
    s = settings
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
              .withColumn("_order", F.xxhash64("doc_id")).orderBy("_order", "doc_id").limit(s.train_rows))

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            lines = describe(data, offsets)
            packed = np.packbits(lines.features, 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([packed[a:b].tobytes() for a, b in zip(lines.first, lines.first[1:])], pa.binary())],
                ["_order", "label", "features"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = describe(np.zeros(0, np.uint8), np.zeros(2, np.int64)).features.shape[1]
        features, content, n = [], [], 0
        for rows in batches:
            for label, raw in zip(rows.column("label").to_pylist(), rows.column("features").to_pylist()):
                own = np.frombuffer(raw, np.uint8).reshape(-1, -(-width // 8))[:s.train_lines - n]
                features.append(own)
                content.append(np.full(len(own), label == 1))
                n += len(own)
        if n:
            model = fit(np.unpackbits(np.concatenate(features), 1, width).astype(bool), np.concatenate(content), s)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights]), pa.array([model.steps.reshape(-1)])], ["weights", "steps"])

    # The bound on labels keeps both the broadcast and the fitting task small.
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("_order", "label", "text")
    found = (marked.mapInArrow(described, "_order bigint, label int, features binary").repartition(1).sortWithinPartitions("_order", "features")
             .mapInArrow(run, "weights array<double>, steps array<double>").first())
    if found is None:
        return Model(np.zeros(0), np.zeros((2, 2)))
    return Model(np.array(found.weights), np.array(found.steps).reshape(2, 2))


def rate(docs: DataFrame, model: Model, least_content: float = 0.5) -> DataFrame:
    """Add to each row of ``docs`` (text) what its text is made of and whether to keep it.

    * ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, and characters ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in windows of five words that the text holds more than once
    * ``content_lines``: whether each line is content; ``content_share``: the share of words in such lines
    * ``base_failed``: too few words, or too many repeated ones
    * ``kept``: did not fail, and has a content share of at least ``least_content``

    A null or empty text is one line without words and fails. Columns of these names are replaced.
    """
    numbers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        for rows, data, offsets in text_blocks(batches):
            lines = describe(data, offsets)
            score = lines.features @ model.weights if len(model.weights) else np.zeros(len(lines.words))
            content = viterbi(score, lines.first, model.steps)
            row = np.repeat(np.arange(rows.num_rows), np.diff(lines.first))
            n = lines.counts["n_words"]
            share = np.bincount(row, lines.words * content, rows.num_rows) / np.maximum(n, 1)
            failed = (n < LEAST_WORDS) | (100 * lines.counts["n_repeat_words"] > MOST_REPEATED * n)
            marks = pa.ListArray.from_arrays(pa.array(lines.first, pa.int32()), pa.array(content))
            yield rows, [*(pa.array(lines.counts[c], pa.int64()) for c in numbers), marks, pa.array(share), pa.array(failed),
                         pa.array(~failed & (share >= least_content))]

    added = dict.fromkeys(numbers, LongType()) | {"content_lines": ArrayType(BooleanType()), "content_share": DoubleType(),
                                                  "base_failed": BooleanType(), "kept": BooleanType()}
    return add_columns(docs, added, compute)
