"""Fill-in-the-middle texts, assembled from sorted pieces.

A text is cut into prefix, middle and suffix, and a mark before each tells
a model which part follows, so that it learns to write the middle last.

Parts travel as pieces of bounded size, each with its document and its place
in the output. Sorted by both, pieces stream past and are digested or
written one at a time, however long the document is. The original text comes
back from the output alone: the marks tell the part of every piece, and a
second sort of the same partitions puts the parts in their old order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.llm.text_arrays import text_blocks

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
# Order of the parts in the text itself, and in the output of each form. A plain text has one part.
TEXT_ORDER = (PREFIX, MIDDLE, SUFFIX)
OUTPUT_ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Most code points of a piece.
PIECE_CHARS = 65_536

_OWNER = "doc_id bigint, row bigint"
_SHAPE = "form string, n_chars bigint, prefix_chars bigint, middle_chars bigint"
_PIECES = f"{_OWNER}, place bigint, last boolean, piece binary, {_SHAPE}"


def cuts(docs: DataFrame, seed: int = 1, infill_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """(doc_id, row, text, form, n_chars, prefix_chars, middle_chars) for each row of ``docs`` (doc_id, text).

    The draws depend on ``seed`` and the id only. ``infill_percent`` of the
    texts are cut, and ``spm_percent`` of those begin with the suffix. Empty
    texts, and texts that hold a mark themselves, stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    first, second, share, order = (F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4))
    n, text = F.col("n_chars"), F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((n == 0) | marked | (share % 100 >= infill_percent), "plain").when(order % 100 < spm_percent, "spm").otherwise("psm")
    drawn = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                         F.coalesce("text", F.lit("")).alias("text"), digest.alias("_digest"))
             .withColumn("n_chars", F.char_length("text").cast("bigint"))
             .withColumns({"_a": first % (n + 1), "_b": second % (n + 1), "form": form}))
    cut = F.col("form") != "plain"
    return drawn.select("doc_id", "row", "text", "form", "n_chars", F.when(cut, F.least("_a", "_b")).alias("prefix_chars"),
                        F.when(cut, F.abs(F.col("_a") - F.col("_b"))).alias("middle_chars"))


def output_pieces(docs: DataFrame, piece_chars: int = PIECE_CHARS, **draws: int) -> DataFrame:
    """The output texts of ``docs`` (doc_id, text) in pieces, sorted by document and place within partitions.

    A null text counts as empty, and an empty output is one empty piece.
    ``row`` tells rows of equal id apart: each has a text of its own. Other
    columns are left out. ``draws`` are those of ``cuts``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            raw = data.tobytes()
            # Byte positions of all code points, and where those of each row begin.
            chars = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            first = np.searchsorted(chars, offsets).tolist()
            owner, pieces, places, last = [], [], [], []
            for i, (form, prefix, middle) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("form", "prefix_chars", "middle_chars")))):
                a, d = first[i], first[i + 1]
                parts = [(a, d)]
                found = []
                if form != "plain":
                    b, c = a + prefix, a + prefix + middle
                    spans = dict(zip(TEXT_ORDER, ((a, b), (b, c), (c, d))))
                    parts = [spans[mark] for mark in OUTPUT_ORDER[form]]
                for k, (start, end) in enumerate(parts):
                    if form != "plain":
                        found.append(OUTPUT_ORDER[form][k].encode())
                    found += [raw[chars[x]:chars[min(x + piece_chars, end)]] for x in range(start, end, piece_chars)]
                found = found or [b""]
                owner += [i] * len(found)
                pieces += found
                places += range(len(found))
                last += [False] * (len(found) - 1) + [True]
            own = rows.take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("row"), pa.array(places, pa.int64()), pa.array(last), pa.array(pieces, pa.binary()),
                 *(own.column(c) for c in ("form", "n_chars", "prefix_chars", "middle_chars"))],
                ["doc_id", "row", "place", "last", "piece", "form", "n_chars", "prefix_chars", "middle_chars"])

    return cuts(docs, **draws).mapInArrow(run, _PIECES).repartition("doc_id").sortWithinPartitions("doc_id", "row", "place")


def _streamed(batches: Iterable[pa.RecordBatch], step, names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """One batch for each batch, of the rows that ``step`` returns for its rows."""
    for batch in batches:
        found = [out for row in zip(*(column.to_pylist() for column in batch.columns)) for out in step(*row)]
        columns = zip(*found) if found else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


def infilled_texts(docs: DataFrame, **settings: int) -> DataFrame:
    """(doc_id, form, n_chars, prefix_chars, middle_chars, text): the output text of each row of ``docs`` in one string."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []

        def step(doc_id, row, place, last, piece, *shape):
            held.append(piece)
            if last:
                text = b"".join(held).decode()
                held.clear()
                yield doc_id, *shape, text

        return _streamed(batches, step, ["doc_id", "form", "n_chars", "prefix_chars", "middle_chars", "text"],
                         [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()])

    return output_pieces(docs, **settings).mapInArrow(run, f"doc_id bigint, {_SHAPE}, text string")


def in_text_order(pieces: DataFrame) -> DataFrame:
    """The ``pieces`` of ``output_pieces`` without marks, sorted as they stood in the text.

    Only the pieces and the form are looked at. ``piece`` is null in the last
    row of each document, which holds the digest of its output.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {mark.encode(): i for i, mark in enumerate(TEXT_ORDER)}
        digest, part = sha256(), 0

        def step(doc_id, row, place, last, piece, form, *shape):
            nonlocal digest, part
            digest.update(piece)
            if form != "plain" and piece in parts:
                part = parts[piece]
            else:
                yield doc_id, row, part, place, piece, None, form, *shape
            if last:
                yield doc_id, row, len(parts), place, None, digest.hexdigest(), form, *shape
                digest, part = sha256(), 0

        return _streamed(batches, step,
                         ["doc_id", "row", "part", "place", "piece", "output_sha256", "form", "n_chars", "prefix_chars", "middle_chars"],
                         [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()])

    return (pieces.mapInArrow(run, f"{_OWNER}, part bigint, place bigint, piece binary, output_sha256 string, {_SHAPE}")
            .sortWithinPartitions("doc_id", "row", "part", "place"))


def infill_digests(docs: DataFrame, **settings: int) -> DataFrame:
    """(doc_id, form, n_chars, prefix_chars, middle_chars, output_sha256, restored_sha256) for each row of ``docs``.

    The second digest is that of the text restored from the output, so it
    equals the digest of the text itself. No text is ever held whole, and
    both sorts share one shuffle.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = sha256()

        def step(doc_id, row, part, place, piece, output, *shape):
            nonlocal digest
            if piece is not None:
                digest.update(piece)
                return
            restored, digest = digest.hexdigest(), sha256()
            yield doc_id, *shape, output, restored

        return _streamed(batches, step, ["doc_id", "form", "n_chars", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"],
                         [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()])

    return in_text_order(output_pieces(docs, **settings)).mapInArrow(
        run, f"doc_id bigint, {_SHAPE}, output_sha256 string, restored_sha256 string")
