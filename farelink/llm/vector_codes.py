"""Vectors compressed to short codes: a small codebook for each part, searched by Orchard's method.

Vectors become integers and are cut into equal parts. Each part has a
codebook, and a vector is stored as the index of the nearest entry for every
part. Codebooks come from Lloyd's iteration: tasks add up the parts that
fall to each entry, and only these sums reach the driver.

The nearest entry is found without a look at all of them. Every entry has
the list of the others, nearest first. The search reads the list of the best
entry so far, jumps to the list of any better one, marks what it has seen,
and stops at an entry more than twice as far from the best as the part is:
by the triangle inequality nothing behind it can be nearer. Distances are
integers, so the result is that of a full search, ties included.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.operators.joins import maybe_broadcast
from farelink.storage import run_dir, write_parquet

# Vectors searched at a time.
BLOCK_VECTORS = 20_000


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``points`` the index of the nearest row of ``entries``, the lowest of equals, and its squared distance."""
    between = np.square(entries[:, None] - entries[None]).sum(2)
    lists = np.argsort(between, 1, kind="stable")
    best, at = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    near = np.square(points - entries[0]).sum(1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    live = np.arange(len(points))
    while len(live):
        entry = lists[best[live], at[live]]
        # Squared, so twice the distance is four times the value.
        within = between[best[live], entry] <= 4 * near[live]
        live, entry = live[within], entry[within]
        at[live] += 1
        new = ~seen[live, entry]
        row, entry = live[new], entry[new]
        seen[row, entry] = True
        far = np.square(points[row] - entries[entry]).sum(1)
        better = (far < near[row]) | ((far == near[row]) & (entry < best[row]))
        row = row[better]
        best[row], near[row], at[row] = entry[better], far[better], 0
        live = live[at[live] < len(entries)]
    return best, near


def _blocks(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
    """Rows, their parts (row, part, position) and the nearest entries of each part."""
    count, _, length = books.shape
    largest = int((2**59 / max(1, length)) ** 0.5)
    for rows in (b.slice(at, BLOCK_VECTORS) for b in batches for at in range(0, b.num_rows, BLOCK_VECTORS)):
        column = rows.column("parts")
        points = column.flatten().to_numpy().reshape(-1, count, length)
        if points.size and max(points.max(), -points.min()) > largest:
            raise ValueError("a vector is too large for exact 64-bit distances")
        yield rows, points, [nearest_entries(points[:, p], books[p]) for p in range(count)]


def _moved(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every used entry at the mean, rounded down, of the parts nearest to it."""
    count, entries, length = books.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(books.shape, np.int64), np.zeros((count, entries), np.int64)
        for _, points, found in _blocks(batches, books):
            for p, (entry, _) in enumerate(found):
                np.add.at(total[p], entry, points[:, p])
                n[p] += np.bincount(entry, minlength=entries)
        part, entry = np.nonzero(n)
        sums = total[part, entry].reshape(-1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(part, length)), pa.array(np.repeat(entry, length)), pa.array(np.tile(np.arange(length), len(part))),
             pa.array(sums), pa.array(np.repeat(n[part, entry], length))], ["part", "entry", "at", "total", "n"])

    sums = (table.select("parts").mapInArrow(run, "part bigint, entry bigint, at bigint, total bigint, n bigint")
            .groupBy("part", "entry", "at").agg(F.sum(F.col("total").cast("decimal(38)")).alias("total"), F.sum("n").alias("n")))
    moved = books.copy()
    # One row for each number of the codebooks, whatever the number of vectors.
    for r in sums.collect():
        moved[r.part, r.entry, r.at] = int(r.total) // r.n
    return moved


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes for the rows of ``vectors`` (vec_id, label, embedding), and the codebooks (part, entry, position).

    Each component x becomes floor(``scale`` * x). The codebooks start as the
    parts of the ``entries`` smallest ids and are moved ``rounds`` times.
    Columns: vec_id, label, ``codes`` (an entry for each part) and ``error``,
    the squared distance to these entries.

    Vectors that are null or hold null or non-finite numbers are left out. A
    vector shorter than the longest counts as ending in zeros, as do all
    where the parts would not be equal. Every row counts, also those that
    share an id. Of fewer vectors than ``entries``, each gives an entry.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector_codes")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    table = write_parquet(vectors.where(F.col("embedding").isNotNull() & ~odd).select("vec_id", "label", whole.alias("parts")),
                          os.path.join(folder, "vectors"))
    longest = table.agg(F.max(F.size("parts"))).first()[0] or 0
    dims = max(1, -(-longest // parts)) * parts
    padded = F.concat("parts", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dims) - F.size("parts")))
    table = table.withColumn("parts", F.when(F.size("parts") < dims, padded).otherwise(F.col("parts")))
    first = [r.parts for r in table.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, dims // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _moved(table, books)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, found in _blocks(batches, books):
            codes = np.stack([entry for entry, _ in found], 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("label"), pa.array(list(codes), pa.list_(pa.int64())), pa.array(sum(far for _, far in found))],
                ["vec_id", "label", "codes", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in table.schema}
    coded = table.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes array<bigint>, error bigint")
    return write_parquet(coded, os.path.join(folder, "codes")), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the errors of all vectors of the same label, null being one."""
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(maybe_broadcast(totals), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in order, in decimal and joined by commas."""
    return sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
