"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes it when it lies in the cap
around it. Directions are a random product code: after a fixed random
rotation the coordinates fall into two halves, each half has a small
codebook, and every pair of codewords is a direction. The score of a vector
for all directions follows from its products with the codewords, so all the
caps that hold it are listed from the best codewords alone. Close vectors share
a cap almost surely. They meet on it, and their cosine is checked in double
precision. A larger table has more and narrower caps.

Equal vectors of a label form a class and are compared once. A cap that holds
many vectors is split into blocks that meet in pairs. Tasks return counts and
one link for each vector, never all pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache
from math import ceil, log2, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.llm.components import component_ids
from farelink.llm.sorted_groups import sorted_groups
from farelink.storage import run_dir, write_parquet

# How many caps hold a random vector on average, by their width.
CAPS = 10
# A vector outside most caps still enters those nearest to it.
LEAST_CAPS = 32
# Scores computed at a time.
BLOCK_SCORES = 2_000_000
BLOCK_VECTORS = 512
# Caps of so few vectors are looked through many at a time.
FEW_VECTORS = 8


def codewords(n: int) -> int:
    """Codewords of each half for ``n`` vectors.

    Their square, the number of caps, grows with the table. Caps narrow at
    the same rate, so those that hold a vector stay as many, and each stays
    about as full.
    """
    return max(128, 2 ** ceil(log2(2 * sqrt(max(n, 1)))))


@cache
def _codebooks(dims: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Products of a vector with these two matrices score it for the codewords of each half."""
    rng = np.random.default_rng(dims)
    rotation, _ = np.linalg.qr(rng.standard_normal((dims, dims)))
    half = (dims + 1) // 2
    books = []
    for part in (rotation[:, :half], rotation[:, half:]):
        book = rng.standard_normal((part.shape[1], words))
        books.append(part @ (book / np.maximum(np.linalg.norm(book, axis=0), 1e-300)) / np.sqrt(2))
    return books[0], books[1]


def caps(unit: np.ndarray, words: int) -> list[np.ndarray]:
    """The caps that hold each row of ``unit``, vectors of length 1, among those of ``words`` codewords a half."""
    dims = unit.shape[1]
    # Few dimensions have no room for many directions.
    words = min(words, 4 ** (dims // 2))
    first, second = (unit @ book for book in _codebooks(dims, words))
    # The nearest caps are made of the nearest codewords.
    near = min(LEAST_CAPS, words)
    a, b = (np.partition(x, -near, axis=1)[:, -near:] for x in (first, second))
    least = np.partition((a[:, :, None] + b[:, None, :]).reshape(len(unit), -1), -near, axis=1)[:, -near]
    width = NormalDist().inv_cdf(1 - min(0.5, CAPS / words**2)) / np.sqrt(dims)
    found = []
    # Bounds are a little lower, as sums may round differently.
    for a, b, low in zip(first, second, np.minimum(width, least) - 1e-12):
        # Only codewords that reach the bound with the best of the other half matter.
        i, j = np.flatnonzero(a >= low - b.max()), np.flatnonzero(b >= low - a.max())
        at = np.nonzero(a[i][:, None] + b[j] >= low)
        found.append(i[at[0]] * words + j[at[1]])
    return found


def _unit(raw: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), "<f8").reshape(len(raw), -1)
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding, same_a, same_b) of all vectors that can be linked; equal vectors have equal hashes."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    return (vectors.where(usable).dropDuplicates(["vec_id"])
            .select("vec_id", F.col("label").cast("bigint"), "embedding", F.xxhash64("embedding").alias("same_a"),
                    F.xxhash64(F.lit("b"), "embedding").alias("same_b")))


def _listed_caps(vectors: DataFrame, words: int) -> DataFrame:
    """(vec_id, label, dims, copies, caps, vector) of ``vectors`` (vec_id, label, copies, embedding)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, min(2000, BLOCK_SCORES // words))
        for rows in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            dims = rows.column("dims").to_numpy()
            for size in np.unique(dims):
                some = rows.filter(pa.array(dims == size))
                raw = [x.tobytes() for x in some.column("embedding").flatten().to_numpy(zero_copy_only=False).astype("<f8").reshape(-1, size)]
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:4], pa.array(caps(_unit(raw), words), pa.list_(pa.int64())), pa.array(raw, pa.binary())],
                    ["vec_id", "label", "dims", "copies", "caps", "vector"])

    return (vectors.select("vec_id", "label", F.size("embedding").cast("bigint").alias("dims"), "copies", "embedding")
            .mapInArrow(run, "vec_id bigint, label bigint, dims bigint, copies bigint, caps array<bigint>, vector binary"))


def _without_strangers(batches: Iterable[pa.RecordBatch], task: list[str], cosine: float) -> Iterator[pa.RecordBatch]:
    """The sorted rows of ``batches`` without tasks of few vectors none of which are close. Most caps hold only such."""
    for batch in batches:
        if not batch.num_rows or pc.count_distinct(batch["dims"]).as_py() > 1:
            yield batch
            continue
        keys = np.stack([batch[key].to_numpy() for key in task])
        group = np.cumsum(np.append(False, (keys[:, 1:] != keys[:, :-1]).any(0)))
        needed = np.bincount(group) > FEW_VECTORS
        # The first and last may go on in other batches.
        needed[[0, -1]] = True
        unit = _unit(batch["vector"].to_pylist())
        for step in range(1, min(FEW_VECTORS, len(group))):
            at = np.flatnonzero((group[step:] == group[:-step]) & ~needed[group[step:]])
            # A little below, as products may round differently; links are decided later.
            close = np.einsum("ij,ij->i", unit[at], unit[at + step]) >= cosine - 1e-9
            needed[group[at[close]]] = True
        yield batch.filter(pa.array(needed[group]))


def _links_in_task(table: pa.Table, cosine: float) -> pa.RecordBatch:
    """Per linked vector how many links count here, and the smallest id it reaches."""
    ids, cap = table["vec_id"].to_numpy(), table["cap"][0].as_py()
    unit = _unit(table["vector"].to_pylist())
    linked = unit @ unit.T >= cosine
    if table["low"][0] != table["high"][0]:
        block = table["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(1))
    linked, ids, copies = linked[np.ix_(some, some)], ids[some], table["copies"].to_numpy()[some]
    # A pair counts in the first cap that both lie in.
    lists = table["caps"].take(pa.array(some)).to_pylist()
    earlier = {c: i for i, c in enumerate({c for own in lists for c in own if c < cap})}
    member = np.zeros((len(some), len(earlier)), np.float32)
    for row, own in zip(member, lists):
        row[[earlier[c] for c in own if c < cap]] = 1
    counts = (linked & (member @ member.T == 0)) @ copies
    near, before = ids, None
    while before is None or (near != before).any():
        before = near
        near = np.minimum(near, np.where(linked, near[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts, pa.int64()), pa.array(near)], ["vec_id", "n_links", "reach"])


def near_vector_groups(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal label and length are linked when their cosine is at
    least ``cosine``. ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest id reachable, and ``kept`` marks the
    vector of that id. Vectors that are null, empty, zero or hold null or
    non-finite numbers, and those without label or id, are linked with
    nothing. Rows sharing an id count as one vector.

    No pair below ``cosine`` is linked. Of pairs just at it about one in a
    hundred is missed; the closer the vectors, the rarer.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vectors")
    usable = write_parquet(_usable(vectors), os.path.join(folder, "usable"))
    same = ["label", "same_a", "same_b"]
    classes = write_parquet(usable.groupBy(*same).agg(F.min("vec_id").alias("leader"), F.count(F.lit(1)).alias("copies")),
                            os.path.join(folder, "classes"))
    leaders = usable.join(classes.select(F.col("leader").alias("vec_id"), "copies"), "vec_id")
    listed = write_parquet(_listed_caps(leaders, codewords(classes.count())), os.path.join(folder, "caps"))
    places = listed.select("vec_id", "label", "dims", F.explode("caps").alias("cap"))
    bucket = ["label", "dims", "cap"]
    sizes = (places.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(*bucket, F.ceil(F.col("n") / BLOCK_VECTORS).alias("blocks")))
    tasks = (
        places.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("vec_id", "cap", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    task = ["label", "dims", "cap", "low", "high"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_links_in_task(table, cosine) for table in sorted_groups(_without_strangers(batches, task, cosine), task))

    found = write_parquet(
        tasks.join(listed, "vec_id").select(*task, "block", "vec_id", "copies", "caps", "vector").repartition(*task).sortWithinPartitions(*task)
        .mapInArrow(run, "vec_id bigint, n_links bigint, reach bigint"), os.path.join(folder, "links"))
    counts = found.groupBy(F.col("vec_id").alias("leader")).agg(F.sum("n_links").alias("n_links"))
    groups = component_ids(found.select(F.col("reach").alias("u"), F.col("vec_id").alias("v"))).withColumnRenamed("node", "leader")
    # A vector is linked to the others of its class and to all that its class is linked to.
    own = (usable.select("vec_id", *same).join(classes, same).join(counts, "leader", "left").join(groups, "leader", "left")
           .select("vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "leader").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select("vec_id").join(own, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
