"""Long passages that an earlier document already holds.

A passage goes when it is made of windows of ``WIDTH`` bytes that also begin
in a document of smaller id. Comparing every window with every other would
move many times the corpus, so windows are compared in runs. The key of a
window is the least hash among the short strings in it, which neighbouring
windows mostly share; a run is a stretch of windows with one key. Equal
windows have equal keys wherever they stand, so only runs of one key need
comparing:

* a run whose whole content stands in an earlier document goes as a whole;
* other runs, at the ends of passages and around edits, are the few whose
  windows are compared one by one.

A passage that very many documents hold gives one key very many runs. They
are dealt out by document and compared in parts of bounded size. Each part
passes on the first holder of every window in it, and these few are compared
across parts by the hash of the window.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from farelink.llm.text_arrays import RunningHash, add_columns, free_name, text_blocks
from farelink.storage import run_dir, write_parquet

WIDTH = 50
# Length of the strings whose least hash is the key.
KEY_BYTES = 16
# Bytes of runs of one key that are compared at a time; each takes about 100 bytes of memory.
PART_BYTES = 2**18
# One document in so many is searched for frequent keys, of which so many at most are dealt out.
SAMPLED = 64
FREQUENT_KEYS = 10_000


def _window_keys(total: RunningHash, width: int) -> np.ndarray:
    """The key of the window at each position: a sliding minimum, built from minima of doubling reach."""
    least, reach, span = total.of_length(KEY_BYTES), 1, width - KEY_BYTES + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def window_runs(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(key, content, doc_id, start, n): every run of ``n`` windows from byte ``start`` on, with a hash of its bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            if len(data) < width:
                continue
            total = RunningHash(data)
            keys = _window_keys(total, width)
            # Windows that cross into the next document don't count; one run ends with each document.
            whole = np.zeros(len(keys) + 1, np.int8)
            long = np.diff(offsets) >= width
            np.add.at(whole, offsets[:-1][long], 1)
            np.add.at(whole, offsets[1:][long] - width + 1, -1)
            whole = np.cumsum(whole, dtype=np.int8)[:-1] > 0
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            new[offsets[:-1][long]] = True
            edges = np.flatnonzero(new | (np.diff(whole, prepend=False)))
            ends = np.append(edges[1:], len(keys))
            edges, ends = edges[whole[edges]], ends[whole[edges]]
            owner = np.searchsorted(offsets, edges, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[edges].view(np.int64)), pa.array(total.between(edges, ends + width - 1).view(np.int64)),
                rows.column(0).take(pa.array(owner)), pa.array((edges - offsets[owner]).astype(np.int32)), pa.array((ends - edges).astype(np.int32)),
            ], ["key", "content", "doc_id", "start", "n"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        run, "key bigint, content bigint, doc_id bigint, start int, n int")


def _dealt_runs(docs: DataFrame, width: int, part_bytes: int) -> DataFrame:
    """``window_runs`` with ``part``: 0, or from 1 on for keys so frequent that their runs are dealt out by document.

    Frequent keys are found in a sample. What it misses costs balance among tasks, never a match.
    """
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    parts = F.ceil(F.sum(F.col("n") + width - 1) * SAMPLED / part_bytes)
    frequent = window_runs(sample, width).groupBy("key").agg(parts.alias("parts")).where("parts > 1").orderBy(F.desc("parts")).limit(FREQUENT_KEYS)
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")) + 1, F.lit(0)).cast("int")
    return window_runs(docs, width).join(F.broadcast(frequent), "key", "left").withColumn("part", part).drop("parts")


def _run_bytes(docs: DataFrame, width: int) -> DataFrame:
    """(key, part, doc_id, start, text) of the runs in ``runs``, a column of (key, part, start, n), ``text`` being their bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            raw = data.tobytes()
            found = [(r["key"], r["part"], doc, r["start"], raw[base + r["start"]:base + r["start"] + r["n"] + width - 1])
                     for doc, own, base in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist(), offsets.tolist()) for r in own]
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], ["key", "part", "doc_id", "start", "text"])

    return docs.select("doc_id", "text", "runs").mapInArrow(run, "key bigint, part int, doc_id bigint, start int, text binary")


def _earlier_windows(runs: pa.Table, whole: np.ndarray, width: int) -> pa.RecordBatch:
    """(doc_id, start, stop, window) of what windows in runs of smaller documents cover; windows compare by a 64-bit hash.

    ``whole`` tells of each run whether all runs of its key are here. Of
    other runs, the windows without an earlier one here come too, with their
    hash as ``window``, which is null for the rest.
    """
    data = np.frombuffer(b"".join(runs["text"].to_pylist()), np.uint8)
    lengths = pc.binary_length(runs["text"]).to_numpy().astype(np.int64)
    counts = lengths - width + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = inside + np.repeat(np.cumsum(lengths) - lengths, counts)
    doc = runs["doc_id"].to_numpy()[owner]
    hashes = RunningHash(data).between(at, at + width)
    _, place = np.unique(hashes, return_inverse=True)
    first = np.full(place.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, place, doc)
    late = doc > first[place]
    hit = np.flatnonzero(late | ~whole[owner])
    # Neighbouring windows of one run give one range, those passed on only if they are equal.
    new = np.diff(hit, prepend=-2) != 1
    new |= np.diff(owner[hit], prepend=-1) != 0
    new |= np.diff(np.where(late, -1, place)[hit], prepend=-2) != 0
    low, high = hit[new], hit[np.append(new[1:], True)[:len(hit)]]
    base = runs["start"].to_numpy()
    return pa.RecordBatch.from_arrays([
        pa.array(doc[low]), pa.array((base[owner[low]] + inside[low]).astype(np.int32)),
        pa.array((base[owner[high]] + inside[high] + width).astype(np.int32)), pa.array(hashes[low].view(np.int64), mask=late[low]),
    ], ["doc_id", "start", "stop", "window"])


def _parts(batches: Iterable[pa.RecordBatch], part_bytes: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs sorted by key, cut into tables to compare, and for each run whether all of its key are in the same table.

    A table ends between keys, or where one key alone has over ``part_bytes`` of text.
    """
    held, begun = [], None
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // part_bytes
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            table = pa.concat_tables([*held, pa.Table.from_batches([batch.slice(a, b - a)])])
            keys = table["key"].to_numpy()
            whole = (table["part"].to_numpy() == 0) & (keys != begun if begun is not None else True)
            # The last key may go on in the next piece.
            cut = int(np.searchsorted(keys, keys[-1]))
            if pc.sum(pc.binary_length(table["text"].slice(cut))).as_py() > part_bytes:
                whole[cut:], begun, cut = False, keys[-1], len(keys)
            if cut:
                yield table.slice(0, cut), whole[:cut]
            held = [table.slice(cut)]
    if sum(map(len, held)):
        whole = (held[0]["part"].to_numpy() == 0) & (held[0]["key"][0].as_py() != begun)
        yield held[0], whole


def _compared(runs: DataFrame, width: int, part_bytes: int) -> DataFrame:
    """``_earlier_windows`` over all runs, those of one key and part together as far as ``part_bytes`` allow."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, whole in _parts(batches, part_bytes):
            yield _earlier_windows(table, whole, width)

    return runs.repartition("key", "part").sortWithinPartitions("key").mapInArrow(run, "doc_id bigint, start int, stop int, window bigint")


def repeated_spans(docs: DataFrame, width: int = WIDTH, part_bytes: int = PART_BYTES) -> DataFrame:
    """(doc_id, spans): per document the byte ranges (start, stop) that windows of earlier documents cover. They may overlap."""
    folder = run_dir(docs.sparkSession, "passages")
    one, same = Window.partitionBy("key", "part"), Window.partitionBy("key", "part", "content")
    # What a frequent key has in one part may stand in another, so all of it stays.
    shared = write_parquet(
        _dealt_runs(docs, width, part_bytes).repartition("key", "part").withColumn("first_doc", F.min("doc_id").over(same))
        .withColumns({"low": F.min("doc_id").over(one), "high": F.max("doc_id").over(one),
                      "mixed": F.min("content").over(one) != F.max("content").over(one)})
        .where("part > 0 or low < high and (mixed or doc_id > first_doc)").drop("content", "low", "high", "mixed"), os.path.join(folder, "runs"))
    whole = shared.where("doc_id > first_doc").select("doc_id", "start", (F.col("start") + F.col("n") + width - 1).alias("stop"))
    # The first holder of a content stands for it in the comparison of single windows.
    open_runs = shared.where("doc_id = first_doc").groupBy("doc_id").agg(F.collect_list(F.struct("key", "part", "start", "n")).alias("runs"))
    compared = write_parquet(_compared(_run_bytes(docs.select("doc_id", "text").join(open_runs, "doc_id"), width), width, part_bytes),
                             os.path.join(folder, "windows"))
    # Each part passes on one holder of a window, so even the most frequent window has few rows here.
    across = (compared.where("window is not null").withColumn("first_doc", F.min("doc_id").over(Window.partitionBy("window")))
              .where("doc_id > first_doc"))
    single = compared.where("window is null").select("doc_id", "start", "stop").union(across.select("doc_id", "start", "stop"))
    return whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def drop_repeated_passages(docs: DataFrame, width: int = WIDTH, part_bytes: int = PART_BYTES) -> DataFrame:
    """Each row of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes of ``text`` that stay.

    A byte goes when a string of ``width`` bytes that covers it also begins
    in a document with a smaller ``doc_id``. Matches never cross documents,
    and strings are judged on the texts as given. Null and empty texts, and
    rows without id, stay as they are. ``kept`` is binary, as a cut may fall
    inside a character. Ids must not repeat among different texts.
    ``part_bytes`` bounds what a task compares at a time, not the result.
    """
    key, marks = free_name(docs, "_id"), free_name(docs, "_spans")
    spans = repeated_spans(docs, width, part_bytes).toDF(key, marks)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        for rows, data, offsets in text_blocks(batches):
            change = np.zeros(len(data) + 1, np.int32)
            for own, base in zip(rows.column(rows.schema.get_field_index(marks)).to_pylist(), offsets.tolist()):
                if own:
                    np.add.at(change, [base + s["start"] for s in own], 1)
                    np.add.at(change, [base + s["stop"] for s in own], -1)
            gone = np.cumsum(change)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
            counts = [np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, begins)]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield rows, [pa.array(np.diff(offsets)), *map(pa.array, counts), pa.array(kept, pa.binary())]

    added = {"n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType(), "kept": BinaryType()}
    return add_columns(docs.join(spans, F.col("doc_id") == F.col(key), "left"), added, compute, without=(key, marks))

