"""Near-duplicate texts by b-bit MinHash, confirmed on whole shingle sets.

Each text becomes the set of its word shingles. ``BANDS * ROWS`` minima of
random permutations are taken of the set. Bands of minima find candidates;
of every minimum only the low ``BITS`` bits are kept in a packed sketch.
Equal bits in two sketches, corrected for bits that agree by chance,
estimate how alike two sets are, and candidates far below the threshold go
without a look at their texts. The rest are confirmed on the full sets.

Texts with equal sets form a class and are compared once. Texts that meet in
a bucket are joined to the bucket's first text only, and the groups that
hang together so hold every pair worth a comparison. A long footer or licence
fills single buckets with texts that have nothing else in common, so texts of
a crowded bucket must meet in a second band too. Alike ones do: a pair at
similarity 0.8 shares 13 of the 32 bands on average.

A group is compared in blocks of a bounded number of texts and bytes, each
text travelling once for each pair of blocks, and a task returns at most one
link for each of its texts. So no list of all pairs ever exists.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.llm.components import component_ids
from farelink.llm.sorted_groups import sorted_groups
from farelink.llm.text_arrays import find_words, hash_words, mix, shingle_hashes, text_blocks
from farelink.operators.joins import maybe_broadcast
from farelink.storage import run_dir, write_parquet

# A pair at similarity 0.8 misses all 32 bands of 4 minima once in 20 million.
BANDS, ROWS, BITS = 32, 4, 4
# Candidates estimated this far below the threshold are dropped: over five standard deviations.
MARGIN = 0.2
SHINGLE_WORDS = 5
# A bucket of more texts is crowded. Its texts meet again under the bucket's band and one of the next few bands.
# A pair at similarity 0.8 that has only crowded buckets misses these once in 90,000.
CROWDED, NEXT_BANDS = 16, 8
# Texts and bytes of a block on average; a task compares two blocks.
BLOCK_TEXTS, BLOCK_BYTES = 512, 32_000_000

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**63, (BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, (BANDS * ROWS, 1), dtype=np.uint64)


def _shingle_sets(batches: Iterable[pa.RecordBatch], text: str, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for rows, data, offsets in text_blocks(batches, text):
        found = find_words(data, offsets)
        hashes = hash_words(data, found)
        yield rows, [shingle_hashes(hashes[a:b], words) for a, b in zip(found.first, found.first[1:])]


def signatures(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands, sketch) for each row of ``docs``.

    ``set_a`` and ``set_b`` identify the shingle set; ``bands`` are the keys
    under which alike sets meet. Both, and the sketch, are null for an empty set.
    """

    def signature(s: np.ndarray) -> tuple:
        if not len(s):
            return 0, None, None, None, None
        low = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
        for at in range(0, len(s), 4096):
            np.minimum(low, (s[at:at + 4096] * _FACTORS + _SHIFTS).min(1), out=low)
        band = mix(np.arange(BANDS, dtype=np.uint64))
        for i in range(ROWS):
            band = mix(band + low[i::ROWS])
        kept = (low >> np.uint64(32)).astype(np.uint8) & (2**BITS - 1)
        a, b = (mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64) for salt in (3, 5))
        return len(s), int(a), int(b), band.view(np.int64), (kept[::2] << BITS | kept[1::2]).tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _shingle_sets(batches, "text", words):
            n, a, b, bands, sketch = zip(*map(signature, sets))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary")


def _estimated_likeness(sketches: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of all pairs of rows, corrected for bits that agree by chance."""
    same = np.zeros((len(sketches), len(sketches)), np.int32)
    for column in sketches.T:
        differ = column[:, None] ^ column[None, :]
        same += (differ < 16).astype(np.int8) + (differ & 15 == 0)
    return (same / (BANDS * ROWS) - 2.0**-BITS) / (1 - 2.0**-BITS)


def _intersections(sets: list[np.ndarray], columns: int = 1 << 14) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, from products of membership matrices."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    owner, code = owner[shared[code]], place[code[shared[code]]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(code, [low, low + columns])
        member = np.zeros((len(sets), columns), np.float32)
        member[owner[a:b], code[a:b] - low] = 1
        total += member @ member.T
    return total


def linked_to(ids: np.ndarray, texts: pa.Array, sketches: np.ndarray, words: int, percent: int) -> np.ndarray:
    """For each text the smallest id that it reaches over links among these texts."""
    likely = _estimated_likeness(sketches) >= percent / 100 - MARGIN
    some = np.flatnonzero(likely.sum(1) > 1)
    reach = ids.copy()
    if len(some):
        batch = pa.RecordBatch.from_arrays([texts.take(pa.array(some))], ["text"])
        sets = [s for _, block in _shingle_sets([batch], "text", words) for s in block]
        both = _intersections(sets)
        size = np.array(list(map(len, sets)))
        linked = likely[np.ix_(some, some)] & (100 * both >= percent * (size[:, None] + size[None, :] - both))
        np.fill_diagonal(linked, True)
        near, before = ids[some], None
        while before is None or (near != before).any():
            before = near
            near = np.where(linked, near[None, :], np.iinfo(np.int64).max).min(1)
        reach[some] = near
    return reach


def confirmed_links(tasks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (u, v) that connect what is linked within each task.

    ``tasks`` has ``task`` columns (component_id, low, high), ``doc_id``,
    ``sketch`` and ``text``.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        ids = rows["doc_id"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        reach = linked_to(ids, rows["text"].combine_chunks(), sketches, words, percent)
        far = reach != ids
        return pa.RecordBatch.from_arrays([pa.array(reach[far]), pa.array(ids[far])], ["u", "v"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(compare, sorted_groups(batches, ["component_id", "low", "high"]))

    return (tasks.select("component_id", "low", "high", "doc_id", "sketch", "text")
            .repartition("component_id", "low", "high").sortWithinPartitions("component_id", "low", "high")
            .mapInArrow(run, "u bigint, v bigint"))


def bucket_meetings(leaders: DataFrame) -> DataFrame:
    """Pairs (u, v) that connect the texts of ``leaders`` (doc_id, bands) that meet in a bucket, in a second band too if it is crowded."""

    def sized(members: DataFrame) -> DataFrame:
        return members.groupBy("band").agg(F.min("doc_id").alias("u"), F.count(F.lit(1)).alias("n")).where("n > 1")

    def meet(members: DataFrame, buckets: DataFrame) -> DataFrame:
        return members.join(buckets, "band").where("doc_id > u").select("u", F.col("doc_id").alias("v"))

    members = leaders.select("doc_id", F.posexplode("bands").alias("at", "band"))
    buckets = sized(members)
    second = F.transform(F.sequence(F.lit(2), F.lit(NEXT_BANDS)), lambda k: F.xxhash64("band", F.get("bands", (F.col("at") + k) % BANDS)))
    crowded = members.join(buckets.where(F.col("n") > CROWDED).select("band"), "band").join(leaders, "doc_id")
    # Alike texts mostly meet in the very next band.
    next_band = crowded.select("doc_id", F.xxhash64("band", F.get("bands", (F.col("at") + 1) % BANDS)).alias("band"))
    groups = component_ids(meet(members, buckets.where(F.col("n") <= CROWDED)).union(meet(next_band, sized(next_band))))
    grouped = (crowded.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("doc_id", "band", second.alias("finer"), F.coalesce("component_id", "doc_id").alias("group")))
    # Texts of a bucket that hang together by now need not meet again. The others, if they are few, name the finer bands that matter.
    largest = (grouped.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
               .agg(F.max_by("group", "n").alias("main"), (F.sum("n") - F.max("n")).alias("others")).where("others > 0"))
    named = (grouped.join(largest.where(F.col("others") <= CROWDED), "band").where(F.col("group") != F.col("main"))
             .groupBy("band").agg(F.flatten(F.collect_list("finer")).alias("named")))
    wanted = F.when(F.col("named").isNull(), F.col("finer")).otherwise(F.array_intersect("finer", "named"))
    finer = (grouped.join(largest.select("band"), "band").join(named, "band", "left").select("doc_id", F.explode(wanted).alias("band")))
    return groups.where("component_id < node").select(F.col("component_id").alias("u"), F.col("node").alias("v")).union(meet(finer, sized(finer)))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Two texts are linked when their sets of ``words``-word shingles satisfy
    100 * intersection >= ``percent`` * union; words are split at ASCII
    white space and A-Z is lower-cased. ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks the document of that
    id. A text of fewer words is one shingle. A text without words, and a row
    without id, is linked with nothing. Rows sharing an id count as one
    document, and all or none of them are kept.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near")
    table = write_parquet(signatures(docs, words), os.path.join(folder, "signatures"))
    valid = table.where("set_a is not null and doc_id is not null")
    classes = valid.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    copies = valid.join(classes.where("leader < last").drop("last"), ["set_a", "set_b"]).select(F.col("leader").alias("u"), F.col("doc_id").alias("v"))
    leaders = write_parquet(valid.join(classes.select(F.col("leader").alias("doc_id")).distinct(), "doc_id", "left_semi")
                            .dropDuplicates(["doc_id"]).select("doc_id", "bands", "sketch"), os.path.join(folder, "leaders"))
    meetings = bucket_meetings(leaders.select("doc_id", "bands")).distinct()
    groups = write_parquet(component_ids(meetings).withColumnRenamed("node", "doc_id"), os.path.join(folder, "groups"))
    # Only texts that meet another travel.
    texts = write_parquet(
        docs.select("doc_id", "text").join(maybe_broadcast(groups), "doc_id").dropDuplicates(["doc_id"])
        .join(leaders.select("doc_id", "sketch"), "doc_id"), os.path.join(folder, "texts"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES))
    sizes = texts.groupBy("component_id").agg(blocks.alias("blocks"))
    # A text meets every other block of its group; a group of one block has one task.
    others = F.when(F.col("blocks") == 1, F.array("block")).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), F.col("block")))
    tasks = (groups.join(sizes, "component_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
             .withColumn("other", F.explode(others))
             .select("component_id", "doc_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = confirmed_links(tasks.join(texts.drop("component_id"), "doc_id"), words, percent)
    groups = component_ids(copies.where("u < v").union(links)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component_id", "doc_id")
    return (table.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
