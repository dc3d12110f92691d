"""Mixing sources to target weights along a low-discrepancy schedule.

The documents of each source are put in a fixed random order and their
words are cut into blocks of equal length. The schedule is a row of slots,
each filled by one block: slot k looks up the point frac(k / golden ratio)
in the cumulative shares of the sources, so that every stretch of the
schedule holds the sources in nearly their target proportions. The j-th
slot of a source takes its j-th block, beginning again after the last.

Ranks and running sums inside a source are built from two levels (a bounded
number of shelves per source, then rows inside a shelf), so a source that
holds a third of the corpus is never gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelink.llm.text_arrays import free_name
from farelink.operators.ordering import with_global_rank
from farelink.storage import run_dir, write_parquet

WORD = r"[^\x20\x09-\x0D]+"
# Words in a block, and shelves that split each source and the schedule.
BLOCK_WORDS = 256
SHELVES = 1024
_GOLDEN = 0.6180339887498949
# The fraction of 2**20 divided by the golden ratio.
_GOLDEN_HIGH = 0.607787409740351


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target): how many words the mix takes of each source.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null
    last, get ``weights`` in turn and divide ``share`` times all words by
    them. No source gives more than ``most`` times its size; what it cannot
    give is shared again by weight among the others.
    """
    spark = sizes.sparkSession
    ranked = with_global_rank(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                              [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    table = write_parquet(ranked.select("source", "source_size", weight.alias("weight")), run_dir(spark, "sources"))
    cap = F.col("source_size") * most
    words = table.agg(F.sum("source_size")).first()[0] or 0
    # Words for one unit of weight. It rises until no further source reaches its cap.
    level = -1.0
    while True:
        full = cap <= F.col("weight") * level
        given, free = table.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        new = (words * share - given) / free if free else level
        if new <= level:
            break
        level = new
    return table.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def _running_sum(df: DataFrame, group: list[str], shelf: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group that come before, by shelf and then ``order``."""
    before = Window.partitionBy(*group).orderBy(shelf).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*group, shelf).agg(F.sum(amount).alias("_amount"))
               .select(*group, shelf, F.coalesce(F.sum("_amount").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(*group, shelf).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(offsets, [*group, shelf]).withColumn(name, F.col(name) + F.col("_offset")).drop("_offset", shelf))


def _golden_point(k: Column) -> Column:
    """frac(k / golden ratio), in two parts so that a double keeps the fraction exact enough for large k."""
    return (F.shiftright(k, 20) * _GOLDEN_HIGH + k.bitwiseAND(F.lit(2**20 - 1)) * _GOLDEN) % 1.0


def slot_schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(slot, src, pass_no, block, words): which block of which source fills each slot of the mix.

    ``sources`` is a written table with ``src``, ``source_size`` and
    ``target``. Every source ends exactly at its target, its last slot being
    cut. ``pass_no`` counts how often the source began again.
    """
    spark = sources.sparkSession
    size, goal = F.col("source_size"), F.col("goal")
    needed = (
        sources.withColumn("goal", F.round("target").cast("bigint")).where((size > 0) & (goal > 0))
        .withColumn("blocks", F.ceil(size / block_words))
        .withColumn("slots", F.floor(goal / size) * F.col("blocks") + F.ceil((goal % size) / block_words))
        .select("src", "source_size", "goal", "blocks", "slots")
    )
    total = needed.agg(F.sum("slots")).first()[0] or 0
    shares = _running_sum(needed.withColumn("shelf", F.pmod("src", F.lit(SHELVES))), [], "shelf", ["src"], F.col("slots"), "low")
    # Shares and points meet in cells, as a range join would compare every point with every source.
    cell = total // (4 * SHELVES) + 1
    high = F.col("low") + F.col("slots")
    shares = shares.select("src", "low", high.alias("high"), F.explode(
        F.sequence(F.floor(F.col("low") / cell), F.floor((high - 1) / cell))).alias("cell"))
    points = spark.range(total).select(F.col("id").alias("slot"), F.floor(_golden_point(F.col("id")) * total).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") / cell)).join(shares, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "src", F.floor(F.col("slot") / (total // SHELVES + 1)).alias("shelf"))
    )
    drawn = write_parquet(_running_sum(drawn, ["src"], "shelf", ["slot"], F.lit(1), "turn"), run_dir(spark, "slots"))
    # The points miss a source's share by a few slots at most; those follow at the end.
    have = drawn.groupBy("src").agg(F.count(F.lit(1)).alias("have"))
    late = (needed.join(have, "src", "left").withColumn("have", F.coalesce("have", F.lit(0)))
            .where(F.col("have") < F.col("slots"))
            .select("src", F.explode(F.sequence("have", F.col("slots") - 1)).alias("turn"))
            .select((F.lit(total) + F.pmod(F.xxhash64("src", "turn"), F.lit(2**40))).alias("slot"), "src", "turn"))
    turns = drawn.select("slot", "src", "turn").unionByName(late).join(needed, "src").where(F.col("turn") < F.col("slots"))
    pass_no, block = F.floor(F.col("turn") / F.col("blocks")), F.col("turn") % F.col("blocks")
    words = F.least(F.lit(block_words), size - block * block_words, goal - pass_no * size - block * block_words)
    return turns.select("slot", "src", pass_no.alias("pass_no"), block.alias("block"), words.alias("words"))


@dataclass
class Mix:
    """A mix: per document what it gives (``documents``), and the schedule as pieces of documents (``pieces``)."""

    documents: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, seed: int = 7) -> Mix:
    """Mix the documents of all sources so that each source gives its target number of words.

    ``documents`` has a row for each input row: ``doc_id``, ``size``,
    ``source``, ``source_size``, ``target`` and ``taken`` (words that the
    mix takes, repeats counted; at most ``most`` times ``size``). ``pieces`` has a row for each piece of a document in
    a slot: ``slot``, ``row_id``, ``doc_id``, ``pass_no`` and ``words``.

    Null and empty texts have size 0 and give nothing. Null sources form a
    source of their own, last in order. Rows sharing an id are separate
    documents. The result depends on the rows and ``seed`` only.
    """
    spark = docs.sparkSession
    sizes = write_parquet(
        docs.select("doc_id", "source", word_count("text").alias("size")).withColumn("row_id", F.monotonically_increasing_id()),
        run_dir(spark, "sizes"))
    targets = write_parquet(source_targets(sizes, weights, share, most)
                            # An id for joins, as null is a source too.
                            .withColumn("src", F.xxhash64(F.col("source").isNull(), "source")), run_dir(spark, "targets"))
    stream = (sizes.where("size > 0").withColumn("src", F.xxhash64(F.col("source").isNull(), "source"))
              .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("shelf", F.pmod("order", F.lit(SHELVES)))
              .select("src", "shelf", "order", "doc_id", "row_id", "size"))
    stream = _running_sum(stream, ["src"], "shelf", ["order", "doc_id", "size"], F.col("size"), "start")
    end = F.col("start") + F.col("size")
    parts = stream.select("src", "row_id", "doc_id", "start", end.alias("end"), F.explode(
        F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    begin = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    stop = F.least(F.col("end") - F.col("block") * block_words, F.col("words"))
    pieces = (
        slot_schedule(targets, block_words).join(parts, ["src", "block"]).where(stop > begin)
        .select("slot", "row_id", "doc_id", "pass_no", (stop - begin).alias("words"))
    )
    taken = pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
    documents = (
        sizes.withColumn("src", F.xxhash64(F.col("source").isNull(), "source"))
        .join(targets.drop("source"), "src").join(taken, "row_id", "left")
        .select("row_id", "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
    return Mix(documents, pieces)


def mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: once for each pass, the text of the last pass cut to the words taken.

    Documents that the mix doesn't take have no row. Rows without id pass
    unchanged, and rows sharing an id all follow one of them.
    """
    names = [free_name(docs, c) for c in ("_size", "_taken", "_pass")]
    size, taken, turn = map(F.col, names)
    share = mix.documents.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "size", "taken").toDF("doc_id", *names[:2])
    # Cut before the white space that follows a word, so that each part holds one word.
    parts = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    rest = F.array_join(F.slice(parts, F.lit(1), (taken % size).cast("int")), "")
    passes = F.when(F.col("doc_id").isNull(), 1).otherwise(F.coalesce(F.ceil(taken / F.nullif(size, F.lit(0))), F.lit(0)))
    return (
        docs.join(share, "doc_id", "left").withColumn(names[2], F.explode(F.sequence(F.lit(0), passes.cast("int"))))
        .where(turn > 0)
        .withColumn("text", F.when(turn * size > taken, rest).otherwise(F.col("text")))
        .select(*docs.columns)
    )
