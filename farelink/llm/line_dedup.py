"""Repeated lines across documents: keep a line only in the first document holding it.

Lines are compared by key: the line without the ASCII white space at its
ends and with A-Z lower-cased. Only 128-bit hashes of keys travel, never
text. They are range-partitioned, sorted by document and position inside
each partition, and the first document of a key is read off as the rows
stream by. The outcome is a sparse bitmap of dropped lines per document,
which is then applied to the text.

A key holding more than one part in ``HOT_SHARE`` of all lines would weigh
down its partition. There are fewer than ``HOT_SHARE`` such keys; their
first document comes from a pre-aggregated minimum and is broadcast.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelink.storage import run_dir, write_parquet

# A key is hot when it holds more than 1/HOT_SHARE of the lines; so fewer than HOT_SHARE keys are.
HOT_SHARE = 65_536
MIN_CHARS = 10
_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: str) -> F.Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, version, line_no, k1, k2) of every line whose key has at least ``min_chars`` code points.

    ``version`` is a hash of the whole text. It tells apart rows that share
    an id but not a text.
    """
    key = F.btrim(F.translate("line", _UPPER, _LOWER), F.lit(_SPACE))
    return (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines("text")).alias("line_no", "line"))
        .select("doc_id", "version", "line_no", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "version", "line_no", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))
    )


def dropped_line_bitmaps(lines: DataFrame) -> DataFrame:
    """(doc_id, version, words): per document the non-zero 64-bit words of its bitmap of dropped lines.

    ``words`` is an array of (word, bits); bit b of word w is line 64w + b.
    A document that keeps every line has no row. ``lines`` is read several
    times, so it should be a written table.
    """
    hot_rows = lines.count() // HOT_SHARE + 1
    hot = (lines.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc"))
           .where(F.col("n") > hot_rows).drop("n"))
    in_order = Window.partitionBy("k1", "k2").orderBy("doc_id", "line_no")
    common = (lines.join(F.broadcast(hot), ["k1", "k2"], "left_anti").repartitionByRange("k1")
              .withColumn("first_doc", F.first("doc_id").over(in_order)))
    dropped = (common.unionByName(lines.join(F.broadcast(hot), ["k1", "k2"]))
               .where(F.col("doc_id") > F.col("first_doc")))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("line_no") % 64)
    return (
        dropped.repartition("doc_id", "version")
        .groupBy("doc_id", "version", F.shiftright("line_no", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "version").agg(F.collect_list(F.struct("word", "bits")).alias("words"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every row of ``docs`` with its repeated lines gone from ``text``, and ``n_lines`` and ``n_dropped``.

    A line goes when its key has at least ``min_chars`` code points and also
    stands in a document with a smaller ``doc_id``. The smallest document
    keeps all its lines, repeats included. The other lines are joined by
    ``\\n``; ``n_lines`` counts lines before dropping.

    A null or empty text is one empty line. A row without ``doc_id`` keeps
    its text and takes no part. Rows sharing a ``doc_id`` count as one
    document. Other columns pass through; ``n_lines`` and ``n_dropped``
    replace columns of those names. An empty table gives an empty table.
    """
    lines = write_parquet(line_hashes(docs, min_chars), run_dir(docs.sparkSession, "lines"))
    bitmaps = dropped_line_bitmaps(lines).select(F.col("doc_id").alias("id"), "version", "words")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    gone = F.expr("flatten(transform(words, w -> filter(transform(sequence(0, 63), b -> "
                  "if(getbit(w.bits, b) = 1, int(w.word * 64 + b), null)), p -> p is not null)))")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    # The array of lines is bound to a lambda variable so that it is split once for each text.
    kept = F.transform(F.array(_lines("row.text")), lambda parts: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone")), lambda i: parts[i]), "\n"))[0]
    done = (
        rows.join(bitmaps, ["id", "version"], "left").withColumn("gone", gone)
        .select("row", F.when(F.col("gone").isNull(), text).otherwise(kept).alias("kept"),
                F.size(_lines("row.text")).cast("bigint").alias("lines"),
                F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("dropped"))
    )
    own = [F.col("kept").alias("text") if c == "text" else F.col("row")[c].alias(c)
           for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*own, F.col("lines").alias("n_lines"), F.col("dropped").alias("n_dropped"))
