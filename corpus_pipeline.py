"""From raw documents to token ids: five stages, each working on all that the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelink.llm import byte_bpe, line_dedup, mixing, near_duplicates, toxicity
from farelink.sources.tables import read_table
from farelink.storage import run_dir, write_parquet


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts now are."""
    return docs.withColumn("n_chars", F.char_length(F.coalesce("text", F.lit(""))).cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones finds more likely clean than toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs, labels)
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return _with_length(line_dedup.drop_repeated_lines(docs)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest id."""
    copies = near_duplicates.near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and as far, as the mix of sources takes them."""
    return _with_length(mixing.mixed_texts(docs, mixing.mix_sources(docs))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers, and their number."""
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "text"), byte_bpe.default_vocabulary())
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``. Each result is written and read again for the next stage."""
    folder = run_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, sf_dir), os.path.join(folder, str(i)))
    return docs
