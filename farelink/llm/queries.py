"""The corpus operators applied to whole tables of a folder, with the parameters they are run with in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelink.llm import boilerplate, byte_bpe, fingerprints, infilling, line_dedup, mixing, near_duplicates, near_vectors, packing, passages, token_counts, toxicity, vector_codes
from farelink.operators.ordering import with_global_rank
from farelink.sources.tables import read_table
from farelink.storage import run_dir, write_parquet


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _held_out(doc_id: str) -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labels outside the held-out fifth."""
    docs = _documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~_held_out("doc_id")).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, labels))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces and tokens of every document under the unigram model of the byte-level vocabulary."""
    return token_counts.count_tokens(_documents(spark, folder), byte_bpe.default_vocabulary())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    vocabulary = byte_bpe.default_vocabulary()
    encoded = byte_bpe.encode(_documents(spark, folder).select("doc_id", "text"), vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack_documents(_documents(spark, folder), byte_bpe.default_vocabulary())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what it keeps."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    mix = mixing.mix_sources(_documents(spark, folder))
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), words=4)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return near_vectors.near_vector_groups(read_table(spark, folder, "embeddings"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    In the edited version the last quarter is replaced by the beginning of
    the next document, the first following the last.
    """
    docs = _documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    work = run_dir(spark, "fingerprints")
    order = write_parquet(with_global_rank(docs.select("doc_id", F.char_length("text").alias("n_chars")), [F.col("doc_id")]),
                          os.path.join(work, "order"))
    n = order.count()
    # Ranks count from 1; the document before the first is the last.
    before = order.select((F.col("rank") % n + 1).alias("rank"), F.col("doc_id").alias("before"), F.floor(F.col("n_chars") / 4).alias("cut"))
    placed = docs.join(order.join(before, "rank").select("doc_id", "before", "cut", "n_chars").hint("merge"), "doc_id")
    heads = placed.select(F.col("before").alias("doc_id"), F.col("doc_id").alias("next"), F.left("text", F.col("cut")).alias("head"))
    # Merge joins leave all of a document in one task, where its words are counted.
    kept = F.left("text", F.col("n_chars") - F.floor(F.col("n_chars") / 4))
    edited = placed.join(heads.hint("merge"), "doc_id").select("doc_id", "next", "text", F.concat(kept, "head").alias("edited"))
    prints = fingerprints.fingerprints(edited, "doc_id", ["text", "edited"]).withColumnsRenamed({"text": "print", "edited": "edited_print"})
    table = write_parquet(edited.select("doc_id", "next", F.sha2("edited", 256).alias("edited_sha256")).join(prints, "doc_id", "left")
                          .join(order.select("doc_id", "n_chars"), "doc_id"), os.path.join(work, "prints"))
    following = table.select(F.col("doc_id").alias("next"), F.col("print").alias("next_print"))
    own, other, after = F.col("print"), F.col("edited_print"), F.col("next_print")
    return table.join(following, "next").select(
        "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), "edited_sha256", fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(other).alias("edited_fingerprint"), fingerprints.likeness(own, other).alias("near_edited"),
        fingerprints.likeness(own, after).alias("near_next"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document loses to passages of earlier documents, and a digest of what it keeps."""
    kept = passages.drop_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of 8 bytes for every embedding, with what they lose for the vector and for its label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    digits = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    return vector_codes.with_label_error(codes).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for infilling, with digests of the result and of the text restored from it."""
    return infilling.infill_digests(_documents(spark, folder)).select(
        "doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether enough of its lines are content."""
    docs = _documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~_held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    rated = boilerplate.rate(docs.select("doc_id", "text"), boilerplate.train(docs, labels))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")
