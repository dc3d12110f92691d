"""Trip CSV files loaded as they land, once each.

Files land as Parquet files of lines (``file_id``, ``line_no``, ``line``).
A CSV file may be spread over several of them, which may land in any order and
more than once. Each micro-batch

1. stores the lines that no earlier batch had, by ``file_id`` and ``line_no``;
2. takes those whose header is known, and lines that waited for a header now
   here, and parses and classifies them as the batch CSV ingest does;
3. writes the lines and their classes, and shows both by one commit. A batch
   that stopped before its commit left nothing visible and runs again; one
   that committed is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelink.storage import CommittedTables, new_attempt
from farelink.schema import RAW_COLUMNS, RAW_FIELDS
from farelink.sources.csv_lines import classified_lines
from farelink.streaming.batches import landed_files, run_batches

LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

_CLASSIFIED_SCHEMA = T.StructType(
    list(LINE_SCHEMA.fields) + [T.StructField(name, dtype, True) for name, dtype in RAW_FIELDS]
    + [T.StructField("kind", T.StringType(), True), T.StructField("reason", T.StringType(), True)]
)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of line files landing under ``path`` (a folder, glob or single file)."""
    return landed_files(spark, path, LINE_SCHEMA, max_files_per_trigger)


class CsvIngestJob:
    """Loads landed CSV line files into the raw and quarantine tables under ``out``."""

    def __init__(self, out: str):
        self.out = out

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to run again for the same ``batch_id``."""
        tables, work, attempt = CommittedTables(batch.sparkSession, self.out), str(batch_id), new_attempt()
        if tables.is_committed(work):
            return
        earlier = tables.read("lines", LINE_SCHEMA)
        new = batch.select("file_id", "line_no", "line").dropDuplicates(["file_id", "line_no"])
        new = tables.write(new.join(earlier, ["file_id", "line_no"], "left_anti"), "lines", attempt)
        classified = classified_lines(self._readable(new, earlier), keep_text=True)
        tables.write(classified.select(*_CLASSIFIED_SCHEMA.fieldNames()), "classified", attempt, partition_by=("kind",))
        tables.commit(work, attempt)

    @staticmethod
    def _readable(new: DataFrame, earlier: DataFrame) -> DataFrame:
        """The lines that this batch makes readable, with the header of each of their files.

        A file may arrive in parts and in any order. Lines wait for their
        header, and a header that came before is read again with later lines.
        """
        header = F.col("line_no") == 1
        opened = new.where(header).select("file_id")
        ready = new.join(opened, "file_id", "left_semi")
        known = earlier.where(header)
        later = new.join(known.select("file_id"), "file_id", "left_semi")
        return (ready.unionByName(earlier.join(opened, "file_id", "left_semi"))
                .unionByName(later).unionByName(known.join(later.select("file_id"), "file_id", "left_semi")))

    def run(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the stream from ``source``; with ``available_now`` it stops when the input is consumed."""
        return run_batches(source, self.process, checkpoint, available_now)


def _classified(spark: SparkSession, out: str, kind: str) -> DataFrame:
    return CommittedTables(spark, out).read("classified", _CLASSIFIED_SCHEMA).where(F.col("kind") == kind)


def loaded_rows(spark: SparkSession, out: str) -> DataFrame:
    """The raw table: file_id, line_no and the 18 raw columns of every loaded line."""
    return _classified(spark, out, "loaded").select("file_id", "line_no", *RAW_COLUMNS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines: file_id, line_no, line and reason."""
    return _classified(spark, out, "quarantined").select("file_id", "line_no", "line", "reason")
