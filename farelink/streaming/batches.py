"""How streams of landed Parquet files are cut into batches and how these are run.

A batch costs some fixed time, so files that wait are taken together, up to a
size. A long backlog then takes few batches, however small its files are.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Most bytes of waiting files in one batch. A larger file is a batch of its own.
MAX_BATCH_BYTES = 1 << 30

_ADAPTIVE = "spark.sql.adaptive.enabled"


def landed_files(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files landing under ``path``, a folder, a glob, or a single file.

    A batch takes ``MAX_BATCH_BYTES`` of them, or ``max_files_per_trigger``
    files if that is given. The file source takes only folders and globs, so
    a single file is named by a glob that matches just itself.
    """
    if not os.path.isdir(path) and os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_batches(source: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Start a stream that gives every batch of ``source`` to ``process``.

    With ``available_now`` it stops when the input is consumed. Spark turns
    adaptive execution off in a stream's session. What ``process`` does with a
    batch is ordinary batch work, so it runs with the setting of the session
    that starts the stream.
    """
    adaptive = source.sparkSession.conf.get(_ADAPTIVE)

    def planned(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, adaptive)
        try:
            process(batch, batch_id)
        finally:
            conf.set(_ADAPTIVE, before)

    writer = source.writeStream.foreachBatch(planned).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
