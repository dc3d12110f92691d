"""Where jobs write intermediate and output tables.

Jobs that write read the shared folder named by the session setting
``spark.checkpoint.dir`` (set on a cluster to a location every executor
can reach) and take a fresh subfolder per run, so reruns never clash and
nothing outside the run's own folder is ever removed. Only a session
whose master is local, and so has a single machine, may run without the
setting; it is then given a new folder of its own under the system's
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when a cluster session names none; a local session without the
    setting gets a new scratch folder, kept by its Spark context for reuse.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farelink-"))
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), "farelink", f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session reaches it through."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a folder this run owns) and return the table read back.

    Reading back cuts the lineage: later steps start from the written
    files, so a lost executor costs a re-read, not a recomputation. The
    schema is given, as a partitioned write of no rows leaves no file to infer it from.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows of ``schema``, as a constant that the optimizer can drop from a plan."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).where(F.lit(False)).select(*columns)


class CommittedTables:
    """Tables under ``root`` that grow by whole commits.

    An attempt writes its part of every table into folders of its own. One
    commit row then shows all of them to readers at once. An attempt that
    stops before that row, even while Spark publishes its files, stays
    invisible, and its work is done again by a new attempt.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _commits(self) -> DataFrame | None:
        path = os.path.join(self.root, "commits")
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema("work string, attempt string").parquet(path)

    def has_commits(self) -> bool:
        """Whether any work has been committed."""
        return self._commits() is not None

    def is_committed(self, work: str) -> bool:
        """Whether the piece of work named ``work`` has been committed."""
        commits = self._commits()
        return commits is not None and not commits.where(F.col("work") == work).isEmpty()

    def write(self, df: DataFrame, name: str, attempt: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write one attempt's part of table ``name`` and return it read back."""
        return write_parquet(df, os.path.join(self.root, name, f"attempt={attempt}"), partition_by)

    def commit(self, work: str, attempt: str) -> None:
        """Show everything that ``attempt`` wrote. The row is one file, so it is there or not."""
        row = self.spark.range(1).coalesce(1).select(F.lit(work).alias("work"), F.lit(attempt).alias("attempt"))
        row.write.mode("append").parquet(os.path.join(self.root, "commits"))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The committed rows of table ``name``; none before the first commit."""
        path, commits = os.path.join(self.root, name), self._commits()
        if commits is None or not path_exists(self.spark, path):
            return empty_table(self.spark, schema)
        # Should two attempts at the same work both commit, one of them counts.
        chosen = commits.groupBy("work").agg(F.min("attempt").alias("attempt")).select("attempt")
        table = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("attempt", T.StringType())]))
        return table.parquet(path).join(chosen, "attempt", "left_semi").select(*schema.fieldNames())


def new_attempt() -> str:
    """A name for one attempt at a piece of work."""
    return uuid.uuid4().hex
