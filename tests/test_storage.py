"""Jobs write to a folder of the session's own where none is set."""

from __future__ import annotations

import subprocess
import sys

JOB = """
import sys
from pyspark.sql import SparkSession
from farelink.plans import jobs
from farelink.storage import shared_dir

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert jobs.build_trip_table(spark, sys.argv[1]).count() > 0
assert shared_dir(spark) == shared_dir(spark)
"""


def test_plain_local_session_runs_a_writing_job(small_dir):
    subprocess.run([sys.executable, "-c", JOB, small_dir], check=True, timeout=300)
