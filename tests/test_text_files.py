"""Lines, names and numbers of text files, and tables stored as folders. All rows are made up."""

import os
import shutil

from pyspark.sql import functions as F

from pluvio.functions import parse_whole_number
from pluvio.jobs import stream_jobs


def test_whole_numbers_are_exact(spark):
    texts = ["9007199254740993", "9223372036854775807", "9223372036854775808", "1.0", "1.5", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_whole_number("t").alias("n")).collect()
    assert [r.n for r in rows] == [9007199254740993, 9223372036854775807, None, 1, None, None, None]


def test_stream_reads_folders_and_resumes(spark, data_dir, scratch):
    table = os.path.join(data_dir, "sf0.001", "observations.parquet")
    folder = f"{scratch}/tables/observations.parquet"
    os.makedirs(folder)
    shutil.copyfile(table, f"{folder}/part-1.parquet")
    rows = spark.read.parquet(table).count()
    first = stream_jobs.stream_null_audit(spark, f"{scratch}/tables").agg(F.max("rows")).first()[0]
    shutil.copyfile(table, f"{folder}/part-2.parquet")
    second = stream_jobs.stream_null_audit(spark, f"{scratch}/tables").agg(F.max("rows")).first()[0]
    assert (first, second) == (rows, 2 * rows)
