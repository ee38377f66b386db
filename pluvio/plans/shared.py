"""Shared storage and size-checked joins.

Jobs that cut lineage or keep durable state write under the folder that the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Small lookup tables are broadcast only after their row count has been
measured; beyond the limit the join stays a shuffle join.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Limits under which a measured lookup table is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: ``spark.checkpoint.dir``.

    The configured folder itself is returned, not the folder with a random name
    that Spark makes in it for each application, so that a restarted application
    finds the state it left. Raises when the session names none; a local machine
    folder would not be visible to other executors, so this never picks one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    root = root or context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder: ``<spark.checkpoint.dir>/pluvio/<parts...>``."""
    return "/".join([shared_root(spark), "pluvio", *parts])


def fresh_shared_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run's output."""
    return shared_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """The table written as Parquet, with the writer's options, to a new shared folder and read back.

    This cuts the lineage: a later failure rereads the files instead of
    repeating the work. The files stay until the shared folder is cleared.
    """
    path = fresh_shared_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with a derived lookup table, broadcasting it only when measured small.

    ``small`` is checkpointed to the shared folder (so its lineage is cut and a
    lost executor does not recompute it) and measured: its rows and its
    approximate size. Within
    ``max_rows`` and :data:`BROADCAST_BYTE_LIMIT` it is broadcast, otherwise the
    join is left to the planner as a shuffle join.
    """
    small = small.checkpoint(eager=True)
    rows, size = measure(small)
    if rows <= max_rows and size <= BROADCAST_BYTE_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)


def measure(df: DataFrame) -> tuple:
    """``(rows, approximate bytes)`` of a table as Spark holds it in memory, in one aggregation job."""
    width = F.lit(8 * len(df.columns) + 16)
    for field in df.schema.fields:
        width = width + _extra_width(F.col(field.name), field.dataType)
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"])


def _extra_width(value, data_type):
    """Bytes that a value takes beyond the eight of its slot."""
    kind = data_type.typeName()
    if kind in ("string", "binary"):
        return F.coalesce(F.octet_length(value), F.lit(0))
    if kind == "array":
        per_item = F.lit(8)
        if data_type.elementType.typeName() in ("string", "binary", "array", "struct"):
            total = F.aggregate(value, F.lit(0), lambda n, x: n + 8 + _extra_width(x, data_type.elementType).cast("int"))
            return F.coalesce(total, F.lit(0))
        return F.coalesce(F.size(value) * per_item, F.lit(0))
    if kind == "struct":
        total = F.lit(8 * len(data_type.fields))
        for field in data_type.fields:
            total = total + _extra_width(value[field.name], field.dataType)
        return total
    return F.lit(0)


def committed_folders(spark: SparkSession, pattern: str) -> list:
    """Folders matching a glob whose write job committed (they hold ``_SUCCESS``), sorted.

    Listing goes through the Hadoop file system of the path, so it works for
    any store the cluster reads.
    """
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(pattern.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(marker) or []
    return sorted(str(s.getPath().getParent().toString()) for s in statuses)


def write_in_place(df: DataFrame, place: str, write) -> None:
    """Replaces the folder ``place`` by what ``write(writer, path)`` writes of the table.

    The new files are written beside the folder under a hidden name. Only when the
    write has ended well do two renames put them in its place, so readers of the
    folder find all of the old table or all of the new one, and a run that fails
    leaves the old one. Nothing is deleted: the folder that was there stays beside
    the new one as ``.<name>-before-<time>``. If a run was killed just between the two
    renames, the next one first puts the old folder back.
    """
    spark = df.sparkSession
    parent, name = place.rstrip("/").rsplit("/", 1)
    stamp = f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    there, new, old = path(place), path(f"{parent}/.{name}-new-{stamp}"), path(f"{parent}/.{name}-before-{stamp}")
    fs = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(there):
        left = sorted(str(s.getPath().toString()) for s in fs.globStatus(path(f"{parent}/.{name}-before-*")) or [])
        if left:
            fs.rename(path(left[-1]), there)
    write(df.write.mode("errorifexists"), str(new.toString()))
    replaces = fs.exists(there)
    if replaces and not fs.rename(there, old):
        raise OSError(f"could not move {there} aside")
    if not fs.rename(new, there):
        if replaces:
            fs.rename(old, there)
        raise OSError(f"could not move the new table to {there}")
