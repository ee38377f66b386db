"""Train/test splits of the modelling table.

The default split is keyed: a row's side depends only on a hash of its key
and a seed, so every model, feature set and target sees the same holdout,
and the result does not depend on row order or partitioning. It is a plain
projection (no sort, no shuffle). A random split serves tables without a
usable key, and a grouped split keeps whole stations on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions import md5_bucket

TRAIN = "train"
TEST = "test"

# Copies of one row that a single task draws.
COPIES_AT_ONCE = 10_000


def keyed_side(key: Column | str, seed: int = 200, fraction: float = 0.8) -> Column:
    """``'train'`` when the md5 bucket of ``'<seed>:<key>'`` lies below ``10000 × fraction``."""
    return F.when(md5_bucket(seed, key) < F.lit(10000 * fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))


def keyed_split(df: DataFrame, key: str = "row_id", seed: int = 200, fraction: float = 0.8) -> DataFrame:
    """Add ``split`` from each row's key; rows with a null key are refused."""
    return df.withColumn(
        "split",
        F.when(F.col(key).isNull(), F.raise_error(F.lit(f"keyed_split: null {key}"))).otherwise(
            keyed_side(key, seed, fraction)
        ),
    )


def random_split(df: DataFrame, weight: float = 0.8, seed: int = 200) -> DataFrame:
    """Add ``split``: each row lands in train independently with probability ``weight``.

    The draw is a hash of the row's content and of its number among equal rows, so it is
    the same however the table is partitioned or ordered, and copies are drawn one by one.
    Equal rows are counted before they are shuffled and written out again afterwards, in
    portions, so that no task holds or sends all copies of a row.
    """
    columns = [df[c] for c in df.columns]
    counted = df.groupBy(F.struct(*columns).alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    portions = counted.select("row", "copies", F.explode(F.expr(f"sequence(0, copies - 1, {COPIES_AT_ONCE})")).alias("first"))
    last = F.least(F.col("copies"), F.col("first") + COPIES_AT_ONCE) - 1
    numbered = portions.repartition("row", "first").select("row", F.explode(F.sequence("first", last)).alias("number"))
    fields = [F.col("row")[c] for c in df.columns]
    # Hashes pass over nulls, so where these stand is hashed as well.
    drawn = F.xxhash64(F.lit(seed), "number", F.array(*[f.isNull() for f in fields]), *fields)
    share = drawn.bitwiseAND((1 << 53) - 1) / float(1 << 53)
    return numbered.select("row.*", F.when(share < weight, F.lit(TRAIN)).otherwise(F.lit(TEST)).alias("split"))


def grouped_split(df: DataFrame, group: str, seed: int = 200, fraction: float = 0.8) -> DataFrame:
    """Add ``split`` by hashing a group key, so a group never spans both sides."""
    return df.withColumn("split", keyed_side(group, seed, fraction))


def split_balance(split_rows: DataFrame, targets) -> DataFrame:
    """Per side and target: rows, usable labels (0.0 or 1.0), rain rows and rain share."""
    grouped = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            agg
            for t in targets
            for agg in (
                F.count_if(F.col(t).isin(0.0, 1.0)).alias(f"{t}__usable"),
                F.count_if(F.col(t) == 1.0).alias(f"{t}__rain"),
            )
        ],
    )
    rows = [
        F.struct(
            F.lit(t).alias("target"),
            F.col(f"{t}__usable").alias("usable"),
            F.col(f"{t}__rain").alias("rain"),
        )
        for t in targets
    ]
    long = grouped.select("split", "rows", F.inline(F.array(*rows)))
    return long.select(
        "split",
        "target",
        "rows",
        "usable",
        "rain",
        F.when(F.col("usable") > 0, F.col("rain") / F.col("usable")).alias("rain_share"),
    )
