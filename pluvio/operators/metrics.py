"""Classification metrics as grouped aggregations.

Counts treat rain (1.0) as the positive class. The study's score is the F1
of label 0.0, no rain. Every metric is computed for many experiments at once
with one ``groupBy``; cells without rows are reported as zero rather than
missing, and an F1 is null only when its label never occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRY = 0.0
RAIN = 1.0


def usable_pairs(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose label and prediction are both 0.0 or 1.0 (null and NaN are left out)."""
    return df.filter(F.col(label).isin(DRY, RAIN) & F.col(prediction).isin(DRY, RAIN))


def confusion_counts(pairs: DataFrame, keys, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: ``tn``, ``fp``, ``fn``, ``tp`` (rain positive), from usable pairs."""
    y = F.col(label)
    p = F.col(prediction)
    return pairs.groupBy(*keys).agg(
        F.count_if((y == DRY) & (p == DRY)).alias("tn"),
        F.count_if((y == DRY) & (p == RAIN)).alias("fp"),
        F.count_if((y == RAIN) & (p == DRY)).alias("fn"),
        F.count_if((y == RAIN) & (p == RAIN)).alias("tp"),
    )


def dry_f1(tn="tn", fp="fp", fn="fn"):
    """F1 of no rain: ``2·tn / (2·tn + fp + fn)``, null when no row is dry."""
    tn, fp, fn = F.col(tn), F.col(fp), F.col(fn)
    return F.when(tn + fp > 0, 2 * tn / (2 * tn + fp + fn))


def rain_f1(tp="tp", fn="fn", fp="fp"):
    """F1 of rain: ``2·tp / (2·tp + fn + fp)``, null when no row is rainy."""
    tp, fn, fp = F.col(tp), F.col(fn), F.col(fp)
    return F.when(tp + fn > 0, 2 * tp / (2 * tp + fn + fp))


def confusion_cells(counts: DataFrame, keys) -> DataFrame:
    """Four rows per group: ``actual``, ``predicted``, ``n``, empty cells included."""
    cells = [
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
        for a, p, c in ((DRY, DRY, "tn"), (DRY, RAIN, "fp"), (RAIN, DRY, "fn"), (RAIN, RAIN, "tp"))
    ]
    return counts.select(*keys, F.inline(F.array(*cells)))


def f_measure_by_label(counts: DataFrame, keys) -> DataFrame:
    """Two rows per group, one per label: actual, predicted, correct and F1."""
    rows = [
        F.struct(
            F.lit(DRY).alias("label"),
            (F.col("tn") + F.col("fp")).alias("actual"),
            (F.col("tn") + F.col("fn")).alias("predicted"),
            F.col("tn").alias("correct"),
        ),
        F.struct(
            F.lit(RAIN).alias("label"),
            (F.col("fn") + F.col("tp")).alias("actual"),
            (F.col("fp") + F.col("tp")).alias("predicted"),
            F.col("tp").alias("correct"),
        ),
    ]
    long = counts.select(*keys, F.inline(F.array(*rows)))
    return long.withColumn(
        "f1",
        F.when(F.col("actual") > 0, 2 * F.col("correct") / (F.col("actual") + F.col("predicted"))),
    )


def score_row(counts: DataFrame, keys) -> DataFrame:
    """Counts with ``n_test`` and the no-rain F1."""
    return counts.select(
        *keys,
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_test"),
        "tn",
        "fp",
        "fn",
        "tp",
        dry_f1().alias("f1"),
    )
