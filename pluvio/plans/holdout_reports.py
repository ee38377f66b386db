"""Reports over holdout rows scored by many study runs.

A scored row is named by ``(run_id, spec_id, row_id)``; exact re-deliveries
count once. Every report starts from the per-(run, spec) confusion counts,
which one ``groupBy`` computes for all runs and experiments together, with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.metrics import (
    DRY,
    RAIN,
    confusion_cells,
    confusion_counts,
    dry_f1,
    f_measure_by_label,
    rain_f1,
)

KEY = ("run_id", "spec_id", "row_id")
RUN_SPEC = ("run_id", "spec_id")
SPEC_META = ("model", "target", "feature_set")


def distinct_scored(scored: DataFrame) -> DataFrame:
    """One row per ``(run_id, spec_id, row_id)``: re-delivered copies removed."""
    return scored.dropDuplicates(list(KEY))


def run_spec_counts(scored: DataFrame) -> DataFrame:
    """``tn, fp, fn, tp`` per (run, spec) present; unusable rows count nowhere."""
    return confusion_counts(distinct_scored(scored), list(RUN_SPEC))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Four cells per (run, spec): actual, predicted and the row count, zeros included."""
    return confusion_cells(run_spec_counts(scored), list(RUN_SPEC))


def f_measure(scored: DataFrame) -> DataFrame:
    """F1 of each label per (run, spec); null where the label never occurs."""
    return f_measure_by_label(run_spec_counts(scored), list(RUN_SPEC))


def holdout_scores(scored: DataFrame, specs: DataFrame) -> DataFrame:
    """The study's score table per (run, spec): metadata, four counts, no-rain F1."""
    counts = run_spec_counts(scored)
    meta = F.broadcast(specs.select("spec_id", *SPEC_META))
    return counts.join(meta, "spec_id", "left").select(
        "run_id", "spec_id", *SPEC_META, "tn", "fp", "fn", "tp", dry_f1().alias("f1")
    )


def always_dry_baseline(scores: DataFrame) -> DataFrame:
    """Each score next to what always predicting dry scores on the same rows."""
    dry = F.col("tn") + F.col("fp")
    rain = F.col("fn") + F.col("tp")
    baseline = F.when(dry > 0, 2 * dry / (2 * dry + rain))
    return scores.select(
        "run_id",
        "spec_id",
        "f1",
        baseline.alias("baseline_f1"),
        (F.col("f1") - baseline).alias("lift"),
    )


def score_summary(scores: DataFrame, specs: DataFrame) -> DataFrame:
    """Per spec of the spec table: runs, scored runs, mean, min and max no-rain F1."""
    per_spec = scores.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("f1").alias("scored"),
        F.avg("f1").alias("mean_f1"),
        F.min("f1").alias("min_f1"),
        F.max("f1").alias("max_f1"),
    )
    return (
        specs.select("spec_id", *SPEC_META)
        .join(per_spec, "spec_id", "left")
        .select(
            "spec_id",
            "model",
            "feature_set",
            "target",
            F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
            F.coalesce(F.col("scored"), F.lit(0)).cast("bigint").alias("scored"),
            "mean_f1",
            "min_f1",
            "max_f1",
        )
    )


def pooled_confusion(scores: DataFrame, specs: DataFrame) -> DataFrame:
    """Per spec: counts summed over all runs, and both labels' F1 from the sums."""
    pooled = scores.groupBy("spec_id").agg(*[F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp")])
    joined = specs.select("spec_id").join(pooled, "spec_id", "left").select(
        "spec_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")]
    )
    return joined.select("*", dry_f1().alias("f1_dry"), rain_f1().alias("f1_rain"))


def p_rain_quantiles(scored: DataFrame, probabilities=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``p_rain`` per spec and true label, with exact group sizes."""
    rows = distinct_scored(scored).filter(F.col("p_rain").isNotNull() & F.col("label").isin(DRY, RAIN))
    grouped = rows.groupBy("spec_id", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("p_rain", list(probabilities), accuracy).alias("_q"),
    )
    cells = F.array(
        *[F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(probabilities)]
    )
    return grouped.select("spec_id", "label", F.inline(cells), "n").select("spec_id", "label", "p", "n", "value")


def holdout_consistency(scored: DataFrame, specs: DataFrame) -> DataFrame:
    """Per run: whether all its specs scored the same holdout rows, and specs it lacks.

    ``shared_rows`` counts rows scored by every spec of the run, found by
    counting specs per (run, row) and comparing with the run's spec count.
    """
    rows = distinct_scored(scored).select(*KEY)
    run_specs = rows.select("run_id", "spec_id").distinct()
    per_run = run_specs.groupBy("run_id").agg(F.count(F.lit(1)).alias("specs"))
    known = run_specs.join(F.broadcast(specs.select("spec_id")), "spec_id", "left_semi")
    known_per_run = known.groupBy("run_id").agg(F.count(F.lit(1)).alias("_known"))
    per_row = rows.groupBy("run_id", "row_id").agg(F.count(F.lit(1)).alias("_specs"))
    shared = per_row.join(per_run, "run_id").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.count_if(F.col("_specs") == F.col("specs")).alias("shared_rows"),
    )
    total_specs = specs.select("spec_id").distinct().count()
    return (
        per_run.join(shared, "run_id")
        .join(known_per_run, "run_id", "left")
        .select(
            "run_id",
            "specs",
            "holdout_rows",
            "shared_rows",
            (F.col("shared_rows") == F.col("holdout_rows")).alias("same_holdout"),
            (F.lit(total_specs) - F.coalesce(F.col("_known"), F.lit(0))).cast("bigint").alias("missing_specs"),
        )
    )


def best_rain_thresholds(scored: DataFrame) -> DataFrame:
    """Per experiment, the probability from which predicting rain gives the best F1 of rain.

    All distinct probabilities are tried; ties go to the highest. Rows at or above each
    one are counted in two steps, within a thousandth of the probability and over the
    thousandths, so that no task sorts a whole experiment.
    """
    rows = distinct_scored(scored).where("p_rain is not null and not isnan(p_rain) and label in (0.0, 1.0)")
    values = rows.groupBy("spec_id", "p_rain").agg(
        F.count_if(F.col("label") == RAIN).alias("rain"), F.count_if(F.col("label") == DRY).alias("dry")
    )
    values = values.withColumn("part", F.floor(F.col("p_rain") * 1000)).checkpoint()
    totals = values.groupBy("spec_id").agg(
        F.sum("rain").alias("all_rain"),
        F.sum("dry").alias("all_dry"),
        F.sum(F.when(F.col("p_rain") > 0.5, F.col("rain")).otherwise(0)).alias("tp_half"),
        F.sum(F.when(F.col("p_rain") > 0.5, F.col("dry")).otherwise(0)).alias("fp_half"),
    )
    above = Window.partitionBy("spec_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = values.groupBy("spec_id", "part").agg(F.sum("rain").alias("rain"), F.sum("dry").alias("dry"))
    parts = parts.select(
        "spec_id", "part", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("rain", "dry")]
    )
    within = Window.partitionBy("spec_id", "part").orderBy(F.desc("p_rain"))
    counted = values.join(parts, ["spec_id", "part"]).join(totals.where("all_rain > 0"), "spec_id").select(
        "spec_id", "p_rain", "all_rain", "all_dry", "tp_half", "fp_half",
        (F.col("rain_above") + F.sum("rain").over(within)).alias("tp"),
        (F.col("dry_above") + F.sum("dry").over(within)).alias("fp"),
    )
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("all_rain"))
    best = counted.groupBy("spec_id").agg(
        F.max(F.struct(f1.alias("f1"), "p_rain", "tp", "fp", "all_rain", "all_dry", "tp_half", "fp_half")).alias("b")
    )
    return best.select("spec_id", "b.*").select(
        "spec_id",
        F.col("p_rain").alias("threshold"),
        (F.col("all_dry") - F.col("fp")).alias("tn"),
        "fp",
        (F.col("all_rain") - F.col("tp")).alias("fn"),
        "tp",
        F.col("f1").alias("f1_rain"),
        (2 * F.col("tp_half") / (F.col("tp_half") + F.col("fp_half") + F.col("all_rain"))).alias("f1_rain_half"),
    )
