"""What past study runs tell beyond the F score: ranking, honest probabilities, and which experiment is truly better."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.jobs.observation_jobs import read_table
from pluvio.plans.holdout_reports import RUN_SPEC, distinct_scored


def ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and experiment: dry and rainy rows, the area under the ROC curve and the Brier score.

    The area is the share of pairs of a rainy and a dry row in which the rainy one has the
    higher probability, equal ones counting half. Rows are first counted by probability;
    with the dry rows below each, no pairs are formed.
    """
    rows = distinct_scored(read_table(spark, tables_dir, "scored_holdouts"))
    usable = F.col("p_rain").isNotNull() & ~F.isnan("p_rain") & F.col("label").isin(0.0, 1.0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    levels = rows.groupBy(*RUN_SPEC, F.when(F.col("usable"), F.col("p_rain")).alias("p")).agg(
        F.count_if(F.col("usable") & (F.col("label") == 0)).alias("dry"),
        F.count_if(F.col("usable") & (F.col("label") == 1)).alias("rain"),
    )
    below = Window.partitionBy(*RUN_SPEC).orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("dry_below", F.coalesce(F.sum("dry").over(below), F.lit(0)))
    won = F.sum(F.col("rain") * (2 * F.col("dry_below") + F.col("dry")))
    errors = F.sum(F.col("dry") * F.col("p") * F.col("p") + F.col("rain") * (1 - F.col("p")) * (1 - F.col("p")))
    sums = levels.groupBy(*RUN_SPEC).agg(
        F.sum("dry").alias("dry"), F.sum("rain").alias("rain"), won.alias("won"), errors.alias("errors")
    )
    dry, rain = F.col("dry"), F.col("rain")
    return sums.select(
        *RUN_SPEC, "dry", "rain",
        F.when((dry > 0) & (rain > 0), F.col("won") / (2.0 * dry * rain)).alias("auc"),
        F.when(dry + rain > 0, F.col("errors") / (dry + rain)).alias("brier"),
    )


def paired_model_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """McNemar's test for every two experiments with the same target, on the rows that both scored.

    Each holdout row is reduced to the list of experiments that scored it and whether they
    were right. Few different lists occur, so pairs are formed from these and their
    counts, not from the rows.
    """
    rows = distinct_scored(read_table(spark, tables_dir, "scored_holdouts"))
    rows = rows.where(F.col("label").isin(0.0, 1.0) & F.col("prediction").isin(0.0, 1.0))
    outcome = F.struct("spec_id", (F.col("label") == F.col("prediction")).alias("right"))
    lists = rows.groupBy("run_id", "row_id").agg(F.array_sort(F.collect_set(outcome)).alias("outcomes"))
    lists = lists.groupBy("outcomes").agg(F.count(F.lit(1)).alias("rows"))
    pairs = lists.select("rows", F.expr("""
        inline(flatten(transform(outcomes, a -> transform(filter(outcomes, b -> b.spec_id > a.spec_id),
            b -> named_struct('spec_a', a.spec_id, 'spec_b', b.spec_id, 'a', a.right, 'b', b.right)))))
    """))
    counted = pairs.groupBy("spec_a", "spec_b").agg(
        F.sum("rows").alias("n"),
        F.sum(F.when(F.expr("a and b"), F.col("rows"))).alias("both_right"),
        F.sum(F.when(F.expr("a and not b"), F.col("rows"))).alias("only_a"),
        F.sum(F.when(F.expr("b and not a"), F.col("rows"))).alias("only_b"),
    )
    specs = read_table(spark, tables_dir, "experiment_specs").select("spec_id", "target")
    wanted = specs.toDF("spec_a", "target").join(specs.toDF("spec_b", "target"), "target").where("spec_a < spec_b")
    found = wanted.join(counted, ["spec_a", "spec_b"], "left").fillna(0, ["n", "both_right", "only_a", "only_b"])
    apart = F.col("only_a") + F.col("only_b")
    z = F.when(apart > 0, (F.col("only_a") - F.col("only_b")) / F.sqrt(apart))
    return found.select("spec_a", "spec_b", "n", "both_right", "only_a", "only_b", z.alias("z"))


def pooled(levels: Iterable[tuple]) -> list[list]:
    """(p_from, p_to, n, rain) in order of p, neighbours joined until the share of rain rises from each to the next."""
    kept: list[list] = []
    for p_from, p_to, n, rain in levels:
        while kept and kept[-1][3] * n >= rain * kept[-1][2]:
            p_from, _, before, wet = kept.pop()
            n, rain = n + before, rain + wet
        kept.append([p_from, p_to, n, rain])
    return kept


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, how often it rained at each level of forecast probability (isotonic regression).

    Neighbouring probabilities are joined to one level wherever a higher forecast didn't go
    with more rain. The order of joining doesn't matter, so each task first joins what
    it can in its own range of probabilities. What is left has rising shares of rain, which
    limits it: n rows have at most about n^(2/3) such shares, so an experiment's remaining levels
    fit into one task.
    """
    rows = distinct_scored(read_table(spark, tables_dir, "scored_holdouts"))
    rows = rows.where(F.col("label").isin(0.0, 1.0) & F.col("p_rain").isNotNull() & ~F.isnan("p_rain"))
    counted = rows.groupBy("spec_id", "p_rain").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("rain"))
    levels = counted.select("spec_id", F.col("p_rain").alias("p_from"), F.col("p_rain").alias("p_to"), "n", "rain")
    names = levels.columns

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spec, kept = None, []
        for batch in batches:
            for found, part in batch.groupby("spec_id"):
                if found != spec and kept:
                    yield pd.DataFrame([[spec, *level] for level in kept], columns=names)
                kept = pooled([*(kept if found == spec else []), *part[names[1:]].itertuples(index=False)])
                spec = found
        if kept:
            yield pd.DataFrame([[spec, *level] for level in kept], columns=names)

    ranges = levels.repartitionByRange("spec_id", "p_from").sortWithinPartitions("spec_id", "p_from")
    narrowed = ranges.mapInPandas(pool, levels.schema)
    whole = narrowed.repartition("spec_id").sortWithinPartitions("spec_id", "p_from").mapInPandas(pool, levels.schema)
    return whole.withColumn("calibrated", F.col("rain") / F.col("n"))


# DuckDB statements of what the jobs above return; all go through all pairs of rows.
_SCORED_SQL = """
WITH scored AS (
  SELECT DISTINCT ON (run_id, spec_id, row_id) * FROM scored_holdouts
)
"""

RANKING_QUALITY_SQL = _SCORED_SQL + """, usable AS (
  SELECT * FROM scored WHERE p_rain IS NOT NULL AND NOT isnan(p_rain) AND label IN (0, 1)
), areas AS (
  SELECT run_id, spec_id,
         avg(CASE WHEN r.p_rain > d.p_rain THEN 1.0 WHEN r.p_rain = d.p_rain THEN 0.5 ELSE 0.0 END) AS auc
  FROM usable r JOIN usable d USING (run_id, spec_id) WHERE r.label = 1 AND d.label = 0 GROUP BY run_id, spec_id
), sums AS (
  SELECT run_id, spec_id, count(*) FILTER (WHERE label = 0) AS dry, count(*) FILTER (WHERE label = 1) AS rain,
         avg((p_rain - label) ** 2) AS brier
  FROM usable GROUP BY run_id, spec_id
)
SELECT run_id, spec_id, CAST(coalesce(dry, 0) AS BIGINT) AS dry, CAST(coalesce(rain, 0) AS BIGINT) AS rain, auc, brier
FROM (SELECT DISTINCT run_id, spec_id FROM scored) LEFT JOIN sums USING (run_id, spec_id)
LEFT JOIN areas USING (run_id, spec_id)
"""

PAIRED_MODEL_TEST_SQL = _SCORED_SQL + """, counted AS (
  SELECT run_id, spec_id, row_id, label = prediction AS hit FROM scored WHERE label IN (0, 1) AND prediction IN (0, 1)
), pairs AS (
  SELECT a.spec_id AS spec_a, b.spec_id AS spec_b
  FROM experiment_specs a JOIN experiment_specs b ON a.target = b.target AND a.spec_id < b.spec_id
), sums AS (
  SELECT a.spec_id AS spec_a, b.spec_id AS spec_b, count(*) AS n, count(*) FILTER (WHERE a.hit AND b.hit) AS both_right,
         count(*) FILTER (WHERE a.hit AND NOT b.hit) AS only_a, count(*) FILTER (WHERE b.hit AND NOT a.hit) AS only_b
  FROM counted a JOIN counted b ON a.run_id = b.run_id AND a.row_id = b.row_id AND a.spec_id < b.spec_id
  GROUP BY ALL
)
SELECT spec_a, spec_b, coalesce(n, 0) AS n, coalesce(both_right, 0) AS both_right, coalesce(only_a, 0) AS only_a,
       coalesce(only_b, 0) AS only_b, CASE WHEN only_a + only_b > 0 THEN (only_a - only_b) / sqrt(only_a + only_b) END AS z
FROM pairs LEFT JOIN sums USING (spec_a, spec_b)
"""

# The fitted value at a level is the highest, over all starts up to it, of the lowest mean from there to any end behind it.
PROBABILITY_CALIBRATION_SQL = _SCORED_SQL + """, levels AS (
  SELECT spec_id, p_rain AS p, count(*) AS n, count(*) FILTER (WHERE label = 1) AS rain FROM scored
  WHERE p_rain IS NOT NULL AND NOT isnan(p_rain) AND label IN (0, 1) GROUP BY ALL
), sums AS (
  SELECT *, sum(n) OVER up AS n_to, sum(rain) OVER up AS rain_to FROM levels WINDOW up AS (PARTITION BY spec_id ORDER BY p)
), lowest AS (
  SELECT b.spec_id, b.p, b.n, b.rain, min((b.rain_to - a.rain_to + a.rain) / (b.n_to - a.n_to + a.n))
         OVER (PARTITION BY a.spec_id, a.p ORDER BY b.p DESC) AS mean
  FROM sums a JOIN sums b ON a.spec_id = b.spec_id AND a.p <= b.p
), fitted AS (
  SELECT spec_id, p, any_value(n) AS n, any_value(rain) AS rain, max(mean) AS mean FROM lowest GROUP BY spec_id, p
)
SELECT spec_id, min(p) AS p_from, max(p) AS p_to, CAST(sum(n) AS BIGINT) AS n, CAST(sum(rain) AS BIGINT) AS rain,
       sum(rain) / sum(n) AS calibrated
FROM fitted GROUP BY spec_id, mean
"""
