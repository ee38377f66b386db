"""Jobs over holdout rows scored by past study runs (``scored_holdouts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.jobs.observation_jobs import read_table
from pluvio.plans import holdout_reports as reports
from pluvio.plans import study


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_holdouts")


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "experiment_specs")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four confusion cells per run and experiment, empty cells included."""
    return reports.confusion_matrix(_scored(spark, tables_dir))


def f_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of dry and of rain per run and experiment."""
    return reports.f_measure(_scored(spark, tables_dir))


def holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study's score table per run and experiment."""
    return reports.holdout_scores(_scored(spark, tables_dir), _specs(spark, tables_dir))


def feature_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, today's and tomorrow's logistic scores per feature set in report order."""
    scores = holdout_scores(spark, tables_dir)
    order = study.feature_set_order(read_table(spark, tables_dir, "feature_sets"))
    return study.feature_comparison(scores, order, keys=("run_id",))


def shortlist_feature_sets(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Per run, the ``k`` feature sets with the best logistic rain-tomorrow score."""
    return study.shortlist(feature_comparison(spark, tables_dir), k, keys=("run_id",))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, logistic, tree and forest scores on humidity and all features."""
    return study.model_comparison(holdout_scores(spark, tables_dir), keys=("run_id",))


def always_dry_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score against always predicting dry on the same rows."""
    return reports.always_dry_baseline(holdout_scores(spark, tables_dir))


def score_summary_across_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of each experiment's score over all runs."""
    return reports.score_summary(holdout_scores(spark, tables_dir), _specs(spark, tables_dir))


def pooled_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts pooled over runs per experiment, with both labels' F1."""
    return reports.pooled_confusion(holdout_scores(spark, tables_dir), _specs(spark, tables_dir))


def approx_p_rain_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of predicted rain probability per experiment and true label."""
    return reports.p_rain_quantiles(_scored(spark, tables_dir))


def holdout_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, whether all experiments were scored on the same holdout rows."""
    return reports.holdout_consistency(_scored(spark, tables_dir), _specs(spark, tables_dir))


def rain_threshold_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, the threshold that would have detected rain best over all runs."""
    return reports.best_rain_thresholds(_scored(spark, tables_dir))


# DuckDB statements of what the reports above return, over the same tables.
_COUNTS_SQL = """
WITH scored AS (
  SELECT DISTINCT ON (run_id, spec_id, row_id) run_id, spec_id, row_id, label, prediction
  FROM scored_holdouts
), counts AS (
  SELECT run_id, spec_id,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp
  FROM scored GROUP BY run_id, spec_id
), scores AS (
  SELECT c.run_id, c.spec_id, s.model, s.target, s.feature_set, c.tn, c.fp, c.fn, c.tp,
         CASE WHEN c.tn + c.fp > 0 THEN 2.0 * c.tn / (2 * c.tn + c.fp + c.fn) END AS f1
  FROM counts c LEFT JOIN experiment_specs s USING (spec_id)
)
"""

CONFUSION_CELLS_SQL = _COUNTS_SQL + """
SELECT run_id, spec_id, actual, predicted, n FROM (
  SELECT run_id, spec_id, CAST(0.0 AS DOUBLE) AS actual, CAST(0.0 AS DOUBLE) AS predicted, tn AS n FROM counts
  UNION ALL SELECT run_id, spec_id, 0.0, 1.0, fp FROM counts
  UNION ALL SELECT run_id, spec_id, 1.0, 0.0, fn FROM counts
  UNION ALL SELECT run_id, spec_id, 1.0, 1.0, tp FROM counts)
"""

F1_BY_LABEL_SQL = _COUNTS_SQL + """
SELECT run_id, spec_id, label, actual, predicted, correct,
       CASE WHEN actual > 0 THEN 2.0 * correct / (actual + predicted) END AS f1
FROM (
  SELECT run_id, spec_id, CAST(0.0 AS DOUBLE) AS label, tn + fp AS actual, tn + fn AS predicted, tn AS correct FROM counts
  UNION ALL
  SELECT run_id, spec_id, 1.0, fn + tp, fp + tp, tp FROM counts)
"""

HOLDOUT_SCORES_SQL = _COUNTS_SQL + "SELECT * FROM scores"

ALWAYS_DRY_BASELINE_SQL = _COUNTS_SQL + """
SELECT run_id, spec_id, f1,
       CASE WHEN tn + fp > 0 THEN 2.0 * (tn + fp) / (2 * (tn + fp) + fn + tp) END AS baseline_f1,
       f1 - CASE WHEN tn + fp > 0 THEN 2.0 * (tn + fp) / (2 * (tn + fp) + fn + tp) END AS lift
FROM scores
"""

POOLED_CONFUSION_SQL = _COUNTS_SQL + """
SELECT spec_id, tn, fp, fn, tp,
       CASE WHEN tn + fp > 0 THEN 2.0 * tn / (2 * tn + fp + fn) END AS f1_dry,
       CASE WHEN fn + tp > 0 THEN 2.0 * tp / (2 * tp + fn + fp) END AS f1_rain
FROM (
  SELECT e.spec_id,
         CAST(coalesce(sum(s.tn), 0) AS BIGINT) AS tn, CAST(coalesce(sum(s.fp), 0) AS BIGINT) AS fp,
         CAST(coalesce(sum(s.fn), 0) AS BIGINT) AS fn, CAST(coalesce(sum(s.tp), 0) AS BIGINT) AS tp
  FROM experiment_specs e LEFT JOIN scores s USING (spec_id) GROUP BY e.spec_id)
"""

SCORE_SPREAD_SQL = _COUNTS_SQL + """
SELECT e.spec_id, e.model, e.feature_set, e.target,
       CAST(count(s.run_id) AS BIGINT) AS runs, CAST(count(s.f1) AS BIGINT) AS scored,
       avg(s.f1) AS mean_f1, min(s.f1) AS min_f1, max(s.f1) AS max_f1
FROM experiment_specs e LEFT JOIN scores s USING (spec_id)
GROUP BY e.spec_id, e.model, e.feature_set, e.target
"""

HOLDOUT_CONSISTENCY_SQL = """
WITH scored AS (SELECT DISTINCT run_id, spec_id, row_id FROM scored_holdouts),
run_specs AS (SELECT run_id, count(DISTINCT spec_id) AS specs FROM scored GROUP BY run_id),
per_row AS (SELECT run_id, row_id, count(*) AS n FROM scored GROUP BY run_id, row_id),
known AS (SELECT run_id, count(DISTINCT spec_id) AS k FROM scored
          WHERE spec_id IN (SELECT spec_id FROM experiment_specs) GROUP BY run_id)
SELECT r.run_id, CAST(r.specs AS BIGINT) AS specs,
       CAST(count(*) AS BIGINT) AS holdout_rows,
       CAST(count(*) FILTER (WHERE p.n = r.specs) AS BIGINT) AS shared_rows,
       count(*) FILTER (WHERE p.n = r.specs) = count(*) AS same_holdout,
       CAST((SELECT count(DISTINCT spec_id) FROM experiment_specs) - coalesce(max(k.k), 0) AS BIGINT)
         AS missing_specs
FROM run_specs r JOIN per_row p USING (run_id) LEFT JOIN known k USING (run_id)
GROUP BY r.run_id, r.specs
"""

_FEATURE_PIVOT_SQL = _COUNTS_SQL + """
, runs AS (SELECT DISTINCT run_id FROM scored_holdouts),
skeleton AS (SELECT r.run_id, f.position, f.feature_set FROM runs r, feature_sets f),
pivoted AS (
  SELECT run_id, feature_set,
         max(f1) FILTER (WHERE target = 'rain_today') AS f1_today,
         max(f1) FILTER (WHERE target = 'rain_tomorrow') AS f1_tomorrow
  FROM scores WHERE model = 'logistic' GROUP BY run_id, feature_set
), comparison AS (
  SELECT f.run_id, CAST(f.position AS INTEGER) AS position, f.feature_set, p.f1_today, p.f1_tomorrow
  FROM skeleton f LEFT JOIN pivoted p USING (run_id, feature_set)
)
"""

FEATURE_COMPARISON_SQL = _FEATURE_PIVOT_SQL + "SELECT * FROM comparison"

SHORTLIST_SQL = _FEATURE_PIVOT_SQL + """
SELECT run_id, CAST(rank AS INTEGER) AS rank, position, feature_set, f1 FROM (
  SELECT run_id, position, feature_set, f1_tomorrow AS f1,
         row_number() OVER (PARTITION BY run_id ORDER BY f1_tomorrow DESC, position) AS rank
  FROM comparison WHERE f1_tomorrow IS NOT NULL)
WHERE rank <= 2
"""

MODEL_COMPARISON_SQL = _COUNTS_SQL + """
, runs AS (SELECT DISTINCT run_id FROM scored_holdouts),
model_list AS (SELECT * FROM (VALUES (1, 'logistic'), (2, 'tree'), (3, 'forest')) AS m(position, model)),
pivoted AS (
  SELECT run_id, model,
         max(f1) FILTER (WHERE feature_set = 'humidity') AS f1_humidity,
         max(f1) FILTER (WHERE feature_set = 'all') AS f1_all
  FROM scores WHERE target = 'rain_tomorrow' GROUP BY run_id, model
)
SELECT r.run_id, CAST(m.position AS INTEGER) AS position, m.model, p.f1_humidity, p.f1_all
FROM runs r CROSS JOIN model_list m LEFT JOIN pivoted p ON p.run_id = r.run_id AND p.model = m.model
"""

RAIN_THRESHOLDS_SQL = """
WITH scored AS (
  SELECT DISTINCT ON (run_id, spec_id, row_id) spec_id, label, p_rain FROM scored_holdouts
), usable AS (
  SELECT * FROM scored WHERE p_rain IS NOT NULL AND NOT isnan(p_rain) AND label IN (0, 1)
), totals AS (
  SELECT spec_id, sum(label) AS rain, sum(1 - label) AS dry,
         sum(label) FILTER (WHERE p_rain > 0.5) AS tp, count(*) FILTER (WHERE p_rain > 0.5) AS predicted
  FROM usable GROUP BY spec_id HAVING sum(label) > 0
), tried AS (
  SELECT DISTINCT spec_id, p_rain,
         sum(label) OVER above AS tp, sum(1 - label) OVER above AS fp
  FROM usable WINDOW above AS (PARTITION BY spec_id ORDER BY p_rain DESC RANGE UNBOUNDED PRECEDING)
), ranked AS (
  SELECT t.*, rain, dry, 2 * t.tp / (t.tp + t.fp + rain) AS f1,
         coalesce(2 * totals.tp, 0) / (predicted + rain) AS f1_half,
         row_number() OVER (PARTITION BY spec_id ORDER BY 2 * t.tp / (t.tp + t.fp + rain) DESC, p_rain DESC) AS place
  FROM tried t JOIN totals USING (spec_id)
)
SELECT spec_id, p_rain AS threshold, CAST(dry - fp AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp,
       CAST(rain - tp AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp, f1 AS f1_rain, f1_half AS f1_rain_half
FROM ranked WHERE place = 1
"""
