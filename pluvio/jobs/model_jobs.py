"""Model jobs: from observations (or clean hand-off lines) to fitted and scored experiments.

Each job cleans the observations, splits the modelling rows once with the
keyed split, fits only the experiments it reports and returns their scores.
Logistic experiments are fitted together; trees and forests through MLlib.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.jobs.observation_jobs import modelling_table, read_table, station_rows
from pluvio.operators.audits import stored_with_null_counts
from pluvio.operators.metrics import confusion_counts, score_row
from pluvio.operators.splits import grouped_split, keyed_side, keyed_split
from pluvio.operators.trees import tree_nodes
from pluvio.plans import study
from pluvio.plans.study import Spec
from pluvio.sources.clean_csv import CLEAN_COLUMNS, FEATURE_COLUMNS, parse_clean_lines

LOG = logging.getLogger(__name__)

SCORE_COLUMNS = ("model", "target", "feature_set", "n_test", "tn", "fp", "fn", "tp", "f1")


def _specs(spark: SparkSession, tables_dir: str) -> list:
    return study.load_specs(
        read_table(spark, tables_dir, "experiment_specs"), read_table(spark, tables_dir, "feature_sets")
    )


def _logistic_specs(feature_sets: dict, order, targets) -> list:
    specs = []
    next_id = 1
    for target in targets:
        for _, name in order:
            specs.append(Spec(next_id, "logistic", name, tuple(feature_sets[name]), target))
            next_id += 1
    return specs


def _split_base(spark: SparkSession, tables_dir: str, specs) -> DataFrame:
    seed, fraction = study.common_split(specs)
    return keyed_split(modelling_table(spark, tables_dir), "row_id", seed, fraction)


def _scores(spark, base, specs) -> DataFrame:
    return study.run_specs(spark, base, specs)


def rain_tomorrow_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well do today's five features predict rain tomorrow? One scored logistic fit."""
    specs = [Spec(1, "logistic", "all", FEATURE_COLUMNS, "rain_tomorrow")]
    return _scores(spark, _split_base(spark, tables_dir, specs), specs).select(*SCORE_COLUMNS)


def evaluate_all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-feature logistic fits for rain today and rain tomorrow, with confusion counts."""
    specs = [
        Spec(1, "logistic", "all", FEATURE_COLUMNS, "rain_today", report_confusion=True),
        Spec(2, "logistic", "all", FEATURE_COLUMNS, "rain_tomorrow", report_confusion=True),
    ]
    return _scores(spark, _split_base(spark, tables_dir, specs), specs).select(*SCORE_COLUMNS)


def single_feature_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One logistic fit per single-column feature set and target, on one holdout."""
    sets = read_table(spark, tables_dir, "feature_sets")
    columns = study.feature_set_columns(sets)
    order = [(p, n) for p, n in study.feature_set_order(sets) if len(columns[n]) == 1]
    specs = _logistic_specs(columns, order, ("rain_today", "rain_tomorrow"))
    return _scores(spark, _split_base(spark, tables_dir, specs), specs).select(*SCORE_COLUMNS)


def logistic_feature_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve logistic fits on one split, reported per feature set for today and tomorrow."""
    sets = read_table(spark, tables_dir, "feature_sets")
    columns = study.feature_set_columns(sets)
    order = study.feature_set_order(sets)
    specs = _logistic_specs(columns, order, ("rain_today", "rain_tomorrow"))
    scores = _scores(spark, _split_base(spark, tables_dir, specs), specs)
    return study.feature_comparison(scores, order)


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and original-unit coefficients of every logistic spec, fitted on the train side."""
    specs = [s for s in _specs(spark, tables_dir) if s.model == "logistic"]
    run = study.run_logistic(_split_base(spark, tables_dir, specs), specs)
    names = spark.createDataFrame(
        [(s.spec_id, i, c) for s in specs for i, c in enumerate(s.columns)],
        "spec_id bigint, pos int, term string",
    )
    slopes = run.models.select("spec_id", F.posexplode("coefficients").alias("pos", "coefficient"))
    named = slopes.join(F.broadcast(names), ["spec_id", "pos"]).select("spec_id", "term", "coefficient")
    intercepts = run.models.select("spec_id", F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"))
    return intercepts.unionByName(named)


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test row scored by the five-feature rain-tomorrow model."""
    specs = [Spec(1, "logistic", "all", FEATURE_COLUMNS, "rain_tomorrow")]
    run = study.run_logistic(_split_base(spark, tables_dir, specs), specs)
    return run.scored.select("row_id", "label", "p_rain", "prediction")


def station_holdout_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain-tomorrow logistic model tested on whole held-out stations."""
    rows = grouped_split(station_rows(spark, tables_dir), "station")
    specs = [Spec(1, "logistic", "all", FEATURE_COLUMNS, "rain_tomorrow")]
    return _scores(spark, rows, specs).select(*SCORE_COLUMNS)


def per_station_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rain-tomorrow logistic model per station, trained and tested on its own rows."""
    rows = keyed_split(station_rows(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        specs = [Spec(1, "logistic", "all", FEATURE_COLUMNS, "rain_tomorrow")]
        run = study.run_logistic(rows, specs, group_cols=("station",))
        counts = confusion_counts(run.scored, ["station"])
        return score_row(counts, ["station"]).checkpoint(eager=True)
    finally:
        rows.unpersist()


def _tree_specs(spark, tables_dir, models=("tree", "forest")) -> list:
    return [s for s in _specs(spark, tables_dir) if s.model in models]


def classifier_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-3 tree and 20-tree forest on humidity and on all features, rain tomorrow."""
    specs = _tree_specs(spark, tables_dir)
    return _scores(spark, _split_base(spark, tables_dir, specs), specs).select("spec_id", *SCORE_COLUMNS)


def decision_tree_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits and leaf votes of each tree spec's fitted Gini tree."""
    specs = _tree_specs(spark, tables_dir, ("tree",))
    base = study.spread(_split_base(spark, tables_dir, specs), ["row_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = study.fit_trees(base, specs)
    finally:
        base.unpersist()
    parts = []
    for s, fitted in fits:
        nodes = tree_nodes(spark, fitted.stages[-1], list(s.columns))
        names = [F.lit(s.spec_id).cast("bigint").alias("spec_id"), F.lit(s.feature_set).alias("feature_set")]
        parts.append(nodes.select(*names, "*"))
    return reduce(DataFrame.unionByName, parts)


def random_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of each forest spec's seeded 20-tree, depth-5 forest."""
    specs = _tree_specs(spark, tables_dir, ("forest",))
    base = study.spread(_split_base(spark, tables_dir, specs), ["row_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = study.run_trees(base, specs)
        return scored.select("spec_id", "row_id", "label", "p_rain", "prediction").checkpoint()
    finally:
        base.unpersist()


def model_comparison_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic, tree and forest on humidity and all features, rain tomorrow, from raw rows."""
    specs = [
        s for s in _specs(spark, tables_dir)
        if s.target == "rain_tomorrow" and s.feature_set in ("humidity", "all")
    ]
    scores = _scores(spark, _split_base(spark, tables_dir, specs), specs)
    return study.model_comparison(scores)


def shortlist_then_classifiers(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Best two feature sets by logistic rain-tomorrow score, then a tree and a forest on each."""
    sets = read_table(spark, tables_dir, "feature_sets")
    columns = study.feature_set_columns(sets)
    order = study.feature_set_order(sets)
    specs = _logistic_specs(columns, order, ("rain_tomorrow",))
    base = _split_base(spark, tables_dir, specs)
    scores = _scores(spark, base, specs)
    picked = study.shortlist(study.feature_comparison(scores, order), k).collect()
    tree_params = {s.model: s for s in _tree_specs(spark, tables_dir)}
    follow = []
    next_id = len(specs) + 1
    for r in picked:
        for model in ("tree", "forest"):
            p = tree_params.get(model)
            follow.append(
                Spec(next_id, model, r["feature_set"], tuple(columns[r["feature_set"]]), "rain_tomorrow",
                     p.max_depth if p else None, p.num_trees if p else None, p.seed if p else 200)
            )
            next_id += 1
    more = _scores(spark, base, follow)
    ranks = spark.createDataFrame([(r["feature_set"], r["rank"]) for r in picked], "feature_set string, rank int")
    return (
        scores.unionByName(more)
        .join(F.broadcast(ranks), "feature_set")
        .select("rank", "feature_set", *[c for c in SCORE_COLUMNS if c != "feature_set"])
    )


def clean_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "clean_lines")


def clean_file_rows(lines: DataFrame, specs) -> DataFrame:
    """Typed hand-off rows with a split chosen from '<file_name>:<line_no>'."""
    rows = parse_clean_lines(lines)
    key = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    return rows.withColumn("split", keyed_side(key, *study.common_split(specs)))


def left_out_rows(rows: DataFrame, specs) -> DataFrame:
    """Per spec: typed rows, and rows left out of its fit (a feature or the target unusable)."""
    wide = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~study.usable_for(s)).alias(f"spec_{s.spec_id}") for s in specs],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(s.spec_id).cast("bigint").alias("spec_id"),
                F.lit(s.feature_set).alias("feature_set"),
                F.lit(s.target).alias("target"),
                F.col(f"spec_{s.spec_id}").alias("left_out"),
            )
            for s in specs
        ]
    )
    return wide.select(F.inline(cells), "rows")


def clean_file_study(spark: SparkSession, lines: DataFrame, feature_sets: DataFrame | None = None) -> dict:
    """The logistic part of the study from clean hand-off lines.

    Returns a dict of DataFrames: ``null_audit`` of the typed table,
    ``left_out`` rows per fit, ``scores`` of every fit and the feature
    ``comparison``.
    """
    columns = study.feature_set_columns(feature_sets)
    order = study.feature_set_order(feature_sets)
    specs = _logistic_specs(columns, order, ("rain_today", "rain_tomorrow"))
    rows, audit = stored_with_null_counts(clean_file_rows(lines, specs), CLEAN_COLUMNS, "hand-off-rows", floating=CLEAN_COLUMNS[1:])
    LOG.info("null audit of the hand-off rows: %s", audit.first().asDict())
    scores = study.run_specs(spark, rows, specs, keys=("file_name", "line_no"))
    return {
        "null_audit": audit,
        "left_out": left_out_rows(rows, specs),
        "scores": scores,
        "comparison": study.feature_comparison(scores, order),
    }


def clean_file_logistic_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve logistic fits from the clean hand-off lines, reported per feature set.

    The null audit of the typed table and the rows each fit leaves out are
    reported in the log (one and twelve rows) before the comparison is returned.
    """
    report = clean_file_study(
        spark, clean_lines_table(spark, tables_dir), read_table(spark, tables_dir, "feature_sets")
    )
    for r in report["left_out"].collect():
        LOG.info("spec %s (%s, %s) leaves out %s of %s rows", r["spec_id"], r["feature_set"], r["target"],
                 r["left_out"], r["rows"])
    return report["comparison"]


def rain_prediction_study(spark: SparkSession, clean_csv_path: str, experiment_specs: DataFrame,
                          feature_sets: DataFrame | None = None) -> dict:
    """The whole second script on clean hand-off CSV files.

    Reads the files, audits missing values of the typed table, runs every
    experiment of ``experiment_specs`` on one split and builds the feature and
    model comparisons. Returns a dict of DataFrames: ``rejected_files``,
    ``null_audit``, ``scores``, ``feature_comparison``, ``model_comparison``.
    """
    from pluvio.sources.clean_csv import rejected_clean_files
    from pluvio.sources.text_lines import read_text_lines

    lines = read_text_lines(spark, clean_csv_path)
    specs = study.load_specs(experiment_specs, feature_sets)
    rows, audit = stored_with_null_counts(clean_file_rows(lines, specs), CLEAN_COLUMNS, "hand-off-rows", floating=CLEAN_COLUMNS[1:])
    scores = study.run_specs(spark, rows, specs, keys=("file_name", "line_no"))
    order = study.feature_set_order(feature_sets)
    return {
        "rejected_files": rejected_clean_files(lines),
        "null_audit": audit,
        "scores": scores,
        "feature_comparison": study.feature_comparison(scores, order),
        "model_comparison": study.model_comparison(scores),
    }
