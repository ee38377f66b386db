"""Forecasts of rain tomorrow: for days not labelled yet, replayed year by year, and with chosen features."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import md5_bucket
from pluvio.jobs.observation_jobs import modelling_table, read_table, typed_with_ids
from pluvio.operators.audits import valid_day
from pluvio.operators.cleaning import REQUIRED_COLUMNS, clean_weather, daily_features
from pluvio.operators.logistic import fit_grouped_logistic, score_grouped_logistic
from pluvio.operators.logistic_stage import NewtonLogistic
from pluvio.operators.metrics import confusion_counts, score_row
from pluvio.operators.splits import TRAIN, keyed_split
from pluvio.plans import study
from pluvio.plans.shared import fresh_shared_path
from pluvio.plans.study import Spec
from pluvio.sources.clean_csv import FEATURE_COLUMNS

RAIN_TOMORROW = Spec(1, "logistic", "all", FEATURE_COLUMNS, "rain_tomorrow")


def forecast_unlabelled_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of rain tomorrow for complete observations without a RainTomorrow.

    The pipeline is fitted on the training side, saved to a new ``rain-tomorrow-model``
    folder in the shared folder, and loaded from there to forecast, as a later session would.
    """
    path = fresh_shared_path(spark, "rain-tomorrow-model")
    labelled = keyed_split(modelling_table(spark, tables_dir)).where(study.usable_for(RAIN_TOMORROW))
    packed = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    pipeline = Pipeline(stages=[packed, NewtonLogistic(labelCol="rain_tomorrow")])
    pipeline.fit(labelled.where(F.col("split") == TRAIN)).write().save(path)
    present = [F.col(c).isNotNull() for c in REQUIRED_COLUMNS if c != "RainTomorrow"]
    waiting = typed_with_ids(spark, tables_dir).where(F.col("RainTomorrow").isNull() & reduce(lambda a, b: a & b, present))
    scored = PipelineModel.load(path).transform(daily_features(waiting, ("row_id", "Location", "Date")))
    return scored.select("row_id", "Location", "Date", vector_to_array("probability")[1].alias("p_rain"), "prediction")


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year but the first: a model fitted on all earlier years, scored on that year."""
    typed = typed_with_ids(spark, tables_dir).withColumn("year", F.year(valid_day("Date")))
    clean = clean_weather(typed, keys=("row_id", "year")).where("year is not null and rain_tomorrow in (0.0, 1.0)")
    rows = clean.select("year", F.array(*FEATURE_COLUMNS).alias("features"), F.col("rain_tomorrow").alias("label"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        years = sorted(r["year"] for r in rows.select("year").distinct().collect())
        later = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y > F.col("year"))
        train = rows.select(F.explode(later).alias("year"), "features", "label")
        models = fit_grouped_logistic(train, ["year"], len(FEATURE_COLUMNS))
        scored = score_grouped_logistic(rows, models, ["year"], len(FEATURE_COLUMNS))
        scores = score_row(confusion_counts(scored, ["year"]), ["year"])
        scores = scores.join(models.select("year", "n_train"), "year")
        return scores.select("year", "n_train", "n_test", "tn", "fp", "fn", "tp", "f1").checkpoint()
    finally:
        rows.unpersist()


def cross_validated_feature_choice(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """The feature set that predicts rain tomorrow best in cross-validation on the training side.

    Only the chosen set is then scored on the test side, so that the holdout has no
    part in the choice. Ties go to the set that comes first.
    """
    sets = read_table(spark, tables_dir, "feature_sets")
    columns, order = study.feature_set_columns(sets), study.feature_set_order(sets)
    specs = [Spec(position, "logistic", name, columns[name], "rain_tomorrow") for position, name in order]
    dim = max(len(s.columns) for s in specs)
    fold = F.floor(md5_bucket(200, "row_id", 1 << 32) / 10000) % folds
    base = keyed_split(modelling_table(spark, tables_dir)).withColumn("fold", fold.cast("int"))
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = study.experiment_rows(base.where(F.col("split") == TRAIN), specs, dim, group_cols=("fold",))
        others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
        # Rows of single features are counted by reading, so only larger sets go through all rows in each step.
        train = study.training_rows(base, specs, dim, group_cols=("fold",)).persist(StorageLevel.MEMORY_AND_DISK)
        models = fit_grouped_logistic(
            train.withColumn("fold", F.explode(others)), ["spec_id", "fold"], dim, weight="weight"
        )
        train.unpersist()
        scored = score_grouped_logistic(rows, models, ["spec_id", "fold"], dim)
        scores = {r["spec_id"]: r for r in score_row(confusion_counts(scored, ["spec_id"]), ["spec_id"]).collect()}
        known = [s for s in specs if s.spec_id in scores and scores[s.spec_id]["f1"] is not None]
        best = max(known or specs, key=lambda s: (scores[s.spec_id]["f1"] if known else 0.0, -s.spec_id))
        holdout = study.run_specs(spark, base, [best]).first()
    finally:
        base.unpersist()
    report = [
        (s.spec_id, s.feature_set, scores[s.spec_id]["n_test"] if s.spec_id in scores else 0,
         scores[s.spec_id]["f1"] if s.spec_id in scores else None, s is best, holdout["f1"] if s is best and holdout else None)
        for s in specs
    ]
    return spark.createDataFrame(
        report, "position int, feature_set string, n bigint, cv_f1 double, chosen boolean, holdout_f1 double"
    )
