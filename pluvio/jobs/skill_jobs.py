"""Is the rain-tomorrow model worth its while? Comparisons with simpler forecasts, less data and more features."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import md5_bucket
from pluvio.jobs.observation_jobs import modelling_table, observations, typed_with_ids
from pluvio.operators.audits import valid_day
from pluvio.operators.cleaning import clean_values, clean_weather, latest_values, with_station
from pluvio.operators.logistic import fit_grouped_logistic, score_grouped_logistic
from pluvio.operators.metrics import confusion_counts, score_row
from pluvio.operators.splits import TEST, TRAIN, keyed_side, keyed_split
from pluvio.plans import study
from pluvio.plans.shared import join_small
from pluvio.plans.study import Spec
from pluvio.sources.clean_csv import FEATURE_COLUMNS

RAIN_TOMORROW = Spec(1, "logistic", "all", FEATURE_COLUMNS, "rain_tomorrow")

#: Shares of the modelling rows that the learning curve trains on.
FRACTIONS = (0.01, 0.05, 0.1, 0.2, 0.4, 0.8)


def _scores(scored: DataFrame, key: str) -> DataFrame:
    return score_row(confusion_counts(scored, [key]), [key])


def compared_fits(train: DataFrame, test: DataFrame, key: str, names: DataFrame, dim: int) -> tuple[DataFrame, DataFrame]:
    """Scores on ``test`` of one logistic model for each value of ``key``, all fitted together, and the models.

    Both tables hold the key, features and label. ``names`` has one row for each model to
    report, also for those without training or test rows.
    """
    models = fit_grouped_logistic(train, [key], dim)
    scores = _scores(score_grouped_logistic(test, models, [key], dim), key)
    report = names.join(models.select(key, "n_train"), key, "left").join(scores, key, "left")
    counts = ["n_train", "n_test", "tn", "fp", "fn", "tp"]
    return report.fillna(0, counts).select(key, *counts, "f1"), models


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rain-tomorrow model fitted on growing shares of the rows, each scored on the same test side.

    Rows are chosen by the hash of the keyed split, so each training set contains the smaller ones.
    """
    rows = modelling_table(spark, tables_dir).where(study.usable_for(RAIN_TOMORROW))
    rows = study.spread(rows, ["row_id"]).select(
        md5_bucket(200, "row_id").alias("bucket"), F.array(*FEATURE_COLUMNS).alias("features"),
        F.col("rain_tomorrow").alias("label"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    fractions = F.array(*map(F.lit, FRACTIONS))
    names = spark.createDataFrame([(f,) for f in FRACTIONS], "fraction double")
    try:
        chosen = F.filter(fractions, lambda f: F.col("bucket") < 10000 * f)
        train = rows.select(F.explode(chosen).alias("fraction"), "features", "label")
        test = rows.where("bucket >= 8000").select(F.explode(fractions).alias("fraction"), "features", "label")
        report, models = compared_fits(train, test, "fraction", names, len(FEATURE_COLUMNS))
        on_train = _scores(score_grouped_logistic(train, models, ["fraction"], len(FEATURE_COLUMNS)), "fraction")
        return report.join(on_train.select("fraction", F.col("f1").alias("train_f1")), "fraction", "left").checkpoint()
    finally:
        rows.unpersist()


def yesterday_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rain-tomorrow model with today's features alone, and with those of the day before as well.

    Both are fitted and scored on the same days: those whose station also has a complete
    observation one calendar day earlier.
    """
    latest = latest_values(observations(spark, tables_dir), clean_values).where("complete")
    days = latest.withColumn("day", valid_day("Date")).where("day is not null")
    before = days.select("station", F.date_add("day", 1).alias("day"), F.array(*FEATURE_COLUMNS).alias("earlier"))
    rows = days.where(study.usable_for(RAIN_TOMORROW)).join(before, ["station", "day"])
    today, none = F.array(*FEATURE_COLUMNS), F.array(*[F.lit(0.0)] * len(FEATURE_COLUMNS))
    sets = F.array(
        F.struct(F.lit("today").alias("feature_set"), F.concat(today, none).alias("features")),
        F.struct(F.lit("today_and_yesterday").alias("feature_set"), F.concat(today, "earlier").alias("features")),
    )
    side = keyed_side(F.concat_ws(":", "station", "Date")).alias("split")
    rows = rows.select(side, F.col("rain_tomorrow").alias("label"), *FEATURE_COLUMNS, "earlier")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    names = spark.createDataFrame([("today",), ("today_and_yesterday",)], "feature_set string")
    try:
        sides = [rows.where(F.col("split") == s).select(F.inline(sets), "label") for s in (TRAIN, TEST)]
        return compared_fits(*sides, "feature_set", names, 2 * len(FEATURE_COLUMNS))[0].checkpoint()
    finally:
        rows.unpersist()


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier scores of the fitted model, of the season's usual weather and of today's weather.

    Climatology forecasts the share of rain among training days of the station and month,
    persistence the share among training days with the same weather today. Skill is the
    part of climatology's error that a method avoids.
    """
    clean = clean_weather(typed_with_ids(spark, tables_dir), keys=("row_id", "Location", "Date"))
    rows = keyed_split(clean.where(study.usable_for(RAIN_TOMORROW)))
    rows = study.spread(with_station(rows), ["row_id"]).select(
        "row_id", "station", F.month(valid_day("Date")).alias("month"), "rain_today", "split", F.lit(1).alias("model"),
        F.array(*FEATURE_COLUMNS).alias("features"), F.col("rain_tomorrow").alias("label"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = fit_grouped_logistic(rows.where(F.col("split") == TRAIN), ["model"], len(FEATURE_COLUMNS))
        known = rows.where("station is not null and month is not null and rain_today in (0.0, 1.0)")
        train, test = (known.where(F.col("split") == side) for side in (TRAIN, TEST))
        scored = score_grouped_logistic(test, models, ["model"], len(FEATURE_COLUMNS))
        share = F.avg("label")
        scored = join_small(scored, train.groupBy("station", "month").agg(share.alias("usual")), ["station", "month"], "left")
        scored = join_small(scored, train.groupBy("rain_today").agg(share.alias("as_today")), "rain_today", "left")
        overall = F.lit(train.agg(share).first()[0]).cast("double")
        methods = {
            "climatology": F.coalesce("usual", overall),
            "persistence": F.coalesce("as_today", overall),
            "logistic": F.coalesce("p_rain", F.lit(0.0)),
        }
        errors = [F.avg((p - F.col("label")) * (p - F.col("label"))).alias(name) for name, p in methods.items()]
        sums = scored.agg(F.count(F.lit(1)).alias("n"), *errors).checkpoint()
    finally:
        rows.unpersist()
    report = sums.select("n", "climatology", F.inline(F.array(
        *[F.struct(F.lit(name).alias("method"), F.col(name).alias("brier")) for name in methods]
    )))
    skill = F.when(F.col("climatology") != 0, 1 - F.col("brier") / F.col("climatology"))
    return report.select("method", "n", "brier", skill.alias("skill"))
