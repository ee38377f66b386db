"""Physical-plan properties that matter at scale."""

import os

from pluvio.jobs import observation_jobs
from pluvio.operators.cleaning import clean_weather
from pluvio.sources.observations import type_observations


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_projection_without_shuffle_or_python(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "observations.parquet"))
    typed = type_observations(raw.withColumnRenamed("received_at", "row_id"), keep=("row_id",))
    plan = _plan(clean_weather(typed))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_label_audit_reads_only_label_columns(spark, data_dir):
    df = observation_jobs.label_text_audit(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "RainToday" in schema and "RainTomorrow" in schema
    assert "MinTemp" not in schema and "Location" not in schema


def test_modelling_table_has_no_python_step(spark, data_dir):
    plan = _plan(observation_jobs.modelling_table(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan
