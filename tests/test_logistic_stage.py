"""The logistic pipeline stage: saving, loading and scoring. Rows are made up."""

import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from pluvio.operators.logistic import fit_grouped_logistic, score_grouped_logistic
from pluvio.operators.logistic_stage import NewtonLogistic
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    data = [(i, rng.gauss(50, 12), rng.gauss(1010, 6)) for i in range(600)]
    data = [(i, h, p, float(rng.random() < 1 / (1 + 2.718 ** -(0.1 * (h - 60) - 0.05 * (p - 1010))))) for i, h, p in data]
    return spark.createDataFrame(data, "id int, humidity double, pressure double, rain double").cache()


def test_a_loaded_pipeline_scores_alike(spark, rows, scratch):
    assembler = VectorAssembler(inputCols=["humidity", "pressure"], outputCol="packed")
    stage = NewtonLogistic(featuresCol="packed", labelCol="rain", probabilityCol="chances")
    fitted = Pipeline(stages=[assembler, stage]).fit(rows)
    fitted.write().save(f"file://{scratch}/model")
    scored = lambda model, df: sorted(
        tuple(r) for r in model.transform(df).select("id", vector_to_array("chances")[1], "prediction").collect()
    )
    before = scored(fitted, rows)
    # A new session, as a later application has it.
    later = spark.newSession().createDataFrame([tuple(r) for r in rows.collect()], rows.schema)
    assert scored(PipelineModel.load(f"file://{scratch}/model"), later) == before

    packed = rows.select("id", F.lit(1).alias("g"), F.array("humidity", "pressure").alias("features"), F.col("rain").alias("label"))
    grouped = score_grouped_logistic(packed, fit_grouped_logistic(packed, ["g"], 2), ["g"], 2)
    expected = sorted(tuple(r) for r in grouped.select("id", "p_rain", "prediction").collect())
    assert [(i, c) for i, _, c in before] == [(i, c) for i, _, c in expected]
    assert [p for _, p, _ in before] == pytest.approx([p for _, p, _ in expected], rel=1e-9)


def test_one_class_is_certain_and_no_rows_are_refused(rows, scratch):
    assembler = VectorAssembler(inputCols=["humidity"], outputCol="features")
    pipeline = Pipeline(stages=[assembler, NewtonLogistic(labelCol="rain")])
    pipeline.fit(rows.where("rain = 1")).write().save(f"file://{scratch}/model")
    scored = PipelineModel.load(f"file://{scratch}/model").transform(rows)
    assert scored.where("prediction = 1").count() == rows.count()
    assert scored.select(vector_to_array("probability")[1]).distinct().collect() == [(1.0,)]
    with pytest.raises(ValueError, match="no rows"):
        pipeline.fit(rows.where("false"))
