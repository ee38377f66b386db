"""The logistic model as a Spark ML pipeline stage.

:class:`NewtonLogistic` fits the same model as the study's experiments. It takes its
place in a ``Pipeline`` next to other stages, and what it fits is saved and loaded with
the pipeline, so that a later session scores new rows without fitting again.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.logistic import fit_grouped_logistic


class _Columns(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol):
    """The columns that the stage reads and adds; those of Spark's own classifiers by default."""


class NewtonLogistic(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Fits an unpenalized logistic model to a vector column and labels 0.0 and 1.0."""

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", probabilityCol: str = "probability"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> NewtonLogisticModel:
        rows = dataset.select(
            F.lit(1).alias("model"),
            vector_to_array(self.getFeaturesCol()).alias("features"),
            F.col(self.getLabelCol()).cast("double").alias("label"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first = rows.first()
            if first is None:
                raise ValueError("there are no rows to fit the model to")
            fitted = fit_grouped_logistic(rows, ["model"], len(first["features"])).first()
        finally:
            rows.unpersist()
        if fitted["constant_class"] is None:
            intercept, coefficients = fitted["intercept"], list(fitted["coefficients"])
        else:  # all rows have one class, which is then certain
            intercept, coefficients = math.copysign(math.inf, fitted["constant_class"] - 0.5), [0.0] * len(first["features"])
        model = NewtonLogisticModel()._set(intercept=intercept, coefficients=coefficients)
        return self._copyValues(model)


class NewtonLogisticModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model: adds the probabilities of both classes and the likelier class."""

    intercept = Param(Params._dummy(), "intercept", "log-odds where all features are 0", TypeConverters.toFloat)
    coefficients = Param(Params._dummy(), "coefficients", "one for each feature", TypeConverters.toListFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = vector_to_array(self.getFeaturesCol())
        odds = F.lit(self.getOrDefault(self.intercept))
        for k, coefficient in enumerate(self.getOrDefault(self.coefficients)):
            odds = odds + F.lit(coefficient) * features[k]
        rain = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
        return dataset.withColumns({
            self.getProbabilityCol(): array_to_vector(F.array(F.lit(1.0) - rain, rain)),
            self.getPredictionCol(): F.when(odds > 0, 1.0).otherwise(0.0),
        })
