import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from pluvio.operators.logistic import SINGLE_CLASS, advance, fit_grouped_logistic, score_grouped_logistic


def _made_up_rows(seed, n, weights):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(50, 10, n), rng.normal(1010, 5, n), rng.uniform(0, 8, n)])
    eta = weights[0] + x @ np.array(weights[1:])
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(float)
    return [(x[i].tolist(), float(y[i])) for i in range(n)]


def test_grouped_fit_matches_mllib_per_group(spark):
    groups = {"a": _made_up_rows(1, 800, [8.0, 0.05, -0.01, 0.3]), "b": _made_up_rows(2, 500, [-2.0, 0.05, 0.0, -0.2])}
    rows = [(g, x, y) for g, data in groups.items() for x, y in data]
    rows.append(("c", [1.0, 2.0, 3.0], 1.0))  # one class only
    df = spark.createDataFrame(rows, "g string, features array<double>, label double")
    models = {r["g"]: r for r in fit_grouped_logistic(df, ["g"], 3).collect()}
    assert models["c"]["status"] == SINGLE_CLASS and models["c"]["constant_class"] == 1.0
    for g in ("a", "b"):
        part = spark.createDataFrame([(x[0], x[1], x[2], y) for x, y in groups[g]], "x0 double, x1 double, x2 double, label double")
        vec = VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="v").transform(part)
        ref = LogisticRegression(featuresCol="v", labelCol="label", regParam=0.0, tol=1e-12, maxIter=500).fit(vec)
        ours = models[g]
        assert ours["status"] == "converged"
        assert ours["intercept"] == pytest.approx(ref.intercept, rel=1e-4, abs=1e-6)
        assert ours["coefficients"] == pytest.approx(list(ref.coefficients), rel=1e-4, abs=1e-6)


def test_scoring_rules(spark):
    train = spark.createDataFrame(
        [("a", [float(i)], float(i % 3 == 0)) for i in range(60)] + [("c", [0.0], 0.0)],
        "g string, features array<double>, label double",
    )
    models = fit_grouped_logistic(train, ["g"], 1)
    test = spark.createDataFrame([("a", [3.0]), ("c", [9.0]), ("z", [1.0])], "g string, features array<double>")
    scored = {r["g"]: r for r in score_grouped_logistic(test, models, ["g"], 1).collect()}
    assert 0.0 < scored["a"]["p_rain"] < 1.0
    assert scored["c"]["prediction"] == 0.0 and scored["c"]["p_rain"] == 0.0
    assert scored["z"]["prediction"] == 0.0 and scored["z"]["p_rain"] is None


def test_solving_on_the_driver_and_in_tasks_agrees(spark):
    rows = [(g, x, y) for g, seed in (("a", 3), ("b's", 4)) for x, y in _made_up_rows(seed, 300, [6.0, 0.05, -0.008, 0.2])]
    df = spark.createDataFrame(rows + [("c", [1.0, 2.0, 3.0], 0.0)], "g string, features array<double>, label double")
    on_driver = {r["g"]: r for r in fit_grouped_logistic(df, ["g"], 3).collect()}
    in_tasks = {r["g"]: r for r in fit_grouped_logistic(df, ["g"], 3, groups_from_data=True).collect()}
    assert on_driver["c"] == in_tasks["c"]
    for g in ("a", "b's"):
        assert in_tasks[g]["status"] == on_driver[g]["status"] == "converged"
        assert in_tasks[g]["intercept"] == pytest.approx(on_driver[g]["intercept"], rel=1e-9)
        assert in_tasks[g]["coefficients"] == pytest.approx(on_driver[g]["coefficients"], rel=1e-9)


def test_a_step_that_makes_the_fit_worse_is_halved():
    model = {"beta": [4.0, 0.0], "move": [4.0, 0.0], "loss": 10.0, "sd": [1.0]}
    changed = advance(model, 12.0, [0.0, 0.0], [1.0, 0.0, 1.0], 2)
    assert changed == {"beta": [2.0, 0.0], "move": [2.0, 0.0], "loss": 10.0, "step": 2.0}
