"""Forecast jobs against plain numpy fits of the same rows."""

import hashlib

import numpy as np
import pytest

from pluvio.jobs import forecast_jobs
from pluvio.jobs.observation_jobs import table_path
from test_model_jobs import FEATURES, _irls, _side, clean
from test_observation_jobs import REQUIRED, number, text


def _probabilities(train, rows, target="rain_tomorrow", features=FEATURES):
    """P(rain) of each row from a model of the training rows."""
    x = np.array([[r[c] for c in features] for r in train])
    _, beta, shift, scale = _irls(x, np.array([r[target] for r in train]))
    z = np.column_stack([np.ones(len(rows)), (np.array([[r[c] for c in features] for r in rows]) - shift[1:]) / scale[1:]])
    return 1 / (1 + np.exp(-z @ beta))


def _dry_f1(labels, rainy):
    tn, fp, fn = sum(~labels & ~rainy), sum(~labels & rainy), sum(labels & ~rainy)
    return 2 * tn / (2 * tn + fp + fn)


def test_unlabelled_days_are_forecast(spark, clean):
    folder, rows = clean
    raw = spark.read.parquet(table_path(folder, "observations")).toPandas().to_dict("records")
    waiting = {
        i: r for i, r in enumerate(raw)
        if text(r["RainTomorrow"]) is None
        and all((text(r[c]) if c in ("Date", "RainToday") else number(r[c])) is not None for c in REQUIRED[:-1])
    }
    got = {r["row_id"]: r for r in forecast_jobs.forecast_unlabelled_days(spark, folder).collect()}
    assert set(got) == set(waiting) and not set(got) & {r["row_id"] for r in rows}
    features = [
        dict(zip(FEATURES, (
            number(r["WindGustSpeed"]),
            *[(number(r[f"{c}9am"]) + number(r[f"{c}3pm"])) / 2 for c in ("Cloud", "Pressure", "Humidity")],
            sum(number(r[c]) for c in ("Temp9am", "Temp3pm", "MinTemp", "MaxTemp")) / 4,
        )))
        for r in waiting.values()
    ]
    train = [r for r in rows if r["rain_tomorrow"] in (0.0, 1.0) and _side(r["row_id"]) == "train"]
    want = _probabilities(train, features)
    assert [got[i]["p_rain"] for i in waiting] == pytest.approx(list(want), rel=1e-6)


def test_each_year_is_predicted_from_earlier_ones(spark, clean):
    folder, rows = clean
    dates = [r["Date"] for r in spark.read.parquet(table_path(folder, "observations")).select("Date").collect()]
    of_year = {}
    for r in rows:
        date = dates[r["row_id"]]
        if r["rain_tomorrow"] in (0.0, 1.0) and date[4:5] == "-":
            of_year.setdefault(int(date[:4]), []).append(r)
    got = {r["year"]: r for r in forecast_jobs.yearly_backtest(spark, folder).collect()}
    assert sorted(got) == sorted(of_year)[1:]
    for year, report in got.items():
        train = [r for y in of_year if y < year for r in of_year[y]]
        assert (report["n_train"], report["n_test"]) == (len(train), len(of_year[year]))
        if len(train) > 300:
            rainy = _probabilities(train, of_year[year]) > 0.5
            labels = np.array([r["rain_tomorrow"] for r in of_year[year]]) == 1
            assert abs(report["tp"] - sum(labels & rainy)) <= 1 and abs(report["fp"] - sum(~labels & rainy)) <= 1


def test_features_are_chosen_on_the_training_side(spark, clean):
    folder, rows = clean

    def fold(r):
        return int(hashlib.md5(f"200:{r['row_id']}".encode()).hexdigest()[:8], 16) // 10000 % 5

    usable = [r for r in rows if r["rain_tomorrow"] in (0.0, 1.0)]
    train = [r for r in usable if _side(r["row_id"]) == "train"]
    test = [r for r in usable if _side(r["row_id"]) == "test"]
    got = forecast_jobs.cross_validated_feature_choice(spark, folder).collect()
    best = max(got, key=lambda r: (r["cv_f1"], -r["position"]))
    assert [r["feature_set"] for r in got if r["chosen"]] == [best["feature_set"]]
    for r in got:
        features = FEATURES if r["feature_set"] == "all" else [r["feature_set"]]
        labels, rainy = [], []
        for f in range(5):
            held = [row for row in train if fold(row) == f]
            labels += [row["rain_tomorrow"] == 1 for row in held]
            rainy += list(_probabilities([row for row in train if fold(row) != f], held, features=features) > 0.5)
        assert r["n"] == len(train)
        assert r["cv_f1"] == pytest.approx(_dry_f1(np.array(labels), np.array(rainy)), abs=0.002)
        if r["chosen"]:
            labels = np.array([row["rain_tomorrow"] for row in test]) == 1
            assert r["holdout_f1"] == pytest.approx(_dry_f1(labels, _probabilities(train, test, features=features) > 0.5), abs=0.01)
        else:
            assert r["holdout_f1"] is None
