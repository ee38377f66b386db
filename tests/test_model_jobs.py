"""Model jobs against an independent numpy fit of the same experiments."""

import dataclasses
import hashlib
import os

import numpy as np
import pytest

from pluvio.jobs import model_jobs, observation_jobs
from pluvio.operators.audits import null_counts, stored_with_null_counts
from pluvio.plans import study

FEATURES = ["wind_gust", "cloud", "pressure", "humidity", "temp"]


def _irls(x, y, steps=50):
    """Plain Newton iterations for an unpenalized logistic model with intercept."""
    a = np.column_stack([np.ones(len(x)), x])
    scale = np.r_[1.0, x.std(axis=0)]
    shift = np.r_[0.0, x.mean(axis=0)]
    z = (a - shift) / scale
    z[:, 0] = 1.0
    beta = np.zeros(a.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-z @ beta))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return z, beta, shift, scale


def _side(row_id):
    return "train" if int(hashlib.md5(f"200:{row_id}".encode()).hexdigest()[:8], 16) % 10000 < 8000 else "test"


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = observation_jobs.modelling_table(spark, folder).collect()
    return folder, rows


@pytest.mark.parametrize("target", ["rain_today", "rain_tomorrow"])
def test_all_features_counts_match_numpy(spark, clean, target):
    folder, rows = clean
    usable = [r for r in rows if r[target] in (0.0, 1.0)]
    train = [r for r in usable if _side(r["row_id"]) == "train"]
    test = [r for r in usable if _side(r["row_id"]) == "test"]
    x = np.array([[r[c] for c in FEATURES] for r in train])
    y = np.array([r[target] for r in train])
    _, beta, shift, scale = _irls(x, y)
    xt = (np.column_stack([np.ones(len(test)), [[r[c] for c in FEATURES] for r in test]]) - shift) / scale
    xt[:, 0] = 1.0
    eta = xt @ beta
    pred = (eta > 0).astype(float)
    lab = np.array([r[target] for r in test])
    want = {
        "tn": int(((lab == 0) & (pred == 0)).sum()), "fp": int(((lab == 0) & (pred == 1)).sum()),
        "fn": int(((lab == 1) & (pred == 0)).sum()), "tp": int(((lab == 1) & (pred == 1)).sum()),
    }
    got = {r["target"]: r for r in model_jobs.evaluate_all_features(spark, folder).collect()}[target]
    assert got["n_test"] == len(test)
    for k, v in want.items():
        assert abs(got[k] - v) <= max(1, 0.002 * len(test))
    assert got["f1"] == pytest.approx(2 * got["tn"] / (2 * got["tn"] + got["fp"] + got["fn"]))


def test_coefficients_and_scores_agree(spark, clean):
    folder, rows = clean
    coefs = {(r["spec_id"], r["term"]): r["coefficient"] for r in model_jobs.logistic_coefficients(spark, folder).collect()}
    usable = [r for r in rows if r["rain_tomorrow"] in (0.0, 1.0) and _side(r["row_id"]) == "train"]
    x = np.array([[r[c] for c in FEATURES] for r in usable])
    _, beta, shift, scale = _irls(x, np.array([r["rain_tomorrow"] for r in usable]))
    slopes = beta[1:] / scale[1:]
    intercept = beta[0] - (beta[1:] * shift[1:] / scale[1:]).sum()
    assert coefs[(2, "intercept")] == pytest.approx(intercept, rel=1e-6)
    for name, value in zip(FEATURES, slopes):
        assert coefs[(2, name)] == pytest.approx(value, rel=1e-6, abs=1e-9)
    scored = model_jobs.score_holdout(spark, folder).collect()
    for r in scored:
        assert (r["prediction"] == 1.0) == (r["p_rain"] > 0.5)


def test_feature_comparison_and_shortlist_shapes(spark, clean):
    folder, _ = clean
    comparison = model_jobs.logistic_feature_study(spark, folder).orderBy("position").collect()
    assert [r["feature_set"] for r in comparison] == ["all", "wind_gust", "cloud", "pressure", "humidity", "temp"]
    assert all(r["f1_today"] is not None and r["f1_tomorrow"] is not None for r in comparison)


def _counts(train, test, columns, target):
    """tn, fp, fn, tp on the test rows of a model fitted to the training rows."""
    _, beta, shift, scale = _irls(np.array([[r[c] for c in columns] for r in train]), np.array([r[target] for r in train]))
    x = (np.column_stack([np.ones(len(test)), [[r[c] for c in columns] for r in test]]) - shift) / scale
    x[:, 0] = 1.0
    cells = [(r[target], float(p)) for r, p in zip(test, x @ beta > 0)]
    return [cells.count(cell) for cell in ((0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0))]


def test_single_features_match_numpy(spark, clean):
    folder, rows = clean
    found = {(r.target, r.feature_set): [r.tn, r.fp, r.fn, r.tp] for r in model_jobs.single_feature_sweep(spark, folder).collect()}
    assert len(found) == 10
    for (target, feature), counts in found.items():
        usable = [r for r in rows if r[target] in (0.0, 1.0)]
        sides = [[r for r in usable if _side(r["row_id"]) == side] for side in ("train", "test")]
        assert np.abs(np.subtract(counts, _counts(*sides, [feature], target))).max() <= 1


def test_held_out_stations_match_numpy(spark, clean):
    folder, rows = clean
    stations = {r.row_id: r for r in observation_jobs.station_grouped_split_job(spark, folder).collect()}
    assert all(r.split == _side(r.station) for r in stations.values() if r.station)
    usable = [r for r in rows if r["rain_tomorrow"] in (0.0, 1.0) and r["row_id"] in stations]
    sides = [[r for r in usable if stations[r["row_id"]].split == side] for side in ("train", "test")]
    found = model_jobs.station_holdout_logistic(spark, folder).first()
    expected = _counts(*sides, FEATURES, "rain_tomorrow")
    assert np.abs(np.subtract([found.tn, found.fp, found.fn, found.tp], expected)).max() <= 1


def test_nulls_of_stored_hand_off_rows(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "clean_lines.parquet"))
    rows = model_jobs.clean_file_rows(lines, study.default_specs())
    names = ["row_id", *FEATURES]
    stored, counts = stored_with_null_counts(rows, names, "rows", floating=FEATURES)
    assert counts.collect() == null_counts(rows, names, floating=FEATURES).collect()
    assert stored.dtypes == rows.dtypes and stored.exceptAll(rows).count() == 0 == rows.exceptAll(stored).count()


def test_experiments_share_one_split():
    specs = study.default_specs()
    assert study.common_split(specs) == study.common_split([]) == (200, 0.8)
    with pytest.raises(ValueError, match="different splits"):
        study.common_split([*specs, dataclasses.replace(specs[0], train_fraction=0.5)])
