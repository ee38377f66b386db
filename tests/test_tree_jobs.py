"""Tree, forest and per-station jobs: held-out accuracy and consistency checks."""

import os

import pytest

from pluvio.jobs import model_jobs, observation_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _always_dry_f1(row):
    dry = row["tn"] + row["fp"]
    rain = row["fn"] + row["tp"]
    return 2 * dry / (2 * dry + rain)


def test_classifiers_beat_always_dry(spark, folder):
    rows = model_jobs.classifier_sweep(spark, folder).collect()
    assert sorted((r["model"], r["feature_set"]) for r in rows) == [
        ("forest", "all"), ("forest", "humidity"), ("tree", "all"), ("tree", "humidity")]
    for r in rows:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"]
        assert r["f1"] > _always_dry_f1(r)


def test_tree_structure_is_consistent(spark, folder):
    nodes = model_jobs.decision_tree_fit(spark, folder).collect()
    for spec in {r["spec_id"] for r in nodes}:
        tree = {r["node_id"]: r for r in nodes if r["spec_id"] == spec}
        assert max(r["depth"] for r in tree.values()) <= 3
        for r in tree.values():
            if r["is_leaf"]:
                assert r["prediction"] == (1.0 if r["rain_votes"] > r["dry_votes"] else 0.0)
            else:
                assert r["feature"] is not None and r["threshold"] is not None
                assert 2 * r["node_id"] in tree and 2 * r["node_id"] + 1 in tree


def test_forest_predictions_follow_probabilities(spark, folder):
    rows = model_jobs.random_forest_fit(spark, folder).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r["p_rain"] <= 1.0
        if abs(r["p_rain"] - 0.5) > 1e-9:
            assert r["prediction"] == (1.0 if r["p_rain"] > 0.5 else 0.0)


def test_per_station_counts_cover_each_station_holdout(spark, folder):
    got = {r["station"]: r for r in model_jobs.per_station_logistic(spark, folder).collect()}
    rows = observation_jobs.station_rows(spark, folder)
    from pluvio.operators.splits import keyed_split

    test = keyed_split(rows).filter("split = 'test' AND rain_tomorrow IN (0.0, 1.0)")
    expected = {r["station"]: r["count"] for r in test.groupBy("station").count().collect()}
    assert {s: r["n_test"] for s, r in got.items()} == expected
    for r in got.values():
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"]
