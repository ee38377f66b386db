"""Quarantined readings and comparisons of forecasts against plain Python, on small stored tables."""

import datetime
import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from test_observation_jobs import NUMERIC, _clean_by_hand, code, number, station, text

from pluvio.jobs import model_jobs, plausibility_jobs, skill_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def raw(folder):
    return pq.read_table(os.path.join(folder, "observations.parquet")).to_pandas()


def bucket(key):
    return int(hashlib.md5(f"200:{key}".encode()).hexdigest()[:8], 16) % 10000


def day(value):
    try:
        return datetime.date.fromisoformat(value) if value and len(value) == 10 and value[4] == "-" else None
    except ValueError:
        return None


def newton(x, y):
    """Log-odds coefficients of an unpenalized fit, by plain Newton steps."""
    mean, spread = x.mean(axis=0), x.std(axis=0)
    u = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    beta = np.zeros(u.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-u @ beta))
        beta += np.linalg.solve(u.T @ (u * (p * (1 - p))[:, None]), u.T @ (y - p))
    return lambda z: 1 / (1 + np.exp(-np.column_stack([np.ones(len(z)), (z - mean) / spread]) @ beta))


def dry_f1(y, predicted):
    tn = np.sum((y == 0) & (predicted == 0))
    return 2 * tn / (2 * tn + np.sum(y != predicted))


def test_implausible_readings(spark, folder, raw, scratch):
    expected, plausible = set(), 0
    for i, row in enumerate(raw.to_dict("records")):
        v = {c: number(row[c]) for c in NUMERIC}
        low = lambda *names, than: any(v[c] is not None and than is not None and v[c] < than for c in names)
        high = lambda *names, than: any(v[c] is not None and than is not None and v[c] > than for c in names)
        rain, label = v["Rainfall"], code(row["RainToday"])
        broken = {
            "temperature": high("MinTemp", "Temp9am", "Temp3pm", than=v["MaxTemp"]) or low("Temp9am", "Temp3pm", than=v["MinTemp"]),
            "humidity": low("Humidity9am", "Humidity3pm", than=0) or high("Humidity9am", "Humidity3pm", than=100),
            "cloud": low("Cloud9am", "Cloud3pm", than=0) or high("Cloud9am", "Cloud3pm", than=8),
            "negative": low("Rainfall", "Evaporation", "Sunshine", "WindGustSpeed", "WindSpeed9am", "WindSpeed3pm", than=0),
            "rain_label": rain is not None and (label == 1 and rain < 1 or label == 0 and rain >= 1),
        }
        expected |= {(i, rule, row["Location"], row["Date"]) for rule, is_broken in broken.items() if is_broken}
        plausible += not any(broken.values())
    found = plausibility_jobs.implausible_readings(spark, folder, f"file://{scratch}/out")
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and expected
    assert spark.read.parquet(f"{scratch}/out/plausible").count() == plausible


def test_learning_curve(spark, folder, raw):
    clean = {i: r for i, r in _clean_by_hand(raw).items() if r[6] in (0, 1)}
    test = np.array([r for i, r in clean.items() if bucket(i) >= 8000], float)
    found = {r.fraction: r for r in skill_jobs.learning_curve(spark, folder).collect()}
    assert sorted(found) == sorted(skill_jobs.FRACTIONS)
    for fraction, row in found.items():
        train = np.array([r for i, r in clean.items() if bucket(i) < 10000 * fraction], float)
        assert (row.n_train, row.n_test) == (len(train), len(test))
        if fraction >= 0.2:
            model = newton(train[:, :5], train[:, 6])
            assert row.f1 == pytest.approx(dry_f1(test[:, 6], model(test[:, :5]) > 0.5), abs=1e-9)
            assert row.train_f1 == pytest.approx(dry_f1(train[:, 6], model(train[:, :5]) > 0.5), abs=1e-9)
    whole = model_jobs.rain_tomorrow_logistic(spark, folder).first()
    assert all(found[0.8][c] == whole[c] for c in ("n_test", "tn", "fp", "fn", "tp", "f1"))


def test_yesterday_logistic(spark, folder, raw):
    latest = {}
    for row in raw.to_dict("records"):
        key = (station(row["Location"]), row["Date"])
        rank = (row["received_at"], tuple((row[c] is not None, row[c] or "") for c in raw.columns if c != "received_at"))
        if key[0] and text(row["Date"]) and (key not in latest or rank > latest[key][0]):
            latest[key] = (rank, row)
    frame = raw.iloc[:0].copy()
    keys, rows = list(latest), [r for _, r in latest.values()]
    clean = _clean_by_hand(type(frame)(rows, columns=frame.columns).astype(object))
    days = {(keys[i][0], day(keys[i][1])): r for i, r in clean.items() if day(keys[i][1])}
    sides = {"train": [], "test": []}
    for (name, date), r in days.items():
        before = days.get((name, date - datetime.timedelta(days=1)))
        if before and r[6] in (0, 1):
            sides["train" if bucket(f"{name}:{date}") < 8000 else "test"].append((*r[:5], *before[:5], r[6]))
    train, test = np.array(sides["train"]), np.array(sides["test"])
    found = {r.feature_set: r for r in skill_jobs.yesterday_logistic(spark, folder).collect()}
    for name, n in (("today", 5), ("today_and_yesterday", 10)):
        row = found[name]
        assert (row.n_train, row.n_test, row.tn + row.fp + row.fn + row.tp) == (len(train), len(test), len(test))
        assert row.f1 == pytest.approx(dry_f1(test[:, -1], newton(train[:, :n], train[:, -1])(test[:, :n]) > 0.5), abs=1e-9)


def test_forecast_skill(spark, folder, raw):
    clean = {i: r for i, r in _clean_by_hand(raw).items() if r[6] in (0, 1)}
    rows = np.array([r for i, r in clean.items() if bucket(i) < 8000], float)
    model = newton(rows[:, :5], rows[:, 6])
    known = [(i, r, station(raw["Location"][i]), day(raw["Date"][i])) for i, r in clean.items()]
    known = [(i, r, s, d.month) for i, r, s, d in known if s and d and r[5] in (0, 1)]
    train = [k for k in known if bucket(k[0]) < 8000]
    test = [k for k in known if bucket(k[0]) >= 8000]
    share = lambda chosen: np.mean([r[6] for _, r, _, _ in chosen or train])
    forecasts = {
        "climatology": [share([t for t in train if t[2:] == k[2:]]) for k in test],
        "persistence": [share([t for t in train if t[1][5] == k[1][5]]) for k in test],
        "logistic": model(np.array([k[1][:5] for k in test])),
    }
    truth = np.array([k[1][6] for k in test])
    brier = {name: np.mean((np.array(p) - truth) ** 2) for name, p in forecasts.items()}
    found = {r.method: r for r in skill_jobs.forecast_skill(spark, folder).collect()}
    assert set(found) == set(brier)
    for name, row in found.items():
        assert row.n == len(test)
        assert row.brier == pytest.approx(brier[name], rel=1e-6)
        assert row.skill == pytest.approx(1 - brier[name] / brier["climatology"], abs=1e-6)
