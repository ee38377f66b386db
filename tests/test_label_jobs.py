"""Gap filling, label checks and leaks between the sides, against plain loops over the same rows."""

import datetime
from collections import Counter, defaultdict

import pytest

from pluvio.jobs import label_jobs, observation_jobs
from test_observation_jobs import _clean_by_hand, code, folder, number, raw, station, text

READINGS = ["WindGustSpeed", "Cloud9am", "Cloud3pm", "Pressure9am", "Pressure3pm", "Humidity9am", "Humidity3pm",
            "Temp9am", "Temp3pm", "MinTemp", "MaxTemp"]


def day(value):
    try:
        return datetime.date.fromisoformat(value) if len(value or "") == 10 else None
    except ValueError:
        return None


def test_gaps_take_the_mean_of_station_and_month(spark, folder, raw):
    rows = raw.to_dict("records")
    values = defaultdict(list)
    for r in rows:
        for c in READINGS:
            if number(r[c]) is not None:
                values[c].append(number(r[c]))
                if station(r["Location"]) and day(r["Date"]):
                    values[c, station(r["Location"]), day(r["Date"]).month].append(number(r[c]))
    means = {k: sum(v) / len(v) for k, v in values.items()}
    want = {}
    for i, r in enumerate(rows):
        if text(r["RainToday"]) is None or text(r["RainTomorrow"]) is None:
            continue
        full, filled = {}, 0
        for c in READINGS:
            full[c] = number(r[c])
            if full[c] is None:
                month = day(r["Date"]).month if day(r["Date"]) else None
                full[c] = means.get((c, station(r["Location"]), month), means.get(c))
                filled += 1
        temps = [full[c] for c in ("Temp9am", "Temp3pm", "MinTemp", "MaxTemp")]
        want[i] = (full["WindGustSpeed"], (full["Cloud9am"] + full["Cloud3pm"]) / 2, sum(temps) / 4, filled)
    got = {r["row_id"]: r for r in label_jobs.fill_missing_readings(spark, folder).collect()}
    assert set(got) == set(want)
    for i, (gust, cloud, temp, filled) in want.items():
        assert (got[i]["wind_gust"], got[i]["cloud"], got[i]["temp"]) == pytest.approx((gust, cloud, temp))
        assert got[i]["filled"] == filled
    for i, clean in _clean_by_hand(raw).items():
        assert tuple(got[i])[1:] == (*clean, 0)


def test_next_day_labels(spark, folder):
    latest = {}
    for r in observation_jobs.latest_station_day_job(spark, folder).collect():
        if day(r["Date"]):
            latest[r["station"], day(r["Date"])] = (code(r["RainToday"]), code(r["RainTomorrow"]))
    want = defaultdict(Counter)
    for (name, at), (_, tomorrow) in latest.items():
        today = latest.get((name, at + datetime.timedelta(days=1)), (None, None))[0]
        want[name]["days"] += 1
        if tomorrow in (0.0, 1.0) and today in (0.0, 1.0):
            want[name]["compared"] += 1
            want[name]["missed_rain"] += tomorrow < today
            want[name]["false_rain"] += tomorrow > today
    got = {r["station"]: r for r in label_jobs.next_day_label_check(spark, folder).collect()}
    assert set(got) == set(want)
    for name, counts in want.items():
        assert all(got[name][c] == counts[c] for c in ("days", "compared", "missed_rain", "false_rain"))
        assert (got[name]["agree_share"] is None) == (counts["compared"] == 0)


def test_leaks_between_the_sides(spark, folder, raw):
    sides = {r["row_id"]: r["split"] for r in observation_jobs.keyed_split_job(spark, folder).collect()}
    rows = [(sides[i], station(r["Location"]), r["Date"], tuple(map(str, r.values())))
            for i, r in enumerate(raw.to_dict("records")) if i in sides and station(r["Location"])]
    days = {(s, d) for side, s, d, _ in rows if side == "train"}
    copies = {whole for side, _, _, whole in rows if side == "train"}
    test = [r for r in rows if r[0] == "test"]
    got = label_jobs.split_leakage(spark, folder).first()
    assert got["test_rows"] == len(test)
    assert got["same_day"] == sum((s, d) in days for _, s, d, _ in test)
    assert got["same_row"] == sum(whole in copies for *_, whole in test)
