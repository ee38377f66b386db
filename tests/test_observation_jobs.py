"""Observation jobs against independent pandas versions on small tables with odd rows."""

import collections
import hashlib
import math
import os
import re
import unicodedata

import numpy as np
import pyarrow.parquet as pq
import pytest

from pluvio.jobs import observation_jobs as jobs
from pluvio.operators.splits import random_split

NA = {"", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A",
      "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
NUMERIC = ["MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine", "WindGustSpeed", "WindSpeed9am",
           "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm", "Cloud9am", "Cloud3pm",
           "Temp9am", "Temp3pm"]
REQUIRED = ["Date", "MinTemp", "MaxTemp", "Rainfall", "WindGustSpeed", "Cloud9am", "Cloud3pm", "Pressure9am",
            "Pressure3pm", "Humidity9am", "Humidity3pm", "Temp9am", "Temp3pm", "RainToday", "RainTomorrow"]


def number(v):
    if v is None or v in NA:
        return None
    t = v.strip()
    return float(t) if DECIMAL.fullmatch(t) else None


def text(v):
    return None if v is None or v in NA else v


def code(v):
    if v == "Yes":
        return 1.0
    if v == "No":
        return 0.0
    return number(v)


def station(v):
    if v is None or v.strip() == "" or v in NA:
        return None
    return unicodedata.normalize("NFC", v.strip()).lower()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def raw(folder):
    return pq.read_table(os.path.join(folder, "observations.parquet")).to_pandas()


def _clean_by_hand(raw):
    rows = {}
    for i, r in enumerate(raw.to_dict("records")):
        typed = {c: number(r[c]) if c in NUMERIC else text(r[c]) for c in REQUIRED}
        if any(typed[c] is None for c in REQUIRED):
            continue
        rows[i] = (
            typed["WindGustSpeed"],
            (typed["Cloud9am"] + typed["Cloud3pm"]) / 2,
            (typed["Pressure9am"] + typed["Pressure3pm"]) / 2,
            (typed["Humidity9am"] + typed["Humidity3pm"]) / 2,
            (typed["Temp9am"] + typed["Temp3pm"] + typed["MinTemp"] + typed["MaxTemp"]) / 4,
            code(r["RainToday"]),
            code(r["RainTomorrow"]),
        )
    return rows


def test_source_row_id_is_stored_order(spark, folder, raw):
    got = jobs.source_row_id(spark, folder).orderBy("row_id").collect()
    assert [r["row_id"] for r in got] == list(range(len(raw)))
    assert [r["Location"] for r in got] == raw["Location"].tolist()


def test_clean_weather_matches_hand_cleaning(spark, folder, raw):
    got = {r["row_id"]: tuple(r)[1:] for r in jobs.modelling_table(spark, folder).collect()}
    assert got == _clean_by_hand(raw)


def test_keyed_split_matches_md5(spark, folder):
    for r in jobs.keyed_split_job(spark, folder).collect():
        h = int(hashlib.md5(f"200:{r['row_id']}".encode()).hexdigest()[:8], 16) % 10000
        assert r["split"] == ("train" if h < 8000 else "test")


def test_dedupe_and_latest_station_day(spark, folder, raw):
    assert jobs.dedupe_observations(spark, folder).count() == len(raw.drop_duplicates())
    best = {}
    cols = [c for c in raw.columns if c != "received_at"]
    for r in raw.to_dict("records"):
        if station(r["Location"]) is None or r["Date"] is None or r["Date"].strip() == "" or r["Date"] in NA:
            continue
        key = (station(r["Location"]), r["Date"])
        rank = (r["received_at"], tuple((v is not None, v or "") for v in (r[c] for c in cols)))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    got = {(r["station"], r["Date"]): r for r in jobs.latest_station_day_job(spark, folder).collect()}
    assert set(got) == set(best)
    for key, (_, r) in best.items():
        assert [got[key][c] for c in cols] == [r[c] for c in cols]


def test_station_reports(spark, folder, raw):
    frame = raw.assign(station=raw["Location"].map(station))
    by_station = {r["station"]: r for r in jobs.late_arrivals(spark, folder).collect()}
    expected_rows = frame[frame.station.notna()].groupby("station").size().to_dict()
    assert {k: v["rows"] for k, v in by_station.items()} == expected_rows
    audit = {(r["station"], r["column_name"]): (r["rows"], r["missing"]) for r in jobs.null_audit_by_station(spark, folder).collect()}
    for st, group in frame.groupby("station", dropna=False):
        st = None if isinstance(st, float) and math.isnan(st) else st
        missing = sum(number(v) is None for v in group["Cloud9am"])
        assert audit[(st, "Cloud9am")] == (len(group), missing)


def test_approximate_counts(spark, folder, raw):
    frame = raw.assign(station=raw["Location"].map(station))
    usable = frame[frame.station.notna() & raw["Date"].map(lambda d: d is not None and d.strip() != "" and d not in NA)]
    exact = len(usable[["station", "Date"]].drop_duplicates())
    got = jobs.approx_station_days(spark, folder).first()
    assert got["rows"] == len(usable)
    assert abs(got["station_days"] - exact) <= 0.05 * exact
    clean = np.array(list(_clean_by_hand(raw).values()), dtype=float)
    for r in jobs.approx_feature_quantiles(spark, folder).collect():
        column = ["wind_gust", "cloud", "pressure", "humidity", "temp"].index(r["feature"])
        values = np.sort(clean[:, column])
        n = len(values)
        lo = np.searchsorted(values, r["value"], side="left") + 1
        hi = np.searchsorted(values, r["value"], side="right")
        assert lo <= (r["p"] + 0.01) * n + 1 and hi >= (r["p"] - 0.01) * n


def test_cleaned_rows_previews_and_vectors(spark, folder, raw):
    clean = _clean_by_hand(raw)
    complete = {r.row_id: r for r in jobs.drop_incomplete(spark, folder).collect()}
    assert set(complete) == set(clean)
    for i, row in complete.items():
        assert [row[c] for c in REQUIRED] == [number(raw[c][i]) if c in NUMERIC else text(raw[c][i]) for c in REQUIRED]
    assert [tuple(r) for r in jobs.preview_clean(spark, folder).collect()] == [(i, *clean[i]) for i in sorted(clean)[:5]]
    names = ["wind_gust", "cloud", "pressure", "humidity", "temp"]
    vectors = {(r.row_id, r.feature_set): r.features for r in jobs.assemble_features(spark, folder).collect()}
    assert len(vectors) == 6 * len(clean)
    for i, values in clean.items():
        assert vectors[i, "all"] == list(values[:5])
        assert [vectors[i, name] for name in names] == [[v] for v in values[:5]]


def test_random_split_is_repeatable_and_draws_copies_one_by_one(spark):
    rows = [(i, None if i % 3 else i * 0.5) for i in range(2000)] + [(7, 1.5)] * 25_000 + [(None, None)] * 40
    table = spark.createDataFrame(rows, "row int, split_by double")
    found = collections.Counter(tuple(r) for r in random_split(table.repartition(7)).collect())
    assert found == collections.Counter(tuple(r) for r in random_split(table.orderBy("split_by").coalesce(2)).collect())
    both = collections.Counter()
    for (row, by, _), n in found.items():
        both[row, by] += n
    assert both == collections.Counter(rows)
    assert abs(found[7, 1.5, "train"] - 20_000) <= 4 * math.sqrt(0.16 * 25_000)
    assert random_split(table.where("false")).count() == 0


def test_random_split_and_balance(spark, folder, raw):
    clean = _clean_by_hand(raw)
    sides = {r.row_id: r.split for r in jobs.random_split_job(spark, folder).collect()}
    n = len(clean)
    assert set(sides) == set(clean) and set(sides.values()) == {"train", "test"}
    assert abs(list(sides.values()).count("train") - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    bucket = {i: int(hashlib.md5(f"200:{i}".encode()).hexdigest()[:8], 16) % 10000 for i in clean}
    for row in jobs.split_balance_job(spark, folder).collect():
        at = 5 if row.target == "rain_today" else 6
        labels = [v[at] for i, v in clean.items() if (bucket[i] < 8000) == (row.split == "train")]
        usable = [v for v in labels if v in (0.0, 1.0)]
        assert (row.rows, row.usable, row.rain) == (len(labels), len(usable), usable.count(1.0))
