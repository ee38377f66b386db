import pytest

from pluvio.operators.metrics import confusion_cells, confusion_counts, f_measure_by_label, score_row

# (tn, fp, fn, tp) -> expected F1 of dry and of rain
CASES = {
    "mixed": ((6, 1, 2, 1), 0.8, 0.4),
    "always_dry": ((78, 0, 22, 0), 0.876404, 0.0),
    "always_wrong": ((0, 1, 1, 0), 0.0, 0.0),
    "no_dry_day": ((0, 0, 1, 1), None, 0.666667),
    "no_rainy_day": ((1, 1, 0, 0), 0.666667, None),
}


def _pairs(spark):
    rows = []
    for name, ((tn, fp, fn, tp), _, _) in CASES.items():
        rows += [(name, 0.0, 0.0)] * tn + [(name, 0.0, 1.0)] * fp + [(name, 1.0, 0.0)] * fn + [(name, 1.0, 1.0)] * tp
    rows.append(("mixed", None, 1.0))
    rows.append(("mixed", float("nan"), 0.0))
    return spark.createDataFrame(rows, "case string, label double, prediction double")


def test_counts_and_f1(spark):
    counts = confusion_counts(_pairs(spark), ["case"])
    scores = {r["case"]: r for r in score_row(counts, ["case"]).collect()}
    by_label = {(r["case"], r["label"]): r["f1"] for r in f_measure_by_label(counts, ["case"]).collect()}
    for name, (cells, dry, rain) in CASES.items():
        r = scores[name]
        assert (r["tn"], r["fp"], r["fn"], r["tp"]) == cells
        for got, want in ((r["f1"], dry), (by_label[(name, 0.0)], dry), (by_label[(name, 1.0)], rain)):
            assert (got is None) if want is None else got == pytest.approx(want, abs=1e-6)


def test_four_cells_always(spark):
    counts = confusion_counts(_pairs(spark), ["case"])
    cells = confusion_cells(counts, ["case"]).collect()
    assert len(cells) == 4 * len(CASES)
    assert sum(r["n"] for r in cells if r["case"] == "no_dry_day") == 2
