"""CSV fields and records against Python's own CSV readers. All file contents are made up."""

import csv
import io
import os
import random

import pandas as pd
import pytest
from pluvio.plans import shared
from pluvio.sources.observations import RAW_COLUMNS
from pluvio.sources.raw_csv import read_raw_csv_lines


def multiline_files():
    rng = random.Random(2)
    files = {}
    for k in range(4):
        rows = [["", "Date", "Note"]]
        for i in range(400):
            note = "".join(rng.choices(["a", "b c", "\n", '"', ",", "é", "\n\n"], k=rng.randrange(20 if k else 2)))
            rows.append([str(i), rng.choice(["2020-01-01", 'a "b"', ""]), note])
        rows.append(["400", "", "line\n" * 3000])  # a record longer than several blocks
        rows += [["401", "", "x"]]
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows(rows)
        files[f"{k}.csv"] = out.getvalue()
    files["plain.csv"] = "a,b\n" + "1,5\" pipe\n" * 900  # quotes inside unquoted fields
    return files


def test_filters_do_not_split_a_line_again(spark):
    rows = [("a.csv", 0, ",".join(RAW_COLUMNS)), ("a.csv", 1, ",".join(["7"] * len(RAW_COLUMNS)))]
    typed = read_raw_csv_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))

    def splits(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(")

    complete = typed.where(" and ".join(f"{c} is not null" for c in RAW_COLUMNS))
    assert complete.count() == 1
    assert splits(complete) == splits(typed)
