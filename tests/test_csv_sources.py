import os

from pluvio.sources import clean_csv, raw_csv


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as handle:
        handle.write(text)


def _lines(spark, files):
    rows = [(n, i, line) for n, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_clean_lines_reader(spark):
    # Made-up hand-off lines, including corrupted cells and a ragged file.
    header = ",WindGustSpeed,cloud,pressure,humidity,temp,RainToday,RainTomorrow"
    files = {
        "good.csv": [header + "\r", "0,40,4.5,1008.5,46.5,17.75,0,1\r", header, '7,"4,5",NaN,1000,50,20,Yes,1.0'],
        "ragged.csv": [header, "1,2,3", "0,40,4.5,1008.5,46.5,17.75,0,1"],
        "empty.csv": ["\r"],
    }
    lines = _lines(spark, files)
    rows = {(r["file_name"], r["line_no"]): r for r in clean_csv.parse_clean_lines(lines).collect()}
    assert set(rows) == {("good.csv", 1), ("good.csv", 3)}
    bad = rows[("good.csv", 3)]
    assert bad["row_id"] == 7 and bad["wind_gust"] is None and bad["cloud"] != bad["cloud"]
    assert bad["rain_today"] is None and bad["rain_tomorrow"] == 1.0
    rejects = clean_csv.clean_line_rejects(lines).collect()
    assert [(r["file_name"], r["line_no"], r["fields"], r["file_rows"]) for r in rejects] == [("ragged.csv", 1, 3, 2)]


def test_raw_lines_reader_binds_by_header(spark):
    # Made-up station files: shuffled header with a note column, and two bad files.
    names = list(raw_csv.RAW_COLUMNS)
    shuffled = names[::-1] + ["StationNote"]
    row = {c: str(i) for i, c in enumerate(names)}
    row.update(Date="2020-01-01", Location="Somewhere Far", RainToday="No", RainTomorrow="Yes")
    line = ",".join(f'"{row[c]}"' if " " in row[c] else row[c] for c in names[::-1]) + ',"note, quoted"'
    files = {
        "r.csv": [",".join(shuffled), line, "", ",".join(shuffled), ",".join(row[c] for c in names[::-1][:5])],
        "short_header.csv": ["Date,Location", "x,y"],
        "wide.csv": [",".join(names), ",".join(["1"] * 30)],
    }
    lines = _lines(spark, files)
    typed = raw_csv.read_raw_csv_lines(lines).orderBy("row_id").collect()
    assert [r["file_name"] for r in typed] == ["r.csv", "r.csv"]
    assert [r["row_id"] for r in typed] == [0, 1]
    assert typed[0]["Location"] == "Somewhere Far" and typed[0]["MinTemp"] == 2.0
    assert typed[1]["Location"] is None
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in raw_csv.raw_line_rejects(lines).collect()}
    assert reasons[("r.csv", 2)] == "blank" and reasons[("r.csv", 3)] == "repeated_header"
    assert reasons[("r.csv", 4)] == "too_few_fields" and reasons[("wide.csv", 1)] == "too_many_fields"
    rejected = {r["file_name"]: r["reason"] for r in raw_csv.rejected_raw_files(lines).collect()}
    assert rejected == {"short_header.csv": "missing_columns", "wide.csv": "too_many_fields"}


def test_dense_positions_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(raw_csv, "POSITION_BUCKET", 128)
    keep = [i % 7 != 3 and i % 11 != 0 for i in range(1, 700)]
    df = spark.createDataFrame([("f", i, k) for i, k in zip(range(1, 700), keep)], "file_name string, line_no bigint, keep boolean")
    got = {r["line_no"]: r["row_id"] for r in raw_csv.dense_positions(df, "keep").collect()}
    kept = [i for i, k in zip(range(1, 700), keep) if k]
    assert got == {line: pos for pos, line in enumerate(kept)}
