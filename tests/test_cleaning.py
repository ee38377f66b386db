from pluvio.operators.cleaning import clean_weather
from pluvio.sources.observations import ARRIVAL_COLUMN, RAW_COLUMNS, type_observations

# A made-up base observation; each case changes some fields.
BASE = {
    "Date": "2020-01-01", "Location": "S0", "MinTemp": "10", "MaxTemp": "24", "Rainfall": "0",
    "Evaporation": "4", "Sunshine": "9", "WindGustDir": "W", "WindGustSpeed": "40", "WindDir9am": "N",
    "WindDir3pm": "W", "WindSpeed9am": "10", "WindSpeed3pm": "20", "Humidity9am": "71", "Humidity3pm": "22",
    "Pressure9am": "1010", "Pressure3pm": "1007", "Cloud9am": "7", "Cloud3pm": "2", "Temp9am": "15",
    "Temp3pm": "22", "RainToday": "No", "RainTomorrow": "Yes",
}
CASES = [
    {},
    {"Sunshine": "NA", "WindDir9am": "NA"},
    {"Cloud3pm": "NA"},
    {"Rainfall": "NA"},
    {"Date": ""},
    {"RainTomorrow": "NA"},
    {"MinTemp": "-6", "RainToday": "Yes", "RainTomorrow": "No"},
    {"RainToday": "yes"},
    {"Humidity3pm": "1O.4"},
]


def test_cleaning_hand_cases(spark):
    rows = []
    for i, change in enumerate(CASES):
        row = dict(BASE, **change)
        rows.append((i, *[row[c] for c in RAW_COLUMNS], None))
    schema = "row_id bigint, " + ", ".join(f"`{c}` string" for c in RAW_COLUMNS) + f", {ARRIVAL_COLUMN} timestamp"
    typed = type_observations(spark.createDataFrame(rows, schema), keep=("row_id",))
    got = {r["row_id"]: tuple(r)[1:] for r in clean_weather(typed).collect()}
    assert sorted(got) == [0, 1, 6, 7]
    assert got[0] == (40.0, 4.5, 1008.5, 46.5, 17.75, 0.0, 1.0)
    assert got[1] == got[0]
    assert got[6] == (40.0, 4.5, 1008.5, 46.5, 13.75, 1.0, 0.0)
    assert got[7] == (40.0, 4.5, 1008.5, 46.5, 17.75, None, 1.0)
