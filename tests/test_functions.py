import hashlib
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pluvio.functions import (
    label_code,
    md5_bucket,
    packed_items,
    packed_texts,
    parse_decimal,
    parse_decimal_or_nan,
    parse_whole_number,
    reading,
    station_name,
    unpacked_texts,
)


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_decimal_parsing(spark):
    values = ["12", " 5 ", "-1.5", ".5", "1e3", "12,5", "1O.4", "--", "NaN", "", None, "+7."]
    got = _one(spark, parse_decimal(F.col("v")), values)
    assert got == [12.0, 5.0, -1.5, 0.5, 1000.0, None, None, None, None, None, None, 7.0]


def test_reading_treats_na_tokens_as_missing(spark):
    got = _one(spark, reading(F.col("v")), ["NA", "N/A", "#N/A", "-nan", "<NA>", "3"])
    assert got == [None, None, None, None, None, 3.0]


def test_nan_and_whole_numbers(spark):
    got = _one(spark, parse_decimal_or_nan(F.col("v")), ["NaN", "nan", "nAn", "4,5", "Yes", "2.5"])
    assert math.isnan(got[0]) and math.isnan(got[1]) and math.isnan(got[2])
    assert got[3:] == [None, None, 2.5]
    assert _one(spark, parse_whole_number(F.col("v")), ["17", "1.0", "1.5", "-", ""]) == [17, 1, None, None, None]


def test_label_codes_are_exact(spark):
    got = _one(spark, label_code(F.col("v")), ["Yes", "No", "yes", " Yes", "No ", "1", "0", "NA", None, "2"])
    assert got == [1.0, 0.0, None, None, None, 1.0, 0.0, None, None, 2.0]


def test_md5_bucket_matches_python(spark):
    keys = list(range(0, 500, 7))
    got = _one(spark, md5_bucket(200, F.col("v")), keys, "v bigint")
    want = [int(hashlib.md5(f"200:{k}".encode()).hexdigest()[:8], 16) % 10000 for k in keys]
    assert got == want


def test_station_name_normalizes(spark):
    # Made-up station names in composed and decomposed Unicode forms.
    values = ["Brænvik Downs", " brænvik downs ", "São Kelmar", "São Kelmar", "NA", "  ", None]
    got = _one(spark, station_name(F.col("v")), values)
    assert got == ["brænvik downs", "brænvik downs", "são kelmar", "são kelmar", None, None, None]


def test_packed_texts_sort_as_their_columns_and_come_back(spark):
    # Made-up texts with the characters that set packed texts apart.
    rng = random.Random(3)
    texts = [None, "", "\x00", "\x01", "\x01\x02", "\x00\x01", "a", "a\x00", "a\x01b", "ab", "é", " a ", "\n", "😀"]
    rows = [(i, *rng.choices(texts, k=3)) for i in range(800)]
    df = spark.createDataFrame(rows, "i int, a string, b string, c string").withColumn("packed", packed_texts(["a", "b", "c"]))
    back = df.select("i", *unpacked_texts(packed_items("packed"), ["a", "b", "c"])).collect()
    assert sorted(map(tuple, back)) == rows
    ranks = df.select(F.dense_rank().over(Window.orderBy("a", "b", "c")), F.dense_rank().over(Window.orderBy("packed")))
    assert all(by_columns == by_packed for by_columns, by_packed in ranks.collect())
