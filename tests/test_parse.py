"""Date and age parsing rules."""

import datetime

from pyspark.sql import functions as F

from civiclake.functions.parse import parse_date_strict, parse_int_lenient


def test_dates(spark):
    cases = {
        "15/03/2021": datetime.date(2021, 3, 15),
        "1/2/2021": None,
        "2021-02-01": None,
        "31/02/2019": None,
        "15/03/19": None,
        " 15/03/2019": None,
        "Ignorado": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_date_strict(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_ages(spark):
    cases = {"23.9": 23, " 32 ": 32, "-1": -1, "4025": 4025, "n/d": None, "": None, "trinta": None,
             "23.": None, "+7": 7, "99999999999": None, None: None, "23.0": 23}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.a for r in df.select("s", parse_int_lenient(F.col("s")).alias("a")).collect()}
    assert got == cases
