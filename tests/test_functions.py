import math

from pyspark.sql import functions as F

from kpiforge.functions import (
    band_level_col,
    cost_value_col,
    is_valid_cost,
    lstrip_ws,
    parse_utc_timestamp,
    recode_rating_col,
    round_half_away,
    strip_ws,
    utc_date,
)
from kpiforge.functions.text import WHITESPACE_CHARS


def test_whitespace_set_is_pythons():
    import sys

    python_ws = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
    assert WHITESPACE_CHARS == python_ws


def test_strip_matches_python(spark):
    texts = ["  a b\t", "\x1c\x1fx\x85", " 　y ", "", "   ", "\tz\t\t", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(strip_ws(F.col("s")), lstrip_ws(F.col("s"))).collect()
    for t, (both, left) in zip(texts, got):
        assert both == (t.strip() if t is not None else None)
        assert left == (t.lstrip() if t is not None else None)


def test_cost_rule(spark):
    cases = {
        "24.99": 24.99, "-2.50": -2.5, " 7.50": 7.5, "+3.00": 3.0, "1e2": 100.0, "1E-1": 0.1,
        "5.": 5.0, ".5": 0.5, "inf": math.inf, "-Infinity": -math.inf, "+INF": math.inf,
        "nan": "nan", "-NaN": "nan",
        "n/a": None, "": None, "12,50": None, "$14.00": None, "1_000": None, "1d": None,
        "1f": None, "0x1p3": None, "١٢": None, "-3.-60": None, "cost": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    rows = df.select("c", is_valid_cost(F.col("c")).alias("ok"), cost_value_col(F.col("c")).alias("v")).collect()
    for c, ok, v in rows:
        want = cases[c]
        if want is None:
            assert ok is False and v is None, c
        elif want == "nan":
            assert ok and math.isnan(v), c
        else:
            assert ok and v == want, c


def test_time_parsing_is_utc_and_strict(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = [
            "2026-10-01T00:40:41", "2026-10-01 00:08:35.123456", "2026-10-01T10:00:00.9",
            "2026-11-31T10:00:00", "2026-10-01T24:00:00", "N/A", "", "31/10/2026 10:15",
            "2026-10-01", "2026-10-01T10:00", "2026-10-01T10:00:00.1234567", None,
        ]
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        rows = df.select(F.unix_micros(parse_utc_timestamp(F.col("s"))).alias("us")).collect()
        got = [r.us for r in rows]
        assert got[0] == 1790815241000000
        assert got[1] == 1790813315123456
        assert got[2] == 1790848800900000
        assert all(g is None for g in got[3:])
        d = df.select(utc_date(parse_utc_timestamp(F.col("s"))).alias("d")).collect()[1].d
        assert str(d) == "2026-10-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bands_ratings_rounding(spark):
    levels = [1, 29, 30, 31, 59, 60, 61, 100, None]
    df = spark.createDataFrame([(x,) for x in levels], "l int")
    bands = [r[0] for r in df.select(band_level_col(F.col("l"))).collect()]
    assert bands == ["Beginner", "Beginner", "Unknown", "Mid-Level", "Mid-Level", "Unknown", "Advanced", "Advanced", "Unknown"]
    ratings = ["E", "T", "M", "e", " T", "M ", "RP", None, "Everyone"]
    df = spark.createDataFrame([(x,) for x in ratings], "r string")
    names = [r[0] for r in df.select(recode_rating_col(F.col("r"))).collect()]
    assert names == ["Everyone", "Teen", "Mature"] + ["NoRating"] * 6
    df = spark.createDataFrame([(x,) for x in [2.5, -2.5, 2.4999, 0.5, None]], "x double")
    assert [r[0] for r in df.select(round_half_away(F.col("x"))).collect()] == [3.0, -3.0, 2.0, 1.0, None]


def test_texts_with_a_trailing_line_end_are_no_times(spark):
    from kpiforge.functions.times import parse_utc_timestamp

    rows = [("2026-10-01T10:00:00",), ("2026-10-01T10:00:00\n",), ("2026-10-01T10:00:00\r",)]
    parsed = spark.createDataFrame(rows, "t string").select(parse_utc_timestamp(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in parsed] == [True, False, False]
