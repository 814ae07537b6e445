"""Properties: the line and cost rules against Python's own strip, split and float; partition independence."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kpiforge.operators import retail
from tests.conftest import tables_dir

# Characters that make lines and costs interesting: digits, signs, points,
# exponents, letters of inf/nan, separators, and assorted white space.
PIECES = list("0123456789+-.eEinfatyINFATY_,$x ") + ["\t", " ", " ", "\x1c", "٣", "nan", "inf", "infinity", "1d"]


def python_cost(text: str):
    """The cost rule stated with Python: what float() accepts, minus non-ASCII digits and underscores."""
    s = text.strip()
    if not s.isascii() or "_" in s:
        return None
    try:
        return float(s)
    except ValueError:
        return None


def python_parse(line: str):
    fields = line.strip().split("\t")
    return fields if len(fields) == 6 else None


cost_texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=6).map("".join)
lines = st.lists(st.one_of(cost_texts, st.sampled_from(["Store", " Shop", "Item ", ""])), min_size=1, max_size=8).map(
    "\t".join
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cost_texts, min_size=50, max_size=200))
def test_cost_rule_matches_python_float(spark, costs):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(costs)], "i long, cost string")
    from kpiforge.functions.text import cost_value_col

    got = {r.i: r.v for r in df.select("i", cost_value_col(F.col("cost")).alias("v")).collect()}
    for i, c in enumerate(costs):
        want = python_cost(c)
        if want is None:
            assert got[i] is None, repr(c)
        elif math.isnan(want):
            assert got[i] is not None and math.isnan(got[i]), repr(c)
        else:
            assert got[i] == want, repr(c)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=30, max_size=120))
def test_parse_matches_python_strip_and_split(spark, raw_lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(raw_lines)], "file_name string, byte_offset long, line string")
    got = {r.byte_offset: [r.date, r.time, r.store, r.item, r.cost, r.payment] for r in retail.parse_purchases(df).collect()}
    want = {i: python_parse(line) for i, line in enumerate(raw_lines) if python_parse(line) is not None}
    assert got == want


def test_answers_ignore_partitioning(spark):
    log = spark.read.parquet(f"{tables_dir('odd')}/purchase_log.parquet")
    for op in (retail.revenue_by_item, retail.avg_sale_by_store, retail.top_item_per_store, retail.top_item_by_revenue):
        one = sorted(map(tuple, op(retail.parse_purchases(log.coalesce(1))).collect()), key=str)
        many = sorted(map(tuple, op(retail.parse_purchases(log.repartition(7))).collect()), key=str)
        assert len(one) == len(many)
        for a, b in zip(one, many):
            assert a[:-1] == b[:-1]
            assert (math.isnan(a[-1]) and math.isnan(b[-1])) or math.isclose(a[-1], b[-1], rel_tol=1e-9)
