import math

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import ranking, retail

# Purchase lines made up for the test; tabs separate the six fields.
GOLDEN_LINES = [
    "2024-03-01\t09:00\tAustin\tToys\t20.00\tVisa",
    "2024-03-01\t09:05\tAustin\tBooks\t10.00\tCash",
    "2024-03-01\t09:10\tAustin\tToys\t30.00\tVisa",
    "2024-03-01\t09:15\tBoston\tBooks\t40.00\tCash",
    "2024-03-01\t09:20\tBoston\tMusic\t5.50\tAmex",
    "2024-03-01\t09:25\tBoston\tMusic\t1d\tAmex",
    "2024-03-01\t09:30\tChicago\tGarden\t1e1\tCash",
    "2024-03-01\t09:35\tChicago\tMusic\t-2.50\tCash\t",
    "2024-03-01\t09:40\tChicago\tToys\t99.00\t",
    "2024-03-01\t09:45\tChicago\tToys\t99.00\tCash\textra",
    "\t09:50\tChicago\tToys\t99.00\tCash",
    "2024-03-01\t09:55\t\tGarden\t7.00\tCash",
    "",
]


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.tsv", i, line) for i, line in enumerate(lines)], "file_name string, byte_offset long, line string"
    )


@pytest.fixture()
def parsed(spark):
    return retail.parse_purchases(lines_df(spark, GOLDEN_LINES))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parse_keeps_six_field_lines(parsed):
    assert parsed.count() == 9
    assert sorted(r.byte_offset for r in parsed.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 11]


def test_golden_answers(parsed):
    assert rows(retail.revenue_by_item(parsed)) == [("Books", 50.0), ("Garden", 17.0), ("Music", 3.0), ("Toys", 50.0)]
    assert rows(retail.top_item_by_revenue(parsed)) == [("Books", 50.0)]
    assert rows(retail.avg_sale_by_store(parsed)) == [("Austin", 20.0), ("Boston", 22.75), ("Chicago", 3.75)]
    assert rows(retail.sales_count_by_store_item(parsed)) == [
        ("Austin", "Books", 1), ("Austin", "Toys", 2), ("Boston", "Books", 1),
        ("Boston", "Music", 2), ("Chicago", "Garden", 1), ("Chicago", "Music", 1),
    ]
    # Each store's own winner with totals, never a run length or a neighbour's item.
    assert rows(retail.top_item_per_store(parsed)) == [("Austin", "Toys", 2), ("Boston", "Music", 2), ("Chicago", "Garden", 1)]


def test_summary_rolls_up_to_every_answer(parsed):
    answers = retail.answers_from_summary(retail.store_item_sales_summary(parsed))
    assert rows(answers["q1"]) == rows(retail.revenue_by_item(parsed))
    assert rows(answers["q2"]) == rows(retail.top_item_by_revenue(parsed))
    assert rows(answers["q3"]) == rows(retail.avg_sale_by_store(parsed))
    assert rows(answers["q4"]) == rows(retail.top_item_per_store(parsed))


def test_rejects_give_reasons(spark):
    rej = retail.purchase_line_rejects(lines_df(spark, GOLDEN_LINES))
    got = {r.byte_offset: r.reason for r in rej.collect()}
    assert got == {5: "invalid_cost", 8: "field_count", 9: "field_count", 10: "field_count", 12: "field_count"}


def test_project_sales_blank_keys_per_question(parsed):
    p = parsed.sparkSession.createDataFrame([], parsed.schema)
    proj = retail.project_sales(parsed)
    by_q = {q: proj.where(F.col("question") == q).count() for q in ("q1", "q3", "q4")}
    # 8 valid-cost lines; the blank store still counts in q1 but not in q3 or q4.
    assert by_q == {"q1": 8, "q3": 7, "q4": 8}
    assert retail.project_sales(p).count() == 0


def test_degenerate_inputs(spark):
    empty = retail.parse_purchases(lines_df(spark, []))
    for op in (retail.revenue_by_item, retail.top_item_by_revenue, retail.avg_sale_by_store, retail.top_item_per_store):
        assert op(empty).count() == 0
    nonpositive = retail.parse_purchases(lines_df(spark, ["d\tt\tS\tA\t0\tCash", "d\tt\tS\tB\t-5\tCash"]))
    assert retail.top_item_by_revenue(nonpositive).count() == 0
    with_nan = retail.parse_purchases(lines_df(spark, ["d\tt\tS\tA\tnan\tCash", "d\tt\tS\tB\t1\tCash"]))
    totals = dict(rows(retail.revenue_by_item(with_nan)))
    assert math.isnan(totals["A"]) and totals["B"] == 1.0
    assert rows(retail.top_item_by_revenue(with_nan)) == [("B", 1.0)]
    infs = retail.parse_purchases(lines_df(spark, ["d\tt\tS\tA\tinf\tC", "d\tt\tS\tA\t-inf\tC", "d\tt\tS\tB\tinf\tC"]))
    totals = dict(rows(retail.revenue_by_item(infs)))
    assert math.isnan(totals["A"]) and totals["B"] == math.inf


def test_left_trim_and_ties(spark):
    lines = ["d\tt\t Toys\tX\t1\tC", "d\tt\tToys\tX\t1\tC", "d\tt\tToys \tY\t5\tC", "d\tt\tToys\tb\t1\tC", "d\tt\tToys\tB\t1\tC"]
    parsed = retail.parse_purchases(lines_df(spark, lines))
    counts = rows(retail.sales_count_by_store_item(parsed))
    assert ("Toys", "X", 2) in counts and ("Toys ", "Y", 1) in counts
    # Ties go to the smallest item in code-point order: "B" < "X" < "b".
    assert rows(retail.top_item_per_store(parsed)) == [("Toys", "X", 2), ("Toys ", "Y", 1)]
    tie = retail.parse_purchases(lines_df(spark, ["d\tt\tS\tb\t1\tC", "d\tt\tS\tB\t1\tC"]))
    assert rows(retail.top_item_per_store(tie)) == [("S", "B", 1)]


def test_global_rank_matches_pandas(spark):
    import pandas as pd

    values = [5.0, 3.0, 5.0, 1.0, 9.0, 3.0, 3.0, 0.5] * 7
    df = spark.createDataFrame([(f"k{i:03d}", v) for i, v in enumerate(values)], "item string, total_sales double")
    got = {r.item: r.rank for r in ranking.global_rank(df, [F.col("total_sales").desc()], parts=5).collect()}
    pdf = pd.DataFrame({"item": [f"k{i:03d}" for i in range(len(values))], "v": values})
    pdf["rank"] = pdf["v"].rank(method="min", ascending=False).astype(int)
    assert got == dict(zip(pdf["item"], pdf["rank"]))
    report = ranking.order_report(df).collect()
    assert [r.pos for r in report] == list(range(1, len(values) + 1))
    assert [r.item for r in report] == sorted(r.item for r in report)
