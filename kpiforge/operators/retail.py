"""Retail questions over the purchase log.

Input is a DataFrame with a ``line`` column (one row per line of a log file);
``file_name`` and ``byte_offset`` are carried along when present.  The four
questions are:

* Q1 revenue per item          (``revenue_by_item``)
* Q2 top item by revenue       (``top_item_by_revenue``)
* Q3 mean sale per store       (``avg_sale_by_store``)
* Q4 most-sold item per store  (``top_item_per_store``)

Q1 to Q3 use only lines whose cost is a number; Q4 counts every parsed line.
Each question left-trims its own keys and drops blank ones, so a blank store
still counts in Q1 and a blank item in Q3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.text import cost_value_col, is_valid_cost, lstrip_ws, strip_ws
from kpiforge.operators.sequence import with_previous
from kpiforge.schemas import PURCHASE_FIELDS

ID_COLUMNS = ("file_name", "byte_offset")
# A sale date is valid when it is YYYY-MM-DD text naming a real calendar day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _ids(df: DataFrame) -> list[str]:
    return [c for c in ID_COLUMNS if c in df.columns]


def _fields(line_col: str = "line") -> F.Column:
    """The stripped line split at every tab, keeping empty fields."""
    return F.split(strip_ws(F.col(line_col)), "\t", -1)


def parse_purchases(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines that split into exactly six fields and name the fields.

    The line is stripped of white space at both ends first, so an empty first or
    last field drops the line while spare trailing tabs are harmless.  Fields are
    kept as text, unchanged.
    """
    ids = _ids(lines)
    split = lines.select(*ids, _fields(line_col).alias("_f"))
    return split.where(F.size("_f") == len(PURCHASE_FIELDS)).select(
        *ids, *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(PURCHASE_FIELDS)]
    )


def sale_date() -> F.Column:
    """The date field as a date; null unless it is a valid one."""
    return F.when(F.col("date").rlike(DATE_PATTERN), F.col("date").try_cast("date"))


def typed_sales(lines: DataFrame) -> DataFrame:
    """The parsed lines with their date and cost typed; either is null where its text is invalid."""
    parsed = parse_purchases(lines)
    return parsed.select(
        *_ids(parsed), sale_date().alias("sale_date"), "store", "item", "cost", cost_value_col(F.col("cost")).alias("cost_value"), "payment"
    )


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """The lines that ``parse_purchases`` drops, unchanged."""
    return lines.where(F.size(_fields()) != len(PURCHASE_FIELDS)).select(*_ids(lines), "line")


def filter_valid_cost(parsed: DataFrame) -> DataFrame:
    """Keep parsed lines whose cost is a number and add it as ``cost_value`` (double)."""
    return parsed.where(is_valid_cost(F.col("cost"))).withColumn(
        "cost_value", cost_value_col(F.col("cost"))
    )


def project_sales(parsed: DataFrame) -> DataFrame:
    """Each question's keys and measure, one row per question and source line.

    q1: (item, cost) for valid costs and a non-blank item; q3: (store, cost) for
    valid costs and a non-blank store; q4: (store, item, 1.0) for every parsed
    line with both keys non-blank.  One scan: each line yields up to three
    entries, which are exploded.
    """
    ids = _ids(parsed)
    store, item = F.col("_store"), F.col("_item")
    valid, amount = F.col("_valid"), F.col("_amount")
    null_text = F.lit(None).cast("string")

    def entry(question: str, keep: F.Column, s: F.Column, i: F.Column, a: F.Column) -> F.Column:
        return F.when(
            keep,
            F.struct(F.lit(question).alias("question"), s.alias("store"), i.alias("item"), a.alias("amount")),
        )

    entries = F.array(
        entry("q1", valid & (item != ""), null_text, item, amount),
        entry("q3", valid & (store != ""), store, null_text, amount),
        entry("q4", (store != "") & (item != ""), store, item, F.lit(1.0)),
    )
    base = parsed.select(
        *ids,
        lstrip_ws(F.col("store")).alias("_store"),
        lstrip_ws(F.col("item")).alias("_item"),
        is_valid_cost(F.col("cost")).alias("_valid"),
        cost_value_col(F.col("cost")).alias("_amount"),
    )
    return (
        base.select(*ids, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"))
        .select(F.col("_e.question").alias("question"), *ids, "_e.store", "_e.item", "_e.amount")
    )


def revenue_by_item(parsed: DataFrame) -> DataFrame:
    """Q1: total cost per left-trimmed, non-blank item over valid-cost lines."""
    return (
        filter_valid_cost(parsed)
        .select(lstrip_ws(F.col("item")).alias("item"), "cost_value")
        .where(F.col("item") != "")
        .groupBy("item")
        .agg(F.sum("cost_value").alias("total_sales"))
    )


def top_by_positive_total(totals: DataFrame, key: str = "item", value: str = "total_sales") -> DataFrame:
    """The one row with the largest positive, non-NaN value; ties to the smallest key.

    Spark orders NaN above every number, so NaN is excluded explicitly.  The
    answer is global: Spark takes a top-1 in each partition and merges them.
    """
    v = F.col(value)
    return (
        totals.where((v > 0) & ~F.isnan(v))
        .orderBy(v.desc(), F.col(key).asc())
        .limit(1)
    )


def top_item_by_revenue(parsed: DataFrame) -> DataFrame:
    """Q2: the item with the highest positive revenue; zero rows or one."""
    return top_by_positive_total(revenue_by_item(parsed))


def avg_sale_by_store(parsed: DataFrame) -> DataFrame:
    """Q3: mean cost per left-trimmed, non-blank store over valid-cost lines."""
    return (
        filter_valid_cost(parsed)
        .select(lstrip_ws(F.col("store")).alias("store"), "cost_value")
        .where(F.col("store") != "")
        .groupBy("store")
        .agg(F.avg("cost_value").alias("avg_sale"))
    )


def sales_count_by_store_item(parsed: DataFrame) -> DataFrame:
    """First half of Q4: parsed lines per (store, item), whatever the cost."""
    return (
        parsed.select(lstrip_ws(F.col("store")).alias("store"), lstrip_ws(F.col("item")).alias("item"))
        .where((F.col("store") != "") & (F.col("item") != ""))
        .groupBy("store", "item")
        .agg(F.count(F.lit(1)).alias("sales_count"))
    )


def top_per_group(
    counts: DataFrame, group: str = "store", key: str = "item", value: str = "sales_count"
) -> DataFrame:
    """The row with the largest value in each group; ties to the smallest key.

    Ranking runs on the aggregated counts, one row per (group, key), never on
    raw lines; Spark adds a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(key).asc())
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_item_per_store(parsed: DataFrame) -> DataFrame:
    """Q4: each store's most-sold item by line count, ties to the smallest item."""
    return top_per_group(sales_count_by_store_item(parsed))


def store_item_sales_summary(parsed: DataFrame) -> DataFrame:
    """One pass over the parsed log: per (store, item) revenue, valid-cost lines and all lines.

    Keys are left-trimmed and blank keys are kept as empty text, so every
    question can be rolled up from this table with its own blank-key rule.
    ``revenue`` is null where no line of the pair has a valid cost.
    """
    valid = is_valid_cost(F.col("cost"))
    return (
        parsed.select(
            lstrip_ws(F.col("store")).alias("store"),
            lstrip_ws(F.col("item")).alias("item"),
            F.when(valid, cost_value_col(F.col("cost"))).alias("_cost"),
            valid.alias("_valid"),
        )
        .groupBy("store", "item")
        .agg(
            F.sum("_cost").alias("revenue"),
            F.count(F.when(F.col("_valid"), F.lit(1))).alias("valid_lines"),
            F.count(F.lit(1)).alias("all_lines"),
        )
    )


def answers_from_summary(summary: DataFrame) -> dict[str, DataFrame]:
    """Roll the four answers up from ``store_item_sales_summary``.

    Q3 is the sum of revenue over the sum of valid lines, never a mean of means.
    Groups with no valid cost are dropped from Q1 and Q3.
    """
    q1 = (
        summary.where(F.col("item") != "")
        .groupBy("item")
        .agg(F.sum("revenue").alias("total_sales"), F.sum("valid_lines").alias("_n"))
        .where(F.col("_n") > 0)
        .drop("_n")
    )
    q3 = (
        summary.where(F.col("store") != "")
        .groupBy("store")
        .agg(F.sum("revenue").alias("_sum"), F.sum("valid_lines").alias("_n"))
        .where(F.col("_n") > 0)
        .select("store", (F.col("_sum") / F.col("_n")).alias("avg_sale"))
    )
    counts = summary.where((F.col("store") != "") & (F.col("item") != "")).select(
        "store", "item", F.col("all_lines").alias("sales_count")
    )
    return {
        "q1": q1,
        "q2": top_by_positive_total(q1),
        "q3": q3,
        "q4": top_per_group(counts),
    }


def purchase_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines the questions drop or partly ignore, with the reason.

    ``field_count`` when the stripped line does not split into six fields,
    otherwise ``invalid_cost`` when its cost is not a number.
    """
    ids = _ids(lines)
    f = _fields(line_col)
    reason = (
        F.when(F.size(f) != len(PURCHASE_FIELDS), F.lit("field_count"))
        .when(~is_valid_cost(F.get(f, 4)), F.lit("invalid_cost"))
    )
    return (
        lines.select(*ids, F.col(line_col).alias("line"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _valid_store_lines(parsed: DataFrame) -> DataFrame:
    return (
        filter_valid_cost(parsed)
        .withColumn("store", lstrip_ws(F.col("store")))
        .where(F.col("store") != "")
    )


def payment_mix_by_store(parsed: DataFrame) -> DataFrame:
    """Per store and payment method: valid lines, their revenue, and the share of the store's lines."""
    mix = (
        _valid_store_lines(parsed)
        .groupBy("store", "payment")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("cost_value").alias("revenue"))
    )
    # The window runs over the aggregated (store, payment) rows, a handful per store.
    w = Window.partitionBy("store")
    return mix.withColumn("share", F.col("lines") / F.sum("lines").over(w))


def daily_revenue_by_store(parsed: DataFrame) -> DataFrame:
    """Revenue and valid lines per store and sale date (the date written in the line)."""
    return (
        _valid_store_lines(parsed)
        .withColumn("sale_date", sale_date())
        .where(F.col("sale_date").isNotNull())
        .groupBy("store", "sale_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("cost_value").alias("revenue"))
    )


def daily_top_item_per_store(parsed: DataFrame) -> DataFrame:
    """Q4 per sale date: each store's most-sold item on each day written in the line.

    Counts every parsed line with non-blank store and item and a valid
    YYYY-MM-DD date; ties go to the smallest item.  Ranking runs on the
    aggregated (store, day, item) counts.
    """
    counts = (
        parsed.select(
            lstrip_ws(F.col("store")).alias("store"),
            sale_date().alias("sale_date"),
            lstrip_ws(F.col("item")).alias("item"),
        )
        .where((F.col("store") != "") & (F.col("item") != "") & F.col("sale_date").isNotNull())
        .groupBy("store", "sale_date", "item")
        .agg(F.count(F.lit(1)).alias("sales_count"))
    )
    w = Window.partitionBy("store", "sale_date").orderBy(F.col("sales_count").desc(), F.col("item").asc())
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def refunds_by_store(parsed: DataFrame) -> DataFrame:
    """Per non-blank store: refund lines (negative valid costs), refunded and sold amounts, refund share.

    NaN costs are neither refunds nor sales.  ``refund_share`` is the refunded
    amount over the sold amount, null when nothing was sold.
    """
    v = F.col("cost_value")
    refund = v < 0
    sale = (v > 0) & ~F.isnan(v)
    return (
        _valid_store_lines(parsed)
        .groupBy("store")
        .agg(
            F.count(F.when(refund, F.lit(1))).alias("refund_lines"),
            F.coalesce(F.sum(F.when(refund, -v)), F.lit(0.0)).alias("refunded"),
            F.coalesce(F.sum(F.when(sale, v)), F.lit(0.0)).alias("sold"),
        )
        .withColumn("refund_share", F.when(F.col("sold") > 0, F.col("refunded") / F.col("sold")))
    )


def repeated_scan_revenue(lines: DataFrame) -> DataFrame:
    """Per store: sales lines and revenue, and how much of both are repeated scans.

    A line is a repeated scan if its whole text equals that of the line before it in its
    file.  ``lines`` needs ``file_name`` and ``byte_offset``.
    """
    megabyte = F.shiftright("byte_offset", 20)
    marked = with_previous(lines, ["file_name"], ["byte_offset"], megabyte, ["line"])
    # The mark travels through the parse in the place of the offset.
    again = (F.col("previous.line") == F.col("line")).cast("long")
    sales = filter_valid_cost(parse_purchases(marked.select(F.coalesce(again, F.lit(0)).alias("byte_offset"), "line")))
    repeated = F.col("byte_offset") == 1
    return (
        sales.withColumn("store", lstrip_ws(F.col("store")))
        .where(F.col("store") != "")
        .groupBy("store")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("cost_value").alias("revenue"),
            F.count_if(repeated).alias("repeated_lines"),
            F.sum(F.when(repeated, F.col("cost_value")).otherwise(0.0)).alias("repeated_revenue"),
        )
    )
