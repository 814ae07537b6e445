"""The retail job set: four answers from one purchase log, written as tab-separated text.

``run_retail_reports`` parses the log once and folds it into the per (store,
item) summary, written as a table; the four answers are rolled up from that
table, so the log is scanned once for the answers and once for the reject
audit.  ``run_report`` answers one question as its own job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.operators import retail
from kpiforge.operators.ranking import global_rank
from kpiforge.operators.sequence import with_previous
from kpiforge.plans.concurrent import write_concurrently
from kpiforge.sources.formats import read_tsv, refuse_existing, tsv_fields, write_parquet, write_tsv
from kpiforge.sources.purchase_files import read_purchase_files, read_purchase_lines

# Output schema of each answer as written.
ANSWER_SCHEMAS = {
    "q1": T.StructType([T.StructField("item", T.StringType()), T.StructField("total_sales", T.DoubleType())]),
    "q2": T.StructType([T.StructField("item", T.StringType()), T.StructField("total_sales", T.DoubleType())]),
    "q3": T.StructType([T.StructField("store", T.StringType()), T.StructField("avg_sale", T.DoubleType())]),
    "q4": T.StructType(
        [
            T.StructField("store", T.StringType()),
            T.StructField("item", T.StringType()),
            T.StructField("sales_count", T.LongType()),
        ]
    ),
}
QUESTION_OPERATORS = {
    "q1": retail.revenue_by_item,
    "q2": retail.top_item_by_revenue,
    "q3": retail.avg_sale_by_store,
    "q4": retail.top_item_per_store,
}
SUMMARY_NAME = "store_item_sales_summary"
REJECTS_NAME = "rejects"


def _key(columns: list[str]) -> str:
    """An answer's key column: the store if it has one, else the item."""
    return "store" if "store" in columns else "item"


def _ordered(df: DataFrame) -> DataFrame:
    """Deliver an answer in ascending key order, across its part files too."""
    return df.orderBy(F.col(_key(df.columns)).asc())


def run_retail_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Answer Q1-Q4 from ``lines`` (a ``line`` column) and write each to ``out_dir/qN``.

    None of the output folders may exist yet; nothing is written if one does.  Rejected
    lines go to ``out_dir/rejects`` as Parquet, which keeps their tabs and white space.
    Returns the path of every written output.
    """
    out_dir = out_dir.rstrip("/")
    for name in (SUMMARY_NAME, REJECTS_NAME, *QUESTION_OPERATORS):
        refuse_existing(spark, f"{out_dir}/{name}")
    summary_path = f"{out_dir}/{SUMMARY_NAME}"
    write_parquet(retail.store_item_sales_summary(retail.parse_purchases(lines)), summary_path)
    answers = retail.answers_from_summary(spark.read.parquet(summary_path))
    outputs = {q: _ordered(df.select(*ANSWER_SCHEMAS[q].fieldNames())) for q, df in answers.items()}
    rejects = retail.purchase_line_rejects(lines)
    kept = [c for c in ("file_name", "byte_offset", "line", "reason") if c in rejects.columns]
    outputs[REJECTS_NAME] = rejects.select(*kept)
    written = {name: f"{out_dir}/{name}" for name in outputs}
    write_concurrently(
        {written[name]: df for name, df in outputs.items()},
        lambda df, path: write_parquet(df, path) if path == written[REJECTS_NAME] else write_tsv(df, path),
    )
    return written


def run_retail_reports_from_files(spark: SparkSession, log_path: str, out_dir: str) -> dict[str, str]:
    """``run_retail_reports`` over the text files under ``log_path``."""
    return run_retail_reports(spark, read_purchase_lines(spark, log_path), out_dir)


def run_report(spark: SparkSession, lines: DataFrame, question: str, out_path: str) -> str:
    """Answer one question (q1-q4) from ``lines`` and write it to a new folder."""
    df = QUESTION_OPERATORS[question](retail.parse_purchases(lines))
    write_tsv(_ordered(df.select(*ANSWER_SCHEMAS[question].fieldNames())), out_path)
    return out_path


def read_answer(spark: SparkSession, path: str, question: str) -> DataFrame:
    return read_tsv(spark, path, ANSWER_SCHEMAS[question])


def read_ordered_answer(spark: SparkSession, path: str, question: str) -> DataFrame:
    """A written answer with ``pos``, each line's position through all part files in name order.

    Fails if the keys do not ascend from line to line and from file to file.
    """
    schema = ANSWER_SCHEMAS[question]
    lines = read_purchase_files(spark, path)
    rows = global_rank(lines, [F.col("file_name"), F.col("byte_offset")], "pos", "row_number")
    rows = rows.select("file_name", "pos", *tsv_fields("line", schema))
    key = _key(schema.fieldNames())
    checked = with_previous(rows, [], ["pos"], F.col("file_name"), [key])
    wrong = checked.where(F.col(key) <= F.col(f"previous.{key}")).orderBy("pos").first()
    if wrong:
        raise ValueError(f"line {wrong.pos} of {path} is out of order: {wrong[key]!r} after {wrong.previous[key]!r}")
    return rows.drop("file_name")


def stack_answers(spark: SparkSession, written: dict[str, str], ordered: bool = False) -> DataFrame:
    """The four written answers read back as (report, store, item, value).

    With ``ordered`` their order is checked and ``pos`` follows ``report``.
    """
    null = F.lit(None).cast("string")
    columns = {
        # answer: (store column, item column, value column)
        "q1": (null, F.col("item"), F.col("total_sales")),
        "q2": (null, F.col("item"), F.col("total_sales")),
        "q3": (F.col("store"), null, F.col("avg_sale")),
        "q4": (F.col("store"), F.col("item"), F.col("sales_count").cast("double")),
    }
    read, position = (read_ordered_answer, ["pos"]) if ordered else (read_answer, [])
    parts = [
        read(spark, written[q], q).select(
            F.lit(q).alias("report"), *position, store.alias("store"), item.alias("item"), value.alias("value")
        )
        for q, (store, item, value) in columns.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
