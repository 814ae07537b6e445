"""Retail queries over the ``purchase_log`` table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators import ranking, refunds, retail, sales_patterns
from kpiforge.queries.sql_parts import PARSED_CTE, WS, valid_cost
from kpiforge.session import scratch_path
from kpiforge.sources.formats import write_parquet
from kpiforge.sources.tables import read_purchase_log


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_purchase_log(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.parse_purchases(_lines(spark, tables_dir))


def parse_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines split into their six named fields."""
    return _parsed(spark, tables_dir)


def filter_valid_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed purchase lines with a numeric cost, plus ``cost_value``."""
    return retail.filter_valid_cost(_parsed(spark, tables_dir))


def project_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's keys and measure per source line."""
    return retail.project_sales(_parsed(spark, tables_dir))


def revenue_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.revenue_by_item(_parsed(spark, tables_dir))


def top_item_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.top_item_by_revenue(_parsed(spark, tables_dir))


def avg_sale_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.avg_sale_by_store(_parsed(spark, tables_dir))


def sales_count_by_store_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.sales_count_by_store_item(_parsed(spark, tables_dir))


def top_item_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.top_item_per_store(_parsed(spark, tables_dir))


def store_item_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.store_item_sales_summary(_parsed(spark, tables_dir))


def purchase_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected lines, written as the reports' side output and read back."""
    path = scratch_path(spark, "rejects")
    write_parquet(retail.purchase_line_rejects(_lines(spark, tables_dir)), path)
    return spark.read.parquet(path)


def payment_mix_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.payment_mix_by_store(_parsed(spark, tables_dir))


def daily_revenue_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.daily_revenue_by_store(_parsed(spark, tables_dir))


def item_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.revenue_share(retail.revenue_by_item(_parsed(spark, tables_dir)))


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.order_report(retail.revenue_by_item(_parsed(spark, tables_dir)))


def daily_top_item_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.daily_top_item_per_store(_parsed(spark, tables_dir))


def refunds_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.refunds_by_store(_parsed(spark, tables_dir))


# ------------------------------------------------------------ reference SQL

PARSE_PURCHASES_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, byte_offset, date, time, store, item, cost, payment FROM parsed
"""

FILTER_VALID_COST_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, byte_offset, date, time, store, item, cost, payment, cost_value FROM valid
"""

PROJECT_SALES_SQL = f"""
WITH {PARSED_CTE},
valid_keyed AS (
    SELECT file_name, byte_offset, ltrim(store, {WS}) AS store, ltrim(item, {WS}) AS item, cost_value
    FROM valid
),
all_keyed AS (
    SELECT file_name, byte_offset, ltrim(store, {WS}) AS store, ltrim(item, {WS}) AS item
    FROM parsed
)
SELECT 'q1' AS question, file_name, byte_offset, NULL::VARCHAR AS store, item, cost_value AS amount
FROM valid_keyed WHERE item <> ''
UNION ALL
SELECT 'q3', file_name, byte_offset, store, NULL::VARCHAR, cost_value FROM valid_keyed WHERE store <> ''
UNION ALL
SELECT 'q4', file_name, byte_offset, store, item, 1.0 FROM all_keyed WHERE store <> '' AND item <> ''
"""

REVENUE_BY_ITEM_SQL = f"""
WITH {PARSED_CTE}
SELECT ltrim(item, {WS}) AS item, sum(cost_value) AS total_sales
FROM valid WHERE ltrim(item, {WS}) <> ''
GROUP BY 1
"""

TOP_ITEM_BY_REVENUE_SQL = f"""
WITH totals AS ({REVENUE_BY_ITEM_SQL})
SELECT item, total_sales FROM totals
WHERE total_sales > 0 AND NOT isnan(total_sales)
ORDER BY total_sales DESC, item ASC
LIMIT 1
"""

AVG_SALE_BY_STORE_SQL = f"""
WITH {PARSED_CTE}
SELECT ltrim(store, {WS}) AS store, avg(cost_value) AS avg_sale
FROM valid WHERE ltrim(store, {WS}) <> ''
GROUP BY 1
"""

SALES_COUNT_BY_STORE_ITEM_SQL = f"""
WITH {PARSED_CTE}
SELECT ltrim(store, {WS}) AS store, ltrim(item, {WS}) AS item, count(*)::BIGINT AS sales_count
FROM parsed WHERE ltrim(store, {WS}) <> '' AND ltrim(item, {WS}) <> ''
GROUP BY 1, 2
"""

TOP_ITEM_PER_STORE_SQL = f"""
WITH counts AS ({SALES_COUNT_BY_STORE_ITEM_SQL})
SELECT store, item, sales_count FROM counts
QUALIFY row_number() OVER (PARTITION BY store ORDER BY sales_count DESC, item ASC) = 1
"""

STORE_ITEM_SALES_SUMMARY_SQL = f"""
WITH {PARSED_CTE},
tagged AS (
    SELECT p.store, p.item, v.cost_value, v.file_name IS NOT NULL AS ok
    FROM parsed p LEFT JOIN valid v USING (file_name, byte_offset)
)
SELECT ltrim(store, {WS}) AS store, ltrim(item, {WS}) AS item,
       sum(cost_value) AS revenue,
       count(*) FILTER (WHERE ok)::BIGINT AS valid_lines,
       count(*)::BIGINT AS all_lines
FROM tagged GROUP BY 1, 2
"""

PURCHASE_LINE_REJECTS_SQL = f"""
WITH {PARSED_CTE}
SELECT s.file_name, s.byte_offset, l.line,
       CASE WHEN len(s.f) <> 6 THEN 'field_count' ELSE 'invalid_cost' END AS reason
FROM split_lines s JOIN purchase_log l USING (file_name, byte_offset)
WHERE len(s.f) <> 6 OR NOT {valid_cost('s.f[5]')}
"""

PAYMENT_MIX_BY_STORE_SQL = f"""
WITH {PARSED_CTE},
mix AS (
    SELECT ltrim(store, {WS}) AS store, payment, count(*)::BIGINT AS lines, sum(cost_value) AS revenue
    FROM valid WHERE ltrim(store, {WS}) <> '' GROUP BY 1, 2
)
SELECT store, payment, lines, revenue, lines / sum(lines) OVER (PARTITION BY store) AS share FROM mix
"""

DAILY_REVENUE_BY_STORE_SQL = f"""
WITH {PARSED_CTE}
SELECT ltrim(store, {WS}) AS store,
       TRY_CAST(date AS DATE) AS sale_date,
       count(*)::BIGINT AS lines, sum(cost_value) AS revenue
FROM valid
WHERE ltrim(store, {WS}) <> '' AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY 1, 2
"""

ITEM_REVENUE_SHARE_SQL = f"""
WITH totals AS ({REVENUE_BY_ITEM_SQL}),
finite AS (SELECT * FROM totals WHERE isfinite(total_sales))
SELECT item, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0 THEN total_sales / sum(total_sales) OVER () END AS share,
       rank() OVER (ORDER BY total_sales DESC)::BIGINT AS rank
FROM finite
"""

ORDER_REPORT_SQL = f"""
WITH totals AS ({REVENUE_BY_ITEM_SQL})
SELECT row_number() OVER (ORDER BY item)::BIGINT AS pos, item, total_sales FROM totals ORDER BY pos
"""

DAILY_TOP_ITEM_PER_STORE_SQL = f"""
WITH {PARSED_CTE},
counts AS (
    SELECT ltrim(store, {WS}) AS store, TRY_CAST(date AS DATE) AS sale_date, ltrim(item, {WS}) AS item,
           count(*)::BIGINT AS sales_count
    FROM parsed
    WHERE ltrim(store, {WS}) <> '' AND ltrim(item, {WS}) <> ''
      AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT store, sale_date, item, sales_count FROM counts
QUALIFY row_number() OVER (PARTITION BY store, sale_date ORDER BY sales_count DESC, item) = 1
"""

REFUNDS_BY_STORE_SQL = f"""
WITH {PARSED_CTE}
SELECT ltrim(store, {WS}) AS store,
       count(*) FILTER (WHERE cost_value < 0)::BIGINT AS refund_lines,
       coalesce(sum(-cost_value) FILTER (WHERE cost_value < 0), 0) AS refunded,
       coalesce(sum(cost_value) FILTER (WHERE cost_value > 0 AND NOT isnan(cost_value)), 0) AS sold,
       CASE WHEN coalesce(sum(cost_value) FILTER (WHERE cost_value > 0 AND NOT isnan(cost_value)), 0) > 0
            THEN coalesce(sum(-cost_value) FILTER (WHERE cost_value < 0), 0)
                 / sum(cost_value) FILTER (WHERE cost_value > 0 AND NOT isnan(cost_value)) END AS refund_share
FROM valid WHERE ltrim(store, {WS}) <> '' GROUP BY 1
"""


def repeated_scan_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the lines and revenue that repeated scans add."""
    return retail.repeated_scan_revenue(_lines(spark, tables_dir))


REPEATED_SCAN_REVENUE_SQL = f"""
WITH {PARSED_CTE},
marked AS (
    SELECT file_name, byte_offset,
           coalesce(line = lag(line) OVER (PARTITION BY file_name ORDER BY byte_offset), false) AS again
    FROM purchase_log
)
SELECT ltrim(store, {WS}) AS store, count(*)::BIGINT AS lines, sum(cost_value) AS revenue,
       count(*) FILTER (WHERE again)::BIGINT AS repeated_lines,
       coalesce(sum(cost_value) FILTER (WHERE again), 0) AS repeated_revenue
FROM valid JOIN marked USING (file_name, byte_offset) WHERE ltrim(store, {WS}) <> '' GROUP BY 1
"""


def refund_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale behind each refund."""
    return refunds.refund_matches(_parsed(spark, tables_dir))


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by store, item and payment with every subtotal."""
    return sales_patterns.revenue_cube(_parsed(spark, tables_dir))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items of the same purchases."""
    return sales_patterns.items_bought_together(_parsed(spark, tables_dir))


def store_revenue_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a store's revenue moved to a new level."""
    return sales_patterns.store_revenue_breaks(_parsed(spark, tables_dir))


_TRIMMED_CTE = f"""{PARSED_CTE},
trimmed AS (
    SELECT * REPLACE (ltrim(store, {WS}) AS store, ltrim(item, {WS}) AS item) FROM valid
)"""

REFUND_MATCHES_SQL = f"""
WITH {_TRIMMED_CTE.strip()},
usable AS (
    SELECT *, TRY_CAST(date AS DATE) AS day, (date, time, file_name, byte_offset) AS place FROM trimmed
    WHERE store <> '' AND item <> '' AND isfinite(cost_value) AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND TRY_CAST(date AS DATE) IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]')
)
SELECT r.file_name, r.byte_offset, r.store, r.item, -any_value(r.cost_value) AS refund,
       arg_max(s.file_name, s.place) AS sale_file, arg_max(s.byte_offset, s.place) AS sale_offset,
       CAST(any_value(r.day) - arg_max(s.day, s.place) AS INTEGER) AS days_between
FROM usable r LEFT JOIN usable s
  ON s.store = r.store AND s.item = r.item AND s.cost_value > 0 AND s.cost_value >= -r.cost_value AND s.place < r.place
WHERE r.cost_value < 0
GROUP BY r.file_name, r.byte_offset, r.store, r.item
"""

REVENUE_CUBE_SQL = f"""
WITH {_TRIMMED_CTE.strip()}
SELECT store, item, payment, count(*) AS lines, sum(cost_value) AS revenue FROM trimmed
GROUP BY CUBE (store, item, payment) HAVING count(*) > 0
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {_TRIMMED_CTE.strip()},
bought AS (
    SELECT DISTINCT store, date, time, payment, item FROM trimmed
    WHERE store <> '' AND item <> '' AND cost_value > 0 AND isfinite(cost_value)
),
sold AS (SELECT item, count(*) AS n FROM bought GROUP BY item),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT store, date, time, payment FROM bought)),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS purchases
    FROM bought a JOIN bought b USING (store, date, time, payment) WHERE a.item < b.item GROUP BY 1, 2
)
SELECT item_a, item_b, purchases, purchases * total.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.item = item_a JOIN sold b ON b.item = item_b, total
"""
