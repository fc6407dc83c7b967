"""Sales jobs: each reads a tables folder and returns one report DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import fiscal, sales
from furrow.sources.tables import Tables

COMPANY = "Quillmere Seeds"
# Columns of the line-level report; the other jobs name their own, as de-duplication runs over what is passed.
LINE_FACT = ["posting_date", "company", "customer", "territory", "item_code", "qty", "amount"]
FISCAL_YEAR = "2024-2025"


def _report_lines(t: Tables, company: str | None, fiscal_year: str | None,
                  territory: str | None = None) -> DataFrame:
    cond = sales.filter_sales(t.invoice_line, t.fiscal_year, company=company,
                              fiscal_year=fiscal_year, territory=territory)
    return sales.posted_sales_lines(t.invoice_line, cond, ["item_code", "territory", "qty", "amount"])


def variety_performance(spark: SparkSession, tables_dir: str, company: str = COMPANY,
                        fiscal_year: str = FISCAL_YEAR, crop: str | None = None,
                        segment: str | None = None, lifecycle_stage: str | None = None,
                        territory: str | None = None) -> DataFrame:
    """Flagship report: quantity, amount and average price per variety for one company and year."""
    t = Tables(spark, tables_dir)
    lines = _report_lines(t, company, fiscal_year, territory)
    return sales.variety_performance(lines, t.stock_item, t.seed_variety, crop=crop,
                                     segment=segment, lifecycle_stage=lifecycle_stage,
                                     by_territory=bool(territory))


def variety_performance_by_territory(spark: SparkSession, tables_dir: str, company: str = COMPANY,
                                     fiscal_year: str = FISCAL_YEAR) -> DataFrame:
    """The flagship split by invoice territory, every territory at once."""
    t = Tables(spark, tables_dir)
    lines = _report_lines(t, company, fiscal_year)
    return sales.variety_performance(lines, t.stock_item, t.seed_variety, by_territory=True)


def variety_performance_total(spark: SparkSession, tables_dir: str, company: str = COMPANY,
                              fiscal_year: str = FISCAL_YEAR) -> DataFrame:
    """Grand total line of the flagship report."""
    t = Tables(spark, tables_dir)
    lines = _report_lines(t, company, fiscal_year)
    report = sales.variety_performance(lines, t.stock_item, t.seed_variety, ordered=False)
    return sales.performance_total(report)


def top_varieties(spark: SparkSession, tables_dir: str, company: str = COMPANY,
                  fiscal_year: str = FISCAL_YEAR, k: int = 10) -> DataFrame:
    """Chart data: the k varieties with the largest amount in the flagship report."""
    t = Tables(spark, tables_dir)
    lines = _report_lines(t, company, fiscal_year)
    report = sales.variety_performance(lines, t.stock_item, t.seed_variety, ordered=False)
    return sales.top_varieties(report, k)


def variety_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted lines with their variety, crop and segment (all companies and dates)."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=LINE_FACT)
    return sales.variety_sales_lines(lines, t.stock_item, t.seed_variety)


def assign_fiscal_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice with each fiscal year containing its posting date."""
    t = Tables(spark, tables_dir)
    return fiscal.assign_fiscal_year(t.invoice_line, t.fiscal_year)


def previous_fiscal_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fiscal year with the year before it."""
    return fiscal.previous_fiscal_year(Tables(spark, tables_dir).fiscal_year)


def territory_crop_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by fiscal year, territory and crop with territory and year subtotals."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=["posting_date", "territory", "item_code", "qty", "amount"])
    return sales.territory_crop_sales_rollup(lines, t.stock_item, t.seed_variety, t.fiscal_year)


def customer_item_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted sales per customer, item and fiscal year."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=["posting_date", "customer", "item_code", "qty", "amount"])
    return sales.customer_item_year_sales(lines, t.fiscal_year)


def monthly_variety_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted sales per variety, territory and calendar month."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=["posting_date", "customer", "territory", "item_code", "qty", "amount"])
    return sales.monthly_variety_sales(lines, t.stock_item, t.seed_variety)


def variety_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year sales growth per variety."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=["posting_date", "item_code", "amount"])
    return sales.variety_yoy_growth(lines, t.stock_item, t.seed_variety, t.fiscal_year)


def approx_variety_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per fiscal year, territory and variety."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=["posting_date", "customer", "territory", "item_code"])
    return sales.approx_variety_reach(lines, t.stock_item, t.seed_variety, t.fiscal_year)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate unit-price percentiles per fiscal year and variety."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=["posting_date", "item_code", "qty", "amount"])
    return sales.approx_price_quantiles(lines, t.stock_item, t.seed_variety, t.fiscal_year)


def expired_batch_sales(spark: SparkSession, tables_dir: str, policy: str = "Warning") -> DataFrame:
    """Posted sales of batches past their retest date when sold."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, F.col("batch_no").isNotNull(), ["batch_no", "posting_date"])
    return sales.expired_batch_sales(lines, t.seed_batch, policy)


def cooperative_member_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check and resolve the cooperative member on every invoice."""
    t = Tables(spark, tables_dir)
    return sales.cooperative_member_check(t.invoice_line, t.farm_customer)


def cooperative_member_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted sales per cooperative, member and fiscal year."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=["posting_date", "customer", "cooperative_member", "qty", "amount"])
    return sales.cooperative_member_sales(lines, t.farm_customer, t.fiscal_year)


def variety_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying customers per variety and fiscal year, with those retained from the year before."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=["customer", "item_code", "posting_date"])
    return sales.variety_customer_retention(lines, t.stock_item, t.seed_variety, t.fiscal_year)


# Shared SQL building blocks: posted lines (identical copies once) mapped to
# every variety linking an existing item.
_POSTED = "(SELECT DISTINCT * FROM invoice_line WHERE docstatus = 1)"
_MAPPED = f"""
    SELECT s.*, v.name AS variety, v.seed_crop, v.seed_segment, v.seed_subsegment, v.lifecycle_stage
    FROM {_POSTED} s
    JOIN seed_variety v ON v.linked_item = s.item_code
    WHERE s.item_code IN (SELECT item_code FROM stock_item)
"""

VARIETY_PERFORMANCE_SQL = f"""
WITH fy AS (SELECT * FROM fiscal_year WHERE name = '{FISCAL_YEAR}'),
m AS ({_MAPPED})
SELECT NULLIF(seed_segment, '') AS segment, NULLIF(seed_subsegment, '') AS subsegment, variety,
       lifecycle_stage,
       CAST(SUM(qty) AS DECIMAL(38,4)) AS qty_sold, CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount,
       CASE WHEN SUM(qty) > 0 THEN CAST(SUM(amount) AS DOUBLE) / CAST(SUM(qty) AS DOUBLE) ELSE 0 END AS avg_price
FROM m
WHERE company = '{COMPANY}'
  AND posting_date >= (SELECT year_start_date FROM fy) AND posting_date <= (SELECT year_end_date FROM fy)
GROUP BY variety, seed_segment, seed_subsegment, lifecycle_stage
ORDER BY total_amount DESC, variety
"""

VARIETY_PERFORMANCE_BY_TERRITORY_SQL = f"""
WITH fy AS (SELECT * FROM fiscal_year WHERE name = '{FISCAL_YEAR}'),
m AS ({_MAPPED})
SELECT territory, NULLIF(seed_segment, '') AS segment, NULLIF(seed_subsegment, '') AS subsegment, variety,
       lifecycle_stage,
       CAST(SUM(qty) AS DECIMAL(38,4)) AS qty_sold, CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount,
       CASE WHEN SUM(qty) > 0 THEN CAST(SUM(amount) AS DOUBLE) / CAST(SUM(qty) AS DOUBLE) ELSE 0 END AS avg_price
FROM m
WHERE company = '{COMPANY}'
  AND posting_date BETWEEN (SELECT year_start_date FROM fy) AND (SELECT year_end_date FROM fy)
GROUP BY territory, variety, seed_segment, seed_subsegment, lifecycle_stage
"""

VARIETY_PERFORMANCE_TOTAL_SQL = f"""
WITH fy AS (SELECT * FROM fiscal_year WHERE name = '{FISCAL_YEAR}'),
m AS ({_MAPPED}),
t AS (SELECT COALESCE(SUM(qty), 0) AS q, COALESCE(SUM(amount), 0) AS a FROM m
      WHERE company = '{COMPANY}'
        AND posting_date BETWEEN (SELECT year_start_date FROM fy) AND (SELECT year_end_date FROM fy))
SELECT CAST(q AS DECIMAL(38,4)) AS qty_sold, CAST(a AS DECIMAL(38,4)) AS total_amount,
       CASE WHEN q > 0 THEN CAST(a AS DOUBLE) / CAST(q AS DOUBLE) ELSE 0 END AS avg_price
FROM t
"""

TOP_VARIETIES_SQL = f"""
WITH r AS ({VARIETY_PERFORMANCE_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, variety) AS INTEGER) AS rank, variety, total_amount
FROM r ORDER BY total_amount DESC, variety LIMIT 10
"""

VARIETY_SALES_LINES_SQL = f"""
SELECT invoice, idx, variety, posting_date, company, customer, territory, item_code, seed_crop,
       seed_segment, qty, amount
FROM ({_MAPPED})
"""

ASSIGN_FISCAL_YEAR_SQL = """
SELECT DISTINCT i.invoice, i.posting_date, f.name AS fiscal_year
FROM invoice_line i
LEFT JOIN fiscal_year f ON i.posting_date BETWEEN f.year_start_date AND f.year_end_date
"""

PREVIOUS_FISCAL_YEAR_SQL = """
SELECT f.name AS fiscal_year,
       (SELECT p.name FROM fiscal_year p WHERE p.year_end_date < f.year_start_date
        ORDER BY p.year_end_date DESC, p.name DESC LIMIT 1) AS previous_year
FROM fiscal_year f
"""

TERRITORY_CROP_SALES_ROLLUP_SQL = f"""
WITH m AS (
  SELECT f.name AS fiscal_year, x.territory, x.seed_crop, x.qty, x.amount
  FROM ({_MAPPED}) x JOIN fiscal_year f ON x.posting_date BETWEEN f.year_start_date AND f.year_end_date)
SELECT 'crop' AS level, fiscal_year, territory, seed_crop, CAST(SUM(qty) AS DECIMAL(38,4)) AS qty,
       CAST(SUM(amount) AS DECIMAL(38,4)) AS amount, COUNT(*) AS lines
FROM m GROUP BY fiscal_year, territory, seed_crop
UNION ALL
SELECT 'territory', fiscal_year, territory, NULL, CAST(SUM(qty) AS DECIMAL(38,4)),
       CAST(SUM(amount) AS DECIMAL(38,4)), COUNT(*)
FROM m GROUP BY fiscal_year, territory
UNION ALL
SELECT 'year', fiscal_year, NULL, NULL, CAST(SUM(qty) AS DECIMAL(38,4)),
       CAST(SUM(amount) AS DECIMAL(38,4)), COUNT(*)
FROM m GROUP BY fiscal_year
"""

CUSTOMER_ITEM_YEAR_SALES_SQL = f"""
SELECT s.customer, s.item_code, f.name AS fiscal_year,
       CAST(SUM(s.qty) AS DECIMAL(38,4)) AS qty, CAST(SUM(s.amount) AS DECIMAL(38,4)) AS amount
FROM {_POSTED} s JOIN fiscal_year f ON s.posting_date BETWEEN f.year_start_date AND f.year_end_date
GROUP BY s.customer, s.item_code, f.name
"""

MONTHLY_VARIETY_SALES_SQL = f"""
SELECT variety, territory, CAST(date_trunc('month', posting_date) AS DATE) AS month,
       CAST(SUM(qty) AS DECIMAL(38,4)) AS qty, CAST(SUM(amount) AS DECIMAL(38,4)) AS amount,
       COUNT(DISTINCT customer) AS customers
FROM ({_MAPPED}) GROUP BY ALL
"""

VARIETY_YOY_GROWTH_SQL = f"""
WITH y AS (
  SELECT x.variety, f.name AS fiscal_year, any_value(x.lifecycle_stage) AS lifecycle_stage,
         SUM(x.amount) AS amount
  FROM ({_MAPPED}) x JOIN fiscal_year f ON x.posting_date BETWEEN f.year_start_date AND f.year_end_date
  GROUP BY x.variety, f.name),
p AS ({PREVIOUS_FISCAL_YEAR_SQL}),
g AS (
  SELECT y.variety, y.fiscal_year, y.lifecycle_stage, y.amount, p.previous_year,
         CASE WHEN p.previous_year IS NULL THEN NULL
              ELSE COALESCE((SELECT y2.amount FROM y y2 WHERE y2.variety = y.variety
                             AND y2.fiscal_year = p.previous_year), 0) END AS previous_amount
  FROM y JOIN p ON p.fiscal_year = y.fiscal_year)
SELECT variety, fiscal_year, lifecycle_stage, CAST(amount AS DECIMAL(38,4)) AS amount, previous_year,
       CAST(previous_amount AS DECIMAL(38,4)) AS previous_amount,
       CASE WHEN previous_amount > 0
            THEN (CAST(amount AS DOUBLE) - CAST(previous_amount AS DOUBLE)) / CAST(previous_amount AS DOUBLE) * 100
       END AS growth_percent
FROM g
"""

EXPIRED_BATCH_SALES_SQL = f"""
SELECT s.invoice, s.idx, s.batch_no, s.posting_date, b.next_retest_date,
       CAST(s.posting_date - b.next_retest_date AS INTEGER) AS days_overdue, 'Warning' AS severity
FROM {_POSTED} s JOIN seed_batch b ON b.name = s.batch_no
WHERE b.next_retest_date < s.posting_date
"""

COOPERATIVE_MEMBER_CHECK_SQL = """
WITH inv AS (
  SELECT invoice, MIN(customer) AS customer, MIN(NULLIF(cooperative_member, '')) AS cooperative_member
  FROM invoice_line GROUP BY invoice),
c AS (
  SELECT inv.*, COALESCE(fc.is_cooperative, false) AS is_cooperative,
         EXISTS (SELECT 1 FROM (SELECT name, unnest(members) AS m FROM farm_customer) x
                 WHERE x.name = inv.customer AND x.m.member_code = inv.cooperative_member) AS is_member
  FROM inv LEFT JOIN farm_customer fc ON fc.name = inv.customer),
f AS (
  SELECT *, CASE WHEN is_cooperative AND cooperative_member IS NULL THEN 'missing_member'
                 WHEN is_cooperative AND NOT is_member THEN 'foreign_member'
                 WHEN is_cooperative THEN 'ok'
                 WHEN cooperative_member IS NOT NULL THEN 'cleared'
                 ELSE 'ok' END AS finding
  FROM c)
SELECT invoice, customer, is_cooperative, cooperative_member, finding,
       CASE WHEN finding = 'ok' THEN cooperative_member END AS resolved_member
FROM f
"""

COOPERATIVE_MEMBER_SALES_SQL = f"""
WITH s AS (
  SELECT s.*, CASE WHEN EXISTS (SELECT 1 FROM (SELECT name, unnest(members) AS m FROM farm_customer) x
                                 WHERE x.name = s.customer AND x.m.member_code = s.cooperative_member)
                   THEN s.cooperative_member END AS member
  FROM {_POSTED} s
  WHERE s.customer IN (SELECT name FROM farm_customer WHERE is_cooperative))
SELECT s.customer, s.member, f.name AS fiscal_year, COUNT(DISTINCT s.invoice) AS invoices,
       CAST(SUM(s.qty) AS DECIMAL(38,4)) AS qty, CAST(SUM(s.amount) AS DECIMAL(38,4)) AS amount
FROM s JOIN fiscal_year f ON s.posting_date BETWEEN f.year_start_date AND f.year_end_date
GROUP BY s.customer, s.member, f.name
"""

VARIETY_CUSTOMER_RETENTION_SQL = f"""
WITH b AS (
  SELECT DISTINCT x.variety, f.name AS fiscal_year, x.customer
  FROM ({_MAPPED}) x JOIN fiscal_year f ON x.posting_date BETWEEN f.year_start_date AND f.year_end_date),
p AS ({PREVIOUS_FISCAL_YEAR_SQL})
SELECT b.variety, b.fiscal_year, p.previous_year, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM b b2 WHERE b2.variety = b.variety
                                       AND b2.fiscal_year = p.previous_year AND b2.customer = b.customer)) AS retained,
       COUNT(*) - COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM b b2 WHERE b2.variety = b.variety
                                       AND b2.fiscal_year = p.previous_year AND b2.customer = b.customer))
         AS new_customers
FROM b JOIN p ON p.fiscal_year = b.fiscal_year
GROUP BY b.variety, b.fiscal_year, p.previous_year
"""
