"""Stock jobs: balances, retest status, closing stock and ledger checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import inventory, sales
from furrow.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)
COVER_AS_OF = dt.date(2026, 6, 30)


def stock_balance(spark: SparkSession, tables_dir: str, as_of=AS_OF, **filters) -> DataFrame:
    """Seed stock balance report: positive stock per batch and warehouse with retest status."""
    t = Tables(spark, tables_dir)
    return inventory.stock_balance(t.stock_ledger, t.seed_batch, t.stock_item, t.seed_variety, as_of, **filters)


def organic_untreated_stock(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Stock of organic batches with no treatment of any kind."""
    return stock_balance(spark, tables_dir, as_of, organic_only=True, untreated_only=True)


def retest_due_stock(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Stock of batches whose retest date has passed."""
    return stock_balance(spark, tables_dir, as_of, retest_due=True)


def batch_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncancelled ledger rows with batch attributes and variety."""
    t = Tables(spark, tables_dir)
    return inventory.batch_ledger(t.stock_ledger, t.seed_batch, t.stock_item, t.seed_variety)


def bin_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches holding positive stock per bin, with mixing flags."""
    t = Tables(spark, tables_dir)
    return inventory.bin_contents(t.stock_ledger, t.seed_batch)


def batch_retest_status(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Retest status of every batch."""
    return inventory.batch_retest_status(Tables(spark, tables_dir).seed_batch, as_of)


def next_retest_date(spark: SparkSession, tables_dir: str, interval_days: int = 180) -> DataFrame:
    """Computed next retest date per batch against the stored one."""
    return inventory.next_retest_date(Tables(spark, tables_dir).seed_batch, interval_days)


def monthly_closing_stock(spark: SparkSession, tables_dir: str, through_month: str = "2026-06-01") -> DataFrame:
    """Month-end closing balance per batch and warehouse."""
    t = Tables(spark, tables_dir)
    return inventory.monthly_closing_stock(t.stock_ledger, t.seed_batch, through_month)


def negative_bin_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins whose running stock goes negative."""
    return inventory.negative_bin_balances(Tables(spark, tables_dir).stock_ledger)


def variety_stock_cover(spark: SparkSession, tables_dir: str, as_of=COVER_AS_OF) -> DataFrame:
    """Weeks of stock cover per variety."""
    t = Tables(spark, tables_dir)
    balance = inventory.stock_balance(t.stock_ledger, t.seed_batch, t.stock_item, t.seed_variety, as_of,
                                      ordered=False)
    start = as_of - dt.timedelta(days=363)
    lines = sales.posted_sales_lines(t.invoice_line, F.col("posting_date").between(F.lit(start), F.lit(as_of)),
                                    ["item_code", "qty"])
    per_item = lines.groupBy("item_code").agg(F.sum("qty").alias("qty"))
    per_variety = sales.attach_varieties(per_item, t.stock_item, t.seed_variety).select("variety", "qty")
    return inventory.variety_stock_cover(balance, per_variety)


def stock_status_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Stock per warehouse and retest status, with organic and treated quantities."""
    t = Tables(spark, tables_dir)
    balance = inventory.stock_balance(t.stock_ledger, t.seed_batch, t.stock_item, t.seed_variety, as_of,
                                      ordered=False)
    return inventory.stock_status_summary(balance)


def closing_stock_restatements(spark: SparkSession, tables_dir: str, last_month=dt.date(2026, 6, 1)) -> DataFrame:
    """Month-end stock that late entries changed after the month was closed, for valuation audits."""
    return inventory.closing_stock_restatements(Tables(spark, tables_dir).stock_ledger, last_month)


_LEDGER = """(SELECT l.*, b.* EXCLUDE (name), b.name AS batch
   FROM stock_ledger l JOIN seed_batch b ON b.name = l.batch_no
   WHERE NOT COALESCE(l.is_cancelled, false)
     AND EXISTS (SELECT 1 FROM stock_item i WHERE i.item_code = l.item_code))"""

_ITEM_VARIETY = """(SELECT linked_item, MIN(name) AS variety FROM seed_variety
   WHERE linked_item IS NOT NULL GROUP BY linked_item)"""

_STATUS = """CASE WHEN next_retest_date IS NULL THEN 'No Test'
            WHEN next_retest_date < DATE '{as_of}' THEN 'Retest Due'
            WHEN next_retest_date <= DATE '{as_of}' + INTERVAL 30 DAY THEN 'Retest Soon'
            ELSE 'OK' END"""

_TREATED = """(COALESCE(is_chemically_treated, false) OR COALESCE(is_pelleted, false)
        OR COALESCE(is_primed, false) OR COALESCE(is_coated, false))"""


def _balance_sql(as_of: dt.date, where: str = "TRUE") -> str:
    return f"""
WITH bal AS (
  SELECT batch, warehouse, item_code, SUM(actual_qty) AS qty,
         any_value(germination_percent) AS germination_percent, any_value(purity_percent) AS purity_percent,
         any_value(lab_test_date) AS lab_test_date, any_value(next_retest_date) AS next_retest_date,
         any_value(COALESCE(is_organic, false)) AS is_organic, any_value({_TREATED}) AS is_treated
  FROM {_LEDGER} WHERE {where}
  GROUP BY batch, warehouse, item_code HAVING SUM(actual_qty) > 0)
SELECT v.seed_crop AS crop, v.seed_segment AS segment, iv.variety, bal.item_code, bal.batch, bal.warehouse,
       CAST(bal.qty AS DECIMAL(38,4)) AS qty, germination_percent, purity_percent, lab_test_date,
       next_retest_date, is_organic, is_treated, {_STATUS.format(as_of=as_of.isoformat())} AS status
FROM bal LEFT JOIN {_ITEM_VARIETY} iv ON iv.linked_item = bal.item_code
LEFT JOIN seed_variety v ON v.name = iv.variety
ORDER BY crop NULLS FIRST, segment NULLS FIRST, variety NULLS FIRST, batch NULLS FIRST,
         warehouse NULLS FIRST, item_code NULLS FIRST
"""


STOCK_BALANCE_SQL = _balance_sql(AS_OF)
ORGANIC_UNTREATED_STOCK_SQL = _balance_sql(AS_OF, f"COALESCE(is_organic, false) AND NOT {_TREATED}")
RETEST_DUE_STOCK_SQL = _balance_sql(AS_OF, f"next_retest_date < DATE '{AS_OF.isoformat()}'")

BATCH_LEDGER_SQL = f"""
SELECT l.entry_id, l.item_code, l.batch_no, l.warehouse, l.posting_datetime, l.actual_qty, iv.variety,
       v.seed_crop AS crop, COALESCE(l.is_organic, false) AS is_organic, {_TREATED} AS is_treated
FROM {_LEDGER} l LEFT JOIN {_ITEM_VARIETY} iv ON iv.linked_item = l.item_code
LEFT JOIN seed_variety v ON v.name = iv.variety
"""

BIN_CONTENTS_SQL = """
SELECT l.item_code, l.warehouse, l.batch_no, CAST(SUM(l.actual_qty) AS DECIMAL(38,4)) AS qty,
       any_value(COALESCE(b.is_organic, false)) AS is_organic,
       any_value(COALESCE(b.is_chemically_treated, false)) AS is_chemically_treated,
       any_value(COALESCE(b.is_pelleted, false)) AS is_pelleted,
       any_value(COALESCE(b.is_primed, false)) AS is_primed,
       any_value(COALESCE(b.is_coated, false)) AS is_coated
FROM stock_ledger l JOIN seed_batch b ON b.name = l.batch_no
WHERE NOT COALESCE(l.is_cancelled, false)
GROUP BY l.item_code, l.warehouse, l.batch_no HAVING SUM(l.actual_qty) > 0
"""

BATCH_RETEST_STATUS_SQL = f"""
SELECT name AS batch, next_retest_date,
       CAST(next_retest_date - DATE '{AS_OF.isoformat()}' AS INTEGER) AS days_left,
       {_STATUS.format(as_of=AS_OF.isoformat())} AS status
FROM seed_batch
"""

NEXT_RETEST_DATE_SQL = """
SELECT name AS batch, lab_test_date, CAST(lab_test_date + INTERVAL 180 DAY AS DATE) AS computed_retest_date,
       next_retest_date AS stored_retest_date,
       (CAST(lab_test_date + INTERVAL 180 DAY AS DATE)) IS DISTINCT FROM next_retest_date AS differs
FROM seed_batch
"""

MONTHLY_CLOSING_STOCK_SQL = """
WITH r AS (
  SELECT batch_no, warehouse, posting_datetime, actual_qty FROM stock_ledger
  WHERE NOT COALESCE(is_cancelled, false) AND batch_no IN (SELECT name FROM seed_batch)),
bins AS (SELECT batch_no, warehouse, MIN(posting_datetime) AS first_post FROM r GROUP BY ALL),
grid AS (
  SELECT batch_no, warehouse, CAST(m AS DATE) AS month_start
  FROM bins, LATERAL unnest(generate_series(date_trunc('month', first_post), TIMESTAMP '2026-06-01',
                                            INTERVAL 1 MONTH)) t(m)),
c AS (
  SELECT g.batch_no, g.warehouse, CAST(last_day(g.month_start) AS DATE) AS month_end,
         (SELECT SUM(r.actual_qty) FROM r WHERE r.batch_no = g.batch_no AND r.warehouse = g.warehouse
            AND r.posting_datetime < g.month_start + INTERVAL 1 MONTH) AS closing_qty
  FROM grid g)
SELECT batch_no, warehouse, month_end, CAST(closing_qty AS DECIMAL(38,4)) AS closing_qty
FROM c WHERE closing_qty <> 0
"""

NEGATIVE_BIN_BALANCES_SQL = """
WITH r AS (
  SELECT item_code, batch_no, warehouse, posting_datetime, entry_id,
         SUM(actual_qty) OVER (PARTITION BY item_code, batch_no, warehouse
                               ORDER BY posting_datetime, entry_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal,
         SUM(actual_qty) OVER (PARTITION BY item_code, batch_no, warehouse) AS total
  FROM stock_ledger WHERE NOT COALESCE(is_cancelled, false) AND batch_no IS NOT NULL)
SELECT item_code, batch_no, warehouse,
       arg_min(posting_datetime, (posting_datetime, entry_id)) FILTER (WHERE bal < 0) AS first_negative_at,
       CAST(MIN(bal) AS DECIMAL(38,4)) AS min_balance, CAST(any_value(total) AS DECIMAL(38,4)) AS final_qty
FROM r GROUP BY ALL HAVING MIN(bal) < 0
"""

VARIETY_STOCK_COVER_SQL = f"""
WITH bal AS ({_balance_sql(COVER_AS_OF)}),
st AS (SELECT variety, SUM(qty) AS stock FROM bal WHERE variety IS NOT NULL GROUP BY variety),
sl AS (
  SELECT v.name AS variety, SUM(s.qty) / 52.0 AS weekly
  FROM (SELECT DISTINCT * FROM invoice_line WHERE docstatus = 1) s
  JOIN seed_variety v ON v.linked_item = s.item_code
  WHERE s.item_code IN (SELECT item_code FROM stock_item)
    AND s.posting_date BETWEEN DATE '{COVER_AS_OF.isoformat()}' - INTERVAL 363 DAY AND DATE '{COVER_AS_OF.isoformat()}'
  GROUP BY v.name),
j AS (
  SELECT COALESCE(st.variety, sl.variety) AS variety, COALESCE(st.stock, 0) AS stock,
         COALESCE(CAST(sl.weekly AS DOUBLE), 0) AS weekly_sales
  FROM st FULL JOIN sl ON st.variety = sl.variety)
SELECT variety, CAST(stock AS DECIMAL(38,4)) AS stock, weekly_sales,
       CASE WHEN weekly_sales > 0 THEN CAST(stock AS DOUBLE) / weekly_sales END AS cover_weeks
FROM j WHERE stock > 0 OR weekly_sales <> 0
"""

STOCK_STATUS_SUMMARY_SQL = f"""
WITH b AS ({_balance_sql(AS_OF)})
SELECT warehouse, status, COUNT(DISTINCT batch) AS batches, CAST(SUM(qty) AS DECIMAL(38,4)) AS qty,
       CAST(SUM(CASE WHEN is_organic THEN qty ELSE 0 END) AS DECIMAL(38,4)) AS organic_qty,
       CAST(SUM(CASE WHEN is_treated THEN qty ELSE 0 END) AS DECIMAL(38,4)) AS treated_qty
FROM b GROUP BY warehouse, status
"""

CLOSING_STOCK_RESTATEMENTS_SQL = """
WITH entries AS (SELECT * FROM stock_ledger WHERE is_cancelled IS NOT TRUE),
closes AS (SELECT CAST(unnest(range(TIMESTAMP '2019-08-01', TIMESTAMP '2026-07-02', INTERVAL 1 MONTH)) AS TIMESTAMP) AS closed),
stock AS (
  SELECT item_code, warehouse, closed, SUM(actual_qty) AS restated, COALESCE(SUM(actual_qty) FILTER (WHERE creation < closed), 0) AS reported,
         COUNT(*) FILTER (WHERE creation >= closed) AS late_entries, MAX(creation) FILTER (WHERE creation >= closed) AS last_arrival
  FROM entries JOIN closes ON posting_datetime < closed GROUP BY ALL)
SELECT item_code, warehouse, CAST(closed - INTERVAL 1 DAY AS DATE) AS month_end, CAST(reported AS DECIMAL(38,4)) AS reported_qty,
       CAST(restated AS DECIMAL(38,4)) AS restated_qty, late_entries, last_arrival
FROM stock WHERE reported <> restated
"""
