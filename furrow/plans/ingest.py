"""Ingest jobs: raw invoice lines and ledger rows into clean, month-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.session import new_work_dir
from furrow.sources import ingest
from furrow.sources.tables import Tables


def ingest_invoice_lines(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Load invoice lines into the clean sales table (quarantining bad lines); returns the table."""
    t = Tables(spark, tables_dir)
    root = target_root or new_work_dir(spark, "sales")
    accepted, _ = ingest.ingest_invoice_lines(spark, t.invoice_line, t.stock_item, t.farm_customer, root)
    return accepted


def ingest_stock_ledger(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Load ledger rows into the clean ledger (quarantining bad rows); returns the table."""
    t = Tables(spark, tables_dir)
    root = target_root or new_work_dir(spark, "ledger")
    accepted, _ = ingest.ingest_stock_ledger(spark, t.stock_ledger, t.stock_item, t.seed_batch, root)
    return accepted


INGEST_INVOICE_LINES_SQL = """
SELECT DISTINCT invoice, idx, docstatus, company, customer, territory, posting_date, is_return, cooperative_member,
       item_code, batch_no, qty, amount
FROM invoice_line
WHERE item_code IN (SELECT item_code FROM stock_item) AND customer IN (SELECT name FROM farm_customer)
  AND docstatus IN (0, 1, 2) AND NOT (qty <> 0 AND amount <> 0 AND sign(qty) <> sign(amount))
"""

INGEST_STOCK_LEDGER_SQL = """
SELECT l.entry_id, CAST(l.posting_datetime AS DATE) AS posting_date, l.item_code, l.batch_no, l.warehouse, l.company,
       l.actual_qty, COALESCE(l.is_cancelled, false) AS is_cancelled, l.voucher_type, l.voucher_no
FROM stock_ledger l
WHERE l.item_code IN (SELECT item_code FROM stock_item)
  AND (l.batch_no IS NULL OR l.batch_no = '' OR EXISTS (SELECT 1 FROM seed_batch b WHERE b.name = l.batch_no AND b.item = l.item_code))
"""
