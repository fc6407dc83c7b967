"""Order jobs: the picking list, the cooperatives' order book and the season's supply plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import inventory, orders, sales
from furrow.plans.inventory import COVER_AS_OF
from furrow.session import new_work_dir
from furrow.sources.tables import Tables


def allocate_order_batches(spark: SparkSession, tables_dir: str, as_of=COVER_AS_OF) -> DataFrame:
    """The warehouse's picking list: open order lines with the batches that serve them, and what cannot be served."""
    t = Tables(spark, tables_dir)
    return orders.allocate_order_batches(orders.open_order_lines(t.sales_order, t.delivery_note),
                                         orders.usable_supplies(t.stock_ledger, t.seed_batch, as_of))


def cooperative_order_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities ordered, delivered and open per cooperative member and item.

    The member check of all orders and delivery notes is written to the work area first.
    """
    t = Tables(spark, tables_dir)
    checked = []
    for table in ("sales_order", "delivery_note"):
        documents = getattr(t, table).withColumnRenamed("name", "invoice")
        path = new_work_dir(spark, f"{table}-members")
        sales.cooperative_member_check(documents, t.farm_customer).withColumnRenamed("invoice", "document").write.parquet(path)
        checked.append(spark.read.parquet(path))
    return orders.cooperative_order_book(orders.open_order_lines(t.sales_order, t.delivery_note), t.delivery_note, *checked)


def season_supply_plan(spark: SparkSession, tables_dir: str, fiscal_year: str = "2026-2027", as_of=COVER_AS_OF) -> DataFrame:
    """What must be produced, bought or retested per seed item for the coming season."""
    t = Tables(spark, tables_dir)
    balance = inventory.stock_balance(t.stock_ledger, t.seed_batch, t.stock_item, t.seed_variety, as_of, ordered=False)
    return orders.season_supply_plan(t.sales_forecast, t.seed_variety, orders.open_order_lines(t.sales_order, t.delivery_note),
                                     balance, fiscal_year)


_OPEN_LINES = """
  SELECT o.name AS "order", o.l.idx AS idx, o.company, o.customer, o.cooperative_member, o.delivery_date,
         o.l.item_code AS item_code, COALESCE(o.l.qty, 0) AS qty, GREATEST(COALESCE(o.l.qty, 0) - COALESCE(d.qty, 0), 0) AS open_qty
  FROM (SELECT *, unnest(items) AS l FROM sales_order WHERE docstatus = 1) o
  LEFT JOIN (SELECT l.sales_order, l.order_idx, SUM(l.qty) AS qty
             FROM (SELECT unnest(items) AS l FROM delivery_note WHERE docstatus = 1) GROUP BY ALL) d
    ON d.sales_order = o.name AND d.order_idx = o.l.idx"""

ALLOCATE_ORDER_BATCHES_SQL = f"""
WITH open_lines AS ({_OPEN_LINES}),
demand AS (
  SELECT *, SUM(open_qty) OVER (PARTITION BY company, item_code ORDER BY delivery_date NULLS LAST, "order", idx) AS upto
  FROM open_lines WHERE open_qty > 0),
stock AS (
  SELECT s.*, b.next_retest_date
  FROM (SELECT company, item_code, warehouse, batch_no, SUM(actual_qty) AS qty FROM stock_ledger
        WHERE is_cancelled IS NOT TRUE GROUP BY ALL HAVING SUM(actual_qty) > 0) s
  JOIN seed_batch b ON b.name = s.batch_no
  WHERE b.next_retest_date IS NULL OR b.next_retest_date >= DATE '2026-06-30'),
supply AS (
  SELECT *, SUM(qty) OVER (PARTITION BY company, item_code ORDER BY next_retest_date NULLS LAST, batch_no, warehouse) AS upto
  FROM stock),
taken AS (
  SELECT d."order", d.idx, s.batch_no, s.warehouse, d.item_code,
         LEAST(d.upto, s.upto) - GREATEST(d.upto - d.open_qty, s.upto - s.qty) AS qty
  FROM demand d JOIN supply s USING (company, item_code)
  WHERE LEAST(d.upto, s.upto) > GREATEST(d.upto - d.open_qty, s.upto - s.qty))
SELECT * FROM taken
UNION ALL
SELECT d."order", d.idx, NULL, NULL, d.item_code, d.open_qty - COALESCE(t.qty, 0)
FROM demand d LEFT JOIN (SELECT "order", idx, SUM(qty) AS qty FROM taken GROUP BY ALL) t USING ("order", idx)
WHERE d.open_qty > COALESCE(t.qty, 0)
"""

COOPERATIVE_ORDER_BOOK_SQL = f"""
WITH open_lines AS ({_OPEN_LINES}),
lines AS (
  SELECT customer, cooperative_member, item_code, qty AS ordered, 0 AS delivered, open_qty FROM open_lines
  UNION ALL
  SELECT customer, cooperative_member, l.item_code, 0, COALESCE(l.qty, 0), 0
  FROM (SELECT *, unnest(items) AS l FROM delivery_note WHERE docstatus = 1))
SELECT l.customer, CASE WHEN list_contains(list_transform(c.members, lambda m: m.member_code), l.cooperative_member)
                        THEN l.cooperative_member END AS member,
       l.item_code, SUM(ordered) AS ordered_qty, SUM(delivered) AS delivered_qty, SUM(open_qty) AS open_qty
FROM lines l JOIN farm_customer c ON c.name = l.customer AND c.is_cooperative
GROUP BY ALL
"""

SEASON_SUPPLY_PLAN_SQL = f"""
WITH open_lines AS ({_OPEN_LINES}),
linked AS (SELECT linked_item AS item_code, MIN(name) AS variety FROM seed_variety WHERE linked_item <> '' GROUP BY ALL),
forecast AS (
  SELECT v.linked_item AS item_code, SUM(f.l.suggested_qty) AS qty
  FROM (SELECT unnest(forecast_items) AS l FROM sales_forecast WHERE docstatus = 1 AND fiscal_year = '2026-2027') f
  JOIN seed_variety v ON v.name = f.l.seed_variety GROUP BY ALL),
ordered AS (SELECT item_code, SUM(open_qty) AS qty FROM open_lines GROUP BY ALL),
stock AS (
  SELECT s.item_code, SUM(s.qty) FILTER (WHERE b.next_retest_date IS NULL OR b.next_retest_date >= DATE '2026-06-30') AS usable,
         SUM(s.qty) FILTER (WHERE b.next_retest_date < DATE '2026-06-30') AS due
  FROM (SELECT item_code, warehouse, batch_no, SUM(actual_qty) AS qty FROM stock_ledger
        WHERE is_cancelled IS NOT TRUE GROUP BY ALL HAVING SUM(actual_qty) > 0) s
  JOIN seed_batch b ON b.name = s.batch_no JOIN stock_item i ON i.item_code = s.item_code GROUP BY ALL),
plan AS (
  SELECT l.item_code, l.variety, COALESCE(f.qty, 0) AS forecast_qty, COALESCE(o.qty, 0) AS open_order_qty,
         COALESCE(s.usable, 0) AS stock_qty, COALESCE(s.due, 0) AS retest_due_qty
  FROM linked l LEFT JOIN forecast f USING (item_code) LEFT JOIN ordered o USING (item_code) LEFT JOIN stock s USING (item_code))
SELECT *, GREATEST(forecast_qty + open_order_qty - stock_qty, 0) AS short_qty FROM plan WHERE forecast_qty > 0 OR open_order_qty > 0
"""
