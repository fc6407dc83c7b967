"""Customer orders: what is still open, which stock serves it, and what the coming season lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import not_blank, num
from furrow.operators.inventory import DEC38, item_variety, uncancelled
from furrow.operators.running import running_values

#: Sorts rows without a date after all others.
NO_DATE = dt.date(9999, 12, 31)
#: A (company, item) pair's quantities are matched in so many parts.
PARTS = 4096


def _lines(documents: DataFrame, *header: str) -> DataFrame:
    posted = documents.where(F.col("docstatus") == 1)
    return posted.select(F.col("name").alias("document"), *header, F.explode("items").alias("line"))


def open_order_lines(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of posted orders with the quantity ordered and the part of it not delivered yet."""
    delivered = (_lines(deliveries).groupBy(F.col("line.sales_order").alias("order"), F.col("line.order_idx").alias("idx"))
                 .agg(F.sum("line.qty").alias("delivered")))
    lines = _lines(orders, "company", "customer", "delivery_date").select(
        F.col("document").alias("order"), "line.idx", "company", "customer", "delivery_date", "line.item_code",
        num("line.qty").alias("qty"))
    rest = F.greatest(F.col("qty") - num("delivered"), F.lit(0)).cast(DEC38)
    return lines.join(delivered, ["order", "idx"], "left").withColumn("open_qty", rest).drop("delivered")


def usable_supplies(ledger: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Batches in stock per company, item and warehouse, without those whose retest is overdue."""
    stock = (uncancelled(ledger).groupBy("company", "item_code", "warehouse", "batch_no")
             .agg(F.sum("actual_qty").cast(DEC38).alias("qty")).where(F.col("qty") > 0))
    usable = batches.where(F.col("next_retest_date").isNull() | (F.col("next_retest_date") >= F.lit(as_of).cast("date")))
    return stock.join(usable.select(F.col("name").alias("batch_no"), "next_retest_date"), "batch_no")


def _stretches(rows: DataFrame, date: str, order: list[str], qty: str) -> DataFrame:
    """Lay a pair's quantities end to end: each row covers the stretch from ``start`` to ``end``."""
    dated = rows.withColumn("_date", F.coalesce(F.col(date), F.lit(NO_DATE)))
    laid = running_values(dated, ["company", "item_code"], "_date", order, sums=(qty,))
    end = F.col(f"{qty}_so_far").cast(DEC38)
    return laid.withColumn("end", end).withColumn("start", (end - F.col(qty)).cast(DEC38))


def allocate_order_batches(lines: DataFrame, supplies: DataFrame) -> DataFrame:
    """Serve open order lines from batches in stock, the earliest delivery from the earliest retest date.

    Demand and supply of a (company, item) pair are each laid end to end; a
    line takes from the supplies that its stretch overlaps. Two stretches
    overlap where the later of them starts, so each start is matched with the
    latest stretch of the other kind, and work stays in proportion to the rows.
    What exceeds the supply is returned without batch and warehouse.
    """
    pair = ["company", "item_code"]
    demand = _stretches(lines.where(F.col("open_qty") > 0), "delivery_date", ["order", "idx"], "open_qty")
    supply = _stretches(supplies, "next_retest_date", ["batch_no", "warehouse"], "qty")
    line = F.struct("start", "end", "order", "idx")
    batch = F.struct("start", "end", "batch_no", "warehouse")
    starts = demand.select(*pair, "start", F.lit(1).alias("kind"), line.alias("line")).unionByName(
        supply.select(*pair, "start", F.lit(0).alias("kind"), batch.alias("batch")), allowMissingColumns=True)
    total = demand.groupBy(*pair).agg(F.max("end").cast("double").alias("total"))
    # Supplies that start after the whole demand serve nothing.
    starts = starts.join(total.select(*[F.col(c).alias(f"_{c}") for c in pair], "total"),
                         [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pair]).where(F.col("start").cast("double") <= F.col("total"))
    starts = starts.select(*pair, "start", "kind", "line", "batch",
                           F.floor(F.col("start").cast("double") / F.col("total") * PARTS).alias("part"))
    met = running_values(starts, pair, "part", ["start", "kind"], latest=("line", "batch"))
    taken = F.least("line_so_far.end", "batch_so_far.end") - F.col("start")
    served = met.where(F.col("line_so_far").isNotNull() & F.col("batch_so_far").isNotNull()).select("line_so_far.order", "line_so_far.idx", "batch_so_far.batch_no", "batch_so_far.warehouse",
                        "item_code", taken.cast(DEC38).alias("qty"))
    stock = supply.groupBy(*pair).agg(F.max("end").alias("stock"))
    lacking = F.least(F.col("open_qty"), F.col("end") - num("stock")).cast(DEC38)
    unserved = demand.join(stock, pair, "left").select(
        "order", "idx", F.lit(None).cast("string").alias("batch_no"), F.lit(None).cast("string").alias("warehouse"),
        "item_code", lacking.alias("qty"))
    return served.unionByName(unserved).where(F.col("qty") > 0)


def cooperative_order_book(order_lines: DataFrame, deliveries: DataFrame, order_members: DataFrame,
                           delivery_members: DataFrame) -> DataFrame:
    """Ordered, delivered and open quantity per cooperative, member and item.

    The members are results of ``cooperative_member_check`` with the document's
    name in ``document``.
    """
    def members(checked: DataFrame) -> DataFrame:
        return checked.where("is_cooperative").select("document", "customer", F.col("resolved_member").alias("member"))

    ordered = order_lines.drop("customer").withColumnRenamed("order", "document").join(members(order_members), "document").select(
        "customer", "member", "item_code", F.col("qty").alias("ordered_qty"), "open_qty")
    delivered = _lines(deliveries).join(members(delivery_members), "document").select(
        "customer", "member", "line.item_code", F.col("line.qty").alias("delivered_qty"))
    return ordered.unionByName(delivered, allowMissingColumns=True).groupBy("customer", "member", "item_code").agg(
        *[num(F.sum(c)).cast(DEC38).alias(c) for c in ("ordered_qty", "delivered_qty", "open_qty")])


def season_supply_plan(forecasts: DataFrame, varieties: DataFrame, order_lines: DataFrame, balance: DataFrame,
                       fiscal_year: str) -> DataFrame:
    """Per linked seed item: forecast and open orders against usable stock, and what is short.

    ``balance`` is a stock-balance report; stock due for a retest is shown apart and not counted as usable.
    """
    planned = (forecasts.where((F.col("docstatus") == 1) & (F.col("fiscal_year") == fiscal_year))
               .select(F.explode("forecast_items").alias("line"))
               .groupBy(F.col("line.seed_variety").alias("name")).agg(F.sum("line.suggested_qty").alias("forecast_qty")))
    forecast = (planned.join(varieties.select("name", F.col("linked_item").alias("item_code")), "name")
                .groupBy("item_code").agg(F.sum("forecast_qty").alias("forecast_qty")))
    ordered = order_lines.groupBy("item_code").agg(F.sum("open_qty").alias("open_order_qty"))
    due = F.col("status") == "Retest Due"
    stock = balance.groupBy("item_code").agg(F.sum(F.when(~due, F.col("qty"))).alias("stock_qty"),
                                             F.sum(F.when(due, F.col("qty"))).alias("retest_due_qty"))
    items = item_variety(varieties).where(not_blank("item_code")).select("item_code", "variety")
    for part in (forecast, ordered, stock):
        items = items.join(part, "item_code", "left")
    amounts = ["forecast_qty", "open_order_qty", "stock_qty", "retest_due_qty"]
    plan = items.select("item_code", "variety", *[num(c).cast(DEC38).alias(c) for c in amounts])
    short = F.greatest(F.col("forecast_qty") + F.col("open_order_qty") - F.col("stock_qty"), F.lit(0)).cast(DEC38)
    return plan.where((F.col("forecast_qty") > 0) | (F.col("open_order_qty") > 0)).withColumn("short_qty", short)
