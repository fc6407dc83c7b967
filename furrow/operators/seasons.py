"""Whole-year targets spread over the months by past sales seasons."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import blank_as_null, fiscal_month_window
from furrow.operators.planning import target_lines


def item_seasons(sales_lines: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """(linked_item, year_start_date, season): quantity sold in each calendar month before a fiscal year.

    ``season`` maps month numbers to quantities. Sales are summed by the
    first fiscal year that starts after them before years are added up, so
    what is joined has at most twelve rows for an item and year.
    """
    starts = fiscal_years.select("year_start_date").distinct()
    calendar = starts.agg(F.array_sort(F.collect_set("year_start_date")).alias("starts"))  # one row
    next_start = F.array_min(F.filter("starts", lambda s: s > F.col("posting_date")))
    sums = sales_lines.crossJoin(F.broadcast(calendar)).withColumn("next_start", next_start).where(
        F.col("next_start").isNotNull()).groupBy(
        F.col("item_code").alias("linked_item"), "next_start", F.month("posting_date").alias("m")).agg(F.sum("qty").alias("qty"))
    years = F.explode(F.filter("starts", lambda s: s >= F.col("next_start"))).alias("year_start_date")
    months = sums.crossJoin(F.broadcast(calendar)).select("linked_item", "m", "qty", years).groupBy(
        "linked_item", "year_start_date", "m").agg(F.sum("qty").alias("qty"))
    return months.groupBy("linked_item", "year_start_date").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "qty"))).alias("season"))


def _share(total: Column, part: Column, whole: Column) -> Column:
    """``total * part / whole`` for decimals of four places, rounded to four, halves away from zero.

    Computed on whole ten-thousandths, as Spark would round the product of two decimals too early.
    """
    whole_number = lambda c, digits: (c * 10000).cast(f"decimal({digits},0)")
    size, part, whole = whole_number(F.abs(total), 18), whole_number(part, 19), whole_number(whole, 19)
    rounded = F.call_function("div", size * part * 2 + whole, whole * 2).cast("decimal(19,0)") * F.lit(Decimal("0.0001"))
    return F.when(total < 0, -rounded).otherwise(rounded)


def spread_annual_targets(plans: DataFrame, fiscal_years: DataFrame, varieties: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Twelve monthly targets for each whole-year line of a plan that is not cancelled.

    Months weigh what the variety's item sold in them before the plan's
    year; months with net returns weigh nothing, and without any sales all
    weigh the same. Each month gets the rounded running target less that of
    the month before, so the twelve add up to the line.
    """
    years = fiscal_years.select(F.col("name").alias("fiscal_year"), "year_start_date", "year_end_date")
    lines = target_lines(plans.where(F.coalesce(F.col("docstatus") != 2, F.lit(True))), ["fiscal_year"]).join(F.broadcast(years), "fiscal_year")
    lines = lines.where(fiscal_month_window("month", "year_start_date", "year_end_date")[2]).select(
        F.col("parent").alias("plan"), "idx", "seed_variety", "year_start_date",
        *[F.coalesce(c, F.lit(0)).cast("decimal(18,4)").alias(c) for c in ("target_qty", "target_amount")])
    items = varieties.select(F.col("name").alias("seed_variety"), blank_as_null("linked_item").alias("linked_item"))
    j = lines.join(items, "seed_variety", "left").join(item_seasons(sales_lines, fiscal_years), ["linked_item", "year_start_date"], "left")

    first = F.trunc("year_start_date", "month")
    dates = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.add_months(first, i))
    sold = F.transform("dates", lambda d: F.greatest(F.coalesce(F.try_element_at("season", F.month(d)), F.lit(0)), F.lit(0)).cast("decimal(19,4)"))
    add = lambda a, b: (a + b).cast("decimal(19,4)")
    none = F.lit(Decimal(0)).cast("decimal(19,4)")
    j = j.withColumn("dates", dates).withColumn("sold", sold)
    j = j.withColumn("weights", F.when(F.aggregate("sold", none, add) > 0, F.col("sold")).otherwise(
        F.transform("sold", lambda _: F.lit(Decimal(1)).cast("decimal(19,4)"))))
    up_to = lambda i: F.aggregate(F.slice("weights", 1, i), none, add)
    j = j.withColumn("total", up_to(F.lit(12))).withColumn("m", F.explode(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.struct(
        F.element_at("dates", i).alias("month"), up_to(i).alias("upto"), up_to(i - 1).alias("before")))))
    monthly = lambda c: (_share(F.col(c), F.col("m.upto"), F.col("total")) - _share(F.col(c), F.col("m.before"), F.col("total"))).cast("decimal(18,4)")
    return j.select("plan", "idx", "m.month", "seed_variety", monthly("target_qty").alias("target_qty"), monthly("target_amount").alias("target_amount"))
