"""Stock operators over the signed stock ledger.

The ledger is the big fact table and batch activity is skewed (a few batches
carry many rows). Balances are therefore always *aggregated before joining*:
the ledger is cut to the needed columns and rows, summed per bin with
map-side partial aggregation (a hot batch collapses to one row per task), and
only the per-bin sums meet the batch and variety dimensions.

Order-dependent questions (running balances) are split into a per-day stage
and a per-bin stage, so no task ever holds all the rows of a hot bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import flag, retest_status, treated

DEC38 = "decimal(38,4)"

BATCH_FLAGS = ["is_organic", "is_chemically_treated", "is_pelleted", "is_primed", "is_coated"]


def uncancelled(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose is_cancelled is not true (NULL counts as false)."""
    return ledger.where(~flag("is_cancelled"))


def item_variety(varieties: DataFrame) -> DataFrame:
    """Per item, the lowest variety name linking it (so shared items count once)."""
    return (varieties.where(F.col("linked_item").isNotNull())
            .groupBy(F.col("linked_item").alias("item_code"))
            .agg(F.min("name").alias("variety"),
                 F.min_by("seed_crop", "name").alias("crop"),
                 F.min_by("seed_segment", "name").alias("segment")))


def batch_ledger(ledger: DataFrame, batches: DataFrame, items: DataFrame, varieties: DataFrame) -> DataFrame:
    """Uncancelled, batch-carrying ledger rows with batch flags and variety."""
    b = batches.select(F.col("name").alias("batch_no"), flag("is_organic").alias("is_organic"),
                       treated().alias("is_treated"))
    rows = uncancelled(ledger).where(F.col("batch_no").isNotNull())
    rows = rows.join(items.select("item_code"), "item_code", "left_semi").join(b, "batch_no")
    rows = rows.join(item_variety(varieties), "item_code", "left")
    return rows.select("entry_id", "item_code", "batch_no", "warehouse", "posting_datetime", "actual_qty",
                       "variety", "crop", "is_organic", "is_treated")


def filter_stock(ledger: DataFrame, *, company: str | None = None,
                 warehouse: str | None = None) -> DataFrame:
    """Ledger-level filters of the stock report (applied before summing)."""
    if company:
        ledger = ledger.where(F.col("company") == F.lit(company))
    if warehouse:
        ledger = ledger.where(F.col("warehouse") == F.lit(warehouse))
    return ledger


def filter_batches(batches: DataFrame, *, organic_only: bool = False, untreated_only: bool = False,
                   retest_due: bool = False, as_of=None) -> DataFrame:
    """Batch-level switches of the stock report; a NULL flag counts as false."""
    if organic_only:
        batches = batches.where(flag("is_organic"))
    if untreated_only:
        batches = batches.where(~treated())
    if retest_due:
        batches = batches.where(F.col("next_retest_date") < F.lit(as_of).cast("date"))
    return batches


def stock_balance(ledger: DataFrame, batches: DataFrame, items: DataFrame, varieties: DataFrame,
                  as_of, *, company: str | None = None, warehouse: str | None = None,
                  crop: str | None = None, segment: str | None = None, variety: str | None = None,
                  organic_only: bool = False, untreated_only: bool = False,
                  retest_due: bool = False, ordered: bool = True) -> DataFrame:
    """Positive net stock per (batch, warehouse, item) with lab values and retest status.

    ``as_of`` drives the status only; every posting counts.
    """
    rows = filter_stock(uncancelled(ledger).where(F.col("batch_no").isNotNull()),
                        company=company, warehouse=warehouse)
    bins = (rows.groupBy("batch_no", "warehouse", "item_code")
            .agg(F.sum("actual_qty").cast(DEC38).alias("qty"))
            .where(F.col("qty") > 0)
            .join(items.select("item_code"), "item_code", "left_semi"))
    b = filter_batches(batches, organic_only=organic_only, untreated_only=untreated_only,
                       retest_due=retest_due, as_of=as_of)
    b = b.select(F.col("name").alias("batch_no"), "germination_percent", "purity_percent",
                 "lab_test_date", "next_retest_date", flag("is_organic").alias("is_organic"),
                 treated().alias("is_treated"))
    out = bins.join(b, "batch_no").join(item_variety(varieties), "item_code", "left")
    if crop:
        out = out.where(F.col("crop") == F.lit(crop))
    if segment:
        out = out.where(F.col("segment") == F.lit(segment))
    if variety:
        out = out.where(F.col("variety") == F.lit(variety))
    out = out.select(
        "crop", "segment", "variety", "item_code", F.col("batch_no").alias("batch"), "warehouse", "qty",
        "germination_percent", "purity_percent", "lab_test_date", "next_retest_date", "is_organic",
        "is_treated", retest_status("next_retest_date", as_of).alias("status"))
    if ordered:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in
                            ("crop", "segment", "variety", "batch", "warehouse", "item_code")])
    return out


def bin_contents(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches with positive uncancelled stock per (item, warehouse), with mixing flags."""
    rows = uncancelled(ledger).where(F.col("batch_no").isNotNull())
    bins = (rows.groupBy("item_code", "warehouse", "batch_no")
            .agg(F.sum("actual_qty").cast(DEC38).alias("qty"))
            .where(F.col("qty") > 0))
    b = batches.select(F.col("name").alias("batch_no"), *[flag(c).alias(c) for c in BATCH_FLAGS])
    return bins.join(b, "batch_no").select("item_code", "warehouse", "batch_no", "qty", *BATCH_FLAGS)


def batch_retest_status(batches: DataFrame, as_of) -> DataFrame:
    """Retest status of every batch on ``as_of``, stock or not."""
    as_of_c = F.lit(as_of).cast("date")
    return batches.select(
        F.col("name").alias("batch"), "next_retest_date",
        F.datediff("next_retest_date", as_of_c).cast("int").alias("days_left"),
        retest_status("next_retest_date", as_of).alias("status"))


def next_retest_date(batches: DataFrame, interval_days: int = 180) -> DataFrame:
    """Lab test date plus the retest interval, against the stored retest date."""
    computed = F.date_add("lab_test_date", F.lit(interval_days))
    return batches.select(
        F.col("name").alias("batch"), "lab_test_date", computed.alias("computed_retest_date"),
        F.col("next_retest_date").alias("stored_retest_date"),
        (~computed.eqNullSafe(F.col("next_retest_date"))).alias("differs"))


def monthly_closing_stock(ledger: DataFrame, batches: DataFrame, through_month: str = "2026-06-01") -> DataFrame:
    """Month-end closing balance per (batch, warehouse) from its first posting through a month.

    Plan: net quantity per (bin, month) with partial aggregation; then a
    window per bin over those monthly rows (a bin has at most one row per
    calendar month, so the window is bounded whatever the bin's activity);
    each month's closing carries forward until the bin's next active month.
    """
    last = F.lit(through_month).cast("date")
    monthly = (uncancelled(ledger).withColumn("month", F.trunc(F.to_date("posting_datetime"), "month"))
               .where(F.col("month") <= last)
               .groupBy("batch_no", "warehouse", "month")
               .agg(F.sum("actual_qty").alias("net"))
               .join(batches.select(F.col("name").alias("batch_no")), "batch_no", "left_semi"))
    w = Window.partitionBy("batch_no", "warehouse").orderBy("month")
    running = monthly.select(
        "batch_no", "warehouse", "month",
        F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("closing"),
        F.lead("month").over(w).alias("next_month"))
    until = F.coalesce(F.add_months("next_month", -1), last)
    months = running.select("batch_no", "warehouse", "closing",
                            F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return months.where(F.col("closing") != 0).select(
        "batch_no", "warehouse", F.last_day("m").alias("month_end"),
        F.col("closing").cast(DEC38).alias("closing_qty"))


def negative_bin_balances(ledger: DataFrame) -> DataFrame:
    """Bins whose running balance ever drops below zero, and when it first did.

    The running balance is computed in two levels: day totals per bin give
    each day's opening offset (a per-bin window over at most one row per
    day), and a per-(bin, day) window adds the offset to the running sum
    within the day. A hot bin is thus spread over its days.
    """
    bin_keys = ["item_code", "batch_no", "warehouse"]
    rows = (uncancelled(ledger).where(F.col("batch_no").isNotNull())
            .select(*bin_keys, "entry_id", "posting_datetime", "actual_qty",
                    F.to_date("posting_datetime").alias("day")))
    daily = rows.groupBy(*bin_keys, "day").agg(F.sum("actual_qty").alias("day_qty"))
    wd = Window.partitionBy(*bin_keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(*bin_keys, "day", F.coalesce(F.sum("day_qty").over(wd), F.lit(0)).alias("offset"))
    wr = (Window.partitionBy(*bin_keys, "day").orderBy("posting_datetime", "entry_id")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = rows.join(offsets, bin_keys + ["day"]).select(
        *bin_keys, "posting_datetime", "entry_id", "actual_qty",
        (F.col("offset") + F.sum("actual_qty").over(wr)).alias("balance"))
    neg = F.col("balance") < 0
    per_bin = running.groupBy(*bin_keys).agg(
        F.min("balance").cast(DEC38).alias("min_balance"),
        F.sum("actual_qty").cast(DEC38).alias("final_qty"),
        F.min(F.when(neg, F.struct("posting_datetime", "entry_id"))).alias("first_neg"))
    return per_bin.where(F.col("min_balance") < 0).select(
        *bin_keys, F.col("first_neg.posting_datetime").alias("first_negative_at"), "min_balance", "final_qty")


def variety_stock_cover(balance: DataFrame, variety_lines_qty: DataFrame) -> DataFrame:
    """Weeks of cover per variety: stock against average weekly sales.

    ``balance`` is a stock-balance report; ``variety_lines_qty`` holds
    (variety, qty) of the sales window, already summed per variety.
    """
    stock = (balance.where(F.col("variety").isNotNull()).groupBy("variety")
             .agg(F.sum("qty").cast(DEC38).alias("stock")))
    weekly = variety_lines_qty.select("variety", (F.col("qty").cast("double") / 52.0).alias("weekly_sales"))
    j = stock.join(weekly, "variety", "full")
    j = j.select("variety", F.coalesce("stock", F.lit(0).cast(DEC38)).alias("stock"),
                 F.coalesce("weekly_sales", F.lit(0.0)).alias("weekly_sales"))
    j = j.where((F.col("stock") > 0) | (F.col("weekly_sales") != 0))
    cover = F.when(F.col("weekly_sales") > 0, F.col("stock").cast("double") / F.col("weekly_sales"))
    return j.select("variety", "stock", "weekly_sales", cover.alias("cover_weeks"))


def stock_status_summary(balance: DataFrame) -> DataFrame:
    """Per warehouse and retest status: batches, quantity, and the organic and treated shares of it."""
    return balance.groupBy("warehouse", "status").agg(
        F.count_distinct("batch").alias("batches"), F.sum("qty").cast(DEC38).alias("qty"),
        F.sum(F.when(F.col("is_organic"), F.col("qty")).otherwise(F.lit(0))).cast(DEC38).alias("organic_qty"),
        F.sum(F.when(F.col("is_treated"), F.col("qty")).otherwise(F.lit(0))).cast(DEC38).alias("treated_qty"))


def closing_stock_restatements(ledger: DataFrame, last_month) -> DataFrame:
    """Month ends whose stock changed after the month was closed: the stock first reported, and as it stands now.

    An entry that arrives after a month's end, but is posted in or before that
    month, was missing from the report; so it was from those of all months up
    to its arrival. ``last_month`` is the first day of the last month closed.
    """
    keys = ["item_code", "warehouse", "month"]
    entries = uncancelled(ledger).select("item_code", "warehouse", "actual_qty", "creation", F.trunc("posting_datetime", "month").alias("month"))
    last = F.lit(last_month).cast("date")
    missed = F.least(F.add_months(F.trunc("creation", "month"), -1), last)
    late = entries.where(F.col("month") <= missed).withColumn("month", F.explode(F.sequence("month", missed, F.expr("INTERVAL 1 MONTH"))))
    late = late.groupBy(*keys).agg(F.sum("actual_qty").alias("late_qty"), F.count("*").alias("late_entries"), F.max("creation").alias("last_arrival"))
    # One row per bin and month remains, so a busy bin has no more rows than months.
    moved = entries.where(F.col("month") <= last).groupBy(*keys).agg(F.sum("actual_qty").alias("moved"))
    restated = F.sum("moved").over(Window.partitionBy("item_code", "warehouse").orderBy("month"))
    stock = moved.join(late, keys, "full").withColumn("restated", F.coalesce(restated, F.lit(0)))
    return stock.where(F.col("late_qty") != 0).select(
        "item_code", "warehouse", F.last_day("month").alias("month_end"), (F.col("restated") - F.col("late_qty")).cast(DEC38).alias("reported_qty"),
        F.col("restated").cast(DEC38).alias("restated_qty"), "late_entries", "last_arrival")
