"""Sales analytics over invoice lines.

Invoice lines are the largest table. Every report here follows the same plan
shape so it holds at any scale:

1. filter the raw lines (posted only, plus the report's filters) so the
   predicates reach the Parquet scan;
2. drop repeated copies by ``(invoice, idx)`` (identical rows, so filtering
   first is safe and shrinks the shuffle);
3. aggregate at item level, with map-side partial aggregation, *before*
   attaching varieties. A line belongs to every variety linking its item, so
   a variety's sums are exactly its item's sums; joining the small variety
   table to the aggregated rows avoids multiplying fact rows and makes a hot
   item harmless (it is one pre-aggregated row per task).

Dimension joins are left to Spark's size-based join selection (broadcast
below ``spark.sql.autoBroadcastJoinThreshold``, sort-merge with AQE skew
handling above it). Only the fiscal calendar, which does not grow, is
broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import blank_as_null, flag
from furrow.operators.fiscal import fiscal_year_bounds, previous_fiscal_year, tag_fiscal_year

DEC38 = "decimal(38,4)"


def posted_sales_lines(invoice_lines: DataFrame, condition: Column | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """Posted (docstatus 1) invoice lines; identical repeated rows count once.

    ``condition`` is applied first so it is pushed into the scan. ``columns``
    limits the result (plus ``invoice`` and ``idx``) to what the caller
    needs; copies are identical, so a distinct over those columns is the
    de-duplication - a hash aggregate on the grouping keys alone, with
    map-side combining and no per-column buffers. Returns and negative
    lines are kept; they net off in sums.
    """
    lines = invoice_lines.where(F.col("docstatus") == 1)
    if condition is not None:
        lines = lines.where(condition)
    cols = columns or invoice_lines.columns
    keep = ["invoice", "idx"] + [c for c in cols if c not in ("invoice", "idx")]
    return lines.select(*keep).distinct()


def seed_varieties(varieties: DataFrame, items: DataFrame) -> DataFrame:
    """Varieties whose linked item exists in the item master."""
    known = items.select(F.col("item_code").alias("linked_item"))
    return varieties.join(known, "linked_item", "left_semi")


def filter_sales(invoice_lines: DataFrame, fiscal_years: DataFrame | None = None, *,
                 company: str | None = None, fiscal_year: str | None = None,
                 territory: str | None = None) -> Column:
    """The AND of the line-level report filters that are set.

    The fiscal year becomes an inclusive literal date range (an unknown year
    matches nothing), so the predicate is pushed into the Parquet scan.
    """
    cond = F.lit(True)
    if company:
        cond = cond & (F.col("company") == F.lit(company))
    if territory:
        cond = cond & (F.col("territory") == F.lit(territory))
    if fiscal_year:
        bounds = fiscal_year_bounds(fiscal_years, fiscal_year) if fiscal_years is not None else None
        if bounds is None:
            cond = cond & F.lit(False)
        else:
            cond = cond & F.col("posting_date").between(F.lit(bounds[0]), F.lit(bounds[1]))
    return cond


def filter_varieties(varieties: DataFrame, *, crop: str | None = None, segment: str | None = None,
                     lifecycle_stage: str | None = None) -> DataFrame:
    """Variety-level report filters; unset filters add nothing."""
    if crop:
        varieties = varieties.where(F.col("seed_crop") == F.lit(crop))
    if segment:
        varieties = varieties.where(F.col("seed_segment") == F.lit(segment))
    if lifecycle_stage:
        varieties = varieties.where(F.col("lifecycle_stage") == F.lit(lifecycle_stage))
    return varieties


def variety_sales_lines(lines: DataFrame, items: DataFrame, varieties: DataFrame) -> DataFrame:
    """One row per (line, variety) for every variety linking the line's item."""
    v = seed_varieties(varieties, items).select(
        F.col("name").alias("variety"), "linked_item", "seed_crop", "seed_segment")
    joined = lines.join(v, lines["item_code"] == v["linked_item"])
    return joined.select(
        "invoice", "idx", "variety", "posting_date", "company", "customer", "territory",
        "item_code", "seed_crop", "seed_segment", "qty", "amount")


def attach_varieties(item_rows: DataFrame, items: DataFrame, varieties: DataFrame,
                     columns: list[str] | None = None) -> DataFrame:
    """Fan item-level aggregates out to every variety linking the item.

    ``columns`` are extra variety columns to carry; the variety name comes
    out as ``variety``.
    """
    columns = columns or []
    v = seed_varieties(varieties, items).select(
        F.col("name").alias("variety"), F.col("linked_item").alias("item_code"), *columns)
    return item_rows.join(v, "item_code")


def _price(amount: Column, qty: Column) -> Column:
    return F.when(qty > 0, amount.cast("double") / qty.cast("double")).otherwise(F.lit(0.0))


def variety_performance(lines: DataFrame, items: DataFrame, varieties: DataFrame, *,
                        by_territory: bool = False, crop: str | None = None,
                        segment: str | None = None, lifecycle_stage: str | None = None,
                        ordered: bool = True) -> DataFrame:
    """Quantity, amount and average price per variety (and territory).

    ``lines`` are posted, de-duplicated lines already cut to the report's
    company and year. Sorted by amount descending, then variety.
    """
    keys = ["item_code"] + (["territory"] if by_territory else [])
    per_item = lines.groupBy(*keys).agg(
        F.sum("qty").cast(DEC38).alias("qty_sold"), F.sum("amount").cast(DEC38).alias("total_amount"))
    v = filter_varieties(varieties, crop=crop, segment=segment, lifecycle_stage=lifecycle_stage)
    out = attach_varieties(per_item, items, v, ["seed_segment", "seed_subsegment", "lifecycle_stage"])
    cols = ([F.col("territory")] if by_territory else []) + [
        blank_as_null("seed_segment").alias("segment"),
        blank_as_null("seed_subsegment").alias("subsegment"),
        F.col("variety"), F.col("lifecycle_stage"), F.col("qty_sold"), F.col("total_amount"),
        _price(F.col("total_amount"), F.col("qty_sold")).alias("avg_price"),
    ]
    out = out.select(*cols)
    if ordered:
        order = [F.col("total_amount").desc(), F.col("variety").asc()]
        if by_territory:
            order.insert(0, F.col("territory").asc_nulls_first())
        out = out.orderBy(*order)
    return out


def performance_total(report: DataFrame) -> DataFrame:
    """Grand total of a performance report; the price is recomputed from the totals."""
    totals = report.agg(
        F.coalesce(F.sum("qty_sold"), F.lit(0)).cast(DEC38).alias("qty_sold"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(DEC38).alias("total_amount"))
    return totals.select("qty_sold", "total_amount",
                         _price(F.col("total_amount"), F.col("qty_sold")).alias("avg_price"))


def top_varieties(report: DataFrame, k: int = 10) -> DataFrame:
    """The k largest rows by amount (ties by variety), as rank, label and value."""
    top = report.orderBy(F.col("total_amount").desc(), F.col("variety").asc()).limit(k)
    # A top-k holds at most k rows, so numbering it in one window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_amount").desc(), F.col("variety").asc())))
    return ranked.select(F.col("rank").cast("int"), "variety", "total_amount")


def territory_crop_sales_rollup(lines: DataFrame, items: DataFrame, varieties: DataFrame,
                                fiscal_years: DataFrame) -> DataFrame:
    """Sales by (year, territory, crop) with territory and year subtotals."""
    tagged = tag_fiscal_year(lines, fiscal_years)
    per_item = tagged.groupBy("fiscal_year", "territory", "item_code").agg(
        F.sum("qty").alias("qty"), F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))
    fanned = attach_varieties(per_item, items, varieties, ["seed_crop"])
    rolled = fanned.rollup("fiscal_year", "territory", "seed_crop").agg(
        F.sum("qty").cast(DEC38).alias("qty"), F.sum("amount").cast(DEC38).alias("amount"),
        F.sum("lines").cast("bigint").alias("lines"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, F.lit("crop")).when(F.col("gid") == 1, F.lit("territory"))
             .when(F.col("gid") == 3, F.lit("year")))
    return rolled.where(F.col("gid") != 7).select(
        level.alias("level"), "fiscal_year", "territory", "seed_crop", "qty", "amount", "lines")


def customer_item_year_sales(lines: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Posted quantity and amount per customer, item and fiscal year."""
    tagged = tag_fiscal_year(lines, fiscal_years)
    return tagged.groupBy("customer", "item_code", "fiscal_year").agg(
        F.sum("qty").cast(DEC38).alias("qty"), F.sum("amount").cast(DEC38).alias("amount"))


def monthly_variety_sales(lines: DataFrame, items: DataFrame, varieties: DataFrame) -> DataFrame:
    """Quantity, amount and distinct customers per variety, territory and month."""
    monthly = lines.withColumn("month", F.trunc("posting_date", "month"))
    per_item = monthly.groupBy("item_code", "territory", "month").agg(
        F.sum("qty").cast(DEC38).alias("qty"), F.sum("amount").cast(DEC38).alias("amount"),
        F.count_distinct("customer").alias("customers"))
    out = attach_varieties(per_item, items, varieties)
    return out.select("variety", "territory", "month", "qty", "amount", "customers")


def variety_yoy_growth(lines: DataFrame, items: DataFrame, varieties: DataFrame,
                       fiscal_years: DataFrame) -> DataFrame:
    """Amount per variety and year against the previous fiscal year."""
    tagged = tag_fiscal_year(lines, fiscal_years)
    per_item = tagged.groupBy("item_code", "fiscal_year").agg(F.sum("amount").cast(DEC38).alias("amount"))
    prev = previous_fiscal_year(fiscal_years)
    cur = per_item.join(F.broadcast(prev), "fiscal_year", "left")
    before = per_item.select("item_code", F.col("fiscal_year").alias("previous_year"),
                             F.col("amount").alias("prev_amount"))
    both = cur.join(before, ["item_code", "previous_year"], "left")
    previous_amount = (F.when(F.col("previous_year").isNull(), F.lit(None))
                       .otherwise(F.coalesce("prev_amount", F.lit(0))).cast(DEC38))
    both = both.withColumn("previous_amount", previous_amount)
    growth = F.when(F.col("previous_amount") > 0,
                    (F.col("amount").cast("double") - F.col("previous_amount").cast("double"))
                    / F.col("previous_amount").cast("double") * 100.0)
    out = attach_varieties(both, items, varieties, ["lifecycle_stage"])
    return out.select("variety", "fiscal_year", "lifecycle_stage", "amount", "previous_year",
                      "previous_amount", growth.alias("growth_percent"))


def approx_variety_reach(lines: DataFrame, items: DataFrame, varieties: DataFrame,
                         fiscal_years: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct customers per (year, territory, variety), estimated with an HLL sketch.

    The DataSketches HLL sketch keeps the exact list of hashed customers
    while a group is small and switches to 2^``lg_config_k`` registers when
    it grows (about 0.8% standard error at 14), so small groups are counted
    essentially exactly and large ones stay well inside a 5% relative error.
    Sketches merge, so they are built per item with map-side partial
    aggregation and never hold a group's rows; only then are they fanned out
    to varieties.
    """
    tagged = tag_fiscal_year(lines, fiscal_years)
    per_item = tagged.groupBy("fiscal_year", "territory", "item_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer", lg_config_k)).alias("customers"))
    out = attach_varieties(per_item, items, varieties)
    return out.select("fiscal_year", "territory", "variety",
                      F.greatest(F.col("customers"), F.lit(1)).cast("bigint").alias("customers"))


def approx_price_quantiles(lines: DataFrame, items: DataFrame, varieties: DataFrame,
                           fiscal_years: DataFrame, accuracy: int = 1000) -> DataFrame:
    """10th, 50th and 90th percentile of unit price per (year, variety).

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error at most lines / accuracy, here 0.1% - ten times inside a 1% rank
    tolerance - with a summary ten times smaller than the default) and
    always returns an observed value. Summaries merge, so the hot item is
    summarised per task and combined.
    """
    priced = lines.where((F.col("qty") > 0) & (F.col("amount") >= 0)).withColumn(
        "price", F.col("amount").cast("double") / F.col("qty").cast("double"))
    tagged = tag_fiscal_year(priced, fiscal_years)
    per_item = tagged.groupBy("fiscal_year", "item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy).alias("q"))
    out = attach_varieties(per_item, items, varieties)
    return out.select("fiscal_year", "variety", F.col("lines").cast("bigint"),
                      F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def expired_batch_sales(lines: DataFrame, batches: DataFrame, policy: str = "Warning") -> DataFrame:
    """Posted lines selling a batch whose retest date had passed on the sale date."""
    b = batches.where(F.col("next_retest_date").isNotNull()).select(
        F.col("name").alias("batch_no"), "next_retest_date")
    flagged = lines.where(F.col("batch_no").isNotNull()).join(b, "batch_no").where(
        F.col("next_retest_date") < F.col("posting_date"))
    return flagged.select(
        "invoice", "idx", "batch_no", "posting_date", "next_retest_date",
        F.datediff("posting_date", "next_retest_date").cast("int").alias("days_overdue"),
        F.lit(policy).alias("severity"))


def cooperative_members(customers: DataFrame) -> DataFrame:
    """(customer, member_code) for every member of a cooperative customer."""
    return customers.where(flag("is_cooperative")).select(
        F.col("name").alias("customer"), F.explode("members").alias("m")).select(
        "customer", F.col("m.member_code").alias("member_code"))


def cooperative_member_check(invoice_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per invoice: is the cooperative member required, valid, or to be cleared?"""
    headers = invoice_lines.select("invoice", "customer", blank_as_null("cooperative_member").alias("cooperative_member"))
    invoices = headers.distinct().groupBy("invoice").agg(
        F.min("customer").alias("customer"), F.min("cooperative_member").alias("cooperative_member"))
    coop = customers.select(F.col("name").alias("customer"), flag("is_cooperative").alias("is_coop"))
    members = cooperative_members(customers).withColumn("is_member", F.lit(True))
    j = (invoices.join(coop, "customer", "left")
         .join(members, (invoices["customer"] == members["customer"])
               & (invoices["cooperative_member"] == members["member_code"]), "left")
         .select(invoices["invoice"], invoices["customer"], invoices["cooperative_member"],
                 F.coalesce("is_coop", F.lit(False)).alias("is_cooperative"),
                 F.coalesce("is_member", F.lit(False)).alias("is_member")))
    finding = (F.when(F.col("is_cooperative") & F.col("cooperative_member").isNull(), F.lit("missing_member"))
               .when(F.col("is_cooperative") & ~F.col("is_member"), F.lit("foreign_member"))
               .when(F.col("is_cooperative"), F.lit("ok"))
               .when(F.col("cooperative_member").isNotNull(), F.lit("cleared"))
               .otherwise(F.lit("ok")))
    j = j.withColumn("finding", finding)
    return j.select("invoice", "customer", "is_cooperative", "cooperative_member", "finding",
                    F.when(F.col("finding") == "ok", F.col("cooperative_member")).alias("resolved_member"))


def cooperative_member_sales(lines: DataFrame, customers: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Posted sales per cooperative, resolved member and fiscal year."""
    coops = customers.where(flag("is_cooperative")).select(F.col("name").alias("customer"))
    members = cooperative_members(customers).withColumn("is_member", F.lit(True))
    coop_lines = lines.join(coops, "customer", "left_semi")
    j = coop_lines.join(members, (coop_lines["customer"] == members["customer"])
                        & (coop_lines["cooperative_member"] == members["member_code"]), "left")
    j = j.select(coop_lines["*"], F.when(F.col("is_member"), coop_lines["cooperative_member"]).alias("member"))
    tagged = tag_fiscal_year(j, fiscal_years)
    return tagged.groupBy("customer", "member", "fiscal_year").agg(
        F.count_distinct("invoice").alias("invoices"),
        F.sum("qty").cast(DEC38).alias("qty"), F.sum("amount").cast(DEC38).alias("amount"))


def customer_variety_year_qty(lines: DataFrame, items: DataFrame, varieties: DataFrame,
                              fiscal_years: DataFrame) -> DataFrame:
    """Posted quantity per (customer, variety, fiscal year), item-level first."""
    tagged = tag_fiscal_year(lines, fiscal_years)
    per_item = tagged.groupBy("customer", "item_code", "fiscal_year").agg(
        F.sum("qty").cast(DEC38).alias("qty"))
    return attach_varieties(per_item, items, varieties).select("customer", "variety", "fiscal_year", "qty")



def variety_customer_retention(lines: DataFrame, items: DataFrame, varieties: DataFrame,
                               fiscal_years: DataFrame) -> DataFrame:
    """Per variety and fiscal year: buying customers, how many also bought it the year before, and new ones.

    Buyers are made distinct per (item, year, customer) with a hash aggregate,
    matched against the previous year's buyers with one equi-join, counted
    per item and only then fanned out to varieties.
    """
    tagged = tag_fiscal_year(lines, fiscal_years)
    buyers = tagged.select("item_code", "fiscal_year", "customer").distinct()
    prev = previous_fiscal_year(fiscal_years)
    cur = buyers.join(F.broadcast(prev), "fiscal_year", "left")
    before = buyers.select("item_code", F.col("fiscal_year").alias("previous_year"), "customer",
                           F.lit(True).alias("_before"))
    j = cur.join(before, ["item_code", "previous_year", "customer"], "left")
    per_item = j.groupBy("item_code", "fiscal_year", "previous_year").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_before").alias("retained"))
    out = attach_varieties(per_item, items, varieties)
    return out.select("variety", "fiscal_year", "previous_year", F.col("customers").cast("bigint"),
                      F.col("retained").cast("bigint"),
                      (F.col("customers") - F.col("retained")).cast("bigint").alias("new_customers"))
