"""Forecast and target planning.

Each document-at-a-time rule (refresh a forecast's last-year values, fill a
plan's actuals, consolidate forecasts into a plan) becomes one set-level
plan: sales are aggregated once, at the grain the rule needs, and joined to
all document lines with an equi-join. The number of Spark jobs does not grow
with the number of documents or lines.

Outcomes keep the ERP's distinction between a line that is *skipped* (keeps
its stored values) and a line with *no sales* (becomes 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import blank_as_null, fiscal_month_window, is_blank, not_blank
from furrow.operators.documents import array_sum, unnest_lines
from furrow.operators.fiscal import fiscal_days, previous_fiscal_year, tag_fiscal_year
from furrow.schemas import PLAN_STATUSES

DEC38 = "decimal(38,4)"
DEC38_8 = "decimal(38,8)"

FORECAST_LINE_FIELDS = ["idx", "seed_variety", "last_year_qty", "last_year_amount", "suggested_qty",
                        "suggested_price", "expected_amount", "confidence_level"]
TARGET_LINE_FIELDS = ["idx", "seed_variety", "seed_crop", "month", "target_qty", "target_amount",
                      "actual_qty", "actual_amount"]


def forecast_lines(forecasts: DataFrame, header_cols: list[str] | None = None) -> DataFrame:
    """One row per forecast line keyed by (parent, idx), with chosen header columns."""
    return unnest_lines(forecasts, "forecast_items", header_cols)


def target_lines(plans: DataFrame, header_cols: list[str] | None = None) -> DataFrame:
    """One row per target line keyed by (parent, idx), with chosen header columns."""
    return unnest_lines(plans, "target_items", header_cols)


def forecast_amount(qty: Column, price: Column) -> Column:
    """Expected amount of a forecast line: quantity x price, NULL as 0."""
    return F.coalesce(qty, F.lit(0)) * F.coalesce(price, F.lit(0))


def forecast_totals(forecasts: DataFrame) -> DataFrame:
    """Lines, total quantity and recomputed expected amount per forecast (no shuffle)."""
    items = F.coalesce(F.col("forecast_items"), F.array())
    amounts = F.transform(items, lambda x: F.struct(
        forecast_amount(x["suggested_qty"], x["suggested_price"]).alias("amt")))
    return forecasts.select(
        F.col("name").alias("forecast"), F.size(items).cast("int").alias("lines"),
        array_sum(items, "suggested_qty", DEC38).alias("total_suggested_qty"),
        array_sum(amounts, "amt", DEC38_8).alias("total_expected_amount"))


def _with_previous_year(docs: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    prev = previous_fiscal_year(fiscal_years).withColumn("_known", F.lit(True))
    return docs.join(F.broadcast(prev), "fiscal_year", "left")


def _variety_items(varieties: DataFrame) -> DataFrame:
    return varieties.select(F.col("name").alias("seed_variety"), F.lit(True).alias("_variety_known"),
                            blank_as_null("linked_item").alias("linked_item"))


def last_year_actuals(forecasts: DataFrame, varieties: DataFrame, sales_lines: DataFrame,
                      fiscal_years: DataFrame) -> DataFrame:
    """Per forecast line: the customer's quantity and amount of the linked item last fiscal year.

    outcome 'error' (unknown year or blank customer), 'kept' (no variety,
    no linked item or no previous year; stored values stay) or 'computed'
    (sums, 0 without sales).
    """
    lines = forecast_lines(forecasts, ["fiscal_year", "customer"]).withColumnRenamed("parent", "forecast")
    lines = _with_previous_year(lines, fiscal_years).join(_variety_items(varieties), "seed_variety", "left")
    outcome = (F.when(is_blank("fiscal_year") | F.col("_known").isNull() | is_blank("customer"), F.lit("error"))
               .when(F.col("_variety_known").isNull() | F.col("linked_item").isNull()
                     | F.col("previous_year").isNull(), F.lit("kept"))
               .otherwise(F.lit("computed")))
    lines = lines.withColumn("outcome", outcome)
    sums = (tag_fiscal_year(sales_lines, fiscal_years)
            .groupBy("customer", "item_code", "fiscal_year")
            .agg(F.sum("qty").alias("s_qty"), F.sum("amount").alias("s_amount"))
            .withColumnRenamed("item_code", "linked_item").withColumnRenamed("fiscal_year", "previous_year"))
    j = lines.join(sums, ["customer", "linked_item", "previous_year"], "left")
    computed = F.col("outcome") == "computed"
    return j.select(
        "forecast", "idx", "seed_variety", "outcome",
        F.when(computed, F.coalesce("s_qty", F.lit(0))).otherwise(F.col("last_year_qty")).cast(DEC38)
        .alias("last_year_qty"),
        F.when(computed, F.coalesce("s_amount", F.lit(0))).otherwise(F.col("last_year_amount")).cast(DEC38)
        .alias("last_year_amount"))


def refreshed_forecasts(forecasts: DataFrame, refreshed_lines: DataFrame) -> DataFrame:
    """Forecast documents with refreshed last-year values and recomputed totals.

    Forecasts with an 'error' outcome are returned unchanged.
    """
    errors = refreshed_lines.where(F.col("outcome") == "error").select(F.col("forecast").alias("name")).distinct()
    upd = refreshed_lines.where(F.col("outcome") != "error").select(
        F.col("forecast").alias("name"), "idx",
        F.struct(F.col("last_year_qty").cast("decimal(18,4)").alias("q"),
                 F.col("last_year_amount").cast("decimal(18,4)").alias("a")).alias("ly"))
    ok = forecasts.join(errors, "name", "left_anti")
    flat = unnest_lines(ok, "forecast_items", parent="name")
    flat = flat.join(upd, ["name", "idx"], "left").select(
        "name", "idx", "seed_variety",
        F.coalesce("ly.q", "last_year_qty").alias("last_year_qty"),
        F.coalesce("ly.a", "last_year_amount").alias("last_year_amount"),
        "suggested_qty", "suggested_price",
        forecast_amount(F.col("suggested_qty"), F.col("suggested_price")).cast("decimal(18,4)")
        .alias("expected_amount"), "confidence_level")
    nested = flat.groupBy("name").agg(F.array_sort(F.collect_list(F.struct(*FORECAST_LINE_FIELDS))).alias("_items"))
    rebuilt = ok.join(nested, "name", "left").withColumn(
        "forecast_items", F.coalesce("_items", F.col("forecast_items"))).drop("_items")
    totals = forecast_totals(rebuilt).select(F.col("forecast").alias("name"), "total_suggested_qty",
                                             "total_expected_amount")
    rebuilt = rebuilt.drop("total_suggested_qty", "total_expected_amount").join(totals, "name")
    rebuilt = rebuilt.withColumn("total_suggested_qty", F.col("total_suggested_qty").cast("decimal(18,4)")) \
                     .withColumn("total_expected_amount", F.col("total_expected_amount").cast("decimal(18,4)"))
    unchanged = forecasts.join(errors, "name", "left_semi")
    return rebuilt.select(*forecasts.columns).unionByName(unchanged)


def _plan_lines(plans: DataFrame, varieties: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    lines = target_lines(plans, ["fiscal_year", "target_for", "target_entity"]).withColumnRenamed("parent", "plan")
    fy = fiscal_years.select(F.col("name").alias("fiscal_year"), "year_start_date", "year_end_date",
                             F.lit(True).alias("_known"))
    lines = lines.join(F.broadcast(fy), "fiscal_year", "left").join(_variety_items(varieties), "seed_variety", "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("error"))
               .when(F.col("_variety_known").isNull() | F.col("linked_item").isNull(), F.lit("kept"))
               .otherwise(F.lit("computed")))
    return lines.withColumn("outcome", outcome)


def _finish_actuals(j: DataFrame) -> DataFrame:
    computed = F.col("outcome") == "computed"
    return j.select(
        "plan", "idx", "seed_variety", "outcome",
        F.when(computed, F.coalesce("s_qty", F.lit(0))).otherwise(F.col("actual_qty")).cast(DEC38).alias("actual_qty"),
        F.when(computed, F.coalesce("s_amount", F.lit(0))).otherwise(F.col("actual_amount")).cast(DEC38)
        .alias("actual_amount"))


def target_actuals(plans: DataFrame, varieties: DataFrame, sales_lines: DataFrame,
                   fiscal_years: DataFrame) -> DataFrame:
    """Per target line: all posted sales of its variety's item in the plan's year.

    Entity and month are ignored, as the ERP computes it: a variety on twelve
    monthly lines gets the annual sum on each.
    """
    lines = _plan_lines(plans, varieties, fiscal_years)
    # Summed first: the join below only keeps the items of some line.
    sums = (tag_fiscal_year(sales_lines, fiscal_years)
            .groupBy("item_code", "fiscal_year").agg(F.sum("qty").alias("s_qty"), F.sum("amount").alias("s_amount"))
            .withColumnRenamed("item_code", "linked_item"))
    return _finish_actuals(lines.join(sums, ["linked_item", "fiscal_year"], "left"))


def scoped_target_actuals(plans: DataFrame, varieties: DataFrame, sales_lines: DataFrame,
                          fiscal_years: DataFrame) -> DataFrame:
    """Target actuals limited to the plan's customer or territory and the line's month.

    Sales are read once and aggregated once per (scope, entity, item, period) -
    scope being all / customer / territory and period a fiscal year or a
    calendar month - then joined to every line on the same key.
    """
    lines = _plan_lines(plans, varieties, fiscal_years)
    from_date, _, whole = fiscal_month_window(F.col("month"), F.col("year_start_date"), F.col("year_end_date"))
    scope = (F.when(F.col("target_for") == "Customer", F.lit("customer"))
             .when(F.col("target_for") == "Territory", F.lit("territory")).otherwise(F.lit("all")))
    lines = lines.withColumn("scope", scope).withColumn(
        "entity", F.when(F.col("scope") == "all", F.lit("")).otherwise(F.col("target_entity"))).withColumn(
        "period", F.when(whole, F.concat(F.lit("Y:"), F.col("fiscal_year")))
        .otherwise(F.concat(F.lit("M:"), F.date_format(from_date, "yyyy-MM"))))
    # Each sale feeds its calendar month and every fiscal year containing it, in up to three scopes: those some plan asks for.
    years = fiscal_days(fiscal_years).groupBy(F.col("day").alias("posting_date")).agg(
        F.collect_list(F.concat(F.lit("Y:"), F.col("fiscal_year"))).alias("years"))
    month = F.array(F.concat(F.lit("M:"), F.date_format("posting_date", "yyyy-MM")))
    s = sales_lines.join(F.broadcast(years), "posting_date", "left").select(
        "item_code", "qty", "amount", F.concat(F.coalesce("years", F.array().cast("array<string>")), month).alias("periods"),
        F.inline(F.array(*[F.struct(F.lit(scope).alias("scope"), entity.alias("entity")) for scope, entity in (
            ("all", F.lit("")), ("customer", F.col("customer")), ("territory", F.col("territory")))])))
    wanted = lines.where(F.col("outcome") == "computed")
    s = s.join(F.broadcast(wanted.select("scope", "entity").distinct()), ["scope", "entity"], "left_semi").withColumn("period", F.explode("periods"))
    s = s.join(F.broadcast(wanted.select("scope", "period").distinct()), ["scope", "period"], "left_semi")
    sums = s.groupBy("scope", "entity", "item_code", "period").agg(F.sum("qty").alias("s_qty"), F.sum("amount").alias("s_amount"))
    return _finish_actuals(lines.join(sums.withColumnRenamed("item_code", "linked_item").hint("merge"),
                                      ["scope", "entity", "linked_item", "period"], "left"))


def target_achievement(plans: DataFrame, line_actuals: DataFrame) -> DataFrame:
    """Plan totals, achievement percent and its colour band from line actuals."""
    targets = target_lines(plans).select(F.col("parent").alias("plan"), "idx", "target_qty", "target_amount")
    lines = targets.join(line_actuals.select("plan", "idx", "actual_qty", "actual_amount"), ["plan", "idx"], "left")
    per_plan = lines.groupBy("plan").agg(
        F.sum(F.coalesce("target_qty", F.lit(0))).alias("tq"), F.sum(F.coalesce("target_amount", F.lit(0))).alias("ta"),
        F.sum(F.coalesce("actual_qty", F.lit(0))).alias("aq"), F.sum(F.coalesce("actual_amount", F.lit(0))).alias("aa"))
    j = plans.select(F.col("name").alias("plan")).join(per_plan, "plan", "left")
    z = F.lit(0).cast(DEC38)
    j = j.select("plan", *[F.coalesce(F.col(c).cast(DEC38), z).alias(n) for c, n in
                           [("tq", "total_target_qty"), ("ta", "total_target_amount"),
                            ("aq", "total_actual_qty"), ("aa", "total_actual_amount")]])
    pct = F.when(F.col("total_target_amount") != 0,
                 F.col("total_actual_amount").cast("double") / F.col("total_target_amount").cast("double") * 100.0
                 ).otherwise(F.lit(0.0))
    j = j.withColumn("achievement_percent", pct)
    band = F.when(F.col("total_target_amount") > 0, achievement_band(F.col("achievement_percent")))
    j = j.withColumn("band", band)
    return j.withColumn("label", F.when(F.col("band").isNotNull(),
                                        F.format_string("%.1f%%", F.col("achievement_percent"))))


def achievement_band(pct: Column) -> Column:
    """Green at 100% or more, blue at 75, orange at 50, else red (unrounded percent)."""
    return (F.when(pct >= 100, F.lit("green")).when(pct >= 75, F.lit("blue"))
            .when(pct >= 50, F.lit("orange")).otherwise(F.lit("red")))


def eligible_forecasts(plans: DataFrame, forecasts: DataFrame) -> DataFrame:
    """(plan, forecast) pairs: draft plan, posted forecast, same non-blank fiscal year."""
    p = plans.where((F.col("docstatus") == 0) & not_blank("fiscal_year")).select(
        F.col("name").alias("plan"), "fiscal_year")
    f = forecasts.where((F.col("docstatus") == 1) & not_blank("fiscal_year")).select(
        F.col("name").alias("forecast"), "fiscal_year", "customer", "sales_person")
    return p.join(f, "fiscal_year").select("plan", "forecast", "fiscal_year", "customer", "sales_person")


def customer_plan_selection(plans: DataFrame, forecasts: DataFrame) -> DataFrame:
    """(plan, forecast, seq): draft Customer plans take that customer's posted forecasts of the year."""
    p = plans.where((F.col("docstatus") == 0) & (F.col("target_for") == "Customer")).select(
        F.col("name").alias("plan"), "fiscal_year", F.col("target_entity").alias("customer"))
    f = forecasts.where(F.col("docstatus") == 1).select(F.col("name").alias("forecast"), "fiscal_year", "customer")
    return p.join(f, ["fiscal_year", "customer"]).select("plan", "forecast", F.col("forecast").alias("seq"))


def consolidate_forecasts(plans: DataFrame, forecasts: DataFrame, selection: DataFrame) -> DataFrame:
    """Roll selected forecast lines into their plans.

    Per (plan, variety) the selected quantities and amounts are added to the
    plan's lowest-idx line of that variety (NULL-safe: a blank variety
    matches a blank one); new varieties are appended in first-seen order
    (selection ``seq``, then line idx) after the plan's highest idx. Returns
    every line of each plan that has at least one selected forecast.
    """
    fl = forecast_lines(forecasts).select(F.col("parent").alias("forecast"), F.col("idx").alias("f_idx"),
                                          "seed_variety", "suggested_qty", "suggested_price")
    sel = selection.join(fl, "forecast")
    adds = sel.groupBy("plan", "seed_variety").agg(
        F.sum(F.coalesce("suggested_qty", F.lit(0))).alias("add_qty"),
        F.sum(forecast_amount(F.col("suggested_qty"), F.col("suggested_price"))).alias("add_amount"),
        F.min(F.struct("seq", "f_idx")).alias("first_seen"))
    chosen = selection.select("plan").distinct()
    tl = target_lines(plans).withColumnRenamed("parent", "plan").join(chosen, "plan", "left_semi")
    w = Window.partitionBy("plan", "seed_variety").orderBy("idx")
    tl = tl.withColumn("_first", F.row_number().over(w) == 1)
    first_lines = tl.where("_first").select("plan", F.col("seed_variety").alias("_v"), F.col("idx").alias("_fidx"))
    matched = adds.join(first_lines, (adds["plan"] == first_lines["plan"])
                        & adds["seed_variety"].eqNullSafe(first_lines["_v"]), "left").select(
        adds["*"], "_fidx")
    to_lines = matched.where(F.col("_fidx").isNotNull()).select(
        "plan", F.col("_fidx").alias("idx"), "add_qty", "add_amount")
    updated = tl.join(to_lines, ["plan", "idx"], "left").select(
        "plan", "idx", "seed_variety", "month",
        F.when(F.col("add_qty").isNotNull(), F.coalesce("target_qty", F.lit(0)) + F.col("add_qty"))
        .otherwise(F.col("target_qty")).cast(DEC38).alias("target_qty"),
        F.when(F.col("add_amount").isNotNull(), F.coalesce("target_amount", F.lit(0)) + F.col("add_amount"))
        .otherwise(F.col("target_amount")).cast(DEC38_8).alias("target_amount"))
    max_idx = plans.select(F.col("name").alias("plan"),
                           F.coalesce(F.array_max(F.transform("target_items", lambda x: x["idx"])), F.lit(0))
                           .alias("_max"))
    new = matched.where(F.col("_fidx").isNull()).join(max_idx, "plan")
    wn = Window.partitionBy("plan").orderBy("first_seen")
    appended = new.select(
        "plan", (F.col("_max") + F.row_number().over(wn)).cast("int").alias("idx"), "seed_variety",
        F.lit(None).cast("string").alias("month"), F.col("add_qty").cast(DEC38).alias("target_qty"),
        F.col("add_amount").cast(DEC38_8).alias("target_amount"))
    return updated.unionByName(appended)


def consolidated_plans(plans: DataFrame, consolidated_lines: DataFrame) -> DataFrame:
    """Plan documents rebuilt from consolidated lines, with all their totals recomputed; other plans are unchanged."""
    old = target_lines(plans).select(F.col("parent").alias("plan"), "idx", "seed_crop", "actual_qty", "actual_amount")
    lines = consolidated_lines.join(old, ["plan", "idx"], "left").select(
        "plan", "idx", "seed_variety", "seed_crop", "month",
        F.col("target_qty").cast("decimal(18,4)").alias("target_qty"),
        F.col("target_amount").cast("decimal(18,4)").alias("target_amount"), "actual_qty", "actual_amount")
    nested = lines.groupBy("plan").agg(F.array_sort(F.collect_list(F.struct(*TARGET_LINE_FIELDS))).alias("_items"))
    j = plans.join(nested, plans["name"] == nested["plan"], "left")
    rebuilt = F.col("_items").isNotNull()
    out = j.withColumn("target_items", F.coalesce("_items", "target_items"))
    for kind in ("target_qty", "target_amount", "actual_qty", "actual_amount"):
        out = out.withColumn(f"total_{kind}", F.when(rebuilt, array_sum("target_items", kind, "decimal(18,4)"))
                             .otherwise(F.col(f"total_{kind}")))
    target, actual = F.col("total_target_amount").cast("double"), F.col("total_actual_amount").cast("double")
    out = out.withColumn("achievement_percent", F.when(~rebuilt, F.col("achievement_percent"))
                         .when(target != 0, actual / target * 100.0).otherwise(0.0))
    return out.select(*plans.columns)


def submit_plans(plans: DataFrame) -> DataFrame:
    """Post draft plans that have lines; status becomes 'Draft', the only value ever written."""
    selected = (F.col("docstatus") == 0) & (F.size(F.coalesce("target_items", F.array())) > 0)
    status = F.when(selected, F.lit("Draft")).otherwise(F.col("status"))
    return plans.select(
        F.col("name").alias("plan"), F.when(selected, F.lit(1)).otherwise(F.col("docstatus")).cast("int").alias("docstatus"),
        status.alias("status"),
        F.coalesce(status.isin(*PLAN_STATUSES), F.lit(False)).alias("status_valid"))


def fiscal_month_windows(plans: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Distinct (fiscal year, month) of target lines with the dates the month covers."""
    lines = target_lines(plans, ["fiscal_year"]).select("fiscal_year", "month").distinct()
    fy = fiscal_years.select(F.col("name").alias("fiscal_year"), "year_start_date", "year_end_date")
    j = lines.join(F.broadcast(fy), "fiscal_year")
    from_date, to_date, whole = fiscal_month_window(F.col("month"), F.col("year_start_date"), F.col("year_end_date"))
    return j.select("fiscal_year", "month", from_date.alias("from_date"), to_date.alias("to_date"),
                    whole.alias("whole_year"))


def forecast_accuracy(forecasts: DataFrame, varieties: DataFrame, sales_lines: DataFrame,
                      fiscal_years: DataFrame) -> DataFrame:
    """Posted forecast lines against the customer's actual sales in the forecast year."""
    known = fiscal_years.select(F.col("name").alias("fiscal_year"))
    docs = forecasts.where((F.col("docstatus") == 1) & not_blank("customer")).join(
        F.broadcast(known), "fiscal_year", "left_semi")
    lines = forecast_lines(docs, ["fiscal_year", "customer"]).withColumnRenamed("parent", "forecast")
    lines = lines.join(_variety_items(varieties), "seed_variety", "left")
    has_item = F.col("linked_item").isNotNull()
    sums = (tag_fiscal_year(sales_lines, fiscal_years)
            .groupBy("customer", "item_code", "fiscal_year").agg(F.sum("qty").alias("s_qty"))
            .withColumnRenamed("item_code", "linked_item"))
    j = lines.join(sums, ["customer", "linked_item", "fiscal_year"], "left")
    actual = F.when(has_item, F.coalesce("s_qty", F.lit(0))).cast(DEC38)
    return j.select("forecast", "idx", "customer", "seed_variety", "fiscal_year", "suggested_qty",
                    actual.alias("actual_qty"),
                    (actual - F.coalesce("suggested_qty", F.lit(0))).cast(DEC38).alias("error"))
