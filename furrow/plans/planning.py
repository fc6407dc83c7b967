"""Planning jobs: forecast totals and actuals, target actuals, consolidation, submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators import planning, sales, seasons
from furrow.operators.documents import nest_lines
from furrow.session import new_work_dir
from furrow.sources.snapshots import write_snapshot
from furrow.sources.tables import Tables

# Line columns the planning rules read.
_LINES = ["customer", "territory", "item_code", "posting_date", "qty", "amount"]


def forecast_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed expected amounts and totals per forecast."""
    return planning.forecast_totals(Tables(spark, tables_dir).sales_forecast)


def last_year_actuals(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Refresh every forecast line with last year's sales; write the refreshed forecasts as a snapshot."""
    t = Tables(spark, tables_dir)
    sold = sales.posted_sales_lines(t.invoice_line, columns=_LINES)
    lines = planning.last_year_actuals(t.sales_forecast, t.seed_variety, sold, t.fiscal_year).checkpoint()
    write_snapshot(planning.refreshed_forecasts(t.sales_forecast, lines),
                   snapshot_dir or new_work_dir(spark, "sales_forecast"))
    return lines


def target_actuals(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Fill each target line with the variety's posted sales in the plan's year; write plans back."""
    t = Tables(spark, tables_dir)
    sold = sales.posted_sales_lines(t.invoice_line, columns=_LINES)
    lines = planning.target_actuals(t.target_plan, t.seed_variety, sold, t.fiscal_year).checkpoint()
    write_snapshot(_plans_with_actuals(t.target_plan, lines), snapshot_dir or new_work_dir(spark, "target_plan"))
    return lines


def _plans_with_actuals(plans: DataFrame, lines: DataFrame) -> DataFrame:
    flat = planning.target_lines(plans).withColumnRenamed("parent", "plan")
    upd = flat.join(lines.select("plan", "idx", F.col("actual_qty").alias("aq"), F.col("actual_amount").alias("aa")),
                    ["plan", "idx"], "left").select(
        "plan", "idx", "seed_variety", "seed_crop", "month", "target_qty", "target_amount",
        F.col("aq").cast("decimal(18,4)").alias("actual_qty"), F.col("aa").cast("decimal(18,4)").alias("actual_amount"))
    nested = nest_lines(upd, planning.TARGET_LINE_FIELDS, parent="plan", lines_col="_items")
    out = plans.join(nested, plans["name"] == nested["plan"], "left").withColumn(
        "target_items", F.coalesce("_items", "target_items"))
    totals = planning.target_achievement(plans, lines).select(
        F.col("plan").alias("_p"), "total_target_qty", "total_target_amount", "total_actual_qty",
        "total_actual_amount", "achievement_percent")
    out = out.drop("total_target_qty", "total_target_amount", "total_actual_qty", "total_actual_amount",
                   "achievement_percent").join(totals, F.col("name") == F.col("_p"))
    for c in ["total_target_qty", "total_target_amount", "total_actual_qty", "total_actual_amount"]:
        out = out.withColumn(c, F.col(c).cast("decimal(18,4)"))
    # A plan whose fiscal year is unknown fails before it is saved.
    failed = lines.where(F.col("outcome") == "error").select(F.col("plan").alias("name")).distinct()
    return out.select(*plans.columns).join(failed, "name", "left_anti").select(*plans.columns).unionByName(
        plans.join(failed, "name", "left_semi").select(*plans.columns))


def scoped_target_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target actuals limited to the plan's customer or territory and the line's month."""
    t = Tables(spark, tables_dir)
    return planning.scoped_target_actuals(t.target_plan, t.seed_variety, sales.posted_sales_lines(t.invoice_line, columns=_LINES),
                                          t.fiscal_year)


def target_achievement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan totals after computing actuals, with achievement percent and band."""
    t = Tables(spark, tables_dir)
    lines = planning.target_actuals(t.target_plan, t.seed_variety, sales.posted_sales_lines(t.invoice_line, columns=_LINES),
                                    t.fiscal_year)
    return planning.target_achievement(t.target_plan, lines)


def eligible_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft plans paired with posted forecasts of the same fiscal year."""
    t = Tables(spark, tables_dir)
    return planning.eligible_forecasts(t.target_plan, t.sales_forecast)


def consolidate_forecasts(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Roll each customer plan's posted forecasts into its lines; write the plans back."""
    t = Tables(spark, tables_dir)
    selection = planning.customer_plan_selection(t.target_plan, t.sales_forecast)
    lines = planning.consolidate_forecasts(t.target_plan, t.sales_forecast, selection).checkpoint()
    write_snapshot(planning.consolidated_plans(t.target_plan, lines), snapshot_dir or new_work_dir(spark, "target_plan"))
    return lines


def submit_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post draft plans with lines."""
    return planning.submit_plans(Tables(spark, tables_dir).target_plan)


def fiscal_month_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date range of each (fiscal year, month) used on target lines."""
    t = Tables(spark, tables_dir)
    return planning.fiscal_month_windows(t.target_plan, t.fiscal_year)


def spread_annual_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-year target lines spread over the months by past sales, to track achievement monthly."""
    t = Tables(spark, tables_dir)
    lines = sales.posted_sales_lines(t.invoice_line, columns=["item_code", "posting_date", "qty"])
    return seasons.spread_annual_targets(t.target_plan, t.fiscal_year, t.seed_variety, lines)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted forecast lines against actual sales in the forecast year."""
    t = Tables(spark, tables_dir)
    return planning.forecast_accuracy(t.sales_forecast, t.seed_variety, sales.posted_sales_lines(t.invoice_line, columns=_LINES),
                                      t.fiscal_year)


def flatten_forecast_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per forecast line."""
    return planning.forecast_lines(Tables(spark, tables_dir).sales_forecast, ["fiscal_year", "customer"])


def nest_plan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan documents rebuilt from flat lines in idx order."""
    flat = planning.target_lines(Tables(spark, tables_dir).target_plan)
    nested = nest_lines(flat, planning.TARGET_LINE_FIELDS, parent="parent", lines_col="target_items")
    return nested.select(F.col("parent").alias("plan"), F.size("target_items").cast("int").alias("lines"),
                         "target_items")


_POSTED = "(SELECT DISTINCT * FROM invoice_line WHERE docstatus = 1)"
_PREV = """(SELECT f.name AS fiscal_year,
       (SELECT p.name FROM fiscal_year p WHERE p.year_end_date < f.year_start_date
        ORDER BY p.year_end_date DESC, p.name DESC LIMIT 1) AS previous_year
     FROM fiscal_year f)"""

FORECAST_TOTALS_SQL = """
WITH l AS (SELECT f.name, u.x FROM sales_forecast f LEFT JOIN LATERAL (SELECT unnest(f.forecast_items) AS x) u ON TRUE)
SELECT name AS forecast, CAST(COUNT(x) AS INTEGER) AS lines,
       CAST(COALESCE(SUM(COALESCE(x.suggested_qty, 0)), 0) AS DECIMAL(38,4)) AS total_suggested_qty,
       CAST(COALESCE(SUM(COALESCE(x.suggested_qty, 0) * COALESCE(x.suggested_price, 0)), 0) AS DECIMAL(38,8))
         AS total_expected_amount
FROM l GROUP BY name
"""

LAST_YEAR_ACTUALS_SQL = f"""
WITH s AS {_POSTED},
l AS (SELECT f.name AS forecast, f.fiscal_year, f.customer, unnest(f.forecast_items, recursive := true)
      FROM sales_forecast f),
c AS (
  SELECT l.*, NULLIF(v.linked_item, '') AS item, py.previous_year,
         CASE WHEN l.fiscal_year IS NULL OR l.fiscal_year = '' OR fy.name IS NULL
                   OR l.customer IS NULL OR l.customer = '' THEN 'error'
              WHEN v.name IS NULL OR NULLIF(v.linked_item, '') IS NULL OR py.previous_year IS NULL THEN 'kept'
              ELSE 'computed' END AS outcome
  FROM l LEFT JOIN seed_variety v ON v.name = l.seed_variety
  LEFT JOIN fiscal_year fy ON fy.name = l.fiscal_year
  LEFT JOIN {_PREV} py ON py.fiscal_year = l.fiscal_year)
SELECT forecast, idx, seed_variety, outcome,
  CAST(CASE WHEN outcome = 'computed' THEN COALESCE((
      SELECT SUM(s.qty) FROM s JOIN fiscal_year y ON y.name = c.previous_year
      WHERE s.customer = c.customer AND s.item_code = c.item
        AND s.posting_date BETWEEN y.year_start_date AND y.year_end_date), 0)
       ELSE last_year_qty END AS DECIMAL(38,4)) AS last_year_qty,
  CAST(CASE WHEN outcome = 'computed' THEN COALESCE((
      SELECT SUM(s.amount) FROM s JOIN fiscal_year y ON y.name = c.previous_year
      WHERE s.customer = c.customer AND s.item_code = c.item
        AND s.posting_date BETWEEN y.year_start_date AND y.year_end_date), 0)
       ELSE last_year_amount END AS DECIMAL(38,4)) AS last_year_amount
FROM c
"""

_TARGET_LINES = """
  SELECT p.name AS plan, p.fiscal_year, p.target_for, p.target_entity,
         unnest(p.target_items, recursive := true) FROM target_plan p"""

_TARGET_CLASSIFIED = f"""
  SELECT l.*, NULLIF(v.linked_item, '') AS item, fy.year_start_date AS ys, fy.year_end_date AS ye,
         CASE WHEN fy.name IS NULL THEN 'error'
              WHEN v.name IS NULL OR NULLIF(v.linked_item, '') IS NULL THEN 'kept'
              ELSE 'computed' END AS outcome
  FROM ({_TARGET_LINES}) l LEFT JOIN seed_variety v ON v.name = l.seed_variety
  LEFT JOIN fiscal_year fy ON fy.name = l.fiscal_year"""

TARGET_ACTUALS_SQL = f"""
WITH s AS {_POSTED}, c AS ({_TARGET_CLASSIFIED})
SELECT plan, idx, seed_variety, outcome,
  CAST(CASE WHEN outcome = 'computed' THEN COALESCE((SELECT SUM(s.qty) FROM s WHERE s.item_code = c.item
        AND s.posting_date BETWEEN c.ys AND c.ye), 0) ELSE actual_qty END AS DECIMAL(38,4)) AS actual_qty,
  CAST(CASE WHEN outcome = 'computed' THEN COALESCE((SELECT SUM(s.amount) FROM s WHERE s.item_code = c.item
        AND s.posting_date BETWEEN c.ys AND c.ye), 0) ELSE actual_amount END AS DECIMAL(38,4)) AS actual_amount
FROM c
"""

_MONTHS = "['January','February','March','April','May','June','July','August','September','October','November','December']"

SCOPED_TARGET_ACTUALS_SQL = f"""
WITH s AS {_POSTED},
c0 AS ({_TARGET_CLASSIFIED}),
c1 AS (SELECT *, NULLIF(list_position({_MONTHS}, month), 0) AS m FROM c0),
c AS (
  SELECT *,
    CASE WHEN m IS NULL THEN ys
         ELSE make_date(CASE WHEN m >= month(ys) THEN year(ys) ELSE year(ye) END, m, 1) END AS wf,
    CASE WHEN m IS NULL THEN ye
         ELSE CAST(last_day(make_date(CASE WHEN m >= month(ys) THEN year(ys) ELSE year(ye) END, m, 1)) AS DATE)
    END AS wt
  FROM c1)
SELECT plan, idx, seed_variety, outcome,
  CAST(CASE WHEN outcome = 'computed' THEN COALESCE((SELECT SUM(s.qty) FROM s WHERE s.item_code = c.item
        AND s.posting_date BETWEEN c.wf AND c.wt
        AND (c.target_for NOT IN ('Customer', 'Territory')
             OR (c.target_for = 'Customer' AND s.customer = c.target_entity)
             OR (c.target_for = 'Territory' AND s.territory = c.target_entity))), 0)
       ELSE actual_qty END AS DECIMAL(38,4)) AS actual_qty,
  CAST(CASE WHEN outcome = 'computed' THEN COALESCE((SELECT SUM(s.amount) FROM s WHERE s.item_code = c.item
        AND s.posting_date BETWEEN c.wf AND c.wt
        AND (c.target_for NOT IN ('Customer', 'Territory')
             OR (c.target_for = 'Customer' AND s.customer = c.target_entity)
             OR (c.target_for = 'Territory' AND s.territory = c.target_entity))), 0)
       ELSE actual_amount END AS DECIMAL(38,4)) AS actual_amount
FROM c
"""

TARGET_ACHIEVEMENT_SQL = f"""
WITH a AS ({TARGET_ACTUALS_SQL}),
l AS (SELECT p.name AS plan, u.x FROM target_plan p LEFT JOIN LATERAL (SELECT unnest(p.target_items) AS x) u ON TRUE),
t AS (
  SELECT l.plan,
         CAST(COALESCE(SUM(COALESCE(l.x.target_qty, 0)), 0) AS DECIMAL(38,4)) AS total_target_qty,
         CAST(COALESCE(SUM(COALESCE(l.x.target_amount, 0)), 0) AS DECIMAL(38,4)) AS total_target_amount,
         CAST(COALESCE(SUM(COALESCE(a.actual_qty, 0)), 0) AS DECIMAL(38,4)) AS total_actual_qty,
         CAST(COALESCE(SUM(COALESCE(a.actual_amount, 0)), 0) AS DECIMAL(38,4)) AS total_actual_amount
  FROM l LEFT JOIN a ON a.plan = l.plan AND a.idx = l.x.idx GROUP BY l.plan),
p AS (SELECT *, CASE WHEN total_target_amount <> 0
                     THEN CAST(total_actual_amount AS DOUBLE) / CAST(total_target_amount AS DOUBLE) * 100
                     ELSE 0 END AS achievement_percent FROM t),
b AS (SELECT *, CASE WHEN total_target_amount > 0 THEN
         CASE WHEN achievement_percent >= 100 THEN 'green' WHEN achievement_percent >= 75 THEN 'blue'
              WHEN achievement_percent >= 50 THEN 'orange' ELSE 'red' END END AS band FROM p)
SELECT plan, total_target_qty, total_target_amount, total_actual_qty, total_actual_amount, achievement_percent,
       band, CASE WHEN band IS NOT NULL THEN printf('%.1f%%', achievement_percent) END AS label
FROM b
"""

ELIGIBLE_FORECASTS_SQL = """
SELECT p.name AS plan, f.name AS forecast, p.fiscal_year, f.customer, f.sales_person
FROM target_plan p JOIN sales_forecast f ON f.fiscal_year = p.fiscal_year
WHERE p.docstatus = 0 AND f.docstatus = 1 AND p.fiscal_year <> ''
"""

CONSOLIDATE_FORECASTS_SQL = """
WITH sel AS (
  SELECT p.name AS plan, f.name AS forecast FROM target_plan p
  JOIN sales_forecast f ON f.fiscal_year = p.fiscal_year AND f.customer = p.target_entity
  WHERE p.docstatus = 0 AND p.target_for = 'Customer' AND f.docstatus = 1),
fl AS (
  SELECT sel.plan, sel.forecast, x.idx AS f_idx, x.seed_variety, COALESCE(x.suggested_qty, 0) AS q,
         COALESCE(x.suggested_qty, 0) * COALESCE(x.suggested_price, 0) AS a
  FROM sel JOIN (SELECT name, unnest(forecast_items) AS x FROM sales_forecast) f ON f.name = sel.forecast),
tl AS (
  SELECT p.name AS plan, unnest(p.target_items, recursive := true) FROM target_plan p
  WHERE p.name IN (SELECT plan FROM sel)),
adds AS (SELECT plan, seed_variety, SUM(q) AS q, SUM(a) AS a, MIN((forecast, f_idx)) AS fs FROM fl GROUP BY ALL),
firsts AS (SELECT plan, seed_variety, MIN(idx) AS idx FROM tl GROUP BY ALL),
upd AS (
  SELECT tl.plan, tl.idx, tl.seed_variety, tl.month,
         CAST(CASE WHEN ad.q IS NOT NULL THEN COALESCE(tl.target_qty, 0) + ad.q ELSE tl.target_qty END
              AS DECIMAL(38,4)) AS target_qty,
         CAST(CASE WHEN ad.a IS NOT NULL THEN COALESCE(tl.target_amount, 0) + ad.a ELSE tl.target_amount END
              AS DECIMAL(38,8)) AS target_amount
  FROM tl LEFT JOIN firsts fi ON fi.plan = tl.plan AND fi.idx = tl.idx
            AND fi.seed_variety IS NOT DISTINCT FROM tl.seed_variety
  LEFT JOIN adds ad ON ad.plan = fi.plan AND ad.seed_variety IS NOT DISTINCT FROM fi.seed_variety),
new AS (
  SELECT ad.*, ROW_NUMBER() OVER (PARTITION BY ad.plan ORDER BY ad.fs) AS rn FROM adds ad
  WHERE NOT EXISTS (SELECT 1 FROM tl WHERE tl.plan = ad.plan AND tl.seed_variety IS NOT DISTINCT FROM ad.seed_variety)),
mx AS (SELECT name AS plan, COALESCE(list_max(list_transform(target_items, lambda x: x.idx)), 0) AS m FROM target_plan)
SELECT * FROM upd
UNION ALL
SELECT new.plan, CAST(mx.m + new.rn AS INTEGER), new.seed_variety, NULL, CAST(new.q AS DECIMAL(38,4)),
       CAST(new.a AS DECIMAL(38,8))
FROM new JOIN mx ON mx.plan = new.plan
"""

SUBMIT_PLANS_SQL = """
WITH s AS (SELECT *, docstatus = 0 AND len(target_items) > 0 AS sel FROM target_plan),
r AS (SELECT name AS plan, CAST(CASE WHEN sel THEN 1 ELSE docstatus END AS INTEGER) AS docstatus,
             CASE WHEN sel THEN 'Draft' ELSE status END AS status FROM s)
SELECT plan, docstatus, status,
       COALESCE(status IN ('Draft', 'Internal Proposal', 'Submitted to HQ', 'HQ Approved', 'Rejected'), false)
         AS status_valid
FROM r
"""

FISCAL_MONTH_WINDOW_SQL = f"""
WITH l AS (SELECT DISTINCT p.fiscal_year, x.month FROM target_plan p, unnest(p.target_items) t(x)),
j AS (SELECT l.*, fy.year_start_date AS ys, fy.year_end_date AS ye,
             NULLIF(list_position({_MONTHS}, l.month), 0) AS m
      FROM l JOIN fiscal_year fy ON fy.name = l.fiscal_year)
SELECT fiscal_year, month,
  CASE WHEN m IS NULL THEN ys ELSE make_date(CASE WHEN m >= month(ys) THEN year(ys) ELSE year(ye) END, m, 1) END
    AS from_date,
  CASE WHEN m IS NULL THEN ye
       ELSE CAST(last_day(make_date(CASE WHEN m >= month(ys) THEN year(ys) ELSE year(ye) END, m, 1)) AS DATE) END
    AS to_date,
  m IS NULL AS whole_year
FROM j
"""

SPREAD_ANNUAL_TARGETS_SQL = f"""
WITH l AS (SELECT p.name AS plan, x.idx, x.seed_variety, f.year_start_date AS ys, NULLIF(v.linked_item, '') AS item,
                  COALESCE(x.target_qty, 0) AS q, COALESCE(x.target_amount, 0) AS a
           FROM target_plan p JOIN fiscal_year f ON f.name = p.fiscal_year, unnest(p.target_items) t(x)
           LEFT JOIN seed_variety v ON v.name = x.seed_variety
           WHERE p.docstatus <> 2 AND COALESCE(list_position({_MONTHS}, x.month), 0) = 0),
w AS (SELECT s.item_code AS item, f.year_start_date AS ys, month(s.posting_date) AS m, greatest(SUM(s.qty), 0) AS qty
      FROM {_POSTED} s JOIN fiscal_year f ON s.posting_date < f.year_start_date GROUP BY 1, 2, 3),
m AS (SELECT l.*, k, CAST(date_trunc('month', l.ys) + to_months(CAST(k AS INTEGER)) AS DATE) AS month FROM l, range(12) r(k)),
j AS (SELECT m.*, COALESCE(w.qty, 0) AS qty FROM m LEFT JOIN w ON w.item = m.item AND w.ys = m.ys AND w.m = month(m.month)),
u AS (SELECT *, CASE WHEN SUM(qty) OVER (PARTITION BY plan, idx) = 0 THEN 1 ELSE qty END AS weight FROM j),
c AS (SELECT *, CAST(SUM(weight) OVER (PARTITION BY plan, idx ORDER BY k) * 10000 AS HUGEINT) AS upto,
             CAST(SUM(weight) OVER (PARTITION BY plan, idx) * 10000 AS HUGEINT) AS total,
             CAST(q * 10000 AS HUGEINT) AS tq, CAST(a * 10000 AS HUGEINT) AS ta FROM u),
r AS (SELECT *, sign(tq) * ((2 * abs(tq) * upto + total) // (2 * total)) AS rq,
             sign(ta) * ((2 * abs(ta) * upto + total) // (2 * total)) AS ra FROM c)
SELECT plan, idx, month, seed_variety,
       CAST((rq - COALESCE(LAG(rq) OVER o, 0)) / 10000 AS DECIMAL(18,4)) AS target_qty,
       CAST((ra - COALESCE(LAG(ra) OVER o, 0)) / 10000 AS DECIMAL(18,4)) AS target_amount
FROM r WINDOW o AS (PARTITION BY plan, idx ORDER BY k)
"""

FORECAST_ACCURACY_SQL = f"""
WITH s AS {_POSTED},
l AS (SELECT f.name AS forecast, f.fiscal_year, f.customer, unnest(f.forecast_items, recursive := true)
      FROM sales_forecast f
      WHERE f.docstatus = 1 AND f.customer <> '' AND f.fiscal_year IN (SELECT name FROM fiscal_year)),
c AS (SELECT l.*, NULLIF(v.linked_item, '') AS item FROM l LEFT JOIN seed_variety v ON v.name = l.seed_variety),
a AS (
  SELECT c.*, CASE WHEN item IS NOT NULL THEN COALESCE((
      SELECT SUM(s.qty) FROM s JOIN fiscal_year y ON y.name = c.fiscal_year
      WHERE s.customer = c.customer AND s.item_code = c.item
        AND s.posting_date BETWEEN y.year_start_date AND y.year_end_date), 0) END AS act
  FROM c)
SELECT forecast, idx, customer, seed_variety, fiscal_year, suggested_qty, CAST(act AS DECIMAL(38,4)) AS actual_qty,
       CAST(act - COALESCE(suggested_qty, 0) AS DECIMAL(38,4)) AS error
FROM a
"""

FLATTEN_FORECAST_LINES_SQL = """
SELECT parent, idx, seed_variety, last_year_qty, last_year_amount, suggested_qty, suggested_price, expected_amount,
       confidence_level, fiscal_year, customer
FROM (SELECT f.name AS parent, f.fiscal_year, f.customer, unnest(f.forecast_items, recursive := true)
      FROM sales_forecast f)
"""

NEST_PLAN_LINES_SQL = """
WITH flat AS (SELECT p.name AS parent, unnest(p.target_items) AS x FROM target_plan p)
SELECT parent AS plan, CAST(COUNT(*) AS INTEGER) AS lines, list(x ORDER BY x.idx) AS target_items
FROM flat GROUP BY parent
"""


def demand_forecast(spark: SparkSession, tables_dir: str, forecast_year: str = "2024-2025") -> DataFrame:
    """Next-year quantity per customer and variety, learned from sales before ``forecast_year``."""
    from furrow.operators import demand
    t = Tables(spark, tables_dir)
    fy = t.fiscal_year
    bounds = fy.where(F.col("name") == forecast_year).select("year_start_date").first()
    if bounds is None:
        raise ValueError(f"unknown fiscal year {forecast_year}")
    start = bounds[0]
    lines = sales.posted_sales_lines(t.invoice_line, F.col("posting_date") < F.lit(start),
                                     ["customer", "item_code", "posting_date", "qty"])
    yearly = sales.customer_variety_year_qty(lines, t.stock_item, t.seed_variety, fy)
    # The calendar is a dozen rows; places in it also tell apart two short years that start in one calendar year.
    years = fy.select(F.col("name").alias("fiscal_year"), F.row_number().over(Window.orderBy("year_start_date")).alias("year"))
    hist = demand.yearly_history(yearly.join(F.broadcast(years), "fiscal_year")).checkpoint()
    target = years.where(F.col("fiscal_year") == forecast_year).first()["year"]
    model = demand.fit(hist, target)
    return demand.predict(hist, model, target)
