"""Laws, error bounds and plan shapes of the jobs on the test tables."""

from __future__ import annotations

import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import duck

import furrow.plans.catalog as catalog_plans
import furrow.plans.ingest as ingest_plans
import furrow.plans.planning as planning_plans
import furrow.plans.sales as sales_plans
from furrow.operators import catalog, planning, sales
from furrow.session import work_area
from furrow.sources.snapshots import SnapshotTable
from furrow.sources.tables import Tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def _mapped_lines_sql():
    return """
      SELECT s.*, v.name AS variety, f.name AS fiscal_year
      FROM (SELECT DISTINCT * FROM invoice_line WHERE docstatus = 1) s
      JOIN seed_variety v ON v.linked_item = s.item_code
      JOIN fiscal_year f ON s.posting_date BETWEEN f.year_start_date AND f.year_end_date
      WHERE s.item_code IN (SELECT item_code FROM stock_item)"""


def test_variety_reach_within_five_percent(spark, tables):
    got = {(r.fiscal_year, r.territory, r.variety): r.customers
           for r in sales_plans.approx_variety_reach(spark, tables).collect()}
    exact = duck(tables).execute(f"""SELECT fiscal_year, territory, variety, COUNT(DISTINCT customer)
                                     FROM ({_mapped_lines_sql()}) GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for fy, terr, v, n in exact:
        est = got[(fy, terr, v)]
        assert est >= 1 and abs(est - n) <= 0.05 * n


def test_price_quantiles_rank_bound(spark, tables):
    got = {(r.fiscal_year, r.variety): r for r in sales_plans.approx_price_quantiles(spark, tables).collect()}
    prices = duck(tables).execute(f"""
        SELECT fiscal_year, variety, list(CAST(amount AS DOUBLE) / CAST(qty AS DOUBLE) ORDER BY
               CAST(amount AS DOUBLE) / CAST(qty AS DOUBLE))
        FROM ({_mapped_lines_sql()}) WHERE qty > 0 AND amount >= 0 GROUP BY ALL""").fetchall()
    assert len(got) == len(prices)
    for fy, v, ps in prices:
        r = got[(fy, v)]
        assert r.lines == len(ps) and r.p10 <= r.p50 <= r.p90
        tol = max(1, math.floor(0.01 * len(ps)))
        for q, val in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            want = math.ceil(q * len(ps))
            ranks = [i + 1 for i, p in enumerate(ps) if math.isclose(p, val, rel_tol=1e-12)]
            assert ranks and min(abs(k - want) for k in ranks) <= tol


def test_consolidation_adds_selected_quantity(spark, tables):
    t = Tables(spark, tables)
    selection = planning.customer_plan_selection(t.target_plan, t.sales_forecast)
    lines = planning.consolidate_forecasts(t.target_plan, t.sales_forecast, selection)
    before = planning.target_lines(t.target_plan).join(
        selection.select(F.col("plan").alias("parent")).distinct(), "parent").agg(
        F.sum(F.coalesce("target_qty", F.lit(0)))).first()[0] or 0
    added = selection.join(planning.forecast_lines(t.sales_forecast).withColumnRenamed("parent", "forecast"),
                           "forecast").agg(F.sum(F.coalesce("suggested_qty", F.lit(0)))).first()[0] or 0
    after = lines.agg(F.sum(F.coalesce("target_qty", F.lit(0)))).first()[0] or 0
    assert after == before + added
    assert lines.select("plan", "idx").distinct().count() == lines.count()


def test_sync_twice_changes_nothing(spark, small):
    t = Tables(spark, small)
    out = f"{work_area(spark)}/sync-{uuid.uuid4().hex[:8]}"
    first = catalog_plans.sync_items(spark, small, out_dir=out)
    items = spark.read.parquet(f"{out}/stock_item")
    varieties = spark.read.parquet(f"{out}/seed_variety")
    again = catalog.sync_items(varieties, t.seed_class, items)
    assert again.where(F.col("action") == "insert").count() == 0
    cols = ["item_code", "item_name", "description", "item_group"]
    changed = again.select(*cols).exceptAll(items.select(*cols))
    assert changed.count() == 0
    assert first.count() >= again.count()


def test_ingest_rerun_leaves_same_table(spark, tables):
    root = f"{work_area(spark)}/ingest-{uuid.uuid4().hex[:8]}"
    first = ingest_plans.ingest_invoice_lines(spark, tables, target_root=root)
    rows1 = sorted(map(tuple, first.collect()), key=str)
    second = ingest_plans.ingest_invoice_lines(spark, tables, target_root=root)
    assert sorted(map(tuple, second.collect()), key=str) == rows1
    assert first.select("invoice", "idx").distinct().count() == len(rows1)
    quarantine = SnapshotTable(spark, f"{root}/quarantine").read().select("reason").distinct().collect()
    assert all(r.reason for r in quarantine)


@pytest.mark.parametrize("job", [
    sales_plans.variety_performance, planning_plans.scoped_target_actuals, planning_plans.consolidate_forecasts,
    catalog_plans.variety_identifier,
])
def test_results_do_not_depend_on_partitioning(spark, small, job):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = sorted(map(tuple, job(spark, small).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        many = sorted(map(tuple, job(spark, small).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == many


@pytest.mark.parametrize("job", [
    sales_plans.variety_performance, sales_plans.territory_crop_sales_rollup, sales_plans.approx_variety_reach,
    planning_plans.scoped_target_actuals, planning_plans.consolidate_forecasts,
])
def test_plans_stay_in_the_jvm(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in plan


def _formatted_plan(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_filters_reach_the_scan(spark, small):
    plan = _formatted_plan(spark, sales_plans.variety_performance(spark, small))
    for pushed in ("EqualTo(docstatus,1)", "EqualTo(company,Quillmere Seeds)",
                   "GreaterThanOrEqual(posting_date,2024-07-01)", "LessThanOrEqual(posting_date,2025-06-30)"):
        assert pushed in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "invoice:string" in line]
    assert scan and "modified" not in scan[0] and "customer" not in scan[0] and "batch_no" not in scan[0]


def test_demand_forecast_beats_last_year(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pred = {(r.customer, r.variety): r.predicted_qty for r in planning_plans.demand_forecast(spark, folder).collect()}
    rows = duck(folder).execute(f"""
        SELECT customer, variety, SUM(qty) FILTER (WHERE fiscal_year = '2023-2024'),
               COALESCE(SUM(qty) FILTER (WHERE fiscal_year = '2024-2025'), 0)
        FROM ({_mapped_lines_sql()}) GROUP BY ALL
        HAVING COUNT(*) FILTER (WHERE fiscal_year = '2023-2024') > 0""").fetchall()
    assert {(c, v) for c, v, _, _ in rows} == set(pred)
    assert all(p >= 0 for p in pred.values())
    baseline = sum(abs(float(a) - max(float(q), 0.0)) for _, _, q, a in rows)
    model = sum(abs(float(a) - pred[(c, v)]) for c, v, _, a in rows)
    assert model <= baseline


def test_top_varieties_is_a_prefix_of_the_report(spark, small):
    report = [r.variety for r in sales_plans.variety_performance(spark, small).collect()]
    top = [r.variety for r in sales_plans.top_varieties(spark, small).orderBy("rank").collect()]
    assert top == report[:10]


def test_assign_fiscal_year_keeps_unmatched_dates(spark):
    import datetime as dt

    from furrow.operators.fiscal import assign_fiscal_year
    from furrow.schemas import SCHEMAS
    fy = spark.createDataFrame([("A", dt.date(2024, 7, 1), dt.date(2025, 6, 30), False),
                                ("B", dt.date(2025, 1, 1), dt.date(2025, 12, 31), True)], SCHEMAS["fiscal_year"])
    inv = spark.createDataFrame([("i1", dt.date(2025, 3, 1)), ("i2", dt.date(2030, 1, 1)), ("i1", dt.date(2025, 3, 1))],
                                "invoice string, posting_date date")
    got = sorted((r.invoice, r.fiscal_year or "") for r in assign_fiscal_year(inv, fy).collect())
    assert got == [("i1", "A"), ("i1", "B"), ("i2", "")]


def test_filter_sales_unknown_year_matches_nothing(spark, small):
    t = Tables(spark, small)
    cond = sales.filter_sales(t.invoice_line, t.fiscal_year, fiscal_year="1900-1901")
    assert sales.posted_sales_lines(t.invoice_line, cond).count() == 0
