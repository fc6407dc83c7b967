"""Hand-worked cases of confusable names and monthly targets, and the search index against the plain filters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from furrow.operators import planning, search, seasons, similar_names, validation
from furrow.schemas import SCHEMAS
from furrow.session import new_work_dir
from furrow.sources import text_index


def _table(spark, table, rows):
    blank = dict.fromkeys(SCHEMAS[table].names)
    return spark.createDataFrame([{**blank, **r} for r in rows], SCHEMAS[table])


def _varieties(spark, names):
    return _table(spark, "seed_variety", [{"name": v, "seed_crop": crop, "commercial_names": [
        {"idx": i, "commercial_name": n} for i, n in enumerate(carried)]} for v, crop, carried in names])


def test_confusable_names(spark):
    varieties = _varieties(spark, [
        ("V1", "01", ["Nora", " nora ", "Norah"]), ("V2", "01", ["NORA", "Nara"]), ("V3", "02", ["Nora", "", None]),
        ("V4", "01", ["Big  Red", "Big Rod"]), ("V5", "01", ["noor"]), ("V6", "01", ["aab", "aaab"]), ("V7", "01", ["aaaab"]), ("V8", "01", [])])
    got = {(r.crop, r.name): (r.varieties, r.similar_names, r.first_similar)
           for r in similar_names.similar_commercial_names(varieties).collect()}
    # "big red" and "big rod" belong to one variety alone; "noor" is two letters from "nora".
    assert got == {("01", "nora"): (2, 2, "nara"), ("01", "norah"): (1, 1, "nora"), ("01", "nara"): (1, 1, "nora"),
                   ("01", "aaab"): (1, 1, "aaaab"), ("01", "aaaab"): (1, 1, "aaab")}
    assert similar_names.similar_commercial_names(varieties.limit(0)).count() == 0


def test_targets_follow_past_seasons(spark):
    years = _table(spark, "fiscal_year", [{"name": f"{y}-{y + 1}", "year_start_date": dt.date(y, 7, 1), "year_end_date": dt.date(y + 1, 6, 30)}
                                          for y in (2023, 2024)])
    varieties = _table(spark, "seed_variety", [{"name": "V1", "linked_item": "I1"}, {"name": "V2", "linked_item": ""}])
    line = lambda idx, variety, qty, month=None: {"idx": idx, "seed_variety": variety, "target_qty": qty, "month": month}
    items = [line(1, "V1", D("100.0001")), line(2, "V2", D("-1")), line(3, "V1", D(5), "May"), line(4, None, None)]
    plans = _table(spark, "target_plan", [{"name": "P", "docstatus": 0, "fiscal_year": "2024-2025", "target_items": items},
                                          {"name": "X", "docstatus": 2, "fiscal_year": "2024-2025", "target_items": items}])
    sales = spark.createDataFrame([("I1", dt.date(2022, 8, 3), D(1)), ("I1", dt.date(2023, 8, 9), D(1)), ("I1", dt.date(2024, 6, 30), D(1)),
                                   ("I1", dt.date(2024, 7, 1), D(50)), ("I1", dt.date(2023, 9, 1), D(-4)), ("I2", dt.date(2023, 1, 1), D(9))],
                                  "item_code string, posting_date date, qty decimal(18,4)")
    got = {}
    for r in seasons.spread_annual_targets(plans, years, varieties, sales).collect():
        got.setdefault((r.plan, r.idx), {})[(r.month.year, r.month.month)] = r.target_qty
    assert set(got) == {("P", 1), ("P", 2), ("P", 4)} and all(len(months) == 12 for months in got.values())
    assert {m: q for m, q in got["P", 1].items() if q} == {(2024, 8): D("66.6667"), (2025, 6): D("33.3334")}
    assert sum(got["P", 2].values()) == -1 and got["P", 2][2024, 7] == D("-0.0833") and not any(got["P", 4].values())


@pytest.mark.parametrize("text", ["ka", "KA0", "k", "a-k", "", "nothing like it", "%", "É", "o v"])
def test_index_finds_what_the_filter_finds(spark, data_root, variety_index, text):
    rows, path = variety_index
    found = search.search_master(text_index.candidates(spark, path, "name", text), text)
    assert sorted(r.name for r in found.collect()) == sorted(r.name for r in search.search_master(rows, text).collect())


@pytest.fixture(scope="module")
def variety_index(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/seed_variety.parquet")
    return rows, text_index.write_index(rows, "name", search.VARIETY_SEARCH_FIELDS, new_work_dir(spark, "index"), parts=4)


@pytest.mark.parametrize("text", ["lot-0000", "0_1", "%", "", "T-%7", "\\_", "-c", "0001%2_"])
def test_index_keeps_wildcards(spark, data_root, batch_index, text):
    rows, path = batch_index
    item = rows.groupBy("item").count().orderBy("count", ascending=False).first().item
    indexed = search.search_batches(text_index.candidates(spark, path, "name", text, wildcards=True), item, text, page_len=1000)
    assert indexed.collect() == search.search_batches(rows, item, text, page_len=1000).collect()


@pytest.fixture(scope="module")
def batch_index(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/seed_batch.parquet")
    return rows, text_index.write_index(rows, "name", ["name", "batch_id"], new_work_dir(spark, "index"), parts=4)


def test_search_reads_only_its_own_lists(spark, variety_index):
    plan = text_index.candidates(spark, variety_index[1], "name", "KA0")._jdf.queryExecution().toString()
    assert "In(piece" in plan or "EqualTo(piece,ka0)" in plan
    assert "dynamicpruning" in plan


def test_links_without_dangling_values_shuffle_no_facts(spark):
    t = lambda name, *rows: _table(spark, name, rows)
    tables = [t("seed_variety", {"name": "V", "linked_item": "I", "seed_crop": "01"}), t("seed_class", {"code": "01"}), t("stock_item", {"item_code": "I"}),
              t("seed_batch", {"name": "B", "item": "I"}), t("invoice_line", {"invoice": "S", "customer": "C", "item_code": "I", "company": "Q"}),
              t("farm_customer", {"name": "C", "territory": "T"}), t("sales_forecast", {"name": "F", "sales_person": "P", "forecast_items": []}),
              t("target_plan", {"name": "P", "target_for": "Territory", "target_entity": "T", "target_items": []})]
    found = validation.check_links(*tables)
    assert found.count() == 0
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    tables[7] = t("target_plan", {"name": "P", "target_for": "Customer", "target_entity": "T", "target_items": [{"idx": 1, "seed_variety": "W"}]})
    assert sorted(tuple(r) for r in validation.check_links(*tables).collect()) == [
        ("target_plan.seed_variety", "P", "W"), ("target_plan.target_entity", "P", "T")]


def test_scoped_actuals_read_and_sum_sales_once(spark, tmp_path):
    year = spark.sql("SELECT 'F1' AS name, DATE'2024-04-01' AS year_start_date, DATE'2025-03-31' AS year_end_date")
    varieties = spark.sql("SELECT 'V' AS name, 'I' AS linked_item")
    item = "named_struct('idx', {}, 'seed_variety', 'V', 'month', {}, 'actual_qty', 9.0BD, 'actual_amount', 9.0BD)"
    items = f"array({item.format(1, 'NULL')}, {item.format(2, repr('May'))}) AS target_items"
    plans = spark.sql(f"SELECT name, 'F1' AS fiscal_year, target_for, target_entity, {items} FROM VALUES "
                      "('all', 'Company', 'X'), ('c', 'Customer', 'C1'), ('t', 'Territory', 'T1'), ('none', 'Customer', NULL) "
                      "AS p(name, target_for, target_entity)")
    spark.sql("SELECT 'I' AS item_code, customer, territory, qty, qty * 2 AS amount, posting_date FROM VALUES "
              "('C1', 'T1', 1.0BD, DATE'2024-05-02'), ('C1', 'T2', 2.0BD, DATE'2024-06-01'), (NULL, 'T1', 4.0BD, DATE'2024-05-31'), "
              "('C2', NULL, 8.0BD, DATE'2024-05-01'), ('C1', 'T1', 16.0BD, DATE'2025-05-01') AS s(customer, territory, qty, posting_date)"
              ).write.parquet(f"{tmp_path}/sales")
    got = planning.scoped_target_actuals(plans, varieties, spark.read.parquet(f"{tmp_path}/sales"), year)
    assert {(r.plan, r.idx): (int(r.actual_qty), int(r.actual_amount)) for r in got.collect()} == {
        ("all", 1): (15, 30), ("all", 2): (13, 26), ("c", 1): (3, 6), ("c", 2): (1, 2), ("t", 1): (5, 10), ("t", 2): (5, 10),
        ("none", 1): (0, 0), ("none", 2): (0, 0)}
    assert got._jdf.queryExecution().optimizedPlan().toString().count(" Relation [") == 1
