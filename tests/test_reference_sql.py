"""Every job that states its result in SQL must match that SQL (run in DuckDB) on the test tables."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from compare import assert_same, duck

MODULES = ["sales", "inventory", "mixing", "planning", "catalog", "processing", "validation", "ingest", "orders"]
ORDERED = {"variety_performance", "top_varieties", "stock_balance", "organic_untreated_stock", "retest_due_stock",
           "search_batches", "list_documents"}


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"furrow.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and hasattr(mod, name.upper() + "_SQL"):
                out.append(pytest.param(m, name, id=f"{m}.{name}"))
    return out


@pytest.mark.parametrize("module,name", _cases())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, module, name, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    mod = importlib.import_module(f"furrow.plans.{module}")
    df = getattr(mod, name)(spark, tables)
    assert_same(df, duck(tables), getattr(mod, name.upper() + "_SQL"), ordered=name in ORDERED)
