"""Tables that loads rewrite in part, and exports with lists or damage; the records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType
from test_rules import rows
from furrow.session import new_work_dir
from furrow.sources.partitions import PartitionedTable

SCHEMA = "k long, day date, note string"


@pytest.fixture
def table(spark):
    return PartitionedTable(spark, new_work_dir(spark, "partitioned"), StructType.fromDDL(SCHEMA), ["k"])


def merge(spark, table, *rows):
    days = [(k, dt.date.fromisoformat(day), note) for k, day, note in rows]
    return table.merge(spark.createDataFrame(days, SCHEMA).selectExpr("*", "date_format(day, 'yyyy-MM') AS posting_month"))


def content(table):
    return {(r.k, r.day.isoformat(), r.note, r.posting_month) for r in table.read().collect()}


def files(table):
    return {month: sorted(os.listdir(f"{table.data}/{folder}".removeprefix("file:"))) for month, folder in table.partitions().items()}


def test_a_load_rewrites_only_the_months_it_changes(spark, table):
    assert content(table) == set()
    assert merge(spark, table, (1, "2026-01-05", "a"), (2, "2026-02-05", None), (3, "2026-03-05", "c"), (None, "2026-03-06", "d")) == {
        "2026-01", "2026-02", "2026-03"}
    first = files(table)
    # The row of January moves to March, and February's row comes again as it is.
    assert merge(spark, table, (1, "2026-03-31", "a"), (2, "2026-02-05", None)) == {"2026-01", "2026-03"}
    assert content(table) == {(1, "2026-03-31", "a", "2026-03"), (2, "2026-02-05", None, "2026-02"), (3, "2026-03-05", "c", "2026-03"),
                              (None, "2026-03-06", "d", "2026-03")}
    second = files(table)
    assert second.keys() == {"2026-02", "2026-03"} and second["2026-02"] == first["2026-02"] and second["2026-03"] != first["2026-03"]
    # The same load again changes nothing, and neither does an empty one.
    assert merge(spark, table, (1, "2026-03-31", "a"), (None, "2026-03-06", "d")) == set()
    assert table.merge(table.read().limit(0)) == set()
    assert files(table) == second and len(table.lists.versions()) == 2


def test_a_failed_load_leaves_the_table_alone(spark, table):
    merge(spark, table, (1, "2026-01-05", "a"))
    broken = spark.range(5).selectExpr("id AS k", "date'2026-01-01' AS day", "raise_error('lost') AS note", "'2026-01' AS posting_month")
    with pytest.raises(Exception, match="lost"):
        table.merge(broken)
    assert content(table) == {(1, "2026-01-05", "a", "2026-01")}
