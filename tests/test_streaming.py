"""Streaming jobs on files written by the test: repeats across micro-batches, late rows, restart."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

from pyspark.sql import functions as F

from furrow.operators import inventory, mixing
from furrow.schemas import SCHEMAS
from furrow.session import work_area
from furrow.streaming import jobs
from furrow.streaming.sinks import KeyedLogSink


def _write(spark, table, records, path):
    schema = SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema) \
        .coalesce(1).write.mode("append").parquet(path)


def _line(inv, idx, item, qty, day, docstatus=1):
    return {"invoice": inv, "idx": idx, "docstatus": docstatus, "company": "C", "customer": "K",
            "posting_date": day, "item_code": item, "qty": D(qty), "amount": D(qty) * 10}


def test_sales_stream_counts_each_line_once_across_restarts(spark):
    work = f"{work_area(spark)}/stream-{uuid.uuid4().hex[:8]}"
    src, ckpt = f"{work}/src", f"{work}/ckpt"
    fy = spark.createDataFrame([("FY", dt.date(2024, 7, 1), dt.date(2025, 6, 30), False)], SCHEMAS["fiscal_year"])
    items = spark.createDataFrame([tuple({"item_code": c}.get(f.name) for f in SCHEMAS["stock_item"].fields)
                                   for c in ("IA", "IB")], SCHEMAS["stock_item"])
    varieties = spark.createDataFrame(
        [tuple({"name": n, "linked_item": i}.get(f.name) for f in SCHEMAS["seed_variety"].fields)
         for n, i in (("VA", "IA"), ("VA2", "IA"), ("VB", "IB"))], SCHEMAS["seed_variety"])
    sink = KeyedLogSink(f"{work}/sink", ["fiscal_year", "variety"])
    day = dt.date(2024, 8, 1)
    _write(spark, "invoice_line", [_line("S1", 1, "IA", "2", day), _line("S1", 2, "IB", "1", day)], src)
    _write(spark, "invoice_line", [_line("S1", 1, "IA", "2", day), _line("S2", 1, "IA", "3", day, 0)], src)

    def run():
        stream = jobs.read_stream(spark, src, "invoice_line", max_files_per_trigger=1)
        jobs.start_sales_stream(stream, items, varieties, fy, sink, ckpt).awaitTermination()

    run()
    # A late copy of S1/1 and a new line dated long before the others arrive after a restart.
    _write(spark, "invoice_line", [_line("S1", 1, "IA", "2", day), _line("S3", 1, "IA", "5", dt.date(2024, 7, 1))], src)
    run()
    got = {(r.fiscal_year, r.variety): float(r.qty_sold) for r in sink.read(spark, jobs.SALES_SCHEMA).collect()}
    assert got == {("FY", "VA"): 7.0, ("FY", "VA2"): 7.0, ("FY", "VB"): 1.0}


def test_bin_balance_stream_keeps_null_batches_apart(spark):
    work = f"{work_area(spark)}/bins-{uuid.uuid4().hex[:8]}"
    src = f"{work}/src"
    t0 = dt.datetime(2025, 1, 1, 8, 0)
    rows = [{"entry_id": 1, "item_code": "I", "batch_no": "B", "warehouse": "W", "actual_qty": D("5"),
             "posting_datetime": t0},
            {"entry_id": 2, "item_code": "I", "batch_no": None, "warehouse": "W", "actual_qty": D("2"),
             "posting_datetime": t0},
            {"entry_id": 3, "item_code": "I", "batch_no": "B", "warehouse": "W", "actual_qty": D("-1"),
             "posting_datetime": t0 - dt.timedelta(days=300)},
            {"entry_id": 4, "item_code": "I", "batch_no": "B", "warehouse": "W", "actual_qty": D("9"),
             "is_cancelled": True, "posting_datetime": t0}]
    for r in rows:
        _write(spark, "stock_ledger", [r], src)
    sink = KeyedLogSink(f"{work}/sink", ["item_code", "batch_no", "warehouse"])
    stream = jobs.read_stream(spark, src, "stock_ledger", max_files_per_trigger=1)
    jobs.start_bin_balance_stream(stream, sink, f"{work}/ckpt").awaitTermination()
    got = {(r.batch_no, float(r.qty), r.entries, r.last_posting) for r in sink.read(spark, jobs.BIN_SCHEMA).collect()}
    assert got == {("B", 4.0, 2, t0), (None, 2.0, 1, t0)}


def test_compacted_sink_keeps_the_latest_rows(spark):
    sink = KeyedLogSink(f"{work_area(spark)}/sink-{uuid.uuid4().hex[:8]}", ["k", "part"], ["k"], shelves=4)
    schema = spark.createDataFrame([], "k string, part int, v int").schema
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    latest = lambda only=None: sorted((r.k, r.part, r.v) for r in sink.read(spark, schema, only).collect())
    assert latest() == [] and sink.compact(spark, schema) is None
    sink.write(rows(("a", 1, 1), ("b", 1, 1), ("c", None, 1)), 0)
    sink.write(rows(("a", 1, 2)), 1)
    sink.write(rows(("b", 1, 3)), 2)
    expected = [("a", 1, 2), ("b", 1, 3), ("c", None, 1)]
    assert latest() == expected and sink.compact(spark, schema) == 1 and latest() == expected
    assert sink.compact(spark, schema) is None
    # The newest batch runs again, and its second attempt counts.
    sink.write(rows(("b", 1, 4), ("a", 2, 4)), 2)
    sink.write(rows(("c", None, 5)), 3)
    expected = [("a", 1, 2), ("a", 2, 4), ("b", 1, 4), ("c", None, 5)]
    assert latest() == expected and sink.compact(spark, schema) == 2 and latest() == expected
    assert latest(rows(("a", 9, 9), ("x", 9, 9))) == expected[:2]


def test_gate_reads_kept_balances(spark, data_root):
    """Verdicts from compacted balances equal those from the ledger, and the ledger is not read."""
    work, tables = f"{work_area(spark)}/gate-{uuid.uuid4().hex[:8]}", f"{data_root}/sf0.001"
    ledger, batches, entries = [spark.read.schema(SCHEMAS[t]).parquet(f"{tables}/{t}.parquet") for t in ("stock_ledger", "seed_batch", "stock_entry")]
    balances = jobs.bin_balance_sink(f"{work}/bins", shelves=8)
    for part in range(3):
        ledger.where(F.col("entry_id") % 3 == part).write.mode("append").parquet(f"{work}/ledger")
        jobs.start_bin_balance_stream(jobs.read_stream(spark, f"{work}/ledger", "stock_ledger"), balances, f"{work}/bins-checkpoint").awaitTermination()
    assert balances.compact(spark, jobs.BIN_SCHEMA) == 1
    entries.write.parquet(f"{work}/entries")
    sink, violations = KeyedLogSink(f"{work}/verdicts", ["document"]), KeyedLogSink(f"{work}/violations", ["name"])
    jobs.start_mixing_gate(jobs.read_stream(spark, f"{work}/entries", "stock_entry"), None, lambda: batches, sink, violations,
                           f"{work}/checkpoint", balances=balances).awaitTermination()
    expected = mixing.mixing_verdict(mixing.incoming_lines(entries, batches), inventory.bin_contents(ledger, batches))
    got = sink.read(spark, jobs.VERDICT_SCHEMA)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))
    assert expected.where("verdict <> 'pass'").count() > 0
