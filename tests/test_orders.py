"""Hand-worked cases of the picking list, bin histories and running values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from furrow.operators import bin_history, orders
from furrow.operators.running import running_values
from furrow.schemas import SCHEMAS

LINES = "order string, idx int, company string, item_code string, delivery_date date, qty decimal(18,4), open_qty decimal(38,4)"
SUPPLIES = "company string, item_code string, warehouse string, batch_no string, qty decimal(38,4), next_retest_date date"


def _ledger(spark, entries):
    """Rows of (day, batch, warehouse, quantity, voucher) for one item."""
    rows = [{"entry_id": n, "posting_datetime": dt.datetime(2025, 1, day), "item_code": "I", "batch_no": batch, "warehouse": warehouse,
             "actual_qty": D(qty), "voucher_no": voucher} for n, (day, batch, warehouse, qty, voucher) in enumerate(entries)]
    return spark.createDataFrame([{**dict.fromkeys(SCHEMAS["stock_ledger"].names), **r} for r in rows], SCHEMAS["stock_ledger"])


def _batches(spark, **flags):
    blank = dict.fromkeys(SCHEMAS["seed_batch"].names)
    return spark.createDataFrame([{**blank, "name": name, **{f: True for f in kinds}} for name, kinds in flags.items()], SCHEMAS["seed_batch"])


def test_lines_take_from_the_earliest_retest_date(spark):
    early, late = dt.date(2026, 7, 1), dt.date(2026, 8, 1)
    lines = spark.createDataFrame([("O1", 1, "C", "I", late, D(5), D(5)), ("O2", 1, "C", "I", early, D(4), D(4)),
                                   ("O3", 1, "C", "I", None, D(6), D(6)), ("O3", 2, "C", None, None, D(2), D(2)),
                                   ("O4", 1, "C", "I", early, D(3), D(0))], LINES)
    supplies = spark.createDataFrame([("C", "I", "W", "B1", D(4), late), ("C", "I", "W", "B2", D(3), early),
                                      ("C", "I", "W", "B3", D(3), None), ("D", "I", "W", "B4", D(9), early)], SUPPLIES)
    got = {(r.order, r.idx, r.batch_no): r.qty for r in orders.allocate_order_batches(lines, supplies).collect()}
    assert got == {("O2", 1, "B2"): 3, ("O2", 1, "B1"): 1, ("O1", 1, "B1"): 3, ("O1", 1, "B3"): 2, ("O3", 1, "B3"): 1,
                   ("O3", 1, None): 5, ("O3", 2, None): 2}
    assert orders.allocate_order_batches(lines.limit(0), supplies).count() == 0
    assert orders.allocate_order_batches(lines, supplies.limit(0)).count() == 4


def test_mixing_periods_open_and_close(spark):
    batches = _batches(spark, O=["is_organic"], T=["is_coated"], X=["is_organic", "is_primed"], N=[])
    ledger = _ledger(spark, [(1, "O", "W", 5, "a"), (2, "T", "W", 2, "b"), (3, "N", "W", 9, "c"), (4, "T", "W", -2, "d"), (5, "X", "W", 1, "e"),
                             (6, "O", "W", -5, "f"), (1, "X", "V", 3, "g"), (2, "N", "V", 3, "h")])
    got = sorted((r.warehouse, r.started_at.day, r.ended_at.day, r.organic_qty, r.treated_qty)
                 for r in bin_history.bin_mixing_periods(ledger, batches).collect())
    # A single batch that is both organic and treated does not mix with itself.
    assert got == [("W", 2, 4, 5, 2), ("W", 5, 6, 6, 1)]


def test_transfers_meet_what_was_there_before(spark):
    batches = _batches(spark, O=["is_organic"], T=["is_chemically_treated"], P=["is_chemically_treated", "is_coated"])
    ledger = _ledger(spark, [(1, "T", "W", 2, "a"), (1, "P", "W", 3, "b"), (1, "O", "V", 9, "c"), (2, "O", "V", -4, "d"), (2, "O", "W", 4, "d"),
                             (2, "T", "W", 7, "e"), (3, "O", "W", 1, "f")])
    got = {(r.entry_id, r.rule): (r.from_warehouse, r.residents, r.resident_qty) for r in bin_history.stock_transfer_conflicts(
        ledger, batches, dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()}
    assert got == {(4, "R1"): ("V", 2, 5), (4, "R3"): ("V", 1, 3)}


def test_running_sums_cross_parts(spark):
    rows = spark.createDataFrame([("a", 1, 1, 5), ("a", 1, 2, 6), ("a", 2, 1, 7), (None, 1, 1, 1), (None, 3, 1, 2)], "k string, part int, at int, n int")
    got = sorted((r.k or "", r.n_so_far) for r in running_values(rows, ["k"], "part", ["at"], sums=("n",)).collect())
    assert got == [("", 1), ("", 3), ("a", 5), ("a", 11), ("a", 18)]
