"""Attributes passed along chains of processing runs, and runs that are blocked in between; all runs are made up for the tests."""

from __future__ import annotations

import random

import pytest
from sequential_models import submit
from test_rules import D, _run, rows

from furrow.operators import inheritance, processing
from furrow.plans import processing as plans
from furrow.schemas import SCHEMAS
from furrow.session import new_work_dir

OPERATIONS = ["Cleaning", "Grading", "Priming", "Pelleting", "Chemical Treatment"]


def versions(spark, runs, batches):
    runs, batches = rows(spark, "processing_run", runs), rows(spark, "seed_batch", batches)
    return inheritance.inherit_versions(processing.resolve_output_batches(runs, processing.allocate_output_batches(runs, batches)), batches)


def test_missing_flags_are_passed_on_as_missing(spark):
    stored = [{"name": "A", "item": "I", "is_organic": None, "is_gspp": True, "is_primed": None}, {"name": "B", "item": "I", "is_organic": True}]
    found = {r.out_batch: r.state for r in versions(spark, [
        _run("R1", 1, "Cleaning", "A"), _run("R2", 2, "Grading", "A-C"), _run("R3", 3, "Grading", "A-C-G", out="B"),
        _run("R4", 4, "Cleaning", "gone")], stored).collect()}
    for batch in ("A-C", "A-C-G", "B"):
        assert (found[batch].is_organic, found[batch].is_gspp, found[batch].is_primed) == (None, True, False)
    # A batch that is not stored has no values, and its flags are false.
    assert (found["gone-C"].is_organic, found["gone-C"].germination_percent) == (False, None)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    n, names = 300, []
    monkeypatch.setattr(inheritance, "written", lambda df, name, write=inheritance.written: (names.append(name), write(df, name))[1])
    stored = [{"name": "L0", "item": "I", "is_organic": True, "germination_percent": 88.0, "treatment_name": "T"}]
    runs = [_run(f"R{i}", i, "Priming" if i == 3 else "Cleaning", f"L{i}", out=f"L{i + 1}") for i in range(n)]
    found = {r.out_batch: r.state for r in versions(spark, runs, stored).collect()}
    assert all((s.is_organic, s.germination_percent, s.treatment_name) == (True, 88.0, "T") for s in found.values())
    assert {b for b, s in found.items() if s.is_primed} == {f"L{i + 1}" for i in range(3, n)}
    assert names.count("run-chains") <= 2 * 9  # 2 ** 9 links for the marks, and again for the names


@pytest.mark.parametrize("after", [False, True])
def test_blocked_runs_match_one_run_at_a_time(spark, after, monkeypatch):
    chance = random.Random(21 + after)
    monkeypatch.setattr(inheritance, "PART", 7)
    stored = {f"B{i}": {"name": f"B{i}", "item": "I", **{c: None for c in [*inheritance.COPIED, *inheritance.TREATMENT_FLAGS, "treatment_name"]},
                        "is_organic": i % 3 == 0, "is_pelleted": i % 3 == 1} for i in range(9)}
    runs, made = [], list(stored)
    for seq in range(32):
        source, target = chance.choice([*made, "gone"]), chance.choice([*made, None, None, f"N{seq}"])
        runs.append(_run(f"R{seq:02d}", seq, chance.choice(OPERATIONS), source, target, auto=chance.random() < 0.9))
        made += [target] if target and target not in made else []
    folder = new_work_dir(spark, "submitted")
    residents = ["B1", "B3"]  # a treated and an organic batch share the bin
    ledger = [{"entry_id": i, "item_code": "I", "batch_no": b, "warehouse": "W", "actual_qty": D("4")} for i, b in enumerate(residents)]
    for table, records in (("seed_batch", list(stored.values())), ("processing_run", runs), ("stock_ledger", ledger)):
        rows(spark, table, records).write.parquet(f"{folder}/{table}.parquet")
    result = plans.post_processing_runs(spark, folder, policy="Block", check_after_inheritance=after)
    expected = submit(runs, stored, residents, after)
    assert set(expected.values()) == {"posted", "blocked", "rejected"}
    assert {r.run: r.status for r in result.collect()} == expected


def test_organic_claims_against_treatment_and_origin(spark):
    folder = new_work_dir(spark, "claims")
    stored = [{"name": "O", "item": "I", "is_organic": True}, {"name": "N", "item": "I"}, {"name": "T", "item": "I", "is_organic": True, "is_chemically_treated": True}]
    # X is organic through O, but N went into it before; O-C and its child are clean; Y comes from treated T over two runs.
    runs = [_run("R1", 1, "Cleaning", "N", out="X"), _run("R2", 2, "Cleaning", "O", out="X"), _run("R3", 3, "Cleaning", "O"),
            _run("R4", 4, "Grading", "O-C"), _run("R5", 5, "Grading", "T"), _run("R6", 6, "Grading", "T-G", out="Y")]
    ledger = [{"entry_id": i, "item_code": "I", "batch_no": "T", "warehouse": w, "actual_qty": D("4")} for i, w in enumerate("VW")]
    line = {"docstatus": 1, "item_code": "I", "batch_no": "Y", "amount": D("1")}
    lines = [{**line, "invoice": "1", "idx": 1, "customer": "C", "qty": D("5")}, {**line, "invoice": "1", "idx": 1, "customer": "C", "qty": D("5")},
             {**line, "invoice": "2", "idx": 1, "customer": "C", "qty": D("-2")}, {**line, "invoice": "3", "idx": 1, "customer": "E", "qty": D("1"), "docstatus": 0}]
    for table, records in (("seed_batch", stored), ("processing_run", runs), ("stock_ledger", ledger), ("invoice_line", lines)):
        rows(spark, table, records).write.parquet(f"{folder}/{table}.parquet")
    assert {tuple(r) for r in plans.organic_claim_audit(spark, folder).collect()} == {
        ("T", True, 0, None, D("8"), D("0"), 0), ("T-G", True, 1, "T", D("0"), D("0"), 0),
        ("Y", True, 2, "T-G", D("0"), D("3"), 1), ("X", False, 1, "N", D("0"), D("0"), 0)}


def test_inherited_states_are_joined_without_broadcasts(spark):
    runs = spark.sql("SELECT concat('R', id) AS name, id AS seq, 'Cleaning' AS operation_type, concat('B', id) AS input_batch, "
                     "concat('B', id + 1) AS out_batch FROM range(4)")
    batches = spark.createDataFrame([{**dict.fromkeys(SCHEMAS["seed_batch"].names), "name": "B0", "is_primed": True}], SCHEMAS["seed_batch"])
    versions = inheritance.inherit_versions(runs, batches)
    assert "Broadcast" not in versions._jdf.queryExecution().executedPlan().toString()
    assert {r.out_batch: r.state.is_primed for r in versions.collect()} == dict.fromkeys(["B1", "B2", "B3", "B4"], True)
