"""Hand-worked cases for the rules' boundaries and quirks, on small rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from furrow.operators import catalog, inheritance, inventory, mixing, processing, sales
from furrow.schemas import SCHEMAS
from sequential_models import allocate, inherit

D = Decimal


def rows(spark, table, records):
    """A DataFrame of ``table`` from partial records (missing columns NULL)."""
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(full, schema)


def test_mixing_rule_table(spark):
    flags = ["is_organic", "is_chemically_treated", "is_pelleted", "is_primed", "is_coated"]
    combos = list(itertools.product([False, True], repeat=5))
    batches = [{"name": f"R{i}", "item": "I", **dict(zip(flags, c))} for i, c in enumerate(combos)]
    batches += [{"name": f"N{i}", "item": "I", **dict(zip(flags, c))} for i, c in enumerate(combos)]
    ledger = [{"entry_id": i, "item_code": "I", "batch_no": f"R{i}", "warehouse": "W", "actual_qty": D("1")}
              for i in range(32)]
    docs = [{"name": f"D{i}", "docstatus": 1,
             "items": [(1, "I", D("1"), None, "W", f"N{i}", False)]} for i in range(32)]
    b = rows(spark, "seed_batch", batches)
    bins = inventory.bin_contents(rows(spark, "stock_ledger", ledger), b)
    incoming = mixing.incoming_lines(rows(spark, "stock_entry", docs), b)
    conflicts = mixing.mixing_conflicts(incoming, bins)
    counts = {r["rule"]: r["count"] for r in conflicts.groupBy("rule").count().collect()}
    assert counts == {"R1": 256, "R2": 256, "R3": 448, "R4": 448}
    assert conflicts.select("document", "resident_batch").distinct().count() == 735


def test_mixing_cases_and_block_reports_first_pair(spark):
    b = rows(spark, "seed_batch", [
        {"name": "B1", "item": "IA", "is_organic": True},
        {"name": "B2", "item": "IA", "is_chemically_treated": True},
        {"name": "B3", "item": "IA", "is_chemically_treated": True, "is_pelleted": True},
        {"name": "B4", "item": "IA"},
        {"name": "B5", "item": "IX", "is_chemically_treated": True}])
    ledger = rows(spark, "stock_ledger", [
        {"entry_id": 1, "item_code": "IA", "batch_no": "B1", "warehouse": "W1", "actual_qty": D("100")},
        {"entry_id": 2, "item_code": "IA", "batch_no": "B1", "warehouse": "W1", "actual_qty": D("-40")},
        {"entry_id": 3, "item_code": "IA", "batch_no": "B1", "warehouse": "W1", "actual_qty": D("500"),
         "is_cancelled": True},
        {"entry_id": 4, "item_code": "IA", "batch_no": "B2", "warehouse": "W2", "actual_qty": D("10")},
        {"entry_id": 5, "item_code": "IA", "batch_no": "B3", "warehouse": "W2", "actual_qty": D("5")},
        {"entry_id": 6, "item_code": "IA", "batch_no": "B4", "warehouse": "W1", "actual_qty": D("8")},
        {"entry_id": 7, "item_code": "IX", "batch_no": "B5", "warehouse": "W1", "actual_qty": D("2")}])
    docs = rows(spark, "stock_entry", [
        {"name": "M1", "docstatus": 0, "items": [(1, "IA", D("1"), None, "W2", "B1", False)]},
        {"name": "M2", "docstatus": 1, "items": [(1, "IA", D("1"), None, "W1", "B3", False)]},
        {"name": "M3", "docstatus": 1, "items": [(1, "IA", D("1"), None, "W1", "B1", False)]},
        {"name": "M4", "docstatus": 1, "items": [(1, "IA", D("1"), None, "W2", "B4", False)]},
        {"name": "M5", "docstatus": 2, "items": [(1, "IA", D("1"), None, "W2", "B1", False)]}])
    incoming = mixing.incoming_lines(docs, b)
    bins = inventory.bin_contents(ledger, b)
    conflicts = mixing.mixing_conflicts(incoming, bins)
    got = sorted((r.document, r.resident_batch, r.rule) for r in conflicts.collect())
    assert got == [("M1", "B2", "R1"), ("M1", "B3", "R1"), ("M1", "B3", "R3"), ("M2", "B1", "R2"),
                   ("M2", "B1", "R4")]
    blocked = {r.document: r for r in mixing.mixing_verdict(incoming, bins, "Block").collect()}
    assert blocked["M1"].verdict == "block" and blocked["M1"].first_resident == "B2" and blocked["M1"].pairs == 2
    assert "B3" not in blocked["M1"].message
    assert blocked["M3"].verdict == "pass" and blocked["M3"].message is None
    assert "M5" not in blocked
    warned = {r.document: r for r in mixing.mixing_verdict(incoming, bins, "Warning").collect()}
    assert warned["M1"].verdict == "warn" and "B3" in warned["M1"].message
    assert mixing.mixing_verdict(incoming, bins, None).where("verdict = 'block'").count() == 2


def test_counted_conflicts_equal_the_listed_pairs(spark):
    import random
    chance = random.Random(3)
    flags = mixing.FLAGS
    b = rows(spark, "seed_batch", [{"name": f"B{i:02d}", "item": "I", **{f: chance.random() < 0.3 for f in flags}} for i in range(40)])
    ledger = rows(spark, "stock_ledger", [
        {"entry_id": i, "item_code": "I", "batch_no": f"B{chance.randrange(40):02d}", "warehouse": f"W{chance.randrange(3)}",
         "actual_qty": D("2")} for i in range(60)])
    docs = rows(spark, "stock_entry", [
        {"name": f"M{d}", "docstatus": 1, "items": [(i, "I", D("1"), None, f"W{chance.randrange(4)}", f"B{chance.randrange(40):02d}", False)
                                                    for i in range(1, 4)]} for d in range(30)])
    incoming, bins = mixing.incoming_lines(docs, b), inventory.bin_contents(ledger, b)
    listed = {}
    for r in mixing.mixing_conflicts(incoming, bins).collect():
        listed.setdefault((r.document, r.idx), []).append(r.resident_batch)
    counted = {(r.document, r.idx): (r.pairs, r.broken) for r in mixing.count_conflicts(incoming, bins).collect()}
    assert len(counted) == 90
    assert counted == {line: (len(set(listed.get(line, []))), len(listed.get(line, []))) for line in counted}
    first = {(r.document, r.idx): r.resident_batch for r in mixing.first_conflicts(incoming, bins).collect()}
    assert first == {line: min(residents) for line, residents in listed.items()}


def test_stock_balance_statuses(spark):
    b = rows(spark, "seed_batch", [
        {"name": "B1", "item": "IA", "is_organic": True, "next_retest_date": dt.date(2025, 12, 31)},
        {"name": "B2", "item": "IA", "is_chemically_treated": True, "next_retest_date": dt.date(2026, 1, 1)},
        {"name": "B3", "item": "IA", "is_pelleted": True, "next_retest_date": dt.date(2026, 1, 31)},
        {"name": "B4", "item": "IA", "next_retest_date": dt.date(2026, 2, 1)},
        {"name": "B5", "item": "IX"}])
    ledger = rows(spark, "stock_ledger", [
        {"entry_id": 1, "item_code": "IA", "batch_no": "B1", "warehouse": "W1", "actual_qty": D("100")},
        {"entry_id": 2, "item_code": "IA", "batch_no": "B1", "warehouse": "W1", "actual_qty": D("-40")},
        {"entry_id": 3, "item_code": "IA", "batch_no": "B2", "warehouse": "W2", "actual_qty": D("10")},
        {"entry_id": 4, "item_code": "IA", "batch_no": "B3", "warehouse": "W2", "actual_qty": D("5")},
        {"entry_id": 5, "item_code": "IA", "batch_no": "B4", "warehouse": "W1", "actual_qty": D("8")},
        {"entry_id": 6, "item_code": "IA", "batch_no": "B4", "warehouse": "W2", "actual_qty": D("3")},
        {"entry_id": 7, "item_code": "IA", "batch_no": "B4", "warehouse": "W2", "actual_qty": D("-3")},
        {"entry_id": 8, "item_code": "IX", "batch_no": "B5", "warehouse": "W1", "actual_qty": D("2")},
        {"entry_id": 9, "item_code": "IA", "batch_no": None, "warehouse": "W1", "actual_qty": D("9")}])
    items = rows(spark, "stock_item", [{"item_code": "IA"}, {"item_code": "IX"}])
    varieties = rows(spark, "seed_variety", [{"name": "VB", "linked_item": "IA", "seed_crop": "01"},
                                              {"name": "VA", "linked_item": "IA", "seed_crop": "02"}])
    out = inventory.stock_balance(ledger, b, items, varieties, dt.date(2026, 1, 1)).collect()
    got = [(r.batch, r.warehouse, float(r.qty), r.status, r.variety, r.is_treated) for r in out]
    assert got == [
        ("B5", "W1", 2.0, "No Test", None, False),
        ("B1", "W1", 60.0, "Retest Due", "VA", False),
        ("B2", "W2", 10.0, "Retest Soon", "VA", True),
        ("B3", "W2", 5.0, "Retest Soon", "VA", True),
        ("B4", "W1", 8.0, "OK", "VA", False)]


def test_processing_loss(spark):
    runs = rows(spark, "processing_run", [
        {"name": "A", "input_qty": D("100"), "output_qty": D("92"), "input_item": "I"},
        {"name": "B", "input_qty": D("100"), "output_qty": D("125"), "input_item": "I", "output_item": ""},
        {"name": "C", "input_qty": D("100"), "output_qty": D("0"), "waste_qty": D("7"), "loss_percent": 3.0,
         "input_item": "I", "output_item": "J"}])
    got = {r.name: (float(r.waste_qty), r.loss_percent, r.recomputed, r.output_item)
           for r in processing.validated_runs(runs).collect()}
    assert got == {"A": (8.0, 8.0, True, "I"), "B": (-25.0, -25.0, True, "I"), "C": (7.0, 3.0, False, "J")}


def _run(name, seq, op, inp, out=None, auto=True, docstatus=1):
    return {"name": name, "seq": seq, "operation_type": op, "input_batch": inp, "output_batch": out,
            "auto_create_batch": auto, "docstatus": docstatus, "input_item": "I", "input_qty": D("1"),
            "output_qty": D("1"), "warehouse": "W", "company": "C", "posting_date": dt.date(2025, 1, 1)}


def test_output_batch_names_fill_gaps(spark):
    b = rows(spark, "seed_batch", [{"name": n, "item": "I"} for n in ["L", "L-C", "L-C2", "L-C01"]])
    runs = rows(spark, "processing_run", [_run(f"R{i}", i, "Cleaning", "L") for i in (3, 1, 2)])
    got = {r.run: r.output_batch for r in processing.allocate_output_batches(runs, b).collect()}
    assert got == {"R1": "L-C1", "R2": "L-C3", "R3": "L-C4"}


def test_inheritance_chain_keeps_organic(spark):
    b = rows(spark, "seed_batch", [
        {"name": "L", "item": "I", "is_organic": True, "germination_percent": None, "treatment_name": "Y"},
        {"name": "X", "item": "I", "germination_percent": 90.0, "treatment_name": "X"}])
    runs = rows(spark, "processing_run", [
        _run("R1", 1, "Priming", "L"), _run("R2", 2, "Chemical Treatment", "L-PR"),
        _run("R3", 3, "Cleaning", "L-PR-T"), _run("R4", 4, "Cleaning", "L", out="X")])
    resolved = processing.resolve_output_batches(runs, processing.allocate_output_batches(runs, b))
    states = {r.batch: r for r in inheritance.final_batch_states(inheritance.inherit_versions(resolved, b)).collect()}
    last = states["L-PR-T-C"]
    assert last.is_organic and last.is_primed and last.is_chemically_treated and not last.is_pelleted
    assert states["X"].germination_percent is None and states["X"].treatment_name == "X"


def test_inheritance_matches_sequential_model(spark):
    import random
    rnd = random.Random(7)
    ops = ["Cleaning", "Grading", "Priming", "Pelleting", "Chemical Treatment", "Packaging", "Sorting"]
    base = {}
    for i in range(6):
        base[f"B{i}"] = {"name": f"B{i}", "item": "I", "germination_percent": rnd.choice([None, 80.0, 91.5]),
                         "purity_percent": None, "moisture_percent": None, "seed_vigor": rnd.choice([None, "High"]),
                         "lab_test_date": None, "next_retest_date": None, "treatment_name": rnd.choice([None, "", "T1"]),
                         "is_organic": rnd.choice([None, True, False]), "is_gspp": False, "is_pelleted": None,
                         "is_primed": rnd.choice([True, False]), "is_chemically_treated": False, "is_coated": None}
    runs, made = [], list(base)
    for s in range(40):
        inp = rnd.choice(made)
        explicit = rnd.random() < 0.25
        out = rnd.choice(made) if explicit else None
        r = _run(f"R{s:02d}", rnd.randrange(10 ** 6) * 100 + s, rnd.choice(ops), inp, out,
                 auto=rnd.random() < 0.9, docstatus=rnd.choice([0, 1, 1, 1, 2]))
        runs.append(r)
    alloc = allocate(runs, set(base))
    made_names = set(alloc.values())
    for r in runs:
        if rnd.random() < 0.5 and made_names:
            r["input_batch"] = rnd.choice(sorted(made_names))
    expected = inherit(runs, base)
    b = rows(spark, "seed_batch", list(base.values()))
    df = rows(spark, "processing_run", runs)
    resolved = processing.resolve_output_batches(df, processing.allocate_output_batches(df, b))
    got = {r.batch: r.asDict() for r in inheritance.final_batch_states(inheritance.inherit_versions(resolved, b)).collect()}
    assert set(got) == set(expected)
    for k, state in expected.items():
        for c, v in state.items():
            if c in got[k]:
                assert got[k][c] == v, (k, c)


def test_variety_identifier_examples(spark):
    classes = rows(spark, "seed_class", [
        {"code": "01", "level": "Crop"}, {"code": "01-004", "level": "Segment", "seed_crop": "01"},
        {"code": "01-004-01", "level": "Subsegment", "seed_segment": "01-004"}])
    v = rows(spark, "seed_variety", [
        {"name": "a", "variety_code": "X1", "seed_crop": "01", "seed_segment": "01-004", "seed_subsegment": "01-004-01"},
        {"name": "b", "variety_code": "X1", "seed_crop": "01", "seed_segment": "01-004", "variety_identifier": ""},
        {"name": "c", "variety_code": "X1", "seed_crop": "99", "seed_segment": "99-1"},
        {"name": "d", "variety_code": "X1", "variety_identifier": "KEEP"}])
    got = {r.name: (r.variety_identifier, r.computed) for r in catalog.variety_identifier(v, classes).collect()}
    assert got == {"a": ("01-01-004-01-X1", True), "b": ("01-01-004-000-X1", True),
                   "c": ("00-000-000-X1", True), "d": ("KEEP", False)}


def test_default_name_rule(spark):
    def names(*flags):
        return [(i + 1, "NL", f"N{i + 1}", None, f, None) for i, f in enumerate(flags)]
    v = rows(spark, "seed_variety", [
        {"name": "zero", "variety_name": "Old", "default_commercial_name": "Stale", "commercial_names": names(False, None)},
        {"name": "one", "variety_name": "Old", "commercial_names": names(False, True)},
        {"name": "two", "variety_name": "Old", "default_commercial_name": "D", "commercial_names": names(True, True)}])
    got = {r.name: (r.defaults, r.default_commercial_name, r.variety_name, r.outcome)
           for r in catalog.default_commercial_name(v).collect()}
    assert got == {"zero": (0, None, "Old", "cleared"), "one": (1, "N2", "N2", "set"),
                   "two": (2, "D", "Old", "error")}
    repaired = {(r.name, r.idx): (r.is_default, r.changed) for r in catalog.keep_one_default(v).collect()}
    assert repaired == {("two", 1): (False, True), ("two", 2): (True, False)}


def test_variety_performance_hand_case(spark):
    # Made-up invoices: S4 is a draft, S6 cancelled, IX has no variety, S5 falls before the year.
    lines = rows(spark, "invoice_line", [
        {"invoice": "S1", "idx": 1, "docstatus": 1, "company": "C", "territory": "North",
         "posting_date": dt.date(2025, 7, 1), "item_code": "IA", "qty": D("10"), "amount": D("100")},
        {"invoice": "S1", "idx": 2, "docstatus": 1, "company": "C", "territory": "North",
         "posting_date": dt.date(2025, 7, 1), "item_code": "IB", "qty": D("5"), "amount": D("200")},
        {"invoice": "S2", "idx": 1, "docstatus": 1, "company": "C", "territory": "South",
         "posting_date": dt.date(2026, 2, 28), "item_code": "IA", "qty": D("30"), "amount": D("360")},
        {"invoice": "S2", "idx": 1, "docstatus": 1, "company": "C", "territory": "South",
         "posting_date": dt.date(2026, 2, 28), "item_code": "IA", "qty": D("30"), "amount": D("360")},
        {"invoice": "S2", "idx": 2, "docstatus": 1, "company": "C", "territory": "South",
         "posting_date": dt.date(2026, 2, 28), "item_code": "IX", "qty": D("1"), "amount": D("999")},
        {"invoice": "S3", "idx": 1, "docstatus": 1, "company": "C", "territory": "North",
         "posting_date": dt.date(2026, 6, 30), "item_code": "IB", "qty": D("-5"), "amount": D("-150")},
        {"invoice": "S4", "idx": 1, "docstatus": 0, "company": "C", "posting_date": dt.date(2025, 9, 1),
         "item_code": "IA", "qty": D("99"), "amount": D("990")},
        {"invoice": "S5", "idx": 1, "docstatus": 1, "company": "C", "posting_date": dt.date(2025, 6, 30),
         "item_code": "IA", "qty": D("7"), "amount": D("63")},
        {"invoice": "S6", "idx": 1, "docstatus": 2, "company": "C", "posting_date": dt.date(2025, 10, 1),
         "item_code": "IA", "qty": D("50"), "amount": D("500")}])
    fy = spark.createDataFrame([("FY25", dt.date(2025, 7, 1), dt.date(2026, 6, 30), False)], SCHEMAS["fiscal_year"])
    items = rows(spark, "stock_item", [{"item_code": c} for c in ("IA", "IB", "IX")])
    v = rows(spark, "seed_variety", [{"name": "VA", "linked_item": "IA"}, {"name": "VB", "linked_item": "IB"},
                                      {"name": "VC"}])
    cond = sales.filter_sales(lines, fy, company="C", fiscal_year="FY25")
    report = sales.variety_performance(sales.posted_sales_lines(lines, cond), items, v).collect()
    assert [(r.variety, float(r.qty_sold), float(r.total_amount), r.avg_price) for r in report] == [
        ("VA", 40.0, 460.0, 11.5), ("VB", 0.0, 50.0, 0.0)]
    north = sales.filter_sales(lines, fy, company="C", fiscal_year="FY25", territory="North")
    by_t = sales.variety_performance(sales.posted_sales_lines(lines, north), items, v, by_territory=True).collect()
    assert [(r.territory, r.variety, float(r.qty_sold), r.avg_price) for r in by_t] == [
        ("North", "VA", 10.0, 10.0), ("North", "VB", 0.0, 0.0)]
    total = sales.performance_total(sales.variety_performance(sales.posted_sales_lines(lines, cond), items, v,
                                                              ordered=False)).first()
    assert (float(total.qty_sold), float(total.total_amount)) == (40.0, 510.0)
    unknown = sales.filter_sales(lines, fy, company="C", fiscal_year="FY99")
    assert sales.posted_sales_lines(lines, unknown).count() == 0


def test_upsert_is_idempotent(spark):
    from furrow.sources.snapshots import upsert_table
    cur = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "n")], "k string, v int, w string")
    ch = spark.createDataFrame([("b", 20), ("c", 30), (None, 33)], "k string, v int")
    once = upsert_table(cur, ch, ["k"])
    twice = upsert_table(once, ch, ["k"])
    expected = [("a", 1, "x"), ("b", 20, "y"), ("c", 30, None), (None, 33, "n")]

    def key(r):
        return (r[0] is None, r[0] or "")

    assert sorted(map(tuple, once.collect()), key=key) == sorted(expected, key=key)
    assert sorted(map(tuple, twice.collect()), key=key) == sorted(expected, key=key)


def test_number_within_groups_matches_window(spark):
    from pyspark.sql import Window

    from furrow.operators.documents import number_within_groups
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("o"))
    df = df.unionByName(spark.range(0, 20000).select(F.lit(9).alias("g"), F.col("id").alias("o"))).repartition(7)
    got = number_within_groups(df, ["g"], ["o"], "rn")
    want = df.withColumn("rn2", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    diff = got.join(want, ["g", "o"]).where(F.col("rn") != F.col("rn2")).count()
    assert diff == 0 and got.count() == df.count()


def test_post_runs_blocks_conflicting_output_and_skips_its_writes(spark, tmp_path_factory):
    import furrow.plans.processing as plans
    from furrow.session import work_area
    base = [{"name": "L", "item": "I", "is_organic": True}, {"name": "X", "item": "I", "is_chemically_treated": True},
            {"name": "T", "item": "I", "is_chemically_treated": True}]
    runs = [_run("R1", 1, "Priming", "L"), _run("R2", 2, "Cleaning", "X", out="L-PR"), _run("R3", 3, "Grading", "L")]
    ledger = [{"entry_id": 1, "item_code": "I", "batch_no": "T", "warehouse": "W", "actual_qty": D("4"),
               "company": "C", "posting_datetime": dt.datetime(2024, 1, 1), "voucher_no": "V", "voucher_type": "S",
               "creation": dt.datetime(2024, 1, 1)}]
    folder = f"{work_area(spark)}/post-{tmp_path_factory.mktemp('p').name}"
    rows(spark, "seed_batch", base).write.parquet(f"{folder}/seed_batch.parquet")
    rows(spark, "processing_run", runs).write.parquet(f"{folder}/processing_run.parquet")
    rows(spark, "stock_ledger", ledger).write.parquet(f"{folder}/stock_ledger.parquet")
    block = {r.run: r.status for r in plans.post_processing_runs(spark, folder, policy="Block").collect()}
    assert block == {"R1": "posted", "R2": "blocked", "R3": "posted"}
    warn = {r.run: r.status for r in plans.post_processing_runs(spark, folder, policy="Warning").collect()}
    assert warn == {"R1": "posted", "R2": "warned", "R3": "posted"}


def test_output_batch_names_match_sequential_model(spark):
    import random
    rnd = random.Random(11)
    ops = ["Cleaning", "Grading", "Priming", "Pelleting", "Chemical Treatment", "Packaging", "Drying"]
    suffix = {"Cleaning": "C", "Grading": "G", "Priming": "PR", "Pelleting": "PL", "Chemical Treatment": "T",
              "Packaging": "PK"}
    existing, runs = set(), []
    for i in range(60):
        lot, op = f"LOT-{i:03d}", rnd.choice(ops)
        base = f"{lot}-{suffix.get(op, 'P')}"
        existing.add(lot)
        for tail in rnd.sample(["", "1", "2", "3", "5", "01", "0", "10", "-1", "x"], rnd.randrange(0, 5)):
            existing.add(base + tail)
        for _ in range(rnd.randrange(1, 6)):
            runs.append(_run(f"R{len(runs):03d}", rnd.randrange(10 ** 6) * 1000 + len(runs), op, lot,
                             out=rnd.choice([None, None, None, "", f"{lot}-EXPLICIT"]),
                             auto=rnd.random() < 0.85, docstatus=rnd.choice([0, 1, 1, 2])))
    expected = allocate(runs, existing)
    b = rows(spark, "seed_batch", [{"name": n, "item": "I"} for n in sorted(existing)])
    got = {r.run: r.output_batch for r in processing.allocate_output_batches(rows(spark, "processing_run", runs), b)
           .collect()}
    assert got == expected


def test_posting_then_cancelling_restores_balances(spark, data_root):
    import os

    from furrow.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    runs = t.processing_run
    resolved = processing.resolve_output_batches(runs, processing.allocate_output_batches(runs, t.seed_batch))
    entries = processing.repack_entries(resolved)
    deltas = processing.ledger_deltas(entries).withColumn("entry_id", -F.monotonically_increasing_id() - 1)
    posted = t.stock_ledger.unionByName(deltas, allowMissingColumns=True)
    cancelled_runs = entries.select(F.col("run").alias("name"), "stock_entry").distinct().join(
        runs.drop("stock_entry"), "name").withColumn("docstatus", F.lit(2))
    _, after = processing.cancel_processing_runs(cancelled_runs, posted)

    def balances(ledger):
        return sorted(map(tuple, inventory.bin_contents(ledger, t.seed_batch).collect()), key=str)

    assert balances(after) == balances(t.stock_ledger)


def test_output_mixing_check_matches_replay(spark, data_root):
    import os

    import pyarrow.parquet as pq

    import furrow.plans.processing as plans
    from compare import duck
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    runs = pq.read_table(os.path.join(folder, "processing_run.parquet")).to_pylist()
    base = {b["name"]: b for b in pq.read_table(os.path.join(folder, "seed_batch.parquet")).to_pylist()}
    states: dict = {}
    inherit(runs, base, states)
    bins = duck(folder).execute("""
        SELECT l.item_code, l.warehouse, l.batch_no, any_value(COALESCE(b.is_organic, false)),
               any_value(COALESCE(b.is_chemically_treated, false)),
               any_value(COALESCE(b.is_pelleted, false) OR COALESCE(b.is_primed, false) OR COALESCE(b.is_coated, false))
        FROM stock_ledger l JOIN seed_batch b ON b.name = l.batch_no WHERE NOT COALESCE(l.is_cancelled, false)
        GROUP BY ALL HAVING SUM(l.actual_qty) > 0""").fetchall()
    expected = set()
    for r in runs:
        if r["name"] not in states:
            continue
        out_b, st = states[r["name"]]
        item = r["output_item"] or r["input_item"]
        org, chem = st["is_organic"], st["is_chemically_treated"]
        phys = st["is_pelleted"] or st["is_primed"] or st["is_coated"]
        for b_item, wh, batch, r_org, r_chem, r_phys in bins:
            if b_item != item or wh != r["warehouse"] or batch == out_b:
                continue
            for rule, fires in (("R1", org and r_chem), ("R2", chem and r_org), ("R3", org and r_phys),
                                ("R4", phys and r_org)):
                if fires:
                    expected.add((r["name"], batch, rule))
    got = {(x.run, x.resident_batch, x.rule) for x in plans.run_output_mixing_check(spark, folder).collect()}
    assert got == expected and expected


def test_fiscal_month_window_against_calendar(spark):
    import calendar

    from furrow.functions.columns import fiscal_month_window
    from furrow.schemas import MONTHS
    cases = []
    for start in (dt.date(2024, 7, 1), dt.date(2024, 1, 1), dt.date(2023, 10, 15), dt.date(2024, 2, 29)):
        end = dt.date(start.year + 1, start.month, 1) - dt.timedelta(days=1)
        for month in MONTHS + ["", None, "january", "Febuary"]:
            cases.append((month, start, end))
    df = spark.createDataFrame(cases, "month string, s date, e date")
    f, t, whole = fiscal_month_window(F.col("month"), F.col("s"), F.col("e"))
    got = [(r.month, r.s, r.f, r.t, r.w) for r in df.select("month", "s", f.alias("f"), t.alias("t"),
                                                             whole.alias("w")).collect()]
    for month, start, first, last, w in got:
        if month in MONTHS:
            m = MONTHS.index(month) + 1
            end = dt.date(start.year + 1, start.month, 1) - dt.timedelta(days=1)
            year = start.year if m >= start.month else end.year
            assert (first, last, w) == (dt.date(year, m, 1), dt.date(year, m, calendar.monthrange(year, m)[1]), False)
        else:
            assert w and first == start


def test_post_runs_creates_batches_for_the_output_item(spark, tmp_path_factory):
    import furrow.plans.processing as plans
    from furrow.session import work_area
    folder = f"{work_area(spark)}/post-items-{tmp_path_factory.mktemp('q').name}"
    rows(spark, "seed_batch", [{"name": "L", "item": "I", "is_organic": True}]).write.parquet(
        f"{folder}/seed_batch.parquet")
    run = _run("R1", 1, "Priming", "L")
    run["output_item"] = "J"
    rows(spark, "processing_run", [run]).write.parquet(f"{folder}/processing_run.parquet")
    rows(spark, "stock_ledger", []).write.parquet(f"{folder}/stock_ledger.parquet")
    out = f"{folder}/out"
    plans.post_processing_runs(spark, folder, out_dir=out).collect()
    batches = {r.name: r for r in spark.read.parquet(f"{out}/seed_batch").collect()}
    assert batches["L-PR"].item == "J" and batches["L-PR"].is_primed and batches["L-PR"].is_organic
    assert batches["L"].item == "I"
    deltas = sorted((r.batch_no, float(r.actual_qty)) for r in spark.read.parquet(f"{out}/stock_ledger_delta").collect())
    assert deltas == [("L", -1.0), ("L-PR", 1.0)]


def test_cancel_runs_counts_and_cancels_their_entries(spark):
    runs = rows(spark, "processing_run", [
        {**_run("R1", 1, "Cleaning", "L", docstatus=2), "stock_entry": "E1"},
        {**_run("R2", 2, "Cleaning", "L", docstatus=2), "stock_entry": ""},
        {**_run("R3", 3, "Cleaning", "L", docstatus=1), "stock_entry": "E3"}])
    t0 = dt.datetime(2025, 1, 1)
    ledger = rows(spark, "stock_ledger", [
        {"entry_id": 1, "voucher_no": "E1", "actual_qty": D("-5"), "posting_datetime": t0},
        {"entry_id": 2, "voucher_no": "E1", "actual_qty": D("4"), "posting_datetime": t0},
        {"entry_id": 3, "voucher_no": "E1", "actual_qty": D("9"), "is_cancelled": True, "posting_datetime": t0},
        {"entry_id": 4, "voucher_no": "E3", "actual_qty": D("1"), "posting_datetime": t0}])
    per_run, new_ledger = processing.cancel_processing_runs(runs, ledger)
    assert [(r.run, r.stock_entry, r.ledger_rows) for r in per_run.collect()] == [("R1", "E1", 2)]
    flags = {r.entry_id: r.is_cancelled for r in new_ledger.collect()}
    assert flags == {1: True, 2: True, 3: True, 4: None}


def test_hierarchy_shared_items_and_entity_links(spark):
    from furrow.operators import validation
    classes = rows(spark, "seed_class", [
        {"code": "01", "level": "Crop"}, {"code": "02", "level": "Crop"},
        {"code": "01-004", "level": "Segment", "seed_crop": "01"},
        {"code": "01-004-01", "level": "Subsegment", "seed_segment": "01-004"},
        {"code": "02-007", "level": "Segment", "seed_crop": "02"}])
    varieties = rows(spark, "seed_variety", [
        {"name": "ok", "seed_crop": "01", "seed_segment": "01-004", "seed_subsegment": "01-004-01", "linked_item": "I1"},
        {"name": "crossed", "seed_crop": "02", "seed_segment": "01-004", "seed_subsegment": "", "linked_item": "I1"},
        {"name": "wrong_sub", "seed_crop": "02", "seed_segment": "02-007", "seed_subsegment": "01-004-01",
         "linked_item": "I2"},
        {"name": "alone", "seed_crop": "01", "seed_segment": "01-004", "linked_item": ""}])
    got = sorted(map(tuple, validation.check_hierarchy(varieties, classes).collect()))
    assert got == [("crossed", "segment_not_in_crop", "01-004"), ("wrong_sub", "subsegment_not_in_segment", "01-004-01")]
    shared = [(r.item_code, list(r.varieties), r["count"]) for r in catalog.shared_linked_items(varieties).collect()]
    assert shared == [("I1", ["crossed", "ok"], 2)]
    customers = rows(spark, "farm_customer", [{"name": "C1", "territory": "North"}])
    lines = rows(spark, "invoice_line", [{"invoice": "S1", "idx": 1, "company": "Acme", "customer": "C1",
                                          "item_code": "I1"}])
    forecasts = rows(spark, "sales_forecast", [{"name": "F1", "sales_person": "Ann", "forecast_items": []}])
    plans = rows(spark, "target_plan", [
        {"name": f"P{i}", "target_for": kind, "target_entity": ent, "target_items": []}
        for i, (kind, ent) in enumerate([("Customer", "C1"), ("Customer", "North"), ("Territory", "North"),
                                         ("Company", "Acme"), ("Sales Person", "Ann"), ("Sales Person", "Bob")])])
    items = rows(spark, "stock_item", [{"item_code": "I1"}, {"item_code": "I2"}])
    batches = rows(spark, "seed_batch", [{"name": "B", "item": "I9"}])
    links = sorted(map(tuple, validation.check_links(varieties, classes, items, batches, lines, customers, forecasts,
                                                     plans).collect()))
    assert links == [("seed_batch.item", "B", "I9"), ("target_plan.target_entity", "P1", "North"),
                     ("target_plan.target_entity", "P5", "Bob")]


def test_consolidation_hand_case(spark):
    from furrow.operators import planning
    forecasts = rows(spark, "sales_forecast", [
        {"name": "F1", "fiscal_year": "FY25", "customer": "C1", "docstatus": 1, "forecast_items": [
            (1, "VA", None, None, D("12"), D("10"), None, None),
            (2, "VB", None, None, D("4"), None, None, None),
            (3, "VC", None, None, D("2"), D("5"), None, None)]}])
    plans = rows(spark, "target_plan", [
        {"name": "P1", "fiscal_year": "FY25", "target_for": "Customer", "target_entity": "C1", "docstatus": 0,
         "target_items": [(1, "VA", None, "July", D("20"), D("200"), None, None),
                          (2, "VA", None, "February", D("20"), D("200"), None, None)]}])
    selection = planning.customer_plan_selection(plans, forecasts)
    got = sorted((r.idx, r.seed_variety, r.month, float(r.target_qty), float(r.target_amount))
                 for r in planning.consolidate_forecasts(plans, forecasts, selection).collect())
    assert got == [(1, "VA", "July", 32.0, 320.0), (2, "VA", "February", 20.0, 200.0), (3, "VB", None, 4.0, 0.0),
                   (4, "VC", None, 2.0, 10.0)]
    doc = planning.consolidated_plans(plans, planning.consolidate_forecasts(plans, forecasts, selection)).first()
    assert (float(doc.total_target_qty), float(doc.total_target_amount)) == (58.0, 530.0)


def _planning_case(spark):
    def line(inv, idx, cust, terr, day, status, item, qty, amount):
        return {"invoice": inv, "idx": idx, "docstatus": status, "company": "C", "customer": cust, "territory": terr,
                "posting_date": day, "item_code": item, "qty": D(qty), "amount": D(amount)}
    # Made-up invoices: S4 is a draft, S6 cancelled, IX has no variety, S5 falls in the year before.
    lines = rows(spark, "invoice_line", [
        line("S1", 1, "C1", "North", dt.date(2025, 7, 1), 1, "IA", "10", "100"),
        line("S1", 2, "C1", "North", dt.date(2025, 7, 1), 1, "IB", "5", "200"),
        line("S2", 1, "C2", "South", dt.date(2026, 2, 28), 1, "IA", "30", "360"),
        line("S2", 2, "C2", "South", dt.date(2026, 2, 28), 1, "IX", "1", "999"),
        line("S3", 1, "C1", "North", dt.date(2026, 6, 30), 1, "IB", "-5", "-150"),
        line("S4", 1, "C1", "North", dt.date(2025, 9, 1), 0, "IA", "99", "990"),
        line("S5", 1, "C1", "North", dt.date(2025, 6, 30), 1, "IA", "7", "63"),
        line("S6", 1, "C1", "North", dt.date(2025, 10, 1), 2, "IA", "50", "500")])
    fy = spark.createDataFrame([("FY24", dt.date(2024, 7, 1), dt.date(2025, 6, 30), False),
                                ("FY25", dt.date(2025, 7, 1), dt.date(2026, 6, 30), False)], SCHEMAS["fiscal_year"])
    v = rows(spark, "seed_variety", [{"name": "VA", "linked_item": "IA"}, {"name": "VB", "linked_item": "IB"},
                                      {"name": "VC"}])
    return sales.posted_sales_lines(lines), fy, v


def test_last_year_and_target_actuals_hand_case(spark):
    from furrow.operators import planning
    sold, fy, v = _planning_case(spark)
    items = [(1, "VA", D("1"), D("1"), D("12"), D("10"), None, None), (2, "VB", D("1"), D("1"), D("4"), None, None, None),
             (3, "VC", D("1"), D("1"), D("2"), D("5"), None, None)]
    forecasts = rows(spark, "sales_forecast", [
        {"name": "F1", "fiscal_year": "FY25", "customer": "C1", "docstatus": 1, "forecast_items": items},
        {"name": "F0", "fiscal_year": "FY24", "customer": "C1", "docstatus": 1, "forecast_items": items}])
    got = {(r.forecast, r.seed_variety): (r.outcome, float(r.last_year_qty), float(r.last_year_amount))
           for r in planning.last_year_actuals(forecasts, v, sold, fy).collect()}
    assert got == {("F1", "VA"): ("computed", 7.0, 63.0), ("F1", "VB"): ("computed", 0.0, 0.0),
                   ("F1", "VC"): ("kept", 1.0, 1.0), ("F0", "VA"): ("kept", 1.0, 1.0),
                   ("F0", "VB"): ("kept", 1.0, 1.0), ("F0", "VC"): ("kept", 1.0, 1.0)}
    totals = {r.forecast: (float(r.total_suggested_qty), float(r.total_expected_amount))
              for r in planning.forecast_totals(forecasts).collect()}
    assert totals["F1"] == (18.0, 130.0)
    plans = rows(spark, "target_plan", [
        {"name": "P1", "fiscal_year": "FY25", "target_for": "Territory", "target_entity": "North", "docstatus": 0,
         "target_items": [(1, "VA", None, "July", D("20"), D("200"), None, None),
                          (2, "VA", None, "February", D("20"), D("200"), None, None)]}])
    plain = planning.target_actuals(plans, v, sold, fy)
    assert sorted((r.idx, float(r.actual_qty), float(r.actual_amount)) for r in plain.collect()) == [
        (1, 40.0, 460.0), (2, 40.0, 460.0)]
    band = planning.target_achievement(plans, plain).first()
    assert abs(band.achievement_percent - 230.0) < 1e-9 and (band.band, band.label) == ("green", "230.0%")
    scoped = planning.scoped_target_actuals(plans, v, sold, fy)
    assert sorted((r.idx, float(r.actual_qty), float(r.actual_amount)) for r in scoped.collect()) == [
        (1, 10.0, 100.0), (2, 0.0, 0.0)]
    band = planning.target_achievement(plans, scoped).first()
    assert abs(band.achievement_percent - 25.0) < 1e-9 and band.band == "red"


def test_sync_inserts_for_missing_items_and_describes(spark):
    classes = rows(spark, "seed_class", [{"code": "01", "class_name": "Tomato", "level": "Crop"},
                                         {"code": "01-004", "class_name": "Cherry", "level": "Segment"}])
    items = rows(spark, "stock_item", [{"item_code": "I1", "item_name": "old", "item_group": "Tomato",
                                        "stock_uom": "Gram"}])
    varieties = rows(spark, "seed_variety", [
        {"name": "01-01-004-000-A", "variety_identifier": "01-01-004-000-A", "variety_name": "Alpha",
         "seed_crop": "01", "seed_segment": "01-004", "lifecycle_stage": "Trial", "linked_item": "I1"},
        {"name": "01-01-004-000-B", "variety_identifier": "01-01-004-000-B", "variety_name": "Beta",
         "seed_crop": "01", "seed_segment": "01-004", "resistances": "", "linked_item": "GONE"},
        {"name": "new-seed-variety-1", "variety_identifier": "", "variety_name": "Draft", "linked_item": "I1"}])
    got = {r.item_code: r for r in catalog.sync_items(varieties, classes, items).collect()}
    assert set(got) == {"I1", "01-01-004-000-B"}
    assert got["I1"].action == "update" and got["I1"].stock_uom == "Gram" and got["I1"].item_group == "Tomato"
    assert got["I1"].description == "Variety: Alpha\nCrop: Tomato\nSegment: Cherry\nStage: Trial"
    new = got["01-01-004-000-B"]
    assert (new.action, new.item_name, new.stock_uom, new.item_group) == ("insert", "Beta", "Kg", "Tomato")
    relinked = {r.name: r.linked_item for r in catalog.relinked_varieties(
        varieties, catalog.sync_items(varieties, classes, items)).collect()}
    assert relinked["01-01-004-000-B"] == "01-01-004-000-B" and relinked["01-01-004-000-A"] == "I1"


def test_running_and_month_end_balances(spark):
    t = dt.datetime
    ledger = rows(spark, "stock_ledger", [
        {"entry_id": 1, "item_code": "I", "batch_no": "B", "warehouse": "W", "actual_qty": D("5"),
         "posting_datetime": t(2026, 1, 10, 9)},
        {"entry_id": 3, "item_code": "I", "batch_no": "B", "warehouse": "W", "actual_qty": D("-8"),
         "posting_datetime": t(2026, 1, 12, 9)},
        {"entry_id": 2, "item_code": "I", "batch_no": "B", "warehouse": "W", "actual_qty": D("4"),
         "posting_datetime": t(2026, 1, 12, 9)},
        {"entry_id": 4, "item_code": "I", "batch_no": "B", "warehouse": "W", "actual_qty": D("-2"),
         "posting_datetime": t(2026, 4, 2, 9)},
        {"entry_id": 5, "item_code": "I", "batch_no": "B", "warehouse": "W", "actual_qty": D("50"),
         "is_cancelled": True, "posting_datetime": t(2026, 2, 1)},
        {"entry_id": 6, "item_code": "I", "batch_no": "K", "warehouse": "W", "actual_qty": D("1"),
         "posting_datetime": t(2026, 5, 1)},
        {"entry_id": 7, "item_code": "I", "batch_no": "K", "warehouse": "W", "actual_qty": D("-1"),
         "posting_datetime": t(2026, 5, 3)}])
    neg = inventory.negative_bin_balances(ledger).collect()
    assert [(r.batch_no, r.first_negative_at, float(r.min_balance), float(r.final_qty)) for r in neg] == [
        ("B", t(2026, 4, 2, 9), -1.0, -1.0)]
    batches = rows(spark, "seed_batch", [{"name": "B", "item": "I"}, {"name": "K", "item": "I"}])
    closing = sorted((r.batch_no, r.month_end, float(r.closing_qty))
                     for r in inventory.monthly_closing_stock(ledger, batches, "2026-06-01").collect())
    assert closing == [("B", dt.date(2026, 1, 31), 1.0), ("B", dt.date(2026, 2, 28), 1.0),
                       ("B", dt.date(2026, 3, 31), 1.0), ("B", dt.date(2026, 4, 30), -1.0),
                       ("B", dt.date(2026, 5, 31), -1.0), ("B", dt.date(2026, 6, 30), -1.0)]


def test_series_names_continue_from_highest(spark):
    from furrow.operators import search
    t = dt.datetime
    docs = rows(spark, "sales_forecast", [
        {"name": "SF-2024-00007", "docstatus": 1, "modified": t(2024, 1, 1)},
        {"name": "SF-2024-123456", "docstatus": 2, "modified": t(2024, 1, 1)},
        {"name": "SF-2023-00002", "docstatus": 1, "modified": t(2023, 1, 1)},
        {"name": "draft-b", "docstatus": 0, "modified": t(2024, 3, 1)},
        {"name": "draft-a", "docstatus": 0, "modified": t(2024, 3, 1)},
        {"name": "draft-c", "docstatus": 0, "modified": t(2025, 1, 1)}])
    got = {r.name: r.new_name for r in search.assign_series_names(
        docs, "SF-", F.col("docstatus") == 0, F.col("modified")).collect()}
    assert got == {"draft-a": "SF-2024-123457", "draft-b": "SF-2024-123458", "draft-c": "SF-2025-00001"}


def test_cooperative_member_findings(spark):
    customers = rows(spark, "farm_customer", [
        {"name": "COOP", "is_cooperative": True, "members": [("M1", "Member one", None)]},
        {"name": "OTHER", "is_cooperative": True, "members": [("M9", "Member nine", None)]},
        {"name": "FARM", "is_cooperative": None, "members": []}])
    lines = rows(spark, "invoice_line", [
        {"invoice": "A", "idx": 1, "customer": "COOP", "cooperative_member": ""},
        {"invoice": "A", "idx": 2, "customer": "COOP", "cooperative_member": ""},
        {"invoice": "B", "idx": 1, "customer": "COOP", "cooperative_member": "M9"},
        {"invoice": "C", "idx": 1, "customer": "COOP", "cooperative_member": "M1"},
        {"invoice": "D", "idx": 1, "customer": "FARM", "cooperative_member": "M1"},
        {"invoice": "E", "idx": 1, "customer": "NOBODY", "cooperative_member": None}])
    got = {r.invoice: (r.is_cooperative, r.finding, r.resolved_member)
           for r in sales.cooperative_member_check(lines, customers).collect()}
    assert got == {"A": (True, "missing_member", None), "B": (True, "foreign_member", None),
                   "C": (True, "ok", "M1"), "D": (False, "cleared", None), "E": (False, "ok", None)}


def test_expired_batch_sales_flags_only_past_retest(spark):
    b = rows(spark, "seed_batch", [{"name": "B1", "item": "I", "next_retest_date": dt.date(2025, 3, 1)},
                                   {"name": "B2", "item": "I", "next_retest_date": None}])
    lines = rows(spark, "invoice_line", [
        {"invoice": "S1", "idx": 1, "docstatus": 1, "batch_no": "B1", "posting_date": dt.date(2025, 3, 11)},
        {"invoice": "S1", "idx": 1, "docstatus": 1, "batch_no": "B1", "posting_date": dt.date(2025, 3, 11)},
        {"invoice": "S2", "idx": 1, "docstatus": 1, "batch_no": "B1", "posting_date": dt.date(2025, 3, 1)},
        {"invoice": "S3", "idx": 1, "docstatus": 1, "batch_no": "B2", "posting_date": dt.date(2025, 3, 11)},
        {"invoice": "S4", "idx": 1, "docstatus": 0, "batch_no": "B1", "posting_date": dt.date(2025, 4, 1)},
        {"invoice": "S5", "idx": 1, "docstatus": 1, "batch_no": "B9", "posting_date": dt.date(2025, 4, 1)}])
    sold = sales.posted_sales_lines(lines, F.col("batch_no").isNotNull(), ["batch_no", "posting_date"])
    got = [(r.invoice, r.days_overdue, r.severity) for r in sales.expired_batch_sales(sold, b, "Block").collect()]
    assert got == [("S1", 10, "Block")]


def test_search_ignores_case_and_keeps_wildcards(spark):
    from furrow.operators import search
    v = rows(spark, "seed_variety", [{"name": "a", "variety_name": "Kalima"}, {"name": "b", "variety_code": "XKA1"},
                                      {"name": "c", "variety_name": "Kálma"}, {"name": "d"}])
    lower = sorted(r.name for r in search.search_master(v, "ka").collect())
    upper = sorted(r.name for r in search.search_master(v, "KA").collect())
    assert lower == upper == ["a", "b"]
    b = rows(spark, "seed_batch", [{"name": f"LOT-{i:02d}", "batch_id": f"SUP_{i}", "item": "I"} for i in range(30)]
             + [{"name": "LOT-99", "item": "J"}])
    page = search.search_batches(b, "I", "lot-0", start=5, page_len=3).collect()
    assert [(r.position, r.name) for r in page] == [(6, "LOT-05"), (7, "LOT-06"), (8, "LOT-07")]
    assert search.search_batches(b, "I", "sup_2_", 0, 20).count() == 10
    assert search.search_batches(b, "I", "sup__", 0, 20).count() == 20
    assert search.search_batches(b, None, "lot", 0, 20).count() == 0


def test_blocked_run_leaves_its_batch_as_it_was_for_later_runs(spark, tmp_path_factory):
    import furrow.plans.processing as plans
    from furrow.session import work_area
    # B is organic and shares its bin with treated stock. R1 would make it neutral, but is blocked.
    base = [{"name": "B", "item": "I", "is_organic": True}, {"name": "N", "item": "I"},
            {"name": "T", "item": "I", "is_chemically_treated": True}]
    runs = [_run("R1", 1, "Cleaning", "N", out="B"), _run("R2", 2, "Cleaning", "N", out="B")]
    ledger = [{"entry_id": 1, "item_code": "I", "batch_no": "T", "warehouse": "W", "actual_qty": D("4"),
               "company": "C", "posting_datetime": dt.datetime(2024, 1, 1), "voucher_no": "V", "voucher_type": "S",
               "creation": dt.datetime(2024, 1, 1)}]
    folder = f"{work_area(spark)}/post-{tmp_path_factory.mktemp('p').name}"
    rows(spark, "seed_batch", base).write.parquet(f"{folder}/seed_batch.parquet")
    rows(spark, "processing_run", runs).write.parquet(f"{folder}/processing_run.parquet")
    rows(spark, "stock_ledger", ledger).write.parquet(f"{folder}/stock_ledger.parquet")
    status = {r.run: r.status for r in plans.post_processing_runs(spark, folder, policy="Block").collect()}
    assert status == {"R1": "blocked", "R2": "blocked"}
    status = {r.run: r.status for r in plans.post_processing_runs(spark, folder, policy="Warning").collect()}
    assert status == {"R1": "warned", "R2": "posted"}


def test_consolidation_recomputes_totals_of_chosen_plans_only(spark):
    from furrow.operators import planning
    plans = rows(spark, "target_plan", [
        {"name": "P1", "total_actual_qty": D("0"), "achievement_percent": 0.0, "target_items": [
            (1, "VA", None, None, D("1"), D("190"), D("5"), D("50"))]},
        {"name": "P2", "total_target_qty": D("7"), "total_target_amount": D("8"), "target_items": [
            (1, "VA", None, None, D("10"), D("100"), None, None)]}])
    forecasts = rows(spark, "sales_forecast", [{"name": "F", "forecast_items": [
        (1, "VA", None, None, D("1"), D("10"), None, None)]}])
    selection = spark.createDataFrame([("P1", "F", "F")], "plan string, forecast string, seq string")
    docs = {r.name: r for r in planning.consolidated_plans(
        plans, planning.consolidate_forecasts(plans, forecasts, selection)).collect()}
    totals = [docs["P1"][f"total_{k}"] for k in ("target_qty", "target_amount", "actual_qty", "actual_amount")]
    assert [float(t) for t in totals] == [2.0, 200.0, 5.0, 50.0] and docs["P1"].achievement_percent == 25.0
    assert (docs["P2"].total_target_qty, docs["P2"].total_target_amount) == (D("7"), D("8"))
