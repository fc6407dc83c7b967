"""Data checks: hierarchy, dangling links, declared constraints, and one violations table.

Each check is an anti-join or a per-row predicate over whole tables; the
report unions every check into the shared violation shape
``(table, name, idx, rule, severity, message)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import is_blank, not_blank
from furrow.operators.documents import unnest_lines
from furrow.schemas import LIFECYCLE_STAGES, MONTHS, OPERATION_TYPES, PLAN_STATUSES, TARGET_FOR
from furrow.sources.snapshots import written


def check_hierarchy(varieties: DataFrame, classes: DataFrame) -> DataFrame:
    """Varieties whose segment is not in their crop, or subsegment not in their segment."""
    seg = classes.where(F.col("level") == "Segment").select(
        F.col("code").alias("seed_segment"), F.col("seed_crop"))
    sub = classes.where(F.col("level") == "Subsegment").select(
        F.col("code").alias("seed_subsegment"), F.col("seed_segment"))
    bad_seg = varieties.join(F.broadcast(seg), ["seed_segment", "seed_crop"], "left_anti").select(
        "name", F.lit("segment_not_in_crop").alias("rule"), F.col("seed_segment").alias("value"))
    bad_sub = varieties.where(not_blank("seed_subsegment")).join(
        F.broadcast(sub), ["seed_subsegment", "seed_segment"], "left_anti").select(
        "name", F.lit("subsegment_not_in_segment").alias("rule"), F.col("seed_subsegment").alias("value"))
    return bad_seg.unionByName(bad_sub)


def _refs(df: DataFrame, name_col: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """(source, name, value) for several reference columns of one table, from a single scan."""
    refs = F.explode(F.array(*[F.struct(F.lit(src).alias("source"), F.col(c).alias("value")) for src, c in pairs]))
    return df.select(F.col(name_col).alias("name"), refs.alias("r")).select(
        F.col("r.source").alias("source"), "name", F.col("r.value").alias("value"))


def entity_targets(customers: DataFrame, invoice_lines: DataFrame, forecasts: DataFrame) -> DataFrame:
    """(target_for, value) of every record a plan's entity may name."""
    parts = [
        customers.select(F.lit("Customer").alias("target_for"), F.col("name").alias("value")),
        customers.select(F.lit("Territory").alias("target_for"), F.col("territory").alias("value")),
        invoice_lines.select(F.lit("Company").alias("target_for"), F.col("company").alias("value")),
        forecasts.select(F.lit("Sales Person").alias("target_for"), F.col("sales_person").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull()).distinct()


ENTITY = "target_plan.target_entity"


def check_links(varieties: DataFrame, classes: DataFrame, items: DataFrame, batches: DataFrame,
                invoice_lines: DataFrame, customers: DataFrame, forecasts: DataFrame,
                plans: DataFrame) -> DataFrame:
    """Dangling references: one row per distinct (source, name, value).

    Only the distinct values of each reference are compared with the
    targets, keyed by (source, value); the plan's entity link carries its
    target kind in the key. The values without a target are written out,
    and a second scan finds the rows that name them: as long as few values
    dangle, no reference of a fact table is shuffled row by row.
    """
    lines = unnest_lines(forecasts, "forecast_items")
    tlines = unnest_lines(plans, "target_items")
    refs = reduce(DataFrame.unionByName, [
        _refs(varieties, "name", [("seed_variety.linked_item", "linked_item"), ("seed_variety.seed_crop", "seed_crop"),
                                  ("seed_variety.seed_segment", "seed_segment"),
                                  ("seed_variety.seed_subsegment", "seed_subsegment")]),
        _refs(batches, "name", [("seed_batch.item", "item")]),
        _refs(invoice_lines, "invoice", [("invoice_line.customer", "customer"), ("invoice_line.item_code", "item_code")]),
        _refs(lines, "parent", [("sales_forecast.seed_variety", "seed_variety")]),
        _refs(tlines, "parent", [("target_plan.seed_variety", "seed_variety")]),
    ]).withColumn("key", F.col("source"))
    entity = plans.select(F.lit(ENTITY).alias("source"), "name", F.col("target_entity").alias("value"),
                          F.concat(F.lit(ENTITY + ":"), F.coalesce("target_for", F.lit(""))).alias("key"))
    refs = refs.unionByName(entity).where(not_blank("value"))
    item_codes = items.select(F.col("item_code").alias("value"))
    codes = classes.select(F.col("code").alias("value"))
    names = varieties.select(F.col("name").alias("value"))
    targets = reduce(DataFrame.unionByName, [
        *[item_codes.withColumn("key", F.lit(k)) for k in
          ("seed_variety.linked_item", "seed_batch.item", "invoice_line.item_code")],
        *[codes.withColumn("key", F.lit(k)) for k in
          ("seed_variety.seed_crop", "seed_variety.seed_segment", "seed_variety.seed_subsegment")],
        customers.select(F.col("name").alias("value")).withColumn("key", F.lit("invoice_line.customer")),
        *[names.withColumn("key", F.lit(k)) for k in ("sales_forecast.seed_variety", "target_plan.seed_variety")],
        entity_targets(customers, invoice_lines, forecasts).select(
            "value", F.concat(F.lit(ENTITY + ":"), F.col("target_for")).alias("key")),
    ]).where(F.col("value").isNotNull())
    missing = written(refs.select("key", "value").distinct().join(targets, ["key", "value"], "left_anti"), "missing_targets")
    return refs.join(missing, ["key", "value"], "left_semi").select("source", "name", "value").distinct()


def _failures(df: DataFrame, table: str, name: str, checks: list[tuple[str, str, Column]],
              idx: str | None = None) -> DataFrame:
    """(table, name, idx, rule, column) for every failing check of every row, from one scan of ``df``."""
    fails = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"))) for rule, column, bad in checks]))
    idx_col = (F.col(idx) if idx else F.lit(None)).cast("int")
    return df.select(F.col(name).alias("name"), idx_col.alias("idx"), F.explode(fails).alias("f")).select(
        F.lit(table).alias("table"), "name", "idx", F.col("f.rule").alias("rule"), F.col("f.column").alias("column"))


def _required(df: DataFrame, cols: list[str]) -> list[tuple[str, str, Column]]:
    types = dict(df.dtypes)
    return [("required", c, F.col(c).isNull() if types[c] != "string" else is_blank(c)) for c in cols]


def _allowed(col: str, values: list[str], blank_ok: bool = False) -> tuple[str, str, Column]:
    ok = F.coalesce(F.col(col).isin(*values), F.lit(False))
    if blank_ok:
        ok = ok | is_blank(col)
    return ("allowed", col, ~ok)


def _no_lines(col: str) -> tuple[str, str, Column]:
    return ("no_lines", col, F.size(F.coalesce(F.col(col), F.array())) == 0)


def check_constraints(varieties: DataFrame, forecasts: DataFrame, plans: DataFrame, runs: DataFrame) -> DataFrame:
    """Required fields, unique identifiers, allowed values and required child lines.

    Each table (and each flattened child table) is scanned once; all of its
    row checks are evaluated together and only the failures are exploded.
    """
    names = unnest_lines(varieties, "commercial_names")
    flines = unnest_lines(forecasts, "forecast_items")
    tlines = unnest_lines(plans, "target_items")
    ident = varieties.where(not_blank("variety_identifier"))
    shared = ident.groupBy("variety_identifier").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts = [
        _failures(varieties, "seed_variety", "name",
                  _required(varieties, ["variety_code", "variety_name", "seed_crop", "seed_segment"])
                  + [_allowed("lifecycle_stage", LIFECYCLE_STAGES)]),
        _failures(names, "seed_variety", "parent", _required(names, ["country", "commercial_name"]), idx="idx"),
        _failures(forecasts, "sales_forecast", "name",
                  _required(forecasts, ["fiscal_year", "customer"]) + [_no_lines("forecast_items")]),
        _failures(flines, "sales_forecast", "parent", _required(flines, ["seed_variety", "suggested_qty"]), idx="idx"),
        _failures(plans, "target_plan", "name",
                  _required(plans, ["fiscal_year", "target_entity"])
                  + [_allowed("status", PLAN_STATUSES), _allowed("target_for", TARGET_FOR), _no_lines("target_items")]),
        _failures(tlines, "target_plan", "parent",
                  _required(tlines, ["seed_variety"]) + [_allowed("month", MONTHS, blank_ok=True)], idx="idx"),
        _failures(runs, "processing_run", "name",
                  _required(runs, ["input_batch", "input_qty", "output_qty"]) + [_allowed("operation_type", OPERATION_TYPES)]),
        _failures(ident.join(shared, "variety_identifier", "left_semi"), "seed_variety", "name",
                  [("unique", "variety_identifier", F.lit(True))]),
    ]
    return reduce(DataFrame.unionByName, parts)


def violations(check: str, df: DataFrame, table: Column, name: Column, idx: Column | None, rule: Column,
               severity: str, message: Column) -> DataFrame:
    """One check's rows in the shared violation shape, tagged with the check name."""
    return df.select(F.lit(check).alias("check"), table.alias("table"), name.alias("name"),
                     (idx if idx is not None else F.lit(None)).cast("int").alias("idx"), rule.alias("rule"),
                     F.lit(severity).alias("severity"), message.alias("message"))


def violation_counts(all_violations: DataFrame) -> DataFrame:
    """Violations per (check, rule, severity)."""
    return all_violations.groupBy("check", "rule", "severity").agg(F.count(F.lit(1)).alias("violations"))
