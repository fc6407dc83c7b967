"""Validation and lookup jobs: checks, the data quality report, pickers, lists and series names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import catalog, processing, sales, search, validation
from furrow.session import new_work_dir
from furrow.sources import text_index
from furrow.sources.snapshots import write_snapshot
from furrow.sources.tables import Tables


def check_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Varieties whose segment or subsegment does not belong where the variety says."""
    t = Tables(spark, tables_dir)
    return validation.check_hierarchy(t.seed_variety, t.seed_class)


def check_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangling references across catalog, stock, sales and planning."""
    t = Tables(spark, tables_dir)
    return validation.check_links(t.seed_variety, t.seed_class, t.stock_item, t.seed_batch, t.invoice_line,
                                  t.farm_customer, t.sales_forecast, t.target_plan)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared constraints: required, unique, allowed values and required lines."""
    t = Tables(spark, tables_dir)
    return validation.check_constraints(t.seed_variety, t.sales_forecast, t.target_plan, t.processing_run)


def all_violations(t: Tables) -> DataFrame:
    """Every check's rows in the shared violation shape, tagged with the check name."""
    V = validation.violations
    col, lit = F.col, F.lit
    hier = validation.check_hierarchy(t.seed_variety, t.seed_class)
    links = validation.check_links(t.seed_variety, t.seed_class, t.stock_item, t.seed_batch, t.invoice_line,
                                   t.farm_customer, t.sales_forecast, t.target_plan)
    cons = validation.check_constraints(t.seed_variety, t.sales_forecast, t.target_plan, t.processing_run)
    shared = catalog.shared_linked_items(t.seed_variety)
    coop = sales.cooperative_member_check(t.invoice_line, t.farm_customer).where(col("finding") != "ok")
    inputs = processing.check_input_batch(t.processing_run, t.seed_batch)
    parts = [
        V("check_hierarchy", hier, lit("seed_variety"), col("name"), None, col("rule"), "error", col("value")),
        V("check_links", links, F.substring_index("source", ".", 1), col("name"), None, col("source"), "warning",
          col("value")),
        V("check_constraints", cons, col("table"), col("name"), col("idx"), col("rule"), "error", col("column")),
        V("shared_linked_items", shared, lit("stock_item"), col("item_code"), None, lit("shared"), "warning",
          F.array_join("varieties", ", ")),
        V("cooperative_member_check", coop, lit("invoice_line"), col("invoice"), None, col("finding"), "warning",
          col("cooperative_member")),
        V("check_input_batch", inputs, lit("processing_run"), col("run"), None, col("reason"), "warning",
          col("input_batch")),
    ]
    return reduce(DataFrame.unionByName, parts)


def data_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all violations as one table; return counts per check, rule and severity.

    The table has the shared violation columns (table, name, idx, rule,
    severity, message) and is partitioned by the check that found them.
    """
    t = Tables(spark, tables_dir)
    path = write_snapshot(all_violations(t), out_dir or new_work_dir(spark, "violations"), partition_by=["check"])
    written = spark.read.parquet(path)
    return validation.violation_counts(written)


def shared_linked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.shared_linked_items(Tables(spark, tables_dir).seed_variety)


def search_master(spark: SparkSession, tables_dir: str, text: str = "ka") -> DataFrame:
    """Varieties matching a picker search text."""
    v = Tables(spark, tables_dir).seed_variety
    return search.search_master(v, text).select("name", "variety_name")


def search_variety_index(spark: SparkSession, tables_dir: str, text: str = "ka", index_dir: str | None = None) -> DataFrame:
    """The picker's variety search answered from an index of three-letter pieces.

    ``index_dir`` names an index written by ``text_index.write_index``; without it the job writes one first.
    """
    index_dir = index_dir or text_index.write_index(Tables(spark, tables_dir).seed_variety, "name", search.VARIETY_SEARCH_FIELDS,
                                                    new_work_dir(spark, "variety_index"))
    return search.search_master(text_index.candidates(spark, index_dir, "name", text), text).select("name", "variety_name")


def search_all_masters(spark: SparkSession, tables_dir: str, text: str = "to") -> DataFrame:
    """Crops, segments, subsegments, varieties and cooperative members matching one search text."""
    t = Tables(spark, tables_dir)
    return search.search_all_masters(t.seed_class, t.seed_variety, t.farm_customer, text)


def search_batches(spark: SparkSession, tables_dir: str, item: str = "ITM-00000007", text: str = "lot-0",
                   start: int = 0, page_len: int = 20) -> DataFrame:
    """One page of the batch picker for an item."""
    return search.search_batches(Tables(spark, tables_dir).seed_batch, item, text, start, page_len)


def list_documents(spark: SparkSession, tables_dir: str, seed_crop: str | None = "01",
                   lifecycle_stage: str | None = "Commercial", seed_segment: str | None = None) -> DataFrame:
    """Varieties on the master's standard filters, in its declared order."""
    v = Tables(spark, tables_dir).seed_variety
    cols = ["name", "variety_identifier", "variety_name", "seed_crop", "seed_segment", "lifecycle_stage"]
    return search.list_documents(v, cols, [F.col("variety_identifier").asc_nulls_first(), F.col("name")],
                                 seed_crop=seed_crop, lifecycle_stage=lifecycle_stage, seed_segment=seed_segment)


def assign_series_names(spark: SparkSession, tables_dir: str, prefix: str = "SF-") -> DataFrame:
    """Series names for new (draft) forecasts."""
    f = Tables(spark, tables_dir).sales_forecast
    return search.assign_series_names(f, prefix, F.col("docstatus") == 0, F.col("modified"))


CHECK_HIERARCHY_SQL = """
SELECT v.name, 'segment_not_in_crop' AS rule, v.seed_segment AS value FROM seed_variety v
WHERE NOT EXISTS (SELECT 1 FROM seed_class c WHERE c.level = 'Segment' AND c.code = v.seed_segment
                  AND c.seed_crop = v.seed_crop)
UNION ALL
SELECT v.name, 'subsegment_not_in_segment', v.seed_subsegment FROM seed_variety v
WHERE v.seed_subsegment <> '' AND NOT EXISTS (
  SELECT 1 FROM seed_class c WHERE c.level = 'Subsegment' AND c.code = v.seed_subsegment
  AND c.seed_segment = v.seed_segment)
"""

CHECK_LINKS_SQL = """
WITH fl AS (SELECT f.name, unnest(f.forecast_items).seed_variety AS v FROM sales_forecast f),
tl AS (SELECT p.name, unnest(p.target_items).seed_variety AS v FROM target_plan p),
ent AS (
  SELECT 'Customer' AS k, name AS value FROM farm_customer
  UNION SELECT 'Territory', territory FROM farm_customer
  UNION SELECT 'Company', company FROM invoice_line
  UNION SELECT 'Sales Person', sales_person FROM sales_forecast)
SELECT DISTINCT * FROM (
  SELECT 'seed_variety.linked_item' AS source, name, linked_item AS value FROM seed_variety
    WHERE linked_item <> '' AND linked_item NOT IN (SELECT item_code FROM stock_item)
  UNION ALL SELECT 'seed_variety.seed_crop', name, seed_crop FROM seed_variety
    WHERE seed_crop <> '' AND seed_crop NOT IN (SELECT code FROM seed_class)
  UNION ALL SELECT 'seed_variety.seed_segment', name, seed_segment FROM seed_variety
    WHERE seed_segment <> '' AND seed_segment NOT IN (SELECT code FROM seed_class)
  UNION ALL SELECT 'seed_variety.seed_subsegment', name, seed_subsegment FROM seed_variety
    WHERE seed_subsegment <> '' AND seed_subsegment NOT IN (SELECT code FROM seed_class)
  UNION ALL SELECT 'seed_batch.item', name, item FROM seed_batch
    WHERE item <> '' AND item NOT IN (SELECT item_code FROM stock_item)
  UNION ALL SELECT 'invoice_line.customer', invoice, customer FROM invoice_line
    WHERE customer <> '' AND customer NOT IN (SELECT name FROM farm_customer)
  UNION ALL SELECT 'invoice_line.item_code', invoice, item_code FROM invoice_line
    WHERE item_code <> '' AND item_code NOT IN (SELECT item_code FROM stock_item)
  UNION ALL SELECT 'sales_forecast.seed_variety', name, v FROM fl
    WHERE v <> '' AND v NOT IN (SELECT name FROM seed_variety)
  UNION ALL SELECT 'target_plan.seed_variety', name, v FROM tl
    WHERE v <> '' AND v NOT IN (SELECT name FROM seed_variety)
  UNION ALL SELECT 'target_plan.target_entity', p.name, p.target_entity FROM target_plan p
    WHERE p.target_entity <> '' AND NOT EXISTS (SELECT 1 FROM ent WHERE ent.k = p.target_for
                                                 AND ent.value = p.target_entity))
"""

_BLANK = "({c} IS NULL OR CAST({c} AS VARCHAR) = '')"


def _req(table: str, src: str, cols: list[str], name: str = "name", idx: str = "NULL") -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS \"table\", {name} AS name, CAST({idx} AS INTEGER) AS idx, 'required' AS rule, "
        f"'{c}' AS \"column\" FROM {src} WHERE {_BLANK.format(c=c)}" for c in cols)


def _in_list(values: list[str]) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def _constraints_sql() -> str:
    from furrow.schemas import LIFECYCLE_STAGES, MONTHS, OPERATION_TYPES, PLAN_STATUSES, TARGET_FOR
    cn = "(SELECT v.name, unnest(v.commercial_names, recursive := true) FROM seed_variety v)"
    fl = "(SELECT f.name, unnest(f.forecast_items, recursive := true) FROM sales_forecast f)"
    tl = "(SELECT p.name, unnest(p.target_items, recursive := true) FROM target_plan p)"
    parts = [
        _req("seed_variety", "seed_variety", ["variety_code", "variety_name", "seed_crop", "seed_segment"]),
        _req("seed_variety", cn, ["country", "commercial_name"], idx="idx"),
        _req("sales_forecast", "sales_forecast", ["fiscal_year", "customer"]),
        _req("sales_forecast", fl, ["seed_variety", "suggested_qty"], idx="idx"),
        _req("target_plan", "target_plan", ["fiscal_year", "target_entity"]),
        _req("target_plan", tl, ["seed_variety"], idx="idx"),
        _req("processing_run", "processing_run", ["input_batch", "input_qty", "output_qty"]),
        """SELECT 'seed_variety', name, NULL, 'unique', 'variety_identifier' FROM seed_variety
           WHERE variety_identifier <> '' AND variety_identifier IN (
             SELECT variety_identifier FROM seed_variety GROUP BY 1 HAVING COUNT(*) > 1)""",
        f"""SELECT 'seed_variety', name, NULL, 'allowed', 'lifecycle_stage' FROM seed_variety
            WHERE lifecycle_stage IS NULL OR lifecycle_stage NOT IN {_in_list(LIFECYCLE_STAGES)}""",
        f"""SELECT 'target_plan', name, NULL, 'allowed', 'status' FROM target_plan
            WHERE status IS NULL OR status NOT IN {_in_list(PLAN_STATUSES)}""",
        f"""SELECT 'target_plan', name, NULL, 'allowed', 'target_for' FROM target_plan
            WHERE target_for IS NULL OR target_for NOT IN {_in_list(TARGET_FOR)}""",
        f"""SELECT 'target_plan', name, idx, 'allowed', 'month' FROM {tl}
            WHERE month <> '' AND month NOT IN {_in_list(MONTHS)}""",
        f"""SELECT 'processing_run', name, NULL, 'allowed', 'operation_type' FROM processing_run
            WHERE operation_type IS NULL OR operation_type NOT IN {_in_list(OPERATION_TYPES)}""",
        """SELECT 'sales_forecast', name, NULL, 'no_lines', 'forecast_items' FROM sales_forecast
           WHERE COALESCE(len(forecast_items), 0) = 0""",
        """SELECT 'target_plan', name, NULL, 'no_lines', 'target_items' FROM target_plan
           WHERE COALESCE(len(target_items), 0) = 0""",
    ]
    return "\nUNION ALL ".join(parts)


CHECK_CONSTRAINTS_SQL = _constraints_sql()

SHARED_LINKED_ITEMS_SQL = """
SELECT linked_item AS item_code, list(name ORDER BY name) AS varieties, CAST(COUNT(*) AS INTEGER) AS count
FROM seed_variety WHERE linked_item <> '' GROUP BY linked_item HAVING COUNT(*) >= 2
"""

SEARCH_MASTER_SQL = """
SELECT name, variety_name FROM seed_variety
WHERE contains(lower(name), 'ka') OR contains(lower(variety_name), 'ka') OR contains(lower(variety_code), 'ka')
   OR contains(lower(variety_identifier), 'ka') OR contains(lower(seed_crop), 'ka')
   OR contains(lower(seed_segment), 'ka') OR contains(lower(default_commercial_name), 'ka')
"""

SEARCH_VARIETY_INDEX_SQL = SEARCH_MASTER_SQL

SEARCH_BATCHES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY name) AS INTEGER) AS position, name, batch_id
FROM seed_batch WHERE item = 'ITM-00000007' AND (name ILIKE '%lot-0%' OR batch_id ILIKE '%lot-0%')
ORDER BY name LIMIT 20 OFFSET 0
"""

LIST_DOCUMENTS_SQL = """
SELECT name, variety_identifier, variety_name, seed_crop, seed_segment, lifecycle_stage FROM seed_variety
WHERE seed_crop = '01' AND lifecycle_stage = 'Commercial'
ORDER BY variety_identifier NULLS FIRST, name
"""

ASSIGN_SERIES_NAMES_SQL = """
WITH e AS (
  SELECT regexp_extract(name, '^SF-([0-9]+)-([0-9]{1,18})$', 1) AS y,
         regexp_extract(name, '^SF-([0-9]+)-([0-9]{1,18})$', 2) AS n
  FROM sales_forecast WHERE docstatus <> 0),
top AS (SELECT y, MAX(CAST(n AS BIGINT)) AS top FROM e WHERE n <> '' GROUP BY y),
new AS (
  SELECT name, CAST(year(modified) AS VARCHAR) AS y,
         ROW_NUMBER() OVER (PARTITION BY year(modified) ORDER BY modified, name) AS rn
  FROM sales_forecast WHERE docstatus = 0)
SELECT new.name, 'SF-' || new.y || '-' ||
       CASE WHEN length(CAST(COALESCE(top.top, 0) + rn AS VARCHAR)) >= 5 THEN CAST(COALESCE(top.top, 0) + rn AS VARCHAR)
            ELSE lpad(CAST(COALESCE(top.top, 0) + rn AS VARCHAR), 5, '0') END AS new_name
FROM new LEFT JOIN top ON top.y = new.y
"""


def _quality_sql() -> str:
    from furrow.plans.processing import CHECK_INPUT_BATCH_SQL
    from furrow.plans.sales import COOPERATIVE_MEMBER_CHECK_SQL
    return f"""
WITH h AS ({CHECK_HIERARCHY_SQL}), l AS ({CHECK_LINKS_SQL}), c AS ({CHECK_CONSTRAINTS_SQL}),
s AS ({SHARED_LINKED_ITEMS_SQL}), m AS ({COOPERATIVE_MEMBER_CHECK_SQL}), i AS ({CHECK_INPUT_BATCH_SQL})
SELECT 'check_hierarchy' AS "check", rule, 'error' AS severity, COUNT(*) AS violations FROM h GROUP BY rule
UNION ALL SELECT 'check_links', source, 'warning', COUNT(*) FROM l GROUP BY source
UNION ALL SELECT 'check_constraints', rule, 'error', COUNT(*) FROM c GROUP BY rule
UNION ALL SELECT 'shared_linked_items', 'shared', 'warning', COUNT(*) FROM s HAVING COUNT(*) > 0
UNION ALL SELECT 'cooperative_member_check', finding, 'warning', COUNT(*) FROM m WHERE finding <> 'ok' GROUP BY finding
UNION ALL SELECT 'check_input_batch', reason, 'warning', COUNT(*) FROM i GROUP BY reason
"""


DATA_QUALITY_REPORT_SQL = _quality_sql()

SEARCH_ALL_MASTERS_SQL = """
WITH found AS (
  SELECT lower(level) AS master, code AS name, class_name AS title,
         CASE level WHEN 'Crop' THEN [class_name, code, scientific_name]
                    WHEN 'Segment' THEN [class_name, code, seed_crop]
                    WHEN 'Subsegment' THEN [class_name, code, seed_segment, seed_crop] END AS fields
  FROM seed_class
  UNION ALL
  SELECT 'variety', name, variety_name, [name, variety_name, variety_code, variety_identifier, seed_crop, seed_segment,
                                         default_commercial_name]
  FROM seed_variety
  UNION ALL
  SELECT 'member', m.member_code, m.member_name, [m.member_name, m.member_code, name]
  FROM (SELECT name, unnest(members) AS m FROM farm_customer))
SELECT DISTINCT master, name, title FROM found
WHERE len(list_filter(fields, lambda f: contains(lower(f), 'to'))) > 0
"""
