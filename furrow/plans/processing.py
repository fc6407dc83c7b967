"""Processing jobs: run validation, batch naming, repack entries, inheritance, lineage, recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import inheritance, inventory, mixing, sales
from furrow.operators import processing as P
from furrow.session import new_work_dir
from furrow.settings import WARNING
from furrow.sources.snapshots import upsert_table, write_snapshot, written, written_large
from furrow.sources.tables import Tables


def _resolved(t: Tables) -> DataFrame:
    allocation = P.allocate_output_batches(t.processing_run, t.seed_batch)
    return P.resolve_output_batches(t.processing_run, allocation)


def processing_run_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waste and loss percent per run, and the defaulted output item."""
    r = P.validated_runs(Tables(spark, tables_dir).processing_run)
    return r.select(F.col("name").alias("run"), "waste_qty", "loss_percent", "recomputed", "output_item")


def allocate_output_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the output batches that auto-batching runs create."""
    t = Tables(spark, tables_dir)
    return P.allocate_output_batches(t.processing_run, t.seed_batch)


def repack_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The two-line repack entry of every active run; entries, ledger deltas and run links are written."""
    t = Tables(spark, tables_dir)
    resolved = _resolved(t)
    entries = P.repack_entries(resolved).cache()
    out = out_dir or new_work_dir(spark, "repack_entries")
    write_snapshot(entries, f"{out}/stock_entry_item")
    write_snapshot(P.ledger_deltas(entries), f"{out}/stock_ledger_delta")
    links = entries.where(F.col("idx") == 2).select(F.col("run").alias("name"), F.col("stock_entry").alias("_se"),
                                                    F.col("batch_no").alias("_ob"))
    runs = t.processing_run.join(links, "name", "left").withColumn(
        "stock_entry", F.coalesce("_se", "stock_entry")).withColumn(
        "output_batch", F.coalesce("_ob", "output_batch")).select(*t.processing_run.columns)
    write_snapshot(runs, f"{out}/processing_run")
    return entries.drop("stock_entry")


def inherit_batch_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final attributes of every batch written by a run, applying runs in submission order."""
    t = Tables(spark, tables_dir)
    versions = inheritance.inherit_versions(_resolved(t), t.seed_batch)
    return inheritance.final_batch_states(versions)


def batch_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every processed batch with all the batches it came from."""
    t = Tables(spark, tables_dir)
    edges = P.lineage_edges(_resolved(t)).checkpoint()
    return P.batch_lineage(edges, P.batch_closure(edges))


def recall_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each batch, every customer who bought it or a batch processed from it."""
    t = Tables(spark, tables_dir)
    resolved = _resolved(t)
    edges = P.lineage_edges(resolved).checkpoint()
    closure = P.batch_closure(edges)
    origins = t.seed_batch.select(F.col("name").alias("batch")).unionByName(
        resolved.where(F.col("out_batch").isNotNull()).select(F.col("out_batch").alias("batch"))).distinct()
    lines = sales.posted_sales_lines(t.invoice_line, F.col("batch_no").isNotNull(),
                                     ["batch_no", "customer", "qty", "posting_date"])
    return P.recall_trace(lines, closure, origins)


def organic_claim_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose organic claim their treatment or origin contradicts, for certification audits."""
    t = Tables(spark, tables_dir)
    resolved = written(_resolved(t), "resolved-runs")
    states = inheritance.final_batch_states(inheritance.inherit_versions(resolved, t.seed_batch))
    lines = sales.posted_sales_lines(t.invoice_line, F.col("batch_no").isNotNull(), ["batch_no", "customer", "qty"])
    return P.organic_claim_audit(t.seed_batch, written(states, "batch-states"), P.batch_closure(P.lineage_edges(resolved)),
                                 inventory.bin_contents(t.stock_ledger, t.seed_batch), lines)


def cancel_processing_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cancelled runs with the ledger rows their entries cancel; the new ledger is written."""
    t = Tables(spark, tables_dir)
    per_run, new_ledger = P.cancel_processing_runs(t.processing_run, t.stock_ledger)
    write_snapshot(new_ledger, out_dir or new_work_dir(spark, "stock_ledger"))
    return per_run


def input_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run with its input batch's quality values."""
    t = Tables(spark, tables_dir)
    return P.input_batch_profile(t.processing_run, t.seed_batch)


def check_input_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose input batch does not belong to their input item."""
    t = Tables(spark, tables_dir)
    return P.check_input_batch(t.processing_run, t.seed_batch)


def processing_yield_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing yield by operation, crop and month."""
    t = Tables(spark, tables_dir)
    return P.processing_yield_summary(t.processing_run, t.seed_variety)


def run_output_mixing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixing conflicts of each run's output batch after inheritance, against its target bin."""
    t = Tables(spark, tables_dir)
    resolved = _resolved(t)
    versions = inheritance.inherit_versions(resolved, t.seed_batch)
    return P.output_mixing_check(resolved, versions, t.stock_ledger, t.seed_batch)


def post_processing_runs(spark: SparkSession, tables_dir: str, policy: str | None = WARNING,
                         out_dir: str | None = None, check_after_inheritance: bool = False) -> DataFrame:
    """Whole submit of the runs: loss, output item, batch naming, entries, mixing check, inheritance, deltas.

    The mixing check looks at each output line as the run posts it: the
    output batch as it stands before the run (a batch the run creates has
    no flags yet) against the bins of the current ledger. Under 'Block' a
    conflicting run is blocked; a later run whose input batch only a
    blocked or rejected run would have created is rejected. Blocked and
    rejected runs write nothing. With ``check_after_inheritance`` the
    check looks at the output batch as the run leaves it (the stricter
    order). Writes runs, batches, entries and ledger deltas as snapshots;
    returns one status row per active run.
    """
    t = Tables(spark, tables_dir)
    resolved = written_large(P.validated_runs(_resolved(t)), "resolved-runs")
    block = policy != WARNING

    bins = written_large(inventory.bin_contents(t.stock_ledger, t.seed_batch), "bins")

    def conflicts(found: DataFrame) -> DataFrame:
        counted = mixing.count_conflicts(P.output_lines(resolved, found), bins)
        return counted.where(F.col("broken") > 0).select("run", F.col("broken").alias("conflicts"))

    verdicts, versions = inheritance.settle_runs(resolved, t.seed_batch, conflicts, block, check_after_inheritance)
    verdicts = written_large(verdicts, "run-verdicts")
    posted = resolved.join(verdicts.where("stopped").select(F.col("run").alias("name")), "name", "left_anti")
    states = inheritance.final_batch_states(versions)
    out = out_dir or new_work_dir(spark, "post_processing_runs")
    # A batch a run creates belongs to the run's output item; existing batches keep theirs.
    writers = versions.groupBy("out_batch").agg(F.max_by("run", "seq").alias("run")).join(
        resolved.select(F.col("name").alias("run"), "output_item"), "run")
    changes = states.join(writers.select(F.col("out_batch").alias("batch"), "output_item").hint("merge"), "batch").select(
        F.col("batch").alias("name"), F.col("batch").alias("batch_id"), F.col("output_item").alias("item"), *inheritance.STATE).hint("merge")
    write_snapshot(upsert_table(t.seed_batch, changes, ["name"], update_columns=inheritance.STATE), f"{out}/seed_batch")
    entries = P.repack_entries(posted)
    write_snapshot(entries, f"{out}/stock_entry_item")
    write_snapshot(P.ledger_deltas(entries), f"{out}/stock_ledger_delta")
    status = (F.when(F.col("rejected"), F.lit("rejected"))
              .when(F.col("conflicts").isNotNull() & F.lit(block), F.lit("blocked"))
              .when(F.col("conflicts").isNotNull(), F.lit("warned")).otherwise(F.lit("posted")))
    summary = (resolved.join(verdicts.drop("seq").withColumnRenamed("run", "name"), "name")
               .select(F.col("name").alias("run"), "seq", "output_item", F.col("out_batch").alias("output_batch"),
                       P.entry_name(F.col("name"), F.col("stock_entry")).alias("stock_entry"), "waste_qty",
                       "loss_percent", F.coalesce("conflicts", F.lit(0)).cast("int").alias("conflicts"),
                       status.alias("status")))
    path = write_snapshot(summary, f"{out}/processing_run_status")
    result = spark.read.schema(summary.schema).parquet(path)
    # Posted runs are submitted, with their loss, output item and batch, and entry name written back.
    done = result.where(F.col("status").isin("posted", "warned")).select(
        F.col("run").alias("name"), F.col("waste_qty").alias("_w"), F.col("loss_percent").alias("_l"),
        F.col("output_item").alias("_oi"), F.col("output_batch").alias("_ob"), F.col("stock_entry").alias("_se")).hint("merge")
    runs = t.processing_run.join(done, "name", "left")
    hit = F.col("_se").isNotNull()
    for col, new in [("waste_qty", "_w"), ("loss_percent", "_l"), ("output_item", "_oi"), ("output_batch", "_ob"),
                     ("stock_entry", "_se")]:
        runs = runs.withColumn(col, F.when(hit, F.col(new)).otherwise(F.col(col)))
    runs = runs.withColumn("docstatus", F.when(hit, F.lit(1)).otherwise(F.col("docstatus")))
    write_snapshot(runs.select(*t.processing_run.columns), f"{out}/processing_run")
    return result


PROCESSING_RUN_VALIDATION_SQL = """
SELECT name AS run,
  CASE WHEN input_qty <> 0 AND output_qty <> 0 THEN CAST(input_qty - output_qty AS DECIMAL(18,4)) ELSE waste_qty END
    AS waste_qty,
  CASE WHEN input_qty <> 0 AND output_qty <> 0 THEN
    CASE WHEN input_qty > 0 THEN CAST(input_qty - output_qty AS DOUBLE) / CAST(input_qty AS DOUBLE) * 100 ELSE 0 END
    ELSE loss_percent END AS loss_percent,
  COALESCE(input_qty <> 0 AND output_qty <> 0, false) AS recomputed,
  CASE WHEN output_item IS NULL OR output_item = '' THEN input_item ELSE output_item END AS output_item
FROM processing_run
"""

# Sequential model of batch naming: each request, in seq order, takes the
# smallest slot that neither an existing batch nor an earlier request holds.
_ALLOCATION = """
WITH RECURSIVE req AS (
  SELECT name AS run, seq,
         input_batch || '-' || CASE operation_type WHEN 'Cleaning' THEN 'C' WHEN 'Grading' THEN 'G'
           WHEN 'Priming' THEN 'PR' WHEN 'Pelleting' THEN 'PL' WHEN 'Chemical Treatment' THEN 'T'
           WHEN 'Packaging' THEN 'PK' ELSE 'P' END AS base
  FROM processing_run
  WHERE docstatus <> 2 AND (output_batch IS NULL OR output_batch = '') AND COALESCE(auto_create_batch, false)),
ordered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY base ORDER BY seq) AS k FROM req),
taken AS (
  SELECT o.base, list(DISTINCT CASE WHEN b.name = o.base THEN 0
                                    ELSE CAST(substr(b.name, length(o.base) + 1) AS BIGINT) END) AS used
  FROM (SELECT DISTINCT base FROM req) o
  LEFT JOIN seed_batch b ON b.name = o.base
       OR (starts_with(b.name, o.base) AND regexp_full_match(substr(b.name, length(o.base) + 1), '[1-9][0-9]{0,17}'))
  GROUP BY o.base),
steps(base, k, used, slot) AS (
  SELECT base, 0, list_filter(used, lambda x: x IS NOT NULL), CAST(NULL AS BIGINT) FROM taken
  UNION ALL
  SELECT s.base, s.k + 1,
         list_append(s.used, list_min(list_filter(range(0, len(s.used) + 1), lambda x: NOT list_contains(s.used, x)))),
         list_min(list_filter(range(0, len(s.used) + 1), lambda x: NOT list_contains(s.used, x)))
  FROM steps s JOIN ordered o ON o.base = s.base AND o.k = s.k + 1)
SELECT o.run, o.seq, CASE WHEN s.slot = 0 THEN o.base ELSE o.base || CAST(s.slot AS VARCHAR) END AS output_batch
FROM ordered o JOIN steps s ON s.base = o.base AND s.k = o.k
"""

ALLOCATE_OUTPUT_BATCHES_SQL = _ALLOCATION

_RESOLVED = f"""
  SELECT r.*, CASE WHEN r.output_item IS NULL OR r.output_item = '' THEN r.input_item ELSE r.output_item END AS oitem,
         CASE WHEN r.output_batch <> '' THEN r.output_batch
              WHEN COALESCE(r.auto_create_batch, false) THEN a.output_batch END AS obatch
  FROM processing_run r LEFT JOIN ({_ALLOCATION}) a ON a.run = r.name
  WHERE r.docstatus <> 2"""

REPACK_ENTRIES_SQL = f"""
WITH r AS ({_RESOLVED})
SELECT name AS run, 1 AS idx, 'Repack' AS stock_entry_type, company, posting_date, input_item AS item_code,
       input_qty AS qty, warehouse AS s_warehouse, CAST(NULL AS VARCHAR) AS t_warehouse, input_batch AS batch_no,
       false AS is_finished_item
FROM r
UNION ALL
SELECT name, 2, 'Repack', company, posting_date, oitem, output_qty, NULL, warehouse, obatch, true FROM r
"""

INPUT_BATCH_PROFILE_SQL = """
SELECT r.name AS run, r.input_batch, b.germination_percent, b.purity_percent,
       CASE WHEN b.name IS NOT NULL THEN COALESCE(b.is_organic, false) END AS is_organic,
       CASE WHEN b.name IS NOT NULL THEN COALESCE(b.is_chemically_treated, false) END AS is_treated
FROM processing_run r LEFT JOIN seed_batch b ON b.name = r.input_batch
"""

CHECK_INPUT_BATCH_SQL = """
SELECT r.name AS run, r.input_item, r.input_batch,
       CASE WHEN b.name IS NULL THEN 'unknown_batch' ELSE 'other_item' END AS reason, b.item AS batch_item
FROM processing_run r LEFT JOIN seed_batch b ON b.name = r.input_batch
WHERE NOT EXISTS (SELECT 1 FROM seed_batch x WHERE x.name = r.input_batch AND x.item = r.input_item)
"""

CANCEL_PROCESSING_RUNS_SQL = """
SELECT r.name AS run, r.stock_entry,
       (SELECT COUNT(*) FROM stock_ledger l WHERE l.voucher_no = r.stock_entry
          AND NOT COALESCE(l.is_cancelled, false)) AS ledger_rows
FROM processing_run r WHERE r.docstatus = 2 AND r.stock_entry <> ''
"""

PROCESSING_YIELD_SUMMARY_SQL = f"""
WITH v AS ({PROCESSING_RUN_VALIDATION_SQL}),
r AS (
  SELECT p.operation_type, CAST(date_trunc('month', p.posting_date) AS DATE) AS month, p.input_qty, p.output_qty,
         v.waste_qty,
         (SELECT arg_min(s.seed_crop, s.name) FROM seed_variety s WHERE s.linked_item = p.input_item) AS crop
  FROM processing_run p JOIN v ON v.run = p.name WHERE p.docstatus = 1),
g AS (
  SELECT operation_type, crop, month, COUNT(*) AS runs, CAST(SUM(input_qty) AS DECIMAL(38,4)) AS input_qty,
         CAST(SUM(output_qty) AS DECIMAL(38,4)) AS output_qty,
         CAST(SUM(COALESCE(waste_qty, 0)) AS DECIMAL(38,4)) AS waste_qty
  FROM r GROUP BY ALL)
SELECT *, CASE WHEN input_qty <> 0 THEN CAST(waste_qty AS DOUBLE) / CAST(input_qty AS DOUBLE) * 100 END
          AS loss_percent
FROM g
"""

_EDGES = f"""(SELECT name AS run, input_batch AS src, obatch AS dst FROM ({_RESOLVED}) x
   WHERE obatch IS NOT NULL AND input_batch <> obatch)"""

BATCH_LINEAGE_SQL = f"""
WITH RECURSIVE e AS {_EDGES},
paths(batch, ancestor, depth) AS (
  SELECT dst, src, 1 FROM e
  UNION
  SELECT p.batch, e.src, p.depth + 1 FROM paths p JOIN e ON e.dst = p.ancestor WHERE p.depth < 50),
closure AS (SELECT batch, ancestor, MIN(depth) AS depth FROM paths WHERE batch <> ancestor GROUP BY ALL),
nodes AS (SELECT src AS b FROM e UNION SELECT dst FROM e),
reach AS (SELECT batch, ancestor FROM closure UNION SELECT b, b FROM nodes)
SELECT c.batch, c.ancestor, CAST(c.depth AS INTEGER) AS depth,
       CAST((SELECT COUNT(DISTINCT e.run) FROM e
             WHERE EXISTS (SELECT 1 FROM reach r1 WHERE r1.batch = e.src AND r1.ancestor = c.ancestor)
               AND EXISTS (SELECT 1 FROM reach r2 WHERE r2.batch = c.batch AND r2.ancestor = e.dst)) AS INTEGER) AS runs
FROM closure c
"""

RECALL_TRACE_SQL = f"""
WITH RECURSIVE e AS {_EDGES},
paths(batch, ancestor, depth) AS (
  SELECT dst, src, 1 FROM e
  UNION
  SELECT p.batch, e.src, p.depth + 1 FROM paths p JOIN e ON e.dst = p.ancestor WHERE p.depth < 50),
origins AS (SELECT name AS origin FROM seed_batch UNION SELECT dst FROM e),
desc_map AS (
  SELECT DISTINCT p.ancestor AS origin, p.batch AS sold FROM paths p WHERE p.ancestor IN (SELECT origin FROM origins)
  UNION SELECT origin, origin FROM origins),
s AS (SELECT DISTINCT * FROM invoice_line WHERE docstatus = 1 AND batch_no IS NOT NULL)
SELECT d.origin, s.customer, CAST(COUNT(DISTINCT s.batch_no) AS INTEGER) AS sold_batches,
       CAST(SUM(s.qty) AS DECIMAL(38,4)) AS qty, MIN(s.posting_date) AS first_sale, MAX(s.posting_date) AS last_sale
FROM s JOIN desc_map d ON d.sold = s.batch_no
GROUP BY d.origin, s.customer
"""

