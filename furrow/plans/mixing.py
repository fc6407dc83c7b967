"""Mixing jobs: conflicts of incoming stock lines, document verdicts and a bin audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import bin_history, inventory, mixing
from furrow.settings import WARNING
from furrow.sources.snapshots import written
from furrow.sources.tables import Tables


def _incoming(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Incoming stock lines, and what the bins hold."""
    return mixing.incoming_lines(t.stock_entry, t.seed_batch), inventory.bin_contents(t.stock_ledger, t.seed_batch)


def mixing_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming stock lines that would mix organic and treated seed, one row per broken rule."""
    return mixing.mixing_conflicts(*_incoming(Tables(spark, tables_dir)))


def mixing_verdict(spark: SparkSession, tables_dir: str, policy: str | None = WARNING) -> DataFrame:
    """Pass, warn or block per stock document under the mixing policy."""
    incoming, bins = _incoming(Tables(spark, tables_dir))
    # Read several times: summed from the ledger once.
    return mixing.mixing_verdict(incoming, written(bins, "bins"), policy)


def suggest_storage_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where incoming stock that would mix organic and treated seed can go instead."""
    t = Tables(spark, tables_dir)
    incoming, bins = _incoming(t)
    return mixing.suggest_storage_bins(t.stock_entry, incoming, written(bins, "bins"), t.stock_ledger.select("company", "warehouse").distinct())


def resident_mixing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins that already hold incompatible batches together."""
    t = Tables(spark, tables_dir)
    return mixing.resident_mixing_audit(inventory.bin_contents(t.stock_ledger, t.seed_batch))


def bin_mixing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a bin held organic and treated stock together, for organic certification audits."""
    t = Tables(spark, tables_dir)
    return bin_history.bin_mixing_periods(t.stock_ledger, t.seed_batch)


def stock_transfer_conflicts(spark: SparkSession, tables_dir: str, first_day=dt.date(2024, 7, 1),
                             last_day=dt.date(2026, 6, 30)) -> DataFrame:
    """Mixing rules broken by batches that moved between field depots."""
    t = Tables(spark, tables_dir)
    return bin_history.stock_transfer_conflicts(t.depot_ledger, t.seed_batch, first_day, last_day)


_FLAGS = """COALESCE(is_organic, false) AS org, COALESCE(is_chemically_treated, false) AS chem,
       (COALESCE(is_pelleted, false) OR COALESCE(is_primed, false) OR COALESCE(is_coated, false)) AS phys"""

_BINS = f"""
  SELECT l.item_code, l.warehouse, l.batch_no, SUM(l.actual_qty) AS qty,
         any_value(b.org) AS org, any_value(b.chem) AS chem, any_value(b.phys) AS phys
  FROM stock_ledger l JOIN (SELECT name, {_FLAGS} FROM seed_batch) b ON b.name = l.batch_no
  WHERE NOT COALESCE(l.is_cancelled, false)
  GROUP BY l.item_code, l.warehouse, l.batch_no HAVING SUM(l.actual_qty) > 0"""

_INCOMING = f"""
  SELECT d.name AS document, it.idx, it.item_code, it.t_warehouse AS warehouse, it.batch_no AS incoming_batch,
         b.org, b.chem, b.phys
  FROM (SELECT DISTINCT * FROM stock_entry WHERE docstatus IN (0, 1)) d,
       LATERAL (SELECT unnest(d.items) AS it) u(it)
  JOIN (SELECT name, {_FLAGS} FROM seed_batch) b ON b.name = it.batch_no
  WHERE it.batch_no <> '' AND it.t_warehouse IS NOT NULL AND it.t_warehouse <> ''"""

_RULES = """
  SELECT *, unnest(list_filter([CASE WHEN i_org AND r_chem THEN 'R1' END,
                                CASE WHEN i_chem AND r_org THEN 'R2' END,
                                CASE WHEN i_org AND r_phys THEN 'R3' END,
                                CASE WHEN i_phys AND r_org THEN 'R4' END], lambda x: x IS NOT NULL)) AS rule
  FROM pairs"""

MIXING_CONFLICTS_SQL = f"""
WITH bins AS ({_BINS}), inc AS ({_INCOMING}),
pairs AS (
  SELECT i.document, i.idx, i.item_code, i.warehouse, i.incoming_batch, r.batch_no AS resident_batch,
         i.org AS i_org, i.chem AS i_chem, i.phys AS i_phys, r.org AS r_org, r.chem AS r_chem, r.phys AS r_phys
  FROM inc i JOIN bins r ON r.item_code = i.item_code AND r.warehouse = i.warehouse
                       AND r.batch_no <> i.incoming_batch)
SELECT document, idx, item_code, warehouse, incoming_batch, resident_batch, rule FROM ({_RULES})
"""

MIXING_VERDICT_SQL = f"""
WITH c AS ({MIXING_CONFLICTS_SQL}),
p AS (
  SELECT document, idx, resident_batch,
         any_value(warehouse) || ': ' || any_value(incoming_batch) || ' may not join ' || resident_batch
         || ' (' || string_agg(rule, ', ' ORDER BY rule) || ')' AS msg
  FROM c GROUP BY document, idx, resident_batch),
d AS (SELECT DISTINCT document FROM ({_INCOMING}) x),
agg AS (
  SELECT document, COUNT(*) AS pairs, MIN((idx, resident_batch)) AS first,
         string_agg(msg, chr(10) ORDER BY idx, resident_batch) AS message
  FROM p GROUP BY document)
SELECT d.document, CASE WHEN agg.pairs IS NULL THEN 'pass' ELSE 'warn' END AS verdict,
       CAST(COALESCE(agg.pairs, 0) AS INTEGER) AS pairs, agg.first[1] AS first_line, agg.first[2] AS first_resident,
       agg.message
FROM d LEFT JOIN agg ON agg.document = d.document
"""

RESIDENT_MIXING_AUDIT_SQL = f"""
WITH bins AS ({_BINS}),
pairs AS (
  SELECT a.item_code, a.warehouse, a.batch_no AS batch_a, b.batch_no AS batch_b, a.qty AS qty_a, b.qty AS qty_b,
         a.org AS i_org, a.chem AS i_chem, a.phys AS i_phys, b.org AS r_org, b.chem AS r_chem, b.phys AS r_phys
  FROM bins a JOIN bins b ON a.item_code = b.item_code AND a.warehouse = b.warehouse AND a.batch_no <> b.batch_no)
SELECT item_code, warehouse, batch_a, batch_b, rule, CAST(qty_a AS DECIMAL(38,4)) AS qty_a,
       CAST(qty_b AS DECIMAL(38,4)) AS qty_b
FROM ({_RULES})
"""

BIN_MIXING_PERIODS_SQL = f"""
WITH entries AS (
  SELECT l.item_code, l.warehouse, l.batch_no, l.posting_datetime AS moment, SUM(l.actual_qty) AS qty, b.org, b.chem OR b.phys AS treated
  FROM stock_ledger l JOIN (SELECT name, {_FLAGS} FROM seed_batch) b ON b.name = l.batch_no
  WHERE l.is_cancelled IS NOT TRUE AND (b.org OR b.chem OR b.phys) GROUP BY ALL),
balances AS (
  SELECT *, SUM(qty) OVER by_batch AS balance, LEAD(moment) OVER by_batch AS until FROM entries
  WINDOW by_batch AS (PARTITION BY item_code, warehouse, batch_no ORDER BY moment)),
moments AS (SELECT DISTINCT item_code, warehouse, moment FROM entries),
held AS (
  SELECT m.item_code, m.warehouse, m.moment, COUNT(*) FILTER (WHERE b.org) > 0 AND COUNT(*) FILTER (WHERE b.treated) > 0
         AND COUNT(*) > 1 AS mixed, SUM(b.balance) FILTER (WHERE b.org) AS organic_qty, SUM(b.balance) FILTER (WHERE b.treated) AS treated_qty
  FROM moments m LEFT JOIN balances b ON b.item_code = m.item_code AND b.warehouse = m.warehouse AND b.balance > 0
                                     AND b.moment <= m.moment AND (b.until IS NULL OR b.until > m.moment)
  GROUP BY ALL),
turns AS (
  SELECT * FROM (SELECT *, LAG(mixed, 1, false) OVER (PARTITION BY item_code, warehouse ORDER BY moment) AS was FROM held)
  WHERE mixed <> was),
periods AS (SELECT *, LEAD(moment) OVER (PARTITION BY item_code, warehouse ORDER BY moment) AS ended_at FROM turns)
SELECT item_code, warehouse, moment AS started_at, ended_at, organic_qty, treated_qty FROM periods WHERE mixed
"""

STOCK_TRANSFER_CONFLICTS_SQL = f"""
WITH entries AS (
  SELECT l.*, b.org, b.chem, b.phys FROM depot_ledger l JOIN (SELECT name, {_FLAGS} FROM seed_batch) b ON b.name = l.batch_no
  WHERE l.is_cancelled IS NOT TRUE),
arrived AS (
  SELECT a.*, (SELECT MIN(s.warehouse) FROM entries s WHERE s.voucher_no = a.voucher_no AND s.item_code = a.item_code
               AND s.batch_no = a.batch_no AND s.warehouse <> a.warehouse AND s.actual_qty < 0) AS from_warehouse
  FROM entries a WHERE a.actual_qty > 0 AND a.posting_datetime::DATE BETWEEN DATE '2024-07-01' AND DATE '2026-06-30'),
pairs AS (
  SELECT a.entry_id, a.voucher_no, a.posting_datetime, a.item_code, a.batch_no, a.from_warehouse, a.warehouse,
         a.org AS i_org, a.chem AS i_chem, a.phys AS i_phys, r.batch_no AS resident, r.org AS r_org, r.chem AS r_chem, r.phys AS r_phys,
         SUM(r.actual_qty) AS qty
  FROM arrived a JOIN entries r ON r.item_code = a.item_code AND r.warehouse = a.warehouse AND r.batch_no <> a.batch_no
                               AND r.posting_datetime < a.posting_datetime
  WHERE a.from_warehouse IS NOT NULL GROUP BY ALL HAVING SUM(r.actual_qty) > 0)
SELECT entry_id, rule, voucher_no, posting_datetime, item_code, batch_no, from_warehouse, warehouse,
       COUNT(*) AS residents, SUM(qty) AS resident_qty
FROM ({_RULES}) GROUP BY ALL
"""

SUGGEST_STORAGE_BINS_SQL = f"""
WITH bins AS ({_BINS}), inc AS ({_INCOMING}), c AS ({MIXING_CONFLICTS_SQL}),
lines AS (
  SELECT i.*, e.company FROM inc i JOIN (SELECT DISTINCT name, company FROM stock_entry) e ON e.name = i.document
  WHERE EXISTS (SELECT 1 FROM c WHERE c.document = i.document AND c.idx = i.idx)),
free AS (
  SELECT l.document, l.idx, w.warehouse,
         COALESCE((SELECT SUM(qty) FROM bins b WHERE b.item_code = l.item_code AND b.warehouse = w.warehouse), 0) AS stock
  FROM lines l JOIN (SELECT DISTINCT company, warehouse FROM stock_ledger) w ON w.company = l.company
  WHERE NOT EXISTS (
    SELECT 1 FROM bins b WHERE b.item_code = l.item_code AND b.warehouse = w.warehouse AND b.batch_no <> l.incoming_batch
      AND ((l.org AND (b.chem OR b.phys)) OR ((l.chem OR l.phys) AND b.org)))),
best AS (SELECT * FROM free QUALIFY row_number() OVER (PARTITION BY document, idx ORDER BY stock DESC, warehouse) = 1)
SELECT l.document, l.idx, l.item_code, l.incoming_batch AS batch_no, l.warehouse AS target_warehouse,
       b.warehouse AS suggested_warehouse, CAST(b.stock AS DECIMAL(38,4)) AS stock_qty
FROM lines l LEFT JOIN best b ON b.document = l.document AND b.idx = l.idx
"""
