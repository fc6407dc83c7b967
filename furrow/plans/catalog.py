"""Catalog jobs: identifiers, names, item groups, item sync and imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import catalog, planning, similar_names
from furrow.session import new_work_dir
from furrow.settings import DEFAULT_SETTINGS, Settings
from furrow.sources.ingest import import_documents
from furrow.sources.snapshots import upsert_table, write_snapshot
from furrow.sources.tables import Tables


def variety_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every variety's identifier, computed when blank."""
    t = Tables(spark, tables_dir)
    return catalog.variety_identifier(t.seed_variety, t.seed_class)


def item_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock item description text per variety."""
    t = Tables(spark, tables_dir)
    return catalog.item_description(t.seed_variety, t.seed_class)


def default_commercial_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default commercial name rule applied to every variety."""
    return catalog.default_commercial_name(Tables(spark, tables_dir).seed_variety)


def keep_one_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair varieties with several default names."""
    return catalog.keep_one_default(Tables(spark, tables_dir).seed_variety)


def refresh_variety_names(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS,
                          out_dir: str | None = None) -> DataFrame:
    """Varieties whose name or default changes under the rule, plus errors.

    The changed varieties are written back and fed to the item sync, whose
    item changes are written as a new stock item snapshot.
    """
    t = Tables(spark, tables_dir)
    refreshed = catalog.refresh_variety_names(t.seed_variety).checkpoint()
    out = out_dir or new_work_dir(spark, "refresh_variety_names")
    varieties = catalog.renamed_varieties(t.seed_variety, refreshed)
    changed = refreshed.where(F.col("outcome") != "error").select("name")
    synced = catalog.sync_items(varieties, t.seed_class, t.stock_item, settings, names=changed).checkpoint()
    write_snapshot(catalog.relinked_varieties(varieties, synced), f"{out}/seed_variety")
    items = upsert_table(t.stock_item, catalog.item_changes(synced), ["item_code"],
                         update_columns=catalog.ITEM_UPDATE_COLUMNS)
    write_snapshot(items, f"{out}/stock_item")
    resolved = catalog.resolve_item_group(varieties.join(changed, "name", "left_semi").where(F.col("variety_identifier") != ""),
                                          t.seed_class, t.stock_item, settings)
    write_snapshot(catalog.missing_item_groups(resolved), f"{out}/item_group")
    return refreshed


def resolve_item_group(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stock item group per variety."""
    t = Tables(spark, tables_dir)
    r = catalog.resolve_item_group(t.seed_variety, t.seed_class, t.stock_item, settings)
    return r.select("name", "crop_name", "item_group", "needs_group")


def sync_items(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS,
               out_dir: str | None = None) -> DataFrame:
    """Mirror varieties into stock items; write the new item and variety snapshots and any missing group."""
    t = Tables(spark, tables_dir)
    synced = catalog.sync_items(t.seed_variety, t.seed_class, t.stock_item, settings).checkpoint()
    out = out_dir or new_work_dir(spark, "sync_items")
    items = upsert_table(t.stock_item, catalog.item_changes(synced), ["item_code"],
                         update_columns=catalog.ITEM_UPDATE_COLUMNS)
    write_snapshot(items, f"{out}/stock_item")
    write_snapshot(catalog.relinked_varieties(t.seed_variety, synced), f"{out}/seed_variety")
    resolved = catalog.resolve_item_group(t.seed_variety.where(F.col("variety_identifier") != ""),
                                          t.seed_class, t.stock_item, settings)
    write_snapshot(catalog.missing_item_groups(resolved), f"{out}/item_group")
    return synced


def snapshot_upsert(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS,
                    out_dir: str | None = None) -> DataFrame:
    """The stock item table after applying the sync's changes, written as a new snapshot.

    Updated items take the sync's name, description and group; new items are
    as the sync creates them, stocked in batches.
    """
    t = Tables(spark, tables_dir)
    synced = catalog.sync_items(t.seed_variety, t.seed_class, t.stock_item, settings)
    items = upsert_table(t.stock_item, catalog.item_changes(synced), ["item_code"],
                         update_columns=catalog.ITEM_UPDATE_COLUMNS)
    path = write_snapshot(items, out_dir or new_work_dir(spark, "stock_item"))
    return spark.read.schema(items.schema).parquet(path)


def fill_target_line_crop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Target line crops fetched from their varieties; subsegment crops from segments are written too."""
    t = Tables(spark, tables_dir)
    write_snapshot(catalog.fill_subsegment_crop(t.seed_class), out_dir or new_work_dir(spark, "seed_class"))
    return catalog.fill_target_line_crop(planning.target_lines(t.target_plan), t.seed_variety)


def shared_linked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock items linked by more than one variety."""
    return catalog.shared_linked_items(Tables(spark, tables_dir).seed_variety)


def similar_commercial_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial names that could be confused with another variety's, to catch before registration."""
    return similar_names.similar_commercial_names(Tables(spark, tables_dir).seed_variety)


def import_varieties(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate variety records, quarantine the rejected ones and write the accepted catalog."""
    t = Tables(spark, tables_dir)
    records = import_documents(spark, t.path("seed_variety"), "seed_variety", defaults={"lifecycle_stage": "R&D"})
    accepted, quarantine = catalog.import_varieties(records, t.seed_class)
    out = out_dir or new_work_dir(spark, "import_varieties")
    write_snapshot(quarantine, f"{out}/quarantine")
    path = write_snapshot(accepted, f"{out}/seed_variety")
    return spark.read.schema(accepted.schema).parquet(path)


_CODES = """(SELECT code FROM seed_class WHERE level = '{level}')"""

VARIETY_IDENTIFIER_SQL = f"""
SELECT name,
  CASE WHEN variety_identifier IS NULL OR variety_identifier = '' THEN
    CASE WHEN seed_crop IN {_CODES.format(level='Crop')} THEN seed_crop ELSE '00' END || '-' ||
    CASE WHEN seed_segment IN {_CODES.format(level='Segment')} THEN seed_segment ELSE '000' END || '-' ||
    CASE WHEN seed_subsegment IN {_CODES.format(level='Subsegment')}
         THEN regexp_extract(seed_subsegment, '([^-]*)$', 1) ELSE '000' END || '-' || variety_code
  ELSE variety_identifier END AS variety_identifier,
  (variety_identifier IS NULL OR variety_identifier = '') AS computed
FROM seed_variety
"""

ITEM_DESCRIPTION_SQL = """
SELECT v.name, concat_ws(chr(10), 'Variety: ' || v.variety_name,
    CASE WHEN c.class_name <> '' THEN 'Crop: ' || c.class_name END,
    CASE WHEN s.class_name <> '' THEN 'Segment: ' || s.class_name END,
    CASE WHEN v.lifecycle_stage <> '' THEN 'Stage: ' || v.lifecycle_stage END,
    CASE WHEN v.resistances <> '' THEN 'Resistances: ' || v.resistances END) AS description
FROM seed_variety v LEFT JOIN seed_class c ON c.code = v.seed_crop LEFT JOIN seed_class s ON s.code = v.seed_segment
"""

_DEFAULTS = """(SELECT name, variety_name, default_commercial_name,
       len(list_filter(commercial_names, lambda x: COALESCE(x.is_default, false))) AS n,
       list_filter(commercial_names, lambda x: COALESCE(x.is_default, false))[1].commercial_name AS one_name
     FROM seed_variety)"""

DEFAULT_COMMERCIAL_NAME_SQL = f"""
SELECT name, CAST(n AS INTEGER) AS defaults,
       CASE WHEN n = 1 THEN one_name WHEN n = 0 THEN NULL ELSE default_commercial_name END AS default_commercial_name,
       CASE WHEN n = 1 THEN one_name ELSE variety_name END AS variety_name,
       CASE WHEN n = 1 THEN 'set' WHEN n = 0 THEN 'cleared' ELSE 'error' END AS outcome
FROM {_DEFAULTS}
"""

KEEP_ONE_DEFAULT_SQL = """
WITH e AS (SELECT v.name, unnest(v.commercial_names) AS x FROM seed_variety v),
k AS (SELECT name, MAX(x.idx) AS keep FROM e WHERE COALESCE(x.is_default, false) GROUP BY name HAVING COUNT(*) >= 2)
SELECT e.name, e.x.idx AS idx, e.x.commercial_name AS commercial_name, (e.x.idx = k.keep) AS is_default,
       ((e.x.idx = k.keep) <> COALESCE(e.x.is_default, false)) AS changed
FROM e JOIN k ON k.name = e.name
"""

REFRESH_VARIETY_NAMES_SQL = f"""
WITH r AS (
  SELECT name, variety_name AS old_variety_name,
         CASE WHEN n = 1 THEN one_name ELSE variety_name END AS new_variety_name,
         default_commercial_name AS old_default,
         CASE WHEN n = 1 THEN one_name WHEN n = 0 THEN NULL ELSE default_commercial_name END AS new_default,
         CASE WHEN n = 1 THEN 'set' WHEN n = 0 THEN 'cleared' ELSE 'error' END AS outcome
  FROM {_DEFAULTS})
SELECT * FROM r
WHERE outcome = 'error' OR old_variety_name IS DISTINCT FROM new_variety_name OR old_default IS DISTINCT FROM new_default
"""

RESOLVE_ITEM_GROUP_SQL = """
WITH g AS (SELECT DISTINCT item_group FROM stock_item WHERE item_group <> ''),
r AS (
  SELECT v.name, c.class_name AS crop_name,
         CASE WHEN c.class_name IN (SELECT item_group FROM g) THEN c.class_name ELSE 'Seeds' END AS item_group
  FROM seed_variety v LEFT JOIN (SELECT * FROM seed_class WHERE level = 'Crop') c ON c.code = v.seed_crop)
SELECT name, crop_name, item_group, (item_group = 'Seeds' AND 'Seeds' NOT IN (SELECT item_group FROM g)) AS needs_group
FROM r
"""

SHARED_LINKED_ITEMS_SQL = """
SELECT linked_item AS item_code, list(name ORDER BY name) AS varieties, CAST(COUNT(*) AS INTEGER) AS count
FROM seed_variety WHERE linked_item <> '' GROUP BY linked_item HAVING COUNT(*) >= 2
"""

SIMILAR_COMMERCIAL_NAMES_SQL = r"""
WITH e AS (SELECT name AS variety, seed_crop AS crop, unnest(commercial_names).commercial_name AS raw FROM seed_variety),
c AS (SELECT crop, variety, lower(trim(regexp_replace(raw, '[\s\p{Z}]+', ' ', 'g'))) AS name FROM e),
n AS (SELECT crop, name, COUNT(DISTINCT variety) AS varieties, MIN(variety) AS carrier FROM c WHERE name <> '' GROUP BY ALL),
p AS (SELECT a.crop, a.name, b.name AS other FROM n a JOIN n b ON a.crop = b.crop AND a.name <> b.name
      WHERE abs(length(a.name) - length(b.name)) <= 1
        AND NOT (a.varieties = 1 AND b.varieties = 1 AND a.carrier = b.carrier)
        -- One letter apart: what the names share at the start and at the end covers all but one letter of the longer.
        AND EXISTS (SELECT 1 FROM range(0, greatest(length(a.name), length(b.name))) t(i)
                    WHERE left(a.name, i) = left(b.name, i)
                      AND CASE WHEN length(a.name) >= length(b.name) THEN substr(a.name, i + 2) ELSE substr(a.name, i + 1) END
                        = CASE WHEN length(b.name) >= length(a.name) THEN substr(b.name, i + 2) ELSE substr(b.name, i + 1) END)),
s AS (SELECT crop, name, COUNT(*) AS similar_names, MIN(other) AS first_similar FROM p GROUP BY ALL)
SELECT n.crop, n.name, n.varieties, COALESCE(s.similar_names, 0) AS similar_names, s.first_similar
FROM n LEFT JOIN s ON s.crop = n.crop AND s.name = n.name
WHERE n.varieties > 1 OR s.similar_names > 0
"""

FILL_TARGET_LINE_CROP_SQL = """
WITH l AS (SELECT p.name AS plan, unnest(p.target_items, recursive := true) FROM target_plan p)
SELECT l.plan, l.idx, l.seed_variety, l.seed_crop AS stored_crop, v.seed_crop,
       (l.seed_crop IS DISTINCT FROM v.seed_crop) AS changed
FROM l LEFT JOIN seed_variety v ON v.name = l.seed_variety
"""

SYNC_ITEMS_SQL = f"""
WITH g AS (SELECT DISTINCT item_group FROM stock_item WHERE item_group <> ''),
v AS (
  SELECT v.*, CASE WHEN c.class_name IN (SELECT item_group FROM g) THEN c.class_name ELSE 'Seeds' END AS grp,
         concat_ws(chr(10), 'Variety: ' || v.variety_name,
           CASE WHEN c.class_name <> '' THEN 'Crop: ' || c.class_name END,
           CASE WHEN s.class_name <> '' THEN 'Segment: ' || s.class_name END,
           CASE WHEN v.lifecycle_stage <> '' THEN 'Stage: ' || v.lifecycle_stage END,
           CASE WHEN v.resistances <> '' THEN 'Resistances: ' || v.resistances END) AS descr
  FROM seed_variety v
  LEFT JOIN (SELECT * FROM seed_class WHERE level = 'Crop') c ON c.code = v.seed_crop
  LEFT JOIN seed_class s ON s.code = v.seed_segment
  WHERE v.variety_identifier <> '')
SELECT i.item_code, v.name AS variety, 'update' AS action, v.variety_name AS item_name, v.descr AS description,
       v.grp AS item_group, i.stock_uom
FROM v JOIN stock_item i ON i.item_code = v.linked_item
WHERE v.name = (SELECT MIN(v2.name) FROM v v2 WHERE v2.linked_item = v.linked_item)
UNION ALL
SELECT v.name, v.name, 'insert', v.variety_name, v.descr, v.grp, 'Kg'
FROM v WHERE v.linked_item IS NULL OR v.linked_item NOT IN (SELECT item_code FROM stock_item)
"""

SNAPSHOT_UPSERT_SQL = f"""
WITH s AS ({SYNC_ITEMS_SQL})
SELECT i.item_code, COALESCE(s.item_name, i.item_name) AS item_name,
       CASE WHEN s.item_code IS NULL THEN i.item_group ELSE s.item_group END AS item_group,
       CASE WHEN s.item_code IS NULL THEN i.description ELSE s.description END AS description,
       i.stock_uom, i.is_stock_item, i.has_batch_no, i.create_new_batch, i.disabled
FROM stock_item i LEFT JOIN (SELECT * FROM s WHERE action = 'update') s ON s.item_code = i.item_code
UNION ALL
SELECT item_code, item_name, item_group, description, stock_uom, true, true, true, false
FROM s WHERE action = 'insert'
"""

IMPORT_VARIETIES_SQL = f"""
WITH r AS (
  SELECT v.*, CASE WHEN lifecycle_stage IS NULL OR lifecycle_stage = '' THEN 'R&D' ELSE lifecycle_stage END AS stage,
    CASE WHEN variety_identifier IS NULL OR variety_identifier = '' THEN
      CASE WHEN seed_crop IN {_CODES.format(level='Crop')} THEN seed_crop ELSE '00' END || '-' ||
      CASE WHEN seed_segment IN {_CODES.format(level='Segment')} THEN seed_segment ELSE '000' END || '-' ||
      CASE WHEN seed_subsegment IN {_CODES.format(level='Subsegment')}
           THEN regexp_extract(seed_subsegment, '([^-]*)$', 1) ELSE '000' END || '-' || variety_code
    ELSE variety_identifier END AS ident,
    len(list_filter(commercial_names, lambda x: COALESCE(x.is_default, false))) AS n,
    list_filter(commercial_names, lambda x: COALESCE(x.is_default, false))[1].commercial_name AS one_name
  FROM seed_variety v),
d AS (
  SELECT *, CASE WHEN n = 1 THEN one_name ELSE variety_name END AS vname,
         CASE WHEN n = 1 THEN one_name WHEN n = 0 THEN NULL ELSE default_commercial_name END AS dname,
         COUNT(*) OVER (PARTITION BY ident) AS sharers
  FROM r)
SELECT ident AS name, variety_code, vname AS variety_name, stage AS lifecycle_stage, seed_crop, seed_segment,
       seed_subsegment, dname AS default_commercial_name
FROM d
WHERE COALESCE(variety_code, '') <> '' AND COALESCE(vname, '') <> '' AND COALESCE(seed_crop, '') <> ''
  AND COALESCE(seed_segment, '') <> ''
  AND stage IN ('R&D', 'Trial', 'Commercial', 'Phase Out', 'Dropped') AND n <= 1 AND ident IS NOT NULL
  AND sharers = 1
"""
