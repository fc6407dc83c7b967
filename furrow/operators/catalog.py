"""Variety catalog: identifiers, names, descriptions and the mirror into stock items.

Per-variety rules read only the variety's own row and its nested commercial
names, so they are higher-order array expressions evaluated in place (no
shuffle). Class lookups use the crop / segment / subsegment master, a
bounded list that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import flag, is_blank, not_blank
from furrow.schemas import LIFECYCLE_STAGES
from furrow.settings import DEFAULT_SETTINGS, Settings

FALLBACK_GROUP = "Seeds"
ROOT_GROUP = "All Item Groups"


def _codes(classes: DataFrame, level: str, alias: str) -> DataFrame:
    return F.broadcast(classes.where(F.col("level") == level).select(
        F.col("code").alias(alias), F.lit(True).alias(f"{alias}_ok")))


def computed_identifier(varieties: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds ``computed_identifier``: crop-segment-sub-code with fallbacks 00, 000, 000.

    ``sub`` is the text after the subsegment code's last hyphen. Segment
    codes already contain the crop code, so identifiers repeat it.
    """
    v = (varieties.join(_codes(classes, "Crop", "_crop"), F.col("seed_crop") == F.col("_crop"), "left")
         .join(_codes(classes, "Segment", "_seg"), F.col("seed_segment") == F.col("_seg"), "left")
         .join(_codes(classes, "Subsegment", "_sub"), F.col("seed_subsegment") == F.col("_sub"), "left"))
    ident = F.concat_ws("-",
                        F.when(F.col("_crop_ok"), F.col("seed_crop")).otherwise(F.lit("00")),
                        F.when(F.col("_seg_ok"), F.col("seed_segment")).otherwise(F.lit("000")),
                        F.when(F.col("_sub_ok"), F.substring_index("seed_subsegment", "-", -1)).otherwise(F.lit("000")),
                        F.col("variety_code"))
    ident = F.when(F.col("variety_code").isNotNull(), ident)
    return v.withColumn("computed_identifier", ident).drop("_crop", "_crop_ok", "_seg", "_seg_ok", "_sub", "_sub_ok")


def variety_identifier(varieties: DataFrame, classes: DataFrame) -> DataFrame:
    """Every variety's identifier: the stored one, or the computed one when blank."""
    v = computed_identifier(varieties, classes)
    computed = is_blank("variety_identifier")
    return v.select("name", F.when(computed, F.col("computed_identifier")).otherwise(F.col("variety_identifier"))
                    .alias("variety_identifier"), computed.alias("computed"))


def with_description(varieties: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds ``description``: Variety, Crop, Segment, Stage and Resistances lines."""
    names = classes.select("code", "class_name")
    crop = F.broadcast(names.select(F.col("code").alias("_cc"), F.col("class_name").alias("_crop_name")))
    seg = F.broadcast(names.select(F.col("code").alias("_sc"), F.col("class_name").alias("_seg_name")))
    v = (varieties.join(crop, F.col("seed_crop") == F.col("_cc"), "left")
         .join(seg, F.col("seed_segment") == F.col("_sc"), "left"))

    def line(label: str, value: str) -> Column:
        return F.when(not_blank(value), F.concat(F.lit(label), F.col(value)))

    desc = F.concat_ws("\n", F.concat(F.lit("Variety: "), F.coalesce("variety_name", F.lit(""))),
                       line("Crop: ", "_crop_name"), line("Segment: ", "_seg_name"),
                       line("Stage: ", "lifecycle_stage"), line("Resistances: ", "resistances"))
    return v.withColumn("description", desc).drop("_cc", "_crop_name", "_sc", "_seg_name")


def item_description(varieties: DataFrame, classes: DataFrame) -> DataFrame:
    return with_description(varieties, classes).select("name", "description")


def _defaults(names: Column) -> Column:
    return F.filter(F.coalesce(names, F.array()), lambda x: flag(x["is_default"]))


def apply_default_name(varieties: DataFrame) -> DataFrame:
    """Adds ``defaults``, ``new_variety_name``, ``new_default`` and ``outcome``.

    One default: it becomes both the default and the variety name ('set').
    None: the default is cleared ('cleared'). Several: nothing changes ('error').
    """
    d = _defaults(F.col("commercial_names"))
    n = F.size(d)
    only = d[0]["commercial_name"]
    return varieties.withColumn("defaults", n.cast("int")).select(
        "*",
        F.when(n == 1, only).otherwise(F.col("variety_name")).alias("new_variety_name"),
        F.when(n == 1, only).when(n == 0, F.lit(None).cast("string"))
        .otherwise(F.col("default_commercial_name")).alias("new_default"),
        F.when(n == 1, F.lit("set")).when(n == 0, F.lit("cleared")).otherwise(F.lit("error")).alias("outcome"))


def default_commercial_name(varieties: DataFrame) -> DataFrame:
    v = apply_default_name(varieties)
    return v.select("name", "defaults", F.col("new_default").alias("default_commercial_name"),
                    F.col("new_variety_name").alias("variety_name"), "outcome")


def keep_one_default(varieties: DataFrame) -> DataFrame:
    """For varieties with several defaults, keep only the highest-idx flagged entry."""
    d = _defaults(F.col("commercial_names"))
    v = varieties.where(F.size(d) >= 2).withColumn(
        "_keep", F.array_max(F.transform(d, lambda x: x["idx"])))
    e = v.select("name", "_keep", F.explode("commercial_names").alias("e"))
    new = F.coalesce(F.col("e.idx") == F.col("_keep"), F.lit(False))
    return e.select("name", F.col("e.idx").alias("idx"), F.col("e.commercial_name").alias("commercial_name"),
                    new.alias("is_default"), (new != flag("e.is_default")).alias("changed"))


def renamed_varieties(varieties: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Varieties with the refreshed name and default applied (rows in error keep theirs)."""
    ok = refreshed.where(F.col("outcome") != "error").select(
        F.col("name").alias("_n"), "new_variety_name", "new_default")
    v = varieties.join(ok, F.col("name") == F.col("_n"), "left")
    hit = F.col("_n").isNotNull()
    return v.withColumn("variety_name", F.when(hit, F.col("new_variety_name")).otherwise(F.col("variety_name"))) \
            .withColumn("default_commercial_name",
                        F.when(hit, F.col("new_default")).otherwise(F.col("default_commercial_name"))) \
            .select(*varieties.columns)


def refresh_variety_names(varieties: DataFrame) -> DataFrame:
    """Varieties whose name or default would change under the default-name rule, plus errors."""
    v = apply_default_name(varieties)
    changed = (~F.col("new_variety_name").eqNullSafe(F.col("variety_name"))
               | ~F.col("new_default").eqNullSafe(F.col("default_commercial_name")))
    return v.where((F.col("outcome") == "error") | changed).select(
        "name", F.col("variety_name").alias("old_variety_name"), "new_variety_name",
        F.col("default_commercial_name").alias("old_default"), "new_default", "outcome")


def existing_item_groups(items: DataFrame) -> DataFrame:
    return items.where(not_blank("item_group")).select("item_group").distinct()


def resolve_item_group(varieties: DataFrame, classes: DataFrame, items: DataFrame,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds ``crop_name``, ``item_group`` and ``needs_group`` to each variety."""
    crops = F.broadcast(classes.where(F.col("level") == "Crop").select(
        F.col("code").alias("_cc"), F.col("class_name").alias("crop_name")))
    groups = existing_item_groups(items)
    v = varieties.join(crops, F.col("seed_crop") == F.col("_cc"), "left").drop("_cc")
    v = v.join(groups.select(F.col("item_group").alias("_g"), F.lit(True).alias("_exists")),
               F.col("crop_name") == F.col("_g"), "left")
    default = settings.default_item_group or None
    group = F.when(F.col("_exists"), F.col("crop_name")).otherwise(F.lit(default or FALLBACK_GROUP))
    v = v.withColumn("item_group", group).drop("_g", "_exists")
    seeds = groups.where(F.col("item_group") == FALLBACK_GROUP).select(
        F.col("item_group").alias("_fg"), F.lit(True).alias("_fallback_exists"))
    v = v.join(seeds, F.col("item_group") == F.col("_fg"), "left")
    return v.withColumn("needs_group", (F.col("item_group") == FALLBACK_GROUP)
                        & F.col("_fallback_exists").isNull()).drop("_fg", "_fallback_exists")


def missing_item_groups(resolved: DataFrame) -> DataFrame:
    """The fallback group to create under the root group, when some variety needs it."""
    return resolved.where("needs_group").select(
        F.col("item_group").alias("item_group_name"), F.lit(ROOT_GROUP).alias("parent_item_group")).distinct()


def sync_items(varieties: DataFrame, classes: DataFrame, items: DataFrame,
               settings: Settings = DEFAULT_SETTINGS, names: DataFrame | None = None) -> DataFrame:
    """Item changes that mirror the catalog: 'update' linked items, 'insert' the rest.

    One row per item: item_code, variety, action, item_name, description,
    item_group, stock_uom. An item linked by several varieties follows the
    lowest variety name. ``names`` (a ``name`` column) limits the sync to a
    selection of varieties. Syncing again on the result changes nothing.
    """
    v = varieties.where(not_blank("variety_identifier"))
    if names is not None:
        v = v.join(names.select("name").distinct(), "name", "left_semi")
    v = with_description(resolve_item_group(v, classes, items, settings), classes)
    known = items.select(F.col("item_code").alias("_ic"), F.col("stock_uom").alias("_uom"))
    v = v.join(known, F.col("linked_item") == F.col("_ic"), "left")
    linked = v.where(F.col("_ic").isNotNull())
    winners = linked.groupBy("linked_item").agg(F.min("name").alias("name"))
    updates = linked.join(winners, ["linked_item", "name"], "left_semi").select(
        F.col("linked_item").alias("item_code"), F.col("name").alias("variety"), F.lit("update").alias("action"),
        F.col("variety_name").alias("item_name"), "description", "item_group", F.col("_uom").alias("stock_uom"))
    inserts = v.where(F.col("_ic").isNull()).select(
        F.col("name").alias("item_code"), F.col("name").alias("variety"), F.lit("insert").alias("action"),
        F.col("variety_name").alias("item_name"), "description", "item_group",
        F.lit(settings.stock_uom).alias("stock_uom"))
    return updates.unionByName(inserts)


ITEM_UPDATE_COLUMNS = ["item_name", "description", "item_group"]


def item_changes(synced: DataFrame) -> DataFrame:
    """Sync results as stock_item rows; inserts are stocked, have batches and create new ones."""
    ins = F.col("action") == "insert"
    on = F.when(ins, F.lit(True))
    return synced.select(
        "item_code", "item_name", "item_group", "description",
        F.when(ins, F.col("stock_uom")).alias("stock_uom"),
        on.alias("is_stock_item"), on.alias("has_batch_no"), on.alias("create_new_batch"), F.when(ins, F.lit(False)).alias("disabled"))


def relinked_varieties(varieties: DataFrame, synced: DataFrame) -> DataFrame:
    """Varieties with ``linked_item`` pointing at the item each insert created."""
    links = synced.where(F.col("action") == "insert").select(F.col("variety").alias("_v"),
                                                              F.col("item_code").alias("_new"))
    v = varieties.join(links, F.col("name") == F.col("_v"), "left")
    return v.withColumn("linked_item", F.coalesce("_new", "linked_item")).select(*varieties.columns)


def fill_target_line_crop(target_lines: DataFrame, varieties: DataFrame) -> DataFrame:
    """Each target line's crop fetched from its variety, against the stored crop."""
    v = varieties.select(F.col("name").alias("seed_variety"), F.col("seed_crop").alias("_vc"))
    j = target_lines.join(v, "seed_variety", "left")
    return j.select(F.col("parent").alias("plan"), "idx", "seed_variety", F.col("seed_crop").alias("stored_crop"),
                    F.col("_vc").alias("seed_crop"), (~F.col("seed_crop").eqNullSafe(F.col("_vc"))).alias("changed"))


def fill_subsegment_crop(classes: DataFrame) -> DataFrame:
    """The class list with each subsegment's crop copied from its segment."""
    seg = F.broadcast(classes.where(F.col("level") == "Segment").select(
        F.col("code").alias("_sc"), F.col("seed_crop").alias("_crop")))
    j = classes.join(seg, (F.col("level") == "Subsegment") & (F.col("seed_segment") == F.col("_sc")), "left")
    return j.withColumn("seed_crop", F.when(F.col("level") == "Subsegment", F.col("_crop"))
                        .otherwise(F.col("seed_crop"))).select(*classes.columns)


def shared_linked_items(varieties: DataFrame) -> DataFrame:
    """Items linked by two or more varieties, with the sorted variety names."""
    g = varieties.where(not_blank("linked_item")).groupBy(F.col("linked_item").alias("item_code")).agg(
        F.array_sort(F.collect_list("name")).alias("varieties"))
    return g.where(F.size("varieties") >= 2).select("item_code", "varieties",
                                                    F.size("varieties").cast("int").alias("count"))


def import_varieties(records: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate import records; returns (accepted, quarantine).

    Accepted rows are keyed by name = identifier. The quarantine holds each
    rejected record's name and its reasons.
    """
    r = records.withColumn("lifecycle_stage", F.when(is_blank("lifecycle_stage"), F.lit("R&D"))
                           .otherwise(F.col("lifecycle_stage")))
    r = computed_identifier(r, classes).withColumn(
        "identifier", F.when(is_blank("variety_identifier"), F.col("computed_identifier"))
        .otherwise(F.col("variety_identifier")))
    r = apply_default_name(r)
    counts = r.groupBy("identifier").agg(F.count(F.lit(1)).alias("_sharers"))
    r = r.join(counts, r["identifier"].eqNullSafe(counts["identifier"]), "left").drop(counts["identifier"])
    reasons = F.array_compact(F.array(
        F.when(is_blank("variety_code"), F.lit("variety_code required")),
        F.when(is_blank("new_variety_name"), F.lit("variety_name required")),
        F.when(is_blank("seed_crop"), F.lit("seed_crop required")),
        F.when(is_blank("seed_segment"), F.lit("seed_segment required")),
        F.when(~F.col("lifecycle_stage").isin(*LIFECYCLE_STAGES), F.lit("lifecycle_stage not allowed")),
        F.when(F.col("outcome") == "error", F.lit("several default names")),
        F.when(F.col("identifier").isNull(), F.lit("no identifier")),
        F.when(F.col("_sharers") > 1, F.lit("identifier not unique"))))
    r = r.withColumn("_reasons", reasons)
    accepted = r.where(F.size("_reasons") == 0).select(
        F.col("identifier").alias("name"), "variety_code", F.col("new_variety_name").alias("variety_name"),
        "lifecycle_stage", "seed_crop", "seed_segment", "seed_subsegment",
        F.col("new_default").alias("default_commercial_name"))
    quarantine = r.where(F.size("_reasons") > 0).select(
        "name", "identifier", F.array_join("_reasons", "; ").alias("reason"))
    return accepted, quarantine
