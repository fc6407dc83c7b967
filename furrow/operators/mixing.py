"""Organic / treated mixing checks.

Four rules, tested with the incoming batch against each other batch already
holding stock in the target bin (same item and warehouse). "Physical" means
pelleted, primed or coated; several rules can fire for one pair.

  R1  incoming organic              resident chemically treated
  R2  incoming chemically treated   resident organic
  R3  incoming organic              resident physical
  R4  incoming physical             resident organic

Every pair that fires has one organic side and one treated side. Neutral
batches are dropped before the bin join and the join is split into
(organic incoming x treated residents) and (treated incoming x organic
residents), so it only produces pairs that fire - a crowded bin of neutral
stock costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import flag, not_blank
from furrow.settings import BLOCK, WARNING

FLAGS = ["is_organic", "is_chemically_treated", "is_pelleted", "is_primed", "is_coated"]


def _physical(p: str) -> F.Column:
    return F.col(f"{p}is_pelleted") | F.col(f"{p}is_primed") | F.col(f"{p}is_coated")


def _treated(p: str) -> F.Column:
    return F.col(f"{p}is_chemically_treated") | _physical(p)


def batch_flags(batches: DataFrame, prefix: str = "") -> DataFrame:
    """Batch name and its five mixing flags (NULL as false), columns prefixed."""
    return batches.select(F.col("name").alias(f"{prefix}batch"),
                          *[flag(c).alias(f"{prefix}{c}") for c in FLAGS])


def stock_lines(stock_entries: DataFrame) -> DataFrame:
    """Lines of draft or posted stock documents; repeated documents count once."""
    docs = stock_entries.where(F.col("docstatus").isin(0, 1)).dropDuplicates(["name"])
    return docs.select(F.col("name").alias("document"), F.explode("items").alias("l")).select(
        "document", F.col("l.idx").alias("idx"), F.col("l.item_code").alias("item_code"),
        F.col("l.t_warehouse").alias("warehouse"), F.col("l.batch_no").alias("incoming_batch"))


def incoming_lines(stock_entries: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines moving a known batch into a target warehouse, with the batch's flags."""
    lines = stock_lines(stock_entries).where(not_blank("incoming_batch") & not_blank("warehouse"))
    return lines.join(batch_flags(batches, "in_"), F.col("incoming_batch") == F.col("in_batch")).drop("in_batch")


def _rules(a: str, b: str) -> F.Column:
    """The rules that fire with ``a`` incoming and ``b`` resident, as an array."""
    return F.array_compact(F.array(
        F.when(F.col(f"{a}is_organic") & F.col(f"{b}is_chemically_treated"), F.lit("R1")),
        F.when(F.col(f"{a}is_chemically_treated") & F.col(f"{b}is_organic"), F.lit("R2")),
        F.when(F.col(f"{a}is_organic") & _physical(b), F.lit("R3")),
        F.when(_physical(a) & F.col(f"{b}is_organic"), F.lit("R4")),
    ))


def _firing_pairs(left: DataFrame, right: DataFrame, keys_left: list[str], keys_right: list[str],
                  a: str, b: str, a_batch: str, b_batch: str) -> DataFrame:
    """Join only (organic x treated) and (treated x organic) pairs on the bin keys."""
    cond = [left[kl] == right[kr] for kl, kr in zip(keys_left, keys_right)] + [left[a_batch] != right[b_batch]]
    org_in = left.join(right.where(_treated(b)), cond).where(F.col(f"{a}is_organic"))
    trt_in = left.join(right.where(F.col(f"{b}is_organic")), cond).where(_treated(a))
    # A pair with both sides organic and treated appears in both halves; keep one copy.
    both = org_in.unionByName(trt_in.where(~(F.col(f"{a}is_organic") & _treated(b))))
    return both.withColumn("rule", F.explode(_rules(a, b)))


def mixing_conflicts(incoming: DataFrame, bins: DataFrame) -> DataFrame:
    """One row per (document, idx, resident batch, rule) that fires.

    ``incoming`` comes from :func:`incoming_lines`, ``bins`` from
    ``inventory.bin_contents``. Lines of one document are not compared with
    each other and every document sees the same ledger snapshot.
    """
    left = incoming.where(F.col("in_is_organic") | _treated("in_"))
    right = bins.select(F.col("item_code").alias("r_item"), F.col("warehouse").alias("r_wh"),
                        F.col("batch_no").alias("resident_batch"), *[F.col(c).alias(f"r_{c}") for c in FLAGS])
    right = right.where(F.col("r_is_organic") | _treated("r_"))
    pairs = _firing_pairs(left, right, ["item_code", "warehouse"], ["r_item", "r_wh"], "in_", "r_",
                          "incoming_batch", "resident_batch")
    return pairs.select("document", "idx", "item_code", "warehouse", "incoming_batch", "resident_batch", "rule")


def pair_message(warehouse, incoming, resident, rules) -> F.Column:
    """One line naming the bin's warehouse, the two batches and the codes of the rules that keep them apart."""
    return F.concat(warehouse, F.lit(": "), incoming, F.lit(" may not join "), resident, F.lit(" ("),
                    F.array_join(F.array_sort(rules), ", "), F.lit(")"))


def count_conflicts(lines: DataFrame, bins: DataFrame) -> DataFrame:
    """Lines with how many residents they conflict with (``pairs``) and how many rules these break (``broken``).

    Counts of each kind of resident in a bin, less the line's own batch, give
    both, so a crowded bin costs one row however many residents conflict.
    """
    b = bins.select("item_code", "warehouse", F.col("batch_no").alias("incoming_batch"), F.col("is_organic").alias("organic"),
                    F.col("is_chemically_treated").alias("chemical"), _physical("").alias("physical"), _treated("").alias("treated"),
                    (F.col("is_organic") & _treated("")).alias("both"))
    kinds = ["organic", "chemical", "physical", "treated", "both"]
    totals = b.where("organic OR treated").groupBy("item_code", "warehouse").agg(*[F.count_if(k).alias(f"n_{k}") for k in kinds])
    counted = lines.join(totals, ["item_code", "warehouse"], "left").join(b, ["item_code", "warehouse", "incoming_batch"], "left")

    def met(kind: str, when: F.Column) -> F.Column:
        return F.when(when, F.coalesce(F.col(f"n_{kind}"), F.lit(0)) - flag(kind).cast("int")).otherwise(F.lit(0))

    organic, chemical, physical, treated = F.col("in_is_organic"), F.col("in_is_chemically_treated"), _physical("in_"), _treated("in_")
    return counted.select(
        *lines.columns, (met("treated", organic) + met("organic", treated) - met("both", organic & treated)).alias("pairs"),
        (met("chemical", organic) + met("organic", chemical) + met("physical", organic) + met("organic", physical)).alias("broken"))


def first_conflicts(lines: DataFrame, bins: DataFrame) -> DataFrame:
    """For each conflicting line, the resident of the lowest name that it conflicts with and the ``rules``.

    A line's own batch is at most one of the residents, so the two lowest of
    each kind are enough.
    """
    kinds = F.array_compact(F.array(F.when(F.col("is_organic"), F.lit("organic")), F.when(_treated(""), F.lit("treated"))))
    near = bins.join(lines.select("item_code", "warehouse").distinct(), ["item_code", "warehouse"], "left_semi").withColumn("kind", F.explode(kinds))
    rank = F.row_number().over(Window.partitionBy("item_code", "warehouse", "kind").orderBy("batch_no"))
    lowest = near.withColumn("rank", rank).where(F.col("rank") <= 2).select(
        "item_code", "warehouse", F.col("batch_no").alias("resident_batch"), *[F.col(c).alias(f"r_{c}") for c in FLAGS]).distinct()
    met = lines.join(lowest, ["item_code", "warehouse"]).where(F.col("incoming_batch") != F.col("resident_batch")).withColumn("rules", _rules("in_", "r_"))
    return met.where(F.size("rules") > 0).groupBy("document", "idx", "warehouse", "incoming_batch").agg(
        F.min(F.struct("resident_batch", "rules")).alias("first")).select("document", "idx", "warehouse", "incoming_batch", "first.*")


def mixing_verdict(incoming: DataFrame, bins: DataFrame, policy: str | None = WARNING) -> DataFrame:
    """Per document with incoming lines: pass, warn or block, with messages.

    Verdict and number of pairs come from counts. Under 'Block' (also when
    settings are absent) the message names the first pair, in (idx, resident)
    order. Only under 'Warning', where it lists every pair, are pairs built,
    and only for conflicting lines.
    """
    block = policy != WARNING
    counted = count_conflicts(incoming, bins)
    conflicting = counted.where(F.col("pairs") > 0).drop("pairs", "broken")
    if block:
        named = first_conflicts(conflicting, bins)
    else:
        named = mixing_conflicts(conflicting, bins).groupBy("document", "idx", "resident_batch", "warehouse", "incoming_batch").agg(
            F.collect_set("rule").alias("rules"))
    pair = F.struct("idx", "resident_batch", pair_message(*[F.col(c) for c in (
        "warehouse", "incoming_batch", "resident_batch", "rules")]).alias("message"))
    listed = F.array(F.min(pair)) if block else F.array_sort(F.collect_list(pair))
    messages = named.groupBy("document").agg(listed.alias("listed"))
    found = counted.groupBy("document").agg(F.sum("pairs").cast("int").alias("pairs")).join(messages, "document", "left")
    verdict = F.when(F.col("pairs") == 0, F.lit("pass")).otherwise(F.lit(BLOCK.lower() if block else "warn"))
    first = F.get("listed", F.lit(0))
    return found.select(
        "document", verdict.alias("verdict"), "pairs", first["idx"].alias("first_line"), first["resident_batch"].alias("first_resident"),
        F.array_join(F.transform("listed", lambda p: p["message"]), "\n").alias("message"))


def suggest_storage_bins(stock_entries: DataFrame, incoming: DataFrame, bins: DataFrame, warehouses: DataFrame) -> DataFrame:
    """For each conflicting line, the warehouse of its company where the batch may go: the one with most stock of the item.

    ``warehouses`` has (company, warehouse). Ties go to the lowest name; there
    may be no such warehouse. Lines of one company, item and batch share their
    answer, so a busy item is judged once for each of its batches.
    """
    owners = stock_entries.select(F.col("name").alias("document"), "company").dropDuplicates(["document"])
    lines = count_conflicts(incoming, bins).where(F.col("pairs") > 0).join(owners, "document")
    case = ["company", "item_code", "incoming_batch"]
    asked = lines.select(*case, *[f"in_{c}" for c in FLAGS]).distinct().join(warehouses, "company")
    stock = bins.groupBy("item_code", "warehouse").agg(F.sum("qty").alias("stock_qty"))
    free = count_conflicts(asked, bins).where(F.col("pairs") == 0).join(stock, ["item_code", "warehouse"], "left").withColumn(
        "stock_qty", F.coalesce("stock_qty", F.lit(0)).cast("decimal(38,4)"))
    best = free.groupBy(*case).agg(F.min(F.struct((-F.col("stock_qty")).alias("order"), "warehouse", "stock_qty")).alias("best"))
    return lines.join(best, case, "left").select(
        "document", "idx", "item_code", F.col("incoming_batch").alias("batch_no"), F.col("warehouse").alias("target_warehouse"),
        F.col("best.warehouse").alias("suggested_warehouse"), F.col("best.stock_qty").alias("stock_qty"))


def resident_mixing_audit(bins: DataFrame) -> DataFrame:
    """Bins already holding incompatible batches: ordered pairs (a, b) and the rules they break."""
    left = bins.select(F.col("item_code"), F.col("warehouse"), F.col("batch_no").alias("batch_a"),
                       F.col("qty").alias("qty_a"), *[F.col(c).alias(f"a_{c}") for c in FLAGS])
    right = bins.select(F.col("item_code").alias("b_item"), F.col("warehouse").alias("b_wh"),
                        F.col("batch_no").alias("batch_b"), F.col("qty").alias("qty_b"),
                        *[F.col(c).alias(f"b_{c}") for c in FLAGS])
    left = left.where(F.col("a_is_organic") | _treated("a_"))
    right = right.where(F.col("b_is_organic") | _treated("b_"))
    pairs = _firing_pairs(left, right, ["item_code", "warehouse"], ["b_item", "b_wh"], "a_", "b_",
                          "batch_a", "batch_b")
    return pairs.select("item_code", "warehouse", "batch_a", "batch_b", "rule", "qty_a", "qty_b")
