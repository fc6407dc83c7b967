"""Processing runs: cleaning, grading, priming, pelleting, treating and packing seed.

A run consumes an input batch and produces an output batch. Runs are applied
in submission order (``seq``) and later runs may consume batches that earlier
runs create, so some questions are order-dependent:

* output batch naming takes the first free name per base name, which is a
  set computation (free slots numbered against requests) - no loop;
* attribute inheritance follows the versions of batches (``inheritance``);
* lineage is a transitive closure, one round per generation.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import blank_as_null, flag, is_blank, not_blank, operation_suffix
from furrow.operators.documents import number_within_groups
from furrow.operators.inventory import bin_contents
from furrow.operators.mixing import FLAGS, mixing_conflicts

DEC = "decimal(18,4)"
DEC38 = "decimal(38,4)"


def validated_runs(runs: DataFrame) -> DataFrame:
    """Adds the recomputed ``waste_qty`` / ``loss_percent``, ``recomputed`` and the defaulted ``output_item``.

    Only when both quantities are non-zero: waste = input - output (negative
    when output exceeds input) and loss = waste / input x 100, 0 for a
    negative input. Otherwise the stored values stay.
    """
    i, o = F.col("input_qty"), F.col("output_qty")
    rec = i.isNotNull() & o.isNotNull() & (i != 0) & (o != 0)
    waste = (i - o).cast(DEC)
    loss = F.when(i > 0, (i - o).cast("double") / i.cast("double") * 100.0).otherwise(F.lit(0.0))
    return runs.withColumn("recomputed", rec).withColumn(
        "waste_qty", F.when(rec, waste).otherwise(F.col("waste_qty"))).withColumn(
        "loss_percent", F.when(rec, loss).otherwise(F.col("loss_percent"))).withColumn(
        "output_item", F.coalesce(blank_as_null("output_item"), F.col("input_item")))


def active_runs(runs: DataFrame) -> DataFrame:
    """Runs that are not cancelled (docstatus other than 2)."""
    return runs.where(F.col("docstatus") != 2)


_NAME_RE = r"^(.*[^0-9])([0-9]*)$"


def allocate_output_batches(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """Names of the batches auto-batching runs create: first free candidate per base, in ``seq`` order.

    Candidates for a base are the base, then base1, base2, ... A base with r
    requests and t taken candidates needs at most r + t slots, so the slots
    are generated, taken ones removed by an anti-join, and the k-th request
    of a base gets the k-th free slot. Both numberings are distributed, so a
    base with very many requests is not one task.
    """
    req = active_runs(runs).where(is_blank("output_batch") & flag("auto_create_batch")).select(
        F.col("name").alias("run"), "seq",
        F.concat(F.col("input_batch"), F.lit("-"), operation_suffix("operation_type")).alias("base"))
    bases = req.groupBy("base").agg(F.count(F.lit(1)).alias("r"))
    parsed = batches.select(F.regexp_extract("name", _NAME_RE, 1).alias("base"),
                            F.regexp_extract("name", _NAME_RE, 2).alias("digits"))
    slot = (F.when(F.col("digits") == "", F.lit(0).cast("long"))
            .when(F.col("digits").rlike("^[1-9][0-9]{0,17}$"), F.col("digits").cast("long")))
    taken = parsed.select("base", slot.alias("slot")).where(F.col("slot").isNotNull()).join(
        bases.select("base").hint("merge"), "base", "left_semi").distinct().hint("merge")
    t = taken.groupBy("base").agg(F.count(F.lit(1)).alias("t"))
    slots = bases.join(t, "base", "left").select(
        "base", F.explode(F.sequence(F.lit(0).cast("long"),
                                     (F.col("r") + F.coalesce("t", F.lit(0)) - 1).cast("long"))).alias("slot"))
    free = number_within_groups(slots.join(taken, ["base", "slot"], "left_anti"), ["base"], ["slot"], "k")
    req = number_within_groups(req, ["base"], ["seq", "run"], "k")
    j = req.join(free.hint("merge"), ["base", "k"])
    name = F.when(F.col("slot") == 0, F.col("base")).otherwise(F.concat(F.col("base"), F.col("slot").cast("string")))
    return j.select("run", "seq", name.alias("output_batch"))


def resolve_output_batches(runs: DataFrame, allocation: DataFrame) -> DataFrame:
    """Active runs with ``out_batch``: explicit output batch, else the allocated one (auto), else NULL."""
    a = allocation.select(F.col("run").alias("name"), F.col("output_batch").alias("_alloc")).hint("merge")
    r = active_runs(runs).join(a, "name", "left")
    out = F.when(not_blank("output_batch"), F.col("output_batch")).when(flag("auto_create_batch"), F.col("_alloc"))
    return r.withColumn("out_batch", out).drop("_alloc")


def entry_name(run_name: Column, stored: Column) -> Column:
    """The run's stock entry: the stored name, or one derived from the run name."""
    return F.coalesce(blank_as_null(stored), F.concat(F.lit("MAT-STE-"), run_name))


def repack_entries(resolved: DataFrame) -> DataFrame:
    """Two lines per run: consume the input batch, produce the output batch (waste has no line)."""
    r = validated_runs(resolved)
    lines = F.array(
        F.struct(F.lit(1).alias("idx"), F.col("input_item").alias("item_code"), F.col("input_qty").alias("qty"),
                 F.col("warehouse").alias("s_warehouse"), F.lit(None).cast("string").alias("t_warehouse"),
                 F.col("input_batch").alias("batch_no"), F.lit(False).alias("is_finished_item")),
        F.struct(F.lit(2).alias("idx"), F.col("output_item").alias("item_code"), F.col("output_qty").alias("qty"),
                 F.lit(None).cast("string").alias("s_warehouse"), F.col("warehouse").alias("t_warehouse"),
                 F.col("out_batch").alias("batch_no"), F.lit(True).alias("is_finished_item")))
    e = r.select(F.col("name").alias("run"), "company", "posting_date",
                 entry_name(F.col("name"), F.col("stock_entry")).alias("stock_entry"), F.inline(lines))
    return e.select("run", F.col("idx").cast("int"), F.lit("Repack").alias("stock_entry_type"), "company",
                    "posting_date", "item_code", F.col("qty").cast(DEC), "s_warehouse", "t_warehouse", "batch_no",
                    "is_finished_item", "stock_entry")


def ledger_deltas(entries: DataFrame) -> DataFrame:
    """Stock ledger rows of repack entries: -input from the source, +output into the target."""
    out = F.col("idx") == 2
    return entries.select(
        F.col("stock_entry").alias("voucher_no"), F.lit("Stock Entry").alias("voucher_type"), "company",
        "item_code", "batch_no", F.coalesce("t_warehouse", "s_warehouse").alias("warehouse"),
        F.to_timestamp_ntz(F.col("posting_date").cast("string")).alias("posting_datetime"),
        F.when(out, F.col("qty")).otherwise(-F.col("qty")).cast(DEC).alias("actual_qty"),
        F.lit(False).alias("is_cancelled"))


def lineage_edges(resolved: DataFrame) -> DataFrame:
    """(run, src, dst): input batch to output batch, self-loops left out."""
    return resolved.where(F.col("out_batch").isNotNull() & (F.col("input_batch") != F.col("out_batch"))).select(
        F.col("name").alias("run"), F.col("input_batch").alias("src"), F.col("out_batch").alias("dst"))


def batch_closure(edges: DataFrame) -> DataFrame:
    """(batch, ancestor, depth): every ancestor reaching a batch, with the fewest edges.

    Semi-naive breadth-first expansion: each round extends only the pairs
    found in the previous round. Every round is checkpointed once and kept;
    the known pairs are the union of the kept rounds.
    """
    e = edges.select("src", "dst").distinct().checkpoint()
    frontier = e.select(F.col("dst").alias("batch"), F.col("src").alias("ancestor"), F.lit(1).alias("depth")).where(
        F.col("batch") != F.col("ancestor")).distinct().checkpoint()
    rounds = [frontier]
    for depth in count(2):
        known = reduce(DataFrame.unionByName, rounds)
        step = frontier.join(e, frontier["ancestor"] == e["dst"]).select(
            "batch", F.col("src").alias("ancestor")).where(F.col("batch") != F.col("ancestor")).distinct()
        step = step.join(known, ["batch", "ancestor"], "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        if step.isEmpty():
            return known
        rounds.append(step)
        frontier = step


def batch_lineage(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """(batch, ancestor, depth, runs): runs counts the distinct runs on any path from ancestor to batch.

    An edge u -> v lies on such a path exactly when the ancestor reaches u
    (or is u) and v reaches the batch (or is it).
    """
    nodes = edges.select(F.col("src").alias("b")).union(edges.select(F.col("dst").alias("b"))).distinct()
    reach = closure.select("batch", "ancestor").unionByName(
        nodes.select(F.col("b").alias("batch"), F.col("b").alias("ancestor")))
    up = reach.select(F.col("batch").alias("src"), F.col("ancestor").alias("a"))
    down = reach.select(F.col("ancestor").alias("dst"), F.col("batch").alias("d"))
    on_path = edges.join(up, "src").join(down, "dst").where(F.col("a") != F.col("d"))
    runs = on_path.groupBy(F.col("d").alias("batch"), F.col("a").alias("ancestor")).agg(
        F.count_distinct("run").cast("int").alias("runs"))
    return closure.join(runs, ["batch", "ancestor"], "left").select(
        "batch", "ancestor", F.col("depth").cast("int"), F.coalesce("runs", F.lit(0)).cast("int").alias("runs"))


def organic_claim_audit(batches: DataFrame, written_states: DataFrame, closure: DataFrame, bins: DataFrame, lines: DataFrame) -> DataFrame:
    """Batches carried as organic that are treated or come from treated or non-organic batches, with their stock and sales.

    ``written_states`` has the batches that runs wrote, with the flags these
    left; the others are as in ``batches``. An ancestor that is in neither has
    no flags, so it is not organic.
    """
    def flags(found: DataFrame, name: str) -> DataFrame:
        return found.select(F.col(name).alias("batch"), flag("is_organic").alias("organic"), flag("is_chemically_treated").alias("chemical"))

    now = flags(written_states, "batch")
    now = now.unionByName(flags(batches, "name").join(now, "batch", "left_anti"))
    origins = closure.join(now.withColumnRenamed("batch", "ancestor"), "ancestor", "left")
    unfit = origins.where(flag("chemical") | ~flag("organic")).groupBy("batch").agg(
        F.count("*").alias("unfit"), F.min(F.struct("depth", "ancestor")).alias("nearest"))
    claims = now.where("organic").join(unfit, "batch", "left").where(F.col("chemical") | F.col("unfit").isNotNull())
    stock = bins.groupBy(F.col("batch_no").alias("batch")).agg(F.sum("qty").alias("stock"))
    sold = lines.groupBy(F.col("batch_no").alias("batch")).agg(F.sum("qty").alias("sold"), F.count_distinct("customer").alias("customers"))
    none = F.lit(0)
    return claims.join(stock, "batch", "left").join(sold, "batch", "left").select(
        "batch", F.col("chemical").alias("chemically_treated"), F.coalesce("unfit", none).alias("unfit_ancestors"),
        F.col("nearest.ancestor").alias("nearest_unfit"), F.coalesce("stock", none).cast(DEC38).alias("stock_qty"),
        F.coalesce("sold", none).cast(DEC38).alias("sold_qty"), F.coalesce("customers", none).alias("customers"))


def recall_trace(lines: DataFrame, closure: DataFrame, origins: DataFrame) -> DataFrame:
    """Per (origin, customer): the origin's sold batches and descendants bought by that customer.

    Sales are pre-aggregated per (batch, customer) before the fan-out to
    origins, so a hot batch costs one row per customer.
    """
    per_batch = lines.where(F.col("batch_no").isNotNull()).groupBy("batch_no", "customer").agg(
        F.sum("qty").alias("qty"), F.min("posting_date").alias("first_sale"), F.max("posting_date").alias("last_sale"))
    mapping = closure.select(F.col("ancestor").alias("origin"), F.col("batch").alias("batch_no")).join(
        origins.select(F.col("batch").alias("origin")), "origin", "left_semi").unionByName(
        origins.select(F.col("batch").alias("origin"), F.col("batch").alias("batch_no"))).distinct()
    j = per_batch.join(mapping, "batch_no")
    return j.groupBy("origin", "customer").agg(
        F.count(F.lit(1)).cast("int").alias("sold_batches"), F.sum("qty").cast(DEC38).alias("qty"),
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"))


def cancel_processing_runs(runs: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-run counts, new ledger): cancelled runs' posted entries and their uncancelled ledger rows."""
    cancel = runs.where((F.col("docstatus") == 2) & not_blank("stock_entry")).select(
        F.col("name").alias("run"), "stock_entry")
    entries = cancel.select(F.col("stock_entry").alias("voucher_no")).distinct()
    live = ledger.where(~flag("is_cancelled")).join(entries, "voucher_no", "left_semi")
    counts = live.groupBy(F.col("voucher_no").alias("stock_entry")).agg(F.count(F.lit(1)).alias("ledger_rows"))
    per_run = cancel.join(counts, "stock_entry", "left").select(
        "run", "stock_entry", F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"))
    hit = entries.withColumn("_cancel", F.lit(True))
    new_ledger = ledger.join(hit, "voucher_no", "left").withColumn(
        "is_cancelled", F.when(F.col("_cancel"), F.lit(True)).otherwise(F.col("is_cancelled"))).select(*ledger.columns)
    return per_run, new_ledger


def input_batch_profile(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """Each run with its input batch's germination, purity, organic and chemical-treatment values."""
    b = batches.select(F.col("name").alias("input_batch"), "germination_percent", "purity_percent",
                       flag("is_organic").alias("is_organic"), flag("is_chemically_treated").alias("is_treated"))
    return runs.join(b, "input_batch", "left").select(
        F.col("name").alias("run"), "input_batch", "germination_percent", "purity_percent", "is_organic", "is_treated")


def check_input_batch(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """Runs whose input batch is unknown or belongs to another item."""
    b = batches.select(F.col("name").alias("input_batch"), F.col("item").alias("batch_item"))
    j = runs.join(b, "input_batch", "left")
    bad = F.col("batch_item").isNull() | (F.col("batch_item") != F.col("input_item"))
    return j.where(bad).select(
        F.col("name").alias("run"), "input_item", "input_batch",
        F.when(F.col("batch_item").isNull(), F.lit("unknown_batch")).otherwise(F.lit("other_item")).alias("reason"),
        "batch_item")


def processing_yield_summary(runs: DataFrame, varieties: DataFrame) -> DataFrame:
    """Yield of posted runs by operation, crop and month."""
    crops = varieties.where(F.col("linked_item").isNotNull()).groupBy(
        F.col("linked_item").alias("input_item")).agg(F.min_by("seed_crop", "name").alias("crop"))
    r = validated_runs(runs.where(F.col("docstatus") == 1)).join(crops, "input_item", "left")
    g = r.groupBy("operation_type", "crop", F.trunc("posting_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("input_qty").cast(DEC38).alias("input_qty"),
        F.sum("output_qty").cast(DEC38).alias("output_qty"),
        F.sum(F.coalesce("waste_qty", F.lit(0))).cast(DEC38).alias("waste_qty"))
    loss = F.when(F.col("input_qty") != 0,
                  F.col("waste_qty").cast("double") / F.col("input_qty").cast("double") * 100.0)
    return g.withColumn("loss_percent", loss)


def output_lines(resolved: DataFrame, versions: DataFrame) -> DataFrame:
    """Each run's output as an incoming stock line, with the flags that ``versions`` (run, state) give its batch."""
    r = validated_runs(resolved).join(versions.select(F.col("run").alias("name"), "state"), "name")
    return r.select(F.col("name").alias("run"), "seq", F.col("output_item").alias("item_code"), "warehouse",
                    F.col("out_batch").alias("incoming_batch"), *[flag(f"state.{c}").alias(f"in_{c}") for c in FLAGS])


def output_mixing_check(resolved: DataFrame, versions: DataFrame, ledger: DataFrame,
                        batches: DataFrame) -> DataFrame:
    """Conflicts of each run's output batch, as inherited, with other batches in its target bin."""
    lines = output_lines(resolved, versions).withColumnsRenamed({"run": "document", "seq": "idx"})
    return mixing_conflicts(lines, bin_contents(ledger, batches)).select(
        F.col("document").alias("run"), F.col("idx").alias("seq"), "item_code", "warehouse",
        F.col("incoming_batch").alias("output_batch"), "resident_batch", "rule")
