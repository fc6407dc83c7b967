"""What bins held over time, and where organic and treated stock met.

The ledger is folded into the moments at which a bin changed. For each kind of
batch (organic, chemically treated, ...) running totals give the number of
batches present and their stock, so questions about residents need no pairs of
batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import flag, num, physical_treatment, treated
from furrow.operators.inventory import DEC38, uncancelled
from furrow.operators.running import running_values

BIN = ["item_code", "warehouse"]


def batch_kinds(batches: DataFrame) -> DataFrame:
    """Per batch: organic, chemical, physical (pelleted, primed or coated), treated (chemical or physical)."""
    return batches.select(F.col("name").alias("batch_no"), flag("is_organic").alias("organic"),
                          flag("is_chemically_treated").alias("chemical"), physical_treatment().alias("physical"),
                          treated().alias("treated"))


def batch_balances(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Per bin, batch and moment of a change: the batch's stock before (``held``) and after (``holds``), never below 0."""
    keys = [*BIN, "batch_no"]
    moves = (uncancelled(ledger).groupBy(*keys, "posting_datetime").agg(F.sum("actual_qty").alias("change"))
             .withColumn("day", F.to_date("posting_datetime")))
    balance = running_values(moves, keys, "day", ["posting_datetime"], sums=("change",))
    return balance.select(
        *keys, "day", "posting_datetime", F.greatest(F.col("change_so_far") - F.col("change"), F.lit(0)).cast(DEC38).alias("held"),
        F.greatest("change_so_far", F.lit(0)).cast(DEC38).alias("holds")).join(batch_kinds(batches), "batch_no")


def bin_totals(balances: DataFrame, kinds: dict[str, Column]) -> DataFrame:
    """Per bin and moment: ``<kind>_n`` batches with ``<kind>_qty`` stock after it, and the same before it (``<kind>_n_before``, ...)."""
    entered = (F.col("holds") > 0).cast("int") - (F.col("held") > 0).cast("int")
    changes = {f"{kind}_{what}": F.sum(F.when(condition, value).otherwise(F.lit(0)))
               for kind, condition in kinds.items() for what, value in (("n", entered), ("qty", F.col("holds") - F.col("held")))}
    moments = balances.groupBy(*BIN, "day", "posting_datetime").agg(*[v.alias(c) for c, v in changes.items()])
    totals = running_values(moments, BIN, "day", ["posting_datetime"], sums=tuple(changes))
    return totals.select(*BIN, "posting_datetime", *[F.col(f"{c}_so_far").alias(c) for c in changes],
                         *[(F.col(f"{c}_so_far") - F.col(c)).alias(f"{c}_before") for c in changes])


def bin_mixing_periods(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Each unbroken period in which a bin held an organic batch and another, treated one."""
    balances = batch_balances(ledger, batches).where(F.col("organic") | F.col("treated"))
    totals = bin_totals(balances, {"organic": F.col("organic"), "treated": F.col("treated"),
                                   "both": F.col("organic") & F.col("treated")})

    def mixed(when: str) -> Column:
        organic, both_kinds, other = (F.col(f"{kind}_n{when}") for kind in ("organic", "both", "treated"))
        # One batch that is both kinds is no mixture by itself.
        return (organic > 0) & (other > 0) & (organic + other - both_kinds > 1)

    turns = totals.withColumn("mixed", mixed("")).where(F.col("mixed") != mixed("_before"))
    following = F.lead("posting_datetime").over(Window.partitionBy(*BIN).orderBy("posting_datetime"))
    return turns.withColumn("ended_at", following).where("mixed").select(
        *BIN, F.col("posting_datetime").alias("started_at"), "ended_at",
        *[F.col(c).cast(DEC38).alias(c) for c in ("organic_qty", "treated_qty")])


def arrivals(ledger: DataFrame, first_day, last_day) -> DataFrame:
    """Ledger rows that bring a batch from another warehouse by the same voucher, with the lowest such warehouse."""
    voucher = ["voucher_no", "item_code", "batch_no"]
    rows = uncancelled(ledger)
    # A voucher names few warehouses for a batch.
    sources = rows.where(F.col("actual_qty") < 0).groupBy(*voucher).agg(F.collect_set("warehouse").alias("sources"))
    others = F.array_min(F.filter("sources", lambda w: w != F.col("warehouse")))
    return (rows.where((F.col("actual_qty") > 0) & F.to_date("posting_datetime").between(F.lit(first_day), F.lit(last_day)))
            .join(sources, voucher).withColumn("from_warehouse", others).where(F.col("from_warehouse").isNotNull())
            .select("entry_id", *voucher, "warehouse", "posting_datetime", "from_warehouse"))


def stock_transfer_conflicts(ledger: DataFrame, batches: DataFrame, first_day, last_day) -> DataFrame:
    """Per transferred batch and mixing rule: the batches already in the target bin that break it, and their stock."""
    balances = batch_balances(ledger, batches)
    totals = bin_totals(balances, {kind: F.col(kind) for kind in ("organic", "chemical", "physical")})
    own = balances.select(*BIN, "batch_no", "posting_datetime", "held", "organic", "chemical", "physical")
    met = arrivals(ledger, first_day, last_day).join(own, [*BIN, "batch_no", "posting_datetime"]).join(totals, [*BIN, "posting_datetime"])

    def broken(rule: str, arriving: str, resident: str) -> Column:
        is_resident = F.col(resident) & (F.col("held") > 0)
        others = F.col(f"{resident}_n_before") - is_resident.cast("int")
        qty = F.col(f"{resident}_qty_before") - F.when(is_resident, F.col("held")).otherwise(F.lit(0))
        return F.when(F.col(arriving) & (others > 0), F.struct(
            F.lit(rule).alias("rule"), others.cast("long").alias("residents"), num(qty).cast(DEC38).alias("resident_qty")))

    rules = F.array_compact(F.array(broken("R1", "organic", "chemical"), broken("R2", "chemical", "organic"),
                                    broken("R3", "organic", "physical"), broken("R4", "physical", "organic")))
    return met.withColumn("found", F.explode(rules)).select(
        "entry_id", "found.rule", "voucher_no", "posting_datetime", "item_code", "batch_no", "from_warehouse", "warehouse",
        "found.residents", "found.resident_qty")
