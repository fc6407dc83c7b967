"""Stock balances that are kept, so that reports need not add up the whole ledger.

For each month of the clean ledger the balance table holds one row per item,
warehouse, company and batch with the month's sum. It also notes which load of
the ledger a month was summed from. A load rewrites the months it changes, so
entries that arrive late or are cancelled later make exactly their months
stale. Stale months are summed again by ``update_balances``; until then reports
read their entries from the ledger and are never behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.operators.inventory import uncancelled
from furrow.sources.partitions import PartitionedTable

KEYS = ["item_code", "warehouse", "company", "batch_no"]


def balance_table(spark: SparkSession, target_root: str) -> PartitionedTable:
    """The kept month sums under ``target_root``."""
    schema = StructType.fromDDL("item_code string, warehouse string, company string, batch_no string, actual_qty decimal(38,4)")
    return PartitionedTable(spark, f"{target_root}/month_balance", schema, KEYS)


def stale_months(ledger: PartitionedTable, balances: PartitionedTable) -> set[str]:
    """Months whose entries changed since they were summed."""
    now, summed = ledger.partitions(), balances.origins()
    return {month for month in {*now, *summed} if now.get(month) != summed.get(month)}


def month_sums(entries: DataFrame) -> DataFrame:
    """Sum of each month's uncancelled entries per item, warehouse, company and batch; what adds up to 0 is left out."""
    sums = uncancelled(entries).groupBy(*KEYS, "posting_month").agg(F.sum("actual_qty").cast("decimal(38,4)").alias("actual_qty"))
    return sums.where(F.col("actual_qty") != 0).select(*KEYS, "actual_qty", "posting_month")


def update_balances(ledger: PartitionedTable, balances: PartitionedTable) -> set[str]:
    """Sum the stale months again, and only these; returns them."""
    stale = stale_months(ledger, balances)
    if stale:
        folders = ledger.partitions()
        balances.replace(month_sums(ledger.read(stale)), stale, {month: folders.get(month) for month in stale})
    return stale


def current_stock(ledger: PartitionedTable, balances: PartitionedTable) -> DataFrame:
    """What the stock reports read in place of the ledger: kept sums, and the entries of stale months.

    The rows have the ledger's columns that the reports use, so
    ``inventory.stock_balance`` and ``inventory.bin_contents`` take them as they are.
    """
    stale = stale_months(ledger, balances)
    kept = balances.read(balances.partitions().keys() - stale).select(*KEYS, "actual_qty")
    newest = uncancelled(ledger.read(stale)).select(*KEYS, F.col("actual_qty").cast("decimal(38,4)").alias("actual_qty"))
    return kept.unionByName(newest).withColumn("is_cancelled", F.lit(False))
