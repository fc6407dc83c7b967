"""furrow: seed-supply analytics on Spark.

Sales by variety and territory, stock balances and retest status by batch,
organic/treated mixing checks (batch and streaming), forecast and target
planning, processing-run lineage and a variety catalog that stays in sync
with stock items. Every operator is a DataFrame function over whole tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
