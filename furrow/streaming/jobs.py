"""Structured Streaming jobs.

* Variety sales per fiscal year, kept current from invoice lines: lines are
  de-duplicated by (invoice, idx) in the state store (no watermark - a late
  or repeated copy is recognised however late), totals are kept per
  (fiscal year, item) in state and fanned out to varieties in the sink.
* Per-bin stock balances kept current from the ledger, late rows included.
* The mixing gate: each micro-batch of stock documents is checked against
  the ledger as it stands when the batch runs, and one verdict per
  document is published.

All three run from a checkpoint, so a stop and restart resumes where it left
off, and write through :class:`KeyedLogSink`, so a re-run batch is written
once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.columns import flag
from furrow.operators import inventory, mixing
from furrow.operators.fiscal import tag_fiscal_year
from furrow.operators.sales import attach_varieties
from furrow.schemas import SCHEMAS
from furrow.settings import BLOCK, WARNING
from furrow.streaming.sinks import KeyedLogSink

SALES_SCHEMA = T.StructType([
    T.StructField("fiscal_year", T.StringType()), T.StructField("variety", T.StringType()),
    T.StructField("qty_sold", T.DecimalType(38, 4)), T.StructField("total_amount", T.DecimalType(38, 4))])

BIN_SCHEMA = T.StructType([
    T.StructField("item_code", T.StringType()), T.StructField("batch_no", T.StringType()),
    T.StructField("warehouse", T.StringType()), T.StructField("qty", T.DecimalType(38, 4)),
    T.StructField("entries", T.LongType()), T.StructField("last_posting", T.TimestampNTZType())])

VERDICT_SCHEMA = T.StructType([
    T.StructField("document", T.StringType()), T.StructField("verdict", T.StringType()),
    T.StructField("pairs", T.IntegerType()), T.StructField("first_line", T.IntegerType()),
    T.StructField("first_resident", T.StringType()), T.StructField("message", T.StringType())])


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files, with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, mode: str, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def sales_item_totals(lines: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Streaming totals per (fiscal year, item) of posted lines, each (invoice, idx) once."""
    posted = lines.where(F.col("docstatus") == 1).dropDuplicates(["invoice", "idx"])
    tagged = tag_fiscal_year(posted, fiscal_years)
    return tagged.groupBy("fiscal_year", "item_code").agg(
        F.sum("qty").cast("decimal(38,4)").alias("qty_sold"), F.sum("amount").cast("decimal(38,4)").alias("total_amount"))


def start_sales_stream(lines: DataFrame, items: DataFrame, varieties: DataFrame, fiscal_years: DataFrame,
                       sink: KeyedLogSink, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep (fiscal_year, variety) sales current in ``sink``."""
    totals = sales_item_totals(lines, fiscal_years)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = attach_varieties(batch, items, varieties).select("fiscal_year", "variety", "qty_sold", "total_amount")
        sink.write(rows, batch_id)

    return _run(totals, "update", handle, checkpoint_dir, available_now)


def bin_balances(ledger: DataFrame) -> DataFrame:
    """Streaming balance, entry count and latest posting per (item, batch, warehouse)."""
    counted = ledger.where(~flag("is_cancelled"))
    return counted.groupBy("item_code", "batch_no", "warehouse").agg(
        F.sum("actual_qty").cast("decimal(38,4)").alias("qty"), F.count(F.lit(1)).alias("entries"),
        F.max("posting_datetime").alias("last_posting"))


def bin_balance_sink(root: str, shelves: int = 256) -> KeyedLogSink:
    """A sink for bin balances that are looked up by item and warehouse."""
    return KeyedLogSink(root, ["item_code", "batch_no", "warehouse"], ["item_code", "warehouse"], shelves)


def start_bin_balance_stream(ledger: DataFrame, sink: KeyedLogSink, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep per-bin balances current in ``sink``."""
    return _run(bin_balances(ledger), "update", lambda b, i: sink.write(b, i), checkpoint_dir, available_now)


def start_mixing_gate(documents: DataFrame, load_ledger: Callable[[], DataFrame] | None,
                      load_batches: Callable[[], DataFrame], sink: KeyedLogSink, violations: KeyedLogSink,
                      checkpoint_dir: str, policy: str | None = WARNING, available_now: bool = True,
                      balances: KeyedLogSink | None = None) -> StreamingQuery:
    """Check stock documents as they arrive; publish one verdict per document.

    Each micro-batch re-reads the ledger and batches through the loaders, so
    it sees the stock as it stands then. Only the bins the batch's lines
    move into are summed. Documents that warn or block are also written to
    ``violations``.

    With ``balances``, the sink of :func:`start_bin_balance_stream`, the gate
    looks its bins up there and never reads the ledger; it is then as current
    as that stream. Make that sink with ``bin_balance_sink`` and compact it
    regularly.
    """
    docs = documents.dropDuplicates(["name"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batches = load_batches()
        incoming = mixing.incoming_lines(batch, batches).cache()
        touched = incoming.select("item_code", "warehouse").distinct()
        if balances:
            ledger = balances.read(batch.sparkSession, BIN_SCHEMA, only=touched).select(
                "item_code", "batch_no", "warehouse", F.col("qty").alias("actual_qty"), F.lit(False).alias("is_cancelled"))
        else:
            ledger = load_ledger().join(touched, ["item_code", "warehouse"], "left_semi")
        bins = inventory.bin_contents(ledger, batches)
        verdict = mixing.mixing_verdict(incoming, bins, policy).cache()
        sink.write(verdict, batch_id)
        flagged = verdict.where(F.col("verdict") != "pass").select(
            F.lit("stock_entry").alias("table"), F.col("document").alias("name"), F.col("first_line").alias("idx"),
            F.lit("mixing").alias("rule"),
            F.when(F.col("verdict") == BLOCK.lower(), F.lit("error")).otherwise(F.lit("warning")).alias("severity"),
            "message")
        violations.write(flagged, batch_id)
        verdict.unpersist()
        incoming.unpersist()

    return _run(docs, "append", handle, checkpoint_dir, available_now)
