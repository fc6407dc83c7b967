"""Documents with ordered child lines, and distributed numbering.

Documents (forecasts, plans, stock entries) carry their lines as an array of
structs ordered by ``idx``. Per-document arithmetic uses higher-order array
functions on the row itself (no shuffle); set-level questions flatten the
lines to a ``(parent, idx)``-keyed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unnest_lines(docs: DataFrame, lines_col: str, header_cols: list[str] | None = None,
                 parent: str = "parent") -> DataFrame:
    """One row per line element: ``parent`` (the document name), line fields, header columns."""
    header_cols = header_cols or []
    exploded = docs.select(F.col("name").alias(parent), *header_cols, F.explode(lines_col).alias("_l"))
    return exploded.select(parent, "_l.*", *header_cols)


def nest_lines(lines: DataFrame, fields: list[str], parent: str = "parent",
               lines_col: str = "lines_list") -> DataFrame:
    """Per parent, the list of its line structs sorted by ``idx`` (the first field).

    A document's line count is bounded by the document, so the list is too.
    """
    assert fields[0] == "idx"
    return lines.groupBy(parent).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(lines_col))


def array_sum(arr: str | Column, field: str, dtype: str) -> Column:
    """Sum of ``field`` over an array of structs, NULL as 0, in a fixed decimal type."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.aggregate(F.coalesce(arr, F.array()), F.lit(0).cast(dtype),
                       lambda acc, x: (acc + F.coalesce(x[field], F.lit(0)).cast(dtype)).cast(dtype))


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                         name: str = "rn") -> DataFrame:
    """``name`` = 1, 2, ... within each group in ``order_cols`` order, without one task per group.

    A window partitioned by a low-cardinality key sends a hot group to one
    task. Instead the rows are range-sorted across all tasks, each task's row
    count gives its starting offset (a table with one row per task), and a
    row's number is its global position minus its group's first position.
    ``order_cols`` must make the order total. The sorted rows are
    checkpointed so the sort runs once.
    """
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ordered = (df.orderBy(*keys)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
               .checkpoint())
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per task: a running sum over them is tiny.
    offsets = counts.select("_pid", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    pos = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        "_pos", F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
    firsts = pos.groupBy(*group_cols).agg(F.min("_pos").alias("_first"))
    numbered = pos.join(firsts, [pos[c].eqNullSafe(firsts[c]) for c in group_cols]).select(
        pos["*"], "_first")
    return numbered.withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_local", "_off", "_pos", "_first")
