"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest pivots, in order. Each of them keeps an
inverted list of the vectors it describes. Two vectors on a common list are
candidates when they share enough pivots; their exact cosine decides. A pair
counts on the first list that it shares, so no pair counts twice.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import bounded, saved
from furrow.llm.components import connected_components

COSINE = 0.9
#: Pivots that describe a vector, and how many of them two candidates share at least.
NEAREST = 8
SHARED = 1
#: Pivots in proportion to the root of the number of vectors, up to a bound that keeps them small enough to send to every task.
PIVOTS_PER_ROOT = 4
MAX_PIVOTS = 16_384
#: Lists are compared in blocks of so many vectors.
LIST_BLOCK = 2048


def unit_vectors(values: list) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1 in double precision, and which inputs they come from; others cannot link."""
    usable = [i for i, v in enumerate(values) if v and None not in v and np.isfinite(v).all() and any(v)]
    if not usable:
        return np.zeros((0, 0)), np.zeros(0, np.int64)
    width = max(len(values[i]) for i in usable)
    rows = np.zeros((len(usable), width))
    for row, i in zip(rows, usable, strict=True):
        row[:len(values[i])] = values[i]
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), np.array(usable)


def _same_width(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, max(0, width - a.shape[1]))))[:, :width]


def spaced_pivots(unit: np.ndarray, block: int = 512) -> np.ndarray:
    """The rows that do not link with an earlier one that is kept, so that a group of copies gives one pivot."""
    kept = unit[:0]
    for at in range(0, len(unit), block):
        rows = unit[at:at + block]
        rows = rows[(rows @ kept.T < COSINE).all(axis=1)]
        close = rows @ rows.T >= COSINE
        free = np.ones(len(rows), bool)
        for i in range(len(rows)):
            if free[i]:
                free[i + 1:] &= ~close[i, i + 1:]
        kept = np.concatenate([kept, rows[free]])
    return kept


def nearest_pivots(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each row, nearest first; of equally near ones, those of smallest number."""
    # Rounding makes ties of cosines that differ by the order of their sums only.
    far = -np.round(_same_width(unit, pivots.shape[1]) @ pivots.T, 9)
    count = min(NEAREST, len(pivots))
    top = np.sort(np.argpartition(far, count - 1, axis=1)[:, :count], axis=1)
    last = np.take_along_axis(far, top, 1).max(axis=1, keepdims=True)
    tied = np.flatnonzero((far <= last).sum(axis=1) > count)
    top[tied] = np.sort(np.argsort(far[tied], axis=1, kind="stable")[:, :count], axis=1)
    return np.take_along_axis(top, np.argsort(np.take_along_axis(far, top, 1), axis=1, kind="stable"), 1)


def _link_lists(table: pa.Table) -> pa.Table:
    """Links within one pair of list blocks: per vector its number of links and the smallest id it connects to."""
    pivot, low, high = (table.column(c)[0].as_py() for c in ("pivot", "x", "y"))
    ids, block = (table.column(c).to_numpy() for c in ("id", "block"))
    vectors, _ = unit_vectors(table.column("vector").to_pylist())
    pivots = np.sort(np.array(table.column("pivots").to_pylist()), axis=1)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    i, j = np.nonzero(vectors[left] @ vectors[right].T >= COSINE)
    i, j = left[i], right[j]
    different = (ids[i] != ids[j]) & ((low != high) | (i < j))
    i, j = i[different], j[different]
    counts, label = np.zeros(len(ids), np.int64), ids.copy()
    for at in range(0, len(i), 1 << 18):
        a, b = i[at:at + (1 << 18)], j[at:at + (1 << 18)]
        common = pivots[a][:, :, None] == pivots[b][:, None, :]
        shared = common.any(axis=2)
        counted = (shared.sum(axis=1) >= SHARED) & (pivots[a, shared.argmax(axis=1)] == pivot)
        counts += np.bincount(np.concatenate([a[counted], b[counted]]), minlength=len(ids))
    while True:
        old = label.copy()
        np.minimum.at(label, i, old[j])
        np.minimum.at(label, j, old[i])
        if (label == old).all():
            break
    linked = np.unique(np.concatenate([i, j]))
    return pa.table({"id": ids[linked], "links": counts[linked], "low": label[linked]})


def near_duplicate_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links of each vector: columns ``id_column``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of ``COSINE`` or more. Missing and zero vectors
    and those with missing or non-finite components link with nothing; shorter
    vectors count as padded with zeros. Rows without an id are left out, and
    rows of one id are one vector, whose links are those of its distinct rows
    together. The smallest id of a component is the one kept.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(F.col("id").isNotNull())
    n = rows.count()
    wanted = min(MAX_PIVOTS, max(32, math.ceil(PIVOTS_PER_ROOT * math.sqrt(n))))
    chosen = rows.where(F.col("vector").isNotNull()).orderBy(F.xxhash64("id"), "id").limit(wanted).collect()
    reference, _ = unit_vectors([r["vector"] for r in chosen])
    held = spark.sparkContext.broadcast(spaced_pivots(reference))

    def describe(batches):
        for batch in bounded(batches):
            unit, usable = unit_vectors(batch.column(1).to_pylist())
            if not len(usable):
                continue
            top = nearest_pivots(unit, held.value)
            picked = batch.take(pa.array(usable))
            yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(top.tolist(), pa.list_(pa.int32()))],
                                             names=["id", "vector", "pivots"])

    kind = rows.schema["vector"].dataType.simpleString()
    described = saved(spark, rows.mapInArrow(describe, f"id long, vector {kind}, pivots array<int>"), "pivots")
    # Equal rows of one id say nothing new.
    lists = described.dropDuplicates(["id", "vector"]).withColumn("pivot", F.explode("pivots"))
    blocks = described.select(F.explode("pivots").alias("pivot")).groupBy("pivot").agg(
        F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("blocks"))
    spread = (lists.join(blocks, "pivot").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("pivot", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                      "block", "id", "vector", "pivots"))
    found = saved(spark, spread.groupBy("pivot", "x", "y").applyInArrow(_link_lists, "id long, links long, low long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    component = F.coalesce("component", "id")
    return (rows.select("id").distinct().join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
