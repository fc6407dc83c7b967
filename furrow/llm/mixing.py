"""Mixing documents to target shares of tokens by iterative proportional fitting.

Documents are summed into cells (source, language, topic); fitting scales the
cells until every source, language and topic has its target share of tokens.
A cell's weight per token, scaled so that the largest is 1, is the chance of
each of its documents to be kept. Everything is DataFrame work.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import free_name, saved

#: Topics by the first pattern that a text holds; texts without any are "general".
TOPIC_PATTERNS = {
    "legal": r"[Ll]icen[cs]ed?\b|[Cc]opyright\b|[Ww]arranty\b",
    "contact": r"\w@\w|\+\d",
    "technical": r"://|[{}<>=]|\d\.\d+\.\d+\.\d",
    "listing": r" \| ",
}
#: Target shares are the present shares raised to this power: 1 keeps a margin, 0 makes its values equal.
TEMPERATURE = {"source": 0.5, "lang": 0.7, "topic": 0.9}
#: Fitting ends when no margin is further from its target than this share.
TOLERANCE = 1e-4
#: It also ends when no cell grows by more than this part of itself or shrinks by more than this share.
STILL = 1e-5
NO_VALUE = "(none)"


def topic_of(text: Column, patterns: Mapping[str, str] = TOPIC_PATTERNS) -> Column:
    found = F.lit("general")
    for name, pattern in reversed(patterns.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def target_shares(cells: DataFrame, margin: str, targets: Mapping[str, float] | float) -> DataFrame:
    """Columns ``margin`` and ``share``: the given shares of the values present, or tempered present shares."""
    totals = cells.groupBy(margin).agg(F.sum("tokens").alias("held"))
    if isinstance(targets, Mapping):
        given = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair]) if targets else F.lit(None)
        share = F.coalesce(F.element_at(given, F.col(margin)), F.lit(0.0)) if targets else F.lit(0.0)
    else:
        share = F.pow(F.col("held").cast("double"), F.lit(float(targets)))
    shares = totals.select(margin, F.when(F.col("held") > 0, share).otherwise(0.0).alias("share"))
    return shares.crossJoin(F.broadcast(shares.agg(F.sum("share").alias("all")))).select(
        margin, F.when(F.col("all") > 0, F.col("share") / F.col("all")).otherwise(0.0).alias("share"))


def rake(cells: DataFrame, margins: Mapping[str, Mapping[str, float] | float], tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``weight`` to cells with ``tokens``, so that each margin's weights have its target shares of 1.

    Ends when the largest miss of a sweep is below ``tolerance``, or when the
    weights stand still, as with targets that no weights can meet together; a
    warning then states the miss that is left. A cell that is still tiny may
    be what the targets need, so its growth counts in proportion to itself.
    """
    spark = cells.sparkSession
    cells = saved(spark, cells, "cells")
    shares = {m: saved(spark, target_shares(cells, m, t), "shares") for m, t in margins.items()}
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    while True:
        fitted = fitted.withColumns({"miss": F.lit(0.0), "old": F.col("weight")})
        for margin, share in shares.items():
            sums = fitted.groupBy(margin).agg(F.sum("weight").alias("sum")).join(share, margin)
            factor = F.when(F.col("sum") > 0, F.col("share") / F.col("sum")).otherwise(0.0)
            fitted = fitted.join(sums, margin).select(
                *cells.columns, "old", (F.col("weight") * factor).alias("weight"),
                F.greatest("miss", F.abs(F.col("sum") - F.col("share"))).alias("miss"))
        fitted = saved(spark, fitted, "fitted")
        change = F.col("weight") - F.col("old")
        miss, growth, loss = (x or 0.0 for x in fitted.agg(
            F.max("miss"), F.max(F.when(F.col("old") > 0, change / F.col("old"))), F.max(-change)).first())
        fitted = fitted.drop("miss", "old")
        if miss < tolerance:
            return fitted
        if growth < STILL and loss < STILL:
            warnings.warn(f"The target shares are not met together: a share is off by {miss:.4f}.", stacklevel=2)
            return fitted


def mix_documents(documents: DataFrame, *, margins: Mapping[str, Mapping[str, float] | float] = TEMPERATURE,
                  id_column: str = "doc_id", text_column: str = "text", topic: Column | None = None, seed: int = 0) -> DataFrame:
    """Add ``topic``, ``tokens``, ``probability`` and ``selected`` to each document.

    ``margins`` names columns (or ``topic``) with the wanted share of each
    value, or the power that tempers the present shares. Tokens are runs of
    other characters than white space. Missing values of a margin are a value
    of their own; documents without tokens have the chance of their cell.
    Whether a document is selected depends on its id, text and ``seed``
    alone, so repeated rows share their fate. Existing columns with the new
    names are replaced.
    """
    text = F.col(text_column)
    rows = documents.withColumns({"topic": topic_of(F.coalesce(text, F.lit(""))) if topic is None else topic,
                                  "tokens": F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")})
    names = {m: free_name(rows, f"_cell_{m}") for m in margins}
    rows = rows.withColumns({n: F.coalesce(F.col(m).cast("string"), F.lit(NO_VALUE)) for m, n in names.items()})
    cells = rows.groupBy(*names.values()).agg(F.sum("tokens").alias("tokens"))
    fitted = rake(cells, {names[m]: t for m, t in margins.items()})
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    highest = fitted.agg(F.max(rate).alias("highest")).first()["highest"] or 1.0
    chance = free_name(rows, "_chance")
    chances = fitted.select(*names.values(), (rate / highest).alias(chance))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text), F.lit(1 << 52)) / float(1 << 52)
    kept = [c for c in rows.columns if c not in names.values() and c.lower() not in ("probability", "selected")]
    return rows.join(chances, list(names.values())).select(
        *[F.col(f"`{c}`") for c in kept], F.col(chance).alias("probability"), (draw < F.col(chance)).alias("selected"))
