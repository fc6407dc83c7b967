"""An index for substring searches: which records hold which three letters.

``pieces`` lists, for every place in a search field, the up to three letters
that start there, with the record's key; it is sorted by piece, so a search
reads only the row groups of its own pieces. ``records`` holds the rows,
in folders by a hash of the key. A search finds the records that hold all
pieces of its text; these are candidates, which the plain filter confirms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.snapshots import write_snapshot

PIECE = 3


def write_index(rows: DataFrame, key: str, fields: list[str], path: str, parts: int = 16) -> str:
    """Write the index of ``rows`` to a new folder ``path``; ``key`` names a record, and rows may share one or have none.

    ``parts`` is the number of files of pieces and of folders of records.
    """
    shelf = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    places = lambda text: F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(PIECE)))
    lists = [F.when(F.length(c) > 0, places(F.lower(F.col(c)))).otherwise(F.array().cast("array<string>")) for c in fields]
    pieces = rows.select(F.col(key).alias("key"), shelf.alias("shelf"), F.explode(F.array_distinct(F.concat(*[
        F.coalesce(x, F.array().cast("array<string>")) for x in lists]))).alias("piece")).distinct()
    write_snapshot(pieces.repartitionByRange(parts, "piece", "key").sortWithinPartitions("piece", "key"), f"{path}/pieces")
    write_snapshot(rows.withColumn("_shelf", shelf).repartition("_shelf"), f"{path}/records", ["_shelf"])
    return path


def literal_runs(text: str, wildcards: bool) -> list[str]:
    """The parts of a search text that must occur as they are: between ``%`` and ``_`` unless a backslash escapes them."""
    if not wildcards:
        return [text]
    runs, chars = [""], iter(text)
    for c in chars:
        if c in "%_":
            runs.append("")
        else:
            runs[-1] += next(chars, "") if c == "\\" else c
    return runs


def _wanted(runs: list[str]) -> tuple[Column | None, int]:
    """Filter on the pieces that a record must hold, and how many different ones those are (0: at least one)."""
    full = sorted({run[i:i + PIECE] for run in runs for i in range(len(run) - PIECE + 1)})
    if full:
        return F.col("piece").isin(full), len(full)
    longest = max(runs, key=len)
    return (F.col("piece").startswith(longest), 0) if longest else (None, 0)


def candidates(spark: SparkSession, path: str, key: str, text: str, wildcards: bool = False) -> DataFrame:
    """The indexed rows whose search fields may hold ``text``, ignoring case; no row that holds it is missing.

    Texts under three letters are looked up as beginnings of pieces. A text
    without any letter that must occur returns all rows.
    """
    records = spark.read.parquet(f"{path}/records")
    wanted, count = _wanted(literal_runs(text.lower(), wildcards))
    if wanted is None:
        return records.drop("_shelf")
    found = spark.read.parquet(f"{path}/pieces").where(wanted).groupBy("shelf", "key").agg(F.count(F.lit(1)).alias("n"))
    found = found.where(F.col("n") >= count)
    same = [records["_shelf"] == found["shelf"], records[key].eqNullSafe(found["key"])]
    return records.join(found, reduce(lambda a, b: a & b, same), "left_semi").drop("_shelf")
