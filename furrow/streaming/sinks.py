"""Idempotent keyed sinks for ``foreachBatch``.

Each attempt of a micro-batch writes its rows to a fresh folder
``batch=<id>/attempt=<number>-<uid>``; nothing is ever overwritten. Of a batch
that is run again after a failure, readers use the last finished attempt, in
every sink that it writes, so each batch counts once and sinks agree. Readers
then take, per key, the row of the highest batch: the table holds the latest
value of every key. Writes cost the size of the micro-batch, not of the table.

``compact``, run now and then beside the stream, merges the batches so far
into a base table, in folders by a hash of the columns that readers look rows
up by. Reads then take the base and the few batches after it, and a lookup
opens only the folders of its own keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.session import list_dir, path_exists


class KeyedLogSink:
    """A table keyed by ``keys`` built from per-batch folders of updated rows.

    ``lookup`` names the keys that reads may be limited by (default: all),
    ``shelves`` the number of folders of the base table; a sink keeps both for good.
    """

    def __init__(self, root: str, keys: list[str], lookup: list[str] | None = None, shelves: int = 256):
        self.root = root.rstrip("/")
        self.keys = keys
        self.lookup = lookup or keys
        self.shelf = F.pmod(F.xxhash64(*self.lookup), F.lit(shelves)).cast("int")

    def _attempts(self, spark: SparkSession, folder: str) -> list[str]:
        return [a for a in list_dir(spark, f"{self.root}/{folder}") if a.startswith("attempt=")]

    def _new_attempt(self, spark: SparkSession, folder: str) -> str:
        return f"{self.root}/{folder}/attempt={len(self._attempts(spark, folder)):06d}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows in a single pass to a new attempt folder."""
        df.write.mode("errorifexists").parquet(self._new_attempt(df.sparkSession, f"batch={batch_id:012d}"))

    def _finished(self, spark: SparkSession, kind: str, after: int = -1) -> dict[int, str]:
        """The last finished attempt of each ``kind`` folder with a number above ``after``."""
        found = {}
        for folder in list_dir(spark, self.root):
            if folder.startswith(f"{kind}=") and int(folder.split("=")[1]) > after:
                for a in reversed(self._attempts(spark, folder)):
                    if path_exists(spark, f"{self.root}/{folder}/{a}/_SUCCESS"):
                        found[int(folder.split("=")[1])] = f"{self.root}/{folder}/{a}"
                        break
        return found

    def committed(self, spark: SparkSession) -> list[str]:
        """The finished attempt folder of each batch that counts."""
        return list(self._finished(spark, "batch").values())

    def compact(self, spark: SparkSession, schema: T.StructType) -> int | None:
        """Merge all batches but the newest, which may run again, into a new base table; returns the last one merged.

        Without new batches nothing is written. Older folders stay, for readers that still use them.
        """
        base = max(self._finished(spark, "base"), default=-1)
        merged = sorted(self._finished(spark, "batch", after=base))[:-1]
        if not merged:
            return None
        rows = self._latest(spark, schema, upto=merged[-1]).withColumn("_shelf", self.shelf)
        rows.repartition("_shelf").sortWithinPartitions("_shelf", *self.lookup).write.mode("errorifexists").partitionBy("_shelf").parquet(
            self._new_attempt(spark, f"base={merged[-1]:012d}"))
        return merged[-1]

    def read(self, spark: SparkSession, schema: T.StructType, only: DataFrame | None = None) -> DataFrame:
        """Latest row per key; empty (with ``schema``) before the first batch.

        With ``only``, just the rows whose lookup columns equal those of one of
        its rows; missing values match nothing.
        """
        return self._latest(spark, schema, only)

    def _latest(self, spark: SparkSession, schema: T.StructType, only: DataFrame | None = None, upto: int | None = None) -> DataFrame:
        bases = self._finished(spark, "base")
        base = max(bases, default=-1)
        batches = [path for n, path in self._finished(spark, "batch", after=base).items() if upto is None or n <= upto]
        rows = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
        if batches:
            with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
            rows = spark.read.schema(with_batch).option("basePath", self.root).parquet(*batches).drop("attempt")
        if bases:
            kept = spark.read.schema(T.StructType([*schema.fields, T.StructField("_shelf", T.IntegerType())])).parquet(bases[base])
            if only is not None:
                # At most one number for each folder of the base table.
                kept = kept.where(F.col("_shelf").isin([r[0] for r in only.select(self.shelf).distinct().collect()]))
            rows = rows.unionByName(kept.drop("_shelf").withColumn("batch", F.lit(base).cast("long")))
        if only is not None:
            rows = rows.join(only.select(*self.lookup).distinct(), self.lookup, "left_semi")
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
