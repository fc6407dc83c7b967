"""Writing results back: keyed upserts as new Parquet snapshots.

There are no transactions: a job never overwrites the path it reads. Each
write goes to a new snapshot folder; a versioned table is a folder of
numbered snapshots whose highest complete number is the current version.
Re-running a job on the same input writes an equal snapshot, so reruns are
idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import list_dir, new_work_dir, path_exists


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet snapshot at ``path`` (which must not exist)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the work area and read it back: later steps plan and run as if it were a stored table."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_snapshot(df, new_work_dir(spark, name)))


def written_large(df: DataFrame, name: str) -> DataFrame:
    """Like ``written``, for tables that grow with the input: joins shuffle them and never collect them for a broadcast."""
    return written(df, name).hint("merge")


def key_match(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Condition that rows of two tables share a key; missing values are equal."""
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_table(current: DataFrame, changes: DataFrame, keys: list[str],
                 update_columns: list[str] | None = None) -> DataFrame:
    """Replace rows by key, insert new keys, keep the rest.

    ``changes`` may carry only some columns: for an existing key only
    ``update_columns`` (default: every change column) are replaced; a new
    key gets NULL in the columns it does not carry. Keys compare NULL-safely.
    Applying the same changes twice gives the same table.
    """
    cols = current.columns
    update_columns = update_columns or [c for c in changes.columns if c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in update_columns]).withColumn("_hit", F.lit(True))
    j = current.join(ch, key_match(current, ch, keys), "left")
    kept = j.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(current[c]).alias(c) if c in update_columns
        else current[c] for c in cols])
    inserts = changes.join(current.select(*keys), key_match(changes, current, keys), "left_anti")
    inserts = inserts.select(*[
        (F.col(c) if c in changes.columns else F.lit(None)).cast(current.schema[c].dataType).alias(c) for c in cols])
    return kept.unionByName(inserts)


class SnapshotTable:
    """A folder of numbered snapshots ``v000001``, ``v000002``, ...; the highest complete one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit() and path_exists(
                    self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[1:]))
        return sorted(out)

    def current_path(self) -> str | None:
        v = self.versions()
        return f"{self.root}/v{v[-1]:06d}" if v else None

    def read(self, schema=None) -> DataFrame | None:
        path = self.current_path()
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version (it may read the current one).

        The number follows every version folder present, complete or not, so
        a folder left by a failed attempt is never written into again.
        """
        taken = [int(n[1:]) for n in list_dir(self.spark, self.root) if n.startswith("v") and n[1:].isdigit()]
        path = f"{self.root}/v{(max(taken) + 1 if taken else 1):06d}"
        return write_snapshot(df, path, partition_by)
