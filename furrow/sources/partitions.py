"""Tables of which a load rewrites only the partitions it changes.

A version of the table is a list of partitions, each with the folder of the
load that wrote it last. A load writes the partitions it changes to a folder of
its own and then publishes a new list, which takes over all other partitions
as they are. Readers see a load once its list is complete; a load that fails
leaves a folder that no list names.
"""

from __future__ import annotations

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from furrow.session import list_dir
from furrow.sources.snapshots import SnapshotTable, key_match

LISTED = "part string, folder string, origin string"


class PartitionedTable:
    """A keyed table under ``root``, partitioned by the text column ``partition``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: list[str], partition: str = "posting_month"):
        self.spark, self.schema, self.keys, self.partition = spark, schema, keys, partition
        self.data = f"{root.rstrip('/')}/data"
        self.lists = SnapshotTable(spark, f"{root.rstrip('/')}/versions")

    def partitions(self) -> dict[str, str]:
        """Folder of each partition of the current version."""
        return {r["part"]: r["folder"] for r in self._listed() if r["folder"]}

    def origins(self) -> dict[str, str]:
        """What each partition was made from, where its writer noted it; also of partitions without rows."""
        return {r["part"]: r["origin"] for r in self._listed()}

    def _listed(self) -> list[Row]:
        listed = self.lists.read(LISTED)
        return [] if listed is None else listed.collect()

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """The current rows, or those of some partitions, with the partition column last."""
        schema = StructType(list(self.schema)).add(self.partition, StringType())
        paths = [f"{self.data}/{folder}" for part, folder in self.partitions().items() if only is None or part in only]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.data).parquet(*paths).select(*schema.names)

    def merge(self, rows: DataFrame) -> set[str]:
        """Replace the rows that share a key with ``rows``, add the others, and return the partitions this changed.

        ``rows`` has the table's columns with the partition, and each key
        once. A row that moves to another partition leaves its old one, and a
        row that is there already changes nothing.
        """
        columns = [*self.schema.names, self.partition]
        rows = rows.select(*columns)
        before = self.partitions()
        changed = set()
        if before:
            # Only the keys of the whole table are read to find the partitions where these rows are now.
            keys = self.read().select(*self.keys, self.partition)
            near = {r[0] for r in keys.join(rows, key_match(keys, rows, self.keys), "left_semi").select(self.partition).distinct().collect()}
            held = self.read(near).select(*[F.col(k).alias(f"_{k}") for k in self.keys], F.struct(*columns).alias("_held"))
            met = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
            rows = rows.join(held, met, "left").where(~F.struct(*columns).eqNullSafe(F.col("_held"))).select(
                *columns, F.col(f"_held.{self.partition}").alias("_from")).checkpoint()
            changed = {part for r in rows.select(self.partition, "_from").distinct().collect() for part in r if part is not None}
            kept = self.read(changed)
            rows = kept.join(rows, key_match(kept, rows, self.keys), "left_anti").unionByName(rows.drop("_from"))
            if not changed:
                return changed
        return self.replace(rows, changed)

    def replace(self, rows: DataFrame, changed: Collection[str] = (), origins: dict[str, str] | None = None) -> set[str]:
        """Write ``rows`` in place of the partitions ``changed`` and of those that ``rows`` fall in; returns all of these.

        ``origins`` notes for each partition what it was made from.
        """
        before, noted = self.partitions(), self.origins()
        load = f"load={uuid4().hex}"
        # Each task writes one or two partitions; a large one is split over several tasks.
        rows.repartitionByRange(self.partition, *self.keys).write.partitionBy(self.partition).parquet(f"{self.data}/{load}")
        written = {name.split("=", 1)[1]: f"{load}/{name}" for name in list_dir(self.spark, f"{self.data}/{load}") if "=" in name}
        changed = {*changed, *written}
        after = {part: folder for part, folder in before.items() if part not in changed} | written
        noted |= {part: (origins or {}).get(part) for part in changed}
        listed = [(part, after.get(part), origin) for part, origin in noted.items() if part in after or origin]
        self.lists.write(self.spark.createDataFrame(listed, LISTED).coalesce(1))
        return changed
