"""Arrow-batched Python columns: the tables stay with Spark, Python sees one bounded batch of texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts handled together hold at most so many rows and, beyond a single row, so many bytes.
BATCH_ROWS = 2000
BATCH_BYTES = 8 << 20


def bounded(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that none holds many rows or many bytes; a longer row comes alone."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            n = min(rows, batch.num_rows - start)
            while n > 1 and batch.slice(start, n).get_total_buffer_size() and batch.slice(start, n).nbytes > size:
                n = (n + 1) // 2
            yield batch.slice(start, n)
            start += n


def free_name(frame: DataFrame, stem: str) -> str:
    """A column name that ``frame`` does not have."""
    taken = {c.lower() for c in frame.columns}
    return next(name for i in count() if (name := f"{stem}{i or ''}").lower() not in taken)


def with_python_columns(frame: DataFrame, inputs: list[str], fields: str | StructType,
                        function: Callable[..., tuple[list, ...]], drop: tuple[str, ...] = (),
                        setup: Callable[[], Callable[..., tuple[list, ...]]] | None = None) -> DataFrame:
    """Append columns that ``function`` computes from the values of the columns ``inputs``.

    The function gets one list for each input and returns one list for each
    new field. Columns in ``drop`` are read but not returned; an existing
    column with the name of a new field is replaced. ``setup`` may build the
    function once in each task.
    """
    if isinstance(fields, str):
        fields = StructType.fromDDL(fields)
    new = {f.name.lower() for f in fields}
    read = [c for c in frame.columns if c.lower() not in new or c in inputs]
    kept = [c for c in read if c not in drop and c.lower() not in new]
    frame = frame.select(*[f"`{c}`" for c in read])
    schema = StructType([frame.schema[c] for c in kept] + list(fields))
    types = [f.type for f in to_arrow_schema(fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = setup() if setup else function
        for batch in bounded(batches):
            columns = apply(*[batch.column(read.index(c)).to_pylist() for c in inputs])
            arrays = [pa.array(values, type=kind) for values, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(read.index(c)) for c in kept] + arrays, names=schema.names)

    return frame.mapInArrow(run, schema)


def saved(spark: SparkSession, frame: DataFrame, name: str, **options: int | str) -> DataFrame:
    """Write ``frame`` to the shared work area and read it back: later steps neither recompute it nor lose it.

    ``options`` are those of Spark's Parquet writer.
    """
    from furrow.session import new_work_dir
    path = new_work_dir(spark, name)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
