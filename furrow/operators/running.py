"""Running values in groups of any size.

A plain window puts all rows of a busy key into one task. Here each key is cut
into ordered parts, such as days: a first window runs over one row per part,
a second one within each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_values(rows: DataFrame, keys: list[str], part: str, order: list[str], *,
                   sums: tuple[str, ...] = (), latest: tuple[str, ...] = ()) -> DataFrame:
    """Add ``<column>_so_far`` to each row: the value over its key's rows up to itself.

    Rows are ordered by ``part``, which must not be NULL, then by ``order``.
    Columns in ``sums`` are added up; of those in ``latest``, whose values must
    grow in this order, the last one that is not NULL is taken.
    """
    through = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, part).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest])
    offsets = parts.select(
        *[F.col(k).alias(f"_{k}") for k in [*keys, part]],
        *[F.sum(c).over(before).alias(f"_before_{c}") for c in sums],
        *[F.max(c).over(before).alias(f"_before_{c}") for c in latest])
    joined = rows.join(offsets, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, part]])
    return joined.select(
        *rows.columns,
        *[(F.coalesce(F.col(f"_before_{c}"), F.lit(0)) + F.sum(c).over(through)).alias(f"{c}_so_far") for c in sums],
        *[F.coalesce(F.max(c).over(through), F.col(f"_before_{c}")).alias(f"{c}_so_far") for c in latest])
