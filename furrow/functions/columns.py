"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
The ERP treats an empty string like a missing value and a NULL flag like
false; these helpers encode those rules once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.schemas import MONTHS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_as_null(c: str | Column) -> Column:
    """The value, or NULL when it is blank."""
    c = col(c)
    return F.when(c != F.lit(""), c)


def flag(c: str | Column) -> Column:
    """A boolean with NULL read as false."""
    return F.coalesce(col(c), F.lit(False))


def num(c: str | Column) -> Column:
    """A number with NULL read as 0 (decimal-typed inputs keep their type)."""
    return F.coalesce(col(c), F.lit(0))


def physical_treatment(prefix: str = "") -> Column:
    """Pelleted, primed or coated."""
    return flag(f"{prefix}is_pelleted") | flag(f"{prefix}is_primed") | flag(f"{prefix}is_coated")


def treated(prefix: str = "") -> Column:
    """Chemically treated, pelleted, primed or coated."""
    return flag(f"{prefix}is_chemically_treated") | physical_treatment(prefix)


def retest_status(retest_date: str | Column, as_of, soon_days: int = 30) -> Column:
    """'No Test', 'Retest Due', 'Retest Soon' (0..soon_days ahead) or 'OK'."""
    d = col(retest_date)
    as_of = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    days = F.datediff(d, as_of)
    return (F.when(d.isNull(), F.lit("No Test"))
            .when(d < as_of, F.lit("Retest Due"))
            .when(days <= soon_days, F.lit("Retest Soon"))
            .otherwise(F.lit("OK")))


# Batch-name suffix each processing operation appends; any other operation gets "P".
OPERATION_SUFFIX = {
    "Cleaning": "C",
    "Grading": "G",
    "Priming": "PR",
    "Pelleting": "PL",
    "Chemical Treatment": "T",
    "Packaging": "PK",
}


def operation_suffix(operation: str | Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in OPERATION_SUFFIX.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col(operation)), F.lit("P"))


def month_number(month: str | Column) -> Column:
    """1..12 for an English month name (exact case), else NULL."""
    names = F.array(*[F.lit(m) for m in MONTHS])
    pos = F.array_position(names, col(month))
    return F.when(pos > 0, pos.cast("int"))


def fiscal_month_window(month: str | Column, fy_start: str | Column, fy_end: str | Column):
    """Date range a month name covers in a fiscal year.

    Returns ``(from_date, to_date, whole_year)``. The calendar year is the
    start year when the month is on or after the start month, else the end
    year. A blank or unknown name covers the whole fiscal year.
    """
    start, end = col(fy_start), col(fy_end)
    m = month_number(month)
    year = F.when(m >= F.month(start), F.year(start)).otherwise(F.year(end))
    first = F.make_date(year, m, F.lit(1))
    whole = m.isNull()
    from_date = F.when(whole, start).otherwise(first)
    to_date = F.when(whole, end).otherwise(F.last_day(first))
    return from_date, to_date, whole


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    return ~col(a).eqNullSafe(col(b))
