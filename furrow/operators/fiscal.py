"""Fiscal calendar operators.

A fiscal year is a closed date range. The calendar is a bounded dimension
(a handful of rows per decade, not growing with the facts), so it is exploded
to one row per day and broadcast: tagging a fact row with its year becomes an
equi-join on the date instead of a range join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fiscal_days(fiscal_years: DataFrame) -> DataFrame:
    """One row per (fiscal_year, day) covered by each year, ends included."""
    fy = fiscal_years.where(F.col("year_start_date") <= F.col("year_end_date"))
    return fy.select(
        F.col("name").alias("fiscal_year"),
        F.explode(F.sequence("year_start_date", "year_end_date", F.expr("INTERVAL 1 DAY"))).alias("day"),
    )


def tag_fiscal_year(df: DataFrame, fiscal_years: DataFrame, date_col: str = "posting_date",
                    how: str = "inner", name: str = "fiscal_year") -> DataFrame:
    """Add ``name``: every fiscal year whose range contains ``date_col``.

    A date in two overlapping years yields two rows; with ``how='left'`` a
    date in no year keeps one row with a NULL year.
    """
    days = F.broadcast(fiscal_days(fiscal_years).withColumnRenamed("fiscal_year", name))
    joined = df.join(days, df[date_col] == days["day"], how)
    return joined.drop("day")


def assign_fiscal_year(invoice_lines: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """Each invoice with every fiscal year containing its posting date.

    Invoice header fields repeat on every line, so the invoices are made
    distinct first (a map-side-combined aggregate) and only then tagged.
    """
    invoices = invoice_lines.select("invoice", "posting_date").distinct()
    return tag_fiscal_year(invoices, fiscal_years, how="left").select(
        "invoice", "posting_date", "fiscal_year")


def previous_fiscal_year(fiscal_years: DataFrame) -> DataFrame:
    """For each year, the year with the latest end strictly before its start.

    Ties on that end date go to the greatest name; NULL when none ends before.
    The calendar is bounded, so the self theta-join is tiny and broadcast.
    """
    cur = fiscal_years.select(F.col("name").alias("fiscal_year"), F.col("year_start_date").alias("start"))
    prev = fiscal_years.select(F.col("name").alias("prev_name"), F.col("year_end_date").alias("prev_end"))
    joined = cur.join(F.broadcast(prev), F.col("prev_end") < F.col("start"), "left")
    return joined.groupBy("fiscal_year").agg(
        F.max_by("prev_name", F.struct("prev_end", "prev_name")).alias("previous_year"))


def fiscal_year_bounds(fiscal_years: DataFrame, name: str) -> tuple[dt.date, dt.date] | None:
    """Start and end of one named year, as literals for a pushed-down filter.

    Reads a single row of the bounded calendar; None when the year is unknown.
    """
    row = (fiscal_years.where(F.col("name") == F.lit(name))
           .select("year_start_date", "year_end_date").first())
    if row is None or row[0] is None or row[1] is None:
        return None
    return row[0], row[1]
