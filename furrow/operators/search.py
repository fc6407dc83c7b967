"""Pickers, lists and document naming.

Searches and lists are filters pushed to the scan; pages are a sort plus
offset and limit (Spark plans a top-k). Series numbering is a distributed
row numbering, so one busy year does not land in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.documents import number_within_groups

# Declared search fields of the variety master.
VARIETY_SEARCH_FIELDS = ["name", "variety_name", "variety_code", "variety_identifier", "seed_crop",
                         "seed_segment", "default_commercial_name"]
# Those of the class masters, by level, and of a cooperative's members.
CLASS_SEARCH_FIELDS = {
    "Crop": ["class_name", "code", "scientific_name"],
    "Segment": ["class_name", "code", "seed_crop"],
    "Subsegment": ["class_name", "code", "seed_segment", "seed_crop"],
}
MEMBER_SEARCH_FIELDS = ["member_name", "member_code", "customer"]


def search_master(df: DataFrame, text: str, fields: list[str] = VARIETY_SEARCH_FIELDS) -> DataFrame:
    """Rows where any search field contains ``text``, ignoring case."""
    needle = F.lit(text.lower())
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False)) for c in fields])
    return df.where(cond)


def search_all_masters(classes: DataFrame, varieties: DataFrame, customers: DataFrame, text: str) -> DataFrame:
    """Distinct (master, name, title) of every crop, segment, subsegment, variety and member that holds ``text``."""
    members = customers.select(F.col("name").alias("customer"), F.explode("members").alias("m")).select("customer", "m.*")
    masters = [(level.lower(), classes.where(F.col("level") == level), fields, "code", "class_name")
               for level, fields in CLASS_SEARCH_FIELDS.items()]
    masters += [("variety", varieties, VARIETY_SEARCH_FIELDS, "name", "variety_name"),
                ("member", members, MEMBER_SEARCH_FIELDS, "member_code", "member_name")]
    found = [search_master(rows, text, fields).select(F.lit(master).alias("master"), F.col(name).alias("name"), F.col(title).alias("title"))
             for master, rows, fields, name, title in masters]
    return reduce(DataFrame.unionByName, found).distinct()


def search_batches(batches: DataFrame, item: str | None, text: str, start: int = 0, page_len: int = 20) -> DataFrame:
    """One page of an item's batches whose name or batch id matches ``%text%`` (wildcards kept)."""
    if not item:
        return batches.limit(0).select(F.lit(0).alias("position"), "name", "batch_id")
    pattern = f"%{text}%"
    hits = batches.where((F.col("item") == F.lit(item))
                         & (F.col("name").ilike(pattern) | F.coalesce(F.col("batch_id").ilike(pattern), F.lit(False))))
    page = hits.select("name", "batch_id").orderBy("name").offset(start).limit(page_len)
    # A page holds at most page_len rows, so numbering it in one window is bounded.
    return page.select((F.lit(start) + F.row_number().over(Window.orderBy("name"))).cast("int").alias("position"),
                       "name", "batch_id")


def list_documents(df: DataFrame, columns: list[str], order: list, **filters) -> DataFrame:
    """Rows equal to every set filter, in the declared order; unset filters add nothing."""
    for c, v in filters.items():
        if v is not None and v != "":
            df = df.where(F.col(c) == F.lit(v))
    return df.select(*columns).orderBy(*order)


def assign_series_names(docs: DataFrame, prefix: str, new_condition, year_col) -> DataFrame:
    """Series names for new documents: prefix, year and a counter after the highest one used.

    Counters are zero-padded to five digits and never cut; one of more than 38
    digits stops the job.
    """
    digits = r"^" + prefix.replace("-", r"\-") + r"([0-9]+)-([0-9]+)$"
    existing = docs.where(~new_condition).select(
        F.regexp_extract("name", digits, 1).alias("year"),
        F.regexp_extract("name", digits, 2).alias("n")).where(F.col("n") != "")
    highest = existing.groupBy("year").agg(F.max(F.col("n").cast("decimal(38,0)")).alias("top"))
    new = docs.where(new_condition).select("name", "modified", F.year(year_col).cast("string").alias("year"))
    numbered = number_within_groups(new, ["year"], ["modified", "name"], "rn")
    j = numbered.join(highest, "year", "left")
    counter = (F.coalesce("top", F.lit(0)) + F.col("rn")).cast("decimal(38,0)").cast("string")
    padded = F.when(F.length(counter) >= 5, counter).otherwise(F.lpad(counter, 5, "0"))
    return j.select("name", F.concat(F.lit(prefix), F.col("year"), F.lit("-"), padded).alias("new_name"))
