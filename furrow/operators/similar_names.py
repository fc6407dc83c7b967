"""Commercial names of a crop that are the same or one letter apart.

Names one letter apart have a pattern in common: the name with one letter
blanked out, or the shorter of the two names. Joining on patterns finds
them without comparing every name with every other. Names that share a
pattern differ in one letter only, so such a group stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for the letter left out; names hold no control characters after white space is cleaned.
BLANK = "\x00"


def carried_names(varieties: DataFrame) -> DataFrame:
    """(crop, name, varieties, carrier): cleaned names and how many varieties carry each; carrier is set if only one does."""
    entries = varieties.select(F.col("name").alias("variety"), F.col("seed_crop").alias("crop"),
                               F.explode("commercial_names.commercial_name").alias("name"))
    name = F.lower(F.trim(F.regexp_replace("name", r"(?U)\s+", " ")))
    names = entries.withColumn("name", name).where(F.col("name") != "").groupBy("crop", "name").agg(
        F.count_distinct("variety").alias("varieties"), F.min("variety").alias("carrier"))
    return names.withColumn("carrier", F.when(F.col("varieties") == 1, F.col("carrier")))


def similar_commercial_names(varieties: DataFrame) -> DataFrame:
    """Names that several varieties of a crop carry, or that one inserted, deleted or replaced letter turns into another.

    Two names that one and the same variety alone carries are not confusable.
    """
    names = carried_names(varieties)
    places = F.sequence(F.lit(1), F.length("name"))
    before = lambda i: F.substring("name", F.lit(1), i - 1)
    after = lambda i: F.substring("name", i + 1, F.length("name"))
    replaced = F.transform(places, lambda i: F.concat(before(i), F.lit(BLANK), after(i)))
    shortened = F.array_distinct(F.transform(places, lambda i: F.concat(before(i), after(i))))
    plain = names.select("crop", "name", "carrier")
    blanked = plain.withColumn("pattern", F.explode(replaced))
    shorter = plain.withColumn("pattern", F.explode(shortened))
    other = [F.col("name").alias("other"), F.col("carrier").alias("other_carrier")]
    one_replaced = blanked.join(blanked.select("crop", "pattern", *other), ["crop", "pattern"]).where(F.col("name") != F.col("other"))
    one_deleted = shorter.join(plain.select("crop", F.col("name").alias("pattern"), *other), ["crop", "pattern"])
    pairs = one_replaced.unionByName(one_deleted).unionByName(one_deleted.select(
        "crop", "pattern", F.col("other").alias("name"), F.col("other_carrier").alias("carrier"),
        F.col("name").alias("other"), F.col("carrier").alias("other_carrier")))
    confusable = pairs.where(~F.coalesce(F.col("carrier") == F.col("other_carrier"), F.lit(False)))
    # Two names share exactly one pattern, so each pair is counted once.
    links = confusable.groupBy("crop", "name").agg(F.count(F.lit(1)).alias("similar_names"), F.min("other").alias("first_similar"))
    return names.join(links, ["crop", "name"], "left").where((F.col("varieties") > 1) | F.col("similar_names").isNotNull()).select(
        "crop", "name", "varieties", F.coalesce("similar_names", F.lit(0)).alias("similar_names"), "first_similar")
