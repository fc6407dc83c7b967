"""Next-year demand per customer and variety, learned from sales history.

The model is a small family of robust yearly predictors - the last year's
quantity blended with the mean of the last two or three years, times a level
factor - and the member with the smallest absolute error on back-tests over
earlier years is chosen. Fitting is one Spark aggregation that sums the
absolute error of every candidate at once (one column each); only the
candidate totals, a few hundred numbers, reach the driver. The last-year
quantity itself is a candidate, so the back-test never prefers a model that
does worse than it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLENDS = [i / 10 for i in range(11)]
LEVELS = [0.7, 0.8, 0.9, 1.0, 1.1]
BASES = ["mean2", "mean3"]


@dataclass(frozen=True)
class DemandModel:
    blend: float
    base: str
    level: float

    def predict(self, last: Column, prev2: Column, prev3: Column) -> Column:
        return _prediction(last, prev2, prev3, self.blend, self.base, self.level)


def _prediction(last: Column, prev2: Column, prev3: Column, blend: float, base: str, level: float) -> Column:
    l1 = F.greatest(last, F.lit(0.0))
    l2 = F.greatest(prev2, F.lit(0.0))
    l3 = F.greatest(prev3, F.lit(0.0))
    mean = (l1 + l2) / 2.0 if base == "mean2" else (l1 + l2 + l3) / 3.0
    return F.greatest(F.lit(level) * (F.lit(blend) * l1 + F.lit(1.0 - blend) * mean), F.lit(0.0))


def yearly_history(yearly: DataFrame) -> DataFrame:
    """(customer, variety, hist): map of the fiscal year's place in the calendar to quantity (bounded by the calendar)."""
    return yearly.groupBy("customer", "variety").agg(
        F.map_from_entries(F.collect_list(F.struct("year", F.col("qty").cast("double")))).alias("hist"))


def _features(hist: DataFrame, target_year: int | Column) -> DataFrame:
    t = F.lit(target_year) if isinstance(target_year, int) else target_year
    h = F.col("hist")
    return hist.where(F.map_contains_key(h, t - 1)).select(
        "customer", "variety",
        F.element_at(h, t - 1).alias("last"),
        F.coalesce(F.try_element_at(h, t - 2), F.lit(0.0)).alias("prev2"),
        F.coalesce(F.try_element_at(h, t - 3), F.lit(0.0)).alias("prev3"),
        F.coalesce(F.try_element_at(h, t), F.lit(0.0)).alias("actual"))


def fit(hist: DataFrame, target_year: int) -> DemandModel:
    """Choose the candidate with the lowest total absolute error on all years before ``target_year`` that follow another."""
    first = hist.agg(F.min(F.array_min(F.map_keys("hist")))).first()[0]
    if first is None or first + 1 >= target_year:
        return DemandModel(1.0, "mean2", 1.0)
    rows = None
    for year in range(first + 1, target_year):
        f = _features(hist, year)
        rows = f if rows is None else rows.unionByName(f)
    candidates = [(b, base, lv) for b in BLENDS for base in BASES for lv in LEVELS]
    l, p2, p3, a = F.col("last"), F.col("prev2"), F.col("prev3"), F.col("actual")
    errors = rows.agg(*[F.sum(F.abs(_prediction(l, p2, p3, b, base, lv) - a)).alias(f"c{i}")
                        for i, (b, base, lv) in enumerate(candidates)]).first()
    if errors is None or errors[0] is None:
        return DemandModel(1.0, "mean2", 1.0)
    best = min(range(len(candidates)), key=lambda i: (errors[i], i))
    b, base, lv = candidates[best]
    return DemandModel(b, base, lv)


def predict(hist: DataFrame, model: DemandModel, target_year: int) -> DataFrame:
    """Predicted quantity for ``target_year`` of every pair with sales in the year before."""
    f = _features(hist, target_year)
    return f.select("customer", "variety",
                    model.predict(F.col("last"), F.col("prev2"), F.col("prev3")).alias("predicted_qty"))
