"""A check before a load: do the new rows differ so much from the published ones that an input must be wrong?"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.orders import MONEY, exact_sum

@dataclass(frozen=True)
class Comparison:
    """One measure of the published rows and of the new ones."""

    measure: str
    published_value: float
    new_value: float
    within_limit: bool


class LoadRefused(RuntimeError):
    """The new rows differ too much from the published ones, which stay in place."""

    def __init__(self, table: str, limit: float, comparisons: list[Comparison]):
        beyond = [f"{c.measure} ({c.published_value:g} before, {c.new_value:g} now)" for c in comparisons if not c.within_limit]
        super().__init__(f"{table} was not replaced: beyond the limit of {limit:.0%} are {', '.join(beyond)}")
        self.comparisons = comparisons


def _measures(dimension: DataFrame) -> dict:
    """What is compared: the number of rows and exact sums, by name."""
    return dimension.agg(
        F.count(F.lit(1)).alias("persons"),
        exact_sum("total_orders").alias("total_orders"),
        exact_sum(F.col("total_revenue").cast(MONEY)).alias("total_revenue"),
    ).first().asDict()


def compare(published: DataFrame, new: DataFrame, limit: float) -> list[Comparison]:
    """Each measure of both, and whether they differ by at most ``limit`` times the published value. Anything may follow no rows."""
    before, after = _measures(published), _measures(new)
    share = Decimal(str(limit))
    return [
        Comparison(name, float(before[name]), float(after[name]), before["persons"] == 0 or abs(after[name] - before[name]) <= share * abs(before[name]))
        for name in before
    ]
