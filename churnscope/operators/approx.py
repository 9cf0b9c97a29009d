"""Approximate statistics for member and activity tables too large for exact answers.

percentile_approx and approx_count_distinct keep fixed-size sketches per group and merge them
map-side, so their memory does not grow with the data and a hot group costs no more than any
other.  `accuracy` bounds the rank error of a percentile by n / accuracy; `rsd` is the relative
standard deviation of the distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.segments import tier_of


def group_median_approx(df: DataFrame, col: str, by: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of `col` per non-NULL `by`, with the group's rows and non-NULL values."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("members"),
        F.count(col).alias("salaries"),
        F.percentile_approx(col, 0.5, accuracy).alias("median_salary"),
    )


def quartiles_approx(df: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """Count, approximate quartiles, and exact min and max of a column."""
    c = F.col(col)
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    agg = df.agg(F.count(c).alias("count"), q.alias("q"), F.min(c).alias("min"), F.max(c).alias("max"))
    return agg.select(
        "count", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "min", "max"
    )


def value_tiers_approx(population: DataFrame, col: str = "clv", accuracy: int = 10_000) -> DataFrame:
    """Value tiers from approximate quartile edges, fitted as three scalars."""
    row = population.agg(F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias("q")).collect()[0]
    edges = tuple(row["q"]) if row["q"] is not None else None
    return population.select("member_id", col, tier_of(col, edges).alias("value_tier"))


def monthly_flying_members_approx(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct members with a flight, per activity month (0 when none flew)."""
    flew = F.when(F.col("flights") > 0, F.col("member_id"))
    return valid.groupBy("year", "month").agg(
        F.approx_count_distinct(flew, rsd).cast("long").alias("flying_members_est")
    )
