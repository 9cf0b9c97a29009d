"""Joins and sums whose heavy keys spread over as many tasks as their rows need.

Keys are measured, not guessed: a key with more rows than one task should hold gets a number of
shares by its size.  Its rows are dealt over the shares, and the row it joins to is copied to each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import zero_if_null

# Rows of one key that a single task may hold.
ROWS_PER_TASK = 1_000_000
# Tasks for a small table.
LEAST_TASKS = 8
# A key must also hold more than one row in so many, so there are never more heavy keys than that.
MOST_HEAVY_KEYS = 10_000
# Share of all rows from which on those of one key are summed where they lie.
LARGE_SHARE = 0.001


def heavy_keys(sizes: DataFrame, key: str, rows: str = "rows", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """(key, shares) of the keys that need more than one task, from a table of rows per key."""
    total = sizes.agg(F.sum(rows)).first()[0] or 0
    share = max(rows_per_task, -(-total // MOST_HEAVY_KEYS))
    return sizes.where(F.col(rows) > share).select(key, F.ceil(F.col(rows) / share).cast("int").alias("shares"))


def frequent_apart(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all keys with a share of LARGE_SHARE or more, and the other rows.

    The first part holds 1 / LARGE_SHARE keys at most; rarer keys may be among them.
    """
    frequent = F.col(key).isin(rows.freqItems([key], LARGE_SHARE).first()[0] or [])
    return rows.where(frequent), rows.where(~frequent)


def gathered(rows: DataFrame, key: str) -> DataFrame:
    """The rows, those of each key brought to one task, unless a key has too many for that.

    Sums by key are then formed in small parts.  Forming them before the shuffle takes longer and
    sends more where the rows of a key are far apart, but a key with very many rows needs it.
    """
    # a few keys share a group, which is never smaller than any of them
    groups = rows.groupBy(F.pmod(F.xxhash64(key), F.lit(MOST_HEAVY_KEYS))).agg(F.count(F.lit(1)).alias("n"))
    total, largest = groups.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    if largest > ROWS_PER_TASK:
        return rows
    return rows.repartition(max(LEAST_TASKS, -(-total // ROWS_PER_TASK)), key)


def join_spread(rows: DataFrame, one: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    """Left join of many rows to a table with one row per key, with the `heavy` keys spread out.

    `heavy` is broadcast: its size is bounded by MOST_HEAVY_KEYS.  Rows are dealt by their place in
    the input, so repeated rows of one key spread like any others.
    """
    heavy = F.broadcast(heavy)
    place = F.monotonically_increasing_id()
    dealt = rows.withColumn("_place", place).join(heavy, key, "left").withColumn(
        "_share", F.when(F.col("shares").isNotNull(), F.pmod("_place", "shares")).otherwise(0).cast("int")
    ).drop("_place", "shares")
    copies = one.join(heavy, key, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.greatest(zero_if_null("shares") - 1, F.lit(0))))
    ).drop("shares")
    return dealt.join(copies, [key, "_share"], "left").drop("_share")
