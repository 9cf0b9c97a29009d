"""Data profiling: table shapes, invalid-value counts, column summaries and member previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.selection import exact_quantiles


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: the table's name, row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def table_shapes(tables: dict) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = table_shape(name, df)
        out = one if out is None else out.unionByName(one)
    return out


def invalid_counts(df: DataFrame, stage: str, col: str = "salary") -> DataFrame:
    """Rows with a negative value and rows with NULL in `col`."""
    return df.agg(
        F.count_if(F.col(col) < 0).alias("negative_count"),
        F.count_if(F.col(col).isNull()).alias("null_count"),
    ).select(F.lit(stage).alias("stage"), "negative_count", "null_count")


def describe_column(df: DataFrame, col: str = "salary") -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of one column."""
    c = F.col(col)
    stats = df.agg(
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"), F.max(c).alias("max"),
    )
    q1, q2, q3 = (F.lit(q).cast("double") for q in exact_quantiles(df, {col: [0.25, 0.5, 0.75]})[col])
    return stats.select(
        "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        q1.alias("q25"), q2.alias("q50"), q3.alias("q75"), "max",
    )


def preview(df: DataFrame, cols, n: int = 5, key: str = "member_id") -> DataFrame:
    """The n rows with the smallest key, with a 1-based position.

    A top-n (no full sort); the position window then runs over at most n rows.
    """
    top = df.select(*cols).orderBy(key).limit(n)
    pos = F.row_number().over(Window.orderBy(key)).cast("int")
    return top.select(pos.alias("position"), *cols)
