"""Ordered work without a single-task window: ranks, exact percentiles and running totals.

A window ordered over a whole table, or over one huge group, runs in one task.  Ranks and running
totals instead range-partition the rows on (group, order), so Spark balances even a group holding
a third of all rows across many tasks, and write the sorted rows to the shared checkpoint folder
so that every later step sees the same partition boundaries.  Each partition ("chunk") then needs
only its row count and first row id; an exclusive running sum over the small chunk table gives
every chunk its starting offset, and a row's position is that offset plus its place inside the
chunk.  Their order should tell rows apart, as equal rows can't be split between partitions.

Percentiles never sort the rows: see `exact_percentiles`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import checkpoint_dir

_ROW = "_ord_row"
_CHUNK = "_ord_chunk"

# Accuracy of the sketch that brackets a percentile: it misses the rank by at most one row in so many.
SKETCH_ACCURACY = 10_000


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def _sorted_chunks(df: DataFrame, by: Sequence[str], order: Sequence, buckets: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on (by, order), tagged with a row id, and checkpointed.

    The row id's upper bits are the partition index and its lower bits the position in the
    sorted partition, so it increases along the global order.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in by] + [F.col(o) if isinstance(o, str) else o for o in order]
    return (
        df.repartitionByRange(_buckets(df, buckets), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def _chunk_id() -> Column:
    return F.shiftright(F.col(_ROW), 33)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on keys treating NULL as a value, keeping the left side's key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence,
    rank_col: str = "rank",
    size_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group by the given order.

    Rows that tie on every order column get distinct consecutive positions in a fixed but
    unspecified order; add a unique key to `order` to make positions fully determined.
    `size_col`, when given, also adds the group's row count.
    """
    by = list(by)
    rows = _sorted_chunks(df, by, order, buckets).withColumn(_CHUNK, _chunk_id())
    chunks = rows.groupBy(*by, _CHUNK).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_ROW).alias("_first")
    )
    before = Window.partitionBy(*by).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size_col:
        chunks = chunks.withColumn(size_col, F.sum("_n").over(Window.partitionBy(*by)))
    chunks = chunks.drop("_n")
    ranked = _null_safe_join(rows, chunks, [*by, _CHUNK])
    ranked = ranked.withColumn(rank_col, F.col("_start") + F.col(_ROW) - F.col("_first"))
    return ranked.select(*df.columns, rank_col, *([size_col] if size_col else []))


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles by linear interpolation at position p × (n − 1), per group.

    Returns one row per group that has values, with `n` and one column `p<k>` per requested
    probability (k is its index in `probs`).  NULL and NaN values are skipped.

    A mergeable sketch first brackets each percentile between two values.  Rows are then reduced,
    before any shuffle, to counts of the distinct values inside the bracket and one count of all
    smaller ones, so a value that most rows share is one row, and only about one value in a few
    thousand is ever sorted.
    """
    by, probs = list(by), [float(p) for p in probs]
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    margin = 2 / SKETCH_ACCURACY
    around = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-margin, margin)]
    groups = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", around, SKETCH_ACCURACY).alias("_around"),
    )
    # a group no larger than the sketch's accuracy is bracketed whole
    whole = F.col("n") <= SKETCH_ACCURACY
    parts = [
        F.struct(
            F.lit(i).alias("i"),
            F.when(F.col("_v") >= F.when(whole, F.col("_min")).otherwise(F.col("_around")[2 * i]), F.col("_v")).alias("v"),
            (F.col("_v") <= F.when(whole, F.col("_max")).otherwise(F.col("_around")[2 * i + 1])).alias("used"),
        )
        for i in range(len(probs))
    ]
    placed = _null_safe_join(vals, groups, by) if by else vals.join(F.broadcast(groups))  # one row
    counts = (
        placed.select(*by, "n", F.explode(F.array(*parts)).alias("e")).where("e.used")
        .groupBy(*by, "n", F.col("e.i").alias("_i"), F.col("e.v").alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    )
    upto = Window.partitionBy(*by, "_i").orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_end", F.sum("_rows").over(upto))

    def at(i: int, rank: Column) -> Column:
        here = (F.col("_i") == i) & (rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_rows"))
        return F.max(F.when(here, F.col("_v")))

    found = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        found += [at(i, F.floor(pos)).alias(f"_lo{i}"), at(i, F.ceil(pos)).alias(f"_hi{i}")]
    part = [F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1)) for p in probs]
    return counts.groupBy(*by, "n").agg(*found).select(
        *by, "n", *((F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * part[i]).alias(f"p{i}") for i in range(len(probs)))
    )


def running_totals(
    df: DataFrame, order: Sequence, sums: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Add inclusive running sums `cum_<col>` of `sums` along a global order.

    Each chunk's own running sums come from a window over that chunk only, and a
    small exclusive running sum over chunk totals supplies the offsets.
    """
    rows = _sorted_chunks(df, [], order, buckets).withColumn(_CHUNK, _chunk_id())
    totals = rows.groupBy(_CHUNK).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        _CHUNK, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    inside = Window.partitionBy(_CHUNK).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("*", *[F.sum(c).over(inside).alias(f"_l_{c}") for c in sums])
    out = local.join(totals, _CHUNK)
    out = out.select(
        *[c for c in df.columns], *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"cum_{c}") for c in sums],
        F.col(_ROW).alias("_order_key"),
    )
    return out
