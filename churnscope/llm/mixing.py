"""Mixing the sources of a corpus to target weights, by budgets passed down a tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope.session import work_path

LEVELS = ("domain", "lang", "source")
SLICES = 1 << 12
#: Documents of this many words or more form the domain `long`, the others `short`.
LONG_WORDS = 200


def word_count(text: str = "text") -> Column:
    """Number of words in a text column: starts of runs without ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_domain(n_tokens: Column) -> Column:
    """The domain of a document by its length, for corpora that name no domains."""
    return F.when(n_tokens >= LONG_WORDS, "long").otherwise("short")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """Target weight of a node among its siblings: 1 unless given."""
    given = weights.get(level) or {}
    if not given:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for pair in given.items() for x in (pair[0], float(pair[1]))))
    return F.coalesce(F.try_element_at(table, F.col(level)), F.lit(1.0))


def leaf_budgets(
    supply: DataFrame, share: float, max_epochs: int, weights: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Token budget of every leaf (domain, lang, source) from its supply of tokens.

    The root's budget is `share` of all tokens.  Each node divides its budget among its children by
    weight.  A child that can't use its part (it holds `max_epochs` times its supply at most) takes
    all it can, and its siblings share the rest by weight; only what a whole family can't use
    reaches the family's own siblings, as a parent's limit is the sum of its children's.
    """
    weight = [_weight(level, weights) for level in LEVELS]
    usable = F.when(weight[0] * weight[1] * weight[2] > 0, F.col("n_tokens") * F.lit(float(max_epochs))).otherwise(0.0)
    nodes = supply.withColumn("corpus", F.lit("all")).withColumn("limit", usable)
    budgets = nodes.groupBy("corpus").agg(F.least(F.sum("n_tokens") * F.lit(share), F.sum("limit")).alias("budget"))
    for depth, level in enumerate(LEVELS):
        family = ("corpus", *LEVELS)[: depth + 1]
        children = nodes.groupBy(*family, level).agg(F.sum("limit").alias("limit"))
        by_fill = Window.partitionBy(*family).orderBy("fill", level)
        # In order of limit per weight, the first child that its rate doesn't fill sets the rate of all later ones.
        unfilled = F.when(F.col("rate") < F.col("fill"), F.struct("fill", level, "rate"))
        budgets = (
            _joined(children, budgets, family)
            .withColumn("weight", weight[depth])
            .withColumn("fill", F.coalesce(F.try_divide("limit", "weight"), F.lit(0.0)))
            .withColumn("spent", F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("rate", F.try_divide(F.greatest(F.lit(0.0), F.col("budget") - F.col("spent")), F.col("open")))
            .withColumn("rate", F.min(unfilled).over(Window.partitionBy(*family))["rate"])
            .select(*family, level, F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), F.col("limit"))).alias("budget"))
        )
    return budgets.drop("corpus")


def _joined(rows: DataFrame, other: DataFrame, keys: Sequence[str] = LEVELS) -> DataFrame:
    """Inner join in which null keys match each other."""
    other = other.withColumnsRenamed({k: f"other_{k}" for k in keys})
    return rows.join(other, [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys]).drop(*(f"other_{k}" for k in keys))


def _saved(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared work folder and read back, so that its size is known to the planner."""
    table.write.parquet(at := work_path(table.sparkSession, name))
    return table.sparkSession.read.parquet(at)


def mix(
    docs: DataFrame,
    share: float = 0.5,
    max_epochs: int = 4,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 42,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Choose documents so that domains, languages and sources meet their target weights.

    Returns one row per document and epoch that is chosen: doc_id, domain, lang, source, epoch
    (0 for the first) and n_tokens (words), with the columns `keep` beside them.  `weights` maps a level (domain, lang or source) to
    weights by name; siblings that are not named weigh 1.  A leaf reads its documents in an order
    drawn anew for each epoch from `seed`, whole epochs first, and stops with the document that
    reaches its budget.  Null languages and sources are leaves of their own.  Texts that are null
    or without words hold no tokens and are not chosen.  Rows repeated in the input are separate
    documents.

    A leaf may hold any number of rows: its order is cut into slices that are summed before they
    are shuffled, and only the slice in which the budget ends is read document by document.
    """
    n_tokens = word_count()
    sized = docs.select(F.col("doc_id"), length_domain(n_tokens).alias("domain"), "lang", "source", n_tokens.alias("n_tokens"), *keep)
    sized = _saved(sized.where("n_tokens > 0"), "mix-documents")
    supply = _saved(sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("n_tokens")), "mix-supply")
    budgets = leaf_budgets(supply, share, max_epochs, weights or {})
    whole = F.floor(F.col("budget") / F.col("n_tokens") + 1e-9)
    leaves = _joined(supply, budgets).select(
        *LEVELS, whole.cast("int").alias("whole"), (F.col("budget") - whole * F.col("n_tokens")).alias("rest")
    )
    leaves = _saved(leaves, "mix-leaves")
    placed = _joined(sized, leaves).withColumn("place", F.xxhash64("doc_id", F.col("whole") + F.lit(seed)))
    placed = placed.withColumn("slice", F.shiftright("place", 64 - SLICES.bit_length() + 1).cast("int"))
    before = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy(*LEVELS, "slice").agg(F.sum("n_tokens").alias("held"), F.first("rest").alias("slice_rest"))
        .withColumn("read", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .where("read < slice_rest")
        .groupBy(*LEVELS).agg(F.max_by(F.struct("slice", "read"), "slice").alias("last"))
    )
    placed = _joined(placed.where("rest > 0"), _saved(slices, "mix-slices"))
    within = Window.partitionBy(*LEVELS).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ending = (
        placed.where("slice = last.slice")
        .withColumn("read", F.col("last.read") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .where("read < rest")
    )
    columns = [*keep, "doc_id", *LEVELS]
    partial = placed.where("slice < last.slice").select(*columns, F.col("whole").alias("epoch"), "n_tokens").union(
        ending.select(*columns, F.col("whole").alias("epoch"), "n_tokens")
    )
    full = _joined(sized, leaves.where("whole > 0")).select(
        *columns, F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch"), "n_tokens"
    )
    return full.union(partial)
