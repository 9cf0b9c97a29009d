"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from churnscope.session import checkpoint_dir


def _undirected(links: DataFrame) -> DataFrame:
    return (
        links.where("src <> dst")
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: (node, component), the component's smallest node.

    `links` has the columns src and dst of one orderable type; direction, repeats and self-links
    do not matter.  Each round points every node at the first node of its neighbourhood in a
    freshly hashed order and contracts the links along those pointers, so the number of links
    falls by a constant factor a round on any graph, long chains included.  Every step combines
    before it shuffles; a hub with very many links is never gathered in one place.  An empty
    table gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    links = _undirected(links).checkpoint()
    pointers: list[DataFrame] = []
    while not links.isEmpty():
        seed = F.lit(len(pointers))
        ranked = lambda name: F.struct(F.xxhash64(F.col(name), seed).alias("rank"), F.col(name).alias("node"))
        both = links.union(links.select("dst", "src"))
        nearest = (
            both.groupBy("src").agg(F.min(ranked("dst")).alias("near"))
            .select(F.col("src").alias("node"), F.least(ranked("src"), "near")["node"].alias("next"))
            .checkpoint()
        )
        pointers.append(nearest)
        ends = [nearest.select(F.col("node").alias(end), F.col("next").alias(f"next_{end}")) for end in ("src", "dst")]
        links = _undirected(
            links.join(ends[0], "src").join(ends[1], "dst")
            .select(F.col("next_src").alias("src"), F.col("next_dst").alias("dst"))
        ).checkpoint()
    if not pointers:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    found = pointers.pop()
    while pointers:
        later = found.select(F.col("node").alias("next"), F.col("next").alias("last"))
        found = pointers.pop().join(later, "next", "left").select("node", F.coalesce("last", "next").alias("next"))
    found = found.checkpoint()
    smallest = found.groupBy("next").agg(F.min("node").alias("component"))
    return found.join(smallest, "next").select("node", "component")
