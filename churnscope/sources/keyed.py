"""Tables kept current by key: a change rewrites only the buckets that hold changed keys.

Rows lie in a fixed number of buckets by the hash of their key.  A version of the table is a list of
one folder per bucket; a new version writes the touched buckets and names the old folders of all
others.  The list is written last, so a stopped run leaves the table as it was, and applying the same
rows again gives the same table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import delete_path
from churnscope.sources import sinks

BUCKETS = 64

# By location: the folders that this process wrote, and those named by its newest versions.
_written: dict[str, set[str]] = {}
_named: dict[str, list[set[str]]] = {}


def _folders(spark: SparkSession, location: str) -> tuple[int | None, dict[str, str]]:
    """Number of buckets and the folder of each filled one in the newest version."""
    path = sinks.latest_version(spark, location)
    if path is None:
        return None, {}
    found = json.loads(spark.read.text(f"{path}/buckets.json", wholetext=True).first()[0])
    return found["buckets"], found["folders"]


def read(spark: SparkSession, location: str) -> DataFrame | None:
    """The newest version of the table, or None when there is none."""
    folders = _folders(spark, location)[1]
    return spark.read.parquet(*folders.values()) if folders else None


def upsert(changed: DataFrame, location: str, key: str, buckets: int = BUCKETS) -> list[int]:
    """Replace the rows of the keys in `changed`, which holds each key once, and add the new ones.

    Returns the buckets that were written.  The number of buckets is fixed by the first version.
    """
    spark = changed.sparkSession
    known, folders = _folders(spark, location)
    buckets = known or buckets
    rows = changed.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).persist()
    try:
        touched = sorted(r[0] for r in rows.select("_bucket").distinct().collect())
        if not touched:
            return []
        old = [folders[str(b)] for b in touched if str(b) in folders]
        merged = rows
        if old:
            again = rows.select(F.col(key).alias("_again"))
            kept = spark.read.parquet(*old).join(again, F.col(key).eqNullSafe(F.col("_again")), "left_anti")
            merged = rows.unionByName(kept.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")))
        path = sinks.new_version_path(location)
        merged.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{path}/rows")
    finally:
        rows.unpersist()
    new = {str(b): f"{path}/rows/_bucket={b}" for b in touched}
    folders = folders | new
    sinks.write_text(spark, f"{path}/buckets.json", json.dumps({"buckets": buckets, "folders": folders}))
    sinks.mark_committed(spark, path)
    _forget_old(spark, location, set(new.values()), set(folders.values()))
    return touched


def _forget_old(spark: SparkSession, location: str, new: set[str], named: set[str]) -> None:
    """Remove folders of this process that none of its newest versions names; others' folders stay."""
    written, versions = _written.setdefault(location, set()), _named.setdefault(location, [])
    written |= new
    versions.append(named)
    del versions[: -sinks.KEPT_SNAPSHOTS]
    for folder in written - set().union(*versions):
        delete_path(spark, folder)
        written.discard(folder)
