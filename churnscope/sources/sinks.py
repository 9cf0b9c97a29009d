"""Writers that never expose a half-written table.

A table location holds versions `v-<millis>-<id>`.  Spark's job commit writes `_SUCCESS` only
after every task has committed, so a version without it belongs to a stopped run and is ignored.
Readers take the newest committed version; a new write therefore replaces the table for every
later reader without deleting anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.session import delete_path

# CSV with a header, UTF-8, text kept byte for byte (Spark trims spaces by default) and quotes
# inside text doubled, as other CSV readers expect.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version_path(location: str) -> str:
    return f"{location.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, location: str) -> list[str]:
    """Committed version folders of a table location, oldest first."""
    p, fs = _fs(spark, location)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v-"):
            full = st.getPath().toString()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(full + "/_SUCCESS")):
                out.append(full)
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, location: str) -> str | None:
    versions = committed_versions(spark, location)
    return versions[-1] if versions else None


def write_table(df: DataFrame, location: str, partition_by=(), fmt: str = "parquet") -> str:
    """Write `df` as a new committed version of the table at `location`; returns its path."""
    path = new_version_path(location)
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    w.save(path)
    return path


RANGES = "_ranges"  # Spark's readers skip names that begin with an underscore


def write_sorted(df: DataFrame, location: str, key: str, fmt: str = "parquet") -> str:
    """Write `df` as a new version in which every file holds its own range of `key`.

    Beside the files lies a small table of the smallest and largest key of each, by which `read_key`
    finds the file of one key without opening the others.
    """
    path = write_table(df.repartitionByRange(key).sortWithinPartitions(key), location, fmt=fmt)
    rows = _reader(df.sparkSession, df.schema, fmt).load(path)
    ranges = rows.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    ranges.coalesce(1).write.parquet(f"{path}/{RANGES}")
    return path


def key_ranges(spark: SparkSession, location: str) -> DataFrame | None:
    """(file, low, high) of the newest version, or None if there is none or it has no such table."""
    path = latest_version(spark, location)
    if path is None:
        return None
    p, fs = _fs(spark, f"{path}/{RANGES}/_SUCCESS")
    if not fs.exists(p):
        return None
    return spark.read.parquet(f"{path}/{RANGES}").withColumn("file", F.concat(F.lit(f"{path}/"), "file"))


def read_key(spark: SparkSession, location: str, key: str, value, schema: T.StructType, fmt: str = "parquet") -> DataFrame | None:
    """The rows of the newest version whose `key` is `value`, from the files whose range holds it.

    None when there is no version.  A version written without ranges is searched whole.
    """
    ranges = key_ranges(spark, location)
    if ranges is None:
        table = read_table(spark, location, schema, fmt)
        return None if table is None else table.where(F.col(key) == value)
    files = [r["file"] for r in ranges.where(F.lit(value).between(F.col("low"), F.col("high"))).collect()]
    rows = _reader(spark, schema, fmt).load(files) if files else spark.createDataFrame([], schema)
    return rows.where(F.col(key) == value)


# Snapshots of a table that stay readable after newer ones; older ones of the same run are removed.
KEPT_SNAPSHOTS = 3
_snapshots: dict[str, list[str]] = {}


def write_snapshot(df: DataFrame, location: str) -> str:
    """Write the next version of a table that is rewritten again and again.

    Of the versions written by this process, all but the newest KEPT_SNAPSHOTS are then removed;
    versions of other runs stay.
    """
    mine = _snapshots.setdefault(location, [])
    mine.append(write_table(df, location))
    while len(mine) > KEPT_SNAPSHOTS:
        delete_path(df.sparkSession, mine.pop(0))
    return mine[-1]


def _reader(spark: SparkSession, schema: T.StructType | None, fmt: str):
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**CSV_OPTIONS) if fmt == "csv" else reader


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of a table, or None when there is none."""
    path = latest_version(spark, location)
    if path is None:
        return None
    return _reader(spark, schema, fmt).load(path)


def write_csv(df: DataFrame, location: str) -> str:
    """Write a UTF-8 CSV table with a header row, as a new committed version."""
    return write_table(df, location, fmt="csv")


def mark_committed(spark: SparkSession, version_path: str) -> None:
    """Write the `_SUCCESS` marker of a version assembled from several writes."""
    p, fs = _fs(spark, version_path.rstrip("/") + "/_SUCCESS")
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()
