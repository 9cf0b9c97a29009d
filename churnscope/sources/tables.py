"""Read the raw exports by column name with their declared types.

Exports may carry extra columns or a different column order; binding by name and casting to the
declared schema keeps every downstream operator independent of the file layout.  Only the
projected columns are read from Parquet, and later filters push down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schemas


def normalise(header: str) -> str:
    """The column name an export header stands for: known headers, else snake case."""
    known = schemas.EXPORT_HEADERS.get(header.strip())
    return known or "_".join(header.strip().lower().split())


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types, in declared order.

    Columns match by name whether the file uses the column names or the export's headers;
    extra columns are ignored and missing ones come back as NULL, as do values that are not of
    their column's type and numbers that are not a number.
    """
    present = {normalise(c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            value = F.col(f"`{src}`").try_cast(field.dataType)
            if isinstance(field.dataType, T.DoubleType):
                value = F.when(~F.isnan(value), value)
            cols.append(value.alias(field.name))
    return df.select(*cols)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
    else:
        raw = spark.read.format(fmt).load(path)
    return bind(raw, schema)


def read_members(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The member export: one row per member and export, 14 columns."""
    return _read(spark, path, schemas.MEMBERS, fmt)


def read_activity(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The monthly flight-activity export: one row per member, month and load, 9 columns."""
    return _read(spark, path, schemas.ACTIVITY, fmt)


def read_calendar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The calendar dimension with its four date columns parsed as dates."""
    return _read(spark, path, schemas.CALENDAR, fmt)


def read_playbook(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The five-row segment playbook: who, when, what, why and how it is measured."""
    return _read(spark, path, schemas.PLAYBOOK, fmt)


class Tables:
    """The four raw tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def members(self) -> DataFrame:
        return read_members(self.spark, self._path("loyalty_members"), self.fmt)

    def activity(self) -> DataFrame:
        return read_activity(self.spark, self._path("flight_activity"), self.fmt)

    def calendar(self) -> DataFrame:
        return read_calendar(self.spark, self._path("calendar_days"), self.fmt)

    def playbook(self) -> DataFrame:
        return read_playbook(self.spark, self._path("segment_playbook"), self.fmt)
