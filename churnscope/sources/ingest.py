"""Ingest jobs: split each raw export into clean rows and a quarantine.

Members: exact repeats collapse to one row, and every row of an id that still has two or more
different rows is quarantined, because no rule can say which version is right.  Activity: a row
needs a member id, a year and a month between 1 and 12; every valid row is kept, repeats and
split records included, because the activity jobs count every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import schemas


@dataclass
class Split:
    """Rows that passed validation and rows set aside for review."""

    valid: DataFrame
    quarantine: DataFrame


def split_members(members: DataFrame) -> Split:
    """Collapse exact repeats and quarantine ids with conflicting rows.

    One hash shuffle on member_id serves both the de-duplication and the per-id count, since
    hash partitioning on member_id already clusters every full-row key.
    """
    cols = [f.name for f in schemas.MEMBERS.fields]
    by_id = members.select(*cols).repartition("member_id")
    distinct_rows = by_id.dropDuplicates(cols)
    versions = F.count(F.lit(1)).over(Window.partitionBy("member_id"))
    tagged = distinct_rows.withColumn("_versions", versions)
    valid = tagged.where(F.col("_versions") == 1).drop("_versions")
    conflicting = tagged.where(F.col("_versions") > 1).select("member_id").distinct()
    quarantine = members.join(conflicting, "member_id", "left_semi")
    return Split(valid, quarantine)


def clean_members(members: DataFrame) -> DataFrame:
    """The clean member table: one row per member_id, 14 columns exactly as stored."""
    return split_members(members).valid


def activity_is_valid() -> Column:
    return (
        F.col("member_id").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.col("month").between(1, 12)
    )


def split_activity(activity: DataFrame) -> Split:
    """Valid activity rows and malformed ones; a narrow filter, no shuffle."""
    ok = activity_is_valid()
    return Split(activity.where(ok), activity.where(~F.coalesce(ok, F.lit(False))))


def valid_activity(activity: DataFrame) -> DataFrame:
    return activity.where(activity_is_valid())
