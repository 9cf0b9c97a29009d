"""Jobs that read, validate, clean, encode and profile the raw member and activity exports.

Each job takes a Spark session and the folder holding the raw tables, and returns a DataFrame.
Jobs that must leave a table behind write it under the shared checkpoint folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.operators import approx, cleaning, profiling, reports, skew
from churnscope.plans.study import Study
from churnscope.session import work_path
from churnscope.sources import ingest, sinks


def members_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean member table and the quarantine of conflicting ids; return the clean rows."""
    study = Study(spark, folder)
    split = ingest.split_members(study.raw_members)
    out = out or work_path(spark, "members")
    sinks.write_table(split.quarantine, f"{out}/quarantine")
    sinks.write_table(split.valid, f"{out}/clean")
    return sinks.read_table(spark, f"{out}/clean", schemas.MEMBERS)


def activity_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write valid activity rows partitioned by year, and the quarantine; return the valid rows."""
    study = Study(spark, folder)
    split = ingest.split_activity(study.raw_activity)
    out = out or work_path(spark, "activity")
    sinks.write_table(split.quarantine, f"{out}/quarantine")
    sinks.write_table(split.valid, f"{out}/valid", partition_by=["year"])
    written = sinks.read_table(spark, f"{out}/valid", schemas.ACTIVITY)
    return written.select(*[f.name for f in schemas.ACTIVITY.fields])


def attach_calendar(valid: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar attributes of each activity row's month-start date.

    The calendar holds one row per date over a fixed span, small enough for Spark to broadcast it
    by its file size, so the activity rows are not shuffled.
    """
    rows = valid.select(
        "member_id", "year", "month", "flights",
        F.make_date(F.col("year"), F.col("month"), F.lit(1)).alias("activity_date"),
    )
    cal = calendar.select(F.col("date").alias("activity_date"), "start_of_quarter", "start_of_year")
    return rows.join(cal, "activity_date", "left").select(
        "member_id", "year", "month", "flights", "activity_date", "start_of_quarter", "start_of_year"
    )


def calendar_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every valid activity row."""
    study = Study(spark, folder)
    return attach_calendar(study.valid, study.tables.calendar())


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the raw inputs and the main intermediate tables."""
    study = Study(spark, folder)
    return profiling.table_shapes({
        "loyalty_members": study.raw_members,
        "flight_activity": study.raw_activity,
        "calendar_days": study.tables.calendar(),
        "clean_members": study.members,
        "valid_activity": study.valid,
        "member_features": study.features,
        "segment_table": study.heuristic_segments,
    })


def salary_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and repaired salary of every clean member."""
    return Study(spark, folder).salary


def salary_invalid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Negative and missing salaries before and after repair."""
    study = Study(spark, folder)
    before = profiling.invalid_counts(study.members, "before")
    after = profiling.invalid_counts(study.salary, "after")
    return before.unionByName(after)


def salary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the repaired salary."""
    return profiling.describe_column(Study(spark, folder).salary, "salary")


def member_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Card tier, education level, promotion flag, enrolment date and tenure of every clean member."""
    return Study(spark, folder).encodings


def category_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot flags of gender and marital status over feature members that are clean members."""
    study = Study(spark, folder)
    pop = study.members.join(study.features.select("member_id"), "member_id", "left_semi")
    return cleaning.one_hot_long(pop.select("member_id", "gender", "marital_status").checkpoint())


def timeline(valid: DataFrame, members: DataFrame, rows_per_task: int = skew.ROWS_PER_TASK) -> DataFrame:
    """Each activity row with its month's position in the member's history, and card and province.

    Every member is first reduced to its distinct months, at most a few dozen, and its number of
    rows.  The activity rows then join that one row; members with very many rows spread over as
    many tasks as their measured size needs.
    """
    rows = valid.select(
        "member_id", F.make_date(F.col("year"), F.col("month"), F.lit(1)).alias("activity_date"),
        "flights", "distance", "points_accumulated", "points_redeemed",
    )
    histories = rows.groupBy("member_id").agg(
        F.array_sort(F.collect_set("activity_date")).alias("months"), F.count(F.lit(1)).alias("rows")
    )
    attrs = members.select("member_id", "loyalty_card", "province")
    histories = histories.join(attrs, "member_id", "left").checkpoint()
    heavy = skew.heavy_keys(histories, "member_id", rows_per_task=rows_per_task)
    return skew.join_spread(rows, histories.drop("rows"), "member_id", heavy).select(
        "member_id", "activity_date", F.array_position("months", F.col("activity_date")).cast("int").alias("month_seq"),
        "flights", "distance", "points_accumulated", "points_redeemed", "loyalty_card", "province",
    )


def member_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid activity row with its month's position in the member's history and card/province."""
    study = Study(spark, folder)
    return timeline(study.valid, study.members)


def member_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n clean members by id."""
    cols = ["member_id", "province", "city", "loyalty_card", "clv", "salary", "enrollment_year", "enrollment_month"]
    return profiling.preview(Study(spark, folder).members, cols, n)


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the segment table that hold NULLs, with their counts."""
    return reports.missing_report(Study(spark, folder).heuristic_segments)


def province_salary_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median salary per province, for member tables too large for exact medians."""
    study = Study(spark, folder)
    step1 = cleaning.null_negative(study.members.select("member_id", "province", "salary"))
    return approx.group_median_approx(step1, "salary", "province")


def salary_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the repaired salary."""
    return approx.quartiles_approx(Study(spark, folder).salary, "salary")


def clv_tiers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Value tiers from approximate CLV quartile edges."""
    return approx.value_tiers_approx(Study(spark, folder).clv_population)


def monthly_flying_members_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct flying members per month."""
    return approx.monthly_flying_members_approx(Study(spark, folder).valid)


def trigger_anniversary(spark: SparkSession, folder: str, year: int = 2018, month: int = 12) -> DataFrame:
    """Members whose enrolment anniversary falls in the given month of an earlier year."""
    m = Study(spark, folder).members
    hit = m.where((F.col("enrollment_month") == month) & (F.col("enrollment_year") < year))
    return hit.select("member_id", "enrollment_year", (F.lit(year) - F.col("enrollment_year")).cast("int").alias("years_enrolled"))


def missing_activity_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months of 2017 and 2018, from enrolment on, for which a clean member has no activity row.

    `used_for` names the part of the study that would take such a month for one without flights:
    'features', 'label' or NULL.  The months a member has are bits of one number, so activity is
    shuffled as one small row per member.
    """
    study = Study(spark, folder)
    held = study.valid.where("year IN (2017, 2018)").groupBy("member_id").agg(
        F.expr("bit_or(shiftleft(1L, (year - 2017) * 12 + month - 1))").alias("held")
    )
    first = F.greatest(F.lit(0), (F.col("enrollment_year") - 2017) * 12 + F.col("enrollment_month") - 1)
    members = study.members.where(F.col("enrollment_month").between(1, 12)).select("member_id", first.alias("first")).where("first < 24")
    spans = members.join(held, "member_id", "left").select(
        "member_id", F.coalesce("held", F.lit(0).cast("long")).alias("held"), F.explode(F.sequence("first", F.lit(23))).alias("at")
    )
    return spans.where(F.getbit("held", "at") == 0).select(
        "member_id", F.expr("CAST(2017 + at DIV 12 AS INT)").alias("year"), (F.col("at") % 12 + 1).alias("month"),
        F.when(F.col("at") < 12, "features").when(F.col("at") < 18, "label").alias("used_for"),
    )
