"""Churn labels and the comparison of the formal and behavioural definitions.

Formal churn: a cancellation year is recorded.  Behavioural churn, the model's target: no flights
in the outcome window (January to June of the label year), members without any rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import StudyConfig
from churnscope.functions import safe_ratio
from churnscope.operators.features import label_window


def label_flights(valid: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Flights per member over the outcome window, NULL flights counting 0."""
    return valid.where(label_window(cfg)).groupBy("member_id").agg(
        F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("label_flights")
    )


def churn_labels_from(members: DataFrame, flights: DataFrame) -> DataFrame:
    """Both labels for every member; `flights` has member_id and label_flights."""
    joined = members.select("member_id", "cancellation_year").join(flights, "member_id", "left")
    return joined.select(
        "member_id",
        F.col("cancellation_year").isNotNull().cast("int").alias("churn_formal"),
        (F.coalesce(F.col("label_flights"), F.lit(0)) == 0).cast("int").alias("churn_behavioral"),
    )


def churn_labels(members: DataFrame, valid: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """One row per clean member with churn_formal and churn_behavioral (0/1)."""
    return churn_labels_from(members, label_flights(valid, cfg))


def compare_churn_definitions(labels: DataFrame) -> DataFrame:
    """Both churn rates, their agreement and the share of cancelled members who are inactive."""
    formal, behav = F.col("churn_formal"), F.col("churn_behavioral")
    return labels.agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(formal.cast("double")).alias("formal_rate"),
        F.avg(behav.cast("double")).alias("behavioral_rate"),
        F.avg((formal == behav).cast("double")).alias("agreement_rate"),
        F.avg(F.when(formal == 1, (behav == 1).cast("double"))).alias("cancelled_inactive_share"),
    )


def validate_churn_definition(population: DataFrame) -> DataFrame:
    """Precision and recall of behavioural churn, taking formal churn as the truth.

    `population` holds churn_formal and churn_behavioral per member; ratios with an empty
    denominator are 0.
    """
    formal, behav = F.col("churn_formal") == 1, F.col("churn_behavioral") == 1
    agg = population.agg(
        F.count(F.lit(1)).alias("population"),
        F.count_if(formal & behav).alias("both"),
        F.count_if(behav).alias("_predicted"),
        F.count_if(formal).alias("_actual"),
    )
    return agg.select(
        "population", "both",
        safe_ratio("both", "_predicted").alias("precision"),
        safe_ratio("both", "_actual").alias("recall"),
    )


def enrollment_cohort_churn(labels: DataFrame, members: DataFrame) -> DataFrame:
    """Formal and behavioural churn rates per enrolment-year cohort."""
    joined = labels.join(members.select("member_id", "enrollment_year"), "member_id")
    return joined.groupBy("enrollment_year").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("churn_formal").cast("double")).alias("formal_rate"),
        F.avg(F.col("churn_behavioral").cast("double")).alias("behavioral_rate"),
    )


def churn_by_group(labels: DataFrame, members: DataFrame, by: str) -> DataFrame:
    """Members, formal and behavioural churn rates and mean CLV per non-NULL value of a member
    column, grouped exactly as stored."""
    joined = labels.join(members.select("member_id", by, "clv"), "member_id").where(F.col(by).isNotNull())
    return joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("churn_formal").cast("double")).alias("formal_rate"),
        F.avg(F.col("churn_behavioral").cast("double")).alias("behavioral_rate"),
        F.avg("clv").alias("avg_clv"),
    )


def tenure_band_churn(labels: DataFrame, encodings: DataFrame, as_of: str = StudyConfig.as_of) -> DataFrame:
    """Churn rates by whole years of tenure at the as-of date (NULL tenure is left out)."""
    years = F.floor(F.months_between(F.to_date(F.lit(as_of)), "enroll_date") / 12).cast("int")
    joined = labels.join(encodings.select("member_id", years.alias("tenure_years")), "member_id")
    return joined.where(F.col("tenure_years").isNotNull()).groupBy("tenure_years").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("churn_formal").cast("double")).alias("formal_rate"),
        F.avg(F.col("churn_behavioral").cast("double")).alias("behavioral_rate"),
    )
