"""Jobs over monthly activity: member features, churn labels, programme trends and triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import features, labels, segments
from churnscope.plans.study import Study


def member_activity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-member behavioural features over the observation year."""
    return Study(spark, folder).features


def heuristic_churn_score(spark: SparkSession, folder: str) -> DataFrame:
    """Model-free churn probability of every feature member."""
    return segments.heuristic_churn_score(Study(spark, folder).features)


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Formal and behavioural churn labels of every clean member."""
    study = Study(spark, folder)
    return labels.churn_labels(study.members, study.valid, study.cfg)


def churn_definition_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Both churn rates, their agreement and the share of cancelled members who are inactive."""
    return labels.compare_churn_definitions(Study(spark, folder).labels)


def churn_definition_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural against formal churn over the feature members that are clean members."""
    study = Study(spark, folder)
    pop = study.base.where(F.col("churn_behavioral").isNotNull()).select("member_id", "churn_formal", "churn_behavioral")
    return labels.validate_churn_definition(pop)


def enrollment_cohort_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Formal and behavioural churn rates per enrolment year."""
    study = Study(spark, folder)
    return labels.enrollment_cohort_churn(study.labels, study.members)


def monthly_activity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Programme-wide totals per activity month."""
    return features.monthly_activity_trend(Study(spark, folder).valid)


def trigger_quarter_drop(spark: SparkSession, folder: str, year: int = 2017) -> DataFrame:
    """Members whose fourth-quarter flights fell by more than half from the third quarter."""
    return features.trigger_quarter_drop(Study(spark, folder).valid, year)


def trigger_third_flight(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The month in which each member reaches the n-th flight of a year."""
    return features.trigger_nth_flight(Study(spark, folder).valid, n)


def province_churn_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rates, members and mean CLV per province over the clean members."""
    study = Study(spark, folder)
    return labels.churn_by_group(study.labels, study.members, "province")


def tenure_band_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rates per whole year of tenure."""
    study = Study(spark, folder)
    return labels.tenure_band_churn(study.labels, study.encodings)


def lapse_month_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Members by the month of their last flight up to the end of the outcome window."""
    return features.lapse_month_distribution(Study(spark, folder).valid)


def redemption_after_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Share of members with a quarter-on-quarter flight drop who redeemed points the next quarter, per quarter."""
    return features.redemption_after_drop(Study(spark, folder).valid)
