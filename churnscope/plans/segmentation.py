"""Jobs that build, store and report on the member segment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.config import SEGMENT_TABLE_COLUMNS, StudyConfig
from churnscope.operators import reports, segments
from churnscope.plans.study import Study
from churnscope.session import work_path
from churnscope.sources import sinks

SEGMENT_SCHEMA = (
    "member_id bigint, total_flights bigint, active_months bigint, q4_flights bigint, "
    "summer_flights bigint, winter_flights bigint, card_tier int, is_promo int, tenure_months int, "
    "churn_behavioral int, clv double, flight_consistency double, redemption_rate double, "
    "points_accumulated double, points_redeemed double, salary double, churn_prob double, "
    "segment string, value_tier string, risk_bucket string, province string, city string, "
    "gender string, education string, marital_status string, loyalty_card string, enrollment_type string"
)


def write_segments(seg: DataFrame, location: str, fmt: str = "parquet") -> DataFrame:
    """Write the segment table as a new committed version (Parquet, or CSV with a header), each
    file with its own range of members, so that a lookup opens one file; return it read back."""
    sinks.write_sorted(seg.select(*SEGMENT_TABLE_COLUMNS), location, "member_id", fmt=fmt)
    schema = T._parse_datatype_string(SEGMENT_SCHEMA)
    return sinks.read_table(seg.sparkSession, location, schema, fmt=fmt).select(*SEGMENT_TABLE_COLUMNS)


def segment_table_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the heuristic-scored segment table from the raw inputs, write it and the quarantined
    input rows, and return the table read back."""
    study = Study(spark, folder)
    out = out or work_path(spark, "segments")
    study.write_quarantines(f"{out}/_rejected")
    return write_segments(study.heuristic_segments, out)


def load_or_build_segments(spark: SparkSession, folder: str, location: str,
                           model_location: str | None = None) -> DataFrame:
    """The newest complete segment table at `location`, or build, write and return one.

    The build scores with the saved churn model at `model_location` when one is there, else
    with the heuristic; both paths give the same 27 columns.  A stopped run leaves only an
    uncommitted version, which is never read, so a rerun builds the same rows again.
    """
    saved = sinks.read_table(spark, location, T._parse_datatype_string(SEGMENT_SCHEMA))
    if saved is not None:
        return saved.select(*SEGMENT_TABLE_COLUMNS)
    study = Study(spark, folder)
    if model_location and sinks.latest_version(spark, model_location):
        from churnscope.operators.model import ChurnModel

        scores = ChurnModel.load(model_location).score_base(study.base)
        return write_segments(study.segment_table(scores), location)
    return write_segments(study.heuristic_segments, location)


def segment_table_load_or_build(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build the segment table at a location when absent, then serve the saved table from it."""
    location = location or work_path(spark, "segments")
    load_or_build_segments(spark, folder, location)
    return load_or_build_segments(spark, folder, location)


def _seg(spark: SparkSession, folder: str, saved: str | None = None, salary: bool = False) -> DataFrame:
    """The segment table that the report jobs read: the newest one saved at `saved`, if that is
    given, else one built from the raw tables and scored by the heuristic, with the repaired
    salary only for jobs that return it."""
    if saved is None:
        return Study(spark, folder, salary=salary).heuristic_segments
    table = sinks.read_table(spark, saved, T._parse_datatype_string(SEGMENT_SCHEMA))
    if table is None:
        raise FileNotFoundError(f"no complete segment table under {saved}")
    return table.select(*SEGMENT_TABLE_COLUMNS)


def value_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Value tier of every feature member from exact CLV quartile edges."""
    pop = Study(spark, folder).clv_population
    return segments.value_tiers(pop).select("member_id", "clv", "value_tier")


def member_segments(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Churn probability, value tier, engagement flag, risk bucket and segment of every feature member."""
    seg = _seg(spark, folder, saved, salary=True)
    return seg.select(
        "member_id", "churn_prob", "value_tier", segments.engaged(StudyConfig()).alias("engaged"),
        "risk_bucket", "segment",
    )


def playbook_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment-table member with the playbook entry (who, when, what, why, metric) of its segment."""
    study = Study(spark, folder)
    seg = study.heuristic_segments.select("member_id", "segment")
    out = segments.attach_playbook(seg, study.tables.playbook())
    return out.select("member_id", "segment", "audience", "timing", "action", "rationale", "metric")


def quadrant_segments(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """The four-quadrant scheme (value crossed with risk) for every segment-table member."""
    return segments.quadrant_segments(_seg(spark, folder, saved))


def quadrant_actions(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """The recommended action of each member's quadrant."""
    return segments.quadrant_actions(segments.quadrant_segments(_seg(spark, folder, saved)))


def priority_members_top10(spark: SparkSession, folder: str, k: int = 10, saved: str | None = None) -> DataFrame:
    """The k high-value, at-risk members with the highest churn probability."""
    return reports.priority_members(_seg(spark, folder, saved), k)


def campaign_audiences(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """One row per member and retention campaign whose rule the member meets."""
    return segments.campaign_audiences(_seg(spark, folder, saved))


def overview_kpis(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Headline figures: members, behavioural churners, high-risk members, mean CLV, at-risk VIPs."""
    return reports.overview_kpis(_seg(spark, folder, saved))


def segment_counts(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Members per segment, largest first."""
    return reports.segment_counts(_seg(spark, folder, saved))


def segment_avg_clv(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Mean CLV per segment, smallest first."""
    return reports.segment_avg_clv(_seg(spark, folder, saved))


def segment_means_ordered(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Mean CLV and churn probability of the five segments in display order, empty ones included."""
    return reports.segment_means_ordered(_seg(spark, folder, saved))


def segment_profile(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Size, mean CLV, flights, redemption rate, churn probability and upper-card share per segment."""
    return reports.segment_profile(_seg(spark, folder, saved))


def churn_density_by_segment(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Gaussian kernel density of churn probability on a 1,000-point grid per segment."""
    return reports.churn_density(_seg(spark, folder, saved))


def province_risk_top10(spark: SparkSession, folder: str, k: int = 10, saved: str | None = None) -> DataFrame:
    """The k provinces with the largest share of high-risk members."""
    return reports.province_risk(_seg(spark, folder, saved), k)


def province_risk_formatted(spark: SparkSession, folder: str, k: int = 10, saved: str | None = None) -> DataFrame:
    """The province risk report as display text."""
    return reports.province_risk_formatted(reports.province_risk(_seg(spark, folder, saved), k))


def card_options(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Distinct loyalty card names of the segment table, for filter lists."""
    return reports.card_options(_seg(spark, folder, saved))


def at_risk_summary(spark: SparkSession, folder: str, saved: str | None = None, **chosen) -> DataFrame:
    """Count, CLV at risk and mean churn probability of the at-risk selection (`chosen`: as in at_risk_export)."""
    return reports.at_risk_summary(reports.at_risk_filter(_seg(spark, folder, saved), **chosen))


def at_risk_list(spark: SparkSession, folder: str, saved: str | None = None, **chosen) -> DataFrame:
    """The at-risk selection ranked by churn probability for display (`chosen`: as in at_risk_export)."""
    return reports.at_risk_list(reports.at_risk_filter(_seg(spark, folder, saved), **chosen))


AT_RISK_SCHEMA = ("member_id bigint, segment string, churn_prob double, clv double, total_flights bigint, "
                  "active_months bigint, redemption_rate double, loyalty_card string, province string")


def export_at_risk(filtered: DataFrame, location: str) -> DataFrame:
    """Write the nine at-risk list columns, unsorted and unformatted, as UTF-8 CSV with a header;
    return the file read back."""
    sinks.write_csv(reports.at_risk_columns(filtered), location)
    return sinks.read_table(filtered.sparkSession, location, T._parse_datatype_string(AT_RISK_SCHEMA), fmt="csv")


def at_risk_export(spark: SparkSession, folder: str, out: str | None = None, saved: str | None = None, **chosen) -> DataFrame:
    """Export the at-risk list; `chosen` holds segments, min_prob and cards where they differ from the default filter."""
    return export_at_risk(reports.at_risk_filter(_seg(spark, folder, saved), **chosen), out or work_path(spark, "at_risk"))


def segment_kpis(spark: SparkSession, folder: str, name: str = "Champions", saved: str | None = None) -> DataFrame:
    """Size, mean CLV, churn probability and flights of one segment."""
    return reports.segment_kpis(_seg(spark, folder, saved), name)


def consistency_histogram(spark: SparkSession, folder: str, name: str = "Champions", saved: str | None = None, bins: int = 13) -> DataFrame:
    """Equal-width bins (thirteen by default) of flight consistency over one segment's own range."""
    return reports.consistency_histogram(_seg(spark, folder, saved), name, bins)


def card_breakdown(spark: SparkSession, folder: str, name: str = "Champions", saved: str | None = None) -> DataFrame:
    """Members per loyalty card within one segment, largest first."""
    return reports.card_breakdown(_seg(spark, folder, saved), name)


def card_churn_rates(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Members, behavioural churn rate, mean churn probability and mean CLV per card."""
    return reports.card_churn_rates(_seg(spark, folder, saved))


def sample_member_per_segment(spark: SparkSession, folder: str, seed: int = 42, saved: str | None = None) -> DataFrame:
    """One repeatable random member per segment for a seed."""
    return reports.sample_member(_seg(spark, folder, saved), seed)


def segment_by_province(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Members per province and segment with the segment's share of the province."""
    return reports.segment_by_province(_seg(spark, folder, saved))


def value_risk_crosstab(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Members, total CLV and mean churn probability by value tier and risk bucket."""
    return reports.value_risk_crosstab(_seg(spark, folder, saved))


def segment_members(spark: SparkSession, folder: str, name: str = "At-Risk VIPs", saved: str | None = None) -> DataFrame:
    """The segment-table rows of one segment."""
    return reports.segment_members(_seg(spark, folder, saved, salary=True), name)


def member_profile(seg: DataFrame, playbook: DataFrame, member_id) -> DataFrame:
    """All segment-table columns of one member plus the playbook entry of its segment."""
    one = seg.where(F.col("member_id") == member_id)
    out = segments.attach_playbook(one, playbook)
    return out.select(*SEGMENT_TABLE_COLUMNS, "audience", "timing", "action", "rationale", "metric")


def member_profile_lookup(spark: SparkSession, folder: str, member_id: int | None = None, saved: str | None = None) -> DataFrame:
    """Profile of one member; by default the member with the smallest id in the segment table.

    In a segment table saved at `saved`, only the files that may hold the member are opened.
    """
    playbook = Study(spark, folder).tables.playbook()
    if saved is None:
        seg = _seg(spark, folder, salary=True)
        key = F.lit(member_id) if member_id is not None else seg.select(F.min("member_id")).scalar()
        return member_profile(seg, playbook, key)
    if member_id is None:
        ranges = sinks.key_ranges(spark, saved)
        smallest = F.min("member_id") if ranges is None else F.min("low")
        member_id = (_seg(spark, folder, saved) if ranges is None else ranges).agg(smallest).first()[0]
    found = sinks.read_key(spark, saved, "member_id", member_id, T._parse_datatype_string(SEGMENT_SCHEMA))
    if found is None:
        raise FileNotFoundError(f"no complete segment table under {saved}")
    return member_profile(found, playbook, member_id)


def points_balance_by_card(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Points earned, redeemed and left outstanding per loyalty card."""
    return reports.points_balance_by_card(_seg(spark, folder, saved))
