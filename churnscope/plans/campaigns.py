"""Jobs that plan retention campaigns and measure what they brought.

Each takes a Spark session and the folder holding the raw tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.config import CARD_TIERS
from churnscope.operators import features
from churnscope.operators.ordering import exact_percentiles
from churnscope.plans import segmentation
from churnscope.plans.study import Study
from churnscope.session import work_path
from churnscope.sources import sinks

INPUT_TABLES = ("loyalty_members", "flight_activity", "campaign_outcomes", "calendar_days", "segment_playbook")


def _month_number(year: Column | str, month: Column | str) -> Column:
    return (F.col(year) if isinstance(year, str) else year) * 12 + (F.col(month) if isinstance(month, str) else month)


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/campaign_outcomes.parquet")


def input_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, missing values and exact number of distinct values of every column of the raw tables."""
    profiles = []
    for name in INPUT_TABLES:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        value = {c: F.when(~F.isnan(c), F.col(c)) if kind in ("double", "float") else F.col(c) for c, kind in table.dtypes}
        found = table.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count(v).alias(f"held_{i}") for i, v in enumerate(value.values())],
            *[F.count_distinct(v).alias(f"distinct_{i}") for i, v in enumerate(value.values())],
        )
        columns = F.array(*[
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                F.lit("timestamp" if kind.startswith("timestamp") else kind).alias("data_type"), "row_count",
                (F.col("row_count") - F.col(f"held_{i}")).alias("null_count"), F.col(f"distinct_{i}").alias("distinct_count"),
            )
            for i, (c, kind) in enumerate(table.dtypes)
        ])
        profiles.append(found.select(F.explode(columns).alias("c")).select("c.*"))
    out = profiles[0]
    for profile in profiles[1:]:
        out = out.union(profile)
    return out


def cancellation_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier estimate of how long members of each loyalty card stay before they cancel.

    Members who have not cancelled count as staying until December 2018 at least.  Members are first
    counted by card and months, so the running products see a few hundred rows a card.
    """
    cancelled = F.col("cancellation_year").isNotNull()
    end = F.when(cancelled, _month_number("cancellation_year", "cancellation_month")).otherwise(2018 * 12 + 12)
    dated = F.col("enrollment_month").between(1, 12) & (~cancelled | F.col("cancellation_month").between(1, 12))
    stays = Study(spark, folder).members.where(F.col("loyalty_card").isNotNull() & dated).select(
        "loyalty_card", (end - _month_number("enrollment_year", "enrollment_month")).cast("int").alias("months"), cancelled.alias("gone")
    )
    counts = stays.where("months >= 0").groupBy("loyalty_card", "months").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("gone").alias("cancelled")
    )
    card = Window.partitionBy("loyalty_card").orderBy("months")
    at_risk = F.sum("members").over(card.rowsBetween(0, Window.unboundedFollowing))
    rows = counts.withColumn("at_risk", at_risk).where("cancelled > 0")
    return rows.select(
        "loyalty_card", "months", "at_risk", "cancelled",
        F.product(1 - F.col("cancelled") / F.col("at_risk")).over(card.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"),
    )


def card_upgrade_candidates(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Promising members whose flights and redemptions reach the medians of the next card tier.

    `saved` may name a saved segment table to read instead of the raw tables.
    """
    seg = segmentation._seg(spark, folder, saved).select("member_id", "segment", "loyalty_card", "card_tier", "total_flights", "points_redeemed")
    tiers = seg.where(F.col("card_tier") > 1)
    medians = [
        exact_percentiles(tiers, c, [0.5], by=["card_tier"]).select("card_tier", F.col("p0").alias(name))
        for c, name in (("total_flights", "next_median_flights"), ("points_redeemed", "next_median_redeemed"))
    ]
    after = medians[0].join(medians[1], "card_tier").withColumn("next_card", F.element_at(F.array(*map(F.lit, CARD_TIERS)), F.col("card_tier").cast("int")))
    return (
        seg.where("segment = 'Promising'").withColumn("card_tier", F.col("card_tier") + 1)
        .join(F.broadcast(after), "card_tier")  # one row a tier
        .where((F.col("total_flights") >= F.col("next_median_flights")) & (F.col("points_redeemed") >= F.col("next_median_redeemed")))
        .select("member_id", "loyalty_card", "next_card", "total_flights", "points_redeemed", "next_median_flights", "next_median_redeemed")
    )


def segment_migration(spark: SparkSession, folder: str, months: int = 1) -> DataFrame:
    """Members by their segment now and when the study is rerun on a window `months` later."""
    study = Study(spark, folder, salary=False)
    moved = _month_number("year", "month") - 1 - months
    later = study.valid.withColumns({"year": F.floor(moved / 12).cast("int"), "month": (moved % 12 + 1).cast("int")})
    rerun = study.with_rollup(features.member_activity_rollup(later, study.cfg))
    first = study.heuristic_segments.select("member_id", F.col("segment").alias("from_segment"))
    second = rerun.heuristic_segments.select("member_id", F.col("segment").alias("to_segment"))
    pairs = first.join(second, "member_id", "full").groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("members"))
    share = lambda side: F.col("members") / F.sum("members").over(Window.partitionBy(side))
    return pairs.select("from_segment", "to_segment", "members", share("from_segment").alias("from_share"), share("to_segment").alias("to_share"))


def campaign_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each campaign's audience that flew in the last quarter of 2018, contacted before or not."""
    audience = segmentation.campaign_audiences(spark, folder).select("campaign", "member_id")
    contacts = _outcomes(spark, folder).where("contact_date < DATE'2018-10-01'").select("campaign", "member_id").distinct()
    flew = Study(spark, folder).valid.where("year = 2018 AND month >= 10 AND flights > 0").select("member_id").distinct()
    rows = audience.join(contacts.withColumn("contacted", F.lit(True)), ["campaign", "member_id"], "left").join(
        flew.withColumn("active", F.lit(True)), "member_id", "left"
    )
    contacted, active = F.col("contacted").isNotNull(), F.col("active").isNotNull().cast("double")
    return rows.groupBy("campaign").agg(
        F.count_if(contacted).alias("contacted"), F.count_if(~contacted).alias("not_contacted"),
        F.avg(F.when(contacted, active)).alias("contacted_active_rate"), F.avg(F.when(~contacted, active)).alias("not_contacted_active_rate"),
    ).withColumn("uplift", F.col("contacted_active_rate") - F.col("not_contacted_active_rate"))


def playbook_success_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The playbook's success metrics of each campaign; contacts of unknown campaigns go to a quarantine.

    An earlier export may hold a contact without its responses, so a contact is all its rows together.
    """
    study = Study(spark, folder)
    known = study.tables.playbook().select(F.col("segment").alias("campaign")).distinct()
    rows = _outcomes(spark, folder)
    sinks.write_table(rows.join(known, "campaign", "left_anti"), f"{out or work_path(spark, 'campaign_metrics')}/quarantine")
    score = F.when(F.col("survey_score").between(0, 10), F.col("survey_score"))
    contacts = rows.join(known, "campaign", "left_semi").groupBy("member_id", "campaign", "contact_date").agg(
        *[F.max(F.col(c).isNotNull()).cast("double").alias(c) for c in ("opened_on", "offer_redeemed_on", "card_upgraded_on")],
        F.greatest(F.coalesce(F.max("referral_signups"), F.lit(0)), F.lit(0)).alias("signups"), F.max(score).alias("score"),
    )
    month = _month_number(F.year("contact_date"), F.month("contact_date"))
    flown = study.valid.where("flights > 0").select("member_id", _month_number("year", "month").alias("flown")).distinct()
    back = (
        contacts.select("member_id", "campaign", "contact_date", F.explode(F.array(month + 1, month + 2, month + 3)).alias("flown"))
        .join(flown, ["member_id", "flown"], "left_semi").select("member_id", "campaign", "contact_date").distinct()
    )
    keys = ["member_id", "campaign", "contact_date"]
    rated = contacts.join(back.withColumn("back", F.lit(1.0)), keys, "left")
    metrics = rated.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_distinct("member_id").alias("members"),
        F.avg(F.coalesce("back", F.lit(0.0))).alias("reactivation_rate"), F.avg("opened_on").alias("open_rate"),
        F.avg("offer_redeemed_on").alias("redemption_rate"), F.avg("card_upgraded_on").alias("upgrade_rate"),
        F.sum("signups").alias("signups"), F.avg(F.col("score").isNotNull().cast("double")).alias("survey_rate"),
        (100 * F.avg(F.when(F.col("score") >= 9, 1.0).when(F.col("score") <= 6, -1.0).when(F.col("score").isNotNull(), 0.0))).alias("nps"),
    )
    return known.join(metrics, "campaign", "left").select(
        "campaign", F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts"), F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        "reactivation_rate", "open_rate", "redemption_rate", "upgrade_rate",
        F.try_divide(100.0 * F.col("signups"), F.col("members")).alias("signups_per_100"), "survey_rate", "nps",
    )


def campaign_calendar(spark: SparkSession, folder: str, year: int = 2018, out: str | None = None) -> DataFrame:
    """Which member is due for which campaign in which month of the year, and what to offer.

    The calendar is written partitioned by month, so that each month's outreach reads its own part.
    """
    study = Study(spark, folder)
    audience = segmentation.campaign_audiences(spark, folder).select("member_id", "campaign").checkpoint()
    of = lambda campaign: audience.where(F.col("campaign") == campaign)
    months = lambda *numbers: F.explode(F.array(*map(F.lit, numbers))).alias("due_month")
    dropped = features.trigger_quarter_drop(study.valid, year - 1, study.cfg).select("member_id")
    third = features.trigger_nth_flight(study.valid.where(F.col("year") == year)).select("member_id", F.col("month").alias("due_month"))
    joined = study.members.where((F.col("enrollment_year") < year) & F.col("enrollment_month").between(1, 12))
    due = (
        of("At-Risk VIPs").join(dropped, "member_id", "left_semi").select("member_id", "campaign", F.lit(1).alias("due_month"))
        .union(of("About to Lapse").select("member_id", "campaign", months(*range(1, 13))))
        .union(of("Promising").join(third, "member_id").select("member_id", "campaign", "due_month"))
        .union(of("Champions").join(joined.select("member_id", F.col("enrollment_month").alias("due_month")), "member_id").select("member_id", "campaign", "due_month"))
        .union(of("Hibernating").select("member_id", "campaign", months(1, 7)))
    )
    offers = study.tables.playbook().select(F.col("segment").alias("campaign"), "action")
    planned = due.join(offers, "campaign", "left").select("member_id", "campaign", "action", F.col("due_month").cast("int").alias("due_month"))
    location = out or work_path(spark, "campaign_calendar")
    sinks.write_table(planned, location, partition_by=["due_month"])
    return sinks.read_table(spark, location, planned.schema).select("member_id", "campaign", "due_month", "action")


def points_expiry_schedule(spark: SparkSession, folder: str, years: int = 2) -> DataFrame:
    """Unspent points by member and the month in which they expire, `years` after they were earned.

    Redemptions use up the earliest points first.  Activity is first summed by month, so the running
    total sees one row per member and month, however many rows a member has.
    """
    held = lambda c: F.sum(F.when((F.col(c) > 0) & ~F.isnan(c), F.col(c)).otherwise(0.0))
    months = Study(spark, folder).valid.groupBy("member_id", "year", "month").agg(
        held("points_accumulated").alias("earned"), held("points_redeemed").alias("redeemed")
    )
    member = Window.partitionBy("member_id")
    so_far = F.sum("earned").over(member.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0))
    left = months.withColumn("unspent", so_far - F.sum("redeemed").over(member)).withColumn("expiring_points", F.least("earned", "unspent"))
    return left.where("expiring_points > 0").select(
        "member_id", F.make_date(F.col("year") + years, "month", F.lit(1)).alias("expiry_month"), "earned", "expiring_points"
    )


def winback_contact_list(spark: SparkSession, folder: str, least_rate: float = 0.05) -> DataFrame:
    """Hibernating members with their win-back attempts so far, and whether to stop contacting them.

    An attempt is a contact date; it won the member back if they flew in one of the three months after
    it.  Members with two attempts or more and a rate below `least_rate` are suppressed.
    """
    audience = segmentation.campaign_audiences(spark, folder).where("campaign = 'Hibernating'").select("member_id")
    contacts = _outcomes(spark, folder).where("campaign = 'Hibernating'").select("member_id", "contact_date").distinct()
    flown = Study(spark, folder).valid.where("flights > 0").groupBy("member_id").agg(F.collect_set(_month_number("year", "month")).alias("flown"))
    month = _month_number(F.year("contact_date"), F.month("contact_date"))
    won = F.coalesce(F.arrays_overlap("flown", F.array(month + 1, month + 2, month + 3)), F.lit(False))
    tried = contacts.join(flown, "member_id", "left").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(won).alias("win_backs")
    )
    rate = F.try_divide("win_backs", "attempts")
    return audience.join(tried, "member_id", "left").fillna(0, ["attempts", "win_backs"]).select(
        "member_id", "attempts", "win_backs", rate.alias("win_back_rate"),
        F.when((F.col("attempts") >= 2) & (rate < least_rate), 1).otherwise(0).alias("suppressed"),
    )
