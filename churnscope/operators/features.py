"""Per-member behavioural features and programme-wide activity rollups.

Every aggregate here is algebraic (sums, counts, max), so Spark combines rows map-side before
the shuffle: a member holding a tenth of all activity rows still sends one partial row per map
task.  Seasonal and quarterly figures are conditional sums in the same pass, never extra scans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import StudyConfig
from churnscope.functions import safe_ratio
from churnscope.operators import skew

FEATURE_COLUMNS = (
    "member_id", "total_flights", "avg_monthly_flights", "max_monthly_flights", "active_months",
    "total_distance", "avg_distance", "points_accumulated", "points_redeemed", "dollar_redeemed",
    "redemption_rate", "flight_consistency", "summer_flights", "winter_flights", "q4_flights",
)


def _sum0(c: Column, zero) -> Column:
    return F.coalesce(F.sum(c), F.lit(zero))


def _in_months(months) -> Column:
    return F.col("month").isin(*months)


def _flights_when(cond: Column) -> Column:
    return _sum0(F.when(cond, F.col("flights")), 0).cast("long")


def feature_aggregates(cfg: StudyConfig, within: Column | None = None) -> list[Column]:
    """The feature aggregates over rows where `within` holds (all rows when None)."""
    def only(c: Column) -> Column:
        return c if within is None else F.when(within, c)

    flights, distance = only(F.col("flights")), only(F.col("distance"))
    return [
        _sum0(flights, 0).cast("long").alias("total_flights"),
        F.avg(flights).alias("avg_monthly_flights"),
        F.max(flights).alias("max_monthly_flights"),
        F.count(only(F.when(F.col("flights") > 0, F.lit(1)))).alias("active_months"),
        _sum0(distance, 0.0).alias("total_distance"),
        F.avg(distance).alias("avg_distance"),
        _sum0(only(F.col("points_accumulated")), 0.0).alias("points_accumulated"),
        _sum0(only(F.col("points_redeemed")), 0.0).alias("points_redeemed"),
        _sum0(only(F.col("dollar_redeemed")), 0.0).alias("dollar_redeemed"),
        _flights_when(_in_months(cfg.summer_months) if within is None else within & _in_months(cfg.summer_months)).alias("summer_flights"),
        _flights_when(_in_months(cfg.winter_months) if within is None else within & _in_months(cfg.winter_months)).alias("winter_flights"),
        _flights_when(_in_months(cfg.q4_months) if within is None else within & _in_months(cfg.q4_months)).alias("q4_flights"),
    ]


def finish_features(agg: DataFrame, cfg: StudyConfig, keep=()) -> DataFrame:
    """Derived ratios and the fixed column order of the feature table (plus any `keep` columns)."""
    out = agg.withColumn(
        "redemption_rate", safe_ratio("points_redeemed", "points_accumulated")
    ).withColumn(
        "flight_consistency", F.col("active_months") / F.lit(float(cfg.periods_per_year))
    )
    return out.select(*FEATURE_COLUMNS, *keep)


def feature_rows(valid: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Valid activity rows of the observation year (pushed down to the scan)."""
    return valid.where(F.col("year") == cfg.feature_year)


def member_activity_features(valid: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """One row per member with at least one valid row in the observation year.

    Every row counts, repeats and split records included, so active_months may exceed 12.
    """
    rows = feature_rows(valid, cfg)
    return finish_features(rows.groupBy("member_id").agg(*feature_aggregates(cfg)), cfg)


def label_window(cfg: StudyConfig = StudyConfig()) -> Column:
    return (F.col("year") == cfg.label_year) & F.col("month").between(1, cfg.label_last_month)


def member_activity_rollup(valid: DataFrame, cfg: StudyConfig = StudyConfig(), by=()) -> DataFrame:
    """Features and outcome-window flights of every member in a single scan and shuffle, for each
    value of the `by` columns.

    Rows outside both windows are filtered at the scan.  `feature_rows` counts the member's rows
    in the observation year (members with none are not in the feature population) and
    `label_flights` sums flights over the outcome window.
    """
    in_features = F.col("year") == cfg.feature_year
    in_label = label_window(cfg)
    rows = valid.where(in_features | in_label)
    agg = rows.groupBy("member_id", *by).agg(
        F.count(F.when(in_features, F.lit(1))).alias("feature_rows"),
        _sum0(F.when(in_label, F.col("flights")), 0).cast("long").alias("label_flights"),
        *feature_aggregates(cfg, within=in_features),
    )
    return agg


def features_from_rollup(rollup: DataFrame, cfg: StudyConfig = StudyConfig(), keep=()) -> DataFrame:
    return finish_features(rollup.where(F.col("feature_rows") > 0), cfg, keep)


def monthly_activity_trend(valid: DataFrame) -> DataFrame:
    """Programme-wide totals per activity month.

    The sums need only one partial row per month and task; flying_members counts each member
    once per month however many rows it has, from a narrow distinct of (month, member) over the
    rows with flights, combined map-side, so a member with many rows costs one row per task.
    """
    sums = valid.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        _sum0(F.col("flights"), 0).cast("long").alias("flights"),
        _sum0(F.col("distance"), 0.0).alias("distance"),
        _sum0(F.col("points_accumulated"), 0.0).alias("points_accumulated"),
        _sum0(F.col("points_redeemed"), 0.0).alias("points_redeemed"),
        _sum0(F.col("dollar_redeemed"), 0.0).alias("dollar_redeemed"),
    )
    flying = (valid.where(F.col("flights") > 0).select("year", "month", "member_id").distinct()
              .groupBy("year", "month").agg(F.count(F.lit(1)).alias("flying_members")))
    out = sums.join(flying, ["year", "month"], "left")
    return out.select(
        "year", "month", "rows", F.coalesce(F.col("flying_members"), F.lit(0)).cast("long").alias("flying_members"),
        "flights", "distance", "points_accumulated", "points_redeemed", "dollar_redeemed",
    )


def trigger_quarter_drop(valid: DataFrame, year: int = 2017, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Members whose fourth-quarter flights fell by more than half from the third quarter."""
    rows = valid.where(F.col("year") == year)
    agg = rows.groupBy("member_id").agg(
        _flights_when(_in_months(cfg.q3_months)).alias("q3_flights"),
        _flights_when(_in_months(cfg.q4_months)).alias("q4_flights"),
    )
    return agg.where((F.col("q3_flights") > 0) & (F.col("q4_flights") * 2 < F.col("q3_flights")))


def trigger_nth_flight(valid: DataFrame, n: int = 3) -> DataFrame:
    """For each member and year, the first month whose year-to-date flights reach n.

    Rows are first summed per member and month, so the running-sum window sees at most twelve
    rows per member and year, however many rows a member has.
    """
    monthly = valid.groupBy("member_id", "year", "month").agg(
        _sum0(F.col("flights"), 0).cast("long").alias("flights")
    )
    to_date = Window.partitionBy("member_id", "year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = monthly.withColumn("flights_to_date", F.sum("flights").over(to_date))
    reached = running.where(F.col("flights_to_date") >= n)
    first = reached.groupBy("member_id", "year").agg(
        F.min(F.struct("month", "flights_to_date")).alias("m")
    )
    return first.select(
        "member_id", "year", F.col("m.month").alias("month"),
        F.col("m.flights_to_date").cast("long").alias("flights_to_date"),
    )


def lapse_month_distribution(valid: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """When members last flew, up to the end of the outcome window.

    For every member with a flight between the start of the observation year and the end of the
    outcome window, the month of its last such flight; one row per (year, month) with the
    members whose last flight fell then and their share of all such members.  Members whose last
    flight is before the outcome window are the behavioural churners, so the rows before it show
    when churners stopped flying.  Each member is reduced map-side to its latest month first.
    """
    idx = F.col("year") * 12 + F.col("month") - 1
    start = cfg.feature_year * 12
    end = cfg.label_year * 12 + cfg.label_last_month - 1
    flown = valid.where((F.col("flights") > 0) & (idx >= start) & (idx <= end))
    last = flown.groupBy("member_id").agg(F.max(idx).alias("_last"))
    per_month = last.groupBy("_last").agg(F.count(F.lit(1)).alias("members"))
    total = F.sum("members").over(Window.partitionBy())
    return per_month.select(
        (F.floor(F.col("_last") / 12)).cast("int").alias("year"),
        (F.col("_last") % 12 + 1).cast("int").alias("month"),
        "members",
        (F.col("members") / total).alias("share"),
    )


def redemption_after_drop(valid: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Whether members redeem points after their flights fall, for each pair of quarters.

    One row per quarter in which members flew less than half as often as in the quarter before:
    how many they are, and how many of them redeemed points in the quarter after.  Quarters
    whose next quarter lies beyond the activity period have no answer yet and are left out.
    """
    first, last = cfg.feature_year * 4, cfg.label_year * 4 + 3
    number = (F.col("year") * 4 + F.floor((F.col("month") - 1) / 3)).cast("int")
    rows = valid.select("member_id", number.alias("q"), "flights", (F.col("points_redeemed") > 0).alias("redeemed")).where(F.col("q").between(first, last))

    def told(rows: DataFrame) -> DataFrame:
        """Each member's quarters with those around them; a quarter without rows counts as zero."""
        sums = rows.groupBy("member_id").agg(*[
            c for q in range(first, last + 1)
            for c in (_sum0(F.when(F.col("q") == q, F.col("flights")), 0).alias(f"flights_{q}"), F.count_if((F.col("q") == q) & F.col("redeemed")).alias(f"redeemed_{q}"))
        ])
        return sums.select(F.inline(F.array(*[
            F.struct(F.lit(q).alias("q"), F.col(f"flights_{q - 1}").alias("before"), F.col(f"flights_{q}").alias("now"), (F.col(f"redeemed_{q + 1}") > 0).cast("int").alias("next"))
            for q in range(first + 1, last)
        ])))

    # few rows a task, however large the table: a member's sums take more memory than its rows
    frequent, others = skew.frequent_apart(rows, "member_id")
    tasks = max(skew.LEAST_TASKS, math.ceil(rows.count() / skew.ROWS_PER_TASK))
    seen = told(others.repartition(tasks, "member_id")).union(told(frequent))
    dropped = seen.where((F.col("before") > 0) & (F.col("now") * 2 < F.col("before")))
    agg = dropped.groupBy("q").agg(F.count(F.lit(1)).alias("dropped_members"), F.sum("next").alias("redeemed_next_quarter"))
    return agg.select(
        F.floor(F.col("q") / 4).cast("int").alias("year"), (F.col("q") % 4 + 1).cast("int").alias("quarter"),
        "dropped_members", F.col("redeemed_next_quarter").cast("long").alias("redeemed_next_quarter"),
        (F.col("redeemed_next_quarter") / F.col("dropped_members")).alias("share"),
    )
