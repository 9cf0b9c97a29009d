"""Report tables over the segment table: KPIs, segment and province summaries, filters and lists.

Group-level results are tiny (five segments, a few provinces or cards), so ordering them for a
position column is cheap; member-level lists use a top-k or a full distributed sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import AT_RISK_COLUMNS, SEGMENT_ORDER, StudyConfig
from churnscope.functions import format_dollars, format_int, format_percent, round_half_even
from churnscope.operators.ordering import rank_within
from churnscope.operators.segments import QUADRANTS, quadrant


def _position(*order: Column) -> Column:
    """Position 1.. over an already aggregated, small result."""
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def overview_kpis(seg: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    return seg.agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("churn_behavioral") == 1).alias("behavioral_churners"),
        F.count_if(F.col("churn_prob") > cfg.high_risk_threshold).alias("high_risk_members"),
        F.avg("clv").alias("avg_clv"),
        F.count_if(F.col("segment") == "At-Risk VIPs").alias("at_risk_vips"),
    )


def segment_counts(seg: DataFrame) -> DataFrame:
    agg = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("members"))
    return agg.select(_position(F.desc("members"), F.asc("segment")).alias("position"), "segment", "members")


def segment_avg_clv(seg: DataFrame) -> DataFrame:
    agg = seg.groupBy("segment").agg(F.avg("clv").alias("avg_clv"))
    return agg.select(_position(F.asc_nulls_last("avg_clv"), F.asc("segment")).alias("position"), "segment", "avg_clv")


def segment_means_ordered(seg: DataFrame) -> DataFrame:
    """The five segments in display order, empty ones with NULL means."""
    spark = seg.sparkSession
    order = spark.createDataFrame([(i + 1, s) for i, s in enumerate(SEGMENT_ORDER)], "position int, segment string")
    agg = seg.groupBy("segment").agg(F.avg("clv").alias("avg_clv"), F.avg("churn_prob").alias("avg_churn_prob"))
    return F.broadcast(order).join(agg, "segment", "left").select("position", "segment", "avg_clv", "avg_churn_prob")


def segment_profile(seg: DataFrame) -> DataFrame:
    agg = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("clv").alias("avg_clv"),
        F.avg("total_flights").alias("avg_flights"),
        F.avg("redemption_rate").alias("avg_redemption_rate"),
        F.avg("churn_prob").alias("avg_churn_prob"),
        F.avg(F.coalesce(F.col("card_tier") >= 2, F.lit(False)).cast("double")).alias("upper_card_share"),
    )
    doubles = ["avg_clv", "avg_flights", "avg_redemption_rate", "avg_churn_prob", "upper_card_share"]
    return agg.select("segment", "members", *[round_half_even(c).alias(c) for c in doubles])


# Boxes of scores per bandwidth, and powers kept of each box, in the fast density sums.
DENSITY_BOXES = 8
DENSITY_TERMS = 20


def churn_density(seg: DataFrame, points: int = 1000, min_members: int = 5) -> DataFrame:
    """Gaussian kernel density of churn_prob per segment on an evenly spaced grid.

    A fast Gauss transform: scores fall into boxes an eighth of a bandwidth h wide.  With u and v as
    the distances of a grid point and a score from the box's far edge, in bandwidths,
    exp(-(u-v)²/2) = exp(-u²/2) × Σ uᵏ/k! × vᵏ exp(-v²/2), so a box needs only its sums over k.  One
    pass over the members yields them, and the grid then meets boxes, not scores.  What 20 terms leave
    out is below 1e-15 of a kernel's height, and below 1e-9 of the density itself up to 25 bandwidths
    from the nearest score.  All terms are positive, and so is every density.
    """
    p = F.col("churn_prob")
    scored = seg.where(p.isNotNull()).select("segment", "churn_prob")
    stats = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(p).alias("s"), F.min(p).alias("lo"), F.max(p).alias("hi")
    ).where((F.col("n") > min_members) & (F.col("s") > 0))
    stats = stats.select(
        "segment", "n", "lo", (F.col("hi") - F.col("lo")).alias("r"),
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
    )
    grid = stats.select(
        "segment", "n", "h", "lo", "r", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn("x", (F.col("lo") - F.col("r") / 2) + F.col("point") * (F.col("r") * 2) / F.lit(points - 1))

    # one row of statistics per segment, and a grid of a fixed number of points: both are broadcast
    from_low = (p - F.col("lo")) / F.col("h")
    placed = scored.join(F.broadcast(stats), "segment").select(
        "segment", F.floor(from_low * DENSITY_BOXES).alias("box"), from_low.alias("at")
    ).withColumn("left", F.col("at") - F.col("box") / DENSITY_BOXES)
    sums = []
    for side, v in (("left", F.col("left")), ("right", 1 / DENSITY_BOXES - F.col("left"))):
        weight = F.exp(-(v * v) / 2)
        sums += [F.sum(F.pow(v, F.lit(float(k))) * weight).alias(f"{side}{k}") for k in range(DENSITY_TERMS)]
    boxes = placed.groupBy("segment", "box").agg(*sums)

    def kernel(side: str) -> Column:
        total = F.col(f"{side}{DENSITY_TERMS - 1}")
        for k in range(DENSITY_TERMS - 1, 0, -1):
            total = F.col(f"{side}{k - 1}") + total * F.col("u") / k
        return F.exp(-(F.col("u") * F.col("u")) / 2) * total

    ahead = (F.col("x") - F.col("lo")) / F.col("h") - F.col("box") / DENSITY_BOXES  # of the box's lower edge
    near = boxes.join(F.broadcast(grid), "segment").withColumn("ahead", ahead).withColumn(
        "u", F.when(F.col("ahead") >= 0, F.col("ahead")).otherwise(1 / DENSITY_BOXES - F.col("ahead"))
    )
    value = F.when(F.col("ahead") >= 0, kernel("left")).otherwise(kernel("right"))
    dens = near.groupBy("segment", "point", "x", "n", "h").agg(F.sum(value).alias("_k"))
    return dens.select(
        "segment", F.col("point").cast("int").alias("point"), "x",
        (F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def province_risk(seg: DataFrame, k: int = 10, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Top-k provinces by share of members above the high-risk threshold, then rounded."""
    agg = seg.where(F.col("province").isNotNull()).groupBy("province").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("clv").alias("avg_clv"),
        F.avg("churn_prob").alias("avg_churn_prob"),
        F.avg(F.coalesce(F.col("churn_prob") > cfg.high_risk_threshold, F.lit(False)).cast("double")).alias("high_risk_share"),
    )
    top = agg.orderBy(F.desc("high_risk_share"), F.asc("province")).limit(k)
    return top.select(
        _position(F.desc("high_risk_share"), F.asc("province")).alias("position"), "province", "members",
        round_half_even("avg_clv").alias("avg_clv"),
        round_half_even("avg_churn_prob").alias("avg_churn_prob"),
        round_half_even("high_risk_share").alias("high_risk_share"),
    )


def province_risk_formatted(report: DataFrame) -> DataFrame:
    shown = format_report(report, {"members": "int", "avg_clv": "dollars", "high_risk_share": "percent"})
    return shown.select(
        "position", "province", F.col("members").alias("members_text"), F.col("avg_clv").alias("avg_clv_text"),
        "avg_churn_prob",
        F.col("high_risk_share").alias("high_risk_share_text"),
    )


def format_report(df: DataFrame, formats: dict) -> DataFrame:
    """Replace columns by display text: 'percent' (share × 100, one decimal, '%'), 'int'
    (truncated, thousands separators), 'dollars' (whole dollars, separators); 'N/A' for NULL."""
    makers = {"percent": format_percent, "int": format_int, "dollars": lambda c: format_dollars(F.rint(c))}
    return df.select(*[
        makers[formats[c]](F.col(c)).alias(c) if c in formats else F.col(c) for c in df.columns
    ])


def card_options(seg: DataFrame) -> DataFrame:
    return seg.where(F.col("loyalty_card").isNotNull()).select("loyalty_card").distinct()


def at_risk_filter(seg: DataFrame, segments=("At-Risk VIPs", "About to Lapse"), min_prob: float = 0.6,
                   cards=None) -> DataFrame:
    """Rows whose segment is listed, churn_prob >= min_prob and card is listed (NULL never is).

    `cards=None` means every non-NULL card, which needs no list at all; an empty list matches
    nothing.
    """
    cond = F.col("segment").isin(*segments) if segments else F.lit(False)
    cond = cond & (F.col("churn_prob") >= min_prob)
    if cards is None:
        cond = cond & F.col("loyalty_card").isNotNull()
    else:
        cond = cond & (F.col("loyalty_card").isin(*cards) if cards else F.lit(False))
    return seg.where(F.coalesce(cond, F.lit(False)))


def at_risk_columns(filtered: DataFrame) -> DataFrame:
    return filtered.select(*AT_RISK_COLUMNS)


def at_risk_summary(filtered: DataFrame) -> DataFrame:
    return filtered.agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("clv"), F.lit(0.0)).alias("clv_at_risk"),
        F.avg("churn_prob").alias("avg_churn_prob"),
    )


def at_risk_list(filtered: DataFrame) -> DataFrame:
    """The at-risk list ranked for display, by churn_prob descending and then member_id.

    Positions come from a range-partitioned rank, not a single-partition window, so the list may
    be as long as the member table.
    """
    rows = at_risk_columns(filtered)
    ranked = rank_within(rows, [], [F.desc("churn_prob"), F.asc("member_id")], rank_col="_rank")
    return ranked.select(
        (F.col("_rank") + 1).cast("long").alias("position"), "member_id", "segment",
        round_half_even("churn_prob", 3).alias("churn_prob"),
        "clv", "total_flights", "active_months", "redemption_rate", "loyalty_card", "province",
    )


def segment_slice(seg: DataFrame, name: str) -> DataFrame:
    return seg.where(F.col("segment") == F.lit(name))


def segment_kpis(seg: DataFrame, name: str = "Champions") -> DataFrame:
    agg = segment_slice(seg, name).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("clv").alias("avg_clv"),
        F.avg("churn_prob").alias("avg_churn_prob"),
        F.avg("total_flights").alias("avg_flights"),
    )
    return agg.select(F.lit(name).alias("segment"), "members", "avg_clv", "avg_churn_prob", "avg_flights")


def consistency_histogram(seg: DataFrame, name: str = "Champions", bins: int = 13) -> DataFrame:
    """Equal-width bins over the segment's own range; the last bin is closed on both ends.

    The range is a one-row aggregate used through scalar subqueries; a constant column spans
    its value ± 0.5.
    """
    c = F.col("flight_consistency")
    rows = segment_slice(seg, name).where(c.isNotNull())
    rng = rows.agg(F.min(c).alias("min_c"), F.max(c).alias("max_c")).where(F.col("min_c").isNotNull())
    same = F.col("min_c") == F.col("max_c")
    rng = rng.select(
        F.when(same, F.col("min_c") - 0.5).otherwise(F.col("min_c")).alias("lo"),
        F.when(same, F.col("max_c") + 0.5).otherwise(F.col("max_c")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    spine = rng.select("lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")).select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
    )
    lo, w = rng.select("lo").scalar(), rng.select("w").scalar()
    near = F.floor((c - lo) / w)
    # the quotient may round across an edge, so the bin's own edges decide
    near = F.when(c < lo + near * w, near - 1).when(c >= lo + (near + 1) * w, near + 1).otherwise(near)
    idx = F.greatest(F.lit(0), F.least(near, F.lit(bins - 1))).cast("int")
    counts = rows.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("members"))
    return spine.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members")
    )


def card_breakdown(seg: DataFrame, name: str = "Champions") -> DataFrame:
    agg = segment_slice(seg, name).where(F.col("loyalty_card").isNotNull()).groupBy("loyalty_card").agg(
        F.count(F.lit(1)).alias("members")
    )
    return agg.select(_position(F.desc("members"), F.asc("loyalty_card")).alias("position"), "loyalty_card", "members")


def card_churn_rates(seg: DataFrame) -> DataFrame:
    return seg.where(F.col("loyalty_card").isNotNull()).groupBy("loyalty_card").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("churn_behavioral").cast("double")).alias("behavioral_rate"),
        F.avg("churn_prob").alias("avg_churn_prob"),
        F.avg("clv").alias("avg_clv"),
    )


def segment_by_province(seg: DataFrame) -> DataFrame:
    """Members per province and segment with the segment's share of the province.

    The province totals come from the same small aggregate, so the share needs no second pass
    over the members.
    """
    agg = seg.where(F.col("province").isNotNull()).groupBy("province", "segment").agg(
        F.count(F.lit(1)).alias("members"), F.avg("churn_prob").alias("avg_churn_prob")
    )
    total = F.sum("members").over(Window.partitionBy("province"))
    return agg.select("province", "segment", "members", (F.col("members") / total).alias("share"), "avg_churn_prob")


def value_risk_crosstab(seg: DataFrame) -> DataFrame:
    return seg.groupBy("value_tier", "risk_bucket").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("clv"), F.lit(0.0)).alias("total_clv"),
        F.avg("churn_prob").alias("avg_churn_prob"),
    )


def segment_members(seg: DataFrame, name: str = "At-Risk VIPs") -> DataFrame:
    return segment_slice(seg, name).select(
        "member_id", "segment", "churn_prob", "clv", "value_tier", "risk_bucket", "total_flights",
        "flight_consistency", "loyalty_card",
    )


def sample_member(seg: DataFrame, seed: int = 42) -> DataFrame:
    """One member per segment: the one with the smallest seeded hash of its id.

    The pick depends only on the seed and the ids, never on row order or partitioning, and
    min_by is a partial aggregate, so no segment is gathered into one task.
    """
    key = F.struct(F.xxhash64(F.lit(seed), F.col("member_id")).alias("h"), F.col("member_id").alias("id"))
    return seg.groupBy("segment").agg(F.min(key).alias("k")).select("segment", F.col("k.id").alias("member_id"))


def priority_members(seg: DataFrame, k: int = 10) -> DataFrame:
    """Top-k high-value, at-risk members by churn_prob, then CLV (NULL last), then id.

    The quadrant is computed on the rows themselves (no join) and the top-k is a bounded
    take-ordered, not a full sort.
    """
    cand = seg.where(quadrant() == QUADRANTS[(True, True)])
    order = [F.desc("churn_prob"), F.desc_nulls_last("clv"), F.asc("member_id")]
    top = cand.orderBy(*order).limit(k)
    return top.select(
        _position(*order).alias("position"), "member_id", "churn_prob", "clv", "value_tier", "loyalty_card", "province"
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Columns holding NULLs (NaN counts as NULL) with their NULL counts, in one pass."""
    checks = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        missing = c.isNull() | F.isnan(c) if dtype in ("double", "float") else c.isNull()
        checks.append(F.count_if(missing).alias(name))
    wide = df.agg(*checks)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("null_count")) for n in df.columns
    ])).alias("e")).select("e.column_name", "e.null_count")
    return stacked.where(F.col("null_count") > 0)


def points_balance_by_card(seg: DataFrame) -> DataFrame:
    """Points earned minus points redeemed in the observation year per loyalty card (as stored):
    the programme's new outstanding points per tier."""
    balance = F.col("points_accumulated") - F.col("points_redeemed")
    return seg.where(F.col("loyalty_card").isNotNull()).groupBy("loyalty_card").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("points_accumulated").alias("points_earned"),
        F.sum("points_redeemed").alias("points_redeemed"),
        F.sum(balance).alias("points_balance"),
        F.avg(balance).alias("avg_balance"),
    )
