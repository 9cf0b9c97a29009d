"""Scoring without a model, value tiers, risk buckets and the customer segments.

Segments combine three tests: high value (CLV in the upper two quartile tiers), high risk
(churn probability above 0.6) and engaged (flies more than half the months or redeems more than
a tenth of the points earned).  A NULL tier or bucket fails its test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import RISK_BUCKETS, VALUE_TIERS, StudyConfig
from churnscope.operators.selection import exact_quantiles


def heuristic_churn_score(features: DataFrame) -> DataFrame:
    """churn_prob = 1 − clip(flight_consistency, 0, 1), with no model."""
    return features.select("member_id", heuristic_prob().alias("churn_prob"))


def heuristic_prob() -> Column:
    c = F.col("flight_consistency")
    return F.when(c.isNotNull(), F.lit(1.0) - F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def fit_value_edges(population: DataFrame, col: str = "clv") -> tuple | None:
    """The interpolated 25th, 50th and 75th percentiles of `col` (fitted scalars)."""
    edges = exact_quantiles(population, {col: [0.25, 0.5, 0.75]})[col]
    return None if edges[0] is None else tuple(edges)


def tier_of(col: str, edges: tuple | None) -> Column:
    """Right-closed quartile tiers: the lowest tier whose upper edge is not below the value."""
    c = F.col(col)
    if edges is None:
        return F.lit(None).cast("string")
    q1, q2, q3 = (float(e) for e in edges)
    return (F.when(c.isNull() | F.isnan(c), F.lit(None))
            .when(c <= q1, VALUE_TIERS[0])
            .when(c <= q2, VALUE_TIERS[1])
            .when(c <= q3, VALUE_TIERS[2])
            .otherwise(VALUE_TIERS[3]))


def value_tiers(population: DataFrame, col: str = "clv", out: str = "value_tier") -> DataFrame:
    """Add the value tier of every row from exact quartile edges over the population."""
    return population.withColumn(out, tier_of(col, fit_value_edges(population, col)))


def risk_bucket(p: Column) -> Column:
    """Left-open, right-closed buckets; a probability of exactly 0 has no bucket."""
    expr = None
    for label, lo, hi in RISK_BUCKETS:
        cond = (p > lo) & (p <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def engaged(cfg: StudyConfig = StudyConfig()) -> Column:
    test = (F.col("flight_consistency") > cfg.engaged_consistency) | (
        F.col("redemption_rate") > cfg.engaged_redemption
    )
    return F.coalesce(test, F.lit(False)).cast("int")


def is_high_value(tier: str = "value_tier") -> Column:
    return F.coalesce(F.col(tier).isin(VALUE_TIERS[2], VALUE_TIERS[3]), F.lit(False))


def is_high_risk(bucket: str = "risk_bucket") -> Column:
    return F.coalesce(F.col(bucket) == F.lit(RISK_BUCKETS[-1][0]), F.lit(False))


def assign_segment(engaged_col: str = "engaged") -> Column:
    """The five-way decision table; every row gets exactly one segment."""
    hv, hr, en = is_high_value(), is_high_risk(), F.col(engaged_col) == 1
    return (F.when(hv & hr, "At-Risk VIPs")
            .when(hv & en, "Champions")
            .when(hr, "About to Lapse")
            .when(en, "Promising")
            .otherwise("Hibernating"))


def segment_members(scored: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Add engaged, risk_bucket and segment to rows holding value_tier, churn_prob,
    flight_consistency and redemption_rate."""
    out = scored.withColumn("engaged", engaged(cfg)).withColumn(
        "risk_bucket", risk_bucket(F.col("churn_prob"))
    )
    return out.withColumn("segment", assign_segment())


# The four-group scheme: (high value, at risk) -> name.
QUADRANTS = {
    (True, True): "High Value - At Risk",
    (True, False): "High Value - Loyal",
    (False, True): "Low Value - At Risk",
    (False, False): "Low Value - Stable",
}

# The recommended action of each four-group quadrant.
QUADRANT_ACTIONS = {
    "High Value - At Risk": "Retention campaign with a personal VIP offer",
    "Low Value - At Risk": "Discount voucher and re-engagement message",
    "High Value - Loyal": "Upsell to premium perks and a higher card",
    "Low Value - Stable": "Keep engagement with regular programme news",
}


def quadrant() -> Column:
    hv, hr = is_high_value(), is_high_risk()
    return (F.when(hv & hr, QUADRANTS[(True, True)])
            .when(hv, QUADRANTS[(True, False)])
            .when(hr, QUADRANTS[(False, True)])
            .otherwise(QUADRANTS[(False, False)]))


def quadrant_segments(seg: DataFrame) -> DataFrame:
    return seg.select("member_id", "value_tier", "risk_bucket", quadrant().alias("quadrant"))


def quadrant_actions(quadrants: DataFrame) -> DataFrame:
    pairs = []
    for k, v in QUADRANT_ACTIONS.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return quadrants.select("member_id", "quadrant", F.try_element_at(lookup, F.col("quadrant")).alias("action"))


def attach_playbook(seg: DataFrame, playbook: DataFrame) -> DataFrame:
    """Add the playbook fields of each row's segment (exact match; NULL when none).

    The playbook has one row per segment; its size is checked before it is broadcast.
    """
    book = playbook.select("segment", "audience", "timing", "action", "rationale", "metric")
    return seg.join(book, "segment", "left")


def campaign_audiences(seg: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """One row per member and campaign whose rule holds; the rules differ from the segment rules."""
    p = F.col("churn_prob")
    hv = is_high_value()
    t = cfg.high_risk_threshold
    rules = [
        ("At-Risk VIPs", hv & (p > t)),
        ("About to Lapse", ~hv & (p > t) & (F.col("q4_flights") == 0)),
        ("Promising", (F.col("value_tier") == VALUE_TIERS[1]) & (p < 0.3) & (F.col("flight_consistency") > 0.25)),
        ("Champions", (F.col("value_tier") == VALUE_TIERS[3]) & (p < 0.3) & (F.col("redemption_rate") > 0.1)),
        ("Hibernating", (F.col("total_flights") == 0) & (F.col("churn_behavioral") == 1)),
    ]
    hits = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return seg.select("member_id", "segment", F.explode(hits).alias("campaign")).select(
        "member_id", "campaign", "segment"
    )
