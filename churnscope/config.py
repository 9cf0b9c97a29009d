"""Study parameters: time windows, as-of date, thresholds and code maps."""

from __future__ import annotations

from dataclasses import dataclass, field


# Loyalty card names in ascending tier order; the code is the position counting from 1.
CARD_TIERS = ("Star", "Nova", "Aurora")

# Education levels in ascending order; the code is the position counting from 1.
EDUCATION_LEVELS = ("High School or Below", "College", "Bachelor", "Master", "Doctor")

# The five customer segments in their display order.
SEGMENT_ORDER = ("Champions", "Promising", "At-Risk VIPs", "About to Lapse", "Hibernating")

# Value tiers by ascending CLV quartile.
VALUE_TIERS = ("Low Value", "Mid-Low Value", "Mid-High Value", "High Value")

# Risk buckets: (label, lower bound exclusive, upper bound inclusive).
RISK_BUCKETS = (("Low Risk", 0.0, 0.3), ("Medium Risk", 0.3, 0.6), ("High Risk", 0.6, 1.0))

# The 22 model inputs, in model order.
MODEL_FEATURES = (
    "total_flights", "avg_monthly_flights", "max_monthly_flights", "active_months",
    "total_distance", "avg_distance", "points_accumulated", "points_redeemed",
    "redemption_rate", "flight_consistency", "summer_flights", "winter_flights", "q4_flights",
    "salary", "card_tier", "clv", "is_promo", "tenure_months", "edu_level",
    "gender_male", "marital_status_married", "marital_status_single",
)

# One-hot columns the model expects: (source column, category, output column).
MODEL_DUMMIES = (
    ("gender", "Male", "gender_male"),
    ("marital_status", "Married", "marital_status_married"),
    ("marital_status", "Single", "marital_status_single"),
)

# Columns of the written segment table, in order.
SEGMENT_TABLE_COLUMNS = (
    "member_id", "total_flights", "active_months", "q4_flights", "summer_flights",
    "winter_flights", "card_tier", "is_promo", "tenure_months", "churn_behavioral", "clv",
    "flight_consistency", "redemption_rate", "points_accumulated", "points_redeemed", "salary",
    "churn_prob", "segment", "value_tier", "risk_bucket", "province", "city", "gender",
    "education", "marital_status", "loyalty_card", "enrollment_type",
)

# Columns of the at-risk list export, in order.
AT_RISK_COLUMNS = (
    "member_id", "segment", "churn_prob", "clv", "total_flights", "active_months",
    "redemption_rate", "loyalty_card", "province",
)


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one churn study; defaults are the programme's standard study."""

    feature_year: int = 2017
    label_year: int = 2018
    label_last_month: int = 6
    as_of: str = "2018-12-01"
    days_per_month: float = 30.44
    periods_per_year: int = 12
    promo_type: str = "2018 Promotion"
    summer_months: tuple = (6, 7, 8)
    winter_months: tuple = (12, 1, 2)
    q3_months: tuple = (7, 8, 9)
    q4_months: tuple = (10, 11, 12)
    high_risk_threshold: float = 0.6
    prediction_threshold: float = 0.4
    engaged_consistency: float = 0.5
    engaged_redemption: float = 0.1
    test_share: float = 0.2
    seed: int = 42
    folds: int = 5
    num_trees: int = 300
    max_depth: int = 5
    min_instances_per_node: int = 20
    features_per_split: str = "4"
    at_risk_segments: tuple = ("At-Risk VIPs", "About to Lapse")
    features: tuple = field(default=MODEL_FEATURES)
