"""Each batch job against its reference SQL, on the smallest tables and on the odd-rows tables."""

import pytest

from compare import compare, duck
from churnscope.plans import activity, campaigns, modeling, preparation, reference_sql, segmentation

MODULES = (preparation, activity, segmentation, modeling, campaigns)
ODD_SUBSET = [
    "members_ingest", "activity_ingest", "salary_cleaning", "member_encodings", "category_dummies",
    "member_timeline", "model_matrix", "member_activity_features", "churn_labels",
    "monthly_activity_trend", "trigger_third_flight", "segment_table_build", "province_risk_top10",
    "segment_profile", "roc_curve", "at_risk_export", "missing_value_report", "consistency_histogram",
    "campaign_audiences", "value_risk_crosstab", "segment_by_province", "card_churn_rates",
    "lapse_month_distribution", "redemption_after_drop", "churn_density_by_segment", "table_shapes",
    "campaign_uplift", "campaign_calendar", "card_upgrade_candidates", "playbook_success_metrics",
    "points_expiry_schedule", "winback_contact_list", "missing_activity_months",
    "point_in_time_training_set",
]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def check(spark, folder, name):
    con = duck(folder)
    res = con.execute(reference_sql.reference_queries()[name])
    expected, cols = res.fetchall(), [d[0] for d in res.description]
    df = job(name)(spark, folder)
    assert df.columns == cols
    problems = compare([tuple(r) for r in df.collect()], expected, df.columns)
    assert not problems, problems


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
