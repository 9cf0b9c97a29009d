"""The hand-sized edge fixture: salary repair, tenure, labels, score, tiers, buckets, segments."""

import math

import pytest

from fixture_tables import EXPECTED, write_tables
from churnscope.operators.segments import fit_value_edges
from churnscope.plans.study import Study


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("edge")))
    return Study(spark, folder)


def test_segment_table_matches_the_fixture(study):
    rows = {r["member_id"]: r for r in study.heuristic_segments.collect()}
    assert set(rows) == set(EXPECTED)
    for mid, (salary, tenure, label, prob, tier, bucket, segment) in EXPECTED.items():
        r = rows[mid]
        assert r["salary"] == salary, mid
        assert r["tenure_months"] == tenure, mid
        assert r["churn_behavioral"] == label, mid
        assert math.isclose(r["churn_prob"], prob, abs_tol=1e-12), mid
        assert (r["value_tier"], r["risk_bucket"], r["segment"]) == (tier, bucket, segment), mid


def test_clv_edges(study):
    assert fit_value_edges(study.base) == (2500.0, 4000.0, 5500.0)


def test_member_without_feature_year_is_labelled_but_not_segmented(study):
    labels = {r["member_id"]: r for r in study.labels.collect()}
    assert labels[8]["churn_behavioral"] == 1
    assert labels[6]["churn_behavioral"] == 1
    assert 99 not in labels


def test_repeated_month_counts_twice(study):
    f = {r["member_id"]: r for r in study.features.collect()}
    assert f[1]["active_months"] == 13
    assert f[1]["flight_consistency"] > 1
