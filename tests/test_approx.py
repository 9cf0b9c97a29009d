"""Approximate statistics stay within their stated error bounds of the exact answers."""

import bisect

import pytest
from pyspark.sql import functions as F

from churnscope.operators import approx, cleaning, features
from churnscope.operators.segments import fit_value_edges, tier_of
from churnscope.plans.study import Study


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def study(request, spark):
    return Study(spark, request.getfixturevalue(request.param))


def _rank_ok(sorted_vals, value, target, slack):
    """Some rank (1-based) of `value` among sorted_vals lies within slack of target."""
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    return lo <= hi and lo - slack <= target <= hi + slack


def test_province_medians_within_rank_error(study):
    step1 = cleaning.null_negative(study.members.select("member_id", "province", "salary"))
    got = {r["province"]: r for r in approx.group_median_approx(step1, "salary", "province").collect()}
    rows = step1.where(F.col("province").isNotNull()).collect()
    for prov in {r["province"] for r in rows}:
        vals = sorted(r["salary"] for r in rows if r["province"] == prov and r["salary"] is not None)
        r = got[prov]
        assert r["members"] == sum(1 for x in rows if x["province"] == prov) and r["salaries"] == len(vals)
        if vals:
            assert _rank_ok(vals, r["median_salary"], len(vals) / 2, 0.01 * len(vals) + 1)
        else:
            assert r["median_salary"] is None


def test_salary_quartiles_within_rank_error(study):
    vals = sorted(r[0] for r in study.salary.select("salary").collect() if r[0] is not None)
    q = approx.quartiles_approx(study.salary, "salary").collect()[0]
    assert q["count"] == len(vals) and q["min"] == vals[0] and q["max"] == vals[-1]
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert _rank_ok(vals, q[name], p * len(vals), 0.01 * len(vals) + 1)


def test_clv_tiers_agree_away_from_the_edges(study):
    pop = study.base.select("member_id", "clv")
    exact = {r["member_id"]: r["value_tier"] for r in pop.select("member_id", tier_of("clv", fit_value_edges(pop)).alias("value_tier")).collect()}
    est = {r["member_id"]: (r["clv"], r["value_tier"]) for r in approx.value_tiers_approx(pop).collect()}
    vals = sorted(c for c, _ in est.values() if c is not None)
    n = len(vals)
    edge_ranks = [p * n for p in (0.25, 0.5, 0.75)]
    for mid, (clv, tier) in est.items():
        if clv is None:
            assert tier is None
            continue
        rank = bisect.bisect_left(vals, clv) + 1
        near = any(abs(rank - e) <= 0.01 * n + 1 for e in edge_ranks)
        if not near:
            assert tier == exact[mid], (mid, clv)


def test_flying_members_within_relative_error(study):
    exact = {(r["year"], r["month"]): r["flying_members"] for r in features.monthly_activity_trend(study.valid).collect()}
    est = {(r["year"], r["month"]): r["flying_members_est"] for r in approx.monthly_flying_members_approx(study.valid).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] if exact[k] else float(est[k] != 0) for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
