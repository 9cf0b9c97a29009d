"""Small tables that pin the study's rules at their edges."""

import math
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from churnscope.operators import cleaning, features, labels, reports, segments
from churnscope.functions import round_half_even


def test_tenure_truncates_and_goes_negative(spark):
    df = spark.createDataFrame([(1, 2017, 12), (2, 2019, 1), (3, 2018, 13)], "member_id bigint, enrollment_year int, enrollment_month int")
    df = df.withColumn("loyalty_card", F.lit(None).cast("string")).withColumn("education", F.lit(None).cast("string"))
    df = df.withColumn("enrollment_type", F.lit(None).cast("string"))
    got = {r["member_id"]: (r["tenure_months"], r["enroll_date"]) for r in cleaning.member_encodings(df).collect()}
    assert got[1][0] == 11
    assert got[2][0] == -1
    assert got[3] == (None, None)


def test_sums_of_nulls_are_zero_and_means_skip_them(spark):
    rows = [(1, 2017, 1, None, None, None, None, None), (1, 2017, 2, 4, 10.0, None, None, None),
            (2, 2017, 3, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "member_id bigint, year int, month int, flights bigint, distance double, "
                                     "points_accumulated double, points_redeemed double, dollar_redeemed double")
    f = {r["member_id"]: r for r in features.member_activity_features(df).collect()}
    assert (f[1]["total_flights"], f[1]["avg_monthly_flights"], f[1]["max_monthly_flights"]) == (4, 4.0, 4)
    assert (f[2]["total_flights"], f[2]["avg_monthly_flights"], f[2]["max_monthly_flights"]) == (0, None, None)
    assert f[2]["points_accumulated"] == 0.0 and f[2]["redemption_rate"] == 0.0 and f[2]["active_months"] == 0


def test_high_risk_kpi_is_strict(spark):
    seg = spark.createDataFrame([(1, 0.6, 1, "Champions", 10.0), (2, 0.61, 0, "At-Risk VIPs", None)],
                                "member_id bigint, churn_prob double, churn_behavioral int, segment string, clv double")
    k = reports.overview_kpis(seg).collect()[0]
    assert (k["members"], k["behavioral_churners"], k["high_risk_members"], k["avg_clv"], k["at_risk_vips"]) == (2, 1, 1, 10.0, 1)


def test_coinciding_edges_take_the_lowest_tier(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0), (4, 9.0), (5, None)], "member_id bigint, clv double")
    got = {r["member_id"]: r["value_tier"] for r in segments.value_tiers(df).collect()}
    assert got == {1: "Low Value", 2: "Low Value", 3: "Low Value", 4: "High Value", 5: None}


def test_categories_sort_by_code_point_and_drop_the_first(spark):
    df = spark.createDataFrame([(1, "Male", "single"), (2, "Female", "Single"), (3, "Male ", None), (4, None, "Married")],
                               "member_id long, gender string, marital_status string")
    got = {(r["member_id"], r["feature"], r["category"]): r["flag"] for r in cleaning.one_hot_long(df).collect()}
    kept = {("gender", "Male"), ("gender", "Male "), ("marital_status", "Single"), ("marital_status", "single")}
    assert {(f, c) for _, f, c in got} == kept and len(got) == 16
    assert {k for k, flag in got.items() if flag} == {(1, "gender", "Male"), (3, "gender", "Male "), (1, "marital_status", "single"), (2, "marital_status", "Single")}
    wanted = [("gender", "Male", "a"), ("gender", "Female", "b"), ("marital_status", "Other", "c")]
    assert cleaning.fit_categories(df, wanted) == {"gender": ["Male"], "marital_status": []}


def test_a_column_may_have_any_number_of_categories(spark):
    df = spark.range(1500).select(F.col("id").alias("member_id"), F.format_string("c%04d", "id").alias("gender"), F.lit("x").alias("marital_status"))
    assert cleaning.one_hot_long(df.where("member_id % 300 = 0 OR member_id < 3")).count() == 7 * 6
    assert cleaning.fit_categories(df, [("gender", "c0700", "n")]) == {"gender": ["c0700"]}


def test_histogram_values_on_an_edge_follow_the_reported_edges(spark):
    values = [i / 12 for i in range(1, 15)]
    seg = spark.createDataFrame([("Champions", v) for v in values], "segment string, flight_consistency double")
    rows = reports.consistency_histogram(seg).orderBy("bin").collect()
    assert [r["members"] for r in rows] == np.histogram(values, 13)[0].tolist()
    assert [r["members"] for r in rows[:-1]] == [sum(r["lower"] <= v < r["upper"] for v in values) for r in rows[:-1]]


def test_tenure_years_are_calendar_years(spark):
    rows = [(1, date(2017, 12, 1)), (2, date(2018, 1, 1)), (3, date(2012, 12, 1)), (4, None)]
    enc = spark.createDataFrame(rows, "member_id long, enroll_date date")
    lab = spark.createDataFrame([(i, i % 2, 0) for i in range(1, 5)], "member_id long, churn_formal int, churn_behavioral int")
    got = {r["tenure_years"]: (r["members"], r["formal_rate"]) for r in labels.tenure_band_churn(lab, enc).collect()}
    assert got == {1: (1, 1.0), 0: (1, 0.0), 6: (1, 1.0)}


def test_redemption_after_each_quarterly_drop(spark):
    # (member, year, month, flights, points redeemed)
    rows = [(1, 2017, 1, 5, 0.0), (1, 2017, 4, 1, 0.0), (1, 2017, 8, 1, 9.0), (2, 2017, 2, 5, 0.0), (3, 2017, 3, 5, 0.0), (3, 2017, 5, 3, 7.0), (3, 2018, 12, 1, 1.0)]
    valid = spark.createDataFrame(rows, "member_id long, year int, month int, flights long, points_redeemed double")
    got = {(r["year"], r["quarter"]): (r["dropped_members"], r["redeemed_next_quarter"]) for r in features.redemption_after_drop(valid).collect()}
    assert got == {(2017, 2): (2, 1), (2017, 3): (1, 0), (2017, 4): (1, 0)}


def test_half_even_rounding_on_the_scaled_value(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (279 / 600,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [0.12, 0.14, 0.46, -0.12]


def test_density_skips_small_and_constant_segments(spark):
    rows = [("A", p) for p in (0.1, 0.2, 0.2, 0.4, 0.9, 1.0)] + [("B", 0.5)] * 8 + [("C", p) for p in (0.1, 0.5, 0.9, 0.3, 0.2)]
    seg = spark.createDataFrame(rows, "segment string, churn_prob double")
    dens = reports.churn_density(seg).orderBy("point").collect()
    assert {r["segment"] for r in dens} == {"A"}
    assert len(dens) == 1000 and all(r["density"] > 0 for r in dens)
    area = sum((b["x"] - a["x"]) * (a["density"] + b["density"]) / 2 for a, b in zip(dens, dens[1:]))
    assert area <= 1.0
    values = [p for s, p in rows if s == "A"]
    n, mean = len(values), sum(values) / len(values)
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = sd * n ** -0.2
    x = dens[500]["x"]
    brute = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
    assert math.isclose(dens[500]["density"], brute, rel_tol=1e-12)


def _expected_segment(tier, p, consistency, redemption):
    """The segment rules written out in plain Python."""
    engaged = (consistency is not None and consistency > 0.5) or (redemption is not None and redemption > 0.1)
    if p is not None and 0 < p <= 0.3:
        bucket = "Low Risk"
    elif p is not None and 0.3 < p <= 0.6:
        bucket = "Medium Risk"
    elif p is not None and 0.6 < p <= 1:
        bucket = "High Risk"
    else:
        bucket = None
    high_value = tier in ("Mid-High Value", "High Value")
    high_risk = bucket == "High Risk"
    if high_value and high_risk:
        seg = "At-Risk VIPs"
    elif high_value and engaged:
        seg = "Champions"
    elif high_risk:
        seg = "About to Lapse"
    elif engaged:
        seg = "Promising"
    else:
        seg = "Hibernating"
    return int(engaged), bucket, seg


def test_every_decision_table_case(spark):
    import itertools

    tiers = ["Low Value", "Mid-Low Value", "Mid-High Value", "High Value", None]
    probs = [0.0, 0.2, 0.3, 0.45, 0.6, 0.61, 1.0, None]
    consistencies = [0.4, 0.5, 0.6, None]
    redemptions = [0.05, 0.1, 0.2, None]
    combos = list(itertools.product(tiers, probs, consistencies, redemptions))
    rows = [(i, *c) for i, c in enumerate(combos)]
    df = spark.createDataFrame(rows, "member_id bigint, value_tier string, churn_prob double, "
                                     "flight_consistency double, redemption_rate double")
    got = {r["member_id"]: (r["engaged"], r["risk_bucket"], r["segment"]) for r in segments.segment_members(df).collect()}
    for i, c in enumerate(combos):
        assert got[i] == _expected_segment(*c), c


def test_every_quadrant_has_its_own_action(spark):
    from churnscope.operators import segments

    rows = [(1, "High Value", "High Risk"), (2, "Mid-High Value", None), (3, "Low Value", "High Risk"), (4, None, "Low Risk")]
    quadrants = segments.quadrant_segments(spark.createDataFrame(rows, "member_id long, value_tier string, risk_bucket string"))
    got = {r.member_id: (r.quadrant, r.action) for r in segments.quadrant_actions(quadrants).collect()}
    names = ["High Value - At Risk", "High Value - Loyal", "Low Value - At Risk", "Low Value - Stable"]
    assert got == {k: (name, segments.QUADRANT_ACTIONS[name]) for k, name in enumerate(names, 1)}
    assert len({action for _, action in got.values()}) == 4


def test_sampled_members_are_repeatable_and_vary_with_the_seed(spark):
    from churnscope.operators import reports

    rows = [(k, "Champions" if k % 3 else "Promising") for k in range(300)]
    seg = spark.createDataFrame(rows, "member_id long, segment string")
    draws = [{r.segment: r.member_id for r in reports.sample_member(seg.repartition(n), seed).collect()} for n, seed in ((1, 42), (5, 42), (3, 7), (3, 8))]
    assert draws[0] == draws[1] and len({d["Champions"] for d in draws[1:]}) > 1
    assert all(dict(rows)[member] == segment for d in draws for segment, member in d.items())
    assert reports.sample_member(seg.limit(0), 1).count() == 0
