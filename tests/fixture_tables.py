"""A hand-sized member and activity table that pins the study's edge cases (made up for tests)."""

from __future__ import annotations

import datetime
import os

MEMBER_SCHEMA = (
    "member_id bigint, province string, city string, gender string, education string, salary double, "
    "marital_status string, loyalty_card string, clv double, enrollment_type string, enrollment_year int, "
    "enrollment_month int, cancellation_year int, cancellation_month int"
)
ACTIVITY_SCHEMA = (
    "member_id bigint, year int, month int, flights bigint, distance double, points_accumulated double, "
    "points_redeemed double, dollar_redeemed double, loaded_at timestamp"
)

# member_id, province, salary, clv, enrolment year and month, cancellation year
MEMBERS = [
    (1, "North", 40000.0, 1000.0, 2017, 12, None),
    (2, "North", 60000.0, 2000.0, 2018, 12, None),
    (3, "North", -5.0, 3000.0, 2016, 1, 2018),
    (4, "South", None, 4000.0, 2015, 6, None),
    (5, "East", 20000.0, 5000.0, 2012, 4, None),
    (6, "East", None, 6000.0, 2014, 2, 2018),
    (7, None, 80000.0, 7000.0, 2013, 7, None),
    (8, "East", 90000.0, 8000.0, 2018, 3, None),
]

# member_id: (months flown in 2017 from January, points redeemed per such month, June 2018 flights or None)
ACTIVITY = {
    1: (12, 0.0, 1), 2: (4, 0.0, 1), 3: (0, 0.0, 0), 4: (6, 10.0, 1),
    5: (5, 11.0, 1), 6: (2, 0.0, None), 7: (9, 0.0, 1), 99: (1, 0.0, None),
}

EXPECTED = {
    # member_id: salary, tenure, churn_behavioral, churn_prob, value_tier, risk_bucket, segment
    1: (40000.0, 11, 0, 0.0, "Low Value", None, "Promising"),
    2: (60000.0, 0, 0, 8 / 12, "Low Value", "High Risk", "About to Lapse"),
    3: (50000.0, 34, 1, 1.0, "Mid-Low Value", "High Risk", "About to Lapse"),
    4: (55000.0, 42, 0, 0.5, "Mid-Low Value", "Medium Risk", "Hibernating"),
    5: (20000.0, 79, 0, 7 / 12, "Mid-High Value", "Medium Risk", "Champions"),
    6: (55000.0, 57, 1, 10 / 12, "High Value", "High Risk", "At-Risk VIPs"),
    7: (80000.0, 65, 0, 3 / 12, "High Value", "Low Risk", "Champions"),
    99: (None, None, None, 11 / 12, None, "High Risk", "About to Lapse"),
}


def member_rows():
    rows = []
    for mid, prov, sal, clv, ey, em, cy in MEMBERS:
        rows.append((mid, prov, f"{prov}-City" if prov else None, "Male" if mid % 2 else "Female",
                     "Bachelor", sal, "Married", "Star", clv, "Standard", ey, em, cy, None))
    return rows


def activity_rows():
    t = datetime.datetime(2019, 1, 5)
    rows = []
    for mid, (n, r, june) in ACTIVITY.items():
        for m in range(1, 13):
            flew = m <= n
            rows.append((mid, 2017, m, 1 if flew else 0, 100.0 if flew else 0.0, 100.0 if flew else 0.0,
                         r if flew else 0.0, r / 5 if flew else 0.0, t))
        if june is not None:
            rows.append((mid, 2018, 6, june, 0.0, 0.0, 0.0, 0.0, t))
    rows.append((1, 2017, 12, 1, 100.0, 100.0, 0.0, 0.0, t))
    rows.append((8, 2018, 7, 1, 100.0, 100.0, 0.0, 0.0, t))
    return rows


def write_tables(spark, folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(member_rows(), MEMBER_SCHEMA).write.parquet(f"{folder}/loyalty_members.parquet")
    spark.createDataFrame(activity_rows(), ACTIVITY_SCHEMA).write.parquet(f"{folder}/flight_activity.parquet")
    return folder
