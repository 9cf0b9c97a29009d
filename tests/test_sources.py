"""Readers bind columns by name, from Parquet or from CSV exports with their own headers."""

import os

from churnscope.plans.study import Study
from churnscope.sources import tables


def _write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")


def test_csv_exports_with_their_headers(spark, tmp_path):
    # made-up export rows with the export's header names, a trailing space and an accent
    folder = str(tmp_path)
    _write_csv(os.path.join(folder, "loyalty_members.csv"),
               ["Loyalty Number", "Province", "City", "Gender", "Education", "Salary", "Marital Status", "Loyalty Card",
                "CLV", "Enrollment Type", "Enrollment Year", "Enrollment Month", "Cancellation Year", "Cancellation Month"],
               [(1, "Québrun", "A", "Female", "Bachelor", 50000, "Single", "Nova ", 3000.5, "Standard", 2015, 3, None, None),
                (2, "Norvale", "B", "Male", "College", None, "Married", "Star", 1200, "2018 Promotion", 2018, 2, 2018, 5)])
    _write_csv(os.path.join(folder, "flight_activity.csv"),
               ["Loyalty Number", "Year", "Month", "Total Flights", "Distance", "Points Accumulated", "Points Redeemed",
                "Dollar Cost Points Redeemed", "Extra"],
               [(1, 2017, m, 2, 900, 900, 0, 0, "x") for m in range(1, 13)] + [(2, 2017, 5, 1, 300, 300, 100, 20, "y")])
    study = Study(spark, folder, fmt="csv")
    members = {r["member_id"]: r for r in study.members.collect()}
    assert members[1]["province"] == "Québrun" and members[1]["loyalty_card"] == "Nova " and members[1]["clv"] == 3000.5
    assert members[2]["salary"] is None and members[2]["cancellation_year"] == 2018
    f = {r["member_id"]: r for r in study.features.collect()}
    assert f[1]["total_flights"] == 24 and f[2]["dollar_redeemed"] == 20.0
    assert study.heuristic_segments.count() == 2


def test_bind_tolerates_order_extras_and_missing(spark):
    df = spark.createDataFrame([(3, "x", 2017)], "Month int, junk string, YEAR int")
    out = tables.bind(df, tables.schemas.ACTIVITY)
    row = out.collect()[0]
    assert out.columns[:3] == ["member_id", "year", "month"]
    assert (row["member_id"], row["year"], row["month"], row["flights"]) == (None, 2017, 3, None)


def test_malformed_cells_become_null_and_their_rows_are_set_aside(spark, tmp_path):
    # made-up export rows with a word where a number belongs
    _write_csv(os.path.join(tmp_path, "flight_activity.csv"), ["member_id", "year", "month", "flights", "distance"],
               [(1, 2017, 1, 2, 900), (2, "soon", 1, 2, 900), (3, 2017, 2, "many", "NaN")])
    study = Study(spark, str(tmp_path), fmt="csv")
    assert sorted((r["member_id"], r["flights"], r["distance"]) for r in study.valid.collect()) == [(1, 2, 900.0), (3, None, None)]
