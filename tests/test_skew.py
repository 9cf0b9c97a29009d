"""Heavy keys spread by their measured size, with adaptive execution off."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from churnscope.operators import skew
from churnscope.plans.preparation import timeline


@pytest.fixture
def fixed_plans(spark):
    """A session that neither repairs skew at run time nor broadcasts by size."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_only_large_keys_are_heavy(spark):
    sizes = spark.createDataFrame([(1, 50), (2, 101), (3, 1000), (None, 5)], "k long, rows long")
    assert {tuple(r) for r in skew.heavy_keys(sizes, "k", rows_per_task=100).collect()} == {(2, 2), (3, 10)}
    assert skew.heavy_keys(sizes.limit(0), "k").count() == 0


def test_a_heavy_member_spreads_and_no_row_is_lost(fixed_plans, sf0001):
    spark = fixed_plans
    members = spark.createDataFrame([(k, "Star", f"P{k}") for k in range(50)], "member_id long, loyalty_card string, province string")
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 60).cast("long").alias("member_id"),
        F.lit(2017).alias("year"), (F.col("id") % 5 * 2 + 1).cast("int").alias("month"), F.lit(1).cast("long").alias("flights"),
        *[F.lit(1.0).alias(c) for c in ("distance", "points_accumulated", "points_redeemed")],
    )
    out = timeline(rows, members, rows_per_task=1000)
    per_task = out.where("member_id = 7").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == rows.where("member_id = 7").count()
    assert len(per_task) >= 6 and max(r["count"] for r in per_task) <= 5000  # 14 shares in 16 tasks
    assert out.count() == 40_000
    found = {tuple(r) for r in out.select("activity_date", "month_seq").where("member_id = 7").distinct().collect()}
    assert found == {(datetime.date(2017, 2 * k + 1, 1), k + 1) for k in range(5)}
    assert {r.province for r in out.where("member_id >= 50").select("province").distinct().collect()} == {None}


def test_quarters_of_members_are_summed_by_few_rows_a_task(spark, monkeypatch):
    from churnscope.operators import features

    rows = [(m % 150 if m % 3 else 7, 2017 + m % 2, 1 + m % 11, m * m % 5, float(m % 4)) for m in range(3000)]
    valid = spark.createDataFrame(rows, "member_id long, year int, month int, flights long, points_redeemed double")
    found = []
    for share, rows_per_task in ((0.001, 1_000_000), (0.3, 100)):
        monkeypatch.setattr(skew, "LARGE_SHARE", share)
        monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
        found.append(features.redemption_after_drop(valid))
    flights, redeemed = {}, set()
    for member, year, month, n, points in rows:
        key = member, year * 4 + (month - 1) // 3
        flights[key] = flights.get(key, 0) + n
        redeemed |= {key} if points > 0 else set()
    dropped = [(m, q) for m in range(150) for q in range(8069, 8075) if 2 * flights.get((m, q), 0) < flights.get((m, q - 1), 0)]
    want = {(q // 4, q % 4 + 1): (sum(p == q for _, p in dropped), sum(p == q and (m, q + 1) in redeemed for m, p in dropped)) for _, q in dropped}
    for df in found:
        assert {(r.year, r.quarter): (r.dropped_members, r.redeemed_next_quarter) for r in df.collect()} == want
    assert re.search(r"hashpartitioning\(member_id#\d+L, 30\)", found[1]._jdf.queryExecution().sparkPlan().toString())


def test_rows_are_gathered_unless_a_key_has_too_many(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    even, uneven = (spark.range(2000).selectExpr(f"{k} AS k", "id") for k in ("id % 50", "IF(id < 300, -1, id)"))
    assert skew.gathered(even, "k").rdd.getNumPartitions() == 20
    assert skew.gathered(even, "k").groupBy(F.spark_partition_id(), "k").count().count() == 50
    assert skew.gathered(uneven, "k") is uneven
