"""Distributed ranks, exact percentiles and running totals against plain Python."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnscope.operators.ordering import exact_percentiles, rank_within, running_totals


def _frame(spark, groups, values):
    return spark.createDataFrame(list(zip(groups, values)), "g string, v double")


def test_percentiles_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    g = np.where(rng.random(3000) < 0.5, "hot", rng.choice(["a", "b", "c"], 3000)).tolist()
    v = rng.integers(0, 50, 3000).astype(float).tolist()
    df = _frame(spark, g, v)
    rows = exact_percentiles(df, "v", [0.1, 0.5, 0.9], by=["g"]).collect()
    got = {r["g"]: (r["n"], r["p0"], r["p1"], r["p2"]) for r in rows}
    for key in set(g):
        vals = np.array([x for k, x in zip(g, v) if k == key])
        want = np.quantile(vals, [0.1, 0.5, 0.9])
        assert got[key][0] == len(vals)
        assert np.allclose(got[key][1:], want)


def test_percentiles_beyond_the_sketch_and_with_mostly_equal_values(spark):
    rng = np.random.default_rng(12)
    spread = rng.lognormal(size=60_000)
    tied = np.where(rng.random(60_000) < 0.95, 0.0, spread)
    df = spark.createDataFrame(pd.DataFrame({"g": ["spread"] * 60_000 + ["tied"] * 60_000, "v": np.concatenate([spread, tied])}))
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.97, 1.0]
    for row in exact_percentiles(df, "v", probs, by=["g"]).collect():
        want = np.quantile(spread if row["g"] == "spread" else tied, probs)
        assert np.allclose(row[2:], want, rtol=1e-12)
    whole = exact_percentiles(df, "v", [0.5]).first()
    assert np.isclose(whole["p0"], np.median(np.concatenate([spread, tied])))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=60))
def test_median_matches_numpy(spark, values):
    df = spark.createDataFrame([(x,) for x in values], "v double")
    rows = exact_percentiles(df, "v", [0.5]).collect()
    present = [x for x in values if x is not None]
    if not present:
        assert rows == []
    else:
        assert np.isclose(rows[0]["p0"], np.median(present))


def test_ranks_are_a_permutation_per_group(spark):
    df = spark.createDataFrame([(i % 3, i % 7) for i in range(500)], "g int, v int")
    r = rank_within(df, ["g"], ["v"], "rk", size_col="n")
    stats = r.groupBy("g").agg(F.min("rk"), F.max("rk"), F.countDistinct("rk"), F.first("n"), F.count("*")).collect()
    for _, lo, hi, distinct, n, count in stats:
        assert lo == 0 and hi == count - 1 and distinct == count == n


def test_ranks_follow_the_order(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(101)], "id int, v int")
    r = rank_within(df, [], [F.desc("v")], "rk").orderBy("rk").collect()
    assert [x["v"] for x in r] == sorted((x["v"] for x in r), reverse=True)


def test_running_totals(spark):
    df = spark.range(1, 301).withColumn("one", F.lit(1))
    rows = running_totals(df, [F.desc("id")], ["id", "one"], buckets=5).collect()
    out = {r["id"]: (r["cum_id"], r["cum_one"]) for r in rows}
    for i in range(1, 301):
        assert out[i] == (sum(range(i, 301)), 301 - i)
