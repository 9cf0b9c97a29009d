"""Exact percentiles of several columns at once, against NumPy."""

import math

import numpy as np
import pytest

from churnscope.operators import cleaning, selection

PROBS = [0.0, 0.3, 0.75]


def columns(n=8_000):
    draw = np.random.default_rng(7)
    spread, shared = draw.normal(0, 1e6, n), draw.exponential(1, n)
    shared[: n // 2], shared[n // 2 : n * 3 // 4] = 0.75, 3.5  # two values hold most rows
    return {"n_v0": spread, "shared": shared, "few": draw.integers(0, 4, n), "one": np.full(n, 2.5), "ends": np.where(draw.random(n) < 0.5, -math.inf, spread)}


@pytest.mark.parametrize("accuracy,most", [(100_000, 20_000), (2_000, 200), (100, 500)])
def test_all_columns_match(spark, monkeypatch, accuracy, most):
    monkeypatch.setattr(selection, "ACCURACY", accuracy)  # a coarse sketch needs more passes
    data = columns()
    table = spark.createDataFrame([tuple(map(float, r)) for r in zip(*data.values())], ", ".join(f"{c} double" for c in data))
    found = selection.exact_quantiles(table, {c: PROBS for c in data}, most)
    for c, values in data.items():
        if c == "ends":
            assert found[c][0] == found[c][1] == -math.inf and found[c][2] == pytest.approx(np.quantile(values[values > -math.inf], 0.5), abs=5e4)
        else:
            assert found[c] == pytest.approx(np.quantile(values, PROBS), rel=1e-12), c


def test_missing_values_and_empty_columns(spark):
    table = spark.createDataFrame([(1, None, 5.0), (2, None, math.nan), (4, None, None), (None, None, None)], "a int, b double, c double")
    found = selection.exact_quantiles(table, {"a": [0.5, 0.25], "b": [0.5], "c": [0.5]})
    assert found == {"a": [2.0, 1.5], "b": [None], "c": [5.0]}
    assert selection.exact_quantiles(table.limit(0), {"a": [0.5]}) == {"a": [None]}


@pytest.mark.parametrize("groups", [5, cleaning.GROUPS_AT_ONCE + 3])
def test_group_medians(spark, groups):
    rows = [(k, f"g{k % groups}", float(k * k % 977) if k % groups else None) for k in range(3000)] + [(-1, None, None)]
    rows += [(10_000 + j, f"g{j}", None) for j in range(groups)]
    filled = cleaning.impute_group_median(spark.createDataFrame(rows, "k int, g string, v double"), "v", "g").where("k >= 10000 OR k < 0")
    wanted = {f"g{j}": float(np.median([v for _, g, v in rows if g == f"g{j}" and v is not None])) for j in range(1, groups)}
    assert {r.g: r.v for r in filled.collect()} == wanted | {"g0": None, None: None}


def test_sketches_that_one_task_merges_stay_small(spark, monkeypatch):
    asked = []
    sketch = selection.F.percentile_approx
    monkeypatch.setattr(selection.F, "percentile_approx", lambda c, p, accuracy: asked.append(accuracy) or sketch(c, p, accuracy))
    found = selection.exact_quantiles(spark.range(120_000).selectExpr("double(id * 7919 % 120000) AS v"), {"v": [0.5, 0.25]}, most=100)
    assert found == {"v": [59_999.5, 29_999.75]} and max(asked) <= 2_000


def test_likely_values_are_checked_in_one_plain_pass(spark, monkeypatch):
    table = spark.createDataFrame([(float(k % 5), float(k)) for k in range(1001)], "a double, b double")
    assert selection.exact_quantiles(table, {"a": [0.5], "b": [0.5]}, likely={"a": 1.0, "b": 900.0}, most=10) == {"a": [2.0], "b": [500.0]}
    monkeypatch.setattr(selection.F, "percentile_approx", None)
    monkeypatch.setattr(selection.F, "collect_list", None)
    assert selection.exact_quantiles(table, {"a": [0.5], "b": [0.5]}, likely={"a": 2.0, "b": 500.0}) == {"a": [2.0], "b": [500.0]}
