"""The fast density sums against the direct sum over all scores."""

import math

import numpy as np
import pytest

from churnscope.operators.reports import churn_density


def direct(scores, points):
    scores = np.array(scores)
    h = scores.std(ddof=1) * len(scores) ** -0.2
    r = np.ptp(scores)
    x = scores.min() - r / 2 + np.arange(points) * 2 * r / (points - 1)
    k = [math.fsum(np.exp(-(((v - scores) / h) ** 2) / 2)) for v in x]
    return x, np.array(k) / (len(scores) * h * math.sqrt(2 * math.pi))


@pytest.mark.parametrize("kind", ["forest", "few", "outlier"])
def test_density_matches_the_direct_sum(spark, kind):
    draw = np.random.default_rng(1)
    scores = {
        "forest": draw.beta(2, 5, 5000), "few": draw.integers(0, 13, 3000) / 12,
        "outlier": np.append(0.5 + draw.normal(0, 1e-4, 2000), 1.0),
    }[kind].tolist()
    rows = [("A", s) for s in scores] + [("A", None)] + [("same", 0.5)] * 20 + [("few", 0.1), ("few", 0.2)]
    got = sorted(churn_density(spark.createDataFrame(rows, "segment string, churn_prob double"), 200).collect(), key=lambda r: r.point)
    assert [(r.segment, r.point) for r in got] == [("A", k) for k in range(200)]
    x, density = direct(scores, 200)
    assert np.allclose([r.x for r in got], x, rtol=1e-12)
    found, clear = np.array([r.density for r in got]), density > 1e-130
    assert np.allclose(found[clear], density[clear], rtol=1e-9, atol=0)
    assert (found >= 0).all() and np.abs(found - density).max() <= 1e-12 * density.max()


def test_work_does_not_grow_with_distinct_scores(spark):
    draw = np.random.default_rng(2)
    table = spark.createDataFrame([("A", float(s)) for s in draw.random(20_000)], "segment string, churn_prob double")
    out = churn_density(table, 50)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan()
    joined, stack = [], [plan]
    while stack:  # rows that each join of boxes and grid made
        node = stack.pop()
        node = node.executedPlan() if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else node
        if "Join" in node.nodeName():
            joined.append(node.metrics().apply("numOutputRows").value())
        if "QueryStage" in node.nodeName():
            stack.append(node.plan())
        children = node.children()
        stack += [children.apply(k) for k in range(children.size())]
    assert joined and max(joined) < 20_000 * 50 / 20
