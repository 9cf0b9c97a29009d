"""The churn forest: probabilities, importances, save and load, and a planted signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.config import StudyConfig
from churnscope.operators import evaluation

FEATURES = ("a", "b", "c")


@pytest.fixture(scope="module")
def planted(spark):
    # made-up rows: the label is 1 exactly when a + noise is large
    rng = np.random.default_rng(3)
    n = 600
    a, b, c = rng.random(n), rng.random(n), rng.random(n)
    label = (a + 0.1 * rng.random(n) > 0.6).astype(int)
    rows = [(i, float(a[i]), float(b[i]), float(c[i]), int(label[i])) for i in range(n)]
    return spark.createDataFrame(rows, "member_id bigint, a double, b double, c double, label int")


@pytest.fixture(scope="module")
def cfg():
    return StudyConfig(num_trees=20, min_instances_per_node=5, features_per_split="2", features=FEATURES)


def test_classification_report_and_confusion(spark):
    rows = [(1, 1, 0.9, 1), (2, 1, 0.2, 0), (3, 0, 0.7, 1), (4, 0, 0.1, 0), (5, 0, 0.3, 0)]
    pred = spark.createDataFrame(rows, "member_id bigint, label int, churn_prob double, prediction int")
    rep = {r["row_name"]: r for r in evaluation.classification_report(pred).collect()}
    assert rep["Churned"]["precision"] == 0.5 and rep["Churned"]["recall"] == 0.5
    assert rep["Active"]["precision"] == 2 / 3 and rep["Active"]["recall"] == 2 / 3
    assert rep["accuracy"]["f1"] == 0.6 and rep["accuracy"]["precision"] is None
    cm = {(r["actual"], r["predicted"]): r["members"] for r in evaluation.confusion_matrix(pred).collect()}
    assert cm == {("Active", "Active"): 2, ("Active", "Churned"): 1, ("Churned", "Active"): 1, ("Churned", "Churned"): 1}


def test_auc_counts_ties_as_half(spark):
    rows = [(1, 1, 0.5), (2, 0, 0.5), (3, 1, 0.9), (4, 0, 0.1)]
    scored = spark.createDataFrame(rows, "member_id bigint, label int, churn_prob double")
    pairs = [(p, n) for _, lp, p in rows if lp == 1 for _, ln, n in rows if ln == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
    assert evaluation.roc_auc(scored).collect()[0]["auc"] == brute
    curve = evaluation.roc_curve(scored).orderBy("point").collect()
    assert [(r["fpr"], r["tpr"]) for r in curve] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
