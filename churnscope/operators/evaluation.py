"""Splits, class weights and the evaluation of churn scores against the behavioural label.

All metrics are aggregates over (label, score) rows.  ROC and AUC first collapse the rows to one
row per distinct score and then take running totals along the score order with a distributed
running sum, so neither the rows nor the distinct scores are ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import safe_ratio
from churnscope.operators.ordering import rank_within, running_totals

CLASS_NAMES = {0: "Active", 1: "Churned"}


def _order_key(seed: int):
    return F.xxhash64(F.lit(seed), F.col("member_id"))


def stratified_ranks(matrix: DataFrame, seed: int = 42) -> DataFrame:
    """member_id, label, the 0-based rank within the label class by seeded hash, and class size.

    The order depends only on the seed and member_id, never on row order or partitioning.
    """
    keyed = matrix.select("member_id", "label").withColumn("_h", _order_key(seed))
    return rank_within(keyed, ["label"], ["_h", "member_id"], rank_col="_rank", size_col="_class_rows")


def stratified_split(matrix: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded train/test split with exactly floor(share × c + 0.5) test rows in a class of c rows."""
    r = stratified_ranks(matrix, seed)
    n_test = F.floor(F.lit(test_share) * F.col("_class_rows") + F.lit(0.5))
    part = F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    return r.select("member_id", "label", part.alias("part"))


def stratified_folds(matrix: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Fold 1..k per row: each class is dealt round-robin in seeded order, so fold sizes within a
    class differ by at most one."""
    r = stratified_ranks(matrix, seed)
    return r.select("member_id", "label", (F.col("_rank") % folds + 1).cast("int").alias("fold"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (2 × class rows), so both classes carry n / 2 in total."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (n / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def label_balance(matrix: DataFrame, feature_count: int = 22) -> DataFrame:
    agg = matrix.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("churners"))
    return agg.select(
        "rows", F.lit(feature_count).cast("int").alias("feature_count"), "churners",
        F.when(F.col("rows") > 0, F.col("churners") / F.col("rows")).alias("churn_rate"),
    )


def threshold_predictions(scored: DataFrame, t: float = 0.4) -> DataFrame:
    """prediction = 1 when churn_prob is strictly above t."""
    pred = F.coalesce(F.col("churn_prob") > F.lit(t), F.lit(False)).cast("int")
    return scored.select("member_id", "label", "churn_prob", pred.alias("prediction"))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Counts by actual and predicted class, the four cells always present."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "label int, prediction int")
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("members"))
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    out = F.broadcast(grid).join(counts, ["label", "prediction"], "left")
    return out.select(
        F.try_element_at(names, F.col("label")).alias("actual"),
        F.try_element_at(names, F.col("prediction")).alias("predicted"),
        F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"),
    )


def _f1(pr, rc):
    return F.when((pr + rc) > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))


def _report_row(name, precision, recall, f1, support):
    return F.struct(
        F.lit(name).alias("row_name"), precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
        support.cast("long").alias("support"),
    )


def classification_report(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and weighted averages."""
    a, p = F.col("label"), F.col("prediction")
    c = pred.agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )
    c = c.withColumn("n", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
    c = c.select(
        "*",
        safe_ratio("tn", F.col("tn") + F.col("fn")).alias("p0"),
        safe_ratio("tn", F.col("tn") + F.col("fp")).alias("r0"),
        safe_ratio("tp", F.col("tp") + F.col("fp")).alias("p1"),
        safe_ratio("tp", F.col("tp") + F.col("fn")).alias("r1"),
        (F.col("tn") + F.col("fp")).alias("s0"),
        (F.col("tp") + F.col("fn")).alias("s1"),
    )
    c = c.withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn("f1", _f1(F.col("p1"), F.col("r1")))
    n = F.col("n")

    def weighted(x0: str, x1: str):
        return F.when(n > 0, (F.col(x0) * F.col("s0") + F.col(x1) * F.col("s1")) / n).otherwise(F.lit(0.0))

    nothing = F.lit(None).cast("double")
    rows = F.array(
        _report_row("Active", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        _report_row("Churned", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        _report_row("accuracy", nothing, nothing, safe_ratio(F.col("tp") + F.col("tn"), n), n),
        _report_row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                    (F.col("f0") + F.col("f1")) / 2, n),
        _report_row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), n),
    )
    out = c.select(F.explode(rows).alias("r")).select("r.*")
    return out.select("row_name", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))


def score_counts(scored: DataFrame) -> DataFrame:
    """One row per distinct score with its positive and negative counts."""
    return scored.where(F.col("churn_prob").isNotNull() & F.col("label").isNotNull()).groupBy("churn_prob").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    ).withColumn("one", F.lit(1))


def roc_points(scored: DataFrame) -> DataFrame:
    """Distinct scores, descending, with running positive and negative counts."""
    return running_totals(score_counts(scored), [F.desc("churn_prob")], ["pos", "neg", "one"])


def roc_curve(scored: DataFrame) -> DataFrame:
    """(fpr, tpr) at every distinct score in descending order, after the origin point 0."""
    pts = roc_points(scored)
    totals = score_counts(scored).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    curve = pts.select(
        F.col("cum_one").cast("int").alias("point"),
        F.col("churn_prob").alias("threshold"),
        F.when(N > 0, F.col("cum_neg") / N).alias("fpr"),
        F.when(P > 0, F.col("cum_pos") / P).alias("tpr"),
    )
    origin = totals.select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(curve)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC curve: the share of positive-negative pairs ranked right,
    ties counting one half.  NULL when a class is empty."""
    pts = roc_points(scored)
    above = F.col("cum_pos") - F.col("pos")
    agg = pts.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_pairs"),
    )
    pn = F.col("positives") * F.col("negatives")
    return agg.select("positives", "negatives", F.when(pn > 0, F.col("_pairs") / pn).alias("auc"))


def holdout_metrics(scored: DataFrame, t: float = 0.4) -> DataFrame:
    """AUC and precision, recall and accuracy of class 1 at threshold t, in one row."""
    pred = threshold_predictions(scored, t)
    a, p = F.col("label") == 1, F.col("prediction") == 1
    c = pred.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(a).alias("positives"),
        F.count_if(a & p).alias("tp"),
        F.count_if(p).alias("pp"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    )
    auc = roc_auc(scored).select("auc").scalar()
    return c.select(
        "test_rows", "positives", auc.alias("auc"),
        safe_ratio("tp", "pp").alias("precision"),
        safe_ratio("tp", "positives").alias("recall"),
        safe_ratio("correct", "test_rows").alias("accuracy"),
    )
