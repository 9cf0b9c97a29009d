"""Jobs of the churn model: matrix, split, weights, forest fit, scores, evaluation and runs.

Evaluation jobs that need no forest (threshold, confusion, report, ROC, AUC) score the matrix
with the heuristic, which is exact and repeatable; the forest jobs fit a random forest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.config import StudyConfig
from churnscope.operators import evaluation, features, model, segments, skew
from churnscope.plans.segmentation import write_segments
from churnscope.plans.study import Study
from churnscope.session import work_path
from churnscope.sources import sinks

@dataclass
class Fitted:
    """A study with its model matrix, split and fitted churn model."""

    study: Study
    matrix: DataFrame
    split: DataFrame
    churn_model: model.ChurnModel


def prepared(spark: SparkSession, folder: str, cfg: StudyConfig = StudyConfig()):
    """The study, its fitted fill values and categories, and the checkpointed model matrix."""
    study = Study(spark, folder, cfg)
    prep = model.fit_prep(study.base, cfg.features)
    matrix = model.model_matrix(study.base, prep, cfg.features).checkpoint(eager=True)
    return study, prep, matrix


def fit(spark: SparkSession, folder: str, cfg: StudyConfig = StudyConfig()) -> Fitted:
    """Fit the churn forest on the training part of the seeded stratified split."""
    study, prep, matrix = prepared(spark, folder, cfg)
    split = evaluation.stratified_split(matrix, cfg.test_share, cfg.seed).checkpoint(eager=True)
    train = matrix.join(split.where(F.col("part") == "train").select("member_id"), "member_id", "left_semi")
    pipeline = model.fit_forest(train, cfg, cfg.features)
    return Fitted(study, matrix, split, model.ChurnModel(pipeline, prep, cfg.features))


def labelled(study: Study) -> DataFrame:
    """member_id and label of the model matrix's rows: the feature members that carry a
    behavioural label.  Jobs that only need who is in the matrix skip filling the inputs."""
    return study.base.where(F.col("churn_behavioral").isNotNull()).select(
        "member_id", F.col("churn_behavioral").cast("int").alias("label")
    )


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The filled model inputs and label of every labelled feature member."""
    return prepared(spark, folder)[2]


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Size, feature count and churn rate of the model matrix."""
    return evaluation.label_balance(labelled(Study(spark, folder, salary=False)), len(StudyConfig().features))


def stratified_split(spark: SparkSession, folder: str, test_share: float = StudyConfig.test_share,
                     seed: int = StudyConfig.seed) -> DataFrame:
    """The seeded, class-stratified train and test split of the model matrix, 80/20 by default."""
    return evaluation.stratified_split(labelled(Study(spark, folder, salary=False)), test_share, seed)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the training part."""
    split = stratified_split(spark, folder)
    return evaluation.class_weights(split.where(F.col("part") == "train"))


def heuristic_scored(spark: SparkSession, folder: str) -> DataFrame:
    """The model matrix's members and labels with the heuristic churn score, all read from the
    checkpointed member-level base table."""
    study = Study(spark, folder, salary=False)
    rows = study.base.where(F.col("churn_behavioral").isNotNull())
    return rows.select(
        "member_id", F.col("churn_behavioral").cast("int").alias("label"),
        segments.heuristic_prob().alias("churn_prob"),
    )


def threshold_predictions(spark: SparkSession, folder: str, t: float = 0.4) -> DataFrame:
    """Heuristic churn predictions at the threshold for every matrix member."""
    return evaluation.threshold_predictions(heuristic_scored(spark, folder), t)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Members by actual and predicted churn class."""
    return evaluation.confusion_matrix(threshold_predictions(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages."""
    return evaluation.classification_report(threshold_predictions(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The ROC curve of the heuristic score against the label."""
    return evaluation.roc_curve(heuristic_scored(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the heuristic score."""
    return evaluation.roc_auc(heuristic_scored(spark, folder))


def churn_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the forest and report its configuration and training rows per class."""
    f = fit(spark, folder)
    train = f.split.where(F.col("part") == "train")
    return evaluation.class_weights(train).select(
        "label", "rows", "weight",
        F.lit(f.churn_model.pipeline.num_trees).alias("num_trees"), F.lit(f.study.cfg.max_depth).alias("max_depth"),
        F.lit(f.churn_model.pipeline.total_nodes).alias("total_nodes"),
    )


def model_scores(f: Fitted) -> DataFrame:
    """Every feature member's forest score, with its split part and label."""
    # stored, as each metric reads the scores again
    scores = f.churn_model.score_base(f.study.base).checkpoint()
    parts = f.split.select("member_id", "part", "label")
    return scores.join(parts, "member_id", "left").select("member_id", "part", "label", "churn_prob")


def churn_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Forest churn probability of every feature member, with its split part and label."""
    return model_scores(fit(spark, folder))


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, precision, recall and accuracy of the forest on the held-out part."""
    f = fit(spark, folder)
    test = model_scores(f).where(F.col("part") == "test")
    return evaluation.holdout_metrics(test, StudyConfig().prediction_threshold)


def feature_importance_top15(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The k model inputs with the largest impurity importance."""
    return model.feature_importance(fit(spark, folder).churn_model.pipeline, k)


def cross_validated_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold stratified cross-validated AUC of the forest."""
    return model.cross_validated_auc(model_matrix(spark, folder))


def model_save_reload(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Score with the fitted model, save it with its fill values and categories, load it back
    from storage and score again."""
    f = fit(spark, folder)
    location = location or work_path(spark, "model")
    before = f.churn_model.score_base(f.study.base).withColumnRenamed("churn_prob", "churn_prob_before")
    f.churn_model.save(location)
    loaded = model.ChurnModel.load(location)
    after = loaded.score_base(Study(spark, folder).base).withColumnRenamed("churn_prob", "churn_prob_after")
    return before.join(after, "member_id", "full")


def training_run(spark: SparkSession, folder: str, out: str | None = None, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """The whole study: validate the inputs, fit and evaluate the forest, cross-validate, score
    every member, segment, and write the model, the metrics and the segment table."""
    out = out or work_path(spark, "training")
    f = fit(spark, folder, cfg)
    f.study.write_quarantines(out)
    calendar = f.study.tables.calendar()
    repeated = calendar.groupBy("date").count().where((F.col("count") > 1) | F.col("date").isNull())
    sinks.write_table(calendar.join(repeated.select("date"), "date", "left_semi"), f"{out}/quarantine_calendar")
    f.churn_model.save(f"{out}/model")
    scores = model_scores(f)
    test = scores.where(F.col("part") == "test")
    sinks.write_table(evaluation.holdout_metrics(test, cfg.prediction_threshold), f"{out}/holdout")
    sinks.write_table(model.cross_validated_auc(f.matrix, cfg, cfg.features), f"{out}/cross_validation")
    seg = f.study.segment_table(scores.select("member_id", "churn_prob"))
    return write_segments(seg, f"{out}/segments")


def scoring_run(study: Study, model_location: str, out: str) -> DataFrame:
    """Score every member of a study with a saved model, segment them and write the segment table."""
    cm = model.ChurnModel.load(model_location)
    seg = study.segment_table(cm.score_base(study.base))
    return write_segments(seg, out)


def churn_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study with the forest: fit, evaluate, save, score, segment and write."""
    return training_run(spark, folder)


def churn_scoring_run(spark: SparkSession, folder: str, model_location: str | None = None, out: str | None = None) -> DataFrame:
    """Score every member with the churn model saved at `model_location`, without fitting, and write
    the segment table.  Without a location a model is fitted and saved first."""
    base = work_path(spark, "scoring")
    if model_location is None:
        f, model_location = fit(spark, folder), f"{base}/model"
        f.churn_model.save(model_location)
        study = f.study  # its members and activity are stored already
    else:
        study = Study(spark, folder)
    return scoring_run(study, model_location, out or f"{base}/segments")


def _trained(spark: SparkSession, folder: str, model_location: str | None) -> tuple[Study, model.ChurnModel]:
    """A study and its churn model: the one saved at `model_location`, or a newly fitted one."""
    if model_location is None:
        f = fit(spark, folder)
        return f.study, f.churn_model
    return Study(spark, folder), model.ChurnModel.load(model_location)


def _moved_windows(valid: DataFrame, months: int | Column, cfg: StudyConfig) -> DataFrame:
    """Activity dated so that the study's windows read what happened `months` later.

    Rows that land in the feature year keep their calendar month, which the seasonal flights need.
    """
    moved = F.col("year") * 12 + F.col("month") - 1 - months
    year = F.floor(moved / 12).cast("int")
    month = F.when(year == cfg.feature_year, F.col("month")).otherwise(moved % 12 + 1).cast("int")
    return valid.withColumns({"year": year, "month": month})


def churn_model_ageing(spark: SparkSession, folder: str, model_location: str | None = None, months: int = 6) -> DataFrame:
    """How well the churn model predicts when all windows move 1 to `months` months later, without refitting.

    The activity is read and brought together by member once; each row is then told to its windows.
    """
    study, churn_model = _trained(spark, folder, model_location)
    cfg, periods = study.cfg, []
    told = skew.gathered(study.valid, "member_id").withColumn("months_later", F.explode(F.sequence(F.lit(1), F.lit(months))))
    rollups = features.member_activity_rollup(_moved_windows(told, F.col("months_later"), cfg), cfg, by=("months_later",))
    cases = model.model_matrix(study.attributed(rollups, keep=("months_later",)), churn_model.prep, churn_model.features, keep=("months_later",))
    scores = model.score(churn_model.pipeline, cases).select("member_id", "label", "churn_prob", "months_later")
    location = work_path(spark, "later_scores")
    sinks.write_table(scores, location, partition_by=["months_later"])
    for later in range(1, months + 1):
        scored = sinks.read_table(spark, location, scores.schema).where(F.col("months_later") == later)
        periods.append(evaluation.holdout_metrics(scored, cfg.prediction_threshold).select(
            F.lit(later).alias("months_later"), F.col("test_rows").alias("members"), F.col("positives").alias("churners"),
            "auc", "precision", "recall",
        ))
    return reduce(DataFrame.union, periods)


def churn_risk_drivers(spark: SparkSession, folder: str, model_location: str | None = None) -> DataFrame:
    """What raises each high-risk member's churn probability: the inputs whose typical value (the
    median over all members) would lower it, the strongest first."""
    study, churn_model = _trained(spark, folder, model_location)
    inputs = churn_model.features
    matrix = model.model_matrix(study.base, churn_model.prep, inputs).checkpoint()
    typical = model.fit_medians(matrix, inputs, likely=churn_model.prep.medians)
    risky = model.score(churn_model.pipeline, matrix).where(F.col("churn_prob") > study.cfg.high_risk_threshold)
    options = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.lit(typical[c]).alias("typical_value")) for c in inputs
    ]))
    changed = risky.withColumnRenamed("churn_prob", "own_prob").withColumn("option", options).where("option.value <> option.typical_value")
    changed = changed.withColumns({c: F.when(F.col("option.feature") == c, F.lit(typical[c])).otherwise(F.col(c)) for c in inputs})
    drivers = model.score(churn_model.pipeline, changed).where("churn_prob < own_prob")
    order = Window.partitionBy("member_id").orderBy("churn_prob", "option.feature")  # one row per input at most
    return drivers.select(
        "member_id", F.row_number().over(order).alias("position"), "option.*",
        F.col("own_prob").alias("churn_prob"), F.col("churn_prob").alias("typical_prob"),
    )


def training_rows(study: Study) -> DataFrame:
    """Training rows for the cutoffs January to July 2018, each from what was known at its cutoff.

    Features come from the 12 months before a cutoff, as loaded by the 10th of its month; the label is
    1 for members without flights in the six months from the cutoff on.  An activity row serves each
    cutoff at most once, as a feature or a label row.  The rows are brought together by member before
    they are told to their cutoffs, so each travels once; only those of members with a large share of
    all rows are summed first.
    """
    cutoff = F.col("cutoff")
    months = F.col("year") * 12 + F.col("month") - F.year(cutoff) * 12 - F.month(cutoff)  # from the cutoff on
    known = months.between(-12, -1) & (F.col("loaded_at") < F.date_add(cutoff, 9).cast("timestamp"))
    cutoffs = F.expr("explode(sequence(DATE'2018-01-01', DATE'2018-07-01', INTERVAL 1 MONTH))")
    inputs = [c for c in features.FEATURE_COLUMNS if c not in ("member_id", "dollar_redeemed")]
    members = study.encodings.where("enroll_date IS NOT NULL").select("member_id", "enroll_date", "is_promo")

    def behaviour(activity: DataFrame) -> DataFrame:
        rows = (
            activity.withColumn("cutoff", cutoffs)
            .withColumn("known", F.coalesce(known, F.lit(False))).where(F.col("known") | months.between(0, 5))
        )
        sums = rows.groupBy("member_id", "cutoff").agg(
            F.count_if("known").alias("feature_rows"), F.sum(F.when(~F.col("known"), F.col("flights"))).alias("later_flights"),
            *features.feature_aggregates(study.cfg, within=F.col("known")),
        )
        return features.finish_features(sums.where("feature_rows > 0"), study.cfg, keep=("cutoff", "later_flights"))

    def labelled_rows(behaviour: DataFrame) -> DataFrame:
        return behaviour.join(members, "member_id").where(F.col("enroll_date") < cutoff).select(
            "member_id", "cutoff", *inputs,
            (F.datediff(cutoff, "enroll_date") / F.lit(study.cfg.days_per_month)).cast("int").alias("tenure_months"), "is_promo",
            (F.coalesce("later_flights", F.lit(0)) == 0).cast("int").alias("label"),
        )

    frequent, others = skew.frequent_apart(study.valid.where("year BETWEEN 2017 AND 2018"), "member_id")
    return labelled_rows(behaviour(others.repartition("member_id"))).union(labelled_rows(F.broadcast(behaviour(frequent))))


def point_in_time_training_set(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """`training_rows` of a data folder, written partitioned by cutoff."""
    training = training_rows(Study(spark, folder))
    location = out or work_path(spark, "training_set")
    sinks.write_table(training, location, partition_by=["cutoff"])
    return sinks.read_table(spark, location, training.schema).select(*training.columns)
