"""Laws the study's tables must obey whatever the data or its layout."""

import pytest
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.operators import evaluation, features, labels, reports
from churnscope.plans.study import Study
from churnscope.sources import ingest, sinks
from churnscope.sources.tables import bind


@pytest.fixture(scope="module")
def study(spark, sf0001):
    return Study(spark, sf0001)


def test_every_member_has_exactly_one_segment(study):
    seg = study.heuristic_segments
    assert seg.count() == seg.select("member_id").distinct().count() == study.features.count()
    assert seg.where(F.col("segment").isNull()).count() == 0


def test_features_ignore_layout_and_later_years(spark, study):
    valid = study.valid
    base = {tuple(r) for r in features.member_activity_features(valid).collect()}
    shuffled = valid.repartition(13, "loaded_at").sortWithinPartitions(F.rand(3))
    assert {tuple(r) for r in features.member_activity_features(shuffled).collect()} == base
    edited = valid.withColumn("flights", F.when(F.col("year") == 2018, F.col("flights") * 7).otherwise(F.col("flights")))
    assert {tuple(r) for r in features.member_activity_features(edited).collect()} == base


def test_fused_rollup_equals_stepwise_features_and_labels(study):
    fused = {tuple(r) for r in study.features.collect()}
    stepwise = {tuple(r) for r in features.member_activity_features(study.valid).collect()}
    assert fused == stepwise
    a = {tuple(r) for r in study.labels.collect()}
    b = {tuple(r) for r in labels.churn_labels(study.members, study.valid).collect()}
    assert a == b


def test_split_is_exact_disjoint_and_stable(spark, study):
    matrix = study.base.where(F.col("churn_behavioral").isNotNull()).select(
        "member_id", F.col("churn_behavioral").alias("label"))
    split = evaluation.stratified_split(matrix, 0.2, 42)
    rows = split.collect()
    assert len(rows) == matrix.count() == len({r["member_id"] for r in rows})
    for label in (0, 1):
        c = sum(1 for r in rows if r["label"] == label)
        t = sum(1 for r in rows if r["label"] == label and r["part"] == "test")
        assert t == int(0.2 * c + 0.5)
    again = evaluation.stratified_split(matrix.repartition(5).orderBy(F.rand(1)), 0.2, 42)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rows}


def test_folds_are_balanced(study):
    matrix = study.base.where(F.col("churn_behavioral").isNotNull()).select(
        "member_id", F.col("churn_behavioral").alias("label"))
    folds = evaluation.stratified_folds(matrix, 5, 42)
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == label]
        assert max(counts) - min(counts) <= 1


def test_histogram_counts_add_up(study):
    seg = study.heuristic_segments
    for name in ("Champions", "Hibernating"):
        hist = reports.consistency_histogram(seg, name).collect()
        assert len(hist) == 13
        assert sum(r["members"] for r in hist) == seg.where(F.col("segment") == name).count()


def test_histogram_of_constant_and_empty_segments(spark):
    one = spark.createDataFrame([("X", 0.5), ("X", 0.5)], "segment string, flight_consistency double")
    hist = sorted(reports.consistency_histogram(one, "X").collect(), key=lambda r: r["bin"])
    assert hist[0]["lower"] == 0.0 and hist[-1]["upper"] == 1.0 and sum(r["members"] for r in hist) == 2
    assert reports.consistency_histogram(one, "Y").count() == 0


def test_at_risk_filter_edges(spark):
    seg = spark.createDataFrame(
        [(1, "At-Risk VIPs", 0.6, "Star"), (2, "About to Lapse", 0.59, "Star"), (3, "At-Risk VIPs", 0.9, None),
         (4, "Champions", 0.9, "Nova")],
        "member_id bigint, segment string, churn_prob double, loyalty_card string")
    assert [r["member_id"] for r in reports.at_risk_filter(seg).collect()] == [1]
    assert reports.at_risk_filter(seg, cards=[]).count() == 0
    assert reports.at_risk_filter(seg, segments=[]).count() == 0
    with_clv = seg.withColumn("clv", F.lit(None).cast("double"))
    summary = reports.at_risk_summary(reports.at_risk_filter(with_clv, cards=[])).collect()[0]
    assert (summary["members"], summary["clv_at_risk"], summary["avg_churn_prob"]) == (0, 0.0, None)


def test_member_ingest_quarantines_conflicts(spark):
    rows = [(1, "A", 10.0), (1, "A", 10.0), (2, "B", 5.0), (2, "B", 6.0), (3, None, None)]
    df = spark.createDataFrame(rows, "member_id bigint, province string, salary double")
    split = ingest.split_members(bind(df, schemas.MEMBERS))
    assert sorted(r["member_id"] for r in split.valid.collect()) == [1, 3]
    assert sorted(r["member_id"] for r in split.quarantine.collect()) == [2, 2]


def test_activity_split_is_a_partition_of_the_input(spark, odd_dir):
    study = Study(spark, odd_dir)
    split = ingest.split_activity(study.raw_activity)
    assert split.valid.count() + split.quarantine.count() == study.raw_activity.count()
    assert split.quarantine.where(F.col("month").between(1, 12) & F.col("member_id").isNotNull()).count() == 0


def test_member_quarantine_is_the_ids_missing_from_the_clean_table(spark, odd_dir, tmp_path):
    study = Study(spark, odd_dir)
    expected = ingest.split_members(study.raw_members).quarantine
    study.write_quarantines(str(tmp_path))
    written = sinks.read_table(spark, str(tmp_path / "quarantine_members"))
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    got = sorted(map(tuple, written.select(*expected.columns).collect()), key=key)
    assert got == sorted(map(tuple, expected.collect()), key=key)
    assert expected.count() > 0
