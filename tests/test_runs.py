"""Scoring runs: a saved model scores every member, and both build paths share one schema."""

from pyspark.sql import functions as F

from churnscope.config import SEGMENT_TABLE_COLUMNS, StudyConfig
from churnscope.plans import modeling, segmentation

SMALL = StudyConfig(num_trees=8)


def test_saved_model_path_matches_heuristic_schema(spark, sf0001, tmp_path):
    fitted = modeling.fit(spark, sf0001, SMALL)
    fitted.churn_model.save(str(tmp_path / "model"))
    with_model = segmentation.load_or_build_segments(spark, sf0001, str(tmp_path / "a"), str(tmp_path / "model"))
    heuristic = segmentation.load_or_build_segments(spark, sf0001, str(tmp_path / "b"))
    assert with_model.schema == heuristic.schema
    assert with_model.columns == list(SEGMENT_TABLE_COLUMNS)
    assert with_model.count() == heuristic.count()
    assert with_model.where((F.col("churn_prob") < 0) | (F.col("churn_prob") > 1)).count() == 0
    same = ["member_id", "total_flights", "clv", "value_tier", "salary", "churn_behavioral"]
    assert sorted(map(tuple, with_model.select(*same).collect()), key=str) == sorted(
        map(tuple, heuristic.select(*same).collect()), key=str)


def test_saved_model_is_tested_on_later_windows(spark, sf0001, tmp_path):
    fitted = modeling.fit(spark, sf0001, SMALL)
    fitted.churn_model.save(str(tmp_path / "m"))
    got = {r.months_later: r for r in modeling.churn_model_ageing(spark, sf0001, str(tmp_path / "m"), months=2).collect()}
    assert sorted(got) == [1, 2]
    month = F.col("year") * 12 + F.col("month") - 1 - 2017 * 12
    flown = fitted.study.valid.join(fitted.study.members.select("member_id"), "member_id").groupBy("member_id").agg(
        F.count_if(month.between(2, 13)).alias("seen"), F.sum(F.when(month.between(14, 19), F.col("flights"))).alias("after"))
    cases = flown.where("seen > 0").collect()
    assert got[2].members == len(cases) and got[2].churners == sum(not r.after for r in cases)
    assert all(r.auc > 0.5 and 0 <= r.precision <= 1 and 0 <= r.recall <= 1 for r in got.values())


def test_late_windows_keep_calendar_seasons(spark):
    rows = spark.createDataFrame([(2017, 1), (2017, 7), (2018, 1), (2018, 3)], "year int, month int")
    moved = [tuple(r) for r in modeling._moved_windows(rows, 2, StudyConfig()).collect()]
    assert moved == [(2016, 11), (2017, 7), (2017, 1), (2018, 1)]


def test_later_windows_are_summed_together(spark, sf0001, tmp_path, monkeypatch):
    modeling.fit(spark, sf0001, SMALL).churn_model.save(str(tmp_path / "m"))
    calls, rollup = [], modeling.features.member_activity_rollup
    monkeypatch.setattr(modeling.features, "member_activity_rollup", lambda *a, **k: calls.append(k) or rollup(*a, **k))
    assert modeling.churn_model_ageing(spark, sf0001, str(tmp_path / "m"), months=3).count() == 3
    assert [k for k in calls if k] == [{"by": ("months_later",)}] == calls


def test_scoring_reads_the_tables_of_the_fit(spark, sf0001, monkeypatch):
    made, study, fit = [], modeling.Study, modeling.fit
    monkeypatch.setattr(modeling, "Study", lambda *a, **k: made.append(a) or study(*a, **k))
    monkeypatch.setattr(modeling, "fit", lambda spark, folder: fit(spark, folder, SMALL))
    assert modeling.churn_scoring_run(spark, sf0001).count() and len(made) == 1
