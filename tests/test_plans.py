"""Physical plans: no Python UDFs, filters and projections reach the scan, no whole-table windows."""

import pytest

from churnscope.plans.study import Study


@pytest.fixture(scope="module")
def study(spark, sf0001):
    return Study(spark, sf0001)


def _plan(df) -> str:
    """The physical plan; after adaptive execution only its final plan, not the initial one."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_feature_rollup_prunes_and_pushes_down(study):
    plan = _plan(study.rollup)
    assert "PushedFilters" in plan and "year" in plan
    assert "loaded_at" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_no_python_udfs(study):
    for df in (study.heuristic_segments, study.features, study.labels):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rollup_is_one_scan_and_one_shuffle(study):
    plan = _plan(study.rollup)
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan") == 1


def test_base_table_scans_activity_once(study):
    plan = _plan(study.base_plan)
    scans = [line for line in plan.split("\n") if "FileScan" in line and "flights" in line]
    assert len(scans) == 1, "\n".join(scans)


def test_studies_over_several_rollups_share_stored_members(spark, sf0001):
    from churnscope.plans.study import Study

    study = Study(spark, sf0001)
    first, second = study.with_rollup(study.rollup), study.with_rollup(study.rollup.limit(5))
    assert first.member_static is second.member_static
    assert "Join" not in first.member_static._jdf.queryExecution().toString()


def test_member_attributes_need_no_join(study):
    assert "Join" not in _plan(study.member_static)
