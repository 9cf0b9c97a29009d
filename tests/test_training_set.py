"""Training rows for several cutoffs: how activity travels to them."""

import datetime

from fixture_tables import ACTIVITY_SCHEMA, activity_rows, write_tables

from churnscope.operators import skew
from churnscope.plans import modeling
from churnscope.plans.study import Study


def test_activity_travels_once_and_frequent_members_get_the_same_rows(spark, tmp_path, monkeypatch):
    folder = write_tables(spark, str(tmp_path / "raw"))
    loaded = datetime.datetime(2018, 1, 5)
    rows = [(*r[:-1], loaded) for r in activity_rows()]
    spark.createDataFrame(rows, ACTIVITY_SCHEMA).write.mode("overwrite").parquet(f"{folder}/flight_activity.parquet")
    found = []
    for share in (0.001, 0.5):  # all members are frequent, or two at most
        monkeypatch.setattr(skew, "LARGE_SHARE", share)
        training = modeling.training_rows(Study(spark, folder))
        found.append(sorted(map(tuple, training.collect())))
    assert found[0] == found[1] and len({r[1] for r in found[0]}) == 7
    plan = training._jdf.queryExecution().sparkPlan().toString()
    assert "Generate explode" in plan[: plan.index("REPARTITION_BY_COL")]  # parents come first: shuffled, then copied
