"""Profiles and migrations that are checked by their laws and against pandas."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnscope.plans import campaigns, segmentation


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_matches_pandas(spark, data_dir, folder):
    got = {(r["table_name"], r["column_name"]): r for r in campaigns.input_column_profile(spark, f"{data_dir}/{folder}").collect()}
    for name in campaigns.INPUT_TABLES:
        table = pd.read_parquet(f"{data_dir}/{folder}/{name}.parquet")
        for position, column in enumerate(table.columns, start=1):
            r = got.pop((name, column))
            assert (r["position"], r["row_count"], r["null_count"], r["distinct_count"]) == (
                position, len(table), table[column].isna().sum(), table[column].nunique())
    assert not got


def test_migration_counts_every_member_once(spark, sf0001):
    rows = campaigns.segment_migration(spark, sf0001).collect()
    table = {r["segment"]: r["members"] for r in segmentation.segment_counts(spark, sf0001).collect()}
    for segment, members in table.items():
        mine = [r for r in rows if r["from_segment"] == segment]
        assert sum(r["members"] for r in mine) == members and sum(r["from_share"] for r in mine) == pytest.approx(1)
    stay = campaigns.segment_migration(spark, sf0001, months=0)
    assert stay.where(~F.col("from_segment").eqNullSafe(F.col("to_segment"))).count() == 0
