"""Versioned table writes and the CSV round trip."""

import csv
import os

import pytest

from churnscope.sources import sinks


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    loc = str(tmp_path / "t")
    assert sinks.read_table(spark, loc) is None
    sinks.write_table(spark.range(3), loc)
    os.makedirs(os.path.join(loc, "v-999999999999999-stopped"))
    assert sinks.read_table(spark, loc).count() == 3
    sinks.write_table(spark.range(5), loc)
    assert sinks.read_table(spark, loc).count() == 5


def test_csv_keeps_text_as_stored(spark, tmp_path):
    # made-up values with trailing spaces, accents, commas and quotes
    rows = [(1, "Nova ", "Québrun"), (2, " star", 'a, "b"'), (3, None, "")]
    df = spark.createDataFrame(rows, "id bigint, card string, city string")
    loc = str(tmp_path / "csv")
    sinks.write_csv(df, loc)
    back = sinks.read_table(spark, loc, df.schema, fmt="csv")
    got = sorted((r["id"], r["card"], r["city"]) for r in back.collect())
    assert got[0] == (1, "Nova ", "Québrun") and got[1] == (2, " star", 'a, "b"') and got[2][1] is None


def test_csv_quotes_are_doubled_for_other_readers(spark, tmp_path):
    loc = str(tmp_path / "quotes")
    path = sinks.write_csv(spark.createDataFrame([(1, 'say "yes", then')], "id bigint, said string").coalesce(1), loc)
    part = next(f for f in os.listdir(path) if f.endswith(".csv"))
    with open(os.path.join(path, part), newline="", encoding="utf-8") as f:
        assert list(csv.reader(f)) == [["id", "said"], ["1", 'say "yes", then']]


def test_old_snapshots_of_the_run_go_and_the_newest_stay(spark, tmp_path):
    loc = str(tmp_path / "snapshots")
    first = sinks.write_table(spark.range(1), loc)  # written as a table of its own, so it stays
    for n in range(2, 8):
        sinks.write_snapshot(spark.range(n), loc)
        assert sinks.read_table(spark, loc).count() == n
    left = sinks.committed_versions(spark, loc)
    assert len(left) == 1 + sinks.KEPT_SNAPSHOTS and left[0].endswith(first.rsplit("/", 1)[-1])


@pytest.fixture
def many_files(spark):
    """Keep Spark from joining small partitions, so that small tables have several files too."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_a_key_is_read_from_its_own_file(spark, many_files, tmp_path, fmt):
    loc = str(tmp_path / "a folder" / "sorted")
    table = spark.range(2000).selectExpr("id * 7919 % 2000 * 2 AS id", "id AS place")
    assert sinks.read_key(spark, loc, "id", 4, table.schema, fmt) is None
    sinks.write_sorted(table.repartition(5), loc, "id", fmt)
    files = len(sinks.read_table(spark, loc, table.schema, fmt).inputFiles())
    for key in (0, 1998, 3998):
        found = sinks.read_key(spark, loc, "id", key, table.schema, fmt)
        assert len(found.inputFiles()) == 1 < files
        assert [r.place * 7919 % 2000 * 2 for r in found.collect()] == [key]
    assert sinks.read_key(spark, loc, "id", -1, table.schema, fmt).count() == 0
    assert sinks.read_key(spark, loc, "id", 7, table.schema, fmt).count() == 0
    sinks.write_table(table, loc, fmt=fmt)  # a version without ranges
    assert sinks.read_key(spark, loc, "id", 4, table.schema, fmt).count() == 1
    sinks.write_sorted(table.limit(0), loc, "id", fmt)
    assert sinks.read_key(spark, loc, "id", 4, table.schema, fmt).count() == 0


def test_profile_lookup_opens_one_file_of_a_saved_table(spark, many_files, sf0001, tmp_path):
    from churnscope.plans import segmentation
    loc = str(tmp_path / "saved")
    table = segmentation.segment_table_build(spark, sf0001, loc)
    ids = sorted(r.member_id for r in table.select("member_id").collect())
    first = segmentation.member_profile_lookup(spark, sf0001, saved=loc)
    assert [r.member_id for r in first.collect()] == [ids[0]]
    assert first.collect() == segmentation.member_profile_lookup(spark, sf0001).collect()
    one = segmentation.member_profile_lookup(spark, sf0001, ids[len(ids) // 2], saved=loc)
    assert one.count() == 1 and sum("v-" in f for f in one.inputFiles()) == 1
    assert segmentation.member_profile_lookup(spark, sf0001, -5, saved=loc).count() == 0


def test_reports_read_a_saved_table_and_no_raw_activity(spark, sf0001, tmp_path):
    from churnscope.plans import segmentation
    loc = str(tmp_path / "saved")
    segmentation.load_or_build_segments(spark, sf0001, loc)
    fresh = segmentation.segment_counts(spark, sf0001)
    saved = segmentation.segment_counts(spark, "/nowhere", saved=loc)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, fresh.collect()))
    every = segmentation.at_risk_list(spark, "/nowhere", saved=loc, segments=("Champions",), min_prob=0.0)
    assert {r["segment"] for r in every.collect()} == {"Champions"}


def test_ingest_without_a_valid_row(spark, tmp_path):
    from churnscope.plans import preparation
    spark.createDataFrame([(1, 2017, 13)], "member_id bigint, year int, month int").write.parquet(str(tmp_path / "flight_activity.parquet"))
    assert preparation.activity_ingest(spark, str(tmp_path), out=str(tmp_path / "out")).count() == 0


def test_load_or_build_reuses_a_complete_table(spark, sf0001, tmp_path):
    from churnscope.plans import segmentation
    loc = str(tmp_path / "segments")
    built = segmentation.load_or_build_segments(spark, sf0001, loc)
    n = built.count()
    assert len(sinks.committed_versions(spark, loc)) == 1
    again = segmentation.load_or_build_segments(spark, sf0001, loc)
    assert again.count() == n and again.schema == built.schema
    assert len(sinks.committed_versions(spark, loc)) == 1


def test_activity_ingest_writes_year_partitions_and_quarantine(spark, odd_dir, tmp_path):
    from churnscope.plans import preparation

    out = str(tmp_path / "activity")
    valid = preparation.activity_ingest(spark, odd_dir, out=out)
    version = sinks.latest_version(spark, f"{out}/valid")
    folders = sorted(p for p in os.listdir(version.replace("file:", "")) if p.startswith("year="))
    assert folders == ["year=2017", "year=2018"]
    bad = sinks.read_table(spark, f"{out}/quarantine")
    raw = spark.read.parquet(f"{odd_dir}/flight_activity.parquet")
    assert valid.count() + bad.count() == raw.count() and bad.count() > 0
    plan = valid.where("year = 2017")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
