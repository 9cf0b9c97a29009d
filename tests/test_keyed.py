"""Tables kept current by key write only the buckets that a change touches."""

import os

from churnscope.sources import keyed, sinks

SCHEMA = "id long, v string"


def files(location):
    return {os.path.join(d, f) for d, _, names in os.walk(location) for f in names if f.endswith(".parquet")}


def content(spark, location):
    return {r.id: r.v for r in keyed.read(spark, location).collect()}


def test_changes_rewrite_only_their_buckets(spark, tmp_path):
    loc = str(tmp_path / "t")
    assert keyed.read(spark, loc) is None
    rows = {k: "a" for k in range(200)} | {None: "none"}
    assert len(keyed.upsert(spark.createDataFrame(list(rows.items()), SCHEMA), loc, "id", 16)) == 16
    first = files(loc)
    touched = keyed.upsert(spark.createDataFrame([(7, "b")], SCHEMA), loc, "id")
    assert len(touched) == 1 and len(files(loc) - first) == 1 and first <= files(loc)
    assert content(spark, loc) == rows | {7: "b"}
    for _ in range(2):  # a replayed change
        keyed.upsert(spark.createDataFrame([(7, "c"), (900, "new"), (None, "set")], SCHEMA), loc, "id")
        assert content(spark, loc) == rows | {7: "c", 900: "new", None: "set"}
        assert keyed.read(spark, loc).count() == 202
    assert keyed.upsert(spark.createDataFrame([], SCHEMA), loc, "id") == []


def test_a_stopped_change_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    loc = str(tmp_path / "t")
    keyed.upsert(spark.createDataFrame([(1, "a"), (2, "a")], SCHEMA), loc, "id", 4)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "write_text", stop)
        try:
            keyed.upsert(spark.createDataFrame([(1, "b")], SCHEMA), loc, "id")
        except KeyboardInterrupt:
            pass
    assert content(spark, loc) == {1: "a", 2: "a"}


def test_folders_that_no_recent_version_names_go(spark, tmp_path):
    loc = str(tmp_path / "t")
    for n in range(sinks.KEPT_SNAPSHOTS + 3):
        keyed.upsert(spark.createDataFrame([(1, str(n))], SCHEMA), loc, "id", 4)
    assert content(spark, loc) == {1: str(n)} and len(files(loc)) == sinks.KEPT_SNAPSHOTS
