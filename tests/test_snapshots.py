"""Snapshot tables: merging layers, repeated micro-batches, writers that stop midway."""

import os

import pytest
from pyspark.sql import types as T

from trialflow.sources import snapshots
from trialflow.sources.snapshots import SnapshotTable, added, greatest, newest

ROWS = T.StructType([T.StructField("key", T.StringType()), T.StructField("t", T.LongType()), T.StructField("n", T.LongType())])


@pytest.fixture()
def table(spark, scratch_dir):
    def make(merge):
        made = SnapshotTable(spark, scratch_dir, ROWS, merge)
        made.add = lambda rows, batch=None: made.append(spark.createDataFrame(rows, ROWS), batch)
        made.rows = lambda **kw: sorted(tuple(r) for r in made.read(**kw).collect())
        return made

    return make


def test_new_rows_replace_a_whole_key(table):
    t = table(newest("key"))
    assert t.rows() == []
    t.add([("a", 1, 1), ("a", 2, 1), ("b", 1, 1)], 0)
    t.add([("a", 9, 2)], 1)
    assert t.rows() == [("a", 9, 2), ("b", 1, 1)]
    assert t.rows(before=1) == [("a", 1, 1), ("a", 2, 1), ("b", 1, 1)]
    t.add([("b", 7, 3)], 1)  # the same micro-batch again
    assert t.rows() == [("a", 1, 1), ("a", 2, 1), ("b", 7, 3)]


@pytest.mark.parametrize(
    ("merge", "want"),
    [(greatest(["key"], ["t"]), [("a", 29, 10), ("b", 5, 1)]), (added("key"), [("a", 435, 300), ("b", 5, 1)]), (newest("key"), [("a", 0, 10), ("b", 5, 1)])],
)
def test_merging_layers_keeps_the_result(table, merge, want):
    t = table(merge)
    t.add([("b", 5, 1)], 0)
    for i in range(30):
        t.compact(before=i + 1)
        t.add([("a", 29 - i, 10)], i + 1)
        assert len(t._current()[1]) <= snapshots.MOST_LAYERS + 1
    assert t.rows() == want
    folders = sum(len(os.listdir(os.path.join(t.path, d))) for d in os.listdir(t.path) if d.startswith("layer="))
    assert folders < 20  # replaced layers are gone
    assert len([n for n in os.listdir(f"{t.path}/_snapshots") if n.isdigit()]) <= 2


def test_a_write_that_stops_midway_changes_nothing(table, monkeypatch):
    t = table(newest("key"))
    t.add([("a", 1, 1)])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            t.add([("a", 2, 2), ("b", 2, 2)])
    assert t.rows() == [("a", 1, 1)]
    t.add([("b", 3, 3)])
    assert t.rows() == [("a", 1, 1), ("b", 3, 3)]
