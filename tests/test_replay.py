"""Live ingest gives the batch result when a micro-batch stops half-way and runs
again.  The readings are made up for the test."""

import datetime as dt
import os

import pytest

from tests.compare import assert_same_rows, spark_rows
from trialflow import schema as S
from trialflow.operators import sessions as SE
from trialflow.sources.snapshots import SnapshotTable
from trialflow.streaming import live_runs, run_ingest

START, STOP = bytearray(b"\x01\x00"), bytearray(b"\x00\x00")


def _t(seconds):
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def _control(seq, t, payload):
    return ("s", seq, _t(t), "control", None, None, payload)


def _force(seq, t, z):
    return ("s", seq, _t(t), "force", [0, 0, z], None, None)


#: Two runs; the second batch brings an earlier first force reading (the tare)
#: and a late reading of the first run.
FIRST = [_force(2, 1, 0), _control(3, 2, START), _force(4, 3, -1_000_000), _control(5, 5, STOP)]
SECOND = [_force(1, 0, 500_000), _force(6, 4, -2_000_000), _control(7, 30, START), _force(8, 31, -3_000_000), _control(9, 40, STOP)]


@pytest.mark.parametrize("writes", [1, 2, 3, 4, 5, 6])
def test_replayed_batch_equals_batch_ingest(spark, scratch_dir, monkeypatch, writes):
    frame = lambda rows: spark.createDataFrame(rows, S.READINGS)
    acquisitions = spark.createDataFrame([("s", "rig01", "c", "A", _t(0), None)], S.ACQUISITIONS)
    out = os.path.join(scratch_dir, "live")
    run_ingest.process_batch(spark, frame(FIRST), 0, out, acquisitions)

    done = []

    def stopping(write):
        def stop_after(*args, **kwargs):
            write(*args, **kwargs)
            done.append(args)
            if len(done) == writes:
                raise RuntimeError("stopped")

        return stop_after

    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "append", stopping(SnapshotTable.append))
        patch.setattr(live_runs, "land", stopping(live_runs.land))
        with pytest.raises(RuntimeError, match="stopped"):
            run_ingest.process_batch(spark, frame(SECOND), 1, out, acquisitions)
    run_ingest.process_batch(spark, frame(SECOND), 1, out, acquisitions)

    want = SE.sample_rows(frame(FIRST + SECOND), acquisitions, ("A",)).select(*S.SAMPLE_COLUMNS)
    got = run_ingest.stored_samples(spark, out)
    assert want.count() == 5
    assert_same_rows(spark_rows(got, S.SAMPLE_COLUMNS), spark_rows(want, S.SAMPLE_COLUMNS), 3)


@pytest.mark.parametrize("layout", ["A", "B"])
def test_two_starts_in_one_tail_give_one_marker(spark, scratch_dir, layout):
    rows = [_force(0, -1, 0), _control(1, 0, STOP), _control(2, 3, START), _control(3, 5, START), _force(4, 20, -1), _control(5, 30, STOP)]
    readings = spark.createDataFrame(rows, S.READINGS)
    acquisitions = spark.createDataFrame([("s", "rig01", "c", layout, _t(0), None)], S.ACQUISITIONS)
    assert SE.sample_rows(readings, acquisitions, (layout,)).where("is_stop").count() == 1
    run_ingest.process_batch(spark, readings, 0, scratch_dir, acquisitions)
    assert run_ingest.stored_samples(spark, scratch_dir).where("is_stop").count() == 1
