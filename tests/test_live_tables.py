"""Live tables change with every micro-batch and open only the days they need.  The
readings are made up for the test."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.test_replay import START, STOP, _control, _force, _t
from trialflow import schema as S
from trialflow.streaming import jobs, run_ingest

DAY = 86_400


@pytest.fixture()
def live(spark, scratch_dir):
    """A lab folder with one session, and a way to bring in readings of a running job."""
    root, source = os.path.join(scratch_dir, "lab"), os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    spark.createDataFrame([("s", "rig01", "c", "A", _t(0), None)], S.ACQUISITIONS).write.parquet(f"{root}/acquisitions.parquet")
    started = []

    def start(job):
        out = os.path.join(scratch_dir, "out")
        job(spark, root, out=out, source=source, trigger={"processingTime": "0 seconds"})
        started.append(spark.streams.active[0])
        return out

    def bring(rows):
        spark.createDataFrame(rows, S.READINGS).coalesce(1).write.mode("append").parquet(source)
        started[0].processAllAvailable()

    yield start, bring
    for query in started:
        query.stop()


def test_force_feed_grows_and_late_tares_correct_it(spark, live):
    start, bring = live
    out = start(jobs.stream_force_feed)
    feed = lambda: [round(r.force_n, 3) for r in jobs.force_feed(spark, out).orderBy("window_start").collect()]
    bring([_force(5, 1, 0), _force(6, 2, -1_000_000)])
    assert feed() == [1.0]
    bring([_force(7, 3, -2_000_000)])
    assert feed() == [1.0, 2.0]
    bring([_force(1, 0, 500_000), _force(8, 4, -3_000_000)])  # the first reading arrives late
    assert feed() == [0.5, 1.5, 2.5, 3.5]


def test_cohort_report_changes_as_runs_close_and_change(spark, live):
    start, bring = live
    out = start(jobs.stream_cohort_report)
    report = lambda: [(r.n_runs, r.avg_max_force) for r in jobs.live_cohort_report(spark, out).collect()]
    bring([_force(1, 0, 0), _control(2, 1, START), _force(3, 2, -2_000_000)])
    assert report() == []
    bring([_control(4, 5, STOP)])
    assert report() == [(1, 2.0)]
    bring([_force(5, 3, -4_000_000), _control(6, 60, START), _force(7, 61, -1_000_000), _control(8, 70, STOP)])
    assert report() == [(2, 2.5)]


def test_todays_runs_open_only_todays_files(spark, scratch_dir):
    """Files of the first day are spoilt, so a job that opened them would fail."""
    acquisitions = spark.createDataFrame([("s", "rig01", "c", "A", _t(0), None)], S.ACQUISITIONS)

    def bring(batch_id, rows):
        run_ingest.process_batch(spark, spark.createDataFrame(rows, S.READINGS), batch_id, scratch_dir, acquisitions)

    def run(seq, t):
        return [_control(seq, t, START), _force(seq + 1, t + 1, -1_000_000), _control(seq + 2, t + 5, STOP)]

    bring(0, [_force(0, 0, 0), *run(1, 10)])
    bring(1, run(11, DAY + 10))
    spoilt = [p for p in glob.glob(f"{scratch_dir}/**/*.parquet", recursive=True) if f"day={int(_t(0).timestamp()) // DAY}/" in p]
    assert {os.path.relpath(p, scratch_dir).split("/")[0] for p in spoilt} == {"landing", "signals"}
    for path in spoilt:
        with open(path, "wb") as file:
            file.write(b"spoilt")
    bring(2, run(21, DAY + 100))
    samples = run_ingest.stored_samples(spark, scratch_dir)
    assert samples.groupBy("run_id").agg(F.count("*")).count() == 3 and samples.count() == 6


def test_landed_readings_hold_only_what_runs_use(spark, scratch_dir):
    acquisitions = spark.createDataFrame([("s", "rig01", "c", "A", _t(0), None)], S.ACQUISITIONS)
    temps = ("s", 3, _t(13), "temp", None, [float(i) for i in range(9)], None)
    rows = [("s", 0, _t(0), "force", [7, 8, 0, 9, 9, 9], None, None), _control(1, 10, START), _force(2, 12, -1_000_000), temps, _control(4, 20, STOP)]
    # Copies of a reading count once.
    run_ingest.process_batch(spark, spark.createDataFrame(rows + rows, S.READINGS), 0, scratch_dir, acquisitions)
    landed = {r.seq: r for r in spark.read.parquet(f"{scratch_dir}/landing").collect()}
    assert landed[0].counts == [None, None, 0] and landed[3].temps == [None, 1.0, 2.0]
    samples = run_ingest.stored_samples(spark, scratch_dir).orderBy("seq").collect()
    assert [(r.seq, r.force_n, r.temp_ch1_c, r.temp_ch2_c, r.is_stop) for r in samples] == [
        (0, 1.0, None, None, False), (1, None, 1.0, 2.0, False), (2, None, None, None, True)
    ]


def test_thinning_keeps_no_state(spark, live):
    start, bring = live
    out = start(jobs.stream_thinned_readings)
    bring([_force(2, 1, 1), _force(3, 1.004, 2)])
    bring([_force(4, 1.006, 3), _force(5, 0.5, 4)])
    assert sorted(r.seq for r in jobs.thinned_readings(spark, out).collect()) == [4, 5]
    assert spark.streams.active[0].lastProgress["stateOperators"] == []
