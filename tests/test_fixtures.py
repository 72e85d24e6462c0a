"""Hand-derived expectations on small files and readings built here.

All rows are made up for the test.
"""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from trialflow import schema as S
from trialflow.operators import sessions as SE
from trialflow.operators import signals as SG

HEADER_A = "Vrijeme (s),Aksijalna sila (N),Temperatura Ch1 (°C),Temperatura Ch2 (°C),Signal OFF Received"
HEADER_B = "Vrijeme (s),Aksijalna sila (N),Posmicna brzina (mm/s),Temperatura Ch1 (°C),Temperatura Ch2 (°C),Signal Received Time"
RUN_A = ["0.0,0.1,,,", "0.5,0.5,,,", "1.0,12.0,,,", "0.9,,22.0,21.0,", "2.0,41.5,,,", "2.5,,30.0,21.5,",
         "3.0,,,,False Signal Received", "3.5,-2.0,,,", "4.0,,36.5,21.0,", "4.5,0.2,,,"]
RUN_B = ["0.0,5.0,,,", "0.5,,24.0,21.0,", "1.0,20.0,,,", "2.0,,,,False Signal Received", "2.5,,28.0,21.0,"]
RUN_C = ["0.1,0.2,,,", "0.5,,,,False Signal Received", "1.0,30.0,,,"]
RUN_R = ["0.0,0.2,,,,", "0.5,38.0,1.5,,,", "0.4,,,23.0,18.0,", "1.0,40.0,,,,", "1.5,39.0,0.75,,,",
         "2.0,,,,,False Signal Received", "2.5,,,35.0,18.5,", "3.0,1.0,0.0,,,"]


def _file(header, lines):
    return ("\r\n".join([header] + lines) + "\r\n").encode("iso-8859-1")


def _files_df(spark, entries):
    when = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(p, when, len(c), bytearray(c)) for p, c in entries]
    return spark.createDataFrame(rows, S.TRIAL_FILES)


@pytest.fixture()
def f1_f2(spark):
    return _files_df(
        spark,
        [
            ("/lab/trials/f1/run_a.csv", _file(HEADER_A, RUN_A)),
            ("/lab/trials/f1/run_b.csv", _file(HEADER_A, RUN_B)),
            ("/lab/trials/f1/run_c.csv", _file(HEADER_A, RUN_C)),
            ("/lab/trials/f2/run_r.csv", _file(HEADER_B, RUN_R)),
            ("/lab/trials/f1/X.CSV", _file(HEADER_A, RUN_A)),
            ("/lab/trials/f1/old/run_a.csv", _file(HEADER_A, RUN_A)),
            ("/lab/trials/f1/notes.txt", b"napomena"),
            ("/lab/trials/f1/empty.csv", b""),
        ],
    )


def _readings(spark, rows):
    return spark.createDataFrame(rows, S.READINGS)


def _t(seconds):
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_calibration_against_the_tare(spark):
    counts = [250000, 250000, -39750000, 750000]
    rows = [("s", i, _t(i), "force", [0, 0, z], None, None) for i, z in enumerate(counts)]
    rows.append(("s", 9, _t(9), "force", [1, 2], None, None))
    got = sorted((r.seq, r.force_n) for r in SG.calibrated_force(_readings(spark, rows)).collect())
    assert got == [(1, 0.0), (2, 40.0), (3, -0.5)]


def test_a_short_first_force_reading_rejects_the_session(spark):
    rows = [("s", 0, _t(0), "force", [1, 2], None, None), ("s", 1, _t(1), "force", [0, 0, 5], None, None)]
    tares = SG.acquisition_tares(_readings(spark, rows)).collect()
    assert [(t.status, t.tare_z) for t in tares] == [("rejected", None)]
    assert SG.calibrated_force(_readings(spark, rows)).count() == 0


def test_feed_frames_decode_as_big_endian_float32(spark):
    frames = ["3FC00000", "42200000", "C0200000", "00000000", "3DCCCCCD", "3FC000", "7FC00000"]
    rows = [("s", i, _t(i), "feed", None, None, bytearray(bytes.fromhex(h))) for i, h in enumerate(frames)]
    got = {r.seq: r.feed_mm_s for r in SG.feed_rate_frames(_readings(spark, rows)).collect()}
    assert got == {0: 1.5, 1: 40.0, 2: -2.5, 3: 0.0, 4: 0.10000000149011612, 6: None}


def test_control_frames(spark):
    frames = ["0100", "0000", "0001", "01"]
    rows = [("s", i, _t(i), "control", None, None, bytearray(bytes.fromhex(h))) for i, h in enumerate(frames)]
    got = sorted((r.seq, r.signal) for r in SG.control_signals(_readings(spark, rows)).collect())
    assert got == [(0, "START"), (1, "STOP")]


def test_signals_in_the_tail_wait_for_it(spark):
    events = [(0, "0000"), (5, "0100"), (20, "0100"), (30, "0000"), (35, "0100"), (50, "0000")]
    rows = [("s", i, _t(t), "control", None, None, bytearray(bytes.fromhex(h))) for i, (t, h) in enumerate(events)]
    runs = SE.run_intervals(SG.control_signals(_readings(spark, rows))).orderBy("opened_at").collect()
    naive = [(r.opened_at, r.closed_at, r.n_starts) for r in runs]
    assert naive == [(_t(11).replace(tzinfo=None), _t(41).replace(tzinfo=None), 2), (_t(41).replace(tzinfo=None), _t(61).replace(tzinfo=None), 1)]
    deferred = sorted((r.seq, r.delay_s) for r in SE.deferred_signals(SG.control_signals(_readings(spark, rows))).collect())
    assert deferred == [(1, 6.0), (4, 6.0)]


def test_feed_values_are_consumed_once(spark):
    rows = [("s", 0, _t(0), "control", None, None, bytearray(b"\x01\x00")), ("s", 1, _t(0.5), "force", [0, 0, 0], None, None)]
    for i, t in enumerate([1, 4, 5, 7]):
        rows.append(("s", 10 + i, _t(t), "force", [0, 0, -1000000], None, None))
    for i, (t, v) in enumerate([(2, "3F800000"), (3, "3FC00000"), (6, "00000000")]):
        rows.append(("s", 20 + i, _t(t), "feed", None, None, bytearray(bytes.fromhex(v))))
    acq = spark.createDataFrame([("s", "rig01", "c", "B", _t(0), None)], S.ACQUISITIONS)
    samples = SE.sample_rows(_readings(spark, rows), acq, ("B",))
    force = [(r.t_s, r.feed_mm_s) for r in samples.filter(F.col("force_n").isNotNull()).orderBy("seq").collect()]
    assert [f for _, f in force] == [None, 1.5, None, 0.0]
    # The regulated clock starts at the first force reading after START (the tare at 0.5 s).
    assert [t for t, _ in force] == [0.5, 3.5, 4.5, 6.5]


def test_validation_reasons_in_order(spark):
    def frame(h):
        return bytearray(bytes.fromhex(h))

    rows = [
        ("s", 0, None, "force", [0, 0, 1], None, None),
        ("s", 1, _t(1), "heartbeat", None, None, None),
        ("s", 2, _t(2), "force", [1, 2], None, None),
        ("s", 3, _t(3), "temp", None, [20.0], None),
        ("s", 4, _t(4), "temp", None, [20.0, float("nan"), 21.0], None),
        ("s", 5, _t(5), "feed", None, None, frame("3FC000")),
        ("s", 6, _t(6), "feed", None, None, frame("7FC00000")),
        ("s", 7, _t(7), "feed", None, None, frame("FF800000")),
        ("s", 8, _t(8), "control", None, None, frame("0001")),
        ("s", 9, _t(9), "control", None, None, frame("0100")),
        ("s", 10, _t(10), "feed", None, None, frame("3FC00000")),
        ("s", 10, _t(10), "feed", None, None, frame("3FC00000")),
    ]
    got = {r.seq: r.reason for r in SG.classify(_readings(spark, rows)).collect()}
    assert got == {
        0: "null_ts", 1: "unknown_kind", 2: "force_short", 3: "temp_short", 4: "temp_nan",
        5: "feed_length", 6: "feed_nan", 7: "feed_nan", 8: "control_frame", 9: None, 10: None,
    }
