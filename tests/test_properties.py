"""Property checks on random inputs built here (made up for the test):
run intervals equal a sequential walk of the control loop, the feed latch
uses each value at most once, and results do not depend on input order or
partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialflow import schema as S
from trialflow.functions.values import micros
from trialflow.operators import sessions as SE
from trialflow.operators import signals as SG

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))

# Signals cluster around hour borders, where per-hour running values meet.
signal_lists = st.lists(
    st.builds(
        lambda hour, offset, start: ((hour + 1) * 3_600_000_000 + offset, start),
        st.integers(min_value=0, max_value=3),
        st.integers(min_value=-30_000_000, max_value=30_000_000),
        st.booleans(),
    ),
    min_size=1,
    max_size=14,
)


def _control_rows(events):
    rows = []
    for i, (us, start) in enumerate(events):
        payload = bytearray(b"\x01\x00" if start else b"\x00\x00")
        rows.append(("s", i, BASE + dt.timedelta(microseconds=us), "control", None, None, payload))
    return rows


def fold_signals(us, starts, tail_us: int):
    """The logger's control loop over signals in (ts, seq) order: returns
    ``[(open_us, stop_us or None, n_starts)]``."""
    runs, prev_e, prev_stop, current = [], None, False, None
    for t, is_start in zip(us, starts):
        e = t if prev_e is None else max(t, prev_e + (tail_us if prev_stop else 0))
        if is_start:
            if current is None:
                current = [e, None, 1]
                runs.append(current)
            else:
                current[2] += 1
        elif current is not None:
            current[1] = e
            current = None
        prev_e, prev_stop = e, not is_start
    return runs


@SETTINGS
@given(events=signal_lists, parts=st.integers(min_value=1, max_value=5))
def test_run_intervals_equal_the_control_loop(spark, events, parts):
    rows = spark.createDataFrame(_control_rows(events), S.READINGS).repartition(parts)
    got = sorted(
        (r.o, r.s, r.n_starts)
        for r in SE.run_intervals(SG.control_signals(rows))
        .select(micros("opened_at").alias("o"), micros("stop_at").alias("s"), "n_starts")
        .collect()
    )
    base = int(BASE.timestamp() * 1_000_000)
    ordered = sorted(((base + us, i, start) for i, (us, start) in enumerate(events)))
    want = sorted(
        (o, s, n) for o, s, n in fold_signals([u for u, _, _ in ordered], [b for _, _, b in ordered], 11_000_000)
    )
    assert got == want


@SETTINGS
@given(
    kinds=st.lists(st.tuples(st.integers(min_value=1, max_value=50_000_000), st.booleans()), min_size=1, max_size=30),
    parts=st.integers(min_value=1, max_value=4),
)
def test_feed_latch_uses_each_value_at_most_once(spark, kinds, parts):
    force, feed = [], []
    for i, (us, is_force) in enumerate(kinds):
        if is_force:
            force.append(("r", i, us))
        else:
            feed.append(("r", i, us, float(i)))
    f = spark.createDataFrame(force, "run_id string, seq bigint, _us bigint").repartition(parts)
    d = spark.createDataFrame(feed, "run_id string, seq bigint, _us bigint, feed_mm_s double").repartition(parts)
    got = {r.seq: r.feed_mm_s for r in SE.feed_latch(f, d, bucket_s=5.0).collect()}
    # Sequential walk: a force row takes the last value since the previous force row.
    latch, want = None, {}
    for us, seq, kind, value in sorted([(u, s, 0, None) for _, s, u in force] + [(u, s, 1, v) for _, s, u, v in feed]):
        if kind == 1:
            latch = value
        else:
            want[seq] = latch
            latch = None
    assert got == want
    used = [v for v in got.values() if v is not None]
    assert len(used) == len(set(used))


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "b"]),
            st.integers(min_value=0, max_value=40),
            st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
        ),
        min_size=1,
        max_size=40,
    ),
    bucket=st.integers(min_value=1, max_value=15),
)
def test_bucketed_scans_equal_plain_scans(spark, rows, bucket):
    """Row numbers, last-value carries and running maxima computed per
    (key, bucket) with carried summaries equal a plain ordered walk."""
    from trialflow.operators.ordered import carry_last, number_rows, running_max

    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t bigint, i bigint, v bigint").withColumn(
        "_b", (F.col("t") / bucket).cast("bigint")
    )
    df = number_rows(df, ["k"], "_b", ["t", "i"], "pos")
    df = carry_last(df, ["k"], "_b", ["t", "i"], "v", "prev")
    df = carry_last(df, ["k"], "_b", ["t", "i"], "v", "next", reverse=True)
    df = running_max(df, ["k"], "_b", ["t", "i"], "v", "mx")
    got = {r.i: (r.pos, r.prev, r.next, r.mx) for r in df.collect()}
    want = {}
    for key in {"a", "b"}:
        seq = sorted((t, i, v) for k, t, i, v in data if k == key)
        for pos, (t, i, v) in enumerate(seq):
            before = [x[2] for x in seq[:pos] if x[2] is not None]
            after = [x[2] for x in seq[pos + 1 :] if x[2] is not None]
            want[i] = (pos, before[-1] if before else None, after[0] if after else None, max(before) if before else None)
    assert got == want


def test_run_metrics_ignore_input_order_and_partitioning(spark, data_root):
    """Per-run metrics depend on seq, not on how rows arrive or are split."""
    import os

    from tests.compare import assert_same_rows, spark_rows
    from trialflow.operators.metrics import run_metrics
    from trialflow.sources.tables import read_table

    samples = read_table(spark, os.path.join(data_root, "odd"), "trial_samples")
    plain = run_metrics(samples)
    shuffled = run_metrics(samples.orderBy(F.rand(5)).repartition(7))
    cols = plain.columns
    assert_same_rows(spark_rows(shuffled, cols), spark_rows(plain, cols), key_len=2)
