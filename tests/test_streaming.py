"""Streaming jobs give the batch result however the readings are split into
micro-batches, and a restart from the checkpoint neither loses nor repeats
rows."""

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from trialflow.functions.values import micros
from trialflow.operators import run_values as RV
from trialflow.operators import signals as SG
from trialflow.plans import readings as batch
from trialflow.sources.tables import read_table
from trialflow.streaming import jobs, run_ingest

N_FILES = 3


@pytest.fixture(scope="module")
def split_input(data_root):
    """The dirty readings table cut into shuffled files: two now, one later."""
    root = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(root, "readings.parquet"))
    order = np.random.default_rng(7).permutation(table.num_rows)
    parts = np.array_split(order, N_FILES)
    staged = tempfile.mkdtemp(prefix="trialflow-parts-")
    for i, idx in enumerate(parts):
        pq.write_table(table.take(pa.array(idx)), os.path.join(staged, f"part-{i}.parquet"))
    return root, staged


@pytest.fixture(scope="module")
def chronological_input(data_root):
    """The dirty readings cut by time: later files only touch later runs."""
    root = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(root, "readings.parquet"))
    frame = table.to_pandas()
    order = np.argsort(frame["ts"].fillna(frame["ts"].min()).values, kind="stable")
    parts = np.array_split(order, N_FILES)
    staged = tempfile.mkdtemp(prefix="trialflow-chrono-")
    for i, idx in enumerate(parts):
        pq.write_table(table.take(pa.array(idx)), os.path.join(staged, f"part-{i}.parquet"))
    return root, staged


def _run_twice(job, spark, root, staged):
    """Run ``job`` on the first files, then restart it after the rest arrive."""
    source = tempfile.mkdtemp(prefix="trialflow-source-")
    out = tempfile.mkdtemp(prefix="trialflow-out-")
    for i in range(N_FILES - 1):
        shutil.copy(os.path.join(staged, f"part-{i}.parquet"), source)
    job(spark, root, out=out, source=source, files_per_batch=1)
    shutil.copy(os.path.join(staged, f"part-{N_FILES - 1}.parquet"), source)
    return job(spark, root, out=out, source=source, files_per_batch=1)


def _check(got, want, key_len):
    cols = want.columns
    assert_same_rows(spark_rows(got.select(*cols), cols), spark_rows(want, cols), key_len)


def test_stream_thinned_equals_batch(spark, split_input):
    root, staged = split_input
    _check(_run_twice(jobs.stream_thinned_readings, spark, root, staged), batch.thin_readings(spark, root), 2)


def test_stream_quarantine_equals_batch(spark, split_input):
    root, staged = split_input
    want = SG.classify(read_table(spark, root, "readings")).filter(F.col("reason").isNotNull())
    _check(_run_twice(jobs.stream_quarantine, spark, root, staged), want.select("acq_id", "seq", "kind", "reason"), 2)


def test_stream_run_intervals_equals_batch(spark, split_input):
    root, staged = split_input
    _check(_run_twice(jobs.stream_run_intervals, spark, root, staged), batch.run_intervals(spark, root), 2)


def test_stream_ingest_equals_batch(spark, split_input):
    root, staged = split_input
    want = batch.ingest_samples(read_table(spark, root, "readings"), read_table(spark, root, "acquisitions"))
    _check(_run_twice(jobs.stream_ingest, spark, root, staged), want, 3)


def test_stream_ingest_in_time_order_equals_batch(spark, chronological_input):
    root, staged = chronological_input
    want = batch.ingest_samples(read_table(spark, root, "readings"), read_table(spark, root, "acquisitions"))
    _check(_run_twice(jobs.stream_ingest, spark, root, staged), want, 3)


def test_stream_run_metrics_equals_batch(spark, split_input):
    root, staged = split_input
    want = RV.closed_run_metrics(read_table(spark, root, "readings"), read_table(spark, root, "acquisitions"))
    _check(_run_twice(jobs.stream_run_metrics, spark, root, staged), want, 1)


def test_stream_cohort_report_equals_batch(spark, split_input):
    root, staged = split_input
    want = RV.cohort_means(
        RV.closed_run_metrics(read_table(spark, root, "readings"), read_table(spark, root, "acquisitions"))
    )
    _check(_run_twice(jobs.stream_cohort_report, spark, root, staged), want, 1)


def test_stream_force_feed_equals_batch(spark, split_input):
    root, staged = split_input
    force = SG.calibrated_force(SG.distinct_readings(read_table(spark, root, "readings")))
    period = 15_380
    want = (
        force.groupBy("acq_id", (F.floor(micros("ts") / period) * period).alias("_w"))
        .agg(F.max_by("force_n", F.struct("ts", "seq")).alias("force_n"))
        .select("acq_id", F.timestamp_micros("_w").alias("window_start"), F.col("force_n").cast("float").alias("force_n"))
    )
    _check(_run_twice(jobs.stream_force_feed, spark, root, staged), want, 2)


def test_stream_minute_counts_equals_batch(spark, split_input):
    root, staged = split_input
    rows = SG.timed(SG.distinct_readings(read_table(spark, root, "readings")))
    rigs = read_table(spark, root, "acquisitions").select("acq_id", "rig")
    kind = F.col("kind")
    minute = F.timestamp_micros(F.floor(micros("ts") / 60_000_000) * 60_000_000)
    want = rows.join(rigs, "acq_id", "left").groupBy("rig", minute.alias("minute_start")).agg(
        *[F.count(F.when(kind == k, 1)).alias(f"n_{k}") for k in ("force", "temp", "feed", "control")],
        F.count(F.when(~F.coalesce(kind.isin("force", "temp", "feed", "control"), F.lit(False)), 1)).alias("n_other"),
    )
    _check(_run_twice(jobs.stream_rig_minute_counts, spark, root, staged), want, 2)


def test_stream_ingest_keeps_untouched_runs(spark, data_root):
    """A session whose later run arrives in a later batch: the earlier run's
    rows are kept from the first batch, and the result equals the batch ingest."""
    root = os.path.join(data_root, "sf0.01")
    runs = batch.run_intervals(spark, root)
    session = runs.groupBy("acq_id").count().orderBy(F.col("count").desc(), "acq_id").first()["acq_id"]
    second_open = runs.filter(F.col("acq_id") == session).orderBy("opened_at").collect()[1]["opened_at"]
    readings = pq.read_table(os.path.join(root, "readings.parquet")).to_pandas()
    readings = readings[readings["acq_id"] == session]
    cut = pd.Timestamp(second_open).tz_localize("UTC")
    early = readings[readings["ts"].isna() | (readings["ts"] < cut)]
    late = readings[readings["ts"].notna() & (readings["ts"] >= cut)]
    staged = tempfile.mkdtemp(prefix="trialflow-twoparts-")
    for i, part in enumerate([early, late]):
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), os.path.join(staged, f"part-{i}.parquet"))
    source = tempfile.mkdtemp(prefix="trialflow-source-")
    out = tempfile.mkdtemp(prefix="trialflow-out-")
    shutil.copy(os.path.join(staged, "part-0.parquet"), source)
    jobs.stream_ingest(spark, root, out=out, source=source, files_per_batch=1)
    shutil.copy(os.path.join(staged, "part-1.parquet"), source)
    got = jobs.stream_ingest(spark, root, out=out, source=source, files_per_batch=1)
    one = read_table(spark, root, "readings").filter(F.col("acq_id") == session)
    want = batch.ingest_samples(one, read_table(spark, root, "acquisitions"))
    _check(got, want, 3)
    rebuilt = run_ingest.derived_table(spark, out).written(1).select("run_id").distinct()
    assert 0 < rebuilt.count() < got.select("run_id").distinct().count()
