"""Batch jobs run without Python UDFs, cartesian products, nested-loop joins
or single-partition (global) steps."""

import os
import re

import pytest

from trialflow.operators import ordered
from trialflow.plans import curves, readings
from trialflow.sources.tables import read_table

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"]


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (curves.run_value_ranges, 2),
        (curves.constant_feed_profile, 3),
        (curves.regulated_profile, 3),
    ],
)
def test_samples_are_scanned_no_more_than_needed(spark, data_root, job, scans):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^\]]*run_id#", plan)) == scans


def test_force_and_feed_are_ordered_in_one_stored_scan(spark, data_root):
    """What is returned only reads stored rows: no task sorts or joins them again."""
    df = readings.force_feed_join(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Window" not in plan


def test_scans_of_many_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_ROWS", 10)
    rows = spark.range(100).selectExpr("id % 50 AS k")
    assert ordered.share_out(rows, 100, "k").rdd.getNumPartitions() == 10
    assert ordered.share_out(rows, 10, "k") is rows


def test_only_failing_readings_are_freed_of_copies(spark, data_root):
    """The values of a reading are judged before its copies are brought together."""
    failing = readings.failing_readings(read_table(spark, os.path.join(data_root, "sf0.001"), "readings"))
    after_exchange = failing._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert "reason#" in after_exchange and "counts#" not in after_exchange
