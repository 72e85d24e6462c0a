"""The distributed ingest equals a sequential walk through each session."""

import glob
import os

import pandas as pd
import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.sequential_logger import ingest as sequential_ingest
from trialflow.plans.readings import ingest_regulated, ingest_samples
from trialflow.schema import SAMPLE_COLUMNS
from trialflow.session import checkpoint_root
from trialflow.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_sequential_loggers(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    readings = pd.read_parquet(os.path.join(root, "readings.parquet"))
    acquisitions = pd.read_parquet(os.path.join(root, "acquisitions.parquet"))
    want = sequential_ingest(readings, acquisitions)
    got = ingest_samples(read_table(spark, root, "readings"), read_table(spark, root, "acquisitions"))
    assert_same_rows(spark_rows(got, SAMPLE_COLUMNS), want, key_len=3)


def test_ingest_leaves_no_copy_of_the_readings(spark, data_root, tmp_path):
    steps = lambda: set(glob.glob(f"{checkpoint_root(spark)}/trialflow/step-*"))
    before = steps()
    rows = ingest_regulated(spark, os.path.join(data_root, "odd"), out=str(tmp_path / "samples"))
    assert steps() == before and rows.count() > 0
