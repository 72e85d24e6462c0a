"""Stored tables: de-duplication, validation split and the run upsert."""

import os

from pyspark.sql import functions as F
from trialflow.plans import readings as R
from trialflow.schema import READING_COLUMNS, RUN, SAMPLE_COLUMNS, SAMPLES
from trialflow.sources.store import sample_store
from trialflow.sources.tables import read_table


def _rows(df):
    return sorted(tuple(map(lambda v: tuple(v) if isinstance(v, (list, bytearray)) else v, r)) for r in df.collect())


def test_dedupe_keeps_every_distinct_reading_once(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    got = R.dedupe_readings(spark, root, out=str(tmp_path / "distinct"))
    assert got.count() == got.select("acq_id", "seq").distinct().count()
    original = read_table(spark, root, "readings")
    cols = READING_COLUMNS
    # Same set of distinct rows (arrays and bytes compared as text).
    def as_text(df):
        return df.select(*[F.col(c).cast("string") if c in ("counts", "temps", "payload") else F.col(c) for c in cols])
    assert as_text(original).distinct().exceptAll(as_text(got)).count() == 0
    assert as_text(got).exceptAll(as_text(original).distinct()).count() == 0


def test_validation_splits_every_reading_once(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    out = str(tmp_path / "checked")
    bad = R.quarantine_readings(spark, root, out=out)
    clean = spark.read.parquet(f"{out}/clean")
    distinct = read_table(spark, root, "readings").select("acq_id", "seq").distinct()
    both = clean.select("acq_id", "seq").unionByName(bad.select("acq_id", "seq"))
    assert both.count() == distinct.count()
    assert both.distinct().count() == distinct.count()


def test_upsert_replaces_whole_runs_and_is_idempotent(spark, tmp_path):
    samples = sample_store(spark, str(tmp_path / "samples"))
    old = spark.createDataFrame(
        [("c", "r1", i, float(i), 1.0, None, None, None, False) for i in range(5)]
        + [("c", "r2", i, float(i), 2.0, None, None, None, False) for i in range(3)],
        SAMPLES,
    )
    assert samples.update(old)
    new = spark.createDataFrame([("c", "r1", i, float(i), 9.0, None, None, None, False) for i in range(2)], SAMPLES)
    assert samples.update(new)
    once = _rows(samples.read())
    assert not samples.update(new)
    assert once == _rows(samples.read())
    r1 = [r for r in once if r[1] == "r1"]
    r2 = [r for r in once if r[1] == "r2"]
    assert [r[4] for r in r1] == [9.0, 9.0]
    assert [r[4] for r in r2] == [2.0, 2.0, 2.0]
    # As the whole table, the new rows also remove the other run.
    assert samples.update(new, complete=True) and _rows(samples.read()) == r1
