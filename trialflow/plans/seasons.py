"""Jobs over the runs of both seasons (``trial_samples`` and ``followup_samples``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialflow import schema as S
from trialflow.operators import drilling
from trialflow.operators.metrics import run_metrics
from trialflow.operators.sessions import materialize, temporary_steps
from trialflow.plans import files, readings
from trialflow.schema import RUN, SAMPLE_COLUMNS
from trialflow.session import work_dir
from trialflow.sources.run_files import audit_run_files
from trialflow.sources.store import KeyedStore
from trialflow.sources.tables import read_table


def season_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample rows of both seasons; a run in both comes from the later one."""
    return drilling.merge_seasons(read_table(spark, root, "trial_samples"), read_table(spark, root, "followup_samples"))


def season_materials(spark: SparkSession, root: str) -> DataFrame:
    """Material labels of both seasons, as stored."""
    labels = [read_table(spark, root, name).select(*RUN, "material") for name in ("run_materials", "followup_materials")]
    return labels[0].unionByName(labels[1])


def single_materials(labels: DataFrame) -> DataFrame:
    """The material of each run that has exactly one distinct label."""
    found = labels.groupBy(*RUN).agg(F.min("material").alias("material"), F.max("material").alias("_other"))
    return found.filter(F.col("material") == F.col("_other")).drop("_other")


def _of_mode(spark, root, condition):
    cohorts = read_table(spark, root, "cohorts").filter(condition).select("cohort")
    return season_samples(spark, root).join(cohorts, "cohort", "left_semi")


def interval_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Drilling and pause phases of every interval-drilling run."""
    return drilling.interval_cycles(_of_mode(spark, root, F.col("mode") == "interval"))


def specimen_layers(spark: SparkSession, root: str) -> DataFrame:
    """The three layers of every layered specimen, from the feed rate."""
    return drilling.specimen_layers(_of_mode(spark, root, F.col("mode") == "constant_force_layered"))


def drilling_work(spark: SparkSession, root: str) -> DataFrame:
    """Depth and axial work of every run that drilled without lifting."""
    feeds = read_table(spark, root, "cohorts").filter(F.col("mode") != "interval")
    return drilling.drilling_work(season_samples(spark, root), feeds)


def thermal_exposure(spark: SparkSession, root: str, limit_c: float = 47.0) -> DataFrame:
    """How long each run kept its specimen at or above ``limit_c``."""
    return drilling.thermal_exposure(season_samples(spark, root), limit_c)


RUNS = T.StructType(
    [T.StructField(c, T.StringType()) for c in (*RUN, "source", "material")]
    + [T.StructField("n_rows", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("peak_force", "peak_temp", "temp_rise", "onset_s", "stop_s", "drill_time_s")]
)
QUARANTINE = T.StructType(
    [T.StructField("acq_id", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("reason", T.StringType())]
)
BAD_FILES = T.StructType(
    [T.StructField(c, T.StringType()) for c in (*RUN, "path", "layout", "status")] + [T.StructField("missing_columns", T.ArrayType(T.StringType()))]
)


def run_store(spark: SparkSession, out: str) -> dict[str, KeyedStore]:
    """The tables of the run store at ``out``:

    * ``samples`` - the sample rows of all runs, with the run's source
    * ``runs`` - source, material and metrics of each run
    * ``quarantine`` - readings that failed validation, with the reason
    * ``bad_files`` - run files without data or without a needed column
    """
    samples = T.StructType([*S.SAMPLES.fields, T.StructField("source", T.StringType())])
    return {
        "samples": KeyedStore(spark, f"{out}/samples", samples, RUN),
        "runs": KeyedStore(spark, f"{out}/runs", RUNS, RUN),
        "quarantine": KeyedStore(spark, f"{out}/quarantine", QUARANTINE, ["acq_id", "seq"]),
        "bad_files": KeyedStore(spark, f"{out}/bad_files", BAD_FILES, ["path"]),
    }


def refresh_run_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly refresh of the run store at ``out``; returns its table of runs.

    Runs come from run files, raw readings, the later and the earlier season, in
    this order: a run found in several is taken whole from the first.  Only runs, readings
    and files that changed are written, and each table changes in one step.  So the
    same input changes nothing, and a refresh that stops midway leaves every
    table readable for the next one to finish.
    """
    tables = run_store(spark, out or work_dir(spark, "run-store"))
    with temporary_steps(spark):
        captured = read_table(spark, root, "readings"), read_table(spark, root, "acquisitions")
        sources = {
            "file": materialize(files.import_samples(read_table(spark, root, "trial_files"))),
            "readings": materialize(readings.ingest_samples(*captured)),
            "followup": read_table(spark, root, "followup_samples"),
            "trial": read_table(spark, root, "trial_samples"),
        }
        ranked = [rows.select(*RUN, F.struct(F.lit(i).alias("rank"), F.lit(name).alias("source")).alias("found")) for i, (name, rows) in enumerate(sources.items())]
        first = reduce(DataFrame.unionByName, ranked).groupBy(*RUN).agg(F.min("found")["source"].alias("source"))
        every = reduce(DataFrame.unionByName, [rows.select(*SAMPLE_COLUMNS).withColumn("source", F.lit(name)) for name, rows in sources.items()])
        tables["samples"].update(every.join(materialize(first), [*RUN, "source"], "left_semi"), complete=True)

        stored = tables["samples"].read()
        origin = stored.groupBy(*RUN).agg(F.first("source").alias("source"))
        runs = run_metrics(stored).join(origin, RUN).join(single_materials(season_materials(spark, root)), RUN, "left")
        tables["runs"].update(materialize(runs.select(*RUNS.names)), complete=True)
        tables["quarantine"].update(readings.failing_readings(captured[0]), complete=True)
        bad = audit_run_files(read_table(spark, root, "trial_files")).filter(F.col("status") != "ok")
        tables["bad_files"].update(bad, complete=True)
    return tables["runs"].read()
