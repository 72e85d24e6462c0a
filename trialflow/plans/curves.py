"""Series, profiles and cross-material comparisons of sample rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialflow.operators import labels as L
from trialflow.operators import series
from trialflow.operators.metrics import clean_samples
from trialflow.schema import RUN
from trialflow.sources.tables import read_table

DEFAULT_SETPOINT_N = 40.0


def _samples(spark, root):
    return read_table(spark, root, "trial_samples")


def channel_series(spark: SparkSession, root: str) -> DataFrame:
    """One long-form row per non-null value of each channel of every sample row."""
    return series.channel_series(_samples(spark, root))


def trimmed_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each run's rows up to its common temperature horizon (runs with an empty temperature channel give none)."""
    return series.trim_to_horizon(_samples(spark, root))


def cut_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each run's rows up to its first stop marker; runs without a marker stay whole."""
    return series.cut_at_breakthrough(_samples(spark, root))


def align_channels(spark: SparkSession, root: str) -> DataFrame:
    """Each force row with the latest specimen and room temperature known at its time."""
    return series.align_channels(_samples(spark, root))


def force_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes of more than 0.1 s between consecutive force samples of a run."""
    return series.force_gaps(_samples(spark, root))


def run_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Shared and separate display ranges per run over horizon-trimmed rows."""
    return series.value_envelope(series.trim_to_horizon(_samples(spark, root)))


def label_runs(spark: SparkSession, root: str) -> DataFrame:
    """Existing runs with each of their distinct materials and their row counts."""
    return L.label_runs(_samples(spark, root), read_table(spark, root, "run_materials"))


def _profile(spark, root, layout, channels, separate: bool, setpoint: bool) -> DataFrame:
    cohorts = read_table(spark, root, "cohorts").filter(F.col("layout") == layout)
    cohorts = cohorts.select("cohort", "setpoint_n")
    samples = clean_samples(_samples(spark, root)).join(cohorts.select("cohort"), on="cohort")
    # Horizon, breakthrough and ranges are found per run and joined to its rows once.
    within = F.col("t_s") <= F.col("horizon_s")
    per_run = series.value_envelope(
        samples.join(series.run_horizons(samples), on=RUN).filter(within), keep=["horizon_s", "breakthrough_s"]
    )
    prefix = "sep_" if separate else ""
    ranges = [F.col(f"{prefix}{c}").alias(c) for c in ("force_lo", "force_hi", "temp_lo", "temp_hi")]
    per_run = per_run.select(*RUN, "horizon_s", "breakthrough_s", *ranges)
    if setpoint:
        setpoints = cohorts.withColumn("setpoint_n", F.coalesce(F.col("setpoint_n"), F.lit(DEFAULT_SETPOINT_N)))
        per_run = per_run.join(setpoints, on="cohort")
    extra = ["breakthrough_s", *(["setpoint_n"] if setpoint else []), "force_lo", "force_hi", "temp_lo", "temp_hi"]
    rows = samples.join(per_run, on=RUN).filter(within).select(*RUN, "seq", "t_s", *channels, *extra)
    return series.channel_series(rows, channels, extra)


def constant_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile data of every constant-feed run: force and both temperatures up
    to the common horizon, breakthrough time and shared display ranges."""
    return _profile(spark, root, "A", ["force_n", "temp_ch1_c", "temp_ch2_c"], separate=False, setpoint=False)


def regulated_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile data of every force-regulated run, with feed rate, setpoint and
    separate display ranges."""
    return _profile(
        spark, root, "B", ["force_n", "feed_mm_s", "temp_ch1_c", "temp_ch2_c"], separate=True, setpoint=True
    )


def _compare(spark, root, value: str, cut: bool) -> DataFrame:
    samples = _samples(spark, root)
    rows = series.cut_at_breakthrough(samples) if cut else clean_samples(samples)
    rows = rows.filter(F.col(value).isNotNull()).select(*RUN, "seq", "t_s", value)
    return L.attach_labels(rows, read_table(spark, root, "run_materials")).select(
        "material", *RUN, "seq", "t_s", value
    )


def compare_force(spark: SparkSession, root: str) -> DataFrame:
    """Force curves of labelled runs stacked by material, whole runs."""
    return _compare(spark, root, "force_n", cut=False)


def compare_force_cut(spark: SparkSession, root: str) -> DataFrame:
    """Force curves of labelled runs by material, each cut at its first stop marker."""
    return _compare(spark, root, "force_n", cut=True)


def compare_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Specimen temperature curves of labelled runs stacked by material, whole runs."""
    return _compare(spark, root, "temp_ch1_c", cut=False)


def compare_temperature_cut(spark: SparkSession, root: str) -> DataFrame:
    """Specimen temperature curves of labelled runs by material, each cut at its first stop marker."""
    return _compare(spark, root, "temp_ch1_c", cut=True)

