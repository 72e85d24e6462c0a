"""Per-run values computed straight from raw readings (no sample rows):
used where results must be ready when a run closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.functions.values import exact_decimal, half_even_2, micros
from trialflow.operators import sessions as SE
from trialflow.operators import signals as SG

CONTACT_THRESHOLD_N = 0.5


def closed_run_metrics(readings: DataFrame, acquisitions: DataFrame, tail_s: float = SE.TAIL_S) -> DataFrame:
    """One row per closed run: peak force, contact onset time, drilling time,
    peak specimen temperature and temperature rise.

    Force is calibrated against the session tare (rejected sessions give no
    force); temperatures are the thermocouple slots; membership is the run
    interval.  Onset is the first force reading by (ts, seq) above the
    threshold; drilling time is null without onset or when onset is after
    the stop signal; the rise is measured from the first temperature reading
    by (ts, seq) that has a specimen value.
    """
    rows = SG.distinct_readings(readings).filter(F.col("ts").isNotNull())
    segments = SE.clock_segments(SG.control_signals(rows, assume_distinct=True), tail_s)
    return run_metrics_of(rows, SG.acquisition_tares(rows), segments, acquisitions)


def run_metrics_of(rows: DataFrame, tares: DataFrame, segments: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """``closed_run_metrics`` for the closed runs among ``segments``, from
    distinct timed readings ``rows`` and the sessions' ``tares``."""
    runs = segments.groupBy("acq_id", "run_id").agg(
        F.timestamp_micros(F.min("seg_start_us")).alias("opened_at"),
        F.max("stop_at").alias("stop_at"),
        F.max("closed_at").alias("closed_at"),
    ).filter(F.col("closed_at").isNotNull())
    assigned = SE.assign_runs(rows, segments).select("acq_id", "seq", "run_id")
    force = SG.calibrated_force(rows, tares, assume_distinct=True).join(assigned, on=["acq_id", "seq"])
    above = F.col("force_n") > F.lit(CONTACT_THRESHOLD_N)
    per_force = force.groupBy("run_id").agg(
        F.max("force_n").alias("peak_force"),
        F.min(F.when(above, F.struct("ts", "seq"))).alias("_onset"),
    )
    temps = SG.thermocouple_readings(rows, assume_distinct=True).join(assigned, on=["acq_id", "seq"])
    ch1 = F.col("temp_ch1_c")
    per_temp = temps.groupBy("run_id").agg(
        F.max(ch1).alias("peak_temp"),
        F.min_by(ch1, F.when(ch1.isNotNull(), F.struct("ts", "seq"))).alias("_first"),
    )
    acq = acquisitions.select("acq_id", F.col("cohort").alias("_cohort"))
    out = (
        runs.join(per_force, on="run_id", how="left")
        .join(per_temp, on="run_id", how="left")
        .join(acq, on="acq_id", how="left")
    )
    onset = F.col("_onset.ts")
    drill = F.when(onset.isNotNull() & (onset <= F.col("stop_at")), (micros("stop_at") - micros(onset)) / F.lit(1e6))
    return out.select(
        "run_id",
        "acq_id",
        F.coalesce(F.col("_cohort"), F.col("acq_id")).alias("cohort"),
        "peak_force",
        onset.alias("onset_at"),
        "stop_at",
        drill.cast("double").alias("drill_s"),
        "peak_temp",
        (F.col("peak_temp") - F.col("_first")).alias("temp_rise"),
    )


def cohort_means(metrics: DataFrame) -> DataFrame:
    """Closed runs per cohort and the rounded means of their non-null values."""
    cols = {
        "avg_max_force": "peak_force",
        "avg_temp_rise": "temp_rise",
        "avg_max_temp": "peak_temp",
        "avg_drill_time": "drill_s",
    }
    aggs = [F.count(F.lit(1)).alias("n_runs")]
    for name, src in cols.items():
        aggs.append(
            F.when(F.count(src) > 0, half_even_2(F.sum(exact_decimal(src)) / F.count(src))).alias(name)
        )
    return metrics.groupBy("cohort").agg(*aggs)
