"""Per-run metrics and cohort averages of sample rows.

A run is ``(cohort, run_id)``; its rows are ordered by ``seq`` (file order),
which can differ from time order.  All per-run values come from one
``groupBy`` with partial (map-side) aggregation, so a run with very many rows
never has to sit in one task; only its marker rows, one per stop signal, are
gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.functions.values import exact_decimal, half_even_2, nan_to_null
from trialflow.schema import RUN, SAMPLE_COLUMNS, VALUE_CHANNELS

CONTACT_THRESHOLD_N = 0.5


def clean_samples(samples: DataFrame) -> DataFrame:
    """Sample rows with NaN cells turned into nulls (missing and NaN mean the same)."""
    return samples.select(
        *[
            nan_to_null(F.col(c)).alias(c) if c in VALUE_CHANNELS or c == "t_s" else F.col(c)
            for c in SAMPLE_COLUMNS
        ]
    )


def _first_by_seq(value: str):
    c = F.col(value)
    return F.min_by(c, F.when(c.isNotNull(), F.col("seq")))


def _last_t_of(value: str):
    return F.max_by(F.col("t_s"), F.when(F.col(value).isNotNull(), F.col("seq")))


def run_aggregates(samples: DataFrame, threshold_n: float = CONTACT_THRESHOLD_N) -> DataFrame:
    """One row per run with everything that a single pass over its rows gives."""
    above = F.col("force_n") > F.lit(threshold_n)
    return samples.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("force_n").alias("peak_force"),
        F.max("temp_ch1_c").alias("peak_temp"),
        _first_by_seq("temp_ch1_c").alias("first_temp"),
        F.min(F.when(above, F.col("seq"))).alias("onset_seq"),
        F.min_by(F.col("t_s"), F.when(above, F.col("seq"))).alias("onset_s"),
        F.min_by(F.col("t_s"), F.when(F.col("is_stop"), F.col("seq"))).alias("breakthrough_s"),
        _last_t_of("temp_ch1_c").alias("last_ch1_s"),
        _last_t_of("temp_ch2_c").alias("last_ch2_s"),
        F.collect_list(F.when(F.col("is_stop"), F.struct("seq", "t_s"))).alias("markers"),
    )


def stop_after_onset():
    """t_s of a run's first marker row at or after its onset row."""
    return F.array_min(F.filter("markers", lambda m: m["seq"] >= F.col("onset_seq")))["t_s"]


def drill_time(onset, stop, corrected: bool = False):
    """Stop minus onset.  The lab's summary also drops a run whose onset or
    stop is exactly 0.0 (a truthiness test); ``corrected=True`` keeps it."""
    onset, stop = F.col(onset), F.col(stop)
    missing = onset.isNull() | stop.isNull()
    if not corrected:
        missing = missing | (onset == 0) | (stop == 0)
    return F.when(~missing, stop - onset)


def horizon(last_ch1="last_ch1_s", last_ch2="last_ch2_s"):
    """The earlier of the two channels' last reporting times; null if either is empty."""
    a, b = F.col(last_ch1), F.col(last_ch2)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def run_metrics(
    samples: DataFrame, threshold_n: float = CONTACT_THRESHOLD_N, corrected: bool = False
) -> DataFrame:
    """Peaks, temperature rise, onset, stop after onset, drilling time,
    breakthrough and common temperature horizon, one row per run."""
    return (
        run_aggregates(clean_samples(samples), threshold_n)
        .withColumn("stop_s", stop_after_onset())
        .withColumn("temp_rise", F.col("peak_temp") - F.col("first_temp"))
        .withColumn("drill_time_s", drill_time("onset_s", "stop_s", corrected))
        .withColumn("horizon_s", horizon())
        .select(
            *RUN,
            "n_rows",
            "peak_force",
            "peak_temp",
            "temp_rise",
            "onset_s",
            "stop_s",
            "drill_time_s",
            "breakthrough_s",
            "horizon_s",
        )
    )


def cohort_averages(
    metrics: DataFrame, cohorts: DataFrame, corrected: bool = False
) -> DataFrame:
    """The folder summary: run count and the means of peak force, temperature
    rise, peak temperature and drilling time per cohort.

    Default rules: each sum of non-null run values is divided by the number
    of runs, and the force mean is null when any run has no force at all.
    ``corrected=True`` averages only the runs that have the value.  Means are
    rounded half to even at two places on the exact decimal quotient; a cohort
    without runs reports zeros.  ``cohorts`` holds the ``cohort`` names that
    must appear even without runs.
    """
    values = {
        "avg_max_force": "peak_force",
        "avg_temp_rise": "temp_rise",
        "avg_max_temp": "peak_temp",
        "avg_drill_time": "drill_time_s",
    }
    aggs = [F.count(F.lit(1)).alias("n_runs")]
    for name, src in values.items():
        aggs.append(F.sum(exact_decimal(src)).alias(f"_{name}_sum"))
        aggs.append(F.count(src).alias(f"_{name}_n"))
    per_cohort = metrics.groupBy("cohort").agg(*aggs)
    cols = [F.col("cohort"), F.coalesce(F.col("n_runs"), F.lit(0)).cast("bigint").alias("n_runs")]
    for name in values:
        s, k = F.col(f"_{name}_sum"), F.col(f"_{name}_n")
        if corrected:
            mean = F.when(k > 0, half_even_2(s / k))
        else:
            mean = half_even_2(F.coalesce(s, F.lit(0).cast("decimal(38,18)")) / F.col("n_runs"))
            if name == "avg_max_force":
                mean = F.when(k == F.col("n_runs"), mean)
        cols.append(
            F.when(F.col("n_runs").isNull(), F.lit(0.0)).otherwise(mean).cast("double").alias(name)
        )
    return per_cohort.join(cohorts.select("cohort").distinct(), on="cohort", how="full").select(*cols)
