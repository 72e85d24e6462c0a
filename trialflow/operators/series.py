"""Channel series, trimming and cutting of sample rows, display ranges,
channel alignment and gap finding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.functions.values import floor_step
from trialflow.operators.metrics import clean_samples, horizon, run_aggregates
from trialflow.operators.ordered import carry_last, running_max
from trialflow.schema import RUN, SAMPLE_COLUMNS, VALUE_CHANNELS


def channel_series(samples: DataFrame, channels=VALUE_CHANNELS, extra=()) -> DataFrame:
    """One long-form row per non-null value of each channel (no interpolation)."""
    samples = clean_samples(samples) if set(SAMPLE_COLUMNS) <= set(samples.columns) else samples
    ids = [*RUN, "seq", "t_s", *extra]
    long = samples.select(*ids, *channels).unpivot(ids, list(channels), "channel", "value")
    return long.filter(F.col("value").isNotNull()).select(*RUN, "channel", "seq", "t_s", "value", *extra)


def run_horizons(samples: DataFrame) -> DataFrame:
    """Per run: common temperature horizon and first-marker (breakthrough) time."""
    per_run = run_aggregates(samples)
    return per_run.select(*RUN, horizon().alias("horizon_s"), "breakthrough_s")


def trim_to_horizon(samples: DataFrame) -> DataFrame:
    """Rows with ``t_s <=`` the run's common temperature horizon.

    A run where a temperature channel is empty has no horizon and no rows.
    Rows are judged by time, not position.
    """
    samples = clean_samples(samples)
    limits = run_horizons(samples).filter(F.col("horizon_s").isNotNull())
    return (
        samples.join(limits.select(*RUN, "horizon_s"), on=RUN)
        .filter(F.col("t_s") <= F.col("horizon_s"))
        .select(*SAMPLE_COLUMNS)
    )


def cut_at_breakthrough(samples: DataFrame) -> DataFrame:
    """Rows with ``t_s <=`` the time of the run's first marker; a run without a
    marker keeps every row."""
    samples = clean_samples(samples)
    firsts = (
        samples.filter(F.col("is_stop"))
        .groupBy(*RUN)
        .agg(F.min_by("t_s", "seq").alias("breakthrough_s"))
    )
    return (
        samples.join(firsts, on=RUN, how="left")
        .filter(F.col("breakthrough_s").isNull() | (F.col("t_s") <= F.col("breakthrough_s")))
        .select(*SAMPLE_COLUMNS)
    )


def value_envelope(trimmed: DataFrame, keep=()) -> DataFrame:
    """Per run, the shared and the separate display ranges of force and
    temperature.  ``flN(x) = floor(x / N) * N``; the temperature range never
    starts below 20; a bound is null when all of its values are.  ``keep`` names
    further columns, with one value per run, to return."""
    per_run = trimmed.groupBy(*RUN, *keep).agg(
        F.min("force_n").alias("f_min"),
        F.max("force_n").alias("f_max"),
        F.least(F.min("temp_ch1_c"), F.min("temp_ch2_c")).alias("t_min"),
        F.greatest(F.max("temp_ch1_c"), F.max("temp_ch2_c")).alias("t_max"),
    )
    g = F.greatest(F.col("f_max"), F.col("t_max"))
    t_min = F.col("t_min")
    return per_run.select(
        *RUN,
        *keep,
        floor_step("f_min", 10).alias("force_lo"),
        (floor_step(g, 10) + 10).alias("force_hi"),
        F.when(t_min.isNotNull(), F.greatest(F.lit(20.0), floor_step(t_min, 10))).alias("temp_lo"),
        (floor_step(g, 10) + 10).alias("temp_hi"),
        floor_step("f_min", 10).alias("sep_force_lo"),
        (floor_step("f_max", 10) + 10).alias("sep_force_hi"),
        F.when(t_min.isNotNull(), F.greatest(F.lit(20.0), floor_step(t_min, 5))).alias("sep_temp_lo"),
        (floor_step("t_max", 5) + 5).alias("sep_temp_hi"),
    )


def time_bucket(seconds_col: str, bucket_s: float):
    return F.floor(F.col(seconds_col) / F.lit(bucket_s)).cast("bigint")


def align_channels(samples: DataFrame, bucket_s: float = 60.0) -> DataFrame:
    """For each force row, the latest specimen and room temperature known at
    its time: the value of the row with the greatest ``(t_s, seq)`` among rows
    whose ``t_s`` is at or before the force row's.  No interpolation."""
    rows = clean_samples(samples).withColumn("_b", time_bucket("t_s", bucket_s))
    for ch in ("temp_ch1_c", "temp_ch2_c"):
        tagged = F.when(F.col(ch).isNotNull(), F.struct("t_s", "seq", F.col(ch).alias("v")))
        rows = running_max(
            rows.withColumn(f"_{ch}_at", tagged), RUN, "_b", ["t_s"], f"_{ch}_at", f"_{ch}", include_ties=True
        )
    return rows.filter(F.col("force_n").isNotNull()).select(
        *RUN,
        "seq",
        "t_s",
        "force_n",
        F.col("_temp_ch1_c.v").alias("temp_ch1_c"),
        F.col("_temp_ch2_c.v").alias("temp_ch2_c"),
    )


def force_gaps(samples: DataFrame, min_gap_s: float = 0.1, bucket_s: float = 60.0) -> DataFrame:
    """Consecutive force samples (by t_s, then seq) more than ``min_gap_s`` apart."""
    force = (
        clean_samples(samples)
        .filter(F.col("force_n").isNotNull())
        .select(*RUN, "seq", "t_s")
        .withColumn("_b", time_bucket("t_s", bucket_s))
    )
    with_prev = carry_last(force, RUN, "_b", ["t_s", "seq"], "t_s", "_prev_t")
    return (
        with_prev.filter(F.col("_prev_t").isNotNull())
        .filter(F.col("t_s") - F.col("_prev_t") > F.lit(min_gap_s))
        .select(
            *RUN,
            F.col("_prev_t").alias("gap_start_s"),
            F.col("t_s").alias("gap_end_s"),
            (F.col("t_s") - F.col("_prev_t")).alias("gap_s"),
        )
    )
