"""What the drill did to the specimen in each run: drilling and pause phases,
work and depth, specimen layers and heat exposure.

A run is ``(cohort, run_id)``.  Rows are followed in time order with the
bucketed scans of ``ordered``, so a very long run is spread over several tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialflow.operators.metrics import CONTACT_THRESHOLD_N, clean_samples, run_aggregates, stop_after_onset
from trialflow.operators.ordered import carry_last
from trialflow.operators.series import time_bucket
from trialflow.schema import RUN

BUCKET_S = 60.0
IN_TIME = ["t_s", "seq"]


def merge_seasons(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The runs of both sample tables; a run found in both comes whole from ``later``."""
    return earlier.join(later.select(*RUN).distinct(), RUN, "left_anti").unionByName(later)


def _drilled(samples: DataFrame) -> DataFrame:
    """Contact onset of each run that has one, and the first stop after it (or null)."""
    per_run = run_aggregates(samples).filter(F.col("onset_seq").isNotNull())
    return per_run.select(*RUN, "onset_s", stop_after_onset().alias("stop_s"))


def interval_cycles(samples: DataFrame, min_pause_s: float = 0.5) -> DataFrame:
    """Drilling and pause phases of each run, in time order.

    Force above the contact threshold means drilling.  Two contacts at least
    ``min_pause_s`` apart enclose a pause; shorter lifts split nothing.  Contacts
    after the stop signal do not count.  A run without contact has no phases.
    """
    samples = clean_samples(samples)
    contacts = (
        samples.filter(F.col("force_n") > CONTACT_THRESHOLD_N)
        .join(_drilled(samples), RUN)
        .filter(F.col("stop_s").isNull() | (F.col("t_s") <= F.col("stop_s")))
        .select(*RUN, *IN_TIME, time_bucket("t_s", BUCKET_S).alias("_b"))
    )
    last = contacts.groupBy(*RUN).agg(F.max("t_s").alias("_last"))
    resumed = carry_last(contacts, RUN, "_b", IN_TIME, "t_s", "_before").filter(
        F.col("_before").isNull() | (F.col("t_s") - F.col("_before") >= min_pause_s)
    )
    # From here on there is one row per drilling phase.
    w = Window.partitionBy(*RUN).orderBy("t_s", "seq")
    drilling = (
        resumed.join(last, RUN)
        .withColumn("_k", F.row_number().over(w).cast("bigint"))
        .withColumn("_end", F.coalesce(F.lead("_before").over(w), "_last"))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*RUN)))
    )

    def phase(no, name, start, end, count):
        return F.struct(
            no.alias("phase_no"), F.lit(name).alias("phase"), F.col(start).alias("start_s"),
            F.col(end).alias("end_s"), (F.col(end) - F.col(start)).alias("duration_s"), count.alias("n_phases"),
        )

    both = F.array(
        phase(F.col("_k") * 2 - 2, "pause", "_before", "t_s", F.col("_n") - 1),
        phase(F.col("_k") * 2 - 1, "drilling", "t_s", "_end", F.col("_n")),
    )
    return drilling.select(*RUN, F.inline(both)).filter(F.col("phase_no") > 0)


def drilling_work(samples: DataFrame, feeds: DataFrame) -> DataFrame:
    """Depth drilled, axial work and mean force from contact onset to the stop signal.

    ``feeds`` holds the cohorts to report with their nominal ``feed_mm_s``; where
    that is null, the feed rate last logged in the run counts (0 before the
    first).  Force and speed hold until the next force row.  Runs without onset,
    stop or a second force row in between are left out.
    """
    samples = clean_samples(samples).join(feeds.select("cohort", F.col("feed_mm_s").alias("_nominal")), "cohort")
    spans = _drilled(samples).filter(F.col("stop_s").isNotNull())
    inside = F.col("force_n").isNotNull() & F.col("t_s").between(F.col("onset_s"), F.col("stop_s"))
    rows = samples.join(spans, RUN).filter(inside | F.col("feed_mm_s").isNotNull()).select(
        *RUN, *IN_TIME, "force_n", "feed_mm_s", "_nominal", F.when(inside, F.col("t_s")).alias("_at"),
        time_bucket("t_s", BUCKET_S).alias("_b"),
    )
    rows = carry_last(rows, RUN, "_b", IN_TIME, "feed_mm_s", "_logged", inclusive=True)
    points = carry_last(rows.filter(F.col("_at").isNotNull()), RUN, "_b", IN_TIME, "_at", "_next", reverse=True)
    step = F.coalesce("_nominal", "_logged", F.lit(0.0)) * (F.col("_next") - F.col("_at"))
    sums = points.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(step).alias("depth_mm"), F.sum(F.col("force_n") * step).alias("work_mj")
    )
    mean = F.when(F.col("depth_mm") != 0, F.col("work_mj") / F.col("depth_mm"))
    return sums.filter(F.col("_n") >= 2).select(*RUN, "depth_mm", "work_mj", mean.alias("mean_force_n"))


def thermal_exposure(samples: DataFrame, limit_c: float = 47.0) -> DataFrame:
    """How long each specimen stayed at or above ``limit_c``.

    A temperature holds until the next one is logged; the last one lasts no
    time.  Reports the start of the first hot stretch, the total and the longest.
    """
    points = clean_samples(samples).filter(F.col("temp_ch1_c").isNotNull()).select(
        *RUN, *IN_TIME, (F.col("temp_ch1_c") >= limit_c).alias("_hot"), time_bucket("t_s", BUCKET_S).alias("_b")
    )
    last = points.groupBy(*RUN).agg(F.max("t_s").alias("_last"))
    before = carry_last(points, RUN, "_b", IN_TIME, "_hot", "_was_hot")
    turns = before.filter(F.col("_hot") != F.coalesce("_was_hot", F.lit(False)))
    stretches = carry_last(turns, RUN, "_b", IN_TIME, "t_s", "_until", reverse=True).filter("_hot")
    lasted = F.coalesce("_until", "_last") - F.col("t_s")
    hot = stretches.join(last, RUN).groupBy(*RUN).agg(
        F.min("t_s").alias("first_hot_s"), F.sum(lasted).alias("hot_s"), F.max(lasted).alias("longest_hot_s")
    )
    return last.select(*RUN).join(hot, RUN, "left").fillna(0.0, ["hot_s", "longest_hot_s"])


def best_cuts(values: np.ndarray, least: int) -> tuple[int, int]:
    """Where to cut ``values`` into three stretches of at least ``least`` values so
    that their squared differences from their own means sum to the minimum.
    Among equal cuts the first stretch is the shortest possible, then the second."""
    n = len(values)
    sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    # The squares themselves are the same for every cut, so the largest sum of
    # squared stretch totals over their lengths wins.
    best, found = -np.inf, (least, 2 * least)
    slack = 1e-9 * max(float(np.square(values - values.mean()).sum()), 1e-9)
    for i in range(least, n - 2 * least + 1):
        j = np.arange(i + least, n - least + 1)
        gain = sums[i] ** 2 / i + (sums[j] - sums[i]) ** 2 / (j - i) + (sums[n] - sums[j]) ** 2 / (n - j)
        if gain.max() > best + slack:
            best = gain.max()
            found = (i, int(j[np.argmax(gain >= best - slack)]))
    return found


def specimen_layers(samples: DataFrame, least: int = 5) -> DataFrame:
    """The three layers of each specimen, told by the feed rate the drill reached.

    The feed rates logged from contact onset to before the stop signal are cut
    into three stretches with the least squared differences from their means.
    A run needs ``least`` feed rates per layer.  The search needs a run's feed
    rates in one task: a few per second for as long as one hole is drilled.
    """
    samples = clean_samples(samples)
    values = (
        samples.filter(F.col("feed_mm_s").isNotNull())
        .join(_drilled(samples), RUN)
        .filter((F.col("t_s") >= F.col("onset_s")) & (F.col("stop_s").isNull() | (F.col("t_s") < F.col("stop_s"))))
        .select(*RUN, *IN_TIME, "feed_mm_s")
    )

    def cut(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values(IN_TIME)
        layers = np.split(run, best_cuts(run["feed_mm_s"].to_numpy(), least)) if len(run) >= 3 * least else []
        rows = [
            (*part.iloc[0][RUN], no, part["t_s"].iloc[0], part["t_s"].iloc[-1], len(part), part["feed_mm_s"].mean())
            for no, part in enumerate(layers, 1)
        ]
        return pd.DataFrame(rows, columns=[*RUN, "layer", "start_s", "end_s", "n_values", "mean_feed_mm_s"])

    return values.groupBy(*RUN).applyInPandas(
        cut, "cohort string, run_id string, layer int, start_s double, end_s double, n_values bigint, mean_feed_mm_s double"
    )
